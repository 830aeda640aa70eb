"""Each warehouse job against its reference SQL, run by DuckDB on the same raw tables."""

import pytest

from roadmart.plans import jobs
from roadmart.plans import reference_sql as sql
from tests.compare import assert_same_rows

CASES = {
    "crash_current": (jobs.crash_current, sql.CURRENT_CRASH_ROWS_SQL),
    "fatality_current": (jobs.fatality_current, sql.CURRENT_FATALITY_ROWS_SQL),
    "clean_crashes": (jobs.clean_crashes, sql.CLEAN_CRASH_ROWS_SQL),
    "clean_fatalities": (jobs.clean_fatalities, sql.CLEAN_FATALITY_ROWS_SQL),
    "population_lookup": (jobs.population_lookup, sql.POPULATION_BY_AREA_SQL),
    "dwelling_lookup": (jobs.dwelling_lookup, sql.DWELLINGS_BY_LGA_SQL),
    "dim_time": (jobs.dim_time, sql.TIME_DIMENSION_SQL),
    "dim_crash_type": (jobs.dim_crash_type, sql.CRASH_TYPE_DIMENSION_SQL),
    "dim_holiday": (jobs.dim_holiday, sql.HOLIDAY_DIMENSION_SQL),
    "dim_vehicle": (jobs.dim_vehicle, sql.VEHICLE_DIMENSION_SQL),
    "dim_road": (jobs.dim_road, sql.ROAD_DIMENSION_SQL),
    "dim_date": (jobs.dim_date, sql.DATE_DIMENSION_SQL),
    "dim_person": (jobs.dim_person, sql.PERSON_DIMENSION_SQL),
    "dim_location": (jobs.dim_location, sql.LOCATION_DIMENSION_SQL),
    "fact_fatal_crash": (jobs.fact_fatal_crash, sql.CRASH_FACT_SQL),
    "fact_person_fatality": (jobs.fact_person_fatality, sql.PERSON_FACT_SQL),
    "report_time_road": (jobs.report_time_road, sql.DEATHS_BY_TIME_AND_ROAD_SQL),
    "report_age_user": (jobs.report_age_user, sql.DEATHS_BY_AGE_AND_USER_SQL),
    "report_month_time": (jobs.report_month_time, sql.DEATHS_BY_MONTH_AND_TIME_SQL),
    "report_holiday": (jobs.report_holiday, sql.HOLIDAY_DEATHS_SQL),
    "report_state_rate": (jobs.report_state_rate, sql.STATE_DEATH_RATE_SQL),
    "report_yearly_speed": (jobs.report_yearly_speed, sql.YEARLY_SPEED_DEATHS_SQL),
    "mining_baskets": (jobs.mining_baskets, sql.MINING_BASKETS_SQL),
    "targeted_rules": (jobs.targeted_rules, sql.TARGETED_RULES_SQL),
    "late_rows": (jobs.late_rows, sql.LATE_ROWS_SQL),
    "release_changes": (jobs.release_changes, sql.RELEASE_CHANGES_SQL),
    "orphan_fatalities": (jobs.orphan_fatalities, sql.ORPHAN_FATALITIES_SQL),
    "fatality_count_mismatch": (jobs.fatality_count_mismatch, sql.FATALITY_COUNT_MISMATCH_SQL),
    "release_snapshot_as_of": (jobs.release_snapshot_as_of, sql.SNAPSHOT_2020_SQL),
    "population_headers": (jobs.population_headers, sql.POPULATION_HEADERS_SQL),
    "view_age_user": (jobs.view_age_user, sql.VIEW_AGE_USER_SQL),
    "view_month_time": (jobs.view_month_time, sql.VIEW_MONTH_TIME_SQL),
    "view_yearly_speed": (jobs.view_yearly_speed, sql.VIEW_YEARLY_SPEED_SQL),
    "view_time_road": (jobs.view_time_road, sql.VIEW_TIME_ROAD_SQL),
    "drill_across_state_year": (jobs.drill_across_state_year, sql.DRILL_ACROSS_SQL),
    "recent_years_fatalities": (jobs.recent_years_fatalities, sql.RECENT_YEARS_SQL),
    "holiday_flag_deaths": (jobs.holiday_flag_deaths, sql.HOLIDAY_FLAG_SQL),
    "time_label": (jobs.time_label, sql.TIME_LABEL_SQL),
    "lga_year_deaths": (jobs.lga_year_deaths, sql.LGA_YEAR_DEATHS_SQL),
    "state_rate_by_year": (jobs.state_rate_by_year, sql.STATE_RATE_BY_YEAR_SQL),
    "lga_death_rate": (jobs.lga_death_rate, sql.LGA_DEATH_RATE_SQL),
    "remoteness_death_rate": (jobs.remoteness_death_rate, sql.REMOTENESS_DEATH_RATE_SQL),
    "dwelling_death_rate": (jobs.dwelling_death_rate, sql.DWELLING_DEATH_RATE_SQL),
    "monthly_deaths_on_time": (jobs.monthly_deaths_on_time, sql.MONTHLY_ON_TIME_SQL),
}


@pytest.mark.parametrize("name", list(CASES))
def test_job_matches_reference_sql(spark, sf001, name):
    job, query = CASES[name]
    assert_same_rows(job(spark, sf001), sf001, query)
