"""The warehouse reports and chart tables.

Each report is a star join of a fact to the dimensions it names (inner, so a
row with a NULL key drops out), a filter, and one aggregate. Dimension sides
are small and broadcast, so the fact is scanned once, joined in the same
stage, partially aggregated and shuffled only as partial group rows.

Every function takes the warehouse tables as a mapping of name to DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.functions.columns import (
    holiday_flag,
    month_name,
    rate_per,
    recent_years_indicator,
    state_full_name,
    time_label,
)
from roadmart.operators.joins import star_join
from roadmart.operators.olap import grouping_sets_report, nonempty_subsets, rank_members, sum_once_per_entity

Tables = Mapping[str, DataFrame]

# Road types shown in the time-by-road chart ('Undetermined' is left out).
CHART_ROAD_TYPES = (
    "Access road", "Arterial Road", "Busway", "Collector Road", "Local Road",
    "National or State Highway", "Pedestrian Thoroughfare", "Sub-arterial Road",
)

REPORT_YEAR = 2024
RATE_YEAR = 2023

DIM_KEYS = {
    "dim_date": "date_id", "dim_time": "time_of_day_id", "dim_road": "road_id", "dim_person": "person_id",
    "dim_holiday": "holiday_id", "dim_location": "location_id", "dim_vehicle": "vehicle_id",
    "dim_crash_type": "crash_type_id",
}


def _dims(t: Tables, names, filters: Mapping[str, object] | None = None) -> list[tuple[DataFrame, str]]:
    filters = filters or {}
    out = []
    for n in names:
        dim = t[n]
        if n in filters:
            dim = dim.where(filters[n])
        out.append((dim, DIM_KEYS[n]))
    return out


def _pushed(fact: DataFrame, t: Tables, filters: Mapping[str, object] | None) -> DataFrame:
    """The fact with the range of each filtered dimension's surviving keys as a filter on its scan.

    Date ids follow the calendar and the facts are stored in ranges of them, so
    for a span of years these two numbers let the scan skip the files of all
    others. The join still decides which keys within the range count.
    """
    for name, cond in (filters or {}).items():
        key = DIM_KEYS[name]
        least, greatest = t[name].where(cond).agg(F.min(key), F.max(key)).first()
        fact = fact.where(F.col(key).between(least, greatest) if least is not None else F.lit(False))
    return fact


def person_rows(t: Tables, names, filters: Mapping[str, object] | None = None) -> DataFrame:
    """fact_person_fatality inner-joined to the named dimensions."""
    return star_join(_pushed(t["fact_person_fatality"], t, filters), _dims(t, names, filters), checked=True)


def crash_rows(t: Tables, names, filters: Mapping[str, object] | None = None) -> DataFrame:
    """fact_fatal_crash inner-joined to the named dimensions."""
    return star_join(_pushed(t["fact_fatal_crash"], t, filters), _dims(t, names, filters), checked=True)


def _in_year(year: int):
    return F.col("year") == year


def _total():
    return F.sum("fatality_count").cast("bigint").alias("total_fatalities")


def _most_deaths_first(report: DataFrame, *first: str) -> DataFrame:
    """The report ordered by the `first` columns, then by deaths, most first."""
    return report.orderBy(*[F.col(c).asc_nulls_last() for c in first], F.col("total_fatalities").desc())


def report_time_road(t: Tables, year: int = REPORT_YEAR) -> DataFrame:
    rows = person_rows(t, ["dim_time", "dim_road", "dim_date"], {"dim_date": _in_year(year)})
    keys = ["time_of_day", "road_type"]
    report = grouping_sets_report(rows, keys, [keys, ["time_of_day"], ["road_type"]], [_total()],
                                  {"time_of_day": "All Times", "road_type": "All Road Types"})
    return _most_deaths_first(report)


def report_age_user(t: Tables, year: int = REPORT_YEAR) -> DataFrame:
    rows = person_rows(t, ["dim_person", "dim_date"], {"dim_date": _in_year(year)})
    keys = ["age_group", "road_user"]
    report = grouping_sets_report(rows, keys, [keys, ["age_group"], ["road_user"]], [_total()],
                                  {"age_group": "All Age Groups", "road_user": "All Road Users"})
    return _most_deaths_first(report)


def report_month_time(t: Tables, year: int = REPORT_YEAR) -> DataFrame:
    rows = person_rows(t, ["dim_date", "dim_time"], {"dim_date": _in_year(year)})
    keys = ["month", "time_of_day"]
    report = grouping_sets_report(rows, keys, [keys, ["month"]], [_total()], {"time_of_day": "All Times"})
    return _most_deaths_first(report)


def report_holiday(t: Tables, year: int = REPORT_YEAR) -> DataFrame:
    holiday = F.coalesce(F.col("christmas_period"), F.lit(False)) | F.coalesce(F.col("easter_period"), F.lit(False))
    rows = person_rows(t, ["dim_holiday", "dim_road", "dim_time", "dim_date"],
                       {"dim_date": _in_year(year), "dim_holiday": holiday})
    keys = ["holiday_id", "road_type", "time_of_day"]
    report = grouping_sets_report(rows, keys, nonempty_subsets(keys), [_total()],
                                  {"road_type": "All Road Types", "time_of_day": "All Times"})
    return _most_deaths_first(report)


def report_yearly_speed(t: Tables) -> DataFrame:
    rows = person_rows(t, ["dim_crash_type", "dim_road", "dim_date"])
    keys = ["year", "crash_type", "speed_category"]
    sets = [keys, ["year", "crash_type"], ["year", "speed_category"], ["crash_type", "speed_category"],
            ["crash_type"], ["speed_category"]]
    report = grouping_sets_report(rows, keys, sets, [_total()],
                                  {"crash_type": "All Crash Types", "speed_category": "All Speed Zones"})
    return _most_deaths_first(report, "year")


def state_population(t: Tables) -> DataFrame:
    """Population per state, each (state, LGA, population) counted once."""
    return sum_once_per_entity(t["dim_location"], ["state"], ["lga_name"], "population_2023_lga", "total_population")


def report_state_rate(t: Tables, year: int = RATE_YEAR) -> DataFrame:
    rows = crash_rows(t, ["dim_location", "dim_date"], {"dim_date": _in_year(year)})
    deaths = rows.where(F.col("state").isNotNull()).groupBy("state").agg(
        F.sum("number_fatalities").cast("bigint").alias("total_deaths_2023"))
    pop = state_population(t)
    joined = deaths.join(F.broadcast(pop), "state", "left")
    return joined.select(
        "state", "total_deaths_2023", F.col("total_population").cast("bigint"),
        rate_per(F.col("total_deaths_2023"), F.col("total_population"), 100_000, 2).alias("death_rate_per_100k_2023"),
    ).orderBy(F.col("death_rate_per_100k_2023").desc_nulls_first())


def state_rate_by_year(t: Tables) -> DataFrame:
    rows = crash_rows(t, ["dim_location", "dim_date"])
    deaths = rows.where(F.col("state").isNotNull()).groupBy("state", "year").agg(
        F.sum("number_fatalities").cast("bigint").alias("deaths"))
    joined = deaths.join(F.broadcast(state_population(t)), "state", "left")
    return joined.select(
        "state", "year", "deaths", F.col("total_population").cast("bigint"),
        rate_per(F.col("deaths"), F.col("total_population"), 100_000, 2).alias("death_rate_per_100k"),
    )


def lga_death_rate(t: Tables, year: int = RATE_YEAR) -> DataFrame:
    rows = crash_rows(t, ["dim_location", "dim_date"], {"dim_date": _in_year(year)})
    agg = rows.groupBy("state", "lga_name").agg(
        F.sum("number_fatalities").cast("bigint").alias("deaths"),
    )
    pop = t["dim_location"].groupBy("state", "lga_name").agg(F.max("population_2023_lga").cast("bigint").alias("population"))
    joined = _null_safe_join(agg, pop, ["state", "lga_name"])
    return joined.select("state", "lga_name", "deaths", "population",
                         rate_per(F.col("deaths"), F.col("population"), 100_000, 2).alias("death_rate_per_100k"))


def _null_safe_join(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Left join on `keys` with NULL matching NULL; `right` is unique on `keys`."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])


def remoteness_death_rate(t: Tables, year: int = RATE_YEAR) -> DataFrame:
    rows = crash_rows(t, ["dim_location", "dim_date"], {"dim_date": _in_year(year)})
    agg = rows.groupBy("remoteness_area").agg(F.sum("number_fatalities").cast("bigint").alias("deaths"))
    pop = t["dim_location"].groupBy("remoteness_area").agg(
        F.max("population_2023_remoteness").cast("bigint").alias("population"))
    joined = _null_safe_join(agg, pop, ["remoteness_area"])
    return joined.select("remoteness_area", "deaths", "population",
                         rate_per(F.col("deaths"), F.col("population"), 100_000, 2).alias("death_rate_per_100k"))


def dwelling_death_rate(t: Tables, first: int = 2019, last: int = 2023) -> DataFrame:
    rows = crash_rows(t, ["dim_location", "dim_date"], {"dim_date": F.col("year").between(first, last)})
    agg = rows.groupBy("state", "lga_name").agg(F.sum("number_fatalities").cast("bigint").alias("deaths"))
    dw = t["dim_location"].groupBy("state", "lga_name").agg(F.max("dwelling_records").cast("int").alias("dwellings"))
    joined = _null_safe_join(agg, dw, ["state", "lga_name"])
    return joined.select("state", "lga_name", "deaths", "dwellings",
                         rate_per(F.col("deaths"), F.col("dwellings"), 1_000, 3).alias("deaths_per_1000_dwellings"))


def drill_across_state_year(t: Tables) -> DataFrame:
    """Both facts aggregated at their own grain, then matched on (state, year), NULL equal to NULL."""
    crash = crash_rows(t, ["dim_location", "dim_date"]).groupBy("state", "year").agg(
        F.sum("number_fatalities").cast("bigint").alias("crash_deaths"))
    person = person_rows(t, ["dim_location", "dim_date"]).groupBy("state", "year").agg(
        F.count(F.lit(1)).cast("bigint").alias("person_deaths"))
    p = person.select(F.col("state").alias("_ps"), F.col("year").alias("_py"), "person_deaths")
    cond = crash["state"].eqNullSafe(p["_ps"]) & crash["year"].eqNullSafe(p["_py"])
    joined = crash.join(p, cond, "full_outer")
    # Matched sides agree (NULL-safely), so the present side's key is the key.
    return joined.select(
        F.coalesce(F.col("state"), F.col("_ps")).alias("state"),
        F.coalesce(F.col("year"), F.col("_py")).alias("year"),
        "crash_deaths", "person_deaths",
        (F.col("person_deaths") - F.col("crash_deaths")).alias("difference"),
    )


def recent_years_fatalities(t: Tables, first: int = 2019, last: int = 2023) -> DataFrame:
    rows = person_rows(t, ["dim_date", "dim_location"])
    return rows.groupBy("state").agg(
        F.sum(recent_years_indicator(F.col("year"), first, last)).cast("bigint").alias("recent_5y_fatalities"),
        F.count(F.lit(1)).cast("bigint").alias("all_fatalities"),
    )


def holiday_flag_deaths(t: Tables) -> DataFrame:
    rows = person_rows(t, ["dim_holiday", "dim_date"])
    return rows.groupBy("year", holiday_flag(F.col("christmas_period"), F.col("easter_period")).alias("holiday_flag")).agg(
        F.count(F.lit(1)).cast("bigint").alias("fatalities"))


def view_time_road(t: Tables, year: int = REPORT_YEAR, road_types=CHART_ROAD_TYPES) -> DataFrame:
    rows = person_rows(t, ["dim_time", "dim_road", "dim_date"],
                       {"dim_date": _in_year(year), "dim_road": F.col("road_type").isin(*road_types)})
    counts = rows.groupBy("time_of_day", "road_type").agg(F.count(F.lit(1)).cast("bigint").alias("fatalities"))
    ranked = rank_members(rank_members(counts, "road_type", "fatalities", "road_rank"), "time_of_day", "fatalities", "time_rank")
    return ranked.select("time_of_day", "road_type", "fatalities", "road_rank", "time_rank")


def view_age_user(t: Tables, first: int = REPORT_YEAR, last: int = REPORT_YEAR) -> DataFrame:
    rows = person_rows(t, ["dim_person", "dim_date"], {"dim_date": F.col("year").between(first, last)})
    return rows.groupBy("age_group", "road_user").agg(F.count(F.lit(1)).cast("bigint").alias("fatalities"))


def view_month_time(t: Tables, year: int = REPORT_YEAR) -> DataFrame:
    rows = person_rows(t, ["dim_date", "dim_time"], {"dim_date": _in_year(year)})
    return rows.groupBy(month_name(F.col("month")).alias("month_name"), "time_of_day").agg(
        F.sum("fatality_count").cast("bigint").alias("fatalities"))


def view_yearly_speed(t: Tables) -> DataFrame:
    rows = person_rows(t, ["dim_crash_type", "dim_road", "dim_date"])
    return rows.groupBy("year", "crash_type", "speed_category").agg(
        F.sum("fatality_count").cast("bigint").alias("fatalities"))


def view_holiday_matrix(t: Tables, year: int = REPORT_YEAR, holidays_only: bool = True,
                        road_types=CHART_ROAD_TYPES) -> DataFrame:
    """Deaths as a time-of-day by road-type matrix: one column per listed road type.

    With `holidays_only`, only deaths in a Christmas or Easter period count.
    """
    filters = {"dim_date": _in_year(year)}
    names = ["dim_time", "dim_road", "dim_date"]
    if holidays_only:
        names.append("dim_holiday")
        filters["dim_holiday"] = F.coalesce(F.col("christmas_period"), F.lit(False)) | F.coalesce(
            F.col("easter_period"), F.lit(False))
    rows = person_rows(t, names, filters)
    return rows.groupBy("time_of_day").pivot("road_type", list(road_types)).agg(F.sum("fatality_count").cast("bigint"))


def view_state_map(t: Tables, boundaries: DataFrame, year: int = RATE_YEAR) -> DataFrame:
    """State rate by full state name, with the boundary geometries of that name as one collection."""
    rates = report_state_rate(t, year).select(
        state_full_name(F.col("state")).alias("state_full_name"), "death_rate_per_100k_2023")
    by_name = rates.groupBy("state_full_name").agg(
        F.sum("death_rate_per_100k_2023").cast("decimal(20,2)").alias("death_rate_per_100k_2023"))
    geoms = (
        boundaries.where(F.col("geometry").isNotNull())
        .groupBy(F.col("ste_name21").alias("_name"))
        .agg(F.array_sort(F.collect_list(F.struct("feature_no", "geometry"))).alias("_g"))
        .select("_name", F.concat(
            F.lit('{"type":"GeometryCollection","geometries":['),
            F.array_join(F.transform("_g", lambda x: x["geometry"]), ","),
            F.lit("]}"),
        ).alias("geometry"))
    )
    joined = by_name.join(F.broadcast(geoms), by_name["state_full_name"] == geoms["_name"], "left")
    return joined.select("state_full_name", "death_rate_per_100k_2023", "geometry")


def time_label_table(clean_crashes: DataFrame) -> DataFrame:
    """Total stated deaths per time of day and its 'Night: 412'-style label."""
    agg = clean_crashes.groupBy("time_of_day").agg(F.sum("number_fatalities").cast("bigint").alias("total_fatalities"))
    return agg.select("time_of_day", "total_fatalities",
                      time_label(F.col("time_of_day"), F.col("total_fatalities")).alias("time_label"))


def lga_year_deaths(t: Tables) -> DataFrame:
    """Deaths, distinct crashes and share of the state-year per (state, LGA, year).

    Distinct crashes are counted in two aggregation steps, the first keyed by
    crash as well, so one very large area is spread over many tasks.
    """
    rows = person_rows(t, ["dim_location", "dim_date"])
    per_crash = rows.groupBy("state", "lga_name", "year", "crash_id").agg(F.count(F.lit(1)).alias("_d"))
    per_area = per_crash.groupBy("state", "lga_name", "year").agg(
        F.sum("_d").cast("bigint").alias("deaths"), F.count(F.lit(1)).cast("bigint").alias("crashes"))
    per_state_year = per_area.groupBy("state", "year").agg(F.sum("deaths").alias("_sy"))
    joined = _null_safe_join(per_area, per_state_year, ["state", "year"])
    return joined.select("state", "lga_name", "year", "deaths", "crashes",
                         (F.col("deaths").cast("double") / F.col("_sy").cast("double")).alias("share_of_state_year"))
