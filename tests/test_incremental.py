"""Releases applied to a built warehouse, on small made-up sheets, against a full build of the same rows."""

import datetime as dt

from roadmart.plans import reports
from roadmart.plans.incremental import refresh_warehouse
from roadmart.plans.warehouse import build_warehouse
from roadmart.session import scratch_path
from roadmart.sources.sheets import CRASH_SCHEMA, FATALITY_SCHEMA, RawTables
from tests.compare import multiset

COMMON = {"state": "NSW", "month": "3", "year": "2024", "dayweek": "Monday", "time": "10:00", "crash_type": "Single",
          "bus_involvement": "No", "heavy_rigid_truck_involvement": "No", "articulated_truck_involvement": "No", "speed_limit": "60",
          "national_remoteness_areas": "Remote Australia", "sa4_name_2021": "A", "national_lga_name_2021": "B", "christmas_period": "No",
          "easter_period": "No", "day_of_week": "Weekday", "time_of_day": "Day"}


def rows(spark, schema, listed, **more):
    """Sheet rows of (crash_id, month of release, road type)."""
    out = []
    for n, (crash_id, month, road) in enumerate(listed, start=1):
        row = {**COMMON, **more, "crash_id": crash_id, "national_road_type": road, "release_ts": dt.datetime(2024, month, 1),
               "source_file": f"r{month:02}", "row_num": n}
        out.append(tuple(row.get(f.name) for f in schema.fields))
    return spark.createDataFrame(out, schema)


class Sheets(RawTables):
    def __init__(self, spark, folder, crashes, deaths):
        super().__init__(spark, folder)
        self.crashes, self.deaths = crashes, deaths

    def crash_sheet(self):
        return self.crashes

    def fatality_sheet(self):
        return self.deaths


def test_older_deaths_follow_tuples_that_come_and_go(spark, sf0001):
    crash = lambda listed: rows(spark, CRASH_SCHEMA, listed, number_fatalities="1")
    death = lambda listed: rows(spark, FATALITY_SCHEMA, listed, road_user="Driver", gender="Male", age="30")
    # Deaths on a busway and a track; the first release has no crash on a busway, the second takes away the only one on a track.
    crashes, deaths = crash([(1, 1, "Arterial Road"), (2, 1, "Track"), (3, 1, "Arterial Road")]), death(
        [(1, 1, "Busway"), (2, 1, "Arterial Road"), (3, 1, "Track"), (3, 1, "Arterial Road")])
    new_crashes, new_deaths = crash([(2, 2, "Busway"), (4, 2, "Arterial Road")]), death([(4, 2, "Busway")])
    build = lambda c, d: build_warehouse(spark, Sheets(spark, sf0001, c, d), scratch_path(spark, "wh"))
    before = build(crashes, deaths)
    after, summary = refresh_warehouse(spark, before, new_crashes, new_deaths, scratch_path(spark, "wh"))
    full = build(crashes.union(new_crashes), deaths.union(new_deaths))
    for report in (reports.report_time_road, reports.report_age_user, reports.report_yearly_speed):
        assert multiset(report(after.tables).collect()) == multiset(report(full.tables).collect())
    totals = {(r.time_of_day, r.road_type): r.total_fatalities for r in reports.report_time_road(after.tables).collect()}
    assert totals["Day", "Busway"] == 2 and ("Day", "Track") not in totals
    changes = {r.table_name: (r.rows_deleted, r.rows_inserted, r.row_count) for r in summary.collect()}
    assert changes["dim_road"] == (1, 1, 2) and changes["dim_time"] == (0, 0, 1)
    assert changes["fact_person_fatality"] == (3, 4, 5)
    assert multiset(after["dim_road"].select("road_type").collect()) == multiset(full["dim_road"].select("road_type").collect())
