"""Views checked against the jobs they are built from."""

import json

from pyspark.sql import functions as F

from roadmart.functions.columns import STATE_NAMES
from roadmart.plans import jobs, reports


def test_holiday_matrix_equals_grouped_counts(spark, sf001):
    t = jobs.warehouse(spark, sf001).tables
    matrix = {r["time_of_day"]: r for r in reports.view_holiday_matrix(t).collect()}
    holiday = F.coalesce(F.col("christmas_period"), F.lit(False)) | F.coalesce(F.col("easter_period"), F.lit(False))
    rows = reports.person_rows(t, ["dim_time", "dim_road", "dim_date", "dim_holiday"],
                               {"dim_date": F.col("year") == 2024, "dim_holiday": holiday})
    expected = rows.where(F.col("road_type").isin(*reports.CHART_ROAD_TYPES)).groupBy("time_of_day", "road_type").count()
    for r in expected.collect():
        assert matrix[r["time_of_day"]][r["road_type"]] == r["count"]


def test_state_map_joins_rates_and_geometries(spark, sf001):
    got = {r["state_full_name"]: r for r in jobs.view_state_map(spark, sf001).collect()}
    rates = {STATE_NAMES.get(r["state"]): r["death_rate_per_100k_2023"] for r in jobs.report_state_rate(spark, sf001).collect()}
    bounds = {}
    for r in jobs.boundary_lookup(spark, sf001).orderBy("feature_no").collect():
        if r["geometry"] is not None:
            bounds.setdefault(r["ste_name21"], []).append(json.loads(r["geometry"]))
    assert set(got) == set(rates)
    for name, row in got.items():
        assert row["death_rate_per_100k_2023"] == rates[name]
        if name in bounds:
            assert json.loads(row["geometry"]) == {"type": "GeometryCollection", "geometries": bounds[name]}
        else:
            assert row["geometry"] is None
