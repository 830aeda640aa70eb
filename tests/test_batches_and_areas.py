"""Batch appends, SQL batches, area matching and the history of death tolls, on small made-up rows with results written by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadmart.operators.areas import area_name_crosswalk
from roadmart.operators.releases import death_toll_revisions
from roadmart.plans import append, jobs
from roadmart.plans import reference_sql as sql
from roadmart.plans.query import Statement, batch_report, run_statements
from tests.compare import assert_same_rows


def crashes_by_area(spark, rows):
    return spark.createDataFrame(rows, "state string, national_lga_name_2021 string")


def test_areas_match_by_name_and_state_tag(spark):
    crashes = crashes_by_area(spark, [
        ("NSW", "Bay"), ("NSW", "Bay"), ("Vic", "Bay"), ("SA", "Bay"), (None, "Bay"), ("Qld", "Hill (Qld)"), ("Tas", "Hill (Qld)"),
        ("WA", "Twin"), ("NT", "Both"), ("ACT", "Plain"), ("ACT", "plain"), ("NSW", "Unknown"), ("NSW", "Odd (xyz)")])
    people = spark.createDataFrame([
        ("lga", "Bay (NSW)", 10), ("lga", " Bay (v.i.c.) ", 20), ("lga", "Bay", 30), ("lga", "Hill", 40), ("lga", "Twin (WA)", 50),
        ("lga", "Twin (W.A.)", 51), ("lga", "Twin", 52), ("lga", "Plain", None), ("sua", "Odd (xyz)", 60)],
        "level string, area_name string, population_2023 bigint")
    homes = spark.createDataFrame([("Bay (Vic.)", 1), ("Both", 2), ("Both", 2), ("Odd (xyz)", 3), (None, 4)],
                                  "lga_name string, dwelling_records int")
    got = {tuple(r) for r in area_name_crosswalk(crashes, people, homes).collect()}
    assert got == {
        ("NSW", "Bay", 2, "Bay (NSW)", 10, None, None), ("Vic", "Bay", 1, " Bay (v.i.c.) ", 20, "Bay (Vic.)", 1),
        ("SA", "Bay", 1, "Bay", 30, None, None), (None, "Bay", 1, "Bay", 30, None, None),
        ("Qld", "Hill (Qld)", 1, "Hill", 40, None, None), ("Tas", "Hill (Qld)", 1, None, None, None, None),
        ("WA", "Twin", 1, None, None, None, None), ("NT", "Both", 1, None, None, None, None),
        ("ACT", "Plain", 1, "Plain", None, None, None), ("ACT", "plain", 1, None, None, None, None),
        ("NSW", "Odd (xyz)", 1, None, None, "Odd (xyz)", 3)}


def sheet(spark, rows):
    """Rows of (crash_id, release, row_num, year, deaths); releases are days of January 2020."""
    return spark.createDataFrame(
        [(c, dt.datetime(2020, 1, day), f"r{day:02}", n, year, deaths) for c, day, n, year, deaths in rows],
        "crash_id bigint, release_ts timestamp, source_file string, row_num bigint, year string, number_fatalities string")


def test_revisions_follow_every_release(spark):
    rows = sheet(spark, [
        (1, 1, 1, "2019", "2"), (1, 1, 2, "2019", "9"),  # a second row of the crash in one release does not count
        (2, 1, 3, "2019", "1"), (1, 2, 1, "2019", "2"),  # re-issued without a change
        (1, 3, 1, "2018", "3"), (2, 4, 1, "2019", "-9"), (3, 4, 2, "x", "1"), (3, 5, 1, " 2019", "1"), (4, 5, 2, None, None),
        (2, 6, 1, "nope", "5"), (5, 6, 2, "2018", "99999999999999999999")])
    got = sorted((r.release_ts.day, *tuple(r)[1:]) for r in death_toll_revisions(rows).collect())
    assert got == [(1, 2019, 2, 3, 2, 3), (3, 2018, 1, 3, 1, 3), (3, 2019, 1, 1, -1, -2), (4, 2019, 1, 0, 0, -1),
                   (6, 2018, 2, 3, 1, 0), (6, 2019, 0, 0, -1, 0)]


def test_revisions_match_a_count_release_by_release(spark, sf0001):
    assert_same_rows(jobs.death_toll_revisions(spark, sf0001), sf0001, sql.DEATH_TOLL_REVISIONS_SQL)


def test_crosswalk_matches_reference_sql(spark, sf0001):
    assert_same_rows(jobs.area_name_crosswalk(spark, sf0001), sf0001, sql.AREA_NAME_CROSSWALK_SQL)


NAME = "fact_person_fatality"
COLUMNS = ("fact_person_fatality_id", "crash_id", "date_id", "holiday_id", "person_id", "location_id", "road_id", "vehicle_id",
           "crash_type_id", "time_of_day_id", "fatality_count")


@pytest.fixture
def dims(spark):
    from roadmart.operators.checks import PRIMARY_KEYS
    return {t: spark.createDataFrame([(1,), (2,)], f"{k} bigint") for t, k in PRIMARY_KEYS.items() if t.startswith("dim_")}


def deaths(spark, ids, date_id=1, columns=COLUMNS):
    rows = [(i, 7, date_id, None, 1, 1, 1, 1, 1, 1, 1) for i in ids]
    return spark.createDataFrame(rows, ", ".join(f"{c} bigint" for c in COLUMNS)).select(*columns)


@pytest.fixture
def table(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS growing")
    append.create_growing_table(spark, f"growing.{NAME}", deaths(spark, []))
    return f"growing.{NAME}"


def offer(spark, table, dims, *batches):
    return append.append_batches(spark, table, NAME, batches, dims)


def test_batches_are_appended_whole_or_refused_whole(spark, table, dims):
    backwards = deaths(spark, [3], columns=COLUMNS[::-1])
    got = offer(spark, table, dims, deaths(spark, [1, 2]), backwards, deaths(spark, [4, 2]), deaths(spark, [5, 5]), deaths(spark, [6, None]),
                deaths(spark, [7], date_id=3), deaths(spark, [8], date_id=None), deaths(spark, []))
    assert got == [(True, 2, 2), (True, 1, 3), (False, 2, 3), (False, 2, 3), (False, 2, 3), (False, 1, 3), (True, 1, 4), (True, 0, 4)]
    assert sorted(r[0] for r in spark.table(table).select(COLUMNS[0]).collect()) == [1, 2, 3, 8]
    assert {r.crash_id for r in spark.table(table).collect()} == {7}


def test_a_batch_with_other_columns_is_an_error(spark, table, dims):
    with pytest.raises(ValueError):
        offer(spark, table, dims, deaths(spark, [1]).withColumn("extra", F.lit(1)))


def test_a_stop_before_the_commit_leaves_the_table_whole(spark, table, dims):
    columns = {c: "bigint" for c in COLUMNS}
    staged = append.stage_batch(deaths(spark, [1, 2]), NAME, columns, dims)
    assert (staged.rows, staged.violations) == (2, 0)
    assert spark.table(table).count() == 0  # written and checked, but not yet part of the table
    assert offer(spark, table, dims, deaths(spark, [1, 2])) == [(True, 2, 2)]
    assert not append.commit_batch(spark, table, NAME, staged)  # the interrupted load is taken up again, too late
    assert spark.table(table).count() == 2


def test_person_fact_is_loaded_year_by_year(spark, sf0001):
    rows = jobs.warehouse_append(spark, sf0001).collect()
    total = jobs.fact_person_fatality(spark, sf0001).count()
    assert [r.batch_no for r in rows] == list(range(1, len(rows) + 1))
    assert [r.status for r in rows] == ["appended"] * (len(rows) - 1) + ["refused"]
    assert sum(r.rows_offered for r in rows[:-1]) == rows[-1].table_rows == total
    assert (rows[-1].year, rows[-1].rows_offered) == (rows[0].year, rows[0].rows_offered)


def test_a_failing_statement_does_not_stop_the_batch(spark):
    tables = {"roads": spark.createDataFrame([(1, "a"), (2, "b' OR 'a'='a")], "road_id bigint, road string")}
    batch = ["SELECT 1 / (road_id - 1) AS x FROM roads",  # fails only when its rows are computed
             "SELECT * FROM nowhere", "DROP VIEW roads", "SELECT * FROM roads;",
             Statement("SELECT road FROM roads WHERE road = :r", {"r": "b' OR 'a'='a"}, ("name",)),
             Statement("SELECT road FROM roads WHERE road = :r", {"r": "x' OR 'a'='a"})]
    results = run_statements(spark, tables, batch, continue_on_error=True, database="batchtest")
    got = [tuple(r) for r in batch_report(spark, results).collect()]
    assert got == [("query_1", "failed", None, None), ("query_2", "failed", None, None), ("query_3", "failed", None, None),
                   ("query_4", "done", ["road_id", "road"], 2), ("query_5", "done", ["name"], 1), ("query_6", "done", ["road"], 0)]
    assert spark.table("batchtest.query_5").first().name == "b' OR 'a'='a"
    assert not spark.catalog.tableExists("batchtest.query_1")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        run_statements(spark, tables, batch[:1], database="batchtest")


def test_default_batch_over_the_warehouse(spark, sf0001):
    got = {r.query_name: r for r in jobs.warehouse_sql_batch(spark, sf0001).collect()}
    assert [got[f"query_{i}"].status for i in range(1, 5)] == ["done", "done", "failed", "done"]
    assert got["query_1"].row_count == jobs.dim_road(spark, sf0001).count()
    assert got["query_2"].column_names == ["area", "deaths"] and got["query_4"].row_count == 0
