"""Current rows of a sheet stored as Parquet are chosen by their keys, where they are stored."""

import pytest
from pyspark.sql import functions as F

from roadmart.operators.releases import latest_release_rows, latest_row_per_key, release_changes
from roadmart.plans import jobs, warehouse


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture
def sheet(spark, tmp_path):
    """Made-up rows: crashes issued up to three times, some rows twice, in files of more than 4,096 rows."""
    n = F.col("id")
    rows = spark.range(30_000).select(
        (n % 11_000).alias("crash_id"), F.when(n % 7 != 0, (n % 5).cast("string")).alias("state"),
        F.timestamp_seconds(n % 3 * 86_400).alias("release_ts"), F.concat(F.lit("f"), n % 3).alias("source_file"), n.alias("row_num"))
    rows.union(rows.where("row_num % 10 = 0")).repartition(3).write.parquet(f"{tmp_path}/sheet")
    return spark.read.parquet(f"{tmp_path}/sheet")


@pytest.mark.parametrize("operator", [latest_row_per_key, latest_release_rows, lambda df, **how: release_changes(df, ["state"], **how)])
def test_stored_rows_give_the_same_result(sheet, operator):
    found, expected = operator(sheet, stored=True), operator(sheet)
    assert 0 < expected.count() == found.count()
    assert found.exceptAll(expected).count() == 0


def test_current_crashes_are_chosen_without_moving_their_texts(spark, sf0001):
    assert "min_by" not in plan(jobs.crash_current(spark, sf0001))


def test_current_fatalities_are_chosen_without_moving_their_texts(spark, sf0001):
    assert "LeftSemi" not in plan(jobs.fatality_current(spark, sf0001))


def test_release_changes_move_only_reissued_crashes(spark, sf0001):
    assert "getbit" in plan(jobs.release_changes(spark, sf0001))


def test_area_names_are_matched_without_moving_whole_crashes(spark, sf0001):
    assert "min_by" not in plan(jobs.area_name_crosswalk(spark, sf0001))


def test_the_build_chooses_current_rows_by_their_keys(spark, sf0001, monkeypatch):
    chosen = []
    for name in ("latest_row_per_key", "latest_release_rows"):
        operator = getattr(warehouse, name)
        monkeypatch.setattr(warehouse, name, lambda *a, f=operator, **how: chosen.append(f(*a, **how)) or chosen[-1])
    monkeypatch.setattr(jobs, "_BUILDS", {})
    assert jobs.warehouse_build(spark, sf0001).count() == 10
    assert len(chosen) == 2 and all("getbit" in plan(rows) for rows in chosen)


@pytest.mark.parametrize("report", [jobs.report_state_rate, jobs.state_rate_by_year])
def test_rates_by_state_need_no_fatality_sheet(spark, sf0001, monkeypatch, report):
    expected = report(spark, sf0001).collect()
    for name in ("_BUILDS", "_SHEETS"):
        monkeypatch.setattr(jobs, name, {})
    monkeypatch.setattr(jobs, "build_warehouse", None)
    monkeypatch.setattr(jobs, "fatality_current", None)
    assert sorted(report(spark, sf0001).collect(), key=str) == sorted(expected, key=str)
