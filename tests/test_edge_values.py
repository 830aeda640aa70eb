"""Values that are rare in real releases, with their results written out, and jobs that stop part-way."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from roadmart.functions.columns import rate_per
from roadmart.operators.checks import row_violations
from roadmart.operators.releases import latest_row_per_key, monthly_deaths_on_time
from roadmart.plans import jobs
from roadmart.sources.sinks import read_csv_table, write_csv
from roadmart.streaming import merge
from roadmart.streaming.release_table import ReleaseTable

SHEET = "crash_id long, speed_limit string, release_ts timestamp, source_file string, row_num long"


def test_rates_round_only_once(spark):
    row = spark.createDataFrame([(1, 20_000_002), (1, 20_000_000), (-1, 20_000_000), (1, 0)], "n long, d long")
    got = [r[0] for r in row.select(rate_per(F.col("n"), F.col("d"), 100_000, 2)).collect()]
    assert got == [Decimal("0.00"), Decimal("0.01"), Decimal("-0.01"), None]


def test_csv_keeps_spaces_and_line_breaks(spark, tmp_path):
    rows = [(" Lga ",), ("two\nlines",), ('a "quoted", one',)]
    write_csv(spark.createDataFrame(rows, "name string"), f"{tmp_path}/out")
    assert sorted(tuple(r) for r in read_csv_table(spark, f"{tmp_path}/out").collect()) == sorted(rows)


def test_repeated_dimension_keys_count_a_fact_row_once(spark):
    fact = spark.createDataFrame([(1, 7, 1)], "fact_crash_id long, road_id long, crash_count int")
    others = {f"{c}_id": 1 for c in ("vehicle", "crash_type", "location", "date", "holiday")}
    fact = fact.withColumns({c: F.lit(v).cast("long") for c, v in others.items()}).withColumn("number_fatalities", F.lit(1))
    tables = {"fact_fatal_crash": fact, "dim_road": spark.createDataFrame([(7,), (7,), (7,)], "road_id long")}
    for c in others:
        tables[f"dim_{c[:-3]}"] = spark.createDataFrame([(1,), (1,)], f"{c} long")
    assert row_violations(tables, "fact_fatal_crash").count() == 1


def _sheet(spark, rows):
    return spark.createDataFrame([(i, s, dt.datetime(2020, m, 1), f"r{m}", n) for n, (i, s, m) in enumerate(rows, 1)], SHEET)


def test_month_stays_when_its_only_crash_moves(spark):
    rows = [(1, "2020", "1", "1", dt.datetime(2020, 1, 9), "a", 1), (1, "2020", "2", "1", dt.datetime(2020, 2, 9), "b", 1)]
    sheet = spark.createDataFrame(rows, "crash_id long, year string, month string, number_fatalities string, "
                                        "release_ts timestamp, source_file string, row_num long")
    got = {(r.year, r.month): (r.crashes, r.deaths) for r in monthly_deaths_on_time(sheet).collect()}
    assert got == {(2020, 1): (0, None), (2020, 2): (1, 1)}


@pytest.mark.parametrize("stop_at", range(1, 7))
@pytest.mark.parametrize("written", [False, True])
def test_merge_restarts_before_and_after_any_commit(spark, tmp_path, monkeypatch, stop_at, written):
    sheet = _sheet(spark, [(1, "50", 1), (2, "60", 1), (1, "70", 2), (3, "80", 3), (4, "90", 4)])
    log, calls = ReleaseTable._log, []

    def stopping(table, state):
        calls.append(state)
        if written:
            log(table, state)
        if len(calls) == stop_at:
            raise KeyboardInterrupt
        if not written:
            log(table, state)

    monkeypatch.setattr(ReleaseTable, "_log", stopping)
    with pytest.raises(KeyboardInterrupt):  # four releases and a merge after every second one are six commits
        merge.merge_releases(spark, sheet, f"{tmp_path}/t", merge_every=2)
    monkeypatch.setattr(ReleaseTable, "_log", log)
    got = merge.merge_releases(spark, sheet, f"{tmp_path}/t", merge_every=2)
    assert sorted((r.crash_id, r.speed_limit) for r in got.collect()) == [(1, "70"), (2, "60"), (3, "80"), (4, "90")]


def test_a_release_leaves_the_files_of_other_parts(spark, tmp_path):
    year = 10**13
    sheet = _sheet(spark, [(2020 * year + 1, "50", 1), (2021 * year + 1, "60", 1), (2021 * year + 1, "70", 2), (2021 * year + 2, "80", 2)])
    first, second = dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1)
    target = f"{tmp_path}/t"
    files = lambda: dict(ReleaseTable(spark, target, sheet.schema, latest_row_per_key).state.parts)
    merge.merge_releases(spark, sheet, target, releases=[second], merge_every=1)  # the later release first
    assert set(files()) == {"2021"}
    merge.merge_releases(spark, sheet, target, releases=[first], merge_every=1)
    before = files()
    got = merge.merge_releases(spark, sheet, target, merge_every=1)  # nothing is left to apply
    assert files() == before and set(before) == {"2020", "2021"}
    assert sorted(r.speed_limit for r in got.collect()) == ["50", "70", "80"]
    third = _sheet(spark, [(2020 * year + 1, None, 3)])
    assert merge.merge_releases(spark, third, target, merge_every=1).where("speed_limit is null").count() == 1
    assert files()["2021"] == before["2021"] and files()["2020"] != before["2020"]


def test_changed_inputs_are_another_build(spark, tmp_path):
    sheet = _sheet(spark, [(1, "50", 1)])
    sheet.write.parquet(f"{tmp_path}/crash_sheet.parquet")
    before = jobs._inputs(spark, str(tmp_path))
    sheet.write.mode("append").parquet(f"{tmp_path}/crash_sheet.parquet")
    assert jobs._inputs(spark, str(tmp_path)) != before
