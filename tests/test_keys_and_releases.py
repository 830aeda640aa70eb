"""Surrogate keys and release handling under different partitionings."""

import datetime as dt

from pyspark.sql import functions as F

from roadmart.operators.keys import number_by_first_seen, number_rows_in_order
from roadmart.operators.releases import latest_release_rows, latest_row_per_key, release_changes


def test_first_seen_keys_ignore_partitioning(spark):
    rows = [("b", 2, "Night"), ("a", 5, "Day"), ("a", 1, "Night"), ("c", 1, None), ("a", 9, None)]
    df = spark.createDataFrame(rows, "source_file string, row_num bigint, time_of_day string")
    for parts in (1, 3, 7):
        got = {r["time_of_day"]: r["time_of_day_id"] for r in
               number_by_first_seen(df.repartition(parts), ["time_of_day"], "time_of_day_id").collect()}
        assert got == {"Night": 1, "Day": 2, None: 3}


def test_row_sequence_spans_blocks_and_files(spark):
    rows = [(f"f{f}", r) for f in range(3) for r in range(1, 40)]
    df = spark.createDataFrame(rows, "source_file string, row_num bigint").where(F.col("row_num") % 4 != 0)
    out = number_rows_in_order(df.repartition(5), "seq", block_rows=7).orderBy("source_file", "row_num").collect()
    assert [r["seq"] for r in out] == list(range(1, len(out) + 1))


def test_latest_versions(spark):
    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1)
    rows = [
        (1, "a", t1, "f1", 1), (1, "b", t2, "f2", 5), (1, None, t2, "f2", 3),
        (2, "x", t1, "f1", 2), (2, "x", t1, "f1", 4),
    ]
    df = spark.createDataFrame(rows, "crash_id bigint, v string, release_ts timestamp, source_file string, row_num bigint")
    cur = {r["crash_id"]: (r["v"], r["row_num"]) for r in latest_row_per_key(df.repartition(3)).collect()}
    assert cur == {1: (None, 3), 2: ("x", 2)}
    rows_of_latest = sorted((r["crash_id"], r["row_num"]) for r in latest_release_rows(df).collect())
    assert rows_of_latest == [(1, 3), (1, 5), (2, 2), (2, 4)]
    changes = [(r["crash_id"], r["column_name"], r["old_value"], r["new_value"])
               for r in release_changes(df, ["v"]).collect()]
    assert changes == [(1, "v", "a", None)]
