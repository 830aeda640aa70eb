"""Round trips of the CSV sinks and readers, the report-line reader, and SQL over the warehouse."""

import os
import tempfile

from roadmart.plans.query import query_warehouse, run_statements
from roadmart.sources.lookups import dwelling_lookup, read_report_lines
from roadmart.sources.sinks import append_table, export_tables, nan_to_null, read_csv_table, read_csv_tables


def test_export_round_trip_keeps_text(spark):
    df = spark.createDataFrame(
        [(2, 'He said "hi", then left', True, None), (1, "plain", False, 7), (3, None, None, 10)],
        "id bigint, note string, flag boolean, n int")
    folder = os.path.join(tempfile.mkdtemp(prefix="run-export-"), "out")
    empty = spark.createDataFrame([], "id bigint")
    counts = {r["table_name"]: r["rows_written"] for r in export_tables({"t": df, "e": empty}, folder, limit=2).collect()}
    assert counts == {"t": 2, "e": 0}
    assert not os.path.exists(os.path.join(folder, "e"))
    back = sorted(tuple(r) for r in read_csv_table(spark, os.path.join(folder, "t")).collect())
    assert back == [("1", "plain", "False", "7"), ("2", 'He said "hi", then left', "True", None)]
    raw = "".join(open(os.path.join(folder, "t", f)).read() for f in os.listdir(os.path.join(folder, "t"))
                  if f.endswith(".csv"))
    assert '"He said ""hi"", then left"' in raw and raw.splitlines()[0] == "id,note,flag,n"


def test_bom_header_is_dropped(spark):
    folder = tempfile.mkdtemp(prefix="run-csv-")
    os.makedirs(os.path.join(folder, "rates"))
    with open(os.path.join(folder, "rates", "part.csv"), "w", encoding="utf-8") as fh:
        fh.write("\ufeffstate,rate\nNSW,10.43\n")
    tables = read_csv_tables(spark, folder, ["rates"])
    assert tables["rates"].columns == ["state", "rate"]


def test_report_lines_feed_the_dwelling_parser(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-lines-"), "dwellings.csv")
    lines = ["preamble"] * 11 + ['"Ash Shire",120,', '" Bay  Council ",7,', '"Empty",,', '"Total",127,', '"After",1,']
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines))
    got = sorted(tuple(r) for r in dwelling_lookup(read_report_lines(spark, path)).collect())
    assert got == [("Ash Shire", 120), ("Bay  Council", 7)]


def test_sql_with_parameters_and_batches(spark):
    t = {"dim_time": spark.createDataFrame([(1, "Night"), (2, "Day")], "time_of_day_id bigint, time_of_day string")}
    got = query_warehouse(spark, t, "SELECT time_of_day FROM dim_time WHERE time_of_day_id = :k", {"k": 2}, ["t"])
    assert got.columns == ["t"] and [r[0] for r in got.collect()] == ["Day"]
    out = run_statements(spark, t, ["SELECT count(*) FROM dim_time", "SELECT nope FROM dim_time"], continue_on_error=True)
    assert out["query_1"].first()[0] == 2 and out["query_2"] is None


def test_append_turns_nan_into_null(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS appendtest")
    spark.sql("DROP TABLE IF EXISTS appendtest.vals")
    spark.sql("CREATE TABLE appendtest.vals (k string, v double) USING parquet")
    append_table(spark.createDataFrame([("a", float("nan")), ("b", 1.5)], "k string, v double"), "appendtest.vals")
    got = dict(tuple(r) for r in spark.table("appendtest.vals").collect())
    assert got["a"] is None and got["b"] == 1.5
    assert nan_to_null(spark.createDataFrame([(float("nan"),)], "v double")).first()[0] is None
