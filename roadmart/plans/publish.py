"""Publishing the warehouse into typed catalog tables, and the report batch.

Parquet catalog tables cannot declare keys or references, so each table is
validated before it is written: rows that break the primary key, a reference
to a built dimension, or a declared type or length are counted, and a table
with any such row is rejected rather than loaded.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.operators.checks import row_violations
from roadmart.session import scratch_path
from roadmart.plans.warehouse import DIMENSIONS, FACTS

BIGINT_COLUMNS = ("number_fatalities", "crash_count", "fatality_count", "population_2023_lga", "population_2023_remoteness")
INT_COLUMNS = ("year", "month", "quarter", "age", "speed_limit", "dwelling_records")
BOOLEAN_COLUMNS = ("christmas_period", "easter_period")


def declared_types(df: DataFrame) -> DataFrame:
    """Cast every column to its declared warehouse type."""
    out = []
    for c in df.columns:
        if c.endswith("_id") or c in BIGINT_COLUMNS:
            out.append(F.col(c).cast("bigint").alias(c))
        elif c in INT_COLUMNS:
            out.append(F.col(c).cast("int").alias(c))
        elif c in BOOLEAN_COLUMNS:
            out.append(F.col(c).cast("boolean").alias(c))
        else:
            out.append(F.col(c).cast("string").alias(c))
    return df.select(*out)


def qualified(database: str | None, name: str) -> str:
    return f"`{database}`.`{name}`" if database else f"`{name}`"


def save_table(df: DataFrame, database: str | None, name: str) -> None:
    """Replace the catalog table `name` by `df`, stored in a new folder under the work folder.

    Each load gets its own location, so a table left by an earlier session is
    replaced in the catalog without writing into, or deleting, its old files.
    """
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {qualified(database, name)}")
    location = scratch_path(spark, f"catalog-{name}")
    df.write.mode("errorifexists").option("path", location).saveAsTable(qualified(database, name).replace("`", ""))


def publish_warehouse(spark: SparkSession, tables: Mapping[str, DataFrame], database: str | None = None) -> DataFrame:
    """Drop earlier tables (facts first), validate, then load dimensions before facts.

    Returns (table_name, status, violations, rows_loaded).
    """
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    order = list(DIMENSIONS) + list(FACTS)
    for name in reversed(order):
        spark.sql(f"DROP TABLE IF EXISTS {qualified(database, name)}")
    results = []
    for name in order:
        typed = declared_types(tables[name])
        flagged = row_violations(tables, name)
        violations = flagged.agg(F.count_if(F.col("_bad")).alias("n")).first()["n"]
        if violations == 0:
            save_table(typed, database, name)
            n = spark.table(qualified(database, name)).count()
            results.append((name, "loaded", 0, n))
        else:
            results.append((name, "rejected", int(violations), 0))
    return spark.createDataFrame(results, "table_name string, status string, violations bigint, rows_loaded bigint")


def run_report_suite(
    spark: SparkSession,
    reports: list[tuple[str, Callable[[], DataFrame]]],
    database: str | None = None,
) -> DataFrame:
    """Run the reports in order and write result i as table query_i; a failure stops the batch."""
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    results = []
    for i, (report, build) in enumerate(reports, start=1):
        name = f"query_{i}"
        save_table(build(), database, name)
        results.append((name, report, spark.table(qualified(database, name)).count()))
    return spark.createDataFrame(results, "query_name string, report string, row_count bigint")
