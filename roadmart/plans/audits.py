"""Audits that reconcile the sheets, the lookups and the two facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orphan_fatalities(fatality_current: DataFrame, crash_sheet: DataFrame) -> DataFrame:
    """Crash ids with current fatality rows that no crash-sheet row (any release) has."""
    known = crash_sheet.select("crash_id").distinct()
    return (
        fatality_current.join(known, "crash_id", "left_anti")
        .groupBy("crash_id").agg(F.count(F.lit(1)).cast("bigint").alias("fatality_rows"))
    )


def fatality_count_mismatch(clean_crashes: DataFrame, clean_fatalities: DataFrame) -> DataFrame:
    """Clean crashes whose stated death count is NULL or differs from their clean fatality rows."""
    counted = clean_fatalities.groupBy("crash_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = clean_crashes.select("crash_id", "number_fatalities").join(counted, "crash_id", "left")
    rows = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return joined.select("crash_id", F.col("number_fatalities").cast("int"), rows.alias("fatality_rows")).where(
        F.col("number_fatalities").isNull() | (F.col("number_fatalities") != F.col("fatality_rows")))


def lga_population_unmatched(dim_location: DataFrame, clean_crashes: DataFrame) -> DataFrame:
    """(state, LGA) pairs of the location dimension that found no population row, with their crashes."""
    pairs = (
        dim_location.where(F.col("lga_name") != "Unknown")
        .groupBy("state", "lga_name")
        .agg(F.count("population_2023_lga").alias("_pop"), (F.count("dwelling_records") > 0).alias("has_dwellings"))
        .where(F.col("_pop") == 0)
    )
    crashes = clean_crashes.groupBy("state", F.col("national_lga_name_2021").alias("lga_name")).agg(
        F.count(F.lit(1)).alias("crashes"))
    c = crashes.select(F.col("state").alias("_s"), F.col("lga_name").alias("_l"), "crashes")
    joined = pairs.join(c, pairs["state"].eqNullSafe(c["_s"]) & (pairs["lga_name"] == c["_l"]), "left")
    return joined.select("state", "lga_name", F.coalesce(F.col("crashes"), F.lit(0)).cast("bigint").alias("crashes"),
                         "has_dwellings")
