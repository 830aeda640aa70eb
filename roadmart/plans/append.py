"""Appending batches to a published table, each whole or not at all.

A table that grows by batches is partitioned by the number of the load. A
batch is first written into a folder of its own and checked there. Adding that
folder to the table is one change of the catalog, so readers see all rows of a
batch or none, and a run that stops before it leaves only a folder that no
table names. Two loads at the same time cannot take the same number: the later
one fails and changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roadmart.operators.checks import PRIMARY_KEYS, row_violations
from roadmart.session import scratch_path
from roadmart.sources.sinks import nan_to_null
from roadmart.streaming.versions import remove_folder

#: The partition column that numbers the loads of a table.
LOAD = "load_no"


def create_growing_table(spark: SparkSession, table: str, like: DataFrame) -> None:
    """Replace the catalog table by an empty one with the columns of `like`, ready for batches."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in like.schema.fields)
    location = scratch_path(spark, "catalog-growing").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {table} ({columns}, {LOAD} INT) USING parquet PARTITIONED BY ({LOAD}) LOCATION '{location}'")


@dataclass(frozen=True)
class StagedBatch:
    """A batch in its own folder, with what its rows show when checked against the dimensions and each other."""

    folder: str
    rows: int
    violations: int
    least_key: int | None
    greatest_key: int | None


def stage_batch(batch: DataFrame, name: str, columns: Mapping[str, str], dims: Mapping[str, DataFrame]) -> StagedBatch:
    """Write the rows of `batch` for the warehouse table `name`, with columns taken by name, and check every row.

    A row violates the table's rules if its key is NULL or repeated in the
    batch, a reference has no row in `dims`, or a value breaks its declared
    type or length. NaN is stored as NULL. Columns missing from the batch, or
    unknown to the table, are an error.
    """
    if set(batch.columns) != set(columns):
        raise ValueError(f"{name} has the columns {sorted(columns)}, the batch has {sorted(batch.columns)}")
    flagged = row_violations({**dims, name: nan_to_null(batch)}, name)
    typed = [F.col(c).try_cast(kind).alias(c) for c, kind in columns.items()]
    key = F.col(PRIMARY_KEYS[name])
    seen = Observation()
    checked = flagged.select(*typed, F.coalesce("_bad", F.lit(False)).alias("_bad")).observe(
        seen, F.count(F.lit(1)).alias("rows"), F.count_if("_bad").alias("bad"), F.min(key).alias("least"), F.max(key).alias("greatest"))
    folder = scratch_path(batch.sparkSession, f"batch-{name}")
    checked.drop("_bad").write.mode("errorifexists").parquet(folder)
    found = seen.get
    return StagedBatch(folder, found["rows"], found["bad"], found["least"], found["greatest"])


def commit_batch(spark: SparkSession, table: str, name: str, staged: StagedBatch) -> bool:
    """Add a staged batch to the table, or refuse it and delete its folder.

    It is refused if one of its rows violates the table's rules or has a key
    that the table already holds. Only the keys within the batch's range are
    read from the table.
    """
    key = PRIMARY_KEYS[name]
    refused = staged.violations > 0
    if staged.rows and not refused:
        held = spark.table(table).where(F.col(key).between(staged.least_key, staged.greatest_key)).select(key)
        refused = not spark.read.parquet(staged.folder).select(key).join(held, key, "left_semi").isEmpty()
    if refused or not staged.rows:
        remove_folder(spark, staged.folder)
        return not refused
    loads = [int(r.partition.split("=")[1]) for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    location = staged.folder.replace("'", "\\'")
    spark.sql(f"ALTER TABLE {table} ADD PARTITION ({LOAD} = {max(loads, default=0) + 1}) LOCATION '{location}'")
    return True


def append_batches(spark: SparkSession, table: str, name: str, batches: Sequence[DataFrame], dims: Mapping[str, DataFrame],
                   parallel: int = 6) -> list[tuple[bool, int, int]]:
    """Offer the batches to the table in order; for each: whether it was appended, its rows and the table's rows afterwards.

    Writing and checking a batch against the dimensions does not depend on the
    other batches, so up to `parallel` batches are staged at a time.
    """
    columns = {f.name: f.dataType.simpleString() for f in spark.table(table).schema.fields if f.name != LOAD}
    results = []
    with ThreadPoolExecutor(parallel) as pool:
        for staged in pool.map(lambda batch: stage_batch(batch, name, columns, dims), batches):
            appended = commit_batch(spark, table, name, staged)
            results.append((appended, staged.rows, spark.table(table).count()))
    return results


def yearly_batches(fact: DataFrame, dates: DataFrame) -> list[tuple[int | None, DataFrame]]:
    """The rows of a fact cut by the year of their date, ascending; rows without a year come last.

    Date ids follow the calendar, so each batch names the range of its ids and
    reads only the parts of the fact's files that hold it.
    """
    years = dates.where("year is not null").select("date_id", "year")
    used = fact.groupBy("date_id").count().join(years, "date_id", "left")
    spans = used.groupBy("year").agg(F.min("date_id").alias("first"), F.max("date_id").alias("last")).collect()
    batches = []
    for year, first, last in sorted((tuple(s) for s in spans if s.year is not None)):
        ids = years.where(F.col("year") == year).select("date_id")
        batches.append((year, fact.where(F.col("date_id").between(first, last)).join(ids, "date_id", "left_semi")))
    if any(s.year is None for s in spans):
        batches.append((None, fact.join(years.select("date_id"), "date_id", "left_anti")))
    return batches
