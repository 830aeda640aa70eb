"""Surrogate keys that are reproducible under any partitioning.

* `number_by_first_seen` numbers the distinct tuples of a table 1..n by the
  source position of their first row. The distinct tuples are found with a
  partial (map-side) aggregate; only the reduced rows, whose number is bounded
  by the attribute domain rather than the data, are numbered in one window.
* `number_in_sort_order` numbers distinct tuples in a stated sort order.
* `number_rows_in_order` gives every row of a large table its 1-based position
  in source order without a single-partition window: rows are cut into blocks
  of the source order, block sizes become offsets, and rows are ranked inside
  their block only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadmart.operators.joins import broadcast_if_small

SOURCE_ORDER = ("source_file", "row_num")


def number_by_first_seen(
    df: DataFrame, keys: Sequence[str], id_col: str, order: Sequence[str] = SOURCE_ORDER
) -> DataFrame:
    """Distinct `keys` tuples with ids 1..n by first appearance; NULL equals NULL."""
    first_file, first_row = order
    # Two steps keep both aggregates on fixed-width buffers (hash aggregation):
    # the first row per tuple and file, then the first file per tuple.
    per_file = df.groupBy(*keys, first_file).agg(F.min(first_row).alias("_row"))
    firsts = per_file.groupBy(*keys).agg(F.min(F.struct(first_file, "_row")).alias("_first"))
    numbered = firsts.withColumn(id_col, F.row_number().over(Window.orderBy("_first")).cast("bigint"))
    return numbered.select(id_col, *keys)


def number_in_sort_order(df: DataFrame, keys: Sequence[str], id_col: str, sort: Sequence[Column]) -> DataFrame:
    """Distinct `keys` tuples with ids 1..n in the given sort order (state null placement in `sort`)."""
    distinct = df.select(*keys).distinct()
    numbered = distinct.withColumn(id_col, F.row_number().over(Window.orderBy(*sort)).cast("bigint"))
    return numbered.select(id_col, *keys)


def number_rows_in_order(
    df: DataFrame,
    id_col: str,
    file_col: str = "source_file",
    row_col: str = "row_num",
    block_rows: int = 1 << 20,
    broadcast_rows: int = 200_000,
    places: DataFrame | None = None,
) -> DataFrame:
    """Add `id_col`: the 1-based position of each row in (file_col, row_col) order.

    (file_col, row_col) must be unique. Each window partition holds at most
    `block_rows` rows, so one huge source file is spread over many tasks.
    `places` may name a cheaper table with the same rows' file_col and row_col,
    from which the blocks are then counted.
    """
    block = F.floor(F.col(row_col) / F.lit(block_rows)).alias("_blk")
    blocked = df.select("*", block)
    sizes = (df if places is None else places).groupBy(file_col, block).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(file_col, "_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(file_col, "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.row_number().over(Window.partitionBy(file_col, "_blk").orderBy(row_col))
    ranked = blocked.withColumn("_local", local)
    joined = ranked.join(broadcast_if_small(offsets, broadcast_rows), [file_col, "_blk"], "inner")
    return joined.withColumn(id_col, (F.col("_off") + F.col("_local")).cast("bigint")).drop("_blk", "_off", "_local")
