"""Incremental upsert of sheet releases into a current table, one release at a time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.operators.releases import latest_row_per_key
from roadmart.streaming.release_table import MERGE_EVERY, ReleaseTable


def merge_releases(spark: SparkSession, sheet: DataFrame, target: str, releases: Sequence | None = None,
                   key: str = "crash_id", merge_every: int = MERGE_EVERY) -> DataFrame:
    """Apply every release of `sheet` that the table in `target` does not hold yet, and return the table.

    `releases` limits the run to some release instants (the others wait for a
    later run). The rows of all new releases are written first, in one job.
    Then the releases are applied in order, each by a log entry of its own: a
    run that stops has applied some releases whole and the others not at all,
    and the next run goes on from there. Releases may also arrive out of order,
    because the newest release of a crash wins whenever it was applied.
    """
    table = ReleaseTable(spark, target, sheet.schema, lambda rows: latest_row_per_key(rows, key, stored=True), key,
                         merge_every=merge_every)
    known = sheet.select("release_ts", F.unix_micros("release_ts").cast("string").alias("step")).distinct()
    if releases is not None:
        known = known.where(F.col("release_ts").isin(list(releases)))
    pending = {r.step: r.release_ts for r in known.collect() if r.step not in table.state.steps}
    if pending:
        staged = table.stage(sheet, pending, "release_ts")
        for step in sorted(staged, key=int):
            table.apply(step, staged[step])
    return table.current()
