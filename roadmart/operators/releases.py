"""Release handling: the sheets stack monthly releases, and a crash can be
re-issued or corrected by later releases.

The current version of a key is chosen with a single shuffle on the key. The
choice of a row inside one key is a min-by over a sort key, which aggregates
partially before the shuffle, so copies and old versions collapse map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadmart.functions.columns import months_since_crash

SOURCE_ORDER = ("source_file", "row_num")


def _newest_first_key(ts_col: str, order: Sequence[str]) -> Column:
    """A sort key whose minimum is the newest release, then the first row in source order."""
    return F.struct((-F.unix_micros(F.col(ts_col))).alias("_neg_ts"), *[F.col(c) for c in order])


def is_stored(df: DataFrame) -> bool:
    """Whether the rows come straight from Parquet files, filtered or projected at most, and so have a place there."""
    try:
        return bool(df.select("_metadata.file_path", "_metadata.row_index").columns)
    except AnalysisException:
        return False


def _with_place(table: DataFrame, *columns: str) -> DataFrame:
    """Columns of a Parquet table and where each row is stored: a 64-bit hash of the file's path, and the row in the file."""
    return table.select(*columns, F.xxhash64("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))


def _by_place(table: DataFrame, places: DataFrame, keep: bool) -> DataFrame:
    """Only the rows of the Parquet table that are stored at `places` (_file, _place), or all others.

    The places are marked as bits, 64 rows to a word and 64 words to a row of
    the marks. They are broadcast, as they take a few bits per row of the
    table, and no row of the table itself is moved.
    """
    words = places.groupBy("_file", F.expr("_place div 64").alias("_word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(_place % 64 as int)))").alias("_bits"))
    marks = words.groupBy("_file", F.expr("_word div 64").alias("_block")).agg(
        F.map_from_entries(F.collect_list(F.struct(F.expr("_word % 64"), "_bits"))).alias("_marks"))
    placed = _with_place(table, *table.columns).withColumn("_block", F.expr("_place div 4096"))
    bit = F.coalesce(F.expr("getbit(try_element_at(_marks, _place div 64 % 64), cast(_place % 64 as int))"), F.lit(0))
    return placed.join(F.broadcast(marks), ["_file", "_block"], "left").where(bit == int(keep)).select(*table.columns)


def latest_row_per_key(
    df: DataFrame, key: str = "crash_id", ts_col: str = "release_ts", order: Sequence[str] = SOURCE_ORDER, stored: bool = False
) -> DataFrame:
    """One row per key: the row of the newest release, first in source order on ties.

    The whole row is taken from that release, so a later NULL replaces an
    earlier value. The result does not depend on partitioning or file order.

    With `stored`, `df` holds rows of a Parquet table, each at most once. The
    replaced rows are then found by their keys alone and left out where they
    are stored, so that whole rows are neither moved nor sorted.
    """
    if stored:
        newest_first = Window.partitionBy(key).orderBy(F.col(ts_col).desc_nulls_first(), *order, "_file", "_place")
        ranked = _with_place(df, key, ts_col, *order).withColumn("_rank", F.row_number().over(newest_first))
        return _by_place(df, ranked.where("_rank > 1"), keep=False)
    cols = df.columns
    picked = df.groupBy(key).agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), _newest_first_key(ts_col, order)).alias("_row")
    )
    return picked.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def latest_release_rows(df: DataFrame, key: str = "crash_id", ts_col: str = "release_ts", stored: bool = False) -> DataFrame:
    """Every row of each key's newest release; identical rows stay separate.

    The newest release per key is a hash aggregate (combined map-side), and
    the rows are kept by an equi-join on (key, release). A key with a very
    large number of rows is then a skewed join partition, which adaptive
    execution splits, instead of one window partition that a single task sorts.
    The keys are joined by hash and never broadcast: there is one per crash, which
    the planner takes for few bytes because the sheets' files are so compact.

    With `stored`, `df` holds rows of a Parquet table, each at most once, and
    only keys are moved, as in `latest_row_per_key`.
    """
    newest = df.groupBy(key).agg(F.max(ts_col).alias("_newest_ts")).withColumnRenamed(key, "_newest_key")
    if stored:
        placed, older = _with_place(df, key, ts_col), F.col(ts_col) < F.col("_newest_ts")
        replaced = placed.join(newest.hint("shuffle_hash"), (F.col(key) == F.col("_newest_key")) & older)
        return _by_place(df.where(F.col(key).isNotNull() & F.col(ts_col).isNotNull()), replaced, keep=False)
    cond = (df[key] == newest["_newest_key"]) & (df[ts_col] == newest["_newest_ts"])
    return df.join(newest.hint("shuffle_hash"), cond, "left_semi")


def snapshot_as_of(df: DataFrame, as_of: Column, key: str = "crash_id", ts_col: str = "release_ts") -> DataFrame:
    """The current version of each key among the releases published at or before `as_of`."""
    return latest_row_per_key(df.where(F.col(ts_col) <= as_of), key, ts_col)


def late_rows(sheet: DataFrame, max_months: int = 12) -> DataFrame:
    """Rows published more than `max_months` after the crash month (release month in UTC)."""
    year = F.col("year").try_cast("int")
    month = F.col("month").try_cast("int")
    lateness = months_since_crash(F.col("release_ts"), year, month)
    return (
        sheet.select(
            "source_file", "row_num", "crash_id", year.alias("year"), month.alias("month"), "release_ts",
            lateness.alias("months_late"),
        )
        .where(F.col("year").isNotNull() & F.col("month").isNotNull() & (F.col("months_late") > max_months))
    )


def _reissued(sheet: DataFrame, key: str) -> DataFrame:
    """The rows of the keys that occur in more than one release of a sheet stored as Parquet."""
    placed = _with_place(sheet, key, "release_ts")
    same = (F.min("release_ts").eqNullSafe(F.max("release_ts"))) & F.count("release_ts").isin(F.lit(0), F.count(F.lit(1)))
    keys = placed.groupBy(F.col(key).alias("_key")).agg(same.alias("_once")).where("not _once").hint("shuffle_hash")
    return _by_place(sheet, placed.join(keys, F.col(key).eqNullSafe(F.col("_key"))), keep=True)


def release_changes(sheet: DataFrame, data_columns: Sequence[str], key: str = "crash_id", stored: bool = False) -> DataFrame:
    """Column-level change log between consecutive versions of each key.

    A version is the key's first row (in source order) of one release. For
    every version after the first, one row per data column whose text differs
    from the previous version, NULL-safely.

    With `stored`, the sheet holds rows of a Parquet table, and those of keys
    that only one release holds are left out before any row is moved.
    """
    sheet = _reissued(sheet, key) if stored else sheet
    first_of_release = sheet.groupBy(key, "release_ts").agg(
        F.min_by(F.struct(*[F.col(c) for c in data_columns]), F.struct(*[F.col(c) for c in SOURCE_ORDER])).alias("v")
    )
    ordered = Window.partitionBy(key).orderBy("release_ts")
    with_prev = first_of_release.withColumn("prev", F.lag("v").over(ordered)).where(F.col("prev").isNotNull())
    changes = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"prev.{c}").alias("old_value"),
            F.col(f"v.{c}").alias("new_value"),
        )
        for c in data_columns
    ])
    return (
        with_prev.select(key, "release_ts", F.inline(changes))
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def death_toll_revisions(sheet: DataFrame) -> DataFrame:
    """How every crash year's crashes and deaths changed with each release, and what they were after it.

    Each version of a crash adds its deaths to its year at the release that
    issues it, and takes away what the version before had added. The sums of
    these entries per release and year are the changes, and their running sums
    the figures after each release, so the sheet is read once however many
    releases it holds. A crash has at most one version per release: that bounds
    the rows that are put in order for one crash.

    Only years and death counts written in digits count: a crash without such a
    year is in no year, and another death count adds 0.
    """
    in_digits = lambda c: F.when(F.col(c).rlike("^[0-9]+\\z"), F.col(c))
    entries = sheet.select("crash_id", "release_ts", *SOURCE_ORDER, in_digits("year").try_cast("int").alias("year"),
                           F.coalesce(in_digits("number_fatalities").try_cast("bigint"), F.lit(0)).alias("deaths"))
    versions = entries.groupBy("crash_id", "release_ts").agg(
        F.min_by(F.struct("year", "deaths"), F.struct(*SOURCE_ORDER)).alias("now"))
    before = F.lag("now").over(Window.partitionBy("crash_id").orderBy("release_ts"))
    signed = versions.withColumn("before", before).where(~F.col("now").eqNullSafe(F.col("before"))).select(
        "release_ts", F.inline(F.array(
            F.struct(F.col("now.year").alias("year"), F.lit(1).alias("crashes"), F.col("now.deaths").alias("deaths")),
            F.struct(F.col("before.year").alias("year"), F.lit(-1).alias("crashes"), (-F.col("before.deaths")).alias("deaths")))))
    changes = signed.where("year is not null").groupBy("release_ts", "year").agg(
        F.sum("crashes").alias("crashes_change"), F.sum("deaths").alias("deaths_change"))
    so_far = Window.partitionBy("year").orderBy("release_ts")
    return changes.where("crashes_change != 0 or deaths_change != 0").select(
        "release_ts", "year", F.sum("crashes_change").over(so_far).alias("crashes"),
        F.sum("deaths_change").over(so_far).alias("deaths"), "crashes_change", "deaths_change")


def monthly_deaths_on_time(sheet: DataFrame, max_lateness: int = 3) -> DataFrame:
    """Deaths per crash month from rows that arrived within `max_lateness` months.

    Among on-time rows each crash keeps its newest version; late rows are only
    counted, as a streaming watermark of that delay would drop them.
    """
    year = F.col("year").try_cast("int")
    month = F.col("month").try_cast("int")
    rows = sheet.withColumn("_y", year).withColumn("_m", month).where(F.col("_y").isNotNull() & F.col("_m").isNotNull())
    rows = rows.withColumn("_late", months_since_crash(F.col("release_ts"), F.col("_y"), F.col("_m")) > max_lateness)
    on_time = latest_row_per_key(rows.where(~F.col("_late")).select("crash_id", "_y", "_m", "number_fatalities",
                                                                      "release_ts", *SOURCE_ORDER))
    kept = on_time.groupBy(F.col("_y").alias("year"), F.col("_m").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("crashes"),
        F.sum(F.col("number_fatalities").try_cast("int")).cast("bigint").alias("deaths"))
    late = rows.where(F.col("_late")).groupBy(F.col("_y").alias("year"), F.col("_m").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("late_rows"))
    # A month whose crashes were all moved elsewhere by later releases still has its row.
    months = rows.select(F.col("_y").alias("year"), F.col("_m").alias("month")).distinct()
    joined = months.join(kept, ["year", "month"], "left").join(late, ["year", "month"], "left")
    return joined.select("year", "month", F.coalesce("crashes", F.lit(0)).cast("bigint").alias("crashes"), "deaths",
                         F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"))
