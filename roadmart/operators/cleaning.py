"""Cleaning of the current crash and fatality rows.

The rules run in a fixed order, because the order changes the result:
(1) drop columns that hold no value at all; (2) null exact sentinel cells;
(3) normalise the vehicle and holiday flags; (4) make the speed numeric;
(5) drop rows missing a required field; (6) fill missing locations (and
person fields) with 'Unknown'; (7) recompute the day type from the weekday
name. Every rule is a column expression over the row itself, so cleaning is a
single narrow projection and filter; only rule 1 needs one aggregate pass.
"""

from __future__ import annotations

from collections.abc import Sequence
import re
from functools import reduce
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.session import fit_generated_methods
from roadmart.sources.sheets import RELEASE_COLUMNS

# Cell texts that mean "no value" anywhere in a sheet (exact, case-sensitive).
SENTINELS = ("Unknown", "nan", "-9")
# Weekday names that make a weekday and those that make a weekend.
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday")
WEEKEND_NAMES = ("Saturday", "Sunday")
VEHICLE_FLAGS = ("bus_involvement", "heavy_rigid_truck_involvement", "articulated_truck_involvement")
HOLIDAY_FLAGS = ("christmas_period", "easter_period")
LOCATION_FILL = ("national_lga_name_2021", "sa4_name_2021", "national_remoteness_areas")


@dataclass(frozen=True)
class CleaningRules:
    """Which columns each cleaning rule touches, for one kind of sheet."""

    column_sentinels: tuple[tuple[str, str], ...] = ()
    sentinels: tuple[str, ...] = SENTINELS
    vehicle_flags: tuple[str, ...] = VEHICLE_FLAGS
    holiday_flags: tuple[str, ...] = HOLIDAY_FLAGS
    speed_column: str = "speed_limit"
    speed_rewrites: tuple[tuple[str, str], ...] = (("<40", "40"),)
    integer_columns: tuple[str, ...] = ("year", "month", "number_fatalities")
    required: tuple[str, ...] = ("speed_limit", "time_of_day")
    fill_unknown: tuple[str, ...] = LOCATION_FILL
    day_name_column: str = "dayweek"
    day_type_column: str = "day_of_week"
    untouched: tuple[str, ...] = ("crash_id",) + RELEASE_COLUMNS


CRASH_RULES = CleaningRules()

FATALITY_RULES = CleaningRules(
    column_sentinels=(("road_user", "Other/-9"),),
    integer_columns=("year", "month", "age"),
    required=("speed_limit", "age", "time_of_day"),
    fill_unknown=LOCATION_FILL + ("gender", "road_user"),
)


def empty_columns(df: DataFrame) -> list[str]:
    """Columns with no non-NULL value, found with one aggregate pass.

    An empty input makes every column empty.
    """
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns]).first()
    return [c for c in df.columns if counts is None or not counts[c]]


def empty_columns_frame(df: DataFrame, source: str) -> DataFrame:
    """The empty columns as rows (source, column_name), computed in one aggregate."""
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n")) for c in df.columns])
    return (
        counts.select(F.inline(pairs))
        .where(F.col("n") == 0)
        .select(F.lit(source).alias("source"), "column_name")
    )


class _Stages:
    """The rules as stacked projections.

    Each layer reads the previous layer's columns, so no rule repeats the
    expression of an earlier one; the optimizer keeps layers apart wherever
    merging them would duplicate work.
    """

    def __init__(self, columns: Sequence[str], rules: CleaningRules):
        self.rules = rules
        self.columns = list(columns)
        self.present = set(columns)
        self.text = [c for c in columns if c not in rules.untouched]

    def after_column_sentinel(self, c: str) -> Column:
        col = F.col(c)
        for name, token in self.rules.column_sentinels:
            if name == c:
                col = F.when(col != token, col)
        return col

    def nulled(self, df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Rule 2 (after the column-specific sentinels): exact sentinel cells become NULL.

        `carry` columns pass through unchanged.
        """
        out = []
        for c in self.columns:
            col = self.after_column_sentinel(c)
            if c in self.text:
                col = F.when(~col.isin(*self.rules.sentinels), col)
            out.append(col.alias(c))
        return df.select(*out, *carry)

    def typed(self, nulled: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Rules 3-4 and the integer casts, over rule-2 values; `carry` columns pass through."""
        r = self.rules
        out = []
        for c in self.columns:
            col = F.col(c)
            if c in r.vehicle_flags:
                col = F.when(col == "Yes", "True").when(col == "No", "False").when(col.isNull(), "Unknown")
            elif c in r.holiday_flags:
                col = F.when(col == "Yes", F.lit(True)).when(col == "No", F.lit(False))
            elif c == r.speed_column:
                for old, new in r.speed_rewrites:
                    col = F.when(col == old, new).otherwise(col)
                # A cast alone also reads type suffixes, as in "60d".
                col = F.when(col.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), col).try_cast("double")
            elif c in r.integer_columns:
                col = col.try_cast("int")
            out.append(col.alias(c))
        staged = nulled.select(*out, *carry)
        if r.speed_column in self.present:
            num = F.col(r.speed_column)
            ok = ~F.isnan(num) & (F.abs(num) < F.lit(2.0**31))
            staged = staged.withColumn(r.speed_column, F.when(ok, num).try_cast("int"))
        return staged

    def required_present(self) -> list[str]:
        return [c for c in self.rules.required if c in self.present]

    def reason(self) -> Column:
        """The first required column that is NULL after rules 2-4, else NULL."""
        expr = None
        for c in self.required_present():
            cond = F.col(c).isNull()
            expr = F.when(cond, c) if expr is None else expr.when(cond, c)
        return expr if expr is not None else F.lit(None).cast("string")

    def day_type(self) -> Column:
        name = F.col(self.rules.day_name_column)
        return F.when(name.isin(*WEEKDAY_NAMES), "Weekday").when(name.isin(*WEEKEND_NAMES), "Weekend")


def _staged(df: DataFrame, rules: CleaningRules, drop: Sequence[str]) -> tuple[DataFrame, _Stages]:
    kept = df.drop(*drop)
    st = _Stages(kept.columns, rules)
    staged = st.typed(st.nulled(kept)).withColumn("_reason", st.reason())
    return staged, st


def clean_records(df: DataFrame, rules: CleaningRules, drop: Sequence[str] | None = None) -> DataFrame:
    """Rules 1-7 over the current rows of one sheet.

    `drop` lists the empty columns (rule 1); when omitted they are found with
    one aggregate pass over `df`.
    """
    fit_generated_methods(df.sparkSession)
    if drop is None:
        drop = empty_columns(df)
    kept_cols = df.drop(*drop)
    st = _Stages(kept_cols.columns, rules)
    typed = st.typed(st.nulled(kept_cols))
    required = [F.col(c).isNotNull() for c in st.required_present()]
    kept = typed.where(reduce(lambda a, b: a & b, required)) if required else typed
    out = []
    for c in kept.columns:
        col = F.col(c)
        if c in rules.fill_unknown:
            col = F.coalesce(col, F.lit("Unknown"))
        if c == rules.day_type_column and rules.day_name_column in st.present:
            col = st.day_type()
        out.append(col.alias(c))
    return kept.select(*out)


def cleaning_rejects(df: DataFrame, rules: CleaningRules, source: str, drop: Sequence[str] | None = None) -> DataFrame:
    """The rows that cleaning drops, each with the first required field found missing."""
    if drop is None:
        drop = empty_columns(df)
    staged, _ = _staged(df, rules, drop)
    return staged.where(F.col("_reason").isNotNull()).select(
        F.lit(source).alias("source"), "source_file", "row_num", "crash_id", F.col("_reason").alias("reason")
    )


def cleaning_audit(df: DataFrame, rules: CleaningRules, source: str, drop: Sequence[str] | None = None) -> DataFrame:
    """What each rule changed, as rows (source, step, column_name, n) with n > 0.

    All counts come from one aggregate over the input. Nulling and speed
    correction count every input row; later steps count only rows that reach them.
    """
    if drop is None:
        drop = empty_columns(df)
    kept = df.drop(*drop)
    st = _Stages(kept.columns, rules)
    # Indicators of the early rules, taken from the raw cells.
    early: list[tuple[str, str, Column]] = []
    for name, token in rules.column_sentinels:
        if name in st.present:
            early.append(("road_user_other" if name == "road_user" else "column_sentinel", name, F.col(name) == token))
    for c in st.text:
        early.append(("sentinel_null", c, st.after_column_sentinel(c).isin(*rules.sentinels)))
    if rules.speed_column in st.present:
        for old, _ in rules.speed_rewrites:
            early.append(("speed_corrected", rules.speed_column, F.col(rules.speed_column) == old))
    carried = [f"_e{i}" for i in range(len(early))]
    flags = kept.select(
        *kept.columns, *[F.coalesce(cond, F.lit(False)).alias(n) for n, (_, _, cond) in zip(carried, early)])
    typed = st.typed(st.nulled(flags, carried), carried)
    # Indicators of the later rules, over typed values of rows that reach each rule.
    late: list[tuple[str, str, Column]] = []
    survived = F.lit(True)
    for c in st.required_present():
        missing = F.col(c).isNull()
        late.append(("rows_removed", c, survived & missing))
        survived = survived & ~missing
    for c in rules.fill_unknown:
        if c in st.present:
            late.append(("filled_unknown", c, survived & F.col(c).isNull()))
    if rules.day_type_column in st.present and rules.day_name_column in st.present:
        late.append(("day_type_changed", rules.day_type_column,
                     survived & ~F.col(rules.day_type_column).eqNullSafe(st.day_type())))
    entries = early + late
    aggs = [F.count_if(F.col(f"_e{i}")).alias(f"_n{i}") for i in range(len(early))]
    aggs += [F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_n{len(early) + j}") for j, (_, _, cond) in enumerate(late)]
    counts = typed.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(step).alias("step"), F.lit(col).alias("column_name"), F.col(f"_n{i}").alias("n"))
        for i, (step, col, _) in enumerate(entries)
    ])
    return (
        counts.select(F.inline(rows))
        .where(F.col("n") > 0)
        .select(F.lit(source).alias("source"), "step", "column_name", F.col("n").cast("bigint").alias("n"))
    )



def normalize_column_name(name: str) -> str:
    """Runs of characters other than letters, digits and '_' become '_'; outer '_' go; lower case."""
    return re.sub(r"[^\w]+", "_", name, flags=re.UNICODE).strip("_").lower()


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised name; two columns that would collide are an error."""
    names = [normalize_column_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both normalise to {new!r}")
        seen[new] = old
    return df.toDF(*names)


def slice_filter(df: DataFrame, equals: dict | None = None, within: dict | None = None,
                 between: dict | None = None, flags: Sequence[str] = ()) -> DataFrame:
    """Rows matching every condition: equality, membership, inclusive range, or a true flag."""
    conds = [F.col(c) == v for c, v in (equals or {}).items()]
    conds += [F.col(c).isin(*vs) for c, vs in (within or {}).items()]
    conds += [F.col(c).between(lo, hi) for c, (lo, hi) in (between or {}).items()]
    conds += [F.col(c) for c in flags]
    return df.where(reduce(lambda a, b: a & b, conds)) if conds else df
