"""Integrity checks of the warehouse, run as Spark jobs that return violations.

Parquet tables do not enforce keys, references or column types, so the
constraints of the star schema are re-expressed as aggregates and anti joins.
Each check returns only violating groups; an empty result means the table
passes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Primary key of every warehouse table (its first column).
PRIMARY_KEYS = {
    "dim_location": "location_id", "dim_vehicle": "vehicle_id", "dim_crash_type": "crash_type_id",
    "dim_date": "date_id", "dim_holiday": "holiday_id", "dim_person": "person_id",
    "dim_time": "time_of_day_id", "dim_road": "road_id",
    "fact_fatal_crash": "fact_crash_id", "fact_person_fatality": "fact_person_fatality_id",
}

# The fourteen fact-to-dimension references: (fact, column, dimension).
FOREIGN_KEYS = (
    ("fact_fatal_crash", "date_id", "dim_date"),
    ("fact_fatal_crash", "holiday_id", "dim_holiday"),
    ("fact_fatal_crash", "location_id", "dim_location"),
    ("fact_fatal_crash", "road_id", "dim_road"),
    ("fact_fatal_crash", "vehicle_id", "dim_vehicle"),
    ("fact_fatal_crash", "crash_type_id", "dim_crash_type"),
    ("fact_person_fatality", "date_id", "dim_date"),
    ("fact_person_fatality", "holiday_id", "dim_holiday"),
    ("fact_person_fatality", "person_id", "dim_person"),
    ("fact_person_fatality", "location_id", "dim_location"),
    ("fact_person_fatality", "road_id", "dim_road"),
    ("fact_person_fatality", "vehicle_id", "dim_vehicle"),
    ("fact_person_fatality", "crash_type_id", "dim_crash_type"),
    ("fact_person_fatality", "time_of_day_id", "dim_time"),
)

# Declared text lengths, in characters.
TEXT_LENGTHS = {
    "state": 20, "lga_name": 100, "sa4_name": 100, "remoteness_area": 100,
    "bus_involvement": 10, "heavy_rigid_truck_involvement": 10, "articulated_truck_involvement": 10,
    "crash_type": 20, "day_of_week_name": 20, "day_type": 10, "age_group": 10, "gender": 20,
    "road_user": 50, "time_of_day": 20, "road_type": 50, "speed_category": 20,
}
BOOLEAN_COLUMNS = ("christmas_period", "easter_period")
INT32 = (-(2**31), 2**31 - 1)


@dataclass(frozen=True)
class ColumnRule:
    kind: str  # 'text', 'int', 'bool', 'id'
    length: int | None = None


def column_rule(table: str, column: str) -> ColumnRule:
    if column in TEXT_LENGTHS:
        return ColumnRule("text", TEXT_LENGTHS[column])
    if column in BOOLEAN_COLUMNS:
        return ColumnRule("bool")
    if column.endswith("_id"):
        return ColumnRule("id")
    return ColumnRule("int")


def _fails(df: DataFrame, column: str, rule: ColumnRule) -> Column:
    c = F.col(column)
    dtype = dict(df.dtypes)[column]
    if rule.kind == "text":
        return c.isNotNull() & (F.char_length(c.cast("string")) > rule.length)
    if rule.kind == "bool":
        if dtype == "boolean":
            return F.lit(False)
        return c.isNotNull() & c.cast("string").try_cast("boolean").isNull()
    if rule.kind == "id":
        if dtype in ("bigint", "int", "smallint", "tinyint"):
            return F.lit(False)
        return c.isNotNull() & c.cast("string").try_cast("bigint").isNull()
    as_text = c.cast("string")
    whole = as_text.try_cast("decimal(38,0)")
    exact = as_text.try_cast("decimal(38,10)")
    return c.isNotNull() & (whole.isNull() | (exact != whole) | (whole < INT32[0]) | (whole > INT32[1]))


def check_primary_keys(tables: Mapping[str, DataFrame], keys: Mapping[str, str] = PRIMARY_KEYS) -> DataFrame:
    """(table_name, key_value, n) for keys that are NULL or occur more than once."""
    parts = []
    for table, key in keys.items():
        counted = tables[table].groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        parts.append(counted.where(F.col(key).isNull() | (F.col("n") > 1)).select(
            F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_value"),
            F.col("n").cast("bigint").alias("n")))
    return _union(parts)


def check_foreign_keys(tables: Mapping[str, DataFrame], refs: Sequence[tuple[str, str, str]] = FOREIGN_KEYS) -> DataFrame:
    """(fact_table, column_name, n) for references with values absent from their dimension.

    Each fact is read once: its references are looked up side by side and counted together.
    """
    parts = []
    for fact in dict.fromkeys(f for f, _, _ in refs):
        own = [(col, dim) for f, col, dim in refs if f == fact]
        rows = tables[fact].select(*[col for col, _ in own])
        for col, dim in own:
            keys = tables[dim].select(F.col(PRIMARY_KEYS[dim]).alias(f"_key_{col}")).distinct()
            rows = rows.join(keys, F.col(col) == F.col(f"_key_{col}"), "left")
        counts = rows.agg(*[F.count_if(F.col(col).isNotNull() & F.col(f"_key_{col}").isNull()).alias(col) for col, _ in own])
        pairs = F.array(*[F.struct(F.lit(col).alias("column_name"), F.col(col).cast("bigint").alias("n")) for col, _ in own])
        parts.append(counts.select(F.inline(pairs)).where("n > 0").select(F.lit(fact).alias("fact_table"), "column_name", "n"))
    return _union(parts)


def check_column_types(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, n) for columns with values that break their declared type or length."""
    parts = []
    for table, df in tables.items():
        key = PRIMARY_KEYS.get(table)
        cols = [c for c in df.columns if c != key]
        if not cols:
            continue
        counts = df.agg(*[F.count_if(_fails(df, c, column_rule(table, c))).alias(c) for c in cols])
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("n")) for c in cols])
        parts.append(counts.select(F.inline(pairs)).where(F.col("n") > 0).select(
            F.lit(table).alias("table_name"), "column_name", "n"))
    return _union(parts)


def row_violations(tables: Mapping[str, DataFrame], table: str) -> DataFrame:
    """Rows of one table that break its key, a reference or a column rule, with a row flag."""
    df = tables[table]
    key = PRIMARY_KEYS[table]
    dup = df.groupBy(key).agg(F.count(F.lit(1)).alias("_kn"))
    flagged = df.join(dup, df[key].eqNullSafe(dup[key]), "left").drop(dup[key])
    bad = F.col(key).isNull() | (F.col("_kn") > 1)
    for fact, col, dim in FOREIGN_KEYS:
        if fact != table:
            continue
        keys = tables[dim].select(F.col(PRIMARY_KEYS[dim]).alias(f"_fk_{col}"), F.lit(True).alias(f"_ok_{col}")).distinct()
        flagged = flagged.join(keys, flagged[col] == keys[f"_fk_{col}"], "left").drop(f"_fk_{col}")
        bad = bad | (F.col(col).isNotNull() & F.col(f"_ok_{col}").isNull())
    for c in df.columns:
        if c != key:
            bad = bad | _fails(df, c, column_rule(table, c))
    return flagged.withColumn("_bad", bad)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
