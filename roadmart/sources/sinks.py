"""Sinks: CSV export of warehouse tables and typed catalog tables.

CSV output follows the conventions of the published warehouse extracts:
one header line, fields quoted only when needed with inner quotes doubled,
NULL as an empty field, booleans as True/False.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "", "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def csv_ready(df: DataFrame) -> DataFrame:
    """Booleans as 'True'/'False'; every other column unchanged."""
    out = []
    for name, dtype in df.dtypes:
        c = F.col(name)
        if dtype == "boolean":
            c = F.when(c, F.lit("True")).when(~c, F.lit("False"))
        out.append(c.alias(name))
    return df.select(*out)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write `df` as headered CSV files into the new folder `path`."""
    out = csv_ready(df)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read back a headered CSV folder, all text unless a schema is given."""
    reader = spark.read.options(header="true", quote='"', escape='"', encoding="UTF-8", multiLine="true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def export_tables(tables: Mapping[str, DataFrame], folder: str, limit: int | None = None) -> DataFrame:
    """Export every table to `folder/<name>`; with a limit, the first n rows by the first column.

    A table without rows writes nothing. Returns (table_name, rows_written).
    """
    spark = next(iter(tables.values())).sparkSession
    results = []
    for name, df in tables.items():
        out = df
        if limit:
            out = df.orderBy(F.col(df.columns[0]).asc_nulls_last()).limit(limit)
        n = out.count()
        if n:
            write_csv(out, f"{folder.rstrip('/')}/{name}")
        results.append((name, n))
    return spark.createDataFrame(results, "table_name string, rows_written bigint")


def read_csv_tables(spark: SparkSession, folder: str, names: list[str], schemas: Mapping | None = None) -> dict[str, DataFrame]:
    """Each headered CSV table `folder/<name>` as a DataFrame named after it (text unless a schema is given).

    A byte-order mark at the start of a file is dropped from the first header name.
    """
    out = {}
    for name in names:
        df = read_csv_table(spark, f"{folder.rstrip('/')}/{name}", (schemas or {}).get(name))
        first = df.columns[0] if df.columns else None
        if first is not None and first.startswith("\ufeff"):
            df = df.withColumnRenamed(first, first[1:])
        out[name] = df
    return out


def nan_to_null(df: DataFrame) -> DataFrame:
    """Floating-point NaN becomes NULL in every float or double column."""
    out = []
    for name, dtype in df.dtypes:
        c = F.col(name)
        if dtype in ("double", "float"):
            c = F.when(~F.isnan(c), c)
        out.append(c.alias(name))
    return df.select(*out)


def append_table(df: DataFrame, table: str) -> None:
    """Append rows to a catalog table by column name, NaN stored as NULL."""
    target = df.sparkSession.table(table)
    nan_to_null(df).select(*target.columns).write.mode("append").insertInto(table)
