"""Parameterised SQL over the warehouse tables.

The tables are registered as temporary views under their own names, and each
statement runs through Spark SQL with named parameters bound by the analyzer,
never by string formatting: a value is only ever data.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from roadmart.plans.publish import qualified, save_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Statement:
    """One SELECT, the values of its named parameters, and names for its output columns."""

    sql: str
    args: Mapping[str, object] = field(default_factory=dict)
    names: Sequence[str] | None = None


#: Roads, the deaths of 2024 by area, a table that a warehouse may lack, and an area whose name looks like SQL.
DEFAULT_STATEMENTS = (
    Statement("SELECT * FROM dim_road"),
    Statement("""
        SELECT state, count(*)
        FROM fact_person_fatality JOIN dim_location USING (location_id) JOIN dim_date USING (date_id)
        WHERE year = :year
        GROUP BY state""", {"year": 2024}, ("area", "deaths")),
    Statement("SELECT * FROM dim_weather"),
    Statement("SELECT * FROM dim_location WHERE lga_name = :lga", {"lga": "x' OR 'a'='a"}),
)


def register_views(tables: Mapping[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def _selected(spark: SparkSession, statement: Statement) -> DataFrame:
    """The statement's result. As a subquery, only a SELECT parses: a command such as DROP TABLE is an error."""
    text = statement.sql.strip().rstrip(";")
    result = spark.sql(f"SELECT * FROM (\n{text}\n)", args=dict(statement.args))
    return result.toDF(*statement.names) if statement.names else result


def query_warehouse(spark: SparkSession, tables: Mapping[str, DataFrame], statement: str,
                    args: Mapping[str, object] | None = None, names: Sequence[str] | None = None) -> DataFrame:
    """Run one SELECT over the warehouse, with optional named parameters and output column names."""
    register_views(tables)
    return _selected(spark, Statement(statement, args or {}, names))


def run_statements(spark: SparkSession, tables: Mapping[str, DataFrame], statements: Sequence[str | Statement],
                   continue_on_error: bool = False, database: str | None = None) -> dict[str, DataFrame | None]:
    """Write the result of each statement as the catalog table query_1 to query_n, and return these tables.

    A statement can fail when it is analysed or only when its rows are
    computed. Both raise, unless `continue_on_error`: then that result is None
    and has no table, the reason is logged, and the later statements still run.
    Tables that earlier batches left under the same names are replaced.
    """
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    register_views(tables)
    out: dict[str, DataFrame | None] = {}
    for i, statement in enumerate(statements, start=1):
        name = f"query_{i}"
        spark.sql(f"DROP TABLE IF EXISTS {qualified(database, name)}")
        try:
            save_table(_selected(spark, statement if isinstance(statement, Statement) else Statement(statement)), database, name)
            out[name] = spark.table(qualified(database, name))
        except (PySparkException, Py4JJavaError) as error:
            if not continue_on_error:
                raise
            log.warning("%s failed: %s", name, error)
            spark.sql(f"DROP TABLE IF EXISTS {qualified(database, name)}")
            out[name] = None
    return out


def batch_report(spark: SparkSession, results: Mapping[str, DataFrame | None]) -> DataFrame:
    """One row per statement of a batch: (query_name, status, column_names, row_count), the last two NULL on failure."""
    rows = [(name, "failed", None, None) if df is None else (name, "done", df.columns, df.count()) for name, df in results.items()]
    return spark.createDataFrame(rows, "query_name string, status string, column_names array<string>, row_count bigint")
