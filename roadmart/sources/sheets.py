"""Reading the published crash and fatality sheets.

Every data cell of a sheet is read as text exactly as published, under a
declared schema, so that no inference or silent coercion happens at the scan.
Only the identifiers and the release metadata carry their own types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Data columns of the crash sheet, in sheet order.
CRASH_TEXT_COLUMNS = (
    "state", "month", "year", "dayweek", "time", "crash_type",
    "bus_involvement", "heavy_rigid_truck_involvement", "articulated_truck_involvement",
    "speed_limit", "national_remoteness_areas", "sa4_name_2021", "national_lga_name_2021",
    "national_road_type", "christmas_period", "easter_period", "day_of_week", "time_of_day",
    "number_fatalities", "notes",
)

# Data columns of the fatality (person) sheet, in sheet order.
FATALITY_TEXT_COLUMNS = (
    "state", "month", "year", "dayweek", "time", "crash_type",
    "bus_involvement", "heavy_rigid_truck_involvement", "articulated_truck_involvement",
    "speed_limit", "road_user", "gender", "age", "national_remoteness_areas", "sa4_name_2021",
    "national_lga_name_2021", "national_road_type", "christmas_period", "easter_period",
    "day_of_week", "time_of_day",
)

# Release metadata carried by every sheet row; (source_file, row_num) is the source order.
RELEASE_COLUMNS = ("release_ts", "source_file", "row_num")


def sheet_schema(text_columns: tuple[str, ...]) -> T.StructType:
    fields = [T.StructField("crash_id", T.LongType(), False)]
    fields += [T.StructField(c, T.StringType(), True) for c in text_columns]
    fields += [
        T.StructField("release_ts", T.TimestampType(), False),
        T.StructField("source_file", T.StringType(), False),
        T.StructField("row_num", T.LongType(), False),
    ]
    return T.StructType(fields)


CRASH_SCHEMA = sheet_schema(CRASH_TEXT_COLUMNS)
FATALITY_SCHEMA = sheet_schema(FATALITY_TEXT_COLUMNS)


def read_sheet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stacked sheet (Parquet) with a declared schema."""
    return spark.read.schema(schema).parquet(path)


def read_crash_sheet(spark: SparkSession, path: str) -> DataFrame:
    return read_sheet(spark, path, CRASH_SCHEMA)


def read_fatality_sheet(spark: SparkSession, path: str) -> DataFrame:
    return read_sheet(spark, path, FATALITY_SCHEMA)


def table_path(folder: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of raw inputs."""
    return f"{folder.rstrip('/')}/{name}.parquet"


class RawTables:
    """The raw inputs of one warehouse build, read lazily from one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def crash_sheet(self) -> DataFrame:
        return read_crash_sheet(self.spark, table_path(self.folder, "crash_sheet"))

    def fatality_sheet(self) -> DataFrame:
        return read_fatality_sheet(self.spark, table_path(self.folder, "fatality_sheet"))

    def population_cells(self) -> DataFrame:
        return self.spark.read.parquet(table_path(self.folder, "population_cells"))

    def dwelling_lines(self) -> DataFrame:
        return self.spark.read.parquet(table_path(self.folder, "dwelling_lines"))

    def boundary_features(self) -> DataFrame:
        return self.spark.read.parquet(table_path(self.folder, "boundary_features"))
