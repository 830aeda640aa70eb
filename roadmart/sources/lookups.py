"""Lookup inputs of the location dimension, parsed from their framed layouts.

The population workbook arrives as one row per spreadsheet row (an array of
cell texts), the dwelling report as one row per text line, and the state
boundaries as one GeoJSON Feature text per row. Each parser is a plain
DataFrame job; the framing (preamble, header, totals, footer) is located with
positions computed per sheet, never by pulling rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadmart.functions.columns import contains_total, snake_name

# Population sheets and the level each one describes; 'Table 4' (SA4) is not used.
POPULATION_LEVELS = {"Table 1": "lga", "Table 2": "sua", "Table 3": "remoteness"}

# Layout of a population sheet: rows before the header, and footnote rows at the end.
POPULATION_PREAMBLE_ROWS = 6
POPULATION_FOOTER_ROWS = 2

# Layout of the dwelling report: preamble lines before the data, and the label of the total line.
DWELLING_PREAMBLE_LINES = 11
DWELLING_TOTAL_LABEL = "Total"

WHOLE_NUMBER = r"^\s*[+-]?[0-9]+\s*$"


def _positioned(cells: DataFrame, sheets: list[str]) -> DataFrame:
    """Rows of the chosen sheets with their 1-based position and the sheet's row count.

    A workbook sheet is small and of fixed size, so a window per sheet is bounded.
    """
    by_sheet = Window.partitionBy("sheet")
    return (
        cells.where(F.col("sheet").isin(sheets))
        .withColumn("_pos", F.row_number().over(by_sheet.orderBy("row_num")))
        .withColumn("_rows", F.count(F.lit(1)).over(by_sheet))
    )


def population_headers(cells: DataFrame) -> DataFrame:
    """Header cells of every population sheet with lower snake-case names."""
    header_pos = POPULATION_PREAMBLE_ROWS + 1
    rows = cells.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("sheet").orderBy("row_num"))
    ).where(F.col("_pos") == header_pos)
    return rows.select(
        "sheet",
        F.posexplode("cells").alias("_p", "raw"),
    ).select(
        "sheet",
        (F.col("_p") + 1).cast("int").alias("position"),
        "raw",
        snake_name(F.col("raw")).alias("name"),
    )


def population_lookup(cells: DataFrame, levels: dict[str, str] | None = None) -> DataFrame:
    """2023 population per area name for each level, without total rows.

    The value is the cell at the header's last position; text that is not a
    whole number ('np', blank) gives NULL. Names are kept exactly as written.
    """
    levels = levels or POPULATION_LEVELS
    level_of = F.create_map(*[x for kv in levels.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    pos = _positioned(cells, list(levels))
    header_pos = POPULATION_PREAMBLE_ROWS + 1
    width = F.max(F.when(F.col("_pos") == header_pos, F.size("cells"))).over(Window.partitionBy("sheet"))
    body = pos.withColumn("_width", width).where(
        (F.col("_pos") > header_pos) & (F.col("_pos") <= F.col("_rows") - POPULATION_FOOTER_ROWS)
    )
    value = F.try_element_at(F.col("cells"), F.col("_width"))
    name = F.try_element_at(F.col("cells"), F.lit(2))
    return (
        body.select(
            level_of[F.col("sheet")].alias("level"),
            name.alias("area_name"),
            F.when(value.rlike(WHOLE_NUMBER), F.trim(value).try_cast("bigint")).alias("population_2023"),
        )
        .where(~contains_total(F.col("area_name")))
    )


def _csv_fields(line: Column, n: int) -> Column:
    schema = ", ".join(f"f{i} STRING" for i in range(n))
    return F.from_csv(line, schema, {"quote": '"', "escape": '"', "mode": "PERMISSIVE"})


def dwelling_lookup(lines: DataFrame) -> DataFrame:
    """LGA names and dwelling counts from the framed dwelling report.

    Data lines follow the preamble and stop before the first 'Total' line.
    Only the first two CSV fields count; the name is trimmed and loses any
    remaining double quotes.
    """
    parsed = lines.where(F.col("line_no") > DWELLING_PREAMBLE_LINES).select(
        "line_no", _csv_fields(F.col("line"), 3).alias("_f")
    )
    parsed = parsed.select("line_no", F.col("_f.f0").alias("_name"), F.col("_f.f1").alias("_count"))
    total_line = parsed.where(F.trim(F.col("_name")) == DWELLING_TOTAL_LABEL).agg(F.min("line_no"))
    cutoff = F.coalesce(total_line.scalar(), F.lit(None).cast("bigint"))
    body = parsed.where(cutoff.isNull() | (F.col("line_no") < cutoff))
    name = F.regexp_replace(F.regexp_replace(F.col("_name"), r"^\s+|\s+$", ""), '"', "")
    count = F.trim(F.col("_count"))
    return (
        body.select(
            name.alias("lga_name"),
            F.when(count.rlike(WHOLE_NUMBER), count.try_cast("int")).alias("dwelling_records"),
            count.alias("_raw_count"),
        )
        .where(
            F.col("lga_name").isNotNull() & (F.col("lga_name") != "")
            & F.col("_raw_count").isNotNull() & (F.col("_raw_count") != "")
            & F.col("dwelling_records").isNotNull()
        )
        .drop("_raw_count")
    )


# Text properties of a state boundary feature, as named in the GeoJSON.
BOUNDARY_TEXT_PROPERTIES = (
    "STE_CODE21", "STE_NAME21", "CHG_FLAG21", "CHG_LBL21", "AUS_CODE21", "AUS_NAME21", "LOCI_URI21",
)

FEATURE_SCHEMA = T.StructType([
    T.StructField("properties", T.StructType(
        [T.StructField(p, T.StringType()) for p in BOUNDARY_TEXT_PROPERTIES]
        + [T.StructField("AREASQKM21", T.DoubleType())]
    )),
    T.StructField("geometry", T.StringType()),
])


def boundary_lookup(features: DataFrame) -> DataFrame:
    """Typed boundary properties plus the geometry object as JSON text."""
    parsed = features.select("feature_no", F.from_json("feature", FEATURE_SCHEMA).alias("_f"))
    props = [F.col(f"_f.properties.{p}").alias(p.lower()) for p in BOUNDARY_TEXT_PROPERTIES]
    geometry = F.col("_f.geometry")
    return parsed.select(
        "feature_no",
        *props[:6],
        F.col("_f.properties.AREASQKM21").alias("areasqkm21"),
        props[6],
        F.when(geometry.isNull() | (geometry == "null"), None).otherwise(geometry).alias("geometry"),
    )


def read_report_lines(spark, path: str) -> DataFrame:
    """A small text report as (line_no, line) rows, 1-based, one file read whole per task.

    Only suited to reports of bounded size (such as the dwelling report); large
    plain files belong in a CSV or Parquet reader.
    """
    whole = spark.read.text(path, wholetext=True)
    return whole.select(F.posexplode(F.split(F.col("value"), r"\r?\n")).alias("_i", "line")).select(
        (F.col("_i") + 1).cast("bigint").alias("line_no"), "line")
