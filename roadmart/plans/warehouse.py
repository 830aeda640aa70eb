"""The warehouse build: current releases, cleaning, eight dimensions and two facts.

Stages are materialised as Parquet under a work folder so that every later
plan starts from a short lineage: the current versions of both sheets, their
clean forms, then the dimensions (small) and the facts (large). Fact keys are
looked up with broadcast hash joins against the checked-small dimensions, so
a fact is written in one pass over its clean rows with no shuffle of the fact
except the one that numbers person rows in source order.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roadmart.functions.columns import age_group, quarter_of_month, speed_category
from roadmart.operators.cleaning import (
    CRASH_RULES,
    FATALITY_RULES,
    CleaningRules,
    cleaning_audit,
    cleaning_rejects,
    clean_records,
)
from roadmart.operators.joins import BROADCAST_ROWS, broadcast_if_small, lookup_key
from roadmart.operators.keys import number_by_first_seen, number_in_sort_order, number_rows_in_order
from roadmart.operators.releases import is_stored, latest_release_rows, latest_row_per_key
from roadmart.session import fit_generated_methods
from roadmart.sources.lookups import dwelling_lookup, population_lookup
from roadmart.sources.sheets import RawTables

DIMENSIONS = (
    "dim_location", "dim_vehicle", "dim_crash_type", "dim_date",
    "dim_holiday", "dim_person", "dim_time", "dim_road",
)
FACTS = ("fact_fatal_crash", "fact_person_fatality")
TABLES = DIMENSIONS + FACTS

# Types of clean columns, used when an empty column was dropped and a later step needs it.
CLEAN_TYPES = {
    "year": "int", "month": "int", "speed_limit": "int", "number_fatalities": "int", "age": "int",
    "christmas_period": "boolean", "easter_period": "boolean",
}


class DuplicateLookupNames(ValueError):
    """A lookup holds a name twice, which would duplicate location rows."""


def with_columns(df: DataFrame, names) -> DataFrame:
    """`df` with every listed column present; a missing one is a typed NULL."""
    missing = [c for c in names if c not in df.columns]
    return df.withColumns({c: F.lit(None).cast(CLEAN_TYPES.get(c, "string")) for c in missing}) if missing else df


# Natural keys of the dimensions: (fact column, dimension column) pairs.
DATE_KEY = (("year", "year"), ("month", "month"), ("dayweek", "day_of_week_name"), ("day_of_week", "day_type"))
HOLIDAY_KEY = (("christmas_period", "christmas_period"), ("easter_period", "easter_period"))
LOCATION_KEY = (
    ("state", "state"), ("national_lga_name_2021", "lga_name"),
    ("sa4_name_2021", "sa4_name"), ("national_remoteness_areas", "remoteness_area"),
)
ROAD_KEY = (("national_road_type", "road_type"), ("speed_limit", "speed_limit"))
VEHICLE_KEY = tuple((c, c) for c in ("bus_involvement", "heavy_rigid_truck_involvement", "articulated_truck_involvement"))
CRASH_TYPE_KEY = (("crash_type", "crash_type"),)
PERSON_KEY = (("age", "age"), ("gender", "gender"), ("road_user", "road_user"))
TIME_KEY = (("time_of_day", "time_of_day"),)

CRASH_CLEAN_COLUMNS = sorted({f for key in (DATE_KEY, HOLIDAY_KEY, LOCATION_KEY, ROAD_KEY, VEHICLE_KEY, CRASH_TYPE_KEY, TIME_KEY) for f, _ in key} | {"number_fatalities"})
FATALITY_CLEAN_COLUMNS = sorted(set(CRASH_CLEAN_COLUMNS) - {"number_fatalities"} | {f for f, _ in PERSON_KEY})


def _renamed(df: DataFrame, pairs) -> DataFrame:
    return df.select(*[F.col(f).alias(d) for f, d in pairs], "source_file", "row_num")


def dim_time(clean_crashes: DataFrame) -> DataFrame:
    src = _renamed(with_columns(clean_crashes, [f for f, _ in TIME_KEY]), TIME_KEY)
    return number_by_first_seen(src, ["time_of_day"], "time_of_day_id")


def dim_crash_type(clean_crashes: DataFrame) -> DataFrame:
    src = _renamed(with_columns(clean_crashes, [f for f, _ in CRASH_TYPE_KEY]), CRASH_TYPE_KEY)
    return number_by_first_seen(src, ["crash_type"], "crash_type_id")


def dim_holiday(clean_crashes: DataFrame) -> DataFrame:
    src = _renamed(with_columns(clean_crashes, [f for f, _ in HOLIDAY_KEY]), HOLIDAY_KEY)
    return number_by_first_seen(src, ["christmas_period", "easter_period"], "holiday_id")


def dim_vehicle(clean_crashes: DataFrame) -> DataFrame:
    cols = [d for _, d in VEHICLE_KEY]
    src = _renamed(with_columns(clean_crashes, cols), VEHICLE_KEY)
    return number_by_first_seen(src, cols, "vehicle_id")


def dim_road(clean_crashes: DataFrame) -> DataFrame:
    src = _renamed(with_columns(clean_crashes, [f for f, _ in ROAD_KEY]), ROAD_KEY)
    keyed = number_by_first_seen(src, ["road_type", "speed_limit"], "road_id")
    return keyed.select("road_id", "road_type", "speed_limit", speed_category(F.col("speed_limit")).alias("speed_category"))


def dim_date(clean_crashes: DataFrame) -> DataFrame:
    src = _renamed(with_columns(clean_crashes, [f for f, _ in DATE_KEY]), DATE_KEY)
    keys = ["year", "month", "day_of_week_name", "day_type"]
    sort = [F.col(c).asc_nulls_last() for c in keys]
    keyed = number_in_sort_order(src, keys, "date_id", sort)
    return keyed.select(
        "date_id", "year", "month", quarter_of_month(F.col("month")).alias("quarter"), "day_of_week_name", "day_type"
    )


def dim_person(clean_fatalities: DataFrame) -> DataFrame:
    src = _renamed(with_columns(clean_fatalities, [f for f, _ in PERSON_KEY]), PERSON_KEY)
    keyed = number_by_first_seen(src, ["age", "gender", "road_user"], "person_id")
    return keyed.select("person_id", "age", age_group(F.col("age")).alias("age_group"), "gender", "road_user")


def dim_location(clean_crashes: DataFrame, populations: DataFrame, dwellings: DataFrame) -> DataFrame:
    """Distinct geography with LGA and remoteness populations and dwelling counts.

    Lookup names must be unique (checked by `duplicate_lookup_names` before a
    build); matching is exact, so 'Unknown' only matches a lookup that holds it.
    """
    return enrich_location(location_keys(clean_crashes), populations, dwellings)


def location_keys(clean_crashes: DataFrame) -> DataFrame:
    """Distinct geography with its key, before anything is looked up for it."""
    src = _renamed(with_columns(clean_crashes, [f for f, _ in LOCATION_KEY]), LOCATION_KEY)
    return number_by_first_seen(src, ["state", "lga_name", "sa4_name", "remoteness_area"], "location_id")


def enrich_location(keyed: DataFrame, populations: DataFrame, dwellings: DataFrame) -> DataFrame:
    """Add LGA and remoteness populations and dwelling counts to keyed location tuples."""
    lga = populations.where(F.col("level") == "lga").select(
        F.col("area_name").alias("_lga"), F.col("population_2023").alias("population_2023_lga"))
    remote = populations.where(F.col("level") == "remoteness").select(
        F.col("area_name").alias("_ra"), F.col("population_2023").alias("population_2023_remoteness"))
    dwell = dwellings.select(F.col("lga_name").alias("_dl"), "dwelling_records")
    out = (
        keyed.join(broadcast_if_small(lga), keyed["lga_name"] == F.col("_lga"), "left")
        .join(broadcast_if_small(remote), keyed["remoteness_area"] == F.col("_ra"), "left")
        .join(broadcast_if_small(dwell), keyed["lga_name"] == F.col("_dl"), "left")
    )
    return out.select(
        "location_id", "state", "lga_name", "sa4_name", "remoteness_area",
        F.col("population_2023_lga").cast("bigint"), F.col("population_2023_remoteness").cast("bigint"),
        F.col("dwelling_records").cast("int"),
    )


def fact_fatal_crash(clean_crashes: DataFrame, dims: Mapping[str, DataFrame], checked: bool = False) -> DataFrame:
    """One row per clean crash with its six dimension keys."""
    df = with_columns(clean_crashes, CRASH_CLEAN_COLUMNS)
    for name, pairs, id_col in (
        ("dim_date", DATE_KEY, "date_id"), ("dim_holiday", HOLIDAY_KEY, "holiday_id"),
        ("dim_location", LOCATION_KEY, "location_id"), ("dim_road", ROAD_KEY, "road_id"),
        ("dim_vehicle", VEHICLE_KEY, "vehicle_id"), ("dim_crash_type", CRASH_TYPE_KEY, "crash_type_id"),
    ):
        df = lookup_key(df, dims[name], pairs, id_col, checked=checked)
    return df.select(
        F.col("crash_id").alias("fact_crash_id"), "crash_id", "date_id", "holiday_id", "location_id",
        "road_id", "vehicle_id", "crash_type_id", F.col("number_fatalities").cast("int"),
        F.lit(1).cast("int").alias("crash_count"),
    )


def fact_person_fatality(clean_fatalities: DataFrame, dims: Mapping[str, DataFrame], checked: bool = False) -> DataFrame:
    """One row per clean fatality, numbered in source order, with eight dimension keys.

    Crash attributes come from the fatality row itself; a combination that no
    clean crash has gives a NULL key and the row stays. The texts are looked up
    before the rows are numbered, so that only keys are moved.
    """
    df = with_columns(clean_fatalities, FATALITY_CLEAN_COLUMNS)
    for name, pairs, id_col in (
        ("dim_date", DATE_KEY, "date_id"), ("dim_holiday", HOLIDAY_KEY, "holiday_id"),
        ("dim_person", PERSON_KEY, "person_id"), ("dim_location", LOCATION_KEY, "location_id"),
        ("dim_road", ROAD_KEY, "road_id"), ("dim_vehicle", VEHICLE_KEY, "vehicle_id"),
        ("dim_crash_type", CRASH_TYPE_KEY, "crash_type_id"), ("dim_time", TIME_KEY, "time_of_day_id"),
    ):
        df = lookup_key(df, dims[name], pairs, id_col, checked=checked)
    keys = ["crash_id", "date_id", "holiday_id", "person_id", "location_id", "road_id", "vehicle_id", "crash_type_id", "time_of_day_id"]
    numbered = number_rows_in_order(df.select(*keys, "source_file", "row_num"), "fact_person_fatality_id", places=clean_fatalities)
    return numbered.select("fact_person_fatality_id", *keys, F.lit(1).cast("int").alias("fatality_count"))


def in_date_ranges(fact: DataFrame) -> DataFrame:
    """The fact cut into ranges of its date key, one or more files each, and sorted by it.

    Parquet's statistics then let a report on some years skip all other files.
    The fact's own key, its first column, splits a date with very many rows.
    """
    return fact.repartitionByRange("date_id", fact.columns[0]).sortWithinPartitions("date_id")


def duplicate_lookup_names(populations: DataFrame, dwellings: DataFrame) -> DataFrame:
    """Names that occur in more than one row of one lookup; NULL names are ignored."""
    names = populations.select(F.col("level").alias("lookup"), F.col("area_name").alias("name")).unionByName(
        dwellings.select(F.lit("dwelling").alias("lookup"), F.col("lga_name").alias("name"))
    )
    return (
        names.where(F.col("name").isNotNull())
        .groupBy("lookup", "name")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def require_unique_names(populations: DataFrame, dwellings: DataFrame) -> None:
    """Raise DuplicateLookupNames if a name occurs more than once in one lookup."""
    dups = duplicate_lookup_names(populations, dwellings).limit(5).collect()
    if dups:
        listed = ", ".join(f"{r['lookup']}:{r['name']!r} x{r['n']}" for r in dups)
        raise DuplicateLookupNames(f"lookup names occur more than once: {listed}")


def _observe_counts(df: DataFrame, observation: Observation) -> DataFrame:
    """`df` with its non-NULL count per column recorded by the next action."""
    return df.observe(observation, F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(c) for c in df.columns])


def _empty_from(observation: Observation, columns) -> list[str]:
    counts = observation.get
    return [c for c in columns if not counts.get(c)]


def _write(df: DataFrame, path: str) -> DataFrame:
    """Write a stage into a folder that must not exist yet, and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _write_all(plans: Mapping[str, tuple[object, str]], parallel: int = 8) -> dict[str, DataFrame]:
    """Write independent tables as concurrent Spark jobs; small jobs then share the cluster.

    A plan may be given as a function that builds the DataFrame, so that the
    (eager) analysis of wide plans also runs concurrently.
    """
    def run(plan, path):
        return _write(plan() if callable(plan) else plan, path)

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(plans)))) as pool:
        futures = {name: pool.submit(run, plan, path) for name, (plan, path) in plans.items()}
        return {name: f.result() for name, f in futures.items()}


@dataclass
class Warehouse:
    """Handles on a built warehouse: the ten tables plus the stages they came from."""

    folder: str
    tables: dict[str, DataFrame]
    stages: dict[str, DataFrame]
    dropped: dict[str, list[str]]

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name] if name in self.tables else self.stages[name]

    def dims(self) -> dict[str, DataFrame]:
        """The dimensions with a broadcast hint (their size was checked at build time)."""
        return {n: F.broadcast(self.tables[n]) for n in DIMENSIONS}


@dataclass
class CleanSheet:
    """One sheet's current rows, its clean rows, and the empty columns that cleaning dropped."""

    current: DataFrame
    clean: DataFrame
    dropped: list[str]


def clean_sheet(current: DataFrame, rules: CleaningRules, folder: str) -> CleanSheet:
    """Write the current and the clean rows of one sheet under the new folder."""
    observed = Observation("current")
    fit_generated_methods(current.sparkSession)
    rows = _write(_observe_counts(current, observed), f"{folder}/current")
    dropped = _empty_from(observed, rows.columns)
    return CleanSheet(rows, _write(clean_records(rows, rules, dropped), f"{folder}/clean"), dropped)


def load_warehouse(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The ten tables of a warehouse written by `build_warehouse`."""
    return {t: spark.read.parquet(f"{folder}/{t}") for t in TABLES}


def build_warehouse(
    spark: SparkSession, raw: RawTables, folder: str, broadcast_rows: int = BROADCAST_ROWS
) -> Warehouse:
    """Read, clean and model the raw inputs, and write the ten tables under `folder`.

    `folder` must be new: a build never overwrites earlier output, and
    rebuilding the same inputs into a new folder writes identical tables.

    The build fails before writing any table when a lookup holds a name twice.
    Besides the ten tables it writes the cleaning audit and the quarantined
    rows; the current and clean sheets are written under `folder/_stages`.
    """
    fit_generated_methods(spark)
    populations = population_lookup(raw.population_cells())
    dwellings = dwelling_lookup(raw.dwelling_lines())
    require_unique_names(populations, dwellings)

    stage = f"{folder}/_stages"
    # Non-NULL counts per column are observed while the current sheets are
    # written, so finding the empty columns costs no extra pass.
    observed_c, observed_f = Observation("crash_current"), Observation("fatality_current")
    crashes, fatalities = raw.crash_sheet(), raw.fatality_sheet()
    current = _write_all({
        "crash_current": (
            _observe_counts(latest_row_per_key(crashes, stored=is_stored(crashes)), observed_c), f"{stage}/crash_current"),
        "fatality_current": (
            _observe_counts(latest_release_rows(fatalities, stored=is_stored(fatalities)), observed_f),
            f"{stage}/fatality_current"),
        "population_lookup": (populations, f"{stage}/population_lookup"),
        "dwelling_lookup": (dwellings, f"{stage}/dwelling_lookup"),
    })
    crash_current, fatality_current = current["crash_current"], current["fatality_current"]
    pop, dwell = current["population_lookup"], current["dwelling_lookup"]
    dropped = {"crash": _empty_from(observed_c, crash_current.columns),
               "fatality": _empty_from(observed_f, fatality_current.columns)}

    def audit() -> DataFrame:
        return cleaning_audit(crash_current, CRASH_RULES, "crash", dropped["crash"]).unionByName(
            cleaning_audit(fatality_current, FATALITY_RULES, "fatality", dropped["fatality"]))

    def rejects() -> DataFrame:
        return cleaning_rejects(crash_current, CRASH_RULES, "crash", dropped["crash"]).unionByName(
            cleaning_rejects(fatality_current, FATALITY_RULES, "fatality", dropped["fatality"]))

    cleaned = _write_all({
        "clean_crashes": (lambda: clean_records(crash_current, CRASH_RULES, dropped["crash"]), f"{stage}/clean_crashes"),
        "clean_fatalities": (
            lambda: clean_records(fatality_current, FATALITY_RULES, dropped["fatality"]), f"{stage}/clean_fatalities"),
        "cleaning_audit": (audit, f"{folder}/cleaning_audit"),
        "cleaning_rejects": (rejects, f"{folder}/cleaning_rejects"),
    })
    clean_c, clean_f = cleaned["clean_crashes"], cleaned["clean_fatalities"]
    stages = {**current, **cleaned}

    builders = {
        "dim_location": lambda: dim_location(clean_c, pop, dwell),
        "dim_vehicle": lambda: dim_vehicle(clean_c),
        "dim_crash_type": lambda: dim_crash_type(clean_c),
        "dim_date": lambda: dim_date(clean_c),
        "dim_holiday": lambda: dim_holiday(clean_c),
        "dim_person": lambda: dim_person(clean_f),
        "dim_time": lambda: dim_time(clean_c),
        "dim_road": lambda: dim_road(clean_c),
    }
    tables = _write_all({name: (build, f"{folder}/{name}") for name, build in builders.items()})
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        sized = {n: pool.submit(broadcast_if_small, df, broadcast_rows) for n, df in tables.items()}
        small = {n: f.result() for n, f in sized.items()}
    tables.update(_write_all({
        "fact_fatal_crash": (
            lambda: in_date_ranges(fact_fatal_crash(clean_c, small, checked=True)),
            f"{folder}/fact_fatal_crash"),
        "fact_person_fatality": (
            lambda: in_date_ranges(fact_person_fatality(clean_f, small, checked=True)),
            f"{folder}/fact_person_fatality"),
    }))
    tables = {n: tables[n] for n in TABLES}
    return Warehouse(folder, tables, stages, dropped)


def table_counts(wh: Warehouse) -> DataFrame:
    """One row per written table with its row count."""
    spark = next(iter(wh.tables.values())).sparkSession
    rows = [(t, wh.tables[t].count()) for t in TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")
