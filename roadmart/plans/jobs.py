"""Ready-to-run jobs: each takes a session and the folder of raw input tables
and returns its result as a DataFrame.

Jobs that need the warehouse share one build per session and input folder;
the build is written under the session's work folder (its checkpoint folder),
so later jobs start from short plans over Parquet.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.operators import areas, mining
from roadmart.operators.checks import check_column_types, check_foreign_keys, check_primary_keys
from roadmart.operators.cleaning import CRASH_RULES, FATALITY_RULES, clean_records, empty_columns_frame
from roadmart.operators.cleaning import cleaning_audit as _cleaning_audit
from roadmart.operators.cleaning import cleaning_rejects as _cleaning_rejects
from roadmart.operators.cleaning import empty_columns as find_empty_columns
from roadmart.operators.releases import (
    death_toll_revisions as _death_toll_revisions,
    latest_release_rows,
    latest_row_per_key,
    late_rows as _late_rows,
    release_changes as _release_changes,
    snapshot_as_of,
)
from roadmart.plans import audits, reports
from roadmart.plans import warehouse as plan
from roadmart.plans.append import append_batches, create_growing_table, yearly_batches
from roadmart.plans.publish import declared_types, publish_warehouse, run_report_suite, save_table
from roadmart.plans.query import DEFAULT_STATEMENTS, Statement, batch_report, run_statements
from roadmart.plans.warehouse import (
    DIMENSIONS,
    CleanSheet,
    Warehouse,
    build_warehouse,
    clean_sheet as _clean_sheet,
    duplicate_lookup_names as _duplicate_lookup_names,
    table_counts,
)
from roadmart.session import scratch_path
from roadmart.sources.lookups import (
    boundary_lookup as _boundary_lookup,
    dwelling_lookup as _dwelling_lookup,
    population_headers as _population_headers,
    population_lookup as _population_lookup,
)
from roadmart.sources.sheets import CRASH_TEXT_COLUMNS, FATALITY_TEXT_COLUMNS, RawTables
from roadmart.sources.sinks import export_tables, write_csv

_BUILDS: dict[tuple, Warehouse] = {}

PUBLISH_DATABASE = "roadmart"
#: Results of SQL batches and tables loaded batch by batch; neither shares names with the published warehouse.
BATCH_DATABASE = "roadmart_batches"


def _inputs(spark: SparkSession, folder: str) -> tuple[str, str, tuple]:
    """The session, the folder, and its sheet and lookup files as they are now: changed files are another key."""
    root = spark._jvm.org.apache.hadoop.fs.Path(folder.rstrip("/"))
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for name in ("crash_sheet", "fatality_sheet", "population_cells", "dwelling_lines"):
        path = spark._jvm.org.apache.hadoop.fs.Path(root, f"{name}.parquet")
        if fs.exists(path):
            found += [(name, f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in fs.listStatus(path)]
    return spark.sparkContext.applicationId, folder.rstrip("/"), tuple(found)


def warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The warehouse built from `folder`, shared by the session's jobs until the input files change."""
    key = _inputs(spark, folder)
    if key not in _BUILDS:
        _BUILDS[key] = build_warehouse(spark, RawTables(spark, folder), scratch_path(spark, "warehouse"))
    return _BUILDS[key]


def _tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return warehouse(spark, folder).tables


_SHEETS: dict[tuple, CleanSheet] = {}


def clean_sheet(spark: SparkSession, folder: str, name: str) -> CleanSheet:
    """The 'crash' or 'fatality' sheet, cleaned. Reads nothing else, unless the session has built the warehouse already."""
    key = _inputs(spark, folder)
    if key in _BUILDS:
        wh = _BUILDS[key]
        current, clean = ("crash_current", "clean_crashes") if name == "crash" else ("fatality_current", "clean_fatalities")
        return CleanSheet(wh.stages[current], wh.stages[clean], wh.dropped[name])
    if (*key, name) not in _SHEETS:
        current, rules = (crash_current, CRASH_RULES) if name == "crash" else (fatality_current, FATALITY_RULES)
        _SHEETS[*key, name] = _clean_sheet(current(spark, folder), rules, scratch_path(spark, f"{name}-sheet"))
    return _SHEETS[*key, name]


def _both_sheets(audit):
    """A job that runs `audit` over the current rows of each sheet."""
    def job(spark: SparkSession, folder: str) -> DataFrame:
        parts = [audit(sheet.current, rules, name, sheet.dropped) for name, rules in (("crash", CRASH_RULES), ("fatality", FATALITY_RULES))
                 for sheet in [clean_sheet(spark, folder, name)]]
        return parts[0].unionByName(parts[1])
    job.__name__ = audit.__name__
    job.__doc__ = audit.__doc__
    return job


# Sheets and releases ---------------------------------------------------------------


def crash_current(spark: SparkSession, folder: str) -> DataFrame:
    return latest_row_per_key(RawTables(spark, folder).crash_sheet(), stored=True)


def fatality_current(spark: SparkSession, folder: str) -> DataFrame:
    return latest_release_rows(RawTables(spark, folder).fatality_sheet(), stored=True)


def _filled_cells(sheet: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The sheet with the texts of the columns cut to true, and NULL where there is none."""
    return sheet.withColumns({c: F.when(F.col(c).isNotNull(), True) for c in columns})


def _filled_crashes(spark: SparkSession, folder: str) -> DataFrame:
    """The current crashes, chosen without moving any text: enough to find empty columns."""
    return latest_row_per_key(_filled_cells(RawTables(spark, folder).crash_sheet(), CRASH_TEXT_COLUMNS), stored=True)


def _filled_fatalities(spark: SparkSession, folder: str) -> DataFrame:
    """The current fatality rows, chosen without moving any text."""
    return latest_release_rows(_filled_cells(RawTables(spark, folder).fatality_sheet(), FATALITY_TEXT_COLUMNS), stored=True)


def clean_crashes(spark: SparkSession, folder: str) -> DataFrame:
    return clean_records(crash_current(spark, folder), CRASH_RULES, find_empty_columns(_filled_crashes(spark, folder)))


def clean_fatalities(spark: SparkSession, folder: str) -> DataFrame:
    return clean_records(fatality_current(spark, folder), FATALITY_RULES, find_empty_columns(_filled_fatalities(spark, folder)))


def empty_columns(spark: SparkSession, folder: str) -> DataFrame:
    return empty_columns_frame(_filled_crashes(spark, folder), "crash").unionByName(
        empty_columns_frame(_filled_fatalities(spark, folder), "fatality"))


cleaning_audit = _both_sheets(_cleaning_audit)
cleaning_rejects = _both_sheets(_cleaning_rejects)


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _late_rows(RawTables(spark, folder).crash_sheet())


def release_changes(spark: SparkSession, folder: str) -> DataFrame:
    data = [c for c in CRASH_TEXT_COLUMNS if c != "notes"]
    return _release_changes(RawTables(spark, folder).crash_sheet(), data, stored=True)


def release_snapshot_as_of(spark: SparkSession, folder: str,
                           as_of: dt.datetime = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    ts = F.lit(as_of).cast("timestamp")
    shown = ("crash_id", "state", "year", "month", "number_fatalities", "release_ts", "source_file", "row_num")
    return snapshot_as_of(RawTables(spark, folder).crash_sheet().select(*shown), ts)


def death_toll_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return _death_toll_revisions(RawTables(spark, folder).crash_sheet())


def orphan_fatalities(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables(spark, folder)
    return audits.orphan_fatalities(latest_release_rows(raw.fatality_sheet(), stored=True), raw.crash_sheet())


def fatality_count_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return audits.fatality_count_mismatch(clean_sheet(spark, folder, "crash").clean, clean_sheet(spark, folder, "fatality").clean)


def lga_population_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    return audits.lga_population_unmatched(dim_location(spark, folder), clean_sheet(spark, folder, "crash").clean)


# Lookups ----------------------------------------------------------------------------


def population_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return _population_lookup(RawTables(spark, folder).population_cells())


def population_headers(spark: SparkSession, folder: str) -> DataFrame:
    return _population_headers(RawTables(spark, folder).population_cells())


def dwelling_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return _dwelling_lookup(RawTables(spark, folder).dwelling_lines())


def boundary_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return _boundary_lookup(RawTables(spark, folder).boundary_features())


def duplicate_lookup_names(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables(spark, folder)
    return _duplicate_lookup_names(_population_lookup(raw.population_cells()), _dwelling_lookup(raw.dwelling_lines()))


def area_name_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Population and dwelling entries of every crash area, matched by name and state tag."""
    raw = RawTables(spark, folder)
    return areas.area_name_crosswalk(clean_crashes(spark, folder), _population_lookup(raw.population_cells()),
                                     _dwelling_lookup(raw.dwelling_lines()))


# Warehouse tables ------------------------------------------------------------------


def _table(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return _tables(spark, folder)[name]
    job.__name__ = name
    job.__doc__ = f"The {name} table of the warehouse built from the folder."
    return job


def _dimension(name: str, build, sheet: str = "crash"):
    """A job for one dimension, which needs its own sheet only."""
    def job(spark: SparkSession, folder: str) -> DataFrame:
        built = _BUILDS.get(_inputs(spark, folder))
        return built.tables[name] if built else build(clean_sheet(spark, folder, sheet).clean)
    job.__name__ = name
    job.__doc__ = f"The {name} table of the warehouse."
    return job


dim_vehicle = _dimension("dim_vehicle", plan.dim_vehicle)
dim_crash_type = _dimension("dim_crash_type", plan.dim_crash_type)
dim_date = _dimension("dim_date", plan.dim_date)
dim_holiday = _dimension("dim_holiday", plan.dim_holiday)
dim_person = _dimension("dim_person", plan.dim_person, "fatality")
dim_time = _dimension("dim_time", plan.dim_time)
dim_road = _dimension("dim_road", plan.dim_road)


def dim_location(spark: SparkSession, folder: str) -> DataFrame:
    """The dim_location table of the warehouse. A name that occurs twice in a lookup stops it, as it stops the build."""
    built = _BUILDS.get(_inputs(spark, folder))
    if built:
        return built.tables["dim_location"]
    raw = RawTables(spark, folder)
    populations, dwellings = _population_lookup(raw.population_cells()), _dwelling_lookup(raw.dwelling_lines())
    plan.require_unique_names(populations, dwellings)
    return plan.dim_location(clean_sheet(spark, folder, "crash").clean, populations, dwellings)


def fact_fatal_crash(spark: SparkSession, folder: str) -> DataFrame:
    """The fact_fatal_crash table of the warehouse. Its keys depend on the crashes alone."""
    built = _BUILDS.get(_inputs(spark, folder))
    if built:
        return built.tables["fact_fatal_crash"]
    clean = clean_sheet(spark, folder, "crash").clean
    dims = {job.__name__: job(spark, folder) for job in (dim_date, dim_holiday, dim_road, dim_vehicle, dim_crash_type)}
    return plan.fact_fatal_crash(clean, {**dims, "dim_location": plan.location_keys(clean)})


fact_person_fatality = _table("fact_person_fatality")


def warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ten tables anew from the folder; later jobs of the session use this build."""
    _BUILDS[_inputs(spark, folder)] = build_warehouse(spark, RawTables(spark, folder), scratch_path(spark, "warehouse"))
    return table_counts(warehouse(spark, folder))


def check_primary_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return check_primary_keys(_tables(spark, folder))


def check_foreign_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return check_foreign_keys(_tables(spark, folder))


def check_column_types_job(spark: SparkSession, folder: str) -> DataFrame:
    return check_column_types(_tables(spark, folder))


def warehouse_publish(spark: SparkSession, folder: str) -> DataFrame:
    return publish_warehouse(spark, _tables(spark, folder), PUBLISH_DATABASE)


def warehouse_append(spark: SparkSession, folder: str) -> DataFrame:
    """Load the person fact into an empty published table year by year, then offer the first year again.

    The dimensions are published as built, and every batch is checked against
    them and against the rows already loaded. One row per batch offered.
    """
    built, name = _tables(spark, folder), "fact_person_fatality"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {BATCH_DATABASE}")
    for dim in DIMENSIONS:
        save_table(declared_types(built[dim]), BATCH_DATABASE, dim)
    dims = {dim: spark.table(f"{BATCH_DATABASE}.{dim}") for dim in DIMENSIONS}
    table = f"{BATCH_DATABASE}.{name}"
    create_growing_table(spark, table, declared_types(built[name]))
    batches = yearly_batches(built[name], dims["dim_date"])
    batches += batches[:1]
    results = append_batches(spark, table, name, [rows for _, rows in batches], dims)
    rows = [(i, year, "appended" if appended else "refused", offered, held)
            for i, ((year, _), (appended, offered, held)) in enumerate(zip(batches, results), start=1)]
    return spark.createDataFrame(rows, "batch_no int, year int, status string, rows_offered bigint, table_rows bigint")


def warehouse_sql_batch(spark: SparkSession, folder: str, statements: Sequence[str | Statement] = DEFAULT_STATEMENTS) -> DataFrame:
    """Run SQL statements over the warehouse, each result written as its own table; a failing one does not stop the rest."""
    results = run_statements(spark, _tables(spark, folder), statements, continue_on_error=True, database=BATCH_DATABASE)
    return batch_report(spark, results)


def warehouse_export_csv(spark: SparkSession, folder: str, limit: int | None = None) -> DataFrame:
    return export_tables(_tables(spark, folder), scratch_path(spark, "export"), limit)


def report_suite(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    batch = [
        ("report_time_road", lambda: reports.report_time_road(t)),
        ("report_age_user", lambda: reports.report_age_user(t)),
        ("report_month_time", lambda: reports.report_month_time(t)),
        ("report_holiday", lambda: reports.report_holiday(t)),
        ("report_state_rate", lambda: reports.report_state_rate(t)),
        ("report_yearly_speed", lambda: reports.report_yearly_speed(t)),
    ]
    return run_report_suite(spark, batch, PUBLISH_DATABASE)


# Reports -----------------------------------------------------------------------------


def _report(fn):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return fn(_tables(spark, folder))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


def _crash_report(fn):
    """A job over the crash fact and its places and dates, which need the crash sheet only."""
    def job(spark: SparkSession, folder: str) -> DataFrame:
        built = _BUILDS.get(_inputs(spark, folder))
        return fn(built.tables if built else {table.__name__: table(spark, folder) for table in (dim_location, dim_date, fact_fatal_crash)})
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


report_time_road = _report(reports.report_time_road)
report_age_user = _report(reports.report_age_user)
report_month_time = _report(reports.report_month_time)
report_holiday = _report(reports.report_holiday)
report_state_rate = _crash_report(reports.report_state_rate)
report_yearly_speed = _report(reports.report_yearly_speed)
drill_across_state_year = _report(reports.drill_across_state_year)
recent_years_fatalities = _report(reports.recent_years_fatalities)
holiday_flag_deaths = _report(reports.holiday_flag_deaths)
view_time_road = _report(reports.view_time_road)
view_age_user = _report(reports.view_age_user)
view_month_time = _report(reports.view_month_time)
view_yearly_speed = _report(reports.view_yearly_speed)
view_holiday_matrix = _report(reports.view_holiday_matrix)
state_rate_by_year = _crash_report(reports.state_rate_by_year)
lga_death_rate = _report(reports.lga_death_rate)
remoteness_death_rate = _report(reports.remoteness_death_rate)
dwelling_death_rate = _report(reports.dwelling_death_rate)
lga_year_deaths = _report(reports.lga_year_deaths)


def view_state_map(spark: SparkSession, folder: str) -> DataFrame:
    boundaries = _boundary_lookup(RawTables(spark, folder).boundary_features())
    return reports.view_state_map(_tables(spark, folder), boundaries)


def time_label(spark: SparkSession, folder: str) -> DataFrame:
    return reports.time_label_table(clean_sheet(spark, folder, "crash").clean)


# Approximate aggregates ------------------------------------------------------------------


def approx_distinct_crashes_by_lga(spark: SparkSession, folder: str) -> DataFrame:
    clean = clean_sheet(spark, folder, "fatality").clean
    return clean.groupBy("state", F.col("national_lga_name_2021").alias("lga_name")).agg(
        F.approx_count_distinct("crash_id", rsd=0.01).cast("bigint").alias("crashes_estimate"))


def approx_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    clean = clean_sheet(spark, folder, "fatality").clean
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], 10_000)
    agg = clean.groupBy("road_user").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
    return agg.select("road_user", "n", *[F.col("_q")[i].cast("int").alias(f"age_p{p}") for i, p in enumerate((25, 50, 75))])


# Mining --------------------------------------------------------------------------------------


def _star_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return reports.person_rows(t, DIMENSIONS)


_BASKETS: dict[tuple, DataFrame] = {}


def baskets(spark: SparkSession, folder: str, columns: tuple[str, ...]) -> DataFrame:
    """Baskets of the given columns, written once per session under the work folder."""
    key = (*_inputs(spark, folder), columns)
    if key not in _BASKETS:
        path = scratch_path(spark, "baskets")
        mining.build_baskets(_star_rows(spark, folder), list(columns)).write.parquet(path)
        _BASKETS[key] = spark.read.parquet(path)
    return _BASKETS[key]


def default_baskets(spark: SparkSession, folder: str) -> DataFrame:
    return baskets(spark, folder, tuple(mining.select_features(*mining.DEFAULT_OPTIONS)))


def mining_baskets(spark: SparkSession, folder: str) -> DataFrame:
    return default_baskets(spark, folder)


_ITEMSETS: dict[tuple, tuple[DataFrame, int]] = {}


def sweep_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Baskets holding the items of every column that any of the twelve selections uses."""
    return baskets(spark, folder, tuple(mining.selection_columns()))


def mined_itemsets(spark: SparkSession, folder: str, columns: tuple[str, ...] | None = None) -> tuple[DataFrame, int]:
    """Frequent itemsets over baskets of the columns and the basket count, mined once per session.

    Without columns, the baskets hold those of all selections. Every selection's
    itemsets are an exact restriction of these, so one fit serves the whole sweep.
    """
    columns = columns or tuple(mining.selection_columns())
    key = (*_inputs(spark, folder), columns)
    if key not in _ITEMSETS:
        b = baskets(spark, folder, columns)
        n = b.count()
        _ITEMSETS[key] = (mining.frequent_itemsets(b, mining.MIN_SUPPORT, n), n)
    return _ITEMSETS[key]


def _default_itemsets(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    """Itemsets of the default selection: cut from those of the sweep where the session has them, else mined alone."""
    columns = tuple(mining.select_features(*mining.DEFAULT_OPTIONS))
    if (*_inputs(spark, folder), tuple(mining.selection_columns())) in _ITEMSETS:
        itemsets, n = mined_itemsets(spark, folder)
        return mining.restrict_itemsets(itemsets, columns), n
    return mined_itemsets(spark, folder, columns)


def frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    return _default_itemsets(spark, folder)[0]


def association_rules(spark: SparkSession, folder: str) -> DataFrame:
    itemsets, n = _default_itemsets(spark, folder)
    return mining.rules_from_itemsets(itemsets, n, None, mining.MIN_LIFT)


def targeted_rules(spark: SparkSession, folder: str) -> DataFrame:
    itemsets, n = _default_itemsets(spark, folder)
    return mining.top_rules(mining.targeted(mining.rules_from_itemsets(itemsets, n, mining.TARGET_PREFIX)), 10)


_SWEEPS: dict[tuple, DataFrame] = {}


def rule_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Top road-user rules of all twelve selections, written once per session under the work folder."""
    key = _inputs(spark, folder)
    if key not in _SWEEPS:
        itemsets, n = mined_itemsets(spark, folder)
        path = scratch_path(spark, "rule-sweep")
        mining.rule_sweep(sweep_baskets(spark, folder), k=50, itemsets=itemsets, n=n).write.parquet(path)
        _SWEEPS[key] = spark.read.parquet(path)
    return _SWEEPS[key]


def rule_mining_export(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 strongest distinct rules of the sweep, also written as one headered CSV file."""
    path = scratch_path(spark, "rules")
    mining.export_rules(rule_sweep(spark, folder), 50).write.parquet(path)
    exported = spark.read.parquet(path)
    write_csv(exported.orderBy("rank").drop("rank"), f"{path}-csv", single_file=True)
    return exported


def rules_by_state(spark: SparkSession, folder: str) -> DataFrame:
    out = mining.rules_by_group(default_baskets(spark, folder), "state=", 10)
    return out.withColumnRenamed("group", "state")


def sampled_targeted_rules(spark: SparkSession, folder: str) -> DataFrame:
    return mining.sampled_rules(default_baskets(spark, folder), 0.1).select(
        "antecedent", "consequent", "support", "confidence", "lift")




# Releases applied incrementally ---------------------------------------------------------------


def release_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert every release of the crash sheet into a current table kept under the work folder."""
    from roadmart.streaming.merge import merge_releases
    return merge_releases(spark, RawTables(spark, folder).crash_sheet(), scratch_path(spark, "crash-merge"))


def monthly_deaths_on_time(spark: SparkSession, folder: str) -> DataFrame:
    from roadmart.operators.releases import monthly_deaths_on_time as on_time
    return on_time(RawTables(spark, folder).crash_sheet())


# Road-user model ---------------------------------------------------------------------------------


def road_user_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out deaths scored by a road-user model trained on the other deaths."""
    from roadmart.operators.classify import train_and_score
    return train_and_score(_star_rows(spark, folder))
