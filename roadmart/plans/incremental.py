"""Applying a new release to an existing warehouse without rebuilding it.

Only the crashes that the release touches are merged, cleaned and looked up
again. Surrogate keys are stable: tuples already in a dimension keep their
ids, and tuples seen for the first time get the next ids in source order (a
new date tuple is appended after the existing ones rather than renumbering the
sorted keys). A tuple that no crash has any more leaves its dimension.

Fact rows of touched crashes are replaced. A death takes its keys from the
tuples that crashes have, so a tuple that comes or goes also changes older
deaths with it: these are found by their natural key and looked up again.
Other fact rows are carried over unchanged, and dimensions whose tuples did not
change are not rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadmart.functions.columns import age_group, quarter_of_month, speed_category
from roadmart.operators.cleaning import CRASH_RULES, FATALITY_RULES, clean_records
from roadmart.operators.joins import broadcast_if_small
from roadmart.operators.releases import latest_release_rows, latest_row_per_key
from roadmart.plans import warehouse as W


def _max_id(df: DataFrame, id_col: str) -> int:
    return df.agg(F.max(id_col)).first()[0] or 0


def _written_keys(rows: DataFrame, path: str) -> DataFrame:
    """The crashes of the rows, written first: few ones are then broadcast, and no whole sheet or fact is moved to meet them."""
    return broadcast_if_small(W._write(rows.select("crash_id").distinct(), path))


def _by_tuple(rows: DataFrame, tuples: DataFrame, pairs: Sequence[tuple[str, str]], how: str) -> DataFrame:
    """Semi or anti join of rows with tuples on (row column, tuple column) pairs, NULL equal to NULL."""
    keys = tuples.select(*[F.col(d).alias(f"_k{i}") for i, (_, d) in enumerate(pairs)]).distinct()
    same = reduce(lambda a, b: a & b, [F.col(f).eqNullSafe(F.col(f"_k{i}")) for i, (f, _) in enumerate(pairs)])
    return rows.join(keys, same, how)


def _gone_tuples(before: DataFrame, now: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Distinct tuples of the replaced rows that no row has now."""
    named = lambda rows: rows.select(*[F.col(f).alias(d) for f, d in pairs])
    return _by_tuple(named(before).distinct(), named(now), [(d, d) for _, d in pairs], "left_anti")


def _new_tuples(source: DataFrame, dim: DataFrame, pairs: Sequence[tuple[str, str]], id_col: str,
                order: Sequence[str] = ("source_file", "row_num")) -> DataFrame:
    """Tuples of `source` absent from `dim` (NULL equal to NULL), numbered after the dimension's largest id."""
    cols = [d for _, d in pairs]
    src = source.select(*[F.col(f).alias(d) for f, d in pairs], *order)
    firsts = src.groupBy(*cols).agg(F.min(F.struct(*order)).alias("_first"))
    fresh = _by_tuple(firsts, dim, [(c, c) for c in cols], "left_anti")
    start = _max_id(dim, id_col)
    return fresh.withColumn(id_col, (F.row_number().over(Window.orderBy("_first")) + F.lit(start)).cast("bigint")).drop("_first")


def refresh_warehouse(
    spark: SparkSession, wh: W.Warehouse, crash_rows: DataFrame, fatality_rows: DataFrame, folder: str
) -> tuple[W.Warehouse, DataFrame]:
    """Apply new sheet rows to `wh`, writing changed tables under `folder`.

    Returns the refreshed warehouse and one row per table:
    (table_name, rows_deleted, rows_inserted, row_count).
    """
    stages = dict(wh.stages)
    stage = f"{folder}/_stages"
    touched_c = _written_keys(crash_rows, f"{stage}/touched_crashes")
    touched_f = _written_keys(fatality_rows, f"{stage}/touched_fatalities")

    cc_old = stages["crash_current"]
    cc_touched = latest_row_per_key(cc_old.join(touched_c, "crash_id", "left_semi").unionByName(crash_rows))
    fc_old = stages["fatality_current"]
    fc_touched = latest_release_rows(fc_old.join(touched_f, "crash_id", "left_semi").unionByName(fatality_rows))
    cc_touched = W._write(cc_touched, f"{stage}/crash_touched")
    fc_touched = W._write(fc_touched, f"{stage}/fatality_touched")
    clean_c_new = W._write(clean_records(cc_touched, CRASH_RULES, wh.dropped["crash"]), f"{stage}/clean_crash_touched")
    clean_f_new = W._write(clean_records(fc_touched, FATALITY_RULES, wh.dropped["fatality"]),
                           f"{stage}/clean_fatality_touched")

    stages["crash_current"] = W._write(
        cc_old.join(touched_c, "crash_id", "left_anti").unionByName(cc_touched), f"{stage}/crash_current")
    stages["fatality_current"] = W._write(
        fc_old.join(touched_f, "crash_id", "left_anti").unionByName(fc_touched), f"{stage}/fatality_current")
    replaced_c = stages["clean_crashes"].join(touched_c, "crash_id", "left_semi")
    replaced_f = stages["clean_fatalities"].join(touched_f, "crash_id", "left_semi")
    stages["clean_crashes"] = W._write(
        stages["clean_crashes"].join(touched_c, "crash_id", "left_anti").unionByName(clean_c_new.select(
            *stages["clean_crashes"].columns)), f"{stage}/clean_crashes")
    stages["clean_fatalities"] = W._write(
        stages["clean_fatalities"].join(touched_f, "crash_id", "left_anti").unionByName(clean_f_new.select(
            *stages["clean_fatalities"].columns)), f"{stage}/clean_fatalities")

    tables = dict(wh.tables)
    report = []
    # Per sheet: the touched rows as they are and as they were, and all rows as they are.
    c_src = [W.with_columns(df, W.CRASH_CLEAN_COLUMNS) for df in (clean_c_new, replaced_c, stages["clean_crashes"])]
    f_src = [W.with_columns(df, W.FATALITY_CLEAN_COLUMNS) for df in (clean_f_new, replaced_f, stages["clean_fatalities"])]
    looked_up_again = [touched_f]
    specs = [
        ("dim_time", c_src, W.TIME_KEY, "time_of_day_id", None),
        ("dim_crash_type", c_src, W.CRASH_TYPE_KEY, "crash_type_id", None),
        ("dim_holiday", c_src, W.HOLIDAY_KEY, "holiday_id", None),
        ("dim_vehicle", c_src, W.VEHICLE_KEY, "vehicle_id", None),
        ("dim_road", c_src, W.ROAD_KEY, "road_id",
         lambda d: d.withColumn("speed_category", speed_category(F.col("speed_limit")))),
        ("dim_date", c_src, W.DATE_KEY, "date_id",
         lambda d: d.withColumn("quarter", quarter_of_month(F.col("month")))),
        ("dim_person", f_src, W.PERSON_KEY, "person_id", lambda d: d.withColumn("age_group", age_group(F.col("age")))),
        ("dim_location", c_src, W.LOCATION_KEY, "location_id", None),
    ]
    for name, (now, before, everything), pairs, id_col, derive in specs:
        dim = tables[name]
        gone = W._write(_gone_tuples(before, everything, pairs), f"{stage}/gone_{name}")
        fresh = _new_tuples(now, dim, pairs, id_col)
        if derive is not None:
            fresh = derive(fresh)
        if name == "dim_location":
            fresh = W.enrich_location(fresh, stages["population_lookup"], stages["dwelling_lookup"])
        fresh = W._write(fresh.select(*dim.columns), f"{stage}/new_{name}")
        n_new, n_gone = fresh.count(), gone.count()
        if n_new or n_gone:
            kept = _by_tuple(dim, gone, [(d, d) for _, d in pairs], "left_anti") if n_gone else dim
            tables[name] = W._write(kept.unionByName(fresh), f"{folder}/{name}")
            if name != "dim_person":  # its tuples come from the deaths themselves
                changed = fresh.select(*gone.columns).unionByName(gone)
                looked_up_again.append(_by_tuple(f_src[2], changed, pairs, "left_semi").select("crash_id"))
        report.append((name, n_gone, n_new, tables[name].count()))

    small = {n: broadcast_if_small(tables[n]) for n in W.DIMENSIONS}
    old_crash = tables["fact_fatal_crash"]
    new_crash = W.fact_fatal_crash(clean_c_new, small, checked=True)
    kept_crash = old_crash.join(touched_c.withColumnRenamed("crash_id", "_t"), F.col("crash_id") == F.col("_t"), "left_anti")
    tables["fact_fatal_crash"] = W._write(W.in_date_ranges(kept_crash.unionByName(new_crash)), f"{folder}/fact_fatal_crash")
    deleted = old_crash.count() - kept_crash.count()
    report.append(("fact_fatal_crash", deleted, new_crash.count(), tables["fact_fatal_crash"].count()))

    touched_f = _written_keys(reduce(DataFrame.union, [df.select("crash_id") for df in looked_up_again]), f"{stage}/crashes_looked_up")
    clean_f_new = f_src[2].join(touched_f, "crash_id", "left_semi")
    old_person = tables["fact_person_fatality"]
    start = _max_id(old_person, "fact_person_fatality_id")
    new_person = W.fact_person_fatality(clean_f_new, small, checked=True).withColumn(
        "fact_person_fatality_id", F.col("fact_person_fatality_id") + F.lit(start))
    kept_person = old_person.join(touched_f, "crash_id", "left_anti").select(*old_person.columns)
    tables["fact_person_fatality"] = W._write(
        W.in_date_ranges(kept_person.unionByName(new_person)), f"{folder}/fact_person_fatality")
    deleted = old_person.count() - kept_person.count()
    report.append(("fact_person_fatality", deleted, new_person.count(), tables["fact_person_fatality"].count()))

    refreshed = W.Warehouse(folder, {n: tables[n] for n in W.TABLES}, stages, wh.dropped)
    summary = spark.createDataFrame(report, "table_name string, rows_deleted bigint, rows_inserted bigint, row_count bigint")
    return refreshed, summary
