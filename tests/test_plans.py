"""Physical plans of the main jobs: no row-at-a-time Python, no cartesian products,
broadcast lookups, pruned and filtered fact scans."""

import pytest
from pyspark.sql import functions as F

from roadmart.plans import jobs
from roadmart.plans.warehouse import in_date_ranges


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

JOBS = {
    "crash_current": jobs.crash_current,
    "fatality_current": jobs.fatality_current,
    "clean_fatalities": jobs.clean_fatalities,
    "fact_person_fatality": jobs.fact_person_fatality,
    "report_time_road": jobs.report_time_road,
    "report_holiday": jobs.report_holiday,
    "report_state_rate": jobs.report_state_rate,
    "lga_year_deaths": jobs.lga_year_deaths,
    "drill_across_state_year": jobs.drill_across_state_year,
    "check_foreign_keys": jobs.check_foreign_keys_job,
    "release_changes": jobs.release_changes,
    "mining_baskets": jobs.mining_baskets,
}


@pytest.mark.parametrize("name", list(JOBS))
def test_no_python_rows_or_cartesian_products(spark, sf0001, name):
    plan = _plan(JOBS[name](spark, sf0001))
    for bad in FORBIDDEN:
        assert bad not in plan, f"{name}: {bad}"


def test_report_scans_pruned_fact_within_date_range(spark, sf0001):
    df = jobs.report_time_road(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "GreaterThanOrEqual(date_id," in plan and "LessThanOrEqual(date_id," in plan
    assert "ReadSchema: struct<date_id:bigint,road_id:bigint,time_of_day_id:bigint,fatality_count:int>" in plan


def test_fact_build_lookups_are_broadcast(spark, sf0001):
    wh = jobs.warehouse(spark, sf0001)
    from roadmart.plans.warehouse import fact_fatal_crash

    plan = _plan(fact_fatal_crash(wh.stages["clean_crashes"], wh.dims(), checked=True))
    assert plan.count("BroadcastHashJoin") == 6 and "SortMergeJoin" not in plan


def test_fact_files_hold_separate_date_ranges(spark, tmp_path):
    rows = spark.range(20_000).selectExpr("id as fact_crash_id", "if(id % 3 = 0, 7, id * 7919 % 900) as date_id").repartition(9)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        in_date_ranges(rows).write.parquet(f"{tmp_path}/fact")
    finally:
        spark.conf.set(setting, before)
    spans = sorted((r.first, r.last, r.n) for r in spark.read.parquet(f"{tmp_path}/fact").groupBy(F.input_file_name()).agg(
        F.min("date_id").alias("first"), F.max("date_id").alias("last"), F.count("*").alias("n")).collect())
    assert len(spans) >= 6 and all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
    assert sum(first <= 850 and last >= 800 for first, last, _ in spans) <= 2  # what a report on these dates reads
    assert max(n for _, _, n in spans) < 5_000  # though a third of the rows have one date
