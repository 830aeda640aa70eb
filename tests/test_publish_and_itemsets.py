"""Publishing with a broken row, and the two ways to the default selection's itemsets."""

from pyspark.sql import functions as F

from roadmart.operators import mining
from roadmart.operators.checks import PRIMARY_KEYS
from roadmart.plans import jobs
from roadmart.plans.publish import publish_warehouse


def test_a_broken_row_rejects_its_table_and_counts_once(spark, sf0001):
    tables = {name: getattr(jobs, name)(spark, sf0001) for name in PRIMARY_KEYS}
    fact = tables["fact_person_fatality"]
    # Made up for the test: a row without key that also names a road and a time of day that do not exist.
    broken = fact.limit(1).withColumns({"fact_person_fatality_id": F.lit(None).cast("bigint"),
                                        "road_id": F.lit(-5).cast("bigint"), "time_of_day_id": F.lit(-5).cast("bigint")})
    tables["fact_person_fatality"] = fact.unionByName(broken)
    result = {r.table_name: r for r in publish_warehouse(spark, tables, "publish_test").collect()}
    assert set(result) == set(PRIMARY_KEYS)
    rejected = result["fact_person_fatality"]
    assert (rejected.status, rejected.violations, rejected.rows_loaded) == ("rejected", 1, 0)
    assert not spark.catalog.tableExists("publish_test.fact_person_fatality")
    for name in ("dim_time", "dim_road", "fact_fatal_crash"):
        assert (result[name].status, result[name].rows_loaded) == ("loaded", tables[name].count())
        assert spark.table(f"publish_test.{name}").count() == tables[name].count()


def test_itemsets_mined_alone_equal_those_cut_from_the_sweep(spark, sf0001):
    columns = tuple(mining.select_features(*mining.DEFAULT_OPTIONS))
    alone, n = jobs.mined_itemsets(spark, sf0001, columns)
    shared, n_shared = jobs.mined_itemsets(spark, sf0001)
    cut = mining.restrict_itemsets(shared, columns)
    rows = lambda df: {(tuple(sorted(r["items"])), *[r[c] for c in df.columns if c != "items"]) for r in df.collect()}
    assert n == n_shared and rows(alone) == rows(cut) and alone.count() == cut.count() > 0
