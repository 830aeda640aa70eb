"""The build and the refresh move keys between tasks, not whole rows of text."""

from pyspark.sql import functions as F

from roadmart.plans import incremental, jobs
from roadmart.plans import warehouse as plan
from roadmart.session import COMPILED_BYTES, METHOD_LIMIT, fit_generated_methods, scratch_path


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_person_facts_are_numbered_after_their_texts_are_looked_up(spark, sf0001):
    built = jobs.warehouse(spark, sf0001)
    fact = plan.fact_person_fatality(built["clean_fatalities"], built.dims(), checked=True)
    window = _plan(fact).split("Window [", 1)[1]
    assert "Join LeftOuter" in window
    assert fact.exceptAll(built["fact_person_fatality"]).count() == 0
    assert fact.count() == built["fact_person_fatality"].count()


def test_few_touched_crashes_are_broadcast(spark):
    # Rows are made up for the test.
    touched = incremental._written_keys(spark.range(50).select((F.col("id") % 7).alias("crash_id")), scratch_path(spark, "touched"))
    assert touched.count() == 7
    assert "strategy=broadcast" in _plan(spark.range(100).withColumnRenamed("id", "crash_id").join(touched, "crash_id", "left_anti"))


def test_generated_methods_fit_the_compiler_and_a_lower_limit_stays(spark):
    before = spark.conf.get(METHOD_LIMIT)
    try:
        for given, expected in ((65535, COMPILED_BYTES), (4000, 4000)):
            spark.conf.set(METHOD_LIMIT, str(given))
            fit_generated_methods(spark)
            assert int(spark.conf.get(METHOD_LIMIT)) == expected
    finally:
        spark.conf.set(METHOD_LIMIT, before)
