"""Jobs read no more tables than they need, and give what the whole build gives."""

import shutil

import pytest

from roadmart.plans import jobs
from roadmart.plans.warehouse import DuplicateLookupNames, build_warehouse
from roadmart.session import scratch_path
from roadmart.sources.sheets import RawTables
from tests.compare import multiset

FROM_CRASHES = (jobs.dim_time, jobs.dim_vehicle, jobs.dim_crash_type, jobs.dim_date, jobs.dim_holiday, jobs.dim_road, jobs.fact_fatal_crash)


def test_single_sheets_are_enough(spark, sf0001, tmp_path):
    for sheet in ("crash", "fatality"):
        shutil.copy(f"{sf0001}/{sheet}_sheet.parquet", f"{tmp_path}/{sheet}_sheet.parquet")
        if sheet == "crash":
            assert jobs.time_label(spark, str(tmp_path)).count() > 0  # before the other sheet has come
    built = build_warehouse(spark, RawTables(spark, sf0001), scratch_path(spark, "wh"))
    for job in (*FROM_CRASHES, jobs.dim_person, jobs.cleaning_audit, jobs.cleaning_rejects):
        whole = built.tables.get(job.__name__)
        whole = spark.read.parquet(f"{built.folder}/{job.__name__}") if whole is None else whole
        assert multiset(job(spark, str(tmp_path)).collect()) == multiset(whole.select(*whole.columns).collect()), job.__name__


def test_a_repeated_lookup_name_stops_the_build(spark, sf0001):
    class Twice(RawTables):
        def dwelling_lines(self):
            lines = super().dwelling_lines()
            again = lines.where("line_no = 12").selectExpr("line_no + 0 as line_no", "line")
            return lines.unionByName(again)

    folder = scratch_path(spark, "wh")
    with pytest.raises(DuplicateLookupNames):
        build_warehouse(spark, Twice(spark, sf0001), folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    assert not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
