"""Jobs over the sheets move no more of them between tasks than their results need."""

from roadmart.plans import jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_snapshot_reads_only_the_columns_it_shows(spark, sf0001):
    assert "time_of_day" not in plan(jobs.release_snapshot_as_of(spark, sf0001))


def test_empty_columns_are_found_without_their_texts(spark, tmp_path):
    rows = spark.sql("""SELECT 1L crash_id, 'Vic' state, 'old' notes, timestamp'2024-01-01' release_ts, 'a' source_file, 1L row_num
                        UNION ALL SELECT 1L, '', NULL, timestamp'2024-02-01', 'b', 1L""")
    for sheet in ("crash_sheet", "fatality_sheet"):
        rows.write.parquet(f"{tmp_path}/{sheet}.parquet")
    empty = {(r.source, r.column_name) for r in jobs.empty_columns(spark, str(tmp_path)).collect()}
    assert ("crash", "notes") in empty and ("crash", "month") in empty and ("fatality", "age") in empty
    assert not {("crash", "state"), ("fatality", "state")} & empty
    cut = jobs._filled_cells(rows, ["state", "notes"])
    assert dict(cut.dtypes)["state"] == dict(cut.dtypes)["notes"] == "boolean"


def test_cleaning_finds_empty_columns_without_their_texts(spark, sf0001, monkeypatch):
    seen = []
    found = jobs.find_empty_columns
    monkeypatch.setattr(jobs, "find_empty_columns", lambda rows: seen.append(dict(rows.dtypes)["state"]) or found(rows))
    for job in (jobs.clean_crashes, jobs.clean_fatalities):
        assert "state" in job(spark, sf0001).columns
    assert seen == ["boolean", "boolean"]
