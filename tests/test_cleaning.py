"""Cleaning rules, audit and rejects on hand-made sheet rows."""

import datetime as dt

from roadmart.operators.cleaning import (
    CRASH_RULES,
    FATALITY_RULES,
    cleaning_audit,
    cleaning_rejects,
    clean_records,
    empty_columns,
)
from roadmart.sources.sheets import CRASH_SCHEMA, FATALITY_SCHEMA

TS = dt.datetime(2024, 3, 1, 0, 0)


def crash(**kw):
    base = dict(
        crash_id=1, state="NSW", month="1", year="2024", dayweek="Friday", time="10:00", crash_type="Single",
        bus_involvement="No", heavy_rigid_truck_involvement="No", articulated_truck_involvement="No",
        speed_limit="60", national_remoteness_areas="Inner Regional Australia", sa4_name_2021="Sa4",
        national_lga_name_2021="Lga", national_road_type="Local Road", christmas_period="No", easter_period="No",
        day_of_week="Weekday", time_of_day="Day", number_fatalities="1", notes=None, release_ts=TS,
        source_file="f.xlsx", row_num=1,
    )
    base.update(kw)
    return tuple(base[f] for f in CRASH_SCHEMA.fieldNames())


def fatality(**kw):
    base = dict(
        crash_id=1, state="NSW", month="1", year="2024", dayweek="Friday", time="10:00", crash_type="Single",
        bus_involvement="No", heavy_rigid_truck_involvement="No", articulated_truck_involvement="No",
        speed_limit="60", road_user="Driver", gender="Male", age="30",
        national_remoteness_areas="Inner Regional Australia", sa4_name_2021="Sa4", national_lga_name_2021="Lga",
        national_road_type="Local Road", christmas_period="No", easter_period="No", day_of_week="Weekday",
        time_of_day="Day", release_ts=TS, source_file="f.xlsx", row_num=1,
    )
    base.update(kw)
    return tuple(base[f] for f in FATALITY_SCHEMA.fieldNames())


def test_empty_columns_and_sentinel_only_columns(spark):
    df = spark.createDataFrame([crash(row_num=1), crash(row_num=2, crash_id=2, number_fatalities="-9")], CRASH_SCHEMA)
    assert empty_columns(df) == ["notes"]
    empty = spark.createDataFrame([], CRASH_SCHEMA)
    assert set(empty_columns(empty)) == set(CRASH_SCHEMA.fieldNames())


def test_flags_speed_and_day_type(spark):
    rows = [
        crash(crash_id=1, row_num=1, bus_involvement="Yes", speed_limit="<40", dayweek="Sunday", christmas_period="Yes"),
        crash(crash_id=2, row_num=2, bus_involvement="-9", speed_limit="60.0", dayweek="Fri", easter_period=None),
        crash(crash_id=3, row_num=3, bus_involvement="maybe", speed_limit="-9"),
        crash(crash_id=4, row_num=4, speed_limit="abc"),
        crash(crash_id=5, row_num=5, national_road_type="Unknown", crash_type="Undetermined", time_of_day="Unknown"),
        crash(crash_id=6, row_num=6, national_lga_name_2021="-9", sa4_name_2021=None, bus_involvement=None),
    ]
    df = spark.createDataFrame(rows, CRASH_SCHEMA)
    out = {r["crash_id"]: r for r in clean_records(df, CRASH_RULES).collect()}
    assert set(out) == {1, 2, 6}
    assert (out[1]["bus_involvement"], out[1]["speed_limit"], out[1]["day_of_week"], out[1]["christmas_period"]) == (
        "True", 40, "Weekend", True)
    assert (out[2]["bus_involvement"], out[2]["speed_limit"], out[2]["day_of_week"], out[2]["easter_period"]) == (
        "Unknown", 60, None, None)
    assert (out[6]["national_lga_name_2021"], out[6]["sa4_name_2021"], out[6]["bus_involvement"]) == (
        "Unknown", "Unknown", "Unknown")
    assert "notes" not in clean_records(df, CRASH_RULES).columns
    rejects = {r["crash_id"]: r["reason"] for r in cleaning_rejects(df, CRASH_RULES, "crash").collect()}
    assert rejects == {3: "speed_limit", 4: "speed_limit", 5: "time_of_day"}


def test_person_rules(spark):
    rows = [
        fatality(row_num=1, road_user="Other/-9", gender="-9"),
        fatality(row_num=2, road_user="Unknown", gender=None, age="-9"),
        fatality(row_num=3, road_user=None, gender="Unknown", age="17"),
        fatality(row_num=4),
        fatality(row_num=5),
    ]
    df = spark.createDataFrame(rows, FATALITY_SCHEMA)
    out = sorted(clean_records(df, FATALITY_RULES).collect(), key=lambda r: r["row_num"])
    assert [r["row_num"] for r in out] == [1, 3, 4, 5]
    assert [(r["road_user"], r["gender"], r["age"]) for r in out[:2]] == [("Unknown", "Unknown", 30), ("Unknown", "Unknown", 17)]
    rejects = [(r["row_num"], r["reason"]) for r in cleaning_rejects(df, FATALITY_RULES, "fatality").collect()]
    assert rejects == [(2, "age")]


def test_audit_counts_follow_rule_order(spark):
    rows = [
        fatality(row_num=1, road_user="Other/-9", speed_limit="<40"),
        fatality(row_num=2, speed_limit="Unknown", age="-9"),
        fatality(row_num=3, age="-9", time_of_day=None),
        fatality(row_num=4, time_of_day="Unknown", gender=None),
        fatality(row_num=5, dayweek="Sunday", national_lga_name_2021=None),
    ]
    df = spark.createDataFrame(rows, FATALITY_SCHEMA)
    got = {(r["step"], r["column_name"]): r["n"] for r in cleaning_audit(df, FATALITY_RULES, "fatality").collect()}
    assert got[("road_user_other", "road_user")] == 1
    assert got[("sentinel_null", "speed_limit")] == 1
    assert got[("sentinel_null", "age")] == 2
    assert got[("sentinel_null", "time_of_day")] == 1
    assert got[("speed_corrected", "speed_limit")] == 1
    assert got[("rows_removed", "speed_limit")] == 1
    assert got[("rows_removed", "age")] == 1
    assert got[("rows_removed", "time_of_day")] == 1
    assert got[("filled_unknown", "road_user")] == 1
    assert got[("filled_unknown", "national_lga_name_2021")] == 1
    assert got[("day_type_changed", "day_of_week")] == 1
    assert ("filled_unknown", "gender") not in got


def test_normalize_columns_and_collisions(spark):
    import pytest

    from roadmart.operators.cleaning import normalize_columns

    df = spark.createDataFrame([(1, 2, 3)], ["Crash ID", "Bus \nInvolvement", " Time (of day) "])
    assert normalize_columns(df).columns == ["crash_id", "bus_involvement", "time_of_day"]
    with pytest.raises(ValueError):
        normalize_columns(spark.createDataFrame([(1, 2)], ["A b", "a_B"]))


def test_slice_filter_joins_conditions_with_and(spark):
    from roadmart.operators.cleaning import slice_filter

    df = spark.createDataFrame([(2024, "Busway", True), (2024, "Undetermined", True), (2023, "Busway", False)],
                               "year int, road_type string, holiday boolean")
    got = slice_filter(df, equals={"year": 2024}, within={"road_type": ["Busway", "Local Road"]},
                       between={"year": (2019, 2024)}, flags=["holiday"]).collect()
    assert [tuple(r) for r in got] == [(2024, "Busway", True)]
