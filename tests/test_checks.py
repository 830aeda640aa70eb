"""Integrity checks on hand-made warehouse tables with planted violations."""

from roadmart.operators.checks import check_column_types, check_foreign_keys, check_primary_keys, row_violations
from roadmart.plans.publish import declared_types


def _tables(spark):
    dims = {
        "dim_location": spark.createDataFrame(
            [(1, "NSW", "L" * 101, "S", "R", 10, 20, 30), (2, "Vic", "Lga", "S", "R", None, None, None)],
            "location_id bigint, state string, lga_name string, sa4_name string, remoteness_area string, "
            "population_2023_lga bigint, population_2023_remoteness bigint, dwelling_records int"),
        "dim_vehicle": spark.createDataFrame([(1, "Unknown", "False", "TrueTrueTrue")],
                                             "vehicle_id bigint, bus_involvement string, "
                                             "heavy_rigid_truck_involvement string, articulated_truck_involvement string"),
        "dim_crash_type": spark.createDataFrame([(1, "Single")], "crash_type_id bigint, crash_type string"),
        "dim_date": spark.createDataFrame([(1, 2024, 1, 1, "Friday", "Weekday")],
                                          "date_id bigint, year int, month int, quarter int, "
                                          "day_of_week_name string, day_type string"),
        "dim_holiday": spark.createDataFrame([(1, False, True)], "holiday_id bigint, christmas_period boolean, "
                                                                  "easter_period boolean"),
        "dim_person": spark.createDataFrame([(1, 30, "26-40", "Male", "Driver"), (1, 31, "26-40", "Male", "Driver")],
                                            "person_id bigint, age int, age_group string, gender string, road_user string"),
        "dim_time": spark.createDataFrame([(1, "Day"), (None, "Night")], "time_of_day_id bigint, time_of_day string"),
        "dim_road": spark.createDataFrame([(1, "Local Road", 60, "Medium")],
                                          "road_id bigint, road_type string, speed_limit int, speed_category string"),
    }
    facts = {
        "fact_fatal_crash": spark.createDataFrame(
            [(10, 10, 1, 1, 1, 1, 1, 1, 1, 1), (11, 11, 9, 1, None, 1, 1, 1, 2, 1)],
            "fact_crash_id bigint, crash_id bigint, date_id bigint, holiday_id bigint, location_id bigint, "
            "road_id bigint, vehicle_id bigint, crash_type_id bigint, number_fatalities int, crash_count int"),
        "fact_person_fatality": spark.createDataFrame(
            [(1, 10, 1, 1, 1, 1, 1, 1, 1, 1, 1), (2, 11, 1, 1, 7, 1, 1, 1, 1, 1, 1)],
            "fact_person_fatality_id bigint, crash_id bigint, date_id bigint, holiday_id bigint, person_id bigint, "
            "location_id bigint, road_id bigint, vehicle_id bigint, crash_type_id bigint, time_of_day_id bigint, "
            "fatality_count int"),
    }
    return {**dims, **facts}


def test_primary_keys_report_repeats_and_nulls(spark):
    got = {(r["table_name"], r["key_value"]): r["n"] for r in check_primary_keys(_tables(spark)).collect()}
    assert got == {("dim_person", "1"): 2, ("dim_time", None): 1}


def test_foreign_keys_allow_null_and_count_orphans(spark):
    got = {(r["fact_table"], r["column_name"]): r["n"] for r in check_foreign_keys(_tables(spark)).collect()}
    assert got == {("fact_fatal_crash", "date_id"): 1, ("fact_person_fatality", "person_id"): 1}


def test_column_types_count_characters(spark):
    t = _tables(spark)
    t["dim_location"] = t["dim_location"].unionByName(spark.createDataFrame(
        [(3, "Qld", "É" * 100, "S", "R", 1, 1, 1)], t["dim_location"].schema))
    got = {(r["table_name"], r["column_name"]): r["n"] for r in check_column_types(t).collect()}
    assert got == {("dim_location", "lga_name"): 1, ("dim_vehicle", "articulated_truck_involvement"): 1}


def test_row_violations_count_each_row_once(spark):
    t = _tables(spark)
    flagged = row_violations(t, "fact_fatal_crash").where("_bad").select("fact_crash_id").collect()
    assert [r[0] for r in flagged] == [11]
    typed = declared_types(t["fact_fatal_crash"])
    assert dict(typed.dtypes)["number_fatalities"] == "bigint"
