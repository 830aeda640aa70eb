"""Scalar functions on hand-made values."""

from decimal import Decimal

from pyspark.sql import functions as F

from roadmart.functions import columns as C


def _one(spark, expr, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_age_group_left_closed_bins(spark):
    got = _one(spark, C.age_group(F.col("a")), [(0,), (16,), (17,), (25,), (40,), (65,), (200,), (None,), (-1,)], "a int")
    assert got == ["0-17", "0-17", "18-25", "26-40", "41-65", "65+", None, None, None]


def test_speed_category_right_closed_and_null(spark):
    got = _one(spark, C.speed_category(F.col("s")), [(30,), (31,), (50,), (70,), (75,), (100,), (110,), (None,)], "s int")
    assert got == ["Very Low", "Low", "Low", "Medium", "High", "High", "Very High", None]


def test_quarter_and_month_name(spark):
    rows = [(1,), (3,), (4,), (12,), (13,), (None,)]
    assert _one(spark, C.quarter_of_month(F.col("m")), rows, "m int") == [1, 1, 2, 4, 5, None]
    assert _one(spark, C.month_name(F.col("m")), rows, "m int") == ["Jan", "Mar", "Apr", "Dec", None, None]


def test_rate_is_exact_and_rounds_half_away_from_zero(spark):
    rows = [(26, 249334), (4, 466566), (5, 0), (1, None), (1, 200000000)]
    got = _one(spark, C.rate_per(F.col("n"), F.col("d"), 100_000, 2), rows, "n bigint, d bigint")
    # 1 / 200,000,000 * 100,000 = 0.0005 rounds up to 0.00 at two places; 0.005 would round to 0.01.
    assert got == [Decimal("10.43"), Decimal("0.86"), None, None, Decimal("0.00")]
    half = _one(spark, C.rate_per(F.col("n"), F.col("d"), 1, 2), [(1, 200)], "n bigint, d bigint")
    assert half == [Decimal("0.01")]


def test_state_names_and_holiday_flag(spark):
    got = _one(spark, C.state_full_name(F.col("s")), [("NSW",), ("ACT",), ("XX",), (None,)], "s string")
    assert got == ["New South Wales", "Australian Capital Territory", None, None]
    flags = _one(spark, C.holiday_flag(F.col("c"), F.col("e")),
                 [(True, False), (None, True), (None, None), (False, None)], "c boolean, e boolean")
    assert flags == ["Holiday", "Holiday", "Non-Holiday", "Non-Holiday"]


def test_snake_name_is_unicode_aware(spark):
    rows = [("Local Government Area",), ("2023 no.",), (" Time (of day) ",), ("Bus \nInvolvement",), ("Région",), (None,)]
    got = _one(spark, C.snake_name(F.col("h")), rows, "h string")
    assert got == ["local_government_area", "2023_no", "time_of_day", "bus_involvement", "région", None]


def test_contains_total_keeps_null_labels(spark):
    got = _one(spark, C.contains_total(F.col("n")), [("TOTAL NSW",), ("Subtotal",), (None,), ("Bay",)], "n string")
    assert got == [True, True, False, False]


def test_time_label(spark):
    got = _one(spark, C.time_label(F.col("t"), F.col("n")), [("Night", 412), ("Day", None)], "t string, n bigint")
    assert got == ["Night: 412", None]
