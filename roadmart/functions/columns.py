"""Scalar column functions: bands, labels, rates and calendar helpers.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age groups: left-closed bins [0,17), [17,25), [25,40), [40,65), [65,200) and their labels.
AGE_EDGES = (0, 17, 25, 40, 65, 200)
AGE_LABELS = ("0-17", "18-25", "26-40", "41-65", "65+")

# Speed categories: right-closed upper bounds 30, 50, 70, 100 and the open band above 100.
SPEED_EDGES = (30, 50, 70, 100)
SPEED_LABELS = ("Very Low", "Low", "Medium", "High", "Very High")

# State codes and their full names.
STATE_NAMES = {
    "NSW": "New South Wales",
    "Vic": "Victoria",
    "Qld": "Queensland",
    "SA": "South Australia",
    "WA": "Western Australia",
    "Tas": "Tasmania",
    "NT": "Northern Territory",
    "ACT": "Australian Capital Territory",
}

# Short month names for months 1 to 12.
MONTH_NAMES = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def bucket_left_closed(c: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the bin [edges[i], edges[i+1]) that holds c; NULL outside all bins."""
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c >= lo) & (c < hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def bucket_right_closed(c: Column, bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the first band whose upper bound is >= c; the last label is the open top band.

    NULL input stays NULL and never falls into the top band.
    """
    expr = None
    for hi, label in zip(bounds, labels):
        expr = F.when(c <= hi, label) if expr is None else expr.when(c <= hi, label)
    return expr.when(c > bounds[-1], labels[len(bounds)])


def age_group(age: Column) -> Column:
    return bucket_left_closed(age, AGE_EDGES, AGE_LABELS)


def speed_category(speed: Column) -> Column:
    return bucket_right_closed(speed.cast("int"), SPEED_EDGES, SPEED_LABELS)


def quarter_of_month(month: Column) -> Column:
    """(month - 1) div 3 + 1; NULL for NULL."""
    return (F.floor((month - 1) / 3) + 1).cast("int")


def clean_label(c: Column) -> Column:
    """Strip outer white space (tabs included), then remove double quotes."""
    return F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), '"', "")


def contains_total(c: Column) -> Column:
    """True when the label contains 'total' in any case; NULL labels give False."""
    return F.coalesce(F.lower(c).contains("total"), F.lit(False))


def snake_name(c: Column) -> Column:
    """Runs of characters other than letters, digits and '_' become one '_';
    outer '_' are removed and the result is lower-cased (Unicode aware)."""
    replaced = F.regexp_replace(c, r"[^\p{L}\p{N}_]+", "_")
    return F.lower(F.regexp_replace(replaced, r"^_+|_+$", ""))


def subtotal_label(c: Column, label: str) -> Column:
    """A rolled-up key (or a real NULL) shown as its 'All ...' label."""
    return F.coalesce(c.cast("string"), F.lit(label))


def rate_per(numerator: Column, denominator: Column, per: int, scale: int) -> Column:
    """numerator * per / denominator, exact, rounded half away from zero to `scale` places.

    Integer arithmetic in decimal(38,0) avoids any intermediate rounding. NULL
    when the denominator is NULL, zero or negative.
    """
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    scaled = F.abs(n) * F.lit(per * 10**scale).cast("decimal(38,0)")
    doubled, whole = (scaled * 2 + d).cast("decimal(38,0)"), (d * 2).cast("decimal(38,0)")
    # Without its remainder the division is exact, whatever scale the quotient gets.
    rounded = ((doubled - doubled % whole) / F.when(whole != 0, whole)).cast("decimal(38,0)")
    signed = F.when(n < 0, -rounded).otherwise(rounded)
    value = (signed / F.lit(10**scale).cast("decimal(38,0)")).cast(f"decimal(20,{scale})")
    return F.when(d > 0, value)


def state_full_name(code: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in STATE_NAMES.items() for x in kv])
    return F.try_element_at(mapping, code)


def month_name(month: Column) -> Column:
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    return F.when(month.between(1, 12), F.try_element_at(names, month.cast("int")))


def holiday_flag(christmas: Column, easter: Column) -> Column:
    """'Holiday' when either period flag is true, otherwise 'Non-Holiday'."""
    return F.when(F.coalesce(christmas, F.lit(False)) | F.coalesce(easter, F.lit(False)), "Holiday").otherwise(
        "Non-Holiday"
    )


def recent_years_indicator(year: Column, first: int = 2019, last: int = 2023) -> Column:
    """1 for years in [first, last], else NULL: a measure meant to be summed."""
    return F.when(year.between(first, last), F.lit(1))


def time_label(time_of_day: Column, total: Column) -> Column:
    """'<time of day>: <total>' with the total as a whole number; NULL for a NULL total."""
    return F.when(total.isNotNull(), F.concat(time_of_day, F.lit(": "), F.round(total).cast("bigint").cast("string")))


def unix_date_of(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def months_since_crash(release_ts: Column, year: Column, month: Column) -> Column:
    """Whole months between the crash month and the UTC month of the release."""
    release_day = unix_date_of(release_ts)
    return ((F.year(release_day) * 12 + F.month(release_day)) - (year * 12 + month)).cast("int")
