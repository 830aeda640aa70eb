"""Matching crash areas to lookup entries whose names carry a state tag.

Two states can have an area of the same name. A lookup then tells them apart
by a tag such as '(NSW)' behind the name, which an exact join cannot match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.functions.columns import STATE_NAMES

#: A state code in parentheses at the end of a name; full stops may follow its letters.
STATE_TAG = r"(?i)\((" + "|".join(r"\.?".join(code) + r"\.?" for code in STATE_NAMES) + r")\)\s*\z"


def tagged_state(name: Column) -> Column:
    """The upper-case state code that the name's tag gives, or NULL for a name without a tag."""
    tag = F.upper(F.regexp_replace(F.regexp_extract(name, STATE_TAG, 1), r"\.", ""))
    return F.when(tag != "", tag)


def bare_name(name: Column) -> Column:
    """The name without its tag and without outer white space."""
    return F.regexp_replace(F.regexp_replace(name, STATE_TAG, ""), r"\A\s+|\s+\z", "")


def _entries(lookup: DataFrame, name: str, value: str, kind: str) -> DataFrame:
    return lookup.select(bare_name(F.col(name)).alias("_bare"), tagged_state(F.col(name)).alias("_tag"), F.lit(kind).alias("_kind"),
                         F.struct(F.col(name).alias("name"), F.col(value).cast("bigint").alias("value")).alias("_entry"))


def _best(kind: str) -> Column:
    """The entry of one lookup that fits a group of candidates best: the only tagged one, else the only untagged one."""
    fits = F.col("_fits") & (F.col("_kind") == kind)
    tagged, plain = fits & F.col("_tag").isNotNull(), fits & F.col("_tag").isNull()
    only = lambda which: F.when(F.count_if(which) == 1, F.any_value(F.when(which, F.col("_entry")), True))
    return F.when(F.count_if(tagged) > 0, only(tagged)).otherwise(only(plain))


def area_name_crosswalk(clean_crashes: DataFrame, populations: DataFrame, dwellings: DataFrame) -> DataFrame:
    """Every crash area but 'Unknown', its clean crashes, and its population and dwelling entries.

    An entry fits an area if the bare names are equal and no tag, on either
    side, names another state; an area without a state fits untagged names
    only. Entries with a tag go before those without. Where none fits, or
    several of the best kind do, the columns are NULL.

    Crashes are counted per area before the join, so a large area costs no
    more than another.
    """
    lga = F.col("national_lga_name_2021") if "national_lga_name_2021" in clean_crashes.columns else F.lit(None).cast("string")
    areas = (clean_crashes.select("state", lga.alias("lga_name")).where("lga_name is null or lga_name != 'Unknown'")
             .groupBy("state", "lga_name").agg(F.count(F.lit(1)).alias("crashes")))
    entries = _entries(populations.where("level = 'lga'"), "area_name", "population_2023", "people").unionByName(
        _entries(dwellings, "lga_name", "dwelling_records", "homes"))
    own = areas.withColumn("_bare", bare_name(F.col("lga_name"))).withColumn("_own", tagged_state(F.col("lga_name")))
    agrees = lambda tag: F.col(tag).isNull() | F.coalesce(F.col(tag) == F.upper("state"), F.lit(False))
    candidates = own.join(entries, "_bare", "left").withColumn("_fits", agrees("_own") & agrees("_tag"))
    best = candidates.groupBy("state", "lga_name", "crashes").agg(_best("people").alias("people"), _best("homes").alias("homes"))
    return best.select("state", "lga_name", "crashes", F.col("people.name").alias("population_name"),
                       F.col("people.value").alias("population_2023"), F.col("homes.name").alias("dwelling_name"),
                       F.col("homes.value").cast("int").alias("dwelling_records"))
