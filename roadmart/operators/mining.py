"""Association-rule mining over one basket per death.

A basket holds 'column=value' items, at most one per selected column. Equal
baskets are first counted together, so that the work of mining depends on how
many different baskets there are. Pattern growth then runs per item: for every
frequent item, the more frequent items beside it are counted up by Spark and
mined in one task, which keeps each different combination once. Rules and
their ranking are then ordinary DataFrame work on the (small) rule table.

Support thresholds are applied exactly: an itemset is frequent when its count
f satisfies f >= support * n, worked out in rational arithmetic so that an
item in exactly 2% of the baskets is frequent.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from fractions import Fraction
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadmart.operators.joins import broadcast_if_small
from roadmart.session import work_dir

# Columns that every selection keeps.
BASE_FEATURES = ("gender", "age_group", "road_type", "time_of_day", "crash_type", "day_type", "road_user", "state")
# Option groups of a selection: one speed, one holiday and one vehicle column.
SPEED_OPTIONS = {"limit": "speed_limit", "category": "speed_category"}
HOLIDAY_OPTIONS = {"easter": "easter_period", "christmas": "christmas_period"}
VEHICLE_OPTIONS = {
    "bus": "bus_involvement", "heavy": "heavy_rigid_truck_involvement", "articulated": "articulated_truck_involvement",
}
DEFAULT_OPTIONS = ("limit", "easter", "bus")

MIN_SUPPORT = Fraction(1, 50)
MIN_CONFIDENCE = 0.60
MIN_LIFT = 1.0
TARGET_PREFIX = "road_user="


def select_features(speed: str = "limit", holiday: str = "easter", vehicle: str = "bus") -> list[str]:
    """The base columns plus one column per option group; an unknown option adds nothing."""
    cols = list(BASE_FEATURES)
    for options, choice in ((SPEED_OPTIONS, speed), (HOLIDAY_OPTIONS, holiday), (VEHICLE_OPTIONS, vehicle)):
        if choice in options:
            cols.append(options[choice])
    return cols


def all_selections() -> list[tuple[str, list[str]]]:
    """The twelve selections as (combo tag 'speed_holiday_vehicle', columns)."""
    return [
        (f"{s}_{h}_{v}", select_features(s, h, v))
        for s, h, v in product(SPEED_OPTIONS, HOLIDAY_OPTIONS, VEHICLE_OPTIONS)
    ]


def item_text(name: str, dtype: str) -> Column:
    """'name=value' for a non-NULL value: booleans read True/False, numbers as decimal text."""
    c = F.col(name)
    if dtype == "boolean":
        value = F.when(c, F.lit("True")).when(~c, F.lit("False"))
    else:
        value = c.cast("string")
    return F.concat(F.lit(f"{name}="), value)


def build_baskets(rows: DataFrame, columns: Sequence[str], id_col: str = "fact_person_fatality_id") -> DataFrame:
    """One basket per row: its non-NULL 'column=value' items, sorted, without repeats."""
    types = dict(rows.dtypes)
    items = F.array_sort(F.array_distinct(F.array_compact(F.array(*[item_text(c, types[c]) for c in columns]))))
    return rows.select(id_col, items.alias("items"))


def keep_columns(items: Column, columns: Iterable[str]) -> Column:
    """Only the items of the given columns."""
    prefixes = [f"{c}=" for c in columns]
    return F.filter(items, lambda x: F.lit(False) if not prefixes else _any_prefix(x, prefixes))


def _any_prefix(x: Column, prefixes: Sequence[str]) -> Column:
    cond = x.startswith(prefixes[0])
    for p in prefixes[1:]:
        cond = cond | x.startswith(p)
    return cond


def min_count(n: int, support: Fraction | float) -> int:
    """Smallest count f with f >= support * n, in exact arithmetic."""
    s = Fraction(support).limit_denominator(10**9) if isinstance(support, float) else Fraction(support)
    return max(1, math.ceil(s * n))


def counted_baskets(baskets: DataFrame, *by: str) -> DataFrame:
    """Every different basket once (per value of the `by` columns), with the number of its copies; checkpointed."""
    work_dir(baskets.sparkSession)
    return baskets.where("items is not null").groupBy(*by, "items").agg(F.count(F.lit(1)).alias("copies")).checkpoint()


def _growing(least: int):
    """Grows the itemsets whose rarest item is the group's, from the more frequent items beside it."""
    def grow(group: pa.Table) -> pa.Table:
        last, before = group.column("last")[0].as_py(), group.column("before").combine_chunks()
        sizes = before.value_lengths().to_numpy()
        held = np.zeros((len(group), last - 1), bool)
        held[np.repeat(np.arange(len(group)), sizes), before.flatten().to_numpy() - 1] = True
        found: list[tuple[list[int], int]] = []

        def extend(itemset: list[int], held: np.ndarray, copies: np.ndarray) -> None:
            found.append((itemset, int(copies.sum())))
            portions = range(0, len(held), 1 << 16)
            counts = sum(copies[i:i + (1 << 16)] @ held[i:i + (1 << 16)].astype(float) for i in portions)
            for item in np.flatnonzero(counts >= least):
                inside = held[:, item]
                extend([*itemset, int(item) + 1], held[inside, :item], copies[inside])

        extend([last], held, group.column("copies").to_numpy().astype(float))
        return pa.table({"ranks": pa.array([f[0] for f in found], pa.list_(pa.int64())), "freq": [f[1] for f in found]})
    return grow


def _mined(counted: DataFrame, n: int, support: Fraction | float) -> DataFrame:
    """Frequent itemsets of counted baskets, of which there are n with copies."""
    least = min_count(n, support)
    single = counted.select(F.explode(F.array_distinct("items")).alias("item"), "copies").groupBy("item").agg(
        F.sum("copies").alias("freq")).where(F.col("freq") >= least)
    # At most (items per basket) / support items are frequent.
    names = [r["item"] for r in single.orderBy(F.desc("freq"), "item").collect()]
    if not names:
        return counted.sparkSession.createDataFrame([], "items array<string>, freq bigint, support double")
    known = F.lit(names)
    ranks = F.filter(F.transform(F.array_distinct("items"), lambda x: F.array_position(known, x)), lambda r: r > 0)
    ranked = counted.select(F.array_sort(ranks).alias("ranks"), "copies").groupBy("ranks").agg(F.sum("copies").alias("copies"))
    beside = ranked.select("ranks", "copies", F.posexplode("ranks").alias("place", "last")).groupBy(
        "last", F.slice("ranks", F.lit(1), F.col("place")).alias("before")).agg(F.sum("copies").alias("copies"))
    # An explicit number of partitions: these few rows are much work, and would otherwise be merged into one task.
    grown = beside.repartition(max(len(names), counted.sparkSession.sparkContext.defaultParallelism), "last").groupBy("last").applyInArrow(
        _growing(least), "ranks array<bigint>, freq bigint")
    return grown.select(
        F.array_sort(F.transform("ranks", lambda r: F.element_at(known, r.cast("int")))).alias("items"), "freq",
        (F.col("freq").cast("double") / F.lit(float(n))).alias("support"),
    ).checkpoint()


def frequent_itemsets(baskets: DataFrame, support: Fraction | float = MIN_SUPPORT, n: int | None = None) -> DataFrame:
    """Itemsets contained in at least support * n baskets, any length; items sorted.

    The itemsets are mined once and checkpointed, so every rule query over
    them reuses the result instead of mining again.
    """
    n = baskets.count() if n is None else n
    if n == 0:
        return baskets.sparkSession.createDataFrame([], "items array<string>, freq bigint, support double")
    return _mined(counted_baskets(baskets), n, support)


def rules_from_itemsets(itemsets: DataFrame, n: int, consequent_prefix: str | None = None,
                        min_lift: float = MIN_LIFT) -> DataFrame:
    """Single-consequent rules A -> c from frequent itemsets (items sorted), with lift >= min_lift.

    Every frequent X with two or more items gives one candidate per item c
    (only items starting with `consequent_prefix` when given); f(A) and f(c)
    come from the itemsets themselves, since subsets of frequent sets are
    frequent. support = f(X) / n, confidence = f(X) / f(A), lift = confidence / (f(c) / n).
    """
    multi = itemsets.where(F.size("items") >= 2).select("items", F.col("freq").alias("_fx"))
    cand = multi.select("_fx", "items", F.explode("items").alias("consequent"))
    if consequent_prefix:
        cand = cand.where(F.col("consequent").startswith(consequent_prefix))
    cand = cand.select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "_fx")
    ante = itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("_fa"))
    single = itemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("_fc"))
    joined = cand.join(broadcast_if_small(ante), "antecedent").join(broadcast_if_small(single), "consequent")
    nf = F.lit(float(n))
    confidence = F.col("_fx").cast("double") / F.col("_fa").cast("double")
    lift = confidence / (F.col("_fc").cast("double") / nf)
    rules = joined.select(
        "antecedent", "consequent", (F.col("_fx").cast("double") / nf).alias("support"),
        confidence.alias("confidence"), lift.alias("lift"),
    )
    return rules.where(F.col("lift") >= min_lift)


def association_rules(
    baskets: DataFrame, support: Fraction | float = MIN_SUPPORT, min_lift: float = MIN_LIFT, n: int | None = None,
    consequent_prefix: str | None = None,
) -> DataFrame:
    """Single-consequent rules A -> c among the frequent itemsets, with lift >= min_lift.

    support = f(A and c) / n, confidence = f(A and c) / f(A), lift = confidence / (f(c) / n).
    """
    n = baskets.count() if n is None else n
    if n == 0:
        return baskets.sparkSession.createDataFrame(
            [], "antecedent array<string>, consequent string, support double, confidence double, lift double")
    return rules_from_itemsets(frequent_itemsets(baskets, support, n), n, consequent_prefix, min_lift)


def rule_order() -> list[Column]:
    """Lift, then confidence (both descending), then antecedent text, then consequent."""
    return [F.col("lift").desc(), F.col("confidence").desc(),
            F.array_join("antecedent", ", ").asc(), F.col("consequent").asc()]


def targeted(rules: DataFrame, prefix: str = TARGET_PREFIX, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules whose consequent starts with `prefix` and whose confidence reaches the threshold."""
    return rules.where(F.col("consequent").startswith(prefix) & (F.col("confidence") >= min_confidence))


def top_rules(rules: DataFrame, k: int, partition: Sequence[str] = ()) -> DataFrame:
    """The first k rules in rule order (per partition), with a 1-based rank."""
    if partition:
        w = Window.partitionBy(*partition).orderBy(*rule_order())
        ranked = rules.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
        return ranked.select(*partition, "rank", "antecedent", "consequent", "support", "confidence", "lift")
    top = rules.orderBy(*rule_order()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*rule_order())).cast("int"))
    return ranked.select("rank", "antecedent", "consequent", "support", "confidence", "lift")


def targeted_rules(baskets: DataFrame, k: int = 10, n: int | None = None) -> DataFrame:
    """The k strongest road-user rules of a basket table."""
    return top_rules(targeted(association_rules(baskets, n=n, consequent_prefix=TARGET_PREFIX)), k)


def restrict_itemsets(itemsets: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The itemsets whose items all belong to `columns`.

    Over baskets that hold these columns and more, this is exactly the set of
    frequent itemsets of the baskets cut to `columns`, with the same counts,
    because cutting a basket removes no item of such an itemset.
    """
    prefixes = [f"{c}=" for c in columns]
    return itemsets.where(F.forall("items", lambda x: _any_prefix(x, prefixes)))


def rule_sweep(all_baskets: DataFrame, selections: Sequence[tuple[str, Sequence[str]]] | None = None,
               k: int = 50, itemsets: DataFrame | None = None, n: int | None = None) -> DataFrame:
    """Top-k road-user rules for every selection, tagged by its combo.

    `all_baskets` holds the items of every column any selection uses. The
    itemsets are mined once over these baskets (or passed in, mined from
    them); a selection's frequent itemsets are those whose items all come from
    its own columns, since every row is a basket of every selection and n is
    shared. Each selection then derives and ranks its rules from its share.
    """
    selections = selections or all_selections()
    n = all_baskets.count() if n is None else n
    if n == 0:
        return all_baskets.sparkSession.createDataFrame(
            [], "combo string, rank int, antecedent array<string>, consequent string, "
                "support double, confidence double, lift double")
    itemsets = frequent_itemsets(all_baskets, MIN_SUPPORT, n) if itemsets is None else itemsets

    def derive(combo: str, cols: Sequence[str]) -> DataFrame:
        rules = targeted(rules_from_itemsets(restrict_itemsets(itemsets, cols), n, TARGET_PREFIX))
        return top_rules(rules, k).select(F.lit(combo).alias("combo"), "*")

    return _union(_concurrently(all_baskets.sparkSession, [(derive, (c, cols)) for c, cols in selections]))


def _concurrently(spark, tasks, workers: int = 4) -> list[DataFrame]:
    """Run independent fits as concurrent Spark jobs; each result is checkpointed (k rows)."""
    work_dir(spark)
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        futures = [pool.submit(lambda f=f, a=a: f(*a).checkpoint()) for f, a in tasks]
        return [fut.result() for fut in futures]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def format_itemset(items: Column) -> Column:
    """'{a, b}' with items sorted by code point."""
    return F.concat(F.lit("{"), F.array_join(F.array_sort(items), ", "), F.lit("}"))


def round_half_even(x: Column, places: int = 3) -> Column:
    scale = float(10**places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def export_rules(sweep: DataFrame, k: int = 50) -> DataFrame:
    """The k strongest distinct rules of a sweep, formatted, with 3-decimal metrics.

    Sorting uses the unrounded metrics; a row equal in all five formatted
    columns to an earlier row is dropped.
    """
    formatted = sweep.select(
        "lift", "confidence", "antecedent", "consequent",
        format_itemset(F.col("antecedent")).alias("antecedents"),
        format_itemset(F.array(F.col("consequent"))).alias("consequents"),
        round_half_even(F.col("support")).alias("r_support"),
        round_half_even(F.col("confidence")).alias("r_confidence"),
        round_half_even(F.col("lift")).alias("r_lift"),
    )
    five = ["antecedents", "consequents", "r_support", "r_confidence", "r_lift"]
    first = formatted.withColumn("_dup", F.row_number().over(Window.partitionBy(*five).orderBy(*rule_order())))
    kept = first.where(F.col("_dup") == 1).orderBy(*rule_order()).limit(k)
    ranked = kept.withColumn("rank", F.row_number().over(Window.orderBy(*rule_order())).cast("int"))
    return ranked.select(
        "rank", "antecedents", "consequents", F.col("r_support").alias("support"),
        F.col("r_confidence").alias("confidence"), F.col("r_lift").alias("lift"),
    )


def rules_by_group(baskets: DataFrame, group_prefix: str, k: int = 10,
                   groups: Sequence[str] | None = None) -> DataFrame:
    """Top-k road-user rules mined separately within each group of baskets.

    The group is the value of the basket's `group_prefix` item (such as
    'state='), which is removed from the basket; baskets without it are left
    out. The baskets are read once, to count equal ones; each group is then
    mined from its different baskets.
    """
    tagged = baskets.select(
        F.try_element_at(F.filter("items", lambda x: x.startswith(group_prefix)), F.lit(1)).alias("_g"),
        F.filter("items", lambda x: ~x.startswith(group_prefix)).alias("items"),
    ).where(F.col("_g").isNotNull()).select(F.substr(F.col("_g"), F.lit(len(group_prefix) + 1)).alias("group"), "items")
    counted = counted_baskets(tagged, "group")
    counts = {r["group"]: r["n"] for r in counted.groupBy("group").agg(F.sum("copies").alias("n")).collect()}
    if groups is None:
        groups = list(counts)
    def mine(g: str) -> DataFrame:
        itemsets = _mined(counted.where(F.col("group") == g), counts[g], MIN_SUPPORT)
        rules = top_rules(targeted(rules_from_itemsets(itemsets, counts[g], TARGET_PREFIX)), k)
        return rules.select(F.lit(g).alias("group"), "*")

    tasks = [(mine, (g,)) for g in sorted(groups) if counts.get(g)]
    if not tasks:
        return baskets.sparkSession.createDataFrame(
            [], "group string, rank int, antecedent array<string>, consequent string, "
                "support double, confidence double, lift double")
    return _union(_concurrently(baskets.sparkSession, tasks))


def sampled_rules(baskets: DataFrame, fraction: float = 0.1, seed: int = 20240601) -> DataFrame:
    """Road-user rules estimated on a uniform Bernoulli sample of the baskets (no top-k)."""
    sample = baskets.sample(withReplacement=False, fraction=fraction, seed=seed)
    return targeted(association_rules(sample, consequent_prefix=TARGET_PREFIX))


def selection_columns(selections: Mapping[str, Sequence[str]] | None = None) -> list[str]:
    """Every column used by any of the twelve selections."""
    cols: list[str] = []
    for _, sel in (selections.items() if selections else all_selections()):
        for c in sel:
            if c not in cols:
                cols.append(c)
    return cols
