"""Mixing sources to target weights by hierarchical budgeting.

Documents hang in a tree, by default form - language - source. A token budget
flows from the root: at every node the children share it by weight, and a child
that holds too few tokens passes its shortage to its siblings. Only what a whole
branch cannot supply goes back to the level above. Each leaf then spends its
budget on whole seeded epochs and the token-prefix of one more.

Everything is DataFrame work. Texts are never shuffled: the place where a leaf's
last epoch ends is found from sums over ranges of the seeded order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadmart.llm.texts import documents, stored

#: Relative weights of the branches; what isn't listed weighs 1.
WEIGHTS = {"form": {"long": 2.0, "short": 3.0}, "lang": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}}
#: Tokens to take, as a share of those there are, and how often a document may be repeated.
BUDGET, EPOCHS = 0.8, 2
#: From this many characters on, a text is long.
LONG = 4000
RANGES = 4096


def text_tokens(text: Column) -> Column:
    """Estimated tokens: one for every four bytes, and one end mark."""
    return F.coalesce(F.floor(F.octet_length(text) / 4), F.lit(0)) + 1


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    out = F.lit(1.0)
    for name, weight in weights.get(level, {}).items():
        out = F.when(F.col(level) == name, F.lit(float(weight))).otherwise(out)
    return out


def share_out(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], budget: Column) -> DataFrame:
    """The leaves (levels, supply) with the part of the budget that each may spend, as ``budget``.

    At every node the budget rises like water in vessels as wide as the weights:
    full children stop, the others share the rest. A branch never gets more than
    it can supply, so nothing is lost while any sibling has tokens left. A leaf
    at or below a branch of weight 0 supplies nothing.
    """
    barred = reduce(or_, [_weight(level, weights) == 0 for level in levels])
    out = leaves.withColumn("supply", F.when(barred, 0.0).otherwise(F.col("supply"))).withColumn("budget", budget)
    for depth, level in enumerate(levels):
        above, here = list(levels[:depth]), list(levels[: depth + 1])
        nodes = out.groupBy(*here).agg(F.sum("supply").alias("supply"), F.first("budget").alias("budget"))
        nodes = nodes.withColumn("weight", _weight(level, weights)).withColumn("full_at", F.try_divide("supply", "weight"))
        siblings = Window.partitionBy(*(above or [F.lit(0)]))
        order = siblings.orderBy(F.asc_nulls_last("full_at"), level).rowsBetween(Window.unboundedPreceding, -1)
        left = F.col("budget") - F.coalesce(F.sum("supply").over(order), F.lit(0.0))
        wide = F.sum("weight").over(siblings) - F.coalesce(F.sum("weight").over(order), F.lit(0.0))
        nodes = nodes.withColumn("height", F.try_divide(left, wide)).withColumn("height", F.max("height").over(siblings))
        spent = nodes.select(*here, F.least("supply", F.col("height") * F.col("weight")).alias("budget"))
        out = out.drop("budget").join(spent, here)
    return out


def mix_documents(docs: DataFrame, tree: Mapping[str, Column], weights: Mapping[str, Mapping[str, float]] = WEIGHTS,
                  budget: float = BUDGET, epochs: int = EPOCHS, seed: int = 11) -> DataFrame:
    """The chosen documents with all their columns, one row for each time a document is used.

    ``tree`` names the levels from the root down, each with the expression that
    places a document; a null place is a branch of its own. ``budget`` is a share
    of all tokens. Documents of a leaf come in the order of a seeded hash of
    doc_id and text; the last epoch takes them as long as the leaf's budget
    covers them whole. Repeated rows stand or fall together.
    """
    levels = list(tree)
    parts = [F.coalesce(c.cast("string"), F.lit("")).alias(name) for name, c in tree.items()]
    order = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 1)
    rows = docs.select(F.struct("*").alias("row"), *parts, text_tokens(F.col("text")).alias("tokens"), order.alias("place"))
    placed = rows.select(*levels, "tokens", "place").withColumn("range", F.floor(F.col("place") / (2**63 // RANGES)))

    ranges = stored(placed.groupBy(*levels, "range").agg(F.sum("tokens").alias("tokens")), "mix-ranges")
    leaves = ranges.groupBy(*levels).agg(F.sum("tokens").cast("double").alias("held")).withColumn("supply", F.col("held") * epochs)
    total = leaves.agg(F.sum("held")).first()[0] or 0.0
    plan = share_out(leaves, levels, weights, F.lit(min(budget, float(epochs)) * total))
    plan = plan.withColumn("whole", F.floor(F.col("budget") / F.col("held") + 1e-9).cast("int")).withColumn(
        "rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("whole") * F.col("held"))).select(*levels, "whole", "rest")

    # The range in which a leaf's last epoch ends, then the document.
    running = Window.partitionBy(*levels).orderBy("range")
    ends = (ranges.withColumn("upto", F.sum("tokens").over(running)).join(plan, levels).where("upto > rest")
            .groupBy(*levels).agg(F.min(F.struct("range", (F.col("upto") - F.col("tokens")).alias("before"))).alias("end"))
            .select(*levels, "end.*"))
    plan = stored(plan.join(ends, levels, "left"), "mix-plan")
    inside = placed.join(plan, [*levels, "range"]).withColumn(
        "upto", F.col("before") + F.sum("tokens").over(Window.partitionBy(*levels).orderBy("place")))
    last = inside.where("upto <= rest").groupBy(*levels).agg(F.max("place").alias("last"))
    plan = plan.join(last, levels, "left").select(
        *levels, "whole", F.coalesce("last", F.col("range") * (2**63 // RANGES) - 1).alias("last"))
    used = F.col("whole") + F.coalesce(F.col("place") <= F.col("last"), F.lit(False)).cast("int")
    return (rows.join(plan, levels).withColumn("used", used).where("used > 0")
            .select("row", F.explode(F.sequence(F.lit(1), "used")).alias("epoch")).select("row.*"))


def document_tree() -> dict[str, Column]:
    """Long and short texts, their languages, and the languages' sources."""
    return {"form": F.when(F.length("text") >= LONG, "long").otherwise("short"), "lang": F.col("lang"), "source": F.col("source")}


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a mixture with set weights of text forms and languages."""
    return mix_documents(documents(spark, folder), document_tree())
