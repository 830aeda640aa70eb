"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.llm.texts import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b): the smallest node it can reach.

    Each round hangs a node and all its neighbours on the smallest of them, so
    the number of rounds grows with the logarithm of the longest chain. Every step is a grouped
    minimum, which combines before its shuffle; a node with very many links is
    never gathered in one place.
    """
    edges = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        rewired = both.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        own = least.select("a", F.col("low").alias("b"))
        after = stored(rewired.unionByName(own).where("a <> b").distinct(), "links")
        # A star forest: every node has one parent and no parent has a parent.
        several = after.groupBy("a").count().where("count > 1").limit(1)
        chained = after.select("b").distinct().join(after.select(F.col("a").alias("b")), "b", "left_semi").limit(1)
        if several.isEmpty() and chained.isEmpty():
            break
        edges = after
    roots = after.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return after.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
