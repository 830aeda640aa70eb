"""Aggregation operators: labelled grouping sets, once-per-entity sums and
member ranks.

Grouping sets are requested exactly (no full cube followed by a filter), so
the Expand node emits only the sets that are kept, and every aggregate is a
partial (map-side) hash aggregate before its shuffle. That is also what keeps
a very large group (one area holding a third of the rows) from loading one
task: each task pre-aggregates its share before the exchange.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadmart.functions.columns import subtotal_label


def nonempty_subsets(keys: Sequence[str]) -> list[list[str]]:
    """All non-empty subsets of `keys`, largest first."""
    return [list(c) for r in range(len(keys), 0, -1) for c in combinations(keys, r)]


def grouping_sets_report(
    df: DataFrame,
    keys: Sequence[str],
    sets: Sequence[Sequence[str]],
    measures: Sequence[Column],
    labels: Mapping[str, str] | None = None,
) -> DataFrame:
    """Aggregate `measures` over the given grouping sets of `keys`.

    A key listed in `labels` shows its label where it is rolled up (and, as
    with COALESCE, where its real value is NULL); other rolled-up keys stay NULL.
    """
    labels = labels or {}
    grouped = df.groupingSets([list(s) for s in sets], *keys).agg(*measures)
    out = [subtotal_label(F.col(k), labels[k]).alias(k) if k in labels else F.col(k) for k in keys]
    rest = [c for c in grouped.columns if c not in keys]
    return grouped.select(*out, *rest)


def sum_once_per_entity(df: DataFrame, group: Sequence[str], entity: Sequence[str], value: str, alias: str) -> DataFrame:
    """Sum `value` once per distinct (group, entity, value) row, as a dimension repeats it."""
    return df.select(*group, *entity, value).distinct().groupBy(*group).agg(F.sum(value).alias(alias))


def rank_members(df: DataFrame, member: str, measure: str, alias: str) -> DataFrame:
    """Add each member's 1-based rank by its total `measure`, descending, ties by member text.

    Meant for an already aggregated chart table, whose size is bounded by the
    number of members.
    """
    totals = df.groupBy(member).agg(F.sum(measure).alias("_total"))
    ranked = totals.select(
        member, F.row_number().over(Window.orderBy(F.col("_total").desc(), F.col(member).asc_nulls_first())).cast("int").alias(alias)
    )
    return df.join(F.broadcast(ranked), df[member].eqNullSafe(ranked[member]), "left").drop(ranked[member])
