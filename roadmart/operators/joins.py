"""Joins of the star schema: null-safe key lookups, star joins and enrichment.

Dimensions are small and bounded by their attribute domains, so lookups are
broadcast hash joins, but only after the dimension's row count has been
checked; a larger side falls back to a shuffled join that AQE can still
re-plan at run time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows that a side may have to be broadcast.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """`df` with a broadcast hint when it has at most `max_rows` rows.

    The count is taken over at most max_rows + 1 rows, so checking a large
    side stops early.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def lookup_key(
    fact: DataFrame,
    dim: DataFrame,
    pairs: Sequence[tuple[str, str]],
    id_col: str,
    broadcast_rows: int = BROADCAST_ROWS,
    checked: bool = False,
) -> DataFrame:
    """Left-join `fact` to `dim` on (fact column, dim column) pairs, NULL matching NULL,
    and add the dimension's `id_col`. The dimension must be unique on its natural key.

    With `checked`, the caller has already sized the dimension (and hinted it
    for broadcast when small), so it is used as given.
    """
    renamed = dim.select(F.col(id_col), *[F.col(d).alias(f"_lk{i}") for i, (_, d) in enumerate(pairs)])
    side = renamed if checked else broadcast_if_small(renamed, broadcast_rows)
    cond = reduce(lambda a, b: a & b, [fact[f].eqNullSafe(side[f"_lk{i}"]) for i, (f, _) in enumerate(pairs)])
    joined = fact.join(side, cond, "left")
    return joined.drop(*[f"_lk{i}" for i in range(len(pairs))])


def star_join(
    fact: DataFrame,
    dims: Sequence[tuple[DataFrame, str]],
    broadcast_rows: int = BROADCAST_ROWS,
    checked: bool = False,
) -> DataFrame:
    """Inner-join a fact to dimensions on their surrogate keys; a NULL key drops the row.

    With `checked`, the dimensions were sized by the caller and are used as given.
    """
    out = fact
    for dim, key in dims:
        side = dim if checked else broadcast_if_small(dim, broadcast_rows)
        out = out.join(side, key, "inner")
    return out


def enrich_left(df: DataFrame, lookup: DataFrame, left_on: str, right_on: str, value_cols: Sequence[str]) -> DataFrame:
    """Add lookup values by exact key; unmatched rows keep NULL. The lookup key must be unique."""
    side = lookup.select(F.col(right_on).alias("_ek"), *value_cols)
    joined = df.join(broadcast_if_small(side), df[left_on] == side["_ek"], "left")
    return joined.drop("_ek")
