"""Approximate nearest neighbours by cosine, over robust-pruned directed graphs.

The vectors are dealt into shards of bounded size. In every shard a graph is built:
greedy searches from a few entry points propose neighbours for each vector, and
pruning with a relaxed distance drops a neighbour that a nearer one already leads
to, so that edges in all directions survive. A query walks each shard's graph
with a beam of candidates; Spark merges the shards' best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from roadmart.llm.texts import stored

SHARD, QUERY_BLOCK = 2000, 1000
#: Edges of a vector, beam width, relaxation of the distance when pruning, and entry points.
EDGES, BEAM, RELAXED, ENTRIES = 24, 64, 1.2, 8


def beam_search(unit: np.ndarray, edges: np.ndarray, entries: np.ndarray, queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
    """For every query at once: the ``beam`` nearest vectors that a walk over the graph meets, nearest first (-1: none)."""
    n, q = len(unit), len(queries)
    each = np.arange(q)[:, None]
    seen = np.zeros((q, n + 1), bool)
    seen[:, -1] = True
    ids = np.full((q, beam), -1)
    near = np.full((q, beam), -np.inf, np.float32)
    walked = np.ones((q, beam), bool)
    fresh = np.broadcast_to(entries, (q, len(entries)))
    while True:
        new = ~seen[each, fresh]
        seen[each, fresh] = True
        likeness = np.where(new, np.einsum("qkd,qd->qk", unit[fresh], queries), -np.inf)
        all_ids, all_near = np.hstack([ids, fresh]), np.hstack([near, likeness.astype(np.float32)])
        all_walked = np.hstack([walked, ~new])
        keep = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
        ids, near, walked = all_ids[each, keep], all_near[each, keep], all_walked[each, keep]
        open_ = ~walked & np.isfinite(near)
        if not open_.any():
            return np.where(np.isfinite(near), ids, -1)
        first = open_.argmax(axis=1)
        some = open_.any(axis=1)
        walked[np.arange(q), first] = True
        fresh = np.where(some[:, None], edges[ids[np.arange(q), first]], -1)


def robust_prune(unit: np.ndarray, proposed: np.ndarray, edges: int = EDGES, relaxed: float = RELAXED) -> np.ndarray:
    """For each vector, of its proposed neighbours (-1: none) the nearest that no kept one is clearly nearer to."""
    n = len(unit)
    own = np.arange(n)[:, None]
    proposed = np.sort(proposed, axis=1)
    proposed[:, 1:][proposed[:, 1:] == proposed[:, :-1]] = -1
    proposed[proposed == own] = -1
    far = np.where(proposed >= 0, 1 - np.einsum("nkd,nd->nk", unit[proposed], unit), np.inf)
    order = np.argsort(far, axis=1, kind="stable")
    proposed, far = proposed[own, order], far[own, order]
    out = np.full((n, edges), -1)
    for k in range(edges):
        best = np.isfinite(far).argmax(axis=1)
        there = np.isfinite(far[np.arange(n), best])
        if not there.any():
            break
        chosen = np.where(there, proposed[np.arange(n), best], -1)
        out[:, k] = chosen
        between = 1 - np.einsum("nkd,nd->nk", unit[proposed], unit[chosen])
        far[there[:, None] & (relaxed * between <= far)] = np.inf
        far[np.arange(n), best] = np.inf
    return out


def build_graph(unit: np.ndarray, seed: int = 3, passes: int = 2, edges: int = EDGES) -> tuple[np.ndarray, np.ndarray]:
    """Edges of every vector (-1: none) and the entry points of a shard of unit vectors."""
    n, rng = len(unit), np.random.default_rng(seed)
    entries = np.unique(np.append(rng.integers(0, n, ENTRIES), (unit @ unit.mean(axis=0)).argmax()))
    graph = rng.integers(0, n, (n, edges))
    for relaxed in np.linspace(1.0, RELAXED, passes):
        proposed = np.hstack([beam_search(unit, graph, entries, unit), graph])
        graph = robust_prune(unit, proposed, edges, relaxed)
        # Edges also lead back; a vector to which many lead keeps a varied choice of them.
        source, target = np.repeat(np.arange(n), edges), graph.ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.lexsort((rng.random(len(target)), target))
        source, target = source[order], target[order]
        place = np.arange(len(target)) - np.searchsorted(target, target)
        back = np.full((n, 3 * edges), -1)
        back[target[place < 3 * edges], place[place < 3 * edges]] = source[place < 3 * edges]
        graph = robust_prune(unit, np.hstack([graph, back]), edges, relaxed)
    return graph, entries


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _indexed(shard: pa.Table) -> pa.Table:
    vectors = _matrix(shard.column("embedding"))
    graph, entries = build_graph(_unit(vectors))
    return pa.table({"shard": shard.column("shard")[:1], "ids": [shard.column("ids").to_pylist()], "vectors": [vectors.tobytes()],
                     "graph": [graph.astype(np.int32).tobytes()], "entries": [entries.astype(np.int32).tobytes()]})


def _packed(block: pa.Table) -> pa.Table:
    return pa.table({"size": block.column("size")[:1], "query_ids": [block.column("vec_id").to_pylist()],
                     "queries": [_matrix(block.column("embedding")).tobytes()]})


def _found(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, own = row["ids"], row["query_ids"]
                vectors = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
                queries = np.frombuffer(row["queries"]).reshape(len(own), -1)
                graph = np.frombuffer(row["graph"], np.int32).reshape(len(ids), -1)
                near = beam_search(_unit(vectors), graph, np.frombuffer(row["entries"], np.int32), _unit(queries))
                exact = np.einsum("qkd,qd->qk", vectors[near], queries)
                exact /= np.linalg.norm(vectors, axis=1)[near] * np.linalg.norm(queries, axis=1)[:, None]
                out = []
                for i, query in enumerate(own):
                    met = [(-s, v) for s, place in zip(exact[i], near[i]) if place >= 0 for v in ids[place] if v != query]
                    out += [(query, v, -s) for s, v in sorted(met)[:k]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([o[c] for o in out], t) for c, t in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                    names=["query_id", "vec_id", "score"])
    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, shard: int = SHARD) -> DataFrame:
    """The k nearest vectors (vec_id, embedding) of every query, by largest cosine: query_id, rank, vec_id, score.

    A query's own vec_id is no candidate. Ties go to the smaller vec_id; equal
    vectors are indexed once, with their k + 1 smallest ids, which is all that
    any query can need. Rows without an id, and vectors that are null, empty,
    zero or hold null or non-finite components take no part. Vectors are
    compared with those of the same length only.
    """
    usable = [_usable(df) for df in (vectors, queries)]
    n = usable[0].count()
    # Smallest ids of equal vectors, first within portions so that a very common vector is not gathered in one place.
    least = lambda ids: F.slice(F.array_sort(ids), 1, k + 1)
    portion = F.pmod(F.xxhash64("vec_id"), F.lit(n // 4000 + 1))
    distinct = (usable[0].distinct().groupBy("embedding", portion.alias("portion")).agg(least(F.collect_list("vec_id")).alias("ids"))
                .groupBy("embedding").agg(least(F.flatten(F.collect_list("ids"))).alias("ids")))
    shards = n // shard + 1
    named = lambda size, part: F.concat_ws("-", size, part)
    dealt = distinct.withColumn("shard", named(F.size("embedding"), F.pmod(F.xxhash64("ids"), F.lit(shards))))
    index = stored(dealt.groupBy("shard").applyInArrow(
        _indexed, "shard string, ids array<array<long>>, vectors binary, graph binary, entries binary"), "vector-graphs")

    asked = usable[1].distinct().withColumn("size", F.size("embedding"))
    blocks = asked.count() // QUERY_BLOCK + 1
    packed = stored(asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).groupBy("size", "block").applyInArrow(
        _packed, "size int, query_ids array<long>, queries binary"), "query-blocks")
    found = _every_pair(index, packed, shards).select("ids", "vectors", "graph", "entries", "query_ids", "queries").mapInArrow(
        _found(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _every_pair(index: DataFrame, packed: DataFrame, shards: int) -> DataFrame:
    """Every shard beside every block of queries of its vectors' length.

    The blocks are never multiplied by the shards before they meet: that table
    grows with the square of the vectors, but looks small enough to broadcast.
    """
    same_length = F.col("shard").startswith(F.concat(F.col("size").cast("string"), F.lit("-")))
    return index.repartition(shards).crossJoin(packed).where(same_length)


def _usable(df: DataFrame) -> DataFrame:
    whole = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return df.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where("vec_id is not null").where(
        whole & F.exists("embedding", lambda x: x != 0))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
