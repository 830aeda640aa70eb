"""Packing documents into training sequences of several permitted lengths.

Best fit by falling size: a piece goes into the open sequence in which it leaves
the least room. Where none has room, a new sequence is opened in the length that
promises the least cost per token, given the pieces still to come. At the end every
sequence shrinks to the shortest length that holds its contents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.llm.texts import documents

LENGTHS = (512, 1024, 2048, 4096, 8192)
#: A sequence costs its length, this many tokens more, and attention, which is as much again at ATTENTION tokens.
OVERHEAD, ATTENTION = 32, 16_384
#: Tokens that are packed together.
TOGETHER = 4_000_000
WORD = r"[^\x20\x09-\x0D]+"


def best_fit(sizes: np.ndarray, lengths: Sequence[int] = LENGTHS, overhead: int = OVERHEAD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each piece (of at most the longest length): its sequence, its place in it, and the sequence's length."""
    lengths = sorted(lengths)
    order = np.argsort(-sizes, kind="stable")
    falling = sizes[order]
    # Tokens of the pieces from each one on, and the first piece of at most each size.
    after = np.append(np.cumsum(falling[::-1])[::-1], 0).tolist()
    first = np.searchsorted(-falling, -np.arange(lengths[-1] + 1)).tolist()
    rooms: list[list[int]] = [[] for _ in range(lengths[-1] + 1)]
    free, used = 0, []
    which, place = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    room = []
    for i, size in enumerate(falling.tolist()):
        fitting = free >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            k = rooms[left].pop()
            if not rooms[left]:
                free ^= 1 << left
        else:
            def cost(length: int) -> float:
                more = length - size
                return (overhead + length + length * length / ATTENTION) / (size + min(more, after[max(i + 1, first[more])]))

            left = min((n for n in lengths if n >= size), key=cost)
            k = len(used)
            used.append(0)
            room.append(left)
        which[order[i]], place[order[i]] = k, used[k]
        used[k] += size
        left -= size
        if left:
            rooms[left].append(k)
            free |= 1 << left
    shrunk = np.array(lengths)[np.searchsorted(lengths, used)] if used else np.zeros(0, np.int64)
    return which, place, shrunk[which] if used else shrunk


def _packed(lengths: Sequence[int], overhead: int):
    def run(part: pa.Table) -> pa.Table:
        which, place, length = best_fit(part.column("n_tokens").to_numpy(), lengths, overhead)
        return pa.table({"doc_id": part.column("doc_id"), "start": part.column("start"), "n_tokens": part.column("n_tokens"),
                         "part": part.column("part"), "sequence": which, "place": place, "length": length.astype(np.int64)})
    return run


def pack_documents(docs: DataFrame, lengths: Sequence[int] = LENGTHS, overhead: int = OVERHEAD, together: int = TOGETHER) -> DataFrame:
    """Where every token of the documents (doc_id, text) goes, one row per piece.

    A document is its words and one end mark; one that is longer than the longest
    sequence is cut into pieces of that length and a rest. ``part`` and
    ``sequence`` name a sequence, ``place`` is the piece's first token in it,
    ``start`` its first token in the document, ``length`` the sequence's length.
    A null or empty text is its end mark. Repeated rows are packed repeatedly;
    other columns are ignored.
    """
    longest = max(lengths)
    counted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("key"),
                          (F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)) + 1).cast("long").alias("size"))
    total = counted.agg(F.sum("size")).first()[0] or 0
    # A document's pieces are spread over the parts.
    parts = total // together + 1
    pieces = counted.withColumn("start", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(longest)))).select(
        F.pmod(F.xxhash64("key", "start"), F.lit(parts)).alias("part"), "doc_id", "start", F.least(F.lit(longest), F.col("size") - F.col("start")).alias("n_tokens"))
    return pieces.groupBy("part").applyInArrow(
        _packed(lengths, overhead), "doc_id long, start long, n_tokens long, part long, sequence long, place long, length long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 512 to 8192 tokens."""
    return pack_documents(documents(spark, folder))
