"""Helpers shared by the text operators: vectorised word hashing over whole
batches of documents, bounded training samples, and stage tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadmart.session import scratch_path

#: Text bytes that one vectorised step holds at a time; a longer document is a step of its own.
STEP_BYTES = 4 << 20

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (xor-shift and multiply)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int, base: np.uint64 = _BASE) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """The words of a batch: hash and document of each, in order, and the count per document."""

    hashes: np.ndarray
    document: np.ndarray
    counts: np.ndarray


def hashed_words(texts: Sequence[str | None]) -> Words:
    """Hashes of the lower-cased (A-Z) words of every text; a null text has none.

    Words are maximal runs of characters other than space and the control
    characters 9 to 13.
    """
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join(encoded) + b" ", np.uint8)
    sizes = np.fromiter((len(e) + 1 for e in encoded), np.int64, len(encoded))
    inside = np.flatnonzero(~_SPACE[data])
    if not len(inside):
        return Words(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(encoded), np.int64))
    first = np.empty(len(inside), bool)
    first[0] = True
    np.not_equal(inside[1:], inside[:-1] + 1, out=first[1:])
    starts = np.flatnonzero(first)
    lengths = np.diff(np.append(starts, len(inside)))
    place = np.arange(len(inside)) - np.repeat(starts, lengths)
    values = _BYTE[_LOWER[data[inside]]] * powers(int(lengths.max()))[place]
    document = np.searchsorted(np.cumsum(sizes), inside[starts], side="right")
    return Words(mix(np.add.reduceat(values, starts)), document, np.bincount(document, minlength=len(encoded)))


def in_steps(texts: Sequence[str | None], limit: int = STEP_BYTES) -> Iterator[slice]:
    """Consecutive slices of the texts of at most ``limit`` characters, or one text."""
    start, held = 0, 0
    for i, t in enumerate(texts):
        n = len(t or "")
        if i > start and held + n > limit:
            yield slice(start, i)
            start, held = i, 0
        held += n
    if start < len(texts):
        yield slice(start, len(texts))


def text_steps(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = STEP_BYTES
               ) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Arrow batches cut so that the texts of each fit one vectorised step."""
    for batch in batches:
        texts = batch.column(column).to_pylist()
        for part in in_steps(texts, limit):
            yield batch.slice(part.start, part.stop - part.start), texts[part]


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to a new table in the shared work folder and read back.

    Cuts the lineage: a lost executor costs the tasks of one stage.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_fields(df: DataFrame, **types: str) -> T.StructType:
    """The frame's schema and further fields."""
    added = T.StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in types.items()))
    return T.StructType([*df.schema.fields, *added.fields])


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def fold(key: Column, folds: int) -> Column:
    """crc32 of the key's text modulo the number of folds; a null key is in fold 0."""
    return F.coalesce(F.crc32(key.cast("string")) % folds, F.lit(0))


def sampled(rows: DataFrame, limit: int, seed: int = 7, longest: int = 20_000) -> DataFrame:
    """At most ``limit`` rows with texts of at most ``longest`` characters, in the order of ``_key``, a seeded hash of their text.

    The sample is the same for any partitioning.
    """
    short = rows.where(F.length("text").between(1, longest))
    # Only slightly more rows than needed take part in the sort.
    total = short.count()
    share = min(1.0, 1.3 * limit / total + 50 / total) if total else 1.0
    key = F.xxhash64("text", F.lit(seed))
    near = short.withColumn("_key", key).where(F.abs(F.col("_key") % 1_000_000) < math.ceil(share * 1_000_000))
    return near.orderBy("_key").limit(limit)


def sample_rows(rows: DataFrame, limit: int, seed: int = 7, longest: int = 20_000) -> list:
    """The rows of such a sample, for fitting a small model on the driver."""
    return sampled(rows, limit, seed, longest).drop("_key").collect()
