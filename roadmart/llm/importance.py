"""Resampling documents towards a target distribution of texts.

A document's importance is how much likelier its word n-grams are in the target
texts than in the documents, both estimated from counts in hashed buckets. The
separators of a text are collapsed to single spaces; one pattern per length,
matched with overlaps between word boundaries, then gives every n-gram as a
span of the text, whose checksum is its bucket.

Adding a Gumbel variable to the logarithmic weights and keeping the highest
sums draws documents without replacement in proportion to their weights.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadmart.llm.texts import documents, stored

BUCKETS = 10_000
#: A document with fewer words is never drawn.
LEAST_WORDS = 20
SEED = 2024

# Letters and digits of ASCII, lower-cased, and all bytes of other characters belong to words; the rest separates them.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_SCORED = "doc_id long, n_words long, n_features long, weight long, score long"


def spaced_words(text: bytes | None) -> bytes:
    """The lower-cased (A-Z) words of a UTF-8 text with one space between them."""
    return b" ".join((text or b"").translate(_WORD_BYTES).split())


def ngram_buckets(words: bytes, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """The bucket of every run of 1 to `longest` words, repeats included."""
    spans = chain.from_iterable(_runs(n).finditer(words, overlapped=True) for n in range(1, longest + 1))
    return np.fromiter(map(zlib.crc32, map(itemgetter(0), spans)), np.int64) % buckets


@cache
def _runs(n: int) -> regex.Pattern:
    """Runs of n words that begin and end at a word's border; a match cannot give back part of a word."""
    return regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % (n - 1))


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket. Tasks count their own texts first."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                part = np.bincount(ngram_buckets(spaced_words(text.as_py()), longest, buckets))
                total[: len(part)] += part
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    counted = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    for bucket, n in counted.collect():  # one row per bucket at most
        out[bucket] = n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of how much likelier it is in the target, with one more n-gram in each bucket."""
    size, s_all, t_all = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log(float((t + 1) * (s_all + size)) / float((s + 1) * (t_all + size))))
                     for s, t in zip(source.tolist(), target.tolist())])


def gumbel(doc_id: int | None, seed: int = SEED) -> int:
    """1000 times a Gumbel variable that depends on the id and the seed alone."""
    h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def _scorer(gains: np.ndarray, longest: int, seed: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = spaced_words(text.as_py())
                found = ngram_buckets(words, longest, len(gains))
                weight = int(gains[found].sum())
                rows.append((doc_id, words.count(b" ") + 1 if words else 0, len(found), weight, weight + gumbel(doc_id, seed)))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["doc_id", "n_words", "n_features", "weight", "score"])
    return score


def with_place(rows: DataFrame, *order: Column) -> DataFrame:
    """The rows, numbered from 1 in the given order (`place`).

    Rows are cut into ranges of the order and sorted there; the sizes of the
    ranges before it give each range its first number. No task sees all rows.
    """
    ranges = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()), "ranges")
    part, within = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    sizes = ranges.groupBy(part.alias("_part")).count()
    before = F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    return (ranges.withColumn("_part", part).join(offsets, "_part")
            .withColumn("place", F.col("_before") + within + 1).drop("_at", "_part", "_before"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, seed: int = SEED) -> DataFrame:
    """Every document's importance for the target texts, and its rank among those drawn (NULL if it is not drawn).

    Of the documents with at least LEAST_WORDS words, the given percentage is
    drawn, highest score first, ties by smaller doc_id and null ids last. A
    null or empty text, or one without words, has no features and weight 0.
    Repeated rows are drawn like different documents. Texts are scanned whole,
    one at a time, whatever their length. Without documents there are no rows;
    without target texts all buckets of equal size gain the same. Columns
    other than doc_id and text are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, longest), bucket_counts(target, longest))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    scored = stored(texts.mapInArrow(_scorer(gains, longest, seed), _SCORED), "scored")
    eligible = F.col("n_words") >= LEAST_WORDS
    drawn = scored.where(eligible).count() * percent // 100
    placed = with_place(scored, eligible.desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with the tenth drawn that resembles the benchmark's texts."""
    return resample(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
