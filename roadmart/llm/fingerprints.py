"""Document fingerprints from prefix polynomial hashes.

The characters of a text are the coefficients of a polynomial, taken modulo two
primes. From the array of all its prefixes follow the hash of any span in
constant time, and with it the equality of two spans and, by binary search, the
longest common extension of two places.

A fingerprint is the hash of the whole text and, of the hashes of all spans of
SPAN characters, the least in each of SLOTS classes. The share of equal slots
estimates how much text two documents have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.llm.texts import documents, mix, stored

PRIMES = (2**31 - 1, 2**31 - 19)
BASES = (1_103_515_245, 1_220_703_125)
SPAN, SLOTS = 16, 64
#: Documents that are put in order together.
ORDERED_TOGETHER = 500


class _Powers:
    """Powers of the bases and of their inverses, extended as texts need them."""

    def __init__(self) -> None:
        self.up = [np.ones(1, np.uint64) for _ in PRIMES]
        self.down = [np.ones(1, np.uint64) for _ in PRIMES]

    def reach(self, n: int) -> None:
        for k, (p, b) in enumerate(zip(PRIMES, BASES)):
            for held, base in ((self.up, b), (self.down, pow(b, -1, p))):
                while len(held[k]) < n:
                    held[k] = np.append(held[k], held[k] * np.uint64(pow(base, len(held[k]), p)) % np.uint64(p))


_POWERS = _Powers()


def characters(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)


class PrefixHashes:
    """Hashes of every prefix of a sequence of characters."""

    def __init__(self, codes: np.ndarray) -> None:
        self.size = len(codes)
        _POWERS.reach(self.size + 1)
        self.prefix = []
        for k, p in enumerate(PRIMES):
            out = np.zeros(self.size + 1, np.uint64)
            np.cumsum(codes * _POWERS.up[k][: self.size] % np.uint64(p), out=out[1:])
            self.prefix.append(out % np.uint64(p))

    def span(self, start, length):
        """Hash of the span (or of an array of spans), whatever its place."""
        out = np.uint64(0)
        for k, p in enumerate(PRIMES):
            part = (self.prefix[k][start + length] + np.uint64(p) - self.prefix[k][start]) * _POWERS.down[k][start] % np.uint64(p)
            out = (out << np.uint64(31)) | part
        return out

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """Length of the longest equal spans that begin at the two places."""
        low, high = 0, min(self.size - start, other.size - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, middle) == other.span(other_start, middle):
                low = middle
            else:
                high = middle - 1
        return low


def _least(hashes: PrefixHashes, first: int = 0) -> np.ndarray:
    """The least span hash of each slot; spans end at each character from ``first`` on."""
    least = np.full(SLOTS, np.iinfo(np.uint64).max, np.uint64)
    if hashes.size >= SPAN + first:
        found = mix(hashes.span(np.arange(first, hashes.size - SPAN + 1), SPAN))
        np.minimum.at(least, found & np.uint64(SLOTS - 1), found >> np.uint64(6))
    return least


def _written(whole: int, least: np.ndarray) -> str:
    """Hexadecimal text: the whole text's hash, then two bytes a slot; 0 is an empty slot."""
    short = np.where(least == np.iinfo(np.uint64).max, 0, 1 + least % np.uint64(65535)).astype(">u2")
    return f"{int(whole):016x}{short.tobytes().hex()}"


#: Before a text stand SPAN - 1 marks, so that every character ends a span, and short texts can be compared.
_MARGIN = np.zeros(SPAN - 1, np.uint64)


def fingerprint(text: str | None) -> str:
    """The fingerprint of a text; a null text has that of an empty one."""
    hashes = PrefixHashes(np.append(_MARGIN, characters(text)))
    return _written(hashes.span(0, hashes.size), _least(hashes))


def likeness(a: str, b: str) -> float:
    """How much of two texts is common to both, from 0 to 1, judged by their fingerprints."""
    if a == b:
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(s[16:]), ">u2") for s in (a, b))
    filled = int(((x > 0) | (y > 0)).sum())
    same = int(((x == y) & (x > 0)).sum())
    return 2 * same / (filled + same) if filled else 0.0


def with_next(docs: DataFrame, together: int = ORDERED_TOGETHER) -> DataFrame:
    """The documents (doc_id, text) in descending order of doc_id, cut into blocks of neighbours.

    Each block is one sorted run of a partition and ends with a copy (``extra``)
    of the document that follows it; after the last document comes the first.
    Equal ids are ordered by text, null ids come last.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    n = docs.count()
    blocks = min(n // together + 1, 10_000)
    key = F.coalesce(-F.col("doc_id").cast("double"), F.lit(float("inf")))
    docs = docs.withColumn("_key", key)
    cuts = docs.where("doc_id is not null").agg(
        F.percentile_approx("_key", [i / blocks for i in range(1, blocks)] or [0.5], 20 * blocks)).first()[0] or []
    splits = [-float("inf"), *(sorted(set(cuts)) or [0.0]), float("inf")]
    placed = Bucketizer(splits=splits, inputCol="_key", outputCol="block").transform(docs)
    # Written first, the few heads are broadcast by their measured size, and the texts stay where they are.
    heads = stored(placed.groupBy(F.col("block").alias("_block")).agg(F.max("doc_id").alias("_highest")), "block-heads")
    begins = (F.col("block") == F.col("_block")) & F.col("doc_id").eqNullSafe(F.col("_highest"))
    first = (placed.join(heads, begins).groupBy("block")
             .agg(F.min(F.struct(F.coalesce("text", F.lit("")).alias("_order"), "doc_id", "text")).alias("head")))
    order = sorted(r[0] for r in heads.select("_block").collect())
    before = {b: order[i - 1] for i, b in enumerate(order)}
    if not order:
        return placed.select(F.col("block").cast("int"), F.lit(False).alias("extra"), "doc_id", "text")
    follows = docs.sparkSession.createDataFrame([(b, a) for b, a in before.items()], "block double, before double")
    extra = first.join(follows, "block").select(F.col("before").alias("block"), F.lit(True).alias("extra"), "head.doc_id", "head.text")
    rows = placed.select("block", F.lit(False).alias("extra"), "doc_id", "text").unionByName(extra)
    return (rows.withColumn("block", F.col("block").cast("int")).repartition(max(1, n // (8 * together)), "block")
            .sortWithinPartitions("block", "extra", F.desc_nulls_last("doc_id"), F.coalesce("text", F.lit(""))))


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    previous = None
    for batch in batches:
        out = []
        for block, extra, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("block", "extra", "doc_id", "text"))):
            text = text or ""
            hashes = PrefixHashes(np.append(_MARGIN, characters(text)))
            here = _written(hashes.span(0, hashes.size), _least(hashes))
            if previous and previous[0] == block:
                out.append(_edited(*previous[1:], text, hashes, here))
            previous = None if extra else (block, doc_id, text, hashes, here)
        yield pa.RecordBatch.from_pylist(out, schema=_COMPARED)


_COMPARED = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                       ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
                       ("next_same_start", pa.int64())])


def _edited(doc_id: int | None, text: str, hashes: PrefixHashes, own: str, after: str, after_hashes: PrefixHashes, after_own: str) -> dict:
    """A document against itself with its last third replaced by the start of the next one, and against the next one."""
    third = len(text) // 3
    edited = text[: len(text) - third] + after[:third]
    changed = fingerprint(edited) if third else own
    return {"doc_id": doc_id, "n_chars": len(text), "edited_sha256": hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
            "fingerprint": own, "edited_fingerprint": changed, "near_edited": likeness(own, changed), "near_next": likeness(own, after_own),
            "next_same_start": hashes.common_extension(SPAN - 1, after_hashes, SPAN - 1)}


def fingerprint_neighbours(docs: DataFrame) -> DataFrame:
    """Every document's fingerprint, compared with its edited text and with the next document by descending doc_id.

    The edited text ends with the start of the next document in place of its own
    last third. A null text counts as empty; other columns are ignored; a single
    document is its own next one. next_same_start is the length of the common
    start of the two documents.
    """
    return with_next(docs).mapInArrow(
        _compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                   "near_edited double, near_next double, next_same_start long")


def fingerprinted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and how it tells changed and foreign text."""
    return fingerprint_neighbours(documents(spark, folder))
