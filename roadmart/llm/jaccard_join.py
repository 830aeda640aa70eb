"""Similarity join of documents on their sets of five-word shingles.

Two documents link when the intersection of their sets is at least 80 % of the
union. The join follows the prefix principle under several global token orders
at once: if two sets are that alike, then under *every* total order of the
tokens their short prefixes share a token. A pair becomes a candidate only if it
passes that test under each order; the survivors are verified on the whole sets.

How the work is kept in proportion to the input:

* Documents with equal sets form one class and are compared once.
* The rarer a token is among all documents, the earlier it comes in each order,
  so a passage that many documents quote hardly ever is in a prefix. Rarity
  comes from a fixed number of counters that tokens share; any order gives the
  same links, so a shared counter can only make the join dearer.
* A group of near copies is joined to a few leaders first, found by the least
  of its prefix tokens. Only classes that are still apart are compared pair by
  pair, and no link between different groups is lost.
* Every set carries the parities of its tokens in BITS hashed cells. Two sets
  differ in at least as many tokens as their cells differ, so most pairs that
  share a passage but are not alike end inside the join, before any row or text
  of theirs is moved.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.llm.components import components
from roadmart.llm.texts import documents, hashed_words, mix, powers, stored, text_steps

WORDS = 5
#: What counts as a word.
WORD = r"[^\x20\x09-\x0D]"
#: Likeness in percent from which two documents link.
LIKENESS = 80
ORDERS = 3
#: Counters that all tokens share, and how many of them one row of a partial count holds.
COUNTERS, BLOCK = 1 << 22, 1 << 14
#: Leaders that each class may meet in one round.
LEADERS = 8
#: Parity cells of a set, kept in 64-bit columns.
BITS = 512
_CELLS = [f"cells_{i}" for i in range(BITS // 64)]

_SEEDS = mix(np.arange(1, ORDERS + 1, dtype=np.uint64))
_PLACES = powers(WORDS + 1, np.uint64(0xD6E8FEB86659FD93))


def shingle_sets(texts: list[str | None], words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingles of every text, one after the other, and where each text's begin and end."""
    found = hashed_words(texts)
    ends = np.cumsum(found.counts)
    h, doc = found.hashes, found.document
    if len(h) >= words:
        whole = doc[words - 1:] == doc[: len(doc) - words + 1]
        rows = sum((h[k: len(h) - words + 1 + k] * _PLACES[k] for k in range(words)), np.uint64(0))
        rows, owner = mix(rows[whole]), doc[: len(whole)][whole]
    else:
        rows, owner = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    cut = np.searchsorted(owner, np.arange(len(texts) + 1))
    sets = []
    for i, n in enumerate(found.counts):
        if n >= words:
            sets.append(np.unique(rows[cut[i]: cut[i + 1]]))
        elif n:
            few = h[ends[i] - n: ends[i]] * _PLACES[:n]
            sets.append(mix(np.array([few.sum() + np.uint64(n)], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def prefix_length(n: int, likeness: int = LIKENESS) -> int:
    """How many leading tokens of a set of n suffice to meet every set that is alike."""
    return n - -(-likeness * n // 100) + 1


def _longs(values: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    flat = np.concatenate(values) if values else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))


_SETS = "doc_id long, text_key long, class long, n_shingles long, prefix array<long>, " + ", ".join(f"{c} long" for c in _CELLS)


def parity_cells(tokens: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For every set, one row of 64-bit numbers: whether an odd number of its tokens fall into each cell."""
    cell = (mix(tokens ^ _SEEDS[0]) >> np.uint64(8)).astype(np.int64) % BITS
    rows = []
    for first in range(0, len(ends) - 1, 1024):  # bounds the table of counts
        cut = ends[first: first + 1025]
        owner = np.repeat(np.arange(len(cut) - 1), np.diff(cut))
        counts = np.bincount(owner * BITS + cell[cut[0]: cut[-1]], minlength=(len(cut) - 1) * BITS)
        rows.append(np.packbits((counts & 1).astype(np.uint8)).view(np.int64).reshape(-1, BITS // 64))
    return np.concatenate(rows) if rows else np.zeros((0, BITS // 64), np.int64)


def _order(tokens: np.ndarray, levels: np.ndarray, order: int) -> np.ndarray:
    """Sort keys of the tokens under one of the global orders: by level of commonness, scrambled within a level."""
    level = levels[tokens & np.uint64(len(levels) - 1)].astype(np.uint64)
    return (mix(tokens ^ _SEEDS[order]) >> np.uint64(7)) | (level << np.uint64(57))


def _prefix(tokens: np.ndarray, keys: np.ndarray, likeness: int) -> np.ndarray:
    """The tokens of a set that come first under the order of ``keys``."""
    n = len(tokens)
    p = prefix_length(n, likeness) if n else 0
    return tokens[np.argpartition(keys, p - 1)[:p]] if 0 < p < n else tokens[:p]


def _prefixes(levels: np.ndarray, likeness: int):
    """Per document: a 64-bit name of its set, the set's size, its prefix under the first order and its parity cells."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_steps(batches):
            tokens, ends = shingle_sets(texts)
            keys, scrambled = _order(tokens, levels, 0), mix(tokens + np.uint64(1))
            names, sizes, prefixes = [], [], []
            for a, b in zip(ends[:-1], ends[1:]):
                n = int(b - a)
                sizes.append(n)
                names.append(int((mix(scrambled[a:b].sum(keepdims=True) + np.uint64(n))).view(np.int64)[0]) if n else None)
                prefixes.append(_prefix(tokens[a:b], keys[a:b], likeness))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(names, pa.int64()), pa.array(sizes, pa.int64()), _longs(prefixes),
                 *[pa.array(column) for column in parity_cells(tokens, ends).T]],
                names=["doc_id", "text_key", "class", "n_shingles", "prefix", *_CELLS])
    return run


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counters of one partition, in blocks."""
    counts = np.zeros(COUNTERS, np.uint32)
    for _, texts in text_steps(batches):
        tokens = shingle_sets(texts)[0]
        counts += np.bincount((tokens & np.uint64(COUNTERS - 1)).view(np.int64), minlength=COUNTERS).astype(np.uint32)
    yield from _blocks({i: part for i, part in enumerate(counts.reshape(-1, BLOCK)) if part.any()})


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of the blocks that met in one partition; every block takes part once it has been read."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts")):
            part = np.frombuffer(counts.as_buffer(), np.uint32)
            sums[block] = sums[block] + part if block in sums else part.copy()
    yield from _blocks(sums)


def _blocks(parts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    if parts:
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(parts), pa.int32()), pa.array([p.tobytes() for p in parts.values()], pa.binary())], names=["block", "counts"])


def common_levels(docs: DataFrame) -> np.ndarray:
    """How common the shingles of each counter are among all documents, from 0 (the rarer third or so) to 127.

    Partial counts are summed in the cluster; the driver gets one number per counter.
    """
    schema = "block int, counts binary"
    sums = docs.select("text").mapInArrow(_counted, schema).repartition("block").mapInArrow(_added, schema)
    counts = np.zeros((COUNTERS // BLOCK, BLOCK), np.uint32)
    for row in sums.toLocalIterator():
        counts[row.block] = np.frombuffer(row.counts, np.uint32)
    # A token's own document is always in its counter; above that, most counters hold the usual number.
    usual = np.median(counts)
    above = (counts.reshape(-1) - usual - 1) / np.sqrt(usual + 1)
    near, far = np.clip(np.ceil(4 * (above + 0.5)), 0, 40), 8 * np.log2(np.maximum(above / 9.5, 1))
    return np.minimum(near + far, 127).astype(np.uint8)


def _alike(likeness: int):
    """The pairs of texts whose whole sets are alike."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, left in text_steps(batches, "text_a"):
            tokens, ends = shingle_sets(left + batch.column("text_b").to_pylist())
            sets = [tokens[a:b] for a, b in zip(ends[:-1], ends[1:])]
            linked = []
            for x, y in zip(sets[: len(left)], sets[len(left):]):
                shared = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                linked.append(shared * 100 >= (len(x) + len(y) - shared) * likeness)
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return run


def _texts(docs: DataFrame, sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """(class, text) of the classes that a pair names. Texts take less room than their sets."""
    named = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    chosen = stored(sets.select("class", "id", "text_key").join(named, "class", "left_semi"), "chosen-documents")
    return stored(docs.withColumn("id", F.coalesce("doc_id", F.lit(0))).join(chosen, ["id", "text_key"])
                  .dropDuplicates(["class"]).select("class", "text"), "class-texts")


def _verified(pairs: DataFrame, docs: DataFrame, sets: DataFrame, likeness: int) -> DataFrame:
    """The pairs of classes (a, b) that link."""
    texts = _texts(docs, sets, pairs)
    side = lambda end: texts.select(F.col("class").alias(end), F.col("text").alias(f"text_{end}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
    return stored(both.mapInArrow(_alike(likeness), "a long, b long"), "links")


def _differing_cells():
    """In how many parity cells the sets of sides a and b differ."""
    return reduce(Column.__add__, [F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in _CELLS])


def _may_be_alike(likeness: int):
    """Whether the sets of sides a and b can be alike, by their sizes and by the tokens that they differ in at least."""
    a, b = F.col("n_shingles_a"), F.col("n_shingles_b")
    return (F.least(a, b) * 100 >= F.greatest(a, b) * likeness) & (_differing_cells() * (100 + likeness) <= (a + b) * (100 - likeness))


def _enough_shared(shared: str, a: str, b: str, likeness: int):
    """Whether sets of sizes a and b can be alike, given how many prefix tokens they share.

    Of the set whose prefix ends first, every token that the other holds is either
    shared within the prefixes or stands behind its own prefix.
    """
    behind = lambda n: F.ceil(F.col(n) * likeness / 100) - 1
    wanted = F.ceil((F.col(a) + F.col(b)) * likeness / (100 + likeness))
    return (F.least(a, b) * 100 >= F.greatest(a, b) * likeness) & (F.col(shared) >= wanted - F.greatest(behind(a), behind(b)))


def _other_prefixes(levels: np.ndarray, likeness: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_steps(batches):
            tokens, ends = shingle_sets(texts)
            columns = []
            for order in range(1, ORDERS):
                keys = _order(tokens, levels, order)
                columns.append(_longs([_prefix(tokens[a:b], keys[a:b], likeness) for a, b in zip(ends[:-1], ends[1:])]))
            yield pa.RecordBatch.from_arrays([batch.column("class"), *columns], names=["class", *_OTHERS])
    return run


_OTHERS = [f"prefix_{order}" for order in range(1, ORDERS)]


def _under_every_order(pairs: DataFrame, docs: DataFrame, sets: DataFrame, levels: np.ndarray, likeness: int) -> DataFrame:
    """The candidates of the first order whose prefixes also meet under every other one."""
    prefixes = stored(_texts(docs, sets, pairs).mapInArrow(
        _other_prefixes(levels, likeness), "class long, " + ", ".join(f"{c} array<long>" for c in _OTHERS)), "other-prefixes")
    side = lambda end: prefixes.select(F.col("class").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in _OTHERS])
    meet = pairs.join(side("a"), "a").join(side("b"), "b")
    for c in _OTHERS:
        meet = meet.where(F.arrays_overlap(f"{c}_a", f"{c}_b"))
    return meet.select("a", "b")


def _groups(docs: DataFrame, likeness: int, leader_rounds: int = 2) -> DataFrame:
    """One row per document: doc_id, text_key (a hash of the text), n_shingles and group (null without shingles)."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    levels = common_levels(docs)
    members = stored(docs.mapInArrow(_prefixes(levels, likeness), _SETS), "shingle-prefixes")

    # Prefix tokens that more than one document holds, then those of more than one class: copies of one class don't count.
    postings = members.where("class is not null").select("class", F.explode("prefix").alias("token"))
    repeated = postings.groupBy("token").count().where("count > 1")
    postings = stored(postings.join(repeated, "token", "left_semi").distinct(), "repeated-tokens")
    met = postings.groupBy("token").count().where("count > 1")
    postings = stored(postings.join(met, "token", "left_semi"), "shared-tokens")

    # Size, parities and one document of each of those classes.
    one = F.min(F.struct(F.coalesce("doc_id", F.lit(0)).alias("id"), "text_key")).alias("one")
    sets = stored(members.join(postings.select("class").distinct(), "class", "left_semi").groupBy("class").agg(
        one, *[F.first(c).alias(c) for c in ("n_shingles", *_CELLS)]).select("class", "one.*", "n_shingles", *_CELLS), "sets")
    side = lambda end: sets.select(F.col("class").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in ("n_shingles", *_CELLS)])

    links, groups = None, None
    for at in range(0, leader_rounds * LEADERS, LEADERS):
        # Of the leaders that it meets at its least tokens, each class proposes the one that it differs least from.
        rows = _grouped(postings, groups)
        seeds = range(at, at + LEADERS)
        least = rows.groupBy("class", "group").agg(*[F.min(F.struct(F.xxhash64("token", F.lit(k)), "token")).alias(f"least_{k}") for k in seeds])
        least = stored(least.select("class", "group", F.explode(F.array(*[F.col(f"least_{k}.token") for k in seeds])).alias("token")), "least-tokens")
        # Other leaders in every round, each class as likely as any other.
        leader = least.groupBy("token").agg(F.min(F.struct(F.xxhash64("class", F.lit(at)), "group", "class")).alias("lead"))
        met = (least.join(leader, "token").where("group <> lead.group")
               .select(F.col("class").alias("a"), F.col("lead.class").alias("b")).distinct())
        proposed = (met.join(side("a"), "a").join(side("b"), "b").where(_may_be_alike(likeness))
                    .groupBy("a").agg(F.min(F.struct(_differing_cells().alias("apart"), "b")).alias("best")).select("a", F.col("best.b").alias("b")))
        found = _verified(stored(proposed, "candidates"), docs, sets, likeness)
        links = found if links is None else links.unionByName(found)
        groups = stored(components(links), "link-groups")

    # Classes that are still apart: every pair that shares a prefix token under each order.
    rows = _grouped(postings, groups)
    apart = rows.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    rows = stored(rows.join(apart.select("token"), "token").join(sets.drop("id", "text_key"), "class"), "apart-tokens")
    end = lambda name: rows.select("token", *[F.col(c).alias(f"{c}_{name}") for c in ("class", "group", "n_shingles", *_CELLS)])
    a, b = end("a"), end("b")
    pairs = (a.join(b, (a.token == b.token) & (F.col("group_a") < F.col("group_b")) & _may_be_alike(likeness))
             .groupBy(F.col("class_a").alias("a"), F.col("class_b").alias("b"))
             .agg(F.count("*").alias("count"), F.first("n_shingles_a").alias("size_a"), F.first("n_shingles_b").alias("size_b"))
             .where(_enough_shared("count", "size_a", "size_b", likeness)).select("a", "b"))
    pairs = _under_every_order(stored(pairs, "candidates"), docs, sets, levels, likeness)
    last = _verified(stored(pairs, "candidates"), docs, sets, likeness)
    groups = stored(components(links.unionByName(last)), "link-groups")

    return members.select("doc_id", "text_key", "n_shingles", "class").join(
        groups.withColumnsRenamed({"node": "class", "component": "group"}), "class", "left").withColumn(
        "group", F.coalesce("group", "class")).drop("class")


def link_documents(docs: DataFrame, likeness: int = LIKENESS) -> DataFrame:
    """One row per document (doc_id, text): n_shingles and component_id, the smallest doc_id reachable by links.

    A document without words, or without text, has no shingles and links with
    nothing. Equal rows stay separate rows of one component. A component whose
    documents all lack an id has a null component_id. Other columns are ignored.
    """
    grouped = stored(_groups(docs, likeness), "linked")
    least = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(least, "group", "left").select(
        "doc_id", "n_shingles", F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def without_copies(docs: DataFrame, likeness: int = LIKENESS) -> DataFrame:
    """The documents with all their columns, but of linked ones only that with the smallest doc_id (without null ids).

    Documents without words all stay.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    grouped = stored(_groups(docs, likeness), "linked").where("group is not null")
    kept = grouped.groupBy("group").agg(F.min(row).alias("one")).select(
        F.coalesce("one.doc_id", F.lit(0)).alias("id"), F.col("one.text_key").alias("text_key"))
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"),
                       F.xxhash64("text").alias("text_key"), F.regexp_like(F.coalesce("text", F.lit("")), F.lit(WORD)).alias("worded"))
    one_each = rows.where("worded").join(kept, ["id", "text_key"]).dropDuplicates(["id", "text_key"])
    return one_each.select("row.*").unionByName(rows.where("not worded").select("row.*"))


def _grouped(postings: DataFrame, groups: DataFrame | None) -> DataFrame:
    """The postings with the group of each class; a class without links is a group of its own."""
    if groups is None:
        return postings.withColumn("group", F.col("class"))
    known = groups.select(F.col("node").alias("class"), F.col("component").alias("_group"))
    return postings.join(known, "class", "left").withColumn("group", F.coalesce("_group", "class")).drop("_group")


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the size of its shingle set and its group of near copies."""
    return link_documents(documents(spark, folder))
