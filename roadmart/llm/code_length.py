"""Scoring texts by their code length under context-tree weighting.

A text is read as the bytes of its lower-cased words, a space between words and
a mark at the end. Every byte is eight binary decisions; each decision has a
tree of contexts, the up to DEPTH bytes before it. A node's Krichevsky-Trofimov
estimate and the estimates of its longer contexts are mixed with the weights
that the training texts give them, over all depths at once.

The work is spread over blocks of documents and parts of the model. A block
reports the distinct words and byte sequences it holds with their training
counts, one row for each part. A part adds the counts of all blocks, weights its
trees context by context, and gives each block the log-probability of the
sequences it asked for. No model is ever held in one place, so it may grow with
the corpus. Texts and sorted sequences travel as compressed Arrow tables, which
take a fraction of the room that a row for each sequence would.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.llm.texts import STEP_BYTES, documents, fold, hashed_words, in_steps, mix, stored

#: Context bytes; a sequence is a context and the byte that follows it.
DEPTH = 5
#: Characters of text that one block of documents holds at most, or one document.
BLOCK_BYTES = 12 << 20
END, GAP = 10, 32
_CANON = np.arange(256, dtype=np.uint8)
_CANON[65:91] += 32
_CANON[[9, 10, 11, 12, 13]] = GAP


def coded_bytes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The canonical bytes of all texts, one after the other, and where each begins.

    A text is its words with one space after each but the last, then the end mark.
    """
    joined = "\x00".join((t or "").replace("\x00", "\x01") for t in texts) + "\x00"
    data = _CANON[np.frombuffer(joined.encode("utf-8", "surrogatepass"), np.uint8)]
    gap, end = data == GAP, data == 0
    after = np.append(gap[1:] | end[1:], True)
    before = np.append(True, end[:-1])
    # Of a run of spaces the last one stays, unless a text begins or ends there.
    keep = ~(gap & after)
    run_start = np.flatnonzero(gap & np.append(True, ~gap[:-1]))
    leading = run_start[before[run_start]]
    run_end = np.searchsorted(np.flatnonzero(~gap), leading)
    keep[np.flatnonzero(~gap)[run_end] - 1] = False
    data = data[keep]
    data[data == 0] = END
    ends = np.flatnonzero(data == END)
    return data, np.concatenate([[0], ends[:-1] + 1])


def sequences(texts: list[str | None], depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the ``depth`` bytes before it as one number, nearest context byte highest.

    The context of a text's first bytes is filled up with end marks.
    """
    data, starts = coded_bytes(texts)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    packed = data.astype(np.int64)
    for d in range(1, depth + 1):
        byte = np.empty_like(data)
        byte[d:], byte[:d] = data[:-d] if d < len(data) else data[:0], END
        byte[place < d] = END
        packed |= byte.astype(np.int64) << (8 * (depth + 1 - d))
    return packed, starts



def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of so many zeros and ones."""
    return _log_gamma_half(zeros) + _log_gamma_half(ones) - _log_factorial(zeros + ones) - np.log(np.pi)


def _log_factorial(n: np.ndarray) -> np.ndarray:
    return _stirling(n + 1.0)


def _log_gamma_half(n: np.ndarray) -> np.ndarray:
    return _stirling(n + 0.5)


def _stirling(x: np.ndarray) -> np.ndarray:
    """log Gamma for x >= 0.5: Stirling's series after shifting x up by eight."""
    shift = np.log(x * (x + 1) * (x + 2) * (x + 3)) + np.log((x + 4) * (x + 5) * (x + 6) * (x + 7))
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


@dataclass
class _Contexts:
    """What training has seen after the contexts of one length."""

    keys: np.ndarray  #: context and next byte, sorted and distinct
    counts: np.ndarray
    up: np.ndarray | None = None  #: for each key, its place among the contexts that are one byte shorter


def _shortened(keys: np.ndarray, counts: np.ndarray, depth: int, least: int) -> list[_Contexts]:
    """The contexts of ``depth`` bytes, then of one byte fewer, down to ``least``."""
    levels = [_Contexts(keys, counts)]
    for _ in range(depth - least):
        keys = ((keys >> 16) << 8) | (keys & 255)  # without the farthest byte
        keys, levels[-1].up = np.unique(keys, return_inverse=True)
        counts = np.bincount(levels[-1].up, counts, len(keys)).astype(np.int64)
        levels.append(_Contexts(keys, counts))
    return levels


@dataclass
class _Decision:
    """One bit of the next byte, for every node of one context length. ``node``: the node of each key."""

    node: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    weighted: np.ndarray  #: log of the node's weighted probability
    stop: np.ndarray  #: how much of it is due to the node's own estimate


def _weigh(zeros: np.ndarray, ones: np.ndarray, split: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """A node's weighted log-probability and its own share, given that of its longer contexts."""
    direct = log_kt(zeros, ones)
    if split is None:
        return direct, np.ones(len(direct))
    total = np.logaddexp(direct, split) - np.log(2)
    return total, np.exp(direct - np.log(2) - total)


def _decide(levels: list[_Contexts], bit: int) -> list[_Decision]:
    out: list[_Decision] = []
    for i, level in enumerate(levels):
        prefix = level.keys >> (8 - bit)
        new = np.append(True, prefix[1:] != prefix[:-1])
        start, node = np.flatnonzero(new), np.cumsum(new) - 1
        ones = np.add.reduceat(level.counts * ((level.keys >> (7 - bit)) & 1), start)
        zeros = np.add.reduceat(level.counts, start) - ones
        split = None
        if out:
            below = out[-1]
            first = np.flatnonzero(np.append(True, below.node[1:] != below.node[:-1]))
            split = np.bincount(node[levels[i - 1].up[first]], below.weighted, len(start))
        out.append(_Decision(node, zeros, ones, *_weigh(zeros, ones, split)))
    return out


def _estimate(zeros: np.ndarray, ones: np.ndarray, one: np.ndarray) -> np.ndarray:
    return (np.where(one, ones, zeros) + 0.5) / (zeros + ones + 1)


def _packed(**columns) -> bytes:
    """Columns of one length as a compressed Arrow table."""
    return _packed_table(pa.table(columns))


def _packed_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpacked(value: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(value.as_buffer()).read_all()


def _packed_keys(keys: np.ndarray, **columns) -> bytes:
    """Sorted keys, as the steps between them, and further columns."""
    return _packed(step=np.diff(keys, prepend=keys.dtype.type(0)), **columns)


def _unpacked_keys(table: pa.Table) -> np.ndarray:
    return np.cumsum(table.column("step").to_numpy())


def _summed(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of each one's counts."""
    keys, counts = (np.concatenate(x) for x in zip(*held))
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order].astype(np.int64)
    start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[start], np.add.reduceat(counts, start)


#: Keys of several blocks that are held before they are summed.
_TOGETHER = 1 << 21


def _merged(items: list[pa.Scalar]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of all blocks in one part, and their counts."""
    held, size, limit = [], 0, _TOGETHER
    for item in items:
        table = _unpacked(item)
        held.append((_unpacked_keys(table), table.column("n").to_numpy()))
        size += table.num_rows
        if size > limit:
            held = [_summed(held)]
            size = len(held[0][0])
            limit = max(_TOGETHER, 2 * size)
    return _summed(held)


def _by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[int], list[pa.Scalar]]]:
    """Each part of a partition with the blocks that ask it and what they ask."""
    found: dict[int, tuple[list[int], list[pa.Scalar]]] = {}
    for batch in batches:
        for part, block, items in zip(batch.column("part").to_pylist(), batch.column("block").to_pylist(), batch.column("items")):
            blocks, asked = found.setdefault(part, ([], []))
            blocks.append(block)
            asked.append(items)
    for part, (blocks, asked) in found.items():
        yield part, blocks, asked


#: Contexts of up to this many bytes less one are few (at most 256 * 255 nodes) and are weighted on the driver.
_SPLIT_AT = 2


def _shares(depth: int):
    """What the long contexts of a part add to each one-byte context and decision."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, asked in _by_part(batches):
            levels = _shortened(*_merged(asked), depth, _SPLIT_AT)
            for bit in range(8):
                last = _decide(levels, bit)[-1]
                key = levels[-1].keys[np.flatnonzero(np.append(True, last.node[1:] != last.node[:-1]))]
                place = ((key >> 16) << 8) | (1 << bit) | ((key & 255) >> (8 - bit))
                place, owner = np.unique(place, return_inverse=True)
                add = lambda x: pa.array(np.bincount(owner, x, len(place)).astype(np.float64))
                yield pa.RecordBatch.from_arrays([pa.array(place), add(last.zeros), add(last.ones), add(last.weighted)],
                                                 names=["place", "zeros", "ones", "split"])
    return run


def _word_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The training tokens of each part, and how many different ones."""
    for _, _, asked in _by_part(batches):
        counts = _merged(asked)[1]
        yield pa.RecordBatch.from_pydict({"tokens": [int(counts.sum())], "different": [int((counts > 0).sum())]})


@dataclass
class _Short:
    """Estimates and weights of the contexts of no and of one byte, by context byte and decision."""

    zeros: np.ndarray
    ones: np.ndarray
    stop: np.ndarray
    zeros_all: np.ndarray
    ones_all: np.ndarray
    stop_all: np.ndarray


def _short_contexts(rows: list) -> _Short:
    zeros, ones, split = np.zeros((3, 256 * 256))
    for r in rows:
        zeros[r.place], ones[r.place], split[r.place] = r.zeros, r.ones, r.split
    total, stop = _weigh(zeros, ones, split)
    total[zeros + ones == 0] = 0
    summed = [x.reshape(256, 256).sum(axis=0) for x in (zeros, ones, total)]
    return _Short(zeros, ones, stop, summed[0], summed[1], _weigh(*summed)[1])


def _log_probabilities(keys: np.ndarray, counts: np.ndarray, depth: int, short: _Short) -> np.ndarray:
    """log10 of the probability of every sequence's last byte after its context."""
    levels = _shortened(keys, counts, depth, _SPLIT_AT)
    places = [np.arange(len(keys))]
    for level in levels[:-1]:
        places.append(level.up[places[-1]])
    result = np.zeros(len(keys))
    for bit in range(8):
        one = ((keys >> (7 - bit)) & 1).astype(bool)
        p, known = np.full(len(keys), 0.5), np.zeros(len(keys), bool)

        def mixed(zeros, ones, stop):
            # An unseen longer context has no say.
            own = _estimate(zeros, ones, one)
            return np.where(known, stop * own + (1 - stop) * p, own), zeros + ones > 0

        for level, place, d in zip(levels, places, _decide(levels, bit)):
            node = d.node[place]
            p, known = mixed(d.zeros[node], d.ones[node], d.stop[node])
        decision = (1 << bit) | ((keys & 255) >> (8 - bit))
        at = (keys >> (8 * depth) << 8) | decision
        p, known = mixed(short.zeros[at], short.ones[at], short.stop[at])
        p, known = mixed(short.zeros_all[decision], short.ones_all[decision], short.stop_all[decision])
        result += np.log10(p)
    return result


def _answered(depth: int, parts: int, short: _Short):
    """What each block asked: the training counts of its words, and its sequences with their log-probabilities."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, blocks, asked in _by_part(batches):
            is_word = part < parts
            known, counts = _merged(asked)
            values = counts if is_word else _log_probabilities(known, counts, depth, short)
            for block, items in zip(blocks, asked):
                keys = _unpacked_keys(_unpacked(items))
                own = values[np.searchsorted(known, keys)]
                # A block finds its words again in the same order, but not its sequences, which are dear to sort.
                answer = _packed(value=own) if is_word else _packed_keys(keys, value=own)
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([part], pa.int32()), pa.array([answer], pa.binary())],
                                                 names=["block", "part", "items"])
    return run


_END_TOKEN = np.uint64(1)


def _blocks(block_bytes: int):
    """Consecutive documents of a partition, packed into one row for each block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        row = lambda: pa.RecordBatch.from_arrays([pa.array([_packed_table(pa.Table.from_batches(held).combine_chunks())], pa.binary())], names=["docs"])
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in in_steps(texts, min(block_bytes, STEP_BYTES)):
                more = sum(len(t or "") for t in texts[part])
                if held and size + more > block_bytes:
                    yield row()
                    held, size = [], 0
                held.append(batch.slice(part.start, part.stop - part.start))
                size += more
        if held:
            yield row()
    return run


def _counted(depth: int, parts: int):
    """The distinct words and byte sequences of each block, with their counts in training texts, by part of the model."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, docs in zip(batch.column("block").to_pylist(), batch.column("docs")):
                yield from rows(number, _unpacked(docs))

    def rows(number: int, block: pa.Table) -> Iterator[pa.RecordBatch]:
        texts, train = block.column("text").to_pylist(), ~block.column("held_out").to_numpy()
        words, grams = [], []
        for part in in_steps(texts, STEP_BYTES // 2):
            found = hashed_words(texts[part])
            words.append(_summed([(np.append(found.hashes, _END_TOKEN), np.append(train[part][found.document], train[part].sum()))]))
            keys, starts = sequences(texts[part], depth)
            # With the training flag as lowest bit, the sequences can be sorted without an order of their places.
            flagged = np.sort((keys << 1) | np.repeat(train[part], np.diff(np.append(starts, len(keys)))))
            start = np.flatnonzero(np.append(True, (flagged[1:] ^ flagged[:-1]) > 1))
            grams.append((flagged[start] >> 1, np.add.reduceat(flagged & 1, start)))
        (words, word_counts), (grams, gram_counts) = _summed(words), _summed(grams)
        # Parts hold ranges of words, so that these stay in order, and whole contexts of two bytes.
        of_word = ((words >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        of_gram = (mix((grams >> (8 * (depth - 1))).view(np.uint64)) % np.uint64(parts)).astype(np.int64)
        for keys, counts, part, first in ((words, word_counts, of_word, 0), (grams, gram_counts, of_gram, parts)):
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(parts + 1))
            for i in np.flatnonzero(np.diff(cuts)):
                own = order[cuts[i]: cuts[i + 1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.array([first + i], pa.int32()), pa.array([_packed_keys(keys[own], n=counts[own])], pa.binary())],
                    names=["block", "part", "items"])
    return run


def _scored(parts: int, depth: int, tokens: int, distinct: int):
    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        docs = _unpacked(block.column("docs")[0])
        found_parts = sorted(zip(answers.column("part").to_pylist(), range(answers.num_rows)))
        tables = [(part, _unpacked(answers.column("items")[row])) for part, row in found_parts]
        counts = np.concatenate([t.column("value").to_numpy() for part, t in tables if part < parts])
        grams = [t for part, t in tables if part >= parts]
        keys, values = np.concatenate([_unpacked_keys(t) for t in grams]), np.concatenate([t.column("value").to_numpy() for t in grams])
        order = np.argsort(keys)
        known, values = keys[order], values[order]
        texts, rows = docs.column("text").to_pylist(), []
        steps = list(in_steps(texts, STEP_BYTES // 2))
        words = [hashed_words(texts[part]) for part in steps]
        different = np.unique(np.concatenate([*(w.hashes for w in words), [_END_TOKEN]]))
        log_all = np.log10(tokens + 0.5 * (distinct + 1))
        for part, found in zip(steps, words):
            n = part.stop - part.start
            seen = counts[np.searchsorted(different, np.append(found.hashes, _END_TOKEN))]
            each = np.log10(seen + 0.5) - log_all
            keys, starts = sequences(texts[part], depth)
            order = np.argsort(keys)
            bits = np.empty(len(keys))
            bits[order] = values[np.searchsorted(known, keys[order])]
            rows.append((found.counts + 1, np.bincount(found.document, seen[:-1] > 0, n).astype(np.int64) + int(seen[-1] > 0),
                         np.bincount(found.document, each[:-1], n) + each[-1], np.add.reduceat(bits, starts)))
        n_tokens, n_known, base, score = (np.concatenate(x) for x in zip(*rows))
        return pa.table({"doc_id": docs.column("doc_id"), "held_out": docs.column("held_out"), "n_tokens": n_tokens,
                         "n_known": n_known, "train_tokens": np.full(len(base), tokens), "base_score": base, "score": score})
    return run


def score_texts(docs: DataFrame, depth: int = DEPTH, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Scores every document (doc_id, text, held_out) by a model of those that are not held out.

    Returns n_tokens (words and one end mark), n_known (tokens that occur in
    training), train_tokens, base_score (log10 probability under smoothed word
    counts) and score (log10 probability under context-tree weighting; the code
    length in bits is -score / log10(2)). A null text counts as an empty one, a
    null ``held_out`` as false; further columns are ignored. Without any
    training text every bit has probability one half.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    blocks = stored(docs.mapInArrow(_blocks(block_bytes), "docs binary").withColumn("block", F.monotonically_increasing_id()), "text-blocks")
    # More blocks ask more parts, and each part more questions.
    parts = int(2 * blocks.count() ** 0.75) + 1
    asked = stored(blocks.mapInArrow(_counted(depth, parts), "block long, part int, items binary"), "block-counts")

    words, grams = asked.where(F.col("part") < parts), asked.where(F.col("part") >= parts)
    tokens, distinct = (words.repartitionById(parts, F.col("part")).mapInArrow(_word_totals, "tokens long, different long")
                        .agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "different")]).first())
    shares = (grams.repartitionById(parts, F.col("part") - parts)
              .mapInArrow(_shares(depth), "place long, zeros double, ones double, split double"))
    short = _short_contexts(shares.groupBy("place").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "split")]).collect())

    answers = asked.repartitionById(2 * parts, F.col("part")).mapInArrow(_answered(depth, parts, short), "block long, part int, items binary")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _scored(parts, depth, tokens, distinct),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability, learnt from four fifths of the documents."""
    docs = documents(spark, folder)
    return score_texts(docs.withColumn("held_out", fold(F.col("doc_id"), 5) == 1))
