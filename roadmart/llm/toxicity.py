"""Toxicity of documents by a support vector machine over sentences.

The kernel of two words counts the character subsequences of length four that
they share, also where other characters stand in between: a gap costs a constant
factor per skipped character. Marks inside a word are skipped and single letters
in a row are read as one word, so "idiot", "idxiot", "id-iot" and "i d i o t" stay
close. A sentence is as bad as its worst word. A few landmark words span the
space in which the machine is trained (Nyström approximation); they are the words
that set toxic training texts apart most, and some ordinary ones.

Labels stand on documents, not on sentences. Training therefore alternates: the
sentences of a toxic document that the machine finds worst count as toxic, then
the machine is fitted again.

The trained machine is linear in the subsequences, so it folds into one table of
2**20 weights. Scoring a text is a handful of look-ups per character.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.llm.texts import documents, fold, sampled, text_steps, with_fields

LENGTH, REACH, DECAY = 4, 6, 0.5
SYMBOL_BITS = 5
#: Toxic and clean training documents, their longest text, and the landmark words.
SAMPLE_TOXIC, SAMPLE_CLEAN, LONGEST = 600, 900, 4000
LANDMARKS, ORDINARY = 192, 32
SURPRISE = 7.0
#: Words whose subsequences are held at a time while training.
WORDS_TOGETHER = 4096
#: Characters that are scored at a time: their subsequences take about seventy times as many bytes.
SCORED_TOGETHER = 1 << 20
#: A document with at least this score is toxic.
THRESHOLD = 0.3


def _symbols() -> np.ndarray:
    """Letters a to z are 1 to 26, other letters share 27 to 31, all else is 0."""
    table = np.zeros(0x250, np.int32)
    for code in range(0x250):
        letter = chr(code).lower()[:1]
        if "a" <= letter <= "z":
            table[code] = ord(letter) - 96
        elif letter.isalpha():
            table[code] = 27 + ord(letter) % 5
    return table


_SYMBOL = _symbols()
_STOP, _GAP = np.zeros((2, 128), bool)
_STOP[[ord(c) for c in ".!?\n"]] = True
_GAP[[9, 10, 11, 12, 13, 32]] = True


@dataclass
class Pieces:
    """The words of a batch of texts, each between two boundary symbols."""

    symbols: np.ndarray
    start: np.ndarray  #: of each word, its opening boundary
    sentence: np.ndarray  #: of each word
    document: np.ndarray  #: of each sentence


def pieces(texts: list[str | None]) -> Pieces:
    """The words of all texts as symbols. A sentence ends with a full stop, ``!``, ``?``, a line or its text."""
    joined = "\n".join(t or "" for t in texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = np.where(codes < len(_SYMBOL), _SYMBOL[np.minimum(codes, len(_SYMBOL) - 1)], 27 + codes % 5).astype(np.int32)
    last = _STOP[np.minimum(codes, 127)]
    # A full stop between two letters doesn't end a sentence: it may split a word.
    last[1:-1] &= ~((codes[1:-1] == 46) & (symbols[:-2] > 0) & (symbols[2:] > 0))
    document = np.searchsorted(np.cumsum([len(t or "") + 1 for t in texts]) - 1, np.flatnonzero(last))
    sentence = np.cumsum(last) - last
    gap = _GAP[np.minimum(codes, 127)] | last
    kept = np.flatnonzero(gap | (symbols > 0))
    symbols, gap, last, sentence = np.where(gap[kept], 0, symbols[kept]), gap[kept], last[kept], sentence[kept]
    # A space with a single letter on both sides joins them.
    lone = np.zeros(len(gap), bool)
    lone[2:-2] = gap[2:-2] & ~last[2:-2] & gap[:-4] & gap[4:] & ~gap[1:-3] & ~gap[3:-1]
    symbols, gap, sentence = symbols[~lone], gap[~lone], sentence[~lone]
    symbols, gap = np.append(0, symbols), np.append(True, gap)
    opens = np.flatnonzero(gap[:-1] & ~gap[1:])
    return Pieces(symbols, opens, sentence[opens], document)


def subsequences(p: Pieces) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each gap pattern: the subsequences' numbers, the words that hold them, and their weight."""
    closes = np.flatnonzero((p.symbols[1:] == 0) & (p.symbols[:-1] > 0)) + 1
    sizes = closes - p.start + 1
    word = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(p.start, sizes)
    left = closes[word] - at
    for span in range(LENGTH - 1, REACH):
        near = left >= span
        at, word, left = at[near], word[near], left[near]
        parts = [p.symbols[at + k] for k in range(span + 1)]
        for inner in itertools.combinations(range(1, span), LENGTH - 2):
            number = parts[0]
            for place in (*inner, span):
                number = (number << SYMBOL_BITS) | parts[place]
            yield number, word, DECAY ** (span - LENGTH + 1)


def _self_kernel(p: Pieces) -> np.ndarray:
    """Norm of each word: what it would share with itself if no subsequence repeated."""
    closes = np.flatnonzero((p.symbols[1:] == 0) & (p.symbols[:-1] > 0)) + 1
    sizes = closes - p.start + 1
    total = np.full(len(sizes), 1e-3)
    for span in range(LENGTH - 1, REACH):
        ways = math.comb(span - 1, LENGTH - 2)
        total += ways * DECAY ** (2 * (span - LENGTH + 1)) * np.maximum(sizes - span, 0)
    return np.sqrt(total)


def _landmark_table(landmarks: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The subsequences of the landmarks, and their weight in each landmark."""
    marks = pieces(landmarks)
    number, mark, weight = _all(subsequences(marks))
    features, column = np.unique(number, return_inverse=True)
    table = np.bincount(column * len(landmarks) + marks.document[marks.sentence[mark]], weight, len(features) * len(landmarks))
    table = table.reshape(len(features), len(landmarks)).astype(np.float32)
    return features, table / (np.sqrt((table**2).sum(axis=0)) + 1e-9)


def _kernel(p: Pieces, features: np.ndarray, table: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Kernel values of every word with every landmark, for some words at a time: their subsequences take much memory."""
    row = np.full(1 << (SYMBOL_BITS * LENGTH), -1, np.int32)
    row[features] = np.arange(len(features))
    for first in range(0, len(p.start), WORDS_TOGETHER):
        part = slice(first, min(first + WORDS_TOGETHER, len(p.start)))
        # Up to the next word's opening boundary, which also closes the last word.
        end = p.start[part.stop] + 1 if part.stop < len(p.start) else len(p.symbols)
        some = Pieces(p.symbols[p.start[first]:end], p.start[part] - p.start[first], p.sentence[part], p.document)
        rows, word, weight = _all((row[n][row[n] >= 0], w[row[n] >= 0].astype(np.int32), d) for n, w, d in subsequences(some))
        order = np.argsort(word, kind="stable")
        rows, word, weight = rows[order], word[order], weight[order]
        out = np.zeros((len(some.start), table.shape[1]), np.float32)
        if len(word):
            begin = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            out[word[begin]] = np.add.reduceat(table[rows] * weight[:, None], begin)
        yield part, out / _self_kernel(some)[:, None].astype(np.float32)


def _all(found: Iterator[tuple[np.ndarray, np.ndarray, float]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    number, word, weight = zip(*[(n, w, np.full(len(n), d, np.float32)) for n, w, d in found])
    return np.concatenate(number), np.concatenate(word), np.concatenate(weight)


def choose_landmarks(toxic: list[str], clean: list[str], size: int = LANDMARKS, ordinary: int = ORDINARY
                     ) -> tuple[list[str], list[str]]:
    """The words that most set toxic texts apart, and the most frequent ordinary ones."""
    def spread(texts):
        held = Counter()
        for t in texts:
            held.update({"".join(c for c in w if c.isalpha()) for w in t.lower().split()})
        held.pop("", None)
        return held

    bad, good = spread(toxic), spread(clean)
    share = len(toxic) / (len(toxic) + len(clean))
    # How surprising so many toxic texts would be for an ordinary word (in nats); chance alone stays below the limit.
    apart = {w: n * np.log(n / (n + good[w]) / share) for w, n in bad.items() if n > share * (n + good[w])}
    ranked = sorted(apart, key=lambda w: (-apart[w], w))[: size - ordinary]
    chosen = [w for i, w in enumerate(ranked) if i < 10 or apart[w] > SURPRISE]
    usual = [w for w, _ in sorted(good.items(), key=lambda x: (-x[1], x[0])) if w not in set(chosen)][:ordinary]
    return chosen, usual


def _fit_machine(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 3e-3, rounds: int = 300) -> tuple[np.ndarray, float]:
    """A linear support vector machine (squared hinge), by accelerated gradient steps."""
    x1 = np.hstack([x, np.ones((len(x), 1))]).astype(np.float32)
    y, weight = y.astype(np.float32), weight.astype(np.float32)
    top = np.linalg.eigvalsh((x1 * weight[:, None]).T @ x1)[-1]
    step = np.float32(1 / (2 * top + penalty))
    w = look = np.zeros(x1.shape[1], np.float32)
    for t in range(rounds):
        slack = np.maximum(0, 1 - y * (x1 @ look))
        slope = np.float32(penalty) * look - 2 * ((weight * y * slack) @ x1)
        after = look - step * slope
        look, w = after + np.float32(t / (t + 3)) * (after - w), after
    return w[:-1], float(w[-1])


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, rounds: int = 50) -> np.ndarray:
    x1, w = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x1 @ w, -30, 30)))
        curve = (x1 * (p * (1 - p) + 1e-6)[:, None]).T @ x1 + len(y) * penalty * np.eye(len(w))
        w = w - np.linalg.solve(curve, x1.T @ (p - y) + len(y) * penalty * w)
    return w


@dataclass
class Machine:
    """Weights of the subsequences, the sentences' bias, and the step from sentences to a document."""

    weights: np.ndarray
    bias: float
    document: np.ndarray

    def evidence(self, texts: list[str | None]) -> np.ndarray:
        """Per document: the highest margin of a sentence, and how many words are clearly bad."""
        p = pieces(texts)
        total = np.zeros(len(p.start))
        for number, word, weight in subsequences(p):
            total += weight * np.bincount(word, self.weights[number], len(total))
        margins = total / _self_kernel(p) + self.bias
        sentence = np.full(len(p.document), -1.0)
        np.maximum.at(sentence, p.sentence, margins)
        most = np.full(len(texts), -1.0)
        np.maximum.at(most, p.document, sentence)
        clear = np.bincount(p.sentence, np.clip(margins - 0.3, 0, 0.7), len(p.document))
        return np.column_stack([most, np.sqrt(np.minimum(np.bincount(p.document, clear, len(texts)), 4))])

    def score(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.evidence(texts) @ self.document[:-1] + self.document[-1], -30, 30)))


def train(toxic: list[str], clean: list[str], prior: float, rounds: int = 4) -> Machine:
    """Fits the machine to whole toxic and clean texts; ``prior`` is the share of toxic documents.

    Without texts of both kinds every document scores the prior.
    """
    if not toxic or not clean:
        even = np.log((prior + 1e-6) / (1 - prior + 1e-6))
        return Machine(np.zeros(1 << (SYMBOL_BITS * LENGTH), np.float32), 0.0, np.array([0, 0, even]))
    # Every third text is kept for the step from words to documents.
    apart = toxic[::3], clean[::3]
    toxic, clean = [[t for i, t in enumerate(x) if i % 3 or len(x) == 1] for x in (toxic, clean)]
    telling, usual = choose_landmarks(toxic, clean)
    landmarks = telling + usual
    p = pieces(toxic + clean)
    features, table = _landmark_table(landmarks)
    values, vectors = np.linalg.eigh(table.T @ table)
    root = (vectors / np.sqrt(np.maximum(values, 1e-2))).astype(np.float32)
    x, margins = np.empty((len(p.start), len(landmarks)), np.float32), np.empty(len(p.start), np.float32)
    for part, k in _kernel(p, features, table):
        # To begin with, a toxic document's worst words are those most like a landmark that sets toxic texts apart.
        x[part], margins[part] = k @ root, k[:, : max(1, len(telling))].max(axis=1)
    n_docs, document = len(toxic) + len(clean), p.document[p.sentence]
    bad = document < len(toxic)
    # Of clean documents, the words that came close to a mistake in any round count, and some of the others.
    ordinary = ~bad & (np.arange(len(bad)) % 23 == 0)
    for _ in range(rounds):
        best = np.full(n_docs, -np.inf)
        np.maximum.at(best, document, margins)
        near = margins >= best[document] - 0.15
        picked, ordinary = bad & near, ordinary | (~bad & near)
        use = picked | ordinary
        y = np.where(picked, 1.0, -1.0)[use]
        weight = np.where(y > 0, 0.5 / picked.sum(), 0.5 / ordinary.sum())
        w, bias = _fit_machine(x[use], y, weight)
        margins = x @ w + bias
    weights = np.zeros(1 << (SYMBOL_BITS * LENGTH), np.float32)
    weights[features] = table @ (root @ w)
    machine = Machine(weights, bias, np.zeros(3))
    y = np.arange(len(apart[0]) + len(apart[1])) < len(apart[0])
    machine.document = _logistic(machine.evidence(apart[0] + apart[1]), y.astype(float))
    # The sample holds more toxic documents than the corpus.
    machine.document[-1] += np.log(max(prior, 1e-6) / max(1 - prior, 1e-6)) - np.log(len(apart[0]) / len(apart[1]))
    return machine


def _scores(machine):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_steps(batches, limit=SCORED_TOGETHER):
            score = machine.value.score(texts)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], names=[*batch.schema.names, "score"])
    return run


def _trained(prior: float):
    """The machine fitted to a sample of texts, as one row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for b in batches for row in zip(*[b.column(c).to_pylist() for c in ("_key", "text", "toxic")]))
        machine = train(*[[text for _, text, toxic in rows if toxic == kind] for kind in (1, 0)], prior)
        yield pa.RecordBatch.from_pydict({"weights": [machine.weights.tobytes()], "bias": [machine.bias], "document": [machine.document.tolist()]})
    return run


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> Machine:
    """A machine for documents (doc_id, text) from labels (doc_id, toxic).

    Fitted on a bounded sample: at most SAMPLE_TOXIC toxic and SAMPLE_CLEAN clean
    texts of at most LONGEST characters. Null labels and texts take no part.
    Training runs in a task, so the driver holds the finished machine only.
    """
    marked = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    rows = docs.select("doc_id", "text").join(marked, "doc_id").where("text is not null")
    prior = marked.agg(F.avg("toxic")).first()[0] or 0.0
    toxic, clean = [sampled(rows.where(F.col("toxic") == t).select("text"), n, longest=LONGEST).withColumn("toxic", F.lit(t))
                    for t, n in ((1, SAMPLE_TOXIC), (0, SAMPLE_CLEAN))]
    fitted = toxic.unionByName(clean).repartition(1).mapInArrow(_trained(prior), "weights binary, bias double, document array<double>").first()
    if fitted is None:  # no texts at all, and so no task
        return train([], [], prior)
    return Machine(np.frombuffer(fitted.weights, np.float32), fitted.bias, np.array(fitted.document))


def score_toxicity(docs: DataFrame, machine: Machine) -> DataFrame:
    """The documents' columns and a score from 0 to 1 for each whole text; a null text scores as an empty one.

    An existing column named score is replaced.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(machine)
    return docs.mapInArrow(_scores(shared), with_fields(docs, score="double"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learnt from the labels of three quarters of the documents."""
    docs = documents(spark, folder).select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 4) == 2
    machine = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    scored = score_toxicity(docs, machine)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
