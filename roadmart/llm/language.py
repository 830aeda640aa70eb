"""Language of documents by a small convolutional network over bytes.

A text is cut into windows of a fixed number of UTF-8 bytes. Filters of several
widths run over each window's byte embeddings, every filter keeps its strongest
response, and a softmax layer turns the responses into language probabilities.
A document gets the mean over all its windows. The network is trained in numpy on
a bounded sample of labelled texts and applied to batches of windows on the
executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.llm.texts import documents, fold, sample_rows, text_steps, with_fields

WINDOW = 256
WIDTHS, FILTERS, EMBEDDING = (2, 3, 4, 5), 16, 6
#: Documents to train on, windows of each, passes, and windows per step.
SAMPLE, PER_DOCUMENT, PASSES, STEP = 2500, 3, 4, 64
UNDETERMINED = "und"
#: Texts below this certainty are in none of the trained languages.
CERTAIN = 0.4



def windows(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts as rows of WINDOW bytes (the last one of a text filled up with zeros), the text of each row
    and how many bytes of it are text. An empty text has no row."""
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    sizes = np.array([len(e) for e in encoded], np.int64)
    rows = -(-sizes // WINDOW)
    out = np.zeros(int(rows.sum()) * WINDOW, np.uint8)
    begin = np.cumsum(rows) - rows
    for e, b in zip(encoded, begin):
        out[b * WINDOW: b * WINDOW + len(e)] = np.frombuffer(e, np.uint8)
    owner = np.repeat(np.arange(len(texts)), rows)
    filled = np.minimum(WINDOW, sizes[owner] - (np.arange(len(owner)) - begin[owner]) * WINDOW)
    return out.reshape(-1, WINDOW), owner, filled


@dataclass
class Network:
    languages: list[str]
    seed: int = 5
    values: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        rng = np.random.default_rng(self.seed)
        new = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.values = {"bytes": new(256, EMBEDDING, scale=0.5),
                       "out": new(len(WIDTHS) * FILTERS, len(self.languages), scale=0.1),
                       "shift": np.zeros(len(self.languages), np.float32)}
        for w in WIDTHS:
            self.values[f"filter{w}"] = new(w * EMBEDDING, FILTERS, scale=1 / np.sqrt(w * EMBEDDING))

    def pooled(self, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each filter's strongest response per window, and where it was."""
        embedded = self.values["bytes"][rows].reshape(len(rows), -1)
        most, places = [], []
        for w in WIDTHS:
            n = WINDOW - w + 1
            # Every span of w embedded bytes is a row of this view; nothing is copied.
            spans = np.lib.stride_tricks.as_strided(
                embedded, (len(rows), n, w * EMBEDDING), (embedded.strides[0], 4 * EMBEDDING, 4), writeable=False)
            response = spans @ self.values[f"filter{w}"]
            places.append(response.argmax(axis=1))
            most.append(np.take_along_axis(response, places[-1][:, None], axis=1)[:, 0])
        return np.maximum(np.hstack(most), 0), places

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        out = []
        for first in range(0, len(rows), STEP):
            out.append(_softmax(self.pooled(rows[first: first + STEP])[0] @ self.values["out"] + self.values["shift"]))
        return np.concatenate(out) if out else np.zeros((0, len(self.languages)), np.float32)

    def slopes(self, rows: np.ndarray, language: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean cross-entropy. Only a filter's strongest span passes it on."""
        most, places = self.pooled(rows)
        error = _softmax(most @ self.values["out"] + self.values["shift"])
        error[np.arange(len(rows)), language] -= 1
        error /= len(rows)
        back = (error @ self.values["out"].T) * (most > 0)
        slopes = {"out": most.T @ error, "shift": error.sum(axis=0), "bytes": np.zeros_like(self.values["bytes"])}
        for i, (w, place) in enumerate(zip(WIDTHS, places)):
            part = back[:, i * FILTERS: (i + 1) * FILTERS]
            seen = rows[np.arange(len(rows))[:, None, None], place[:, :, None] + np.arange(w)]
            patch = self.values["bytes"][seen].reshape(len(rows), FILTERS, w * EMBEDDING)
            slopes[f"filter{w}"] = np.einsum("bf,bfk->kf", part, patch)
            to_bytes = part[:, :, None] * self.values[f"filter{w}"].T[None]
            np.add.at(slopes["bytes"], seen, to_bytes.reshape(len(rows), FILTERS, w, EMBEDDING))
        return slopes


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: list[str], languages: list[str], seed: int = 5) -> Network:
    """A network for the given texts and their languages, by Adam steps over shuffled windows."""
    network = Network(sorted(set(languages)), seed)
    rng = np.random.default_rng(seed)
    rows, owner, filled = windows(texts)
    order = rng.permutation(len(rows))
    order = order[np.argsort(owner[order], kind="stable")]
    place = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
    rows, owner = rows[order[place < PER_DOCUMENT]], owner[order[place < PER_DOCUMENT]]
    target = np.searchsorted(network.languages, np.array(languages))[owner]
    mean = {k: np.zeros_like(v) for k, v in network.values.items()}
    spread = {k: np.zeros_like(v) for k, v in network.values.items()}
    # Few texts get more passes, so that the number of steps stays sufficient.
    passes, t = max(PASSES, -(-400 * STEP // max(1, len(rows)))), 0
    for _ in range(passes):
        shuffled = rng.permutation(len(rows))
        for first in range(0, len(rows), STEP):
            pick, t = shuffled[first: first + STEP], t + 1
            for k, g in network.slopes(rows[pick], target[pick]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                spread[k] = 0.99 * spread[k] + 0.01 * g * g
                network.values[k] -= (0.01 * (mean[k] / (1 - 0.9**t)) / (np.sqrt(spread[k] / (1 - 0.99**t)) + 1e-8)).astype(np.float32)
    return network


def predict(network: Network, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its probability; ``und`` and 0 without a letter."""
    if not network.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    rows, owner, filled = windows(texts)
    each = network.probabilities(rows) * filled[:, None]
    total = np.column_stack([np.bincount(owner, each[:, k], len(texts)) for k in range(len(network.languages))]).astype(float)
    total /= np.maximum(np.bincount(owner, filled, len(texts)), 1)[:, None]
    best = total.argmax(axis=1)
    known = [any(map(str.isalpha, t or "")) for t in texts]
    return ([network.languages[b] if k else UNDETERMINED for b, k in zip(best, known)],
            np.where(known, np.clip(total.max(axis=1), 0, 1), 0.0))


def _predictions(network):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_steps(batches):
            languages, score = predict(network.value, texts)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(languages, pa.string()), pa.array(score)],
                                             names=[*batch.schema.names, "lang_pred", "lang_score"])
    return run


def fit_language(labelled: DataFrame, sample: int = SAMPLE) -> Network:
    """A network from at most ``sample`` labelled rows (text, lang); rows without text or language take no part."""
    rows = sample_rows(labelled.where("lang is not null").select("text", "lang"), sample)
    return train([r.text for r in rows], [r.lang for r in rows]) if rows else Network([])


def identify_language(docs: DataFrame, network: Network) -> DataFrame:
    """The documents' columns with lang_pred and lang_score for each whole text.

    A text that is null or has no letter gets ``und`` and 0, and so does every
    text if no document had a language to learn from. Existing columns of
    these names are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score")
    shared = docs.sparkSession.sparkContext.broadcast(network)
    return docs.mapInArrow(_predictions(shared), with_fields(docs, lang_pred="string", lang_score="double"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language, learnt from four fifths of the documents."""
    docs = documents(spark, folder)
    held_out = fold(F.col("doc_id"), 5) == 0
    network = fit_language(docs.where(~held_out))
    found = identify_language(docs.select("doc_id", "text"), network)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
