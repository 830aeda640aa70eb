"""Whitening embeddings with the leading eigenvectors of their covariance.

The eigenvectors come from a subspace iteration with a Chebyshev filter. The
covariance is never formed: every step is one distributed pass that multiplies
it with a narrow block, as the sum of centred X'(XQ) over the rows. The filter
is a polynomial of the covariance that stays small on the unwanted part of its
spectrum and grows fast above it. After each filtering the block is made
orthonormal (QR), turned towards the eigenvectors (Rayleigh-Ritz), and judged
by its residuals, until these are as small as double precision allows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.llm.texts import stored

COMPONENTS = 8
#: Entries that one vectorised step holds.
STEP_ENTRIES = 1 << 21
#: Passes that estimate the lower end of the spectrum, greatest degree of the filter, and filterings before giving up.
LOWER_END_STEPS, DEGREE, ROUNDS = 8, 12, 60
#: How much more (as a logarithm) a filter may raise the largest eigenvalue than the last wanted one, or rounding hides the latter.
SPREAD = 25.0
#: Residuals relative to the largest eigenvalue: the aim, and what must at least be reached.
AIM, CERTAIN = 1e-13, 1e-10
#: Eigenvalues below this share of the largest are rounding errors of 0, and give no component.
NOTHING = 1e-12


def fixed_point_vectors(rows: DataFrame) -> DataFrame:
    """(vec_id, x): every entry c as floor(1024 c) + 100000, for vectors of the table's most common length.

    Vectors that are null, empty or of another length, or hold null or
    non-finite entries, take no part.
    """
    plain = ~F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    valid = rows.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0)).where(plain)
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000)
    table = stored(valid.select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("x")), "vectors")
    usual = table.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return table.where(F.size("x") == usual["size"]) if usual else table


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def _steps(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch cut so that the entries of each part fit one vectorised step."""
    if batch.num_rows:
        width = max(1, len(batch.column("x").flatten()) // batch.num_rows)
        size = max(1, STEP_ENTRIES // width)
        for at in range(0, batch.num_rows, size):
            yield batch.slice(at, size)


@dataclass(frozen=True)
class Moments:
    """Number of vectors and the exact sum of each dimension."""

    n: int
    sums: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums / self.n


def _summed(vectors: DataFrame, partial: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of `partial(x)`, an array of fixed size; tasks and shuffle add it up, entry by entry."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for part in _steps(batch):
                value = partial(_matrix(part.column("x")))
                total = value if total is None else total + value
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    rows = vectors.select("x").mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).collect()
    out = np.zeros(len(rows), np.int64 if kind == "long" else float)
    for place, value in rows:
        out[place] = value
    return out


def moments(vectors: DataFrame) -> Moments | None:
    """Exact count and sums, or None without vectors."""
    found = _summed(vectors, lambda x: np.append(x.sum(0), len(x)), "long")
    return Moments(int(found[-1]), found[:-1]) if len(found) else None


def covariance_product(vectors: DataFrame, at: Moments) -> Callable[[np.ndarray], np.ndarray]:
    """The function that multiplies the covariance (divisor n) with a block of columns, in one pass over the rows."""

    def times(block: np.ndarray) -> np.ndarray:
        def partial(x: np.ndarray) -> np.ndarray:
            centred = x - at.mean
            return centred.T @ (centred @ block)
        return _summed(vectors, partial, "double").reshape(block.shape) / at.n
    return times


def lower_end(times: Callable[[np.ndarray], np.ndarray], size: int, steps: int, rng: np.random.Generator) -> float:
    """A value that the smallest eigenvalue hardly undercuts: the least Ritz value of some Lanczos steps less its residual."""
    q = [np.linalg.qr(rng.standard_normal((size, 1)))[0]]
    diagonal, beside = [], []
    for _ in range(min(steps, size)):
        w = times(q[-1])
        diagonal.append(float((q[-1].T @ w)[0, 0]))
        for _ in range(2):  # twice is enough to keep the vectors orthogonal
            for v in q:
                w = w - v @ (v.T @ w)
        beside.append(float(np.linalg.norm(w)))
        if beside[-1] <= NOTHING * max(map(abs, diagonal)):
            break
        q.append(w / beside[-1])
    values, vectors = np.linalg.eigh(np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1))
    return max(0.0, float(values[0] - beside[-1] * abs(vectors[-1, 0])))


def filtered(times: Callable[[np.ndarray], np.ndarray], block: np.ndarray, product: np.ndarray, low: float, high: float,
             top: float, degree: int) -> np.ndarray:
    """The scaled Chebyshev polynomial of the covariance that damps [low, high], applied to a block whose product is known.

    Each column is divided by the polynomial's value at the largest eigenvalue `top`, which keeps numbers in range.
    """
    middle, half = (high + low) / 2, (high - low) / 2
    scale = half / (top - middle)
    first = scale
    before, now = block, (product - middle * block) * (scale / half)
    for _ in range(degree - 1):
        after = 1 / (2 / first - scale)
        before, now = now, (times(now) - middle * now) * (2 * after / half) - before * (scale * after)
        scale = after
    return now


def _degree(values: np.ndarray, last: float, low: float, high: float) -> int:
    """The degree at which the filter's values at the largest and the last wanted eigenvalue stay comparable."""
    growth = [float(np.arccosh(max(1.0, (2 * v - high - low) / (high - low)))) for v in (values[0], last)]
    return int(np.clip(SPREAD / max(growth[0] - growth[1], 1e-9), 1, DEGREE))


def leading_eigenvectors(times: Callable[[np.ndarray], np.ndarray], size: int, wanted: int = COMPONENTS,
                         seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns; only those above 0.

    Stops once the residuals are as small as rounding lets them be, and raises
    an ArithmeticError if they never are. The block is wider than wanted, so
    that eigenvalues close to the last wanted one do not slow it down.
    """
    rng = np.random.default_rng(seed)
    width = min(size, 4 * wanted)
    low = lower_end(times, size, LOWER_END_STEPS, rng)
    block = np.linalg.qr(rng.standard_normal((size, width)))[0]
    best = np.inf
    for _ in range(ROUNDS):
        product = times(block)
        values, turn = np.linalg.eigh((block.T @ product + product.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        top = values[0]
        if top <= 0:
            return np.zeros(0), np.zeros((size, 0))
        worst = np.linalg.norm(product - block * values, axis=0)[:wanted].max() / top
        if worst <= AIM or (worst <= CERTAIN and worst > best / 2):
            break
        best = min(best, worst)
        high = max(values[-1], low + NOTHING * top)
        if high >= top * (1 - NOTHING):  # all eigenvalues of the block are equal: nothing to separate
            break
        bottom = min(low, high * (1 - 1e-9))
        degree = _degree(values, values[:wanted][-1], bottom, high)
        block = np.linalg.qr(filtered(times, block, product, bottom, high, top, degree))[0]
    else:
        raise ArithmeticError(f"residuals stay at {worst:.1e} of the largest eigenvalue")
    kept = values[:wanted] > NOTHING * top
    vectors = block[:, :wanted][:, kept]
    signs = np.sign(vectors[np.abs(vectors).argmax(0), np.arange(vectors.shape[1])])
    return values[:wanted][kept], vectors * signs


@dataclass(frozen=True)
class Whitening:
    """What turns a vector into whitened components, and how well it does so."""

    moments: Moments
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float


def fit_whitening(vectors: DataFrame, wanted: int = COMPONENTS) -> Whitening | None:
    """Fit on all vectors. The whitened covariance is measured in a last pass, with the final components."""
    at = moments(vectors)
    if at is None:
        return None
    times = covariance_product(vectors, at)
    values, found = leading_eigenvectors(times, len(at.sums), wanted)
    trace = float(_summed(vectors, lambda x: np.array([((x - at.mean) ** 2).sum()]), "double")[0]) / at.n
    scaled = found / np.sqrt(values)
    error = float(np.abs(scaled.T @ times(scaled) - np.eye(len(values))).max()) if len(values) else 0.0
    return Whitening(at, values, found, trace, error)


_WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def whiten(rows: DataFrame, wanted: int = COMPONENTS) -> DataFrame:
    """One row per vector (vec_id, embedding) and leading component: its whitened coordinate and the fit's figures.

    deviation, the squared distance from the mean times n squared, is exact,
    and NULL if it does not fit a long. Directions without variance give no
    component: a table of equal vectors, or an empty one, gives no rows.
    Repeated rows count and are returned as often as they occur. Other columns
    are ignored.
    """
    vectors = fixed_point_vectors(rows)
    fit = fit_whitening(vectors, wanted)
    if fit is None:
        return rows.sparkSession.createDataFrame([], _WHITENED)
    n, k = fit.moments.n, len(fit.values)
    scaled = fit.vectors / np.sqrt(fit.values)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _steps(batch):
                x = _matrix(part.column("x"))
                apart = n * x - fit.moments.sums
                # Sums of longs are exact modulo 2**64, so a sum that fits is right whatever happened on the way.
                exact, rough = (apart * apart).sum(1), (apart.astype(float) ** 2).sum(1)
                m = len(x)
                yield pa.RecordBatch.from_arrays([
                    part.column("vec_id").take(pa.array(np.repeat(np.arange(m), k))),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)), pa.array(np.full(m * k, n)),
                    pa.array(np.repeat(exact, k), mask=np.repeat(rough >= 2.0**63, k)), pa.array(((x - fit.moments.mean) @ scaled).ravel()),
                    pa.array(np.tile(fit.values / fit.trace if k else [], m)), pa.array(np.full(m * k, fit.identity_error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(run, _WHITENED)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding's coordinates on the eight leading whitened components."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
