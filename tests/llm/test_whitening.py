"""Whitening against LAPACK and integer arithmetic, on small made-up vectors with odd ones among them."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadmart.llm import whitening


def frame(spark, vectors):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v]) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumns({"x": F.lit("a"), "n": F.lit("b")}).repartition(5)


def expected(vectors, wanted=8):
    """Per usable vector its exact deviation and whitened coordinates, up to the sign of each component."""
    usable = {i: v for i, v in enumerate(vectors) if v is not None and len(v) == 12 and all(c is not None and math.isfinite(c) for c in v)}
    x = {i: [math.floor(1024 * float(np.float32(c))) + 100000 for c in v] for i, v in usable.items()}
    n, sums = len(x), [sum(col) for col in zip(*x.values())]
    deviation = {i: sum((n * a - s) ** 2 for a, s in zip(v, sums)) for i, v in x.items()}
    m = np.array(list(x.values()), float) - np.array(sums) / n
    e, q = np.linalg.eigh(m.T @ m / n)
    keep = [c for c in range(len(e) - 1, -1, -1)][:wanted]
    keep = [c for c in keep if e[c] > 1e-9 * e[-1]]
    return deviation, dict(zip(x, m @ q[:, keep] / np.sqrt(e[keep]))), e[keep] / e.sum()


def test_components_equal_a_plain_eigendecomposition(spark):
    rng = np.random.default_rng(3)
    vectors = list(rng.standard_normal((150, 12)) * np.arange(1, 13) * 0.1) + [np.full(12, 0.25)] * 40
    odd = [None, [], [1.0] * 11, [None] + [0.0] * 11, [math.nan] + [0.0] * 11, [math.inf] + [0.0] * 11, [-0.3] * 12]
    vectors = vectors[:90] + odd + vectors[90:]
    deviation, whitened, explained = expected(vectors)
    rows = whitening.whiten(frame(spark, vectors)).collect()
    assert len(rows) == 8 * len(whitened) == 8 * 191
    got = {i: np.zeros(8) for i in whitened}
    for r in rows:
        got[r.vec_id][r.component - 1] = r.whitened
        assert r.n == 191 and r.deviation == deviation[r.vec_id] and r.identity_error < 1e-9
        assert r.explained == pytest.approx(explained[r.component - 1], rel=1e-9)
    ours, plain = np.array([got[i] for i in whitened]), np.array(list(whitened.values()))
    signs = np.sign((ours * plain).sum(0))
    assert np.abs(ours * signs - plain).max() < 1e-8


def test_few_directions_give_few_components(spark):
    vectors = [np.eye(12)[i % 3] for i in range(30)]  # equal shares: two directions of equal variance, the others have none
    rows = whitening.whiten(frame(spark, vectors)).collect()
    assert {r.component for r in rows} == {1, 2} and len(rows) == 60 and rows[0].identity_error < 1e-9
    w = np.array([[r.whitened for r in sorted(rows, key=lambda r: (r.component, r.vec_id)) if r.component == c] for c in (1, 2)])
    assert np.allclose(w @ w.T / 30, np.eye(2))


def test_tables_without_variance_or_vectors_give_no_rows(spark):
    for vectors in ([[1.0] * 12] * 5, [None, []], [[0.5] * 12]):
        assert whitening.whiten(frame(spark, vectors)).count() == 0
    assert whitening.whiten(frame(spark, [[1.0]]).limit(0)).count() == 0


def test_wide_spectra_and_long_vectors_converge():
    rng = np.random.default_rng(1)
    for size, rank, decay in ((300, 300, 0.9), (300, 20, 1.0), (64, 64, 1.0), (50, 50, 0.2)):
        q = np.linalg.qr(rng.standard_normal((size, size)))[0]
        e = np.where(np.arange(size) < rank, decay ** np.arange(size) * rng.uniform(1, 1.5, size), 0)
        v = (q * e) @ q.T
        values, vectors = whitening.leading_eigenvectors(lambda b: v @ b, size)
        assert np.allclose(values, np.sort(e)[::-1][:8], rtol=1e-9, atol=1e-12)
        assert np.abs(v @ vectors - vectors * values).max() < 1e-10
