"""Eigenvectors against numpy's own, and whitened vectors against plain Python and numpy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordloom.llm import eigen, whitening


def matrices():
    draw = np.random.default_rng(5)
    a = draw.standard_normal((40, 40))
    q, _ = np.linalg.qr(a)
    yield "random", a @ a.T
    yield "equal eigenvalues", q @ np.diag([5.0] * 3 + [1.0] * 37) @ q.T
    yield "nearly equal", q @ np.diag([5, 5 - 1e-9, 5 - 1e-5, *np.linspace(1, 0, 37)]) @ q.T
    yield "diagonal", np.diag(np.arange(12.0))
    yield "low rank", np.outer(a[0], a[0])
    yield "one", np.array([[3.0]])
    yield "two", np.array([[2.0, 1e6], [1e6, -4.0]])
    yield "tiny", 1e-200 * (a @ a.T)
    yield "zero", np.zeros((6, 6))


@pytest.mark.parametrize(("name", "matrix"), list(matrices()))
def test_leading_eigenpairs(name, matrix):
    k = min(4, len(matrix))
    values, vectors = eigen.leading_pairs(matrix, k)
    size = np.abs(matrix).max() or 1
    assert np.allclose(values / size, np.linalg.eigvalsh(matrix / size)[::-1][:k], atol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(k), atol=1e-12)
    assert np.allclose(matrix / size @ vectors.T, vectors.T * (values / size), atol=1e-12)


def test_whitened_vectors(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.standard_normal((300, 9)) * np.linspace(2, 0.1, 9)).tolist()
    odd = [None, [None] * 9, [math.nan] * 9, [math.inf] + [0.0] * 8, [1.0, 2.0], vectors[4], vectors[4], [-0.0] * 9]
    rows = [(i, v, "own") for i, v in enumerate(vectors + odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string").repartition(5)
    got = whitening.whiten(df, F.col("embedding")).collect()

    good = {i: np.floor(np.float32(v).astype(float) * 256).astype(int) for i, v, _ in rows if v and len(v) == 9 and None not in v and np.isfinite(v).all()}
    fit = np.array(sorted({tuple(x.tolist()) for x in good.values()}))
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, directions = values[::-1][:4], directions[:, ::-1][:, :4]
    assert {(r.row.vec_id, r.component) for r in got} == {(i, c) for i in good for c in range(1, 5)} and len(got) == 4 * len(good)
    sign = {}
    for r in sorted(got, key=lambda r: r.row.vec_id):
        x, c = good[r.row.vec_id], r.component - 1
        want = (x - sums / n) @ directions[:, c] / math.sqrt(values[c])
        assert abs(r.whitened - sign.setdefault(c, 1 if want * r.whitened > 0 else -1) * want) < 1e-9
        assert r.n == n and r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, sums))
        assert math.isclose(r.explained, values[c] / np.cov(fit.T, bias=True).trace(), rel_tol=1e-9)
        assert r.identity_error < 1e-9 and r.row.x == "own"


def test_vectors_without_variance_and_no_vectors(spark):
    df = spark.createDataFrame([([1.0, 2.0],), ([1.0, 2.0],), (None,)], "embedding array<double>")
    got = whitening.whiten(df, F.col("embedding")).collect()
    assert sorted((r.component, r.n, r.deviation, r.whitened, r.explained) for r in got) == [(1, 1, 0, None, 0.0)] * 2 + [(2, 1, 0, None, 0.0)] * 2
    assert whitening.whiten(df.where("embedding is null"), F.col("embedding")).collect() == []
