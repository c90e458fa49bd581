"""Whitening against exact arithmetic and a plain eigen-solver."""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from ledgercast.llm import whitening as W

FIELDS = "vec_id long, embedding array<float>, n long, x string"


def _rows(spark, vectors):
    return spark.createDataFrame([(k, None if v is None else [None if c is None else float(c) for c in v], 7, "other") for k, v in enumerate(vectors)], FIELDS)


def test_matches_a_plain_solution(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(300, 6)) @ np.diag([3, 2, 1, 1, 0.5, 0.2])
    vectors = [list(v) for v in base] + [list(base[0])] * 200 + [None, [], [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    got = W.whiten(_rows(spark, vectors).repartition(5), components=4).toPandas()
    x = np.floor(64 * np.float32(base).astype(float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    assert len(got) == 4 * 500 and set(got.n) == {n}
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    for c in range(4):
        own = got[got.component == c + 1].drop_duplicates("vec_id").set_index("vec_id").whitened
        want = (x - sums / n) @ directions[:, c] / np.sqrt(values[c])
        mine = own.loc[range(300)].to_numpy()
        assert np.allclose(mine * np.sign(mine @ want), want, atol=1e-8)
        assert np.allclose(got[got.component == c + 1].explained, values[c] / values.sum(), rtol=1e-9)
    exact = {k: sum((n * int(v) - int(s)) ** 2 for v, s in zip(x[k], sums)) for k in range(300)}
    assert all(exact[i] == d for i, d in zip(got.vec_id, got.deviation) if i < 300)
    assert got.identity_error.max() < 1e-12


def test_clustered_eigenvalues_reach_extended_precision():
    rng = np.random.default_rng(1)
    q, _ = np.linalg.qr(rng.normal(size=(24, 24)))
    values = np.array([5, 5 - 1e-7, 5 - 2e-7, 3, 3 - 1e-10, 2, 2, 2] + [1 / (k + 1) for k in range(15)] + [0.0])
    q = q.astype(np.longdouble)
    q = q + q @ (np.eye(24) - q.T @ q) / 2
    a = (q * values) @ q.T
    found, x = W.eigen((a + a.T) / 2)
    assert np.allclose(found, np.sort(values)[::-1], atol=1e-15)
    assert np.abs(x.T @ x - np.eye(24)).max() < 1e-15
    # Vectors of separate eigenvalues, however close, are the true ones; equal values share a span.
    for k in (0, 1, 2):
        assert abs(abs(float(x[:, k] @ q[:, k])) - 1) < 1e-14 and np.abs(a @ x[:, k] - values[k] * x[:, k]).max() < 1e-14
    assert np.abs(x[:, 0] * np.sign(x[0, 0]) - q[:, 0] * np.sign(q[0, 0])).max() < 1e-10


def test_tables_without_variance_are_empty(spark):
    assert W.whiten(_rows(spark, [[1.0, 2.0]] * 3)).count() == 0
    assert W.whiten(_rows(spark, [None, []])).count() == 0
    assert W.whiten(_rows(spark, [[1.0]]).where("false")).count() == 0
    flat = W.whiten(_rows(spark, [[0.0, 1.0, 5.0], [1.0, 0.0, 5.0], [2.0, 2.0, 5.0]])).toPandas()
    assert sorted(set(flat.component)) == [1, 2] and len(flat) == 6
    assert Fraction(1) - Fraction(flat.drop_duplicates("component").explained.sum()) < 1e-12
