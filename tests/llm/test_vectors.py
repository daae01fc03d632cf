"""Eigenvectors, whitening and nearest vectors against NumPy and brute force on built rows."""

from __future__ import annotations

import numpy as np
import pytest

from tripmart.llm import top_k_search
from tripmart.llm.eigen import leading
from tripmart.llm.top_k_search import nearest
from tripmart.llm.vectors import complete, on_grid
from tripmart.llm.whitening import fit_whitening, identity_error, whitened


def matrices():
    rng = np.random.default_rng(3)
    for n in (1, 2, 3, 17, 60):
        x = rng.standard_normal((n, n))
        yield x + x.T
    turn = np.linalg.qr(rng.standard_normal((30, 30)))[0]
    yield turn @ np.diag([5.0] * 7 + [5 - 1e-9] * 3 + [1.0] * 20) @ turn.T  # many equal and nearly equal values
    yield np.outer(turn[0], turn[0]) * 1e-200
    yield np.zeros((4, 4))
    yield np.eye(6)
    yield np.diag(np.abs(np.arange(21.0) - 10)) + np.diag(np.ones(20), 1) + np.diag(np.ones(20), -1)  # values in very close pairs


@pytest.mark.parametrize("a", list(matrices()))
def test_leading_eigenvectors(a):
    values, vectors = leading(a, 8)
    size = np.abs(a).max() or 1
    np.testing.assert_allclose(values / size, np.linalg.eigvalsh(a / size)[::-1][:8], atol=1e-13)
    np.testing.assert_allclose(vectors @ a / size, values[:, None] / size * vectors, atol=1e-13)
    np.testing.assert_allclose(vectors @ vectors.T, np.eye(len(vectors)), atol=1e-13)


def test_whitening_far_from_zero(spark):
    x = np.floor(np.random.default_rng(4).standard_normal((700, 12)) * np.linspace(1, 9, 12) * 40).astype(int) + 10**8
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, x array<long>").repartition(5)
    fitted = fit_whitening(rows, "x", 4)
    assert (fitted.n, fitted.sums) == (700, x.sum(axis=0).tolist())
    got = {r["vec_id"]: r["w"] for r in rows.select("vec_id", whitened(rows, "x", fitted).alias("w")).collect()}
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 700)
    want = centred @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = np.array([got[i] for i in range(700)])
    np.testing.assert_allclose(found * np.sign(found[0] * want[0]), want, atol=1e-9)
    np.testing.assert_allclose(fitted.explained, values[::-1][:4] / values.sum(), rtol=1e-12)
    assert identity_error(rows, "x", fitted) < 1e-9


def test_whitening_of_few_and_equal_rows(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0, 0.0]), (2, [3.0, 2.0]), (3, [3.0, 2.0])], "vec_id long, x array<double>")
    fitted = fit_whitening(rows, "x")
    assert len(fitted.components) == 1 and fitted.explained == [1.0]
    assert identity_error(rows, "x", fitted) < 1e-12
    for some in (rows.limit(0), rows.where("vec_id > 1"), rows.where("vec_id = 1")):
        fitted = fit_whitening(some, "x")
        assert [r["w"] for r in some.select(whitened(some, "x", fitted).alias("w")).collect()] == [[]] * some.count()
        assert identity_error(some, "x", fitted) == 0


def test_vectors_with_gaps_take_no_part(spark):
    rows = [(1, [0.5, -0.5]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [1.0, float("-inf")]), (6, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").where(complete("embedding"))
    assert {r["vec_id"]: r["x"] for r in df.select("vec_id", on_grid("embedding", 3, 10).alias("x")).collect()} == {1: [11, 8], 6: []}


def brute_force(queries, rows, k):
    out = []
    for own in sorted({i for i, _ in queries}):
        q = max(x for i, x in queries if i == own)
        scored = sorted((-sum(a * b for a, b in zip(q, x)), i) for i, x in rows if i != own)
        out += [(own, r + 1, i, -s) for r, (s, i) in enumerate(scored[:k])]
    return sorted(out)


@pytest.mark.parametrize("spread", [1, 3, 100])
def test_nearest_like_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(top_k_search, "TILE_VECTORS", 70)
    monkeypatch.setattr(top_k_search, "TILE_QUERIES", 9)
    rng = np.random.default_rng(spread)
    rows = [(i, v) for i, v in enumerate(rng.integers(-spread, spread + 1, (300, 6)).tolist())]
    rows += [(7, rows[7][1]), (7, rows[8][1]), (500, [1, 1]), (501, []), (502, [0] * 6)] + [(600 + i, [spread] * 6) for i in range(100)]
    queries = [r for r in rows if r[0] % 10 in (0, 1, 2, 7)]
    df = lambda rows: spark.createDataFrame([*rows, (None, [1] * 6)], "vec_id long, x array<int>")
    got = sorted(map(tuple, nearest(df(queries), df(rows), 5).collect()))
    assert got == brute_force(queries, rows, 5)


def test_nearest_among_few(spark):
    rows = spark.createDataFrame([(1, [1, 2]), (2, [2, 1]), (3, [-1, 0])], "vec_id long, x array<int>")
    assert [tuple(r) for r in nearest(rows.where("vec_id = 1"), rows, 5).collect()] == [(1, 1, 2, 4), (1, 2, 3, -1)]
    assert nearest(rows.limit(0), rows).count() == nearest(rows, rows.limit(0)).count() == nearest(rows.where("vec_id = 1"), rows.where("vec_id = 1")).count() == 0
