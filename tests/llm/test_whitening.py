"""Whitening against numpy's eigenvectors and exact whole-number sums."""

import numpy as np
import pytest

from oficina.llm import whitening

ROWS = "vec_id long, embedding array<float>, x string, n int"
ODD = [(900, None, "x", 1), (901, [], "x", 1), (902, [1.0] * 11 + [None], "x", 1), (903, [float("nan")] * 12, "x", 1),
       (904, [float("-inf")] * 12, "x", 1)]


@pytest.mark.parametrize("spectrum", [
    [9, 7, 5, 3, 1, 0.5, 0.2, 0.1], [5, 5, 5, 5, 1, 1, 1, 1], [1] * 8, [4, 4 - 1e-9, 4 - 2e-9, 1e-8, 0, 0, 0, 0], [0] * 8, [3]])
def test_components_are_those_of_the_matrix(spectrum):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(spectrum),) * 2))[0]
    a = turn @ np.diag(np.array(spectrum, float)) @ turn.T
    values, vectors = whitening.leading_components((a + a.T) / 2, 5)
    k = min(5, len(spectrum))
    assert np.allclose(values, sorted(spectrum, reverse=True)[:k], atol=1e-13 * max(1, max(spectrum)))
    assert np.allclose(vectors.T @ vectors, np.eye(k), atol=1e-12)
    assert np.allclose(a @ vectors, vectors * values, atol=1e-12)


def test_blocks_without_a_link():
    a = np.diag([2.0, 2.0, 1.0, 1.0])
    values, vectors = whitening.leading_components(a, 4)
    assert np.allclose(values, [2, 2, 1, 1]) and np.allclose(vectors.T @ vectors, np.eye(4))


def test_whitened_table(spark):
    rng = np.random.default_rng(0)
    points = (rng.standard_normal((600, 12)) @ rng.standard_normal((12, 12)) / 4).astype(np.float32)
    points[50:80] = points[3]
    rows = [(k if k != 9 else None, p.tolist(), "x", 1) for k, p in enumerate(points)]
    found = whitening.whitened_components(spark.createDataFrame(rows + [rows[5]] + ODD, ROWS), 4).toPandas()
    x = np.floor(1024 * np.vstack([points, points[5:6]]).astype(float)).astype(np.int64) + 100_000
    n, total = len(x), x.sum(axis=0)
    assert len(found) == 4 * n and set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    covariance = np.cov(x.T, bias=True)
    value, vector = np.linalg.eigh(covariance)
    want = (x - total / n) @ vector[:, ::-1][:, :4] / np.sqrt(value[::-1][:4])
    for k in range(4):
        own = found[found["component"] == k + 1].dropna(subset=["vec_id"]).sort_values(["vec_id"])
        assert np.allclose(own["explained"], value[::-1][k] / np.trace(covariance))
        order = [i for i in sorted(range(n), key=lambda i: i if i < 600 else 5) if i != 9]
        assert np.allclose(np.abs(own["whitened"]), np.abs(want[order, k]), atol=1e-8)
        assert [int(v) for v in own["deviation"]] == ((n * x - total) ** 2).sum(axis=1)[order].tolist()


def test_few_and_equal_vectors(spark):
    make = lambda rows: spark.createDataFrame([(k, v, "x", 1) for k, v in enumerate(rows)], ROWS)
    assert whitening.whitened_components(make([])).count() == 0
    alone = whitening.whitened_components(make([[1.0, 2.0], [1.0, 2.0]])).collect()
    assert len(alone) == 4 and all(r["whitened"] is None and r["deviation"] == 0 and r["explained"] == 0 for r in alone)
    pair = whitening.whitened_components(make([[0.0, 0.0], [1.0, 1.0]])).collect()
    assert sorted(abs(r["whitened"]) if r["component"] == 1 else r["whitened"] for r in pair if r["component"] == 1) == pytest.approx([1, 1])
    assert all(r["whitened"] is None for r in pair if r["component"] == 2)


def test_deviation_beyond_a_long():
    rows = np.array([[3 * 10 ** 9, 5]])
    assert whitening.squared_deviation(10 ** 9, [7, 1], rows) == [(3 * 10 ** 18 - 7) ** 2 + (5 * 10 ** 9 - 1) ** 2]
