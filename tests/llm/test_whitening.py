"""Whitened vectors against plain linear algebra over all rows at once."""

import numpy as np
import pytest

from leadflow.llm.whitening import fit_whitening, refined_eigenvectors, with_whitened


def turned(values, seed=3):
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values),) * 2))[0]
    a = q * np.array(values) @ q.T
    return (a + a.T) / 2


@pytest.mark.parametrize(
    "values",
    [[5.0], [9, 4, 1, 0.5], [7, 7, 7, 2, 2, 0], [1e9, 1e9 + 1, 1e9 - 40, 3e8, 5], [1, 1 + 1e-6, 1 + 2e-6, 1 + 1e-11, 0.2] + [0.01] * 20, list(np.geomspace(1, 1e-9, 40)), [0, 0, 0]],
)
def test_eigenvectors_reach_double_precision(values):
    a = turned(values)
    found, x = refined_eigenvectors(a)
    scale = max(np.abs(a).max(), 1e-300)
    assert np.allclose(found, np.linalg.eigvalsh(a)[::-1], rtol=0, atol=2e-14 * scale * len(a))
    assert np.abs(x.T @ x - np.eye(len(a))).max() < 1e-14 * len(a)
    assert np.abs(a @ x - x * found).max() < 1e-14 * scale * len(a)


def test_all_vectors_are_whitened(spark):
    r = np.random.default_rng(1)
    x = (r.normal(size=(700, 6)) @ r.normal(size=(6, 6)) * 50 + 1e5).round()
    odd = [None, [], [1.0], [1.0, None, 3.0, 4.0, 5.0, 6.0], [float("nan")] * 6, [float("inf")] * 6, [1.0] * 7]
    rows = [(i, v.tolist(), "a") for i, v in enumerate(x)] + [(3, x[3].tolist(), "again")] * 300 + [(None, x[4].tolist(), None)] + [(-i, v, "odd") for i, v in enumerate(odd, 1)]
    vectors = spark.createDataFrame(rows, "id long, embedding array<double>, key string").repartition(6)
    model = fit_whitening(vectors)
    fitted = np.array([v for i, v, _ in rows if i is None or i >= 0])
    values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    assert model.count == len(fitted) and np.array_equal(model.total, fitted.sum(axis=0))
    assert np.allclose(model.variance, values[::-1]) and np.allclose(np.abs(np.sum(model.axes * axes[:, ::-1], axis=0)), 1)
    done = with_whitened(vectors, model, components=4)
    assert done.columns == ["id", "embedding", "key", "whitened"]
    got = done.collect()
    assert all((r["whitened"] is None) == (r["key"] == "odd") for r in got)
    white = np.array([r["whitened"] for r in got if r["whitened"]])
    assert white.shape == (len(fitted), 4) and np.abs(np.cov(white.T, bias=True) - np.eye(4)).max() < 1e-10
    want = (np.array([r["embedding"] for r in got if r["whitened"]]) - fitted.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs(white), np.abs(want))


@pytest.mark.parametrize("rows", [[], [(None,)], [([2.0, 3.0],)], [([2.0, 3.0],)] * 5])
def test_vectors_without_spread(spark, rows):
    vectors = spark.createDataFrame(rows, "embedding array<float>")
    model = fit_whitening(vectors)
    assert [r["whitened"] for r in with_whitened(vectors, model, components=8).collect()] == [[0.0, 0.0] if v else None for v, in rows]
