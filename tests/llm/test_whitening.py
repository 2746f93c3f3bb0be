"""Exact whitening against numpy and against matrices whose eigenvalues are known. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from earshot.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, vector string"  # the last is a name that the operator uses itself


def _rows(n=300, dims=12, seed=4):
    pick = np.random.default_rng(seed)
    x = (pick.standard_normal((n, dims)) * np.linspace(1, 2, dims)).astype(np.float32)
    return [(i, v.tolist(), None) for i, v in enumerate(x)]


def test_whitened_vectors(spark):
    rows = _rows()
    odd = [(900, None, None), (901, [1.0, None] + [0.0] * 10, None), (902, [float("nan")] * 12, None), (903, [float("inf")] + [0.0] * 11, None), (904, [], None), (905, [1.0, 2.0], None)]
    docs = spark.createDataFrame(rows + odd + rows[:5], SCHEMA).repartition(3)
    model = whitening.fit(docs, components=5)
    x = np.floor(np.array([v for _, v, _ in rows + rows[:5]], float) * 1024)
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    assert model.count == 305 and np.allclose(model.eigenvalues, values[::-1][:5], rtol=1e-12) and np.allclose(model.explained, values[::-1][:5] / values.sum(), rtol=1e-12)
    want = np.abs(centred @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5]))
    got = whitening.whiten(docs, model)
    found = {r.id: r for r in got.collect()}
    assert sorted(r.id for r in got.collect()) == sorted([*range(300), *range(5)])
    assert np.allclose([np.abs(found[i].whitened) for i in range(300)], want[:300], atol=1e-9)
    whole = x.astype(int).astype(object)
    assert [int(found[i].deviation) for i in range(300)] == [int(((305 * v - whole.sum(0)) ** 2).sum()) for v in whole[:300]]
    assert whitening.identity_error(got, 5) < 1e-9


def test_large_entries_stay_exact(spark):
    rows = [(i, [1e9 + i, 3e9 - 7.0 * i * i], None) for i in range(40)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, vector string")
    model = whitening.fit(docs, components=2)
    x = np.array([[int(1024 * v) for v in vector] for _, vector, _ in rows], object)
    got = {r.id: int(r.deviation) for r in whitening.whiten(docs, model).collect()}
    assert got == {i: int(((40 * v - x.sum(0)) ** 2).sum()) for i, v in enumerate(x)}


def test_equal_and_missing_eigenvalues(spark):
    corners = [(i, [float(a), float(b), float(c), 5.0], None) for i, (a, b, c) in enumerate(np.ndindex(2, 2, 2))]
    model = whitening.fit(spark.createDataFrame(corners, SCHEMA))
    assert len(model.eigenvalues) == 3 and len(set(model.eigenvalues)) == 1  # the last entry never varies
    assert np.allclose(model.axes @ model.axes.T, np.eye(3), atol=1e-15) and np.allclose(model.axes[:, 3], 0)
    assert whitening.fit(spark.createDataFrame([(1, [1.0, 2.0], None)] * 3, SCHEMA)) is None
    assert whitening.fit(spark.createDataFrame([], SCHEMA)) is None


@pytest.mark.parametrize("seed", range(3))
def test_polynomial_and_roots(spark, seed):
    pick = np.random.default_rng(seed)
    a = pick.integers(-9, 9, (7, 3 + 2 * seed))
    square = (a @ a.T).astype(object)
    found = whitening.characteristic_polynomial(spark, square)
    assert np.allclose(np.array(found[::-1], float), np.poly(square.astype(float)), atol=1e-3, rtol=1e-9)
    values = [v for v in np.linalg.eigvalsh(square.astype(float))[::-1] if v > 1e-9]
    assert np.allclose([r / 2**whitening.ROOT_BITS for r in whitening.largest_roots(found, 7)], values)
