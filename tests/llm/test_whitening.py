"""Whitening against a plain eigendecomposition of small, made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from veilframe.llm.whitening import fit_whitening, pivoted_cholesky, rotated_components, whiten

SCHEMA = "vec_id long, embedding array<float>, component string"


def vectors(n=300, size=12):
    draw = np.random.default_rng(4)
    made_up = (draw.normal(size=(n, size)) @ draw.normal(size=(size, size)) / 5).astype(np.float32)
    made_up[::3] = made_up[0]  # a third are copies
    return made_up


def counted(found):
    return np.floor(found.astype(float) * 1024) + 100_000


def test_whitened_vectors(spark):
    made_up = vectors()
    rows = [(i, v.tolist(), "a column of this name") for i, v in enumerate(made_up)]
    odd = [(900, None, None), (901, [None] * 12, None), (902, [float("nan")] + [0.0] * 11, None), (903, [float("inf")] + [0.0] * 11, None)]
    found = whiten(spark.createDataFrame([*rows, *odd], SCHEMA).repartition(5)).collect()
    x, n = counted(made_up), len(made_up)
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    assert sorted((r.vec_id, r.component) for r in found) == [(i, k) for i in range(n) for k in range(1, 9)]
    white = np.zeros((n, 8))
    for r in found:
        white[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        assert r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], x.sum(0)))
    want = centred @ axes[:, :8] / np.sqrt(values[:8])
    signs = np.sign((white * want).sum(0))
    assert np.allclose(white, want * signs, atol=1e-7)


def test_vectors_without_variance(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0], "")] * 4, SCHEMA)).collect() == []
    line = whiten(spark.createDataFrame([(i, [float(i), 2.0 * i], "") for i in range(9)], SCHEMA)).collect()
    assert {r.component for r in line} == {1} and line[0].explained == pytest.approx(1)
    with pytest.raises(ValueError, match="one length"):
        fit_whitening(spark.createDataFrame([(1, [1.0], ""), (2, [1.0, 2.0], "")], SCHEMA))


@pytest.mark.parametrize("size, rank", [(1, 1), (5, 5), (9, 3), (40, 40)])
def test_components_of_a_factor(size, rank):
    part = np.random.default_rng(size).normal(size=(size, rank)) * 10.0 ** np.arange(rank).clip(max=4)
    matrix = part @ part.T
    factor = pivoted_cholesky(matrix)
    assert factor.shape == (size, rank) and np.allclose(factor @ factor.T, matrix, atol=1e-9 * np.trace(matrix))
    values, axes = rotated_components(factor)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:rank], rtol=1e-9, atol=1e-14 * np.trace(matrix))
    assert np.allclose(axes.T @ axes, np.eye(rank), atol=1e-10)
