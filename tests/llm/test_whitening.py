"""Whitening against double-precision eigenvectors, with odd vectors."""

import numpy as np
import pytest

from cosim.llm.whitening import fit_whitening, identity_error, refined_eigenvectors, usable, whiten


def with_eigenvalues(values, seed=1):
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    matrix = (q * np.array(values)) @ q.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize("values", [
    [9.0, 5, 4, 1], [5, 5, 5, 5 + 1e-9, 3, 3 + 1e-12, 2, 1e-7], [1, 1, 1], [0.0, 0, 0], [3e9, 1, 1e-6], [2.0],
])
def test_eigenvectors_are_right_to_double_precision(values):
    matrix = with_eigenvalues(values)
    found, vectors = refined_eigenvectors(matrix)
    size = max(values) or 1.0
    assert np.abs(np.sort(found) - np.sort(values)).max() <= 1e-14 * size
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-14 * size


def test_whitened_vectors_far_from_zero(spark):
    rng = np.random.default_rng(3)
    x = np.floor(rng.normal(size=(600, 6)) * [900, 700, 500, 300, 200, 100]) + 1e7
    rows = [(k, v.tolist(), "x") for k, v in enumerate(x)]
    rows += [(900, None, "x"), (901, [], "x"), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x"), (903, [float("nan")] * 6, "x"),
             (904, [float("inf")] * 6, "x"), (905, [1.0, 2.0], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string").repartition(5)
    vectors, width = usable(table)
    model = fit_whitening(vectors, width)
    got = {r.vec_id: r.whitened for r in whiten(vectors, model, 4).collect()}
    assert sorted(got) == list(range(600))
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 600)
    want = centred @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    white = np.array([got[k] for k in range(600)])
    assert np.abs(np.abs(white) - np.abs(want)).max() < 1e-9
    assert identity_error(vectors, model, 4) < 1e-12


def test_repeated_rows_and_dimensions_without_variance(spark):
    rows = [(1, [1.0, 7.0]), (1, [1.0, 7.0]), (2, [3.0, 7.0]), (3, [3.0, 7.0])]
    vectors, width = usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = sorted((r.vec_id, r.whitened[0], r.whitened[1]) for r in whiten(vectors, fit_whitening(vectors, width), 5).collect())
    assert [(k, round(v, 12), w) for k, v, w in got] == [(1, -1.0, None), (1, -1.0, None), (2, 1.0, None), (3, 1.0, None)]


def test_no_vectors(spark):
    vectors, width = usable(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"))
    model = fit_whitening(vectors, width)
    assert whiten(vectors, model, 8).collect() == [] and identity_error(vectors, model, 8) == 0.0
