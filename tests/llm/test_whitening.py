"""Contour integration against numpy's dense solver, and whitening against its definition."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.contour_eigen import count_above, leading_eigenpairs, tridiagonal
from tessera.llm.queries import white_components
from tessera.llm.whitening import whiten

TURN = np.linalg.qr(np.random.default_rng(1).standard_normal((80, 80)))[0]
SPECTRA = {
    "falling": np.geomspace(1e6, 1e-6, 80),
    "groups of equal values": np.repeat([7.0, 2.0, 0.5, 0.0], 20),
    "all equal": np.full(80, 3.0),
    "nearly equal": 1 + 1e-9 * np.arange(80),
    "few directions": np.append([5.0, 1.0, 1e-3], np.zeros(77)),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_leading_eigenpairs(name):
    matrix = (TURN * SPECTRA[name]) @ TURN.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = leading_eigenpairs(matrix, 32)
    expected = np.sort(SPECTRA[name])[::-1][:32]
    assert len(values) == (expected > 0).sum()
    scale = expected[0]
    assert np.abs(values - expected[: len(values)]).max() < 1e-13 * scale
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13 * scale
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13


def test_inertia_counts():
    matrix = np.random.default_rng(2).standard_normal((30, 30))
    matrix = matrix + matrix.T
    values, reduced = np.linalg.eigvalsh(matrix), tridiagonal(matrix)
    for shift in np.linspace(values[0] - 1, values[-1] + 1, 50):
        assert count_above(*reduced, shift) == (values > shift).sum()


def test_zero_and_tiny_matrices():
    assert [x.shape for x in leading_eigenpairs(np.zeros((4, 4)), 3)] == [(0,), (4, 0)]
    values, vectors = leading_eigenpairs(np.array([[2.5]]), 3)
    assert values == pytest.approx([2.5]) and vectors[0] == pytest.approx([1.0])


def test_whitened_vectors_follow_their_definition(spark, table_dir):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((300, 6)) * [3, 2, 1, 1, 0.5, 0] + 4).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(7, vectors[7].tolist())]
    odd = [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, []), (905, [1.0, 2.0])]
    folder = table_dir(embeddings=(rows + odd, "vec_id long, embedding array<float>"))
    found = white_components(spark, folder).collect()

    x = np.floor(64 * np.array([v for _, v in rows], np.float64)).astype(np.int64) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    covariance = centred.T @ centred / n
    assert len(found) == 5 * n and {r["vec_id"] for r in found} == set(range(300))
    deviation = dict(zip([i for i, _ in rows], ((n * x - total) ** 2).sum(axis=1).tolist()))
    assert all(r["n"] == n and r["deviation"] == deviation[r["vec_id"]] for r in found)
    shares = np.sort(np.linalg.eigvalsh(covariance))[::-1] / np.trace(covariance)
    assert all(r["explained"] == pytest.approx(shares[r["component"] - 1], rel=1e-9) for r in found)

    white = np.zeros((300, 5))
    for r in found:
        white[r["vec_id"], r["component"] - 1] = r["whitened"]
    white = np.vstack([white, white[7]])
    assert np.abs(white.T @ white / n - np.eye(5)).max() < 1e-10
    assert max(r["identity_error"] for r in found) < 1e-10
    # Components are directions: the vectors' coordinates on them are a linear map of the centred entries.
    directions, residual, *_ = np.linalg.lstsq(centred[:, :5], white, rcond=None)
    assert residual.max() < 1e-16 * n


def test_tables_without_directions(spark):
    schema = "vec_id long, embedding array<double>, WHITENED string"
    vectors = spark.createDataFrame([(1, [1.0, 2.0], "old"), (2, [1.0, 2.0], "old")], schema)
    assert [(r["whitened"], r["deviation"], r["n"]) for r in whiten(vectors).collect()] == [([], 0, 2)] * 2
    assert whiten(vectors.limit(0)).count() == 0
    assert whiten(vectors.withColumn("embedding", F.lit(None).cast("array<double>"))).count() == 0
    assert "WHITENED" not in whiten(vectors).columns
