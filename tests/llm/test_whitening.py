"""Whitening against numpy's eigenvectors of the whole covariance."""

import numpy as np
import pytest

from gridform.llm.whitening import covariance, fit_whitening, orthogonal_columns, pivoted_cholesky, whiten


def made_up_vectors(count, size, rank, seed=1):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(count, rank)) @ (rng.normal(size=(rank, size)) * np.arange(1, size + 1)) + 1000


def frame(spark, vectors):
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")


@pytest.mark.parametrize("size,rank", [(1, 1), (7, 7), (12, 5), (16, 16)])
def test_components_are_the_eigenvectors(spark, size, rank):
    vectors = made_up_vectors(200, size, rank)
    fit = fit_whitening(frame(spark, vectors).repartition(3))
    values, directions = np.linalg.eigh(np.atleast_2d(np.cov(vectors.T, bias=True)))
    values, directions = values[::-1], directions[:, ::-1]
    wanted = min(8, rank)
    assert fit.count == 200 and len(fit.eigenvalues) == wanted
    assert np.allclose(fit.eigenvalues, values[:wanted], rtol=1e-9)
    assert np.isclose(fit.trace, values.sum())
    assert np.allclose(np.abs((fit.components * directions[:, :wanted]).sum(axis=0)), 1, atol=1e-9)
    whitened = whiten(frame(spark, vectors), fit)
    _, sums, spread = covariance(whitened, "whitened", wanted)
    assert np.allclose(sums, 0, atol=1e-7) and np.allclose(spread, np.eye(wanted), atol=1e-8)


def test_counts_and_sums_of_whole_numbers_are_exact(spark):
    rng = np.random.default_rng(4)
    for count, parts in [(1009, 7), (4999, 13), (3001, 31)]:
        vectors = rng.integers(99000, 101000, size=(count, 6)).astype(float)
        found, sums, _ = covariance(frame(spark, vectors).repartition(parts), "vector", 6)
        assert found == count and sums.tolist() == vectors.sum(axis=0).tolist()


def test_small_eigenvalues_keep_their_precision():
    # Made-up scales over ten orders of magnitude.
    scales = 10.0 ** -np.arange(6)
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(6, 6)))[0]
    graded = np.diag(scales) @ (turn * [6, 5, 4, 3, 2, 1]) @ turn.T @ np.diag(scales)
    rotated = orthogonal_columns(pivoted_cholesky(graded))
    assert np.allclose(rotated @ rotated.T, graded, rtol=1e-12, atol=0)
    gram = rotated.T @ rotated
    lengths = np.sqrt(np.diag(gram))
    assert np.abs(gram / np.outer(lengths, lengths) - np.eye(6)).max() < 1e-13


def test_odd_rows_and_clashing_columns(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0], 5), (1, [1.0, 2.0], 5), (2, [3.0, -1.0], 5), (3, None, 5), (4, [1.0, None], 5), (5, [nan, 1.0], 5), (6, [inf, 1.0], 5), (7, [], 5), (8, [1.0], 5)]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>, place int")
    fit = fit_whitening(vectors)
    assert fit.count == 3 and len(fit.eigenvalues) == 1
    found = whiten(vectors, fit)
    assert found.columns == ["id", "vector", "place", "whitened"]
    values = sorted((r["id"], None if r["whitened"] is None else round(abs(r["whitened"][0]), 9)) for r in found.collect())
    near, far = round(0.5**0.5, 9), round(2**0.5, 9)
    assert values == [(1, near), (1, near), (2, far), (3, None), (4, None), (5, None), (6, None), (7, None), (8, None)]


def test_nothing_to_fit(spark):
    vectors = spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], "id long, vector array<double>")
    assert fit_whitening(vectors.limit(0)) is None
    assert len(fit_whitening(vectors).eigenvalues) == 0
