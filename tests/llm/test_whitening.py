"""Whitening against a dense eigenvalue decomposition."""

import math

import numpy as np
import pytest

from ledgerlens.llm.queries import whitening_report
from ledgerlens.llm.whitening import fit_whitening, identity_error, whiten


def table(spark, vectors, kind="double"):
    return spark.createDataFrame([(i, None if v is None else list(v), "x") for i, v in enumerate(vectors)],
                                 f"vec_id long, embedding array<{kind}>, whitened string")


def covariance(vectors):
    centred = vectors - vectors.mean(0)
    return centred.T @ centred / len(vectors)


def test_components_are_the_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((300, 9)) @ rng.standard_normal((9, 9)) + 100
    odd = [None, [], [1.0] * 8, [None] + [1.0] * 8, [math.nan] * 9, [math.inf] + [0.0] * 8]
    whole = table(spark, [*vectors.tolist(), *odd, *vectors[:5].tolist()])
    vectors = np.vstack([vectors, vectors[:5]])
    fitted = fit_whitening(whole, n_components=4)
    variances, directions = np.linalg.eigh(covariance(vectors))
    variances, directions = variances[::-1], directions.T[::-1]
    assert fitted.n == 305 and fitted.total_variance == pytest.approx(variances.sum(), rel=1e-9)
    assert fitted.variances == pytest.approx(variances[:4], rel=1e-9)
    assert np.abs((fitted.components * directions[:4]).sum(1)) == pytest.approx(np.ones(4), abs=1e-9)
    found = whiten(whole, fitted)
    assert found.columns == ["vec_id", "embedding", "whitened"] and identity_error(found) < 1e-9
    signs = np.sign((fitted.components * directions[:4]).sum(1))
    expected = (vectors - vectors.mean(0)) @ directions[:4].T / np.sqrt(variances[:4]) * signs
    rows = sorted(found.collect())
    assert [r.vec_id for r in rows] == [*range(300), *range(306, 311)]
    assert np.array([r.whitened for r in rows]) == pytest.approx(expected, abs=1e-8)


@pytest.mark.parametrize("vectors", [
    np.vstack([np.eye(4), -np.eye(4)]), np.ones((5, 3)), np.array([[1, 2, 3]]), np.array([[i, 2 * i, i % 2] for i in range(10)])])
def test_equal_and_missing_variances(spark, vectors):
    fitted = fit_whitening(table(spark, vectors.astype(int).tolist(), "long"))
    expected = [v for v in np.linalg.eigvalsh(covariance(vectors.astype(float)))[::-1] if v > 1e-9]
    assert fitted.variances == pytest.approx(np.array(expected))
    assert fitted.components @ fitted.components.T == pytest.approx(np.eye(len(expected)), abs=1e-9)


def test_few_passes_find_the_largest_of_many_components(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((400, 120)) * np.exp(-np.arange(120.0))
    fitted = fit_whitening(table(spark, vectors.tolist()), n_components=2)
    assert fitted.variances == pytest.approx(np.linalg.eigvalsh(covariance(vectors))[:-3:-1], rel=1e-9)


def test_report_of_whole_numbers_is_exact(spark):
    vectors = np.random.default_rng(5).integers(-30, 30, (50, 3)) + 1_000_000
    found = whitening_report(table(spark, vectors.tolist(), "long")).collect()
    distances = ((50 * vectors - vectors.sum(0)) ** 2).sum(1)
    assert len(found) == 150 and all(r.n == 50 and r.deviation == distances[r.vec_id] and r.identity_error < 1e-9 for r in found)
    assert {r.component for r in found} == {1, 2, 3} and sum(r.explained for r in found) == pytest.approx(50)
    assert whitening_report(table(spark, [None], "long")).count() == 0
    assert whitening_report(table(spark, [], "long")).count() == 0
