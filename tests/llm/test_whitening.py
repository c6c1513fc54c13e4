"""Whitening of embeddings, compared with NumPy in double precision."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from scadalake.llm import whitening

SCHEMA = "id long, embedding array<double>, whitened string"


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(7)
    return random.normal(size=(400, 12)) @ random.normal(size=(12, 12)) + 1000


def _table(spark, vectors, more=()):
    rows = [(i, [float(x) for x in v], "old") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows + list(more), SCHEMA).repartition(5)


def test_whitened_rows_equal_an_eigenvalue_solution(spark, vectors):
    nan, inf = float("nan"), float("inf")
    odd = [(-1, None, None), (-2, [], None), (-3, [1.0] * 11 + [None], None), (-4, [nan] * 12, None), (-5, [inf] * 12, None), (-6, [1.0], None)]
    table = _table(spark, vectors, odd)
    fitted = whitening.fit(table)
    rows = sorted(whitening.whiten(table, fitted).collect())
    assert [row.id for row in rows] == list(range(400))
    centred = vectors - vectors.mean(axis=0)
    values, components = np.linalg.eigh(centred.T @ centred / 400)
    expected = centred @ components[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    actual = np.array([row.whitened for row in rows])
    assert np.abs(np.abs(actual) - np.abs(expected)).max() < 1e-8
    assert fitted.explained == pytest.approx(values[::-1][:8] / values.sum())
    assert whitening.identity_error(whitening.whiten(table, fitted)) < 1e-10


def test_whole_numbers_far_from_zero_are_exact(spark, vectors):
    whole = (vectors * 1024).astype(np.int64) + 10**9
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(whole)], "id long, embedding array<long>")
    fitted = whitening.fit(table)
    rows = sorted(whitening.whiten(table, fitted).collect())
    expected = [sum((400 * int(x) - int(s)) ** 2 for x, s in zip(v, whole.sum(axis=0))) for v in whole]
    assert [row.deviation for row in rows] == expected
    again = whitening.fit(table.repartition(3, F.col("id") % 7))
    assert np.array_equal(again.components, fitted.components)


def test_close_eigenvalues_are_told_apart():
    random = np.random.default_rng(3)
    basis = np.linalg.qr(random.normal(size=(30, 30)))[0]
    values = np.array([5.0, 5.0, 5.0 - 1e-9, 4.0, 4.0 - 1e-5, *np.linspace(2, 0, 25)])
    matrix = (basis * values) @ basis.T
    found, vectors = whitening.eigenvectors((matrix + matrix.T) / 2)
    assert np.abs(found - values).max() < 1e-13
    assert np.abs(vectors.T @ vectors - np.eye(30)).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13
    assert abs(vectors[:, 3] @ basis[:, 3]) > 1 - 1e-12


def test_tables_without_variance(spark):
    nothing = _table(spark, [])
    assert whitening.whiten(nothing, whitening.fit(nothing)).count() == 0
    equal = _table(spark, np.ones((6, 3)))
    fitted = whitening.fit(equal)
    assert fitted.explained == [None] * 3
    assert [row.whitened for row in whitening.whiten(equal, fitted).collect()] == [[]] * 6
    assert whitening.identity_error(whitening.whiten(equal, fitted)) == 0
