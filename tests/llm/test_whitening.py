"""Whitening against numpy's eigenvectors, and the exact steps against plain ones."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest

from ballotframe.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n int"


def vectors_of(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 0) for i, v in enumerate(vectors)], SCHEMA)


def test_whitened_vectors_match_numpy(spark):
    random = np.random.default_rng(1)
    good = (random.normal(size=(300, 20)) @ random.normal(size=(20, 20))).astype(np.float32)
    bad = [None, [None, *good[0][1:]], [np.nan, *good[0][1:]], [np.inf, *good[0][1:]], good[0][:5], [1e30, *good[0][1:]]]
    repeated = [good[0]] * 100
    rows = whitening.whiten(vectors_of(spark, [*good, *repeated, *bad])).toPandas()
    assert len(rows) == 400 * 16 and set(rows.vec_id) == set(range(400))

    steps = np.floor(64 * good.astype(float)).astype(np.int64)
    n, centred = len(steps), steps - steps.mean(axis=0)
    spread, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ axes[:, ::-1][:, :16] / np.sqrt(spread[::-1][:16])
    found = rows.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    found *= np.sign((found[:300] * expected).sum(axis=0))
    assert np.allclose(found[:300], expected, atol=1e-8) and np.allclose(found[300:], expected[0], atol=1e-8)
    assert rows.n.unique() == [300] and rows.identity_error.max() < 1e-12
    assert rows[rows.component == 1].explained.iloc[0] == pytest.approx(spread[-1] / spread.sum())
    exact = ((n * steps - steps.sum(axis=0)) ** 2).sum(axis=1)
    assert (rows[rows.component == 1].set_index("vec_id").deviation.loc[range(300)] == exact).all()


def test_equal_spreads_and_flat_directions(spark):
    # Two directions of the same spread and one without any.
    rows = whitening.whiten(vectors_of(spark, [(1, 0, 5), (-1, 0, 5), (0, 1, 5), (0, -1, 5)])).toPandas()
    assert sorted(rows.component.unique()) == [1, 2] and rows.identity_error.max() < 1e-12
    assert np.allclose(rows.explained, 0.5)


def test_too_few_vectors_give_no_rows(spark):
    columns = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    for vectors in ([], [None], [(1, 2)], [(1, 2), (1, 2)]):
        found = whitening.whiten(vectors_of(spark, vectors))
        assert found.columns == columns and found.count() == 0


def test_large_entries_add_up_exactly():
    rows = np.random.default_rng(2).integers(-(1 << 39), 1 << 39, (50, 4))
    assert (whitening._products(rows) == rows.astype(object).T @ rows.astype(object)).all()


def test_polynomial_and_roots_of_a_known_matrix(spark):
    # Eigenvalues 0, 3, 3 and 10**12.
    matrix = np.array([[2, -1, -1, 0], [-1, 2, -1, 0], [-1, -1, 2, 0], [0, 0, 0, 10**12]], object)
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    assert polynomial == [0, -9 * 10**12, 6 * 10**12 + 9, -(10**12) - 6, 1]
    assert whitening.largest_roots(polynomial, 4) == [Decimal(10**12), Decimal(3), Decimal(3)]
    plane = whitening.null_space(matrix, Decimal(3), 2)
    assert np.allclose(plane.T @ plane, np.eye(2)) and np.allclose(matrix.astype(float) @ plane, 3 * plane)
