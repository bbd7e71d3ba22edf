"""Whitened vectors against a direct computation with exact fractions."""

import math

import numpy as np
import pytest

from tillbook.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, n int"


def test_products_from_digit_planes_are_exact():
    rng = np.random.default_rng(3)
    for rows, top in ((1, 2), (64, 700), (201, 2**30), (130, 2**40)):
        values = rng.integers(0, top, (rows, 5))
        expected = values.astype(object).T @ values.astype(object)
        assert (np.triu(whitening.cross_products(values)) == np.triu(expected)).all()


def test_whitened_vectors_match_a_direct_computation(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).astype(np.float32).tolist()
    vectors += vectors[:40]  # repeated vectors count once in the fit
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] * 6, [1.0, 2.0]]
    rows = [(i, v, "clash", 0) for i, v in enumerate(vectors + odd)] + [(None, vectors[0], None, None)]
    found = whitening.whitened_components(spark.createDataFrame(rows, SCHEMA), components=4).toPandas()
    assert len(found) == 4 * 341 and set(found.component) == {1, 2, 3, 4}

    x = np.floor(64 * np.array(vectors, float)).astype(int) + 1_000_000
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    centred = fitted - sums / n
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    variances, axes = variances[::-1], axes[:, ::-1]
    expected = (x - sums / n) @ axes[:, :4] / np.sqrt(variances[:4])
    named = found.dropna(subset=["vec_id"]).set_index(["vec_id", "component"]).sort_index()
    got = named.whitened.to_numpy().reshape(-1, 4)
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-9)
    assert (named.deviation.to_numpy()[::4] == ((n * x - sums) ** 2).sum(axis=1)).all() and (named.n == n).all()
    assert np.allclose(named.explained.to_numpy()[:4], variances[:4] / variances.sum())
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)], [(1, [0.5, 0.5], None, None)] * 3])
def test_vectors_that_do_not_vary_have_no_components(spark, rows):
    made = whitening.whitened_components(spark.createDataFrame(rows, SCHEMA))
    assert made.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert made.count() == 0


def test_directions_without_variance_are_left_out(spark):
    rows = [(i, [i / 8, i / 4, 0.0], None, None) for i in range(20)]
    found = whitening.whitened_components(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert len(found) == 20 and set(found.component) == {1} and found.explained[0] == pytest.approx(1)
