"""Whitening against numpy's own eigenvectors, over vectors built here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentwise.llm import whitening


def symmetric(values, seed=3):
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return basis @ np.diag(values) @ basis.T


@pytest.mark.parametrize("values", [[5.0], [3, 1], [9, 4, 4, 4, 1, 0.5], [7, 7 - 1e-9, 7 - 2e-9, 2, 1], [2, 1, 0, 0, 0], [1, 1, 1, 1], np.arange(40, 0, -1)])
def test_leading_components_are_unit_eigenvectors(values):
    """Single, repeated, nearly equal and zero eigenvalues."""
    matrix = symmetric(np.array(values, float))
    found, vectors = whitening.leading_components(matrix, 4)
    scale = max(values)
    assert np.allclose(found, sorted(values, reverse=True)[:4], atol=1e-13 * scale * len(values))
    assert np.allclose(vectors @ vectors.T, np.eye(len(vectors)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-12 * scale * len(values))


def test_whitened_rows_match_numpy(spark):
    """Copies count once in the fit; unusable vectors are left out; other columns don't matter."""
    chosen = np.random.default_rng(5)
    vectors = (chosen.standard_normal((300, 6)) * [4, 3, 2, 1.5, 1, 0.5]).astype(np.float32).tolist()
    rows = list(enumerate(vectors + [vectors[0]] * 150))
    odd = [(900, None), (901, []), (902, [1.0] * 5 + [None]), (903, [float("nan")] * 6), (904, [float("inf")] + [0.0] * 5), (905, [1.0, 2.0]), (None, vectors[3])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumns({"x": F.lit("a"), "n": F.lit(1)})
    model, out = whitening.whiten(table)
    got = {r["vec_id"]: r for r in out.collect()}
    assert set(got) == set(range(450)) | {None}

    x = np.floor(256 * np.array(vectors, float)).astype(int)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, basis = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert model.n == n and np.allclose(model.values, values[::-1][:4]) and np.allclose(model.explained, values[::-1][:4] / values.sum())
    want = (x - sums / n) @ basis[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    mine = np.array([got[k]["whitened"] for k in range(300)])
    assert np.allclose(mine * np.sign((mine * want).sum(axis=0)), want, atol=1e-9)
    assert [got[k]["deviation"] for k in range(300)] == [sum(int(n * a - s) ** 2 for a, s in zip(row, sums, strict=True)) for row in x.tolist()]
    assert model.identity_error < 1e-9 and got[449]["whitened"] == got[0]["whitened"]


def test_equal_vectors_and_empty_tables_have_no_components(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert [(r["deviation"], r["whitened"]) for r in whitening.whiten(same)[1].collect()] == [(0, []), (0, [])]
    assert whitening.whiten(same.limit(0))[1].count() == 0
