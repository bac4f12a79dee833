"""Whitening and its singular value solver against exact sums and numpy's eigenvectors."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.llm import whitening
from quarry.llm.singular import leading_directions
from quarry.llm.whitening import whiten, whitened_embeddings


def matrices():
    draw = np.random.default_rng(0)
    turn = np.linalg.qr(draw.normal(size=(30, 30)))[0]
    return {
        "plain": draw.normal(size=(200, 60)), "falling": draw.normal(size=(90, 40)) * np.exp(-np.arange(40) / 2.0), "diagonal": np.diag(np.arange(1.0, 20)),
        "equal values": turn @ np.diag([5.0] * 8 + [3.0] * 7 + [1.0] * 15) @ turn.T[::-1], "rank 3": draw.normal(size=(50, 3)) @ draw.normal(size=(3, 20)),
        "pairs of columns": np.repeat(draw.normal(size=(100, 9)), 2, 1), "one column": draw.normal(size=(5, 1)), "zeros": np.zeros((5, 4)), "identity": np.eye(25)}


@pytest.mark.parametrize("name", matrices())
def test_singular_values_and_vectors(name):
    matrix = matrices()[name]
    squares, vectors = leading_directions(np.linalg.qr(matrix, "r"), 16)
    expected = np.linalg.svd(matrix, compute_uv=False) ** 2
    assert squares == pytest.approx(expected, rel=1e-10, abs=1e-13 * expected[0])
    count = vectors.shape[1]
    assert count == min(16, np.linalg.matrix_rank(matrix))
    assert np.allclose(vectors.T @ vectors, np.eye(count), atol=1e-10)
    assert np.allclose(matrix.T @ (matrix @ vectors), vectors * squares[:count], atol=1e-11 * expected[0])


def compare(found, rows, components=16):
    """``rows``: id and vector of the usable rows."""
    x = np.floor(64 * np.array([v for _, v in rows], np.float32).astype(float)).astype(np.int64) + 1000000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, vectors = np.linalg.eigh(np.cov(((n * fit - sums) / n).T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    whitened = (n * x - sums) / n @ vectors[:, :components] / np.sqrt(values[:components])
    found = found.orderBy("vec_id", "deviation", "component").toPandas()
    order = np.lexsort((((n * x - sums) ** 2).sum(1), [i for i, _ in rows]))
    assert found["vec_id"].tolist() == np.repeat([rows[i][0] for i in order], components).tolist()
    assert found["deviation"].tolist() == np.repeat(((n * x - sums) ** 2).sum(1)[order], components).tolist()
    assert set(found["n"]) == {n} and found["identity_error"].nunique() == 1 and found["identity_error"][0] < 1e-9
    assert found["explained"].to_numpy().reshape(-1, components) == pytest.approx(np.tile(values[:components] / values.sum(), (len(rows), 1)))
    got, expected = found["whitened"].to_numpy().reshape(-1, components), whitened[order]
    signs = np.sign((got * expected).sum(0))
    assert np.allclose(got * signs, expected, atol=1e-7)


def test_same_as_eigenvectors_of_the_covariance(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FACTOR_BYTES", 1)  # stacks two triangular matrices at a time
    draw = np.random.default_rng(3)
    rows = [(i, v) for i, v in enumerate((draw.normal(size=(300, 6)) * [3, 2.5, 2, 1, 0.7, 0.2]).astype(np.float32).tolist())]
    rows += [(1000 + i, rows[7][1]) for i in range(200)] + [(5, rows[9][1])]
    odd = [(2000, None), (2001, []), (2002, [1.0] * 5), (2003, [None] + [1.0] * 5), (2004, [float("nan")] * 6), (2005, [float("-inf")] + [0.0] * 5), (2006, [1e30] * 6)]
    table = spark.createDataFrame([(i, v, "clash") for i, v in rows + odd], "vec_id long, embedding array<float>, x string").repartition(7)
    compare(whiten(table, 4), rows, 4)
    assert whiten(table.limit(0)).collect() == [] and whiten(table.where("vec_id >= 1000 and vec_id < 2000")).collect() == []


def test_all_embeddings(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()
    usable = [(r["vec_id"], r["embedding"]) for r in rows if r["embedding"] and all(c is not None and np.isfinite(c) for c in r["embedding"])]
    compare(whitened_embeddings(spark, small_dir), usable)
