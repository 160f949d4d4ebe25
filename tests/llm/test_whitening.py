"""Whitened vectors against numpy; all vectors are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from geonest.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, row string, x int"


def made_up_vectors(n=300, size=6):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(n, size)) * [9, 5, 3, 2, 1, 0.2] @ rng.normal(size=(size, size))).astype(np.float32).tolist()
    rows = list(enumerate(vectors))
    rows += [(1000 + i, vectors[0]) for i in range(200)]
    return rows + [(1, vectors[7]), (-1, None), (-2, [1.0, None] + [0.0] * (size - 2)), (-3, [float("nan")] * size), (-4, [float("-inf")] * size), (-5, [])]


def write(spark, rows, folder):
    spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def test_rows_are_whitened_as_numpy_does(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_VALUES", 600)
    rows = made_up_vectors()
    found = whitening.whitened_embeddings(spark, write(spark, rows, tmp_path), components=4).collect()
    kept = [(i, np.floor(64 * np.array(v, dtype=np.float32).astype(float)).astype(np.int64) + 1_000_000) for i, v in rows if i >= 0]
    assert len(found) == 4 * len(kept)
    distinct = np.unique([x for _, x in kept], axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    variances, vectors = np.linalg.eigh(centred.T @ centred / n)
    variances, vectors = variances[::-1], vectors[:, ::-1]
    wanted = sorted((i, int(((n * x - sums) ** 2).sum()), c + 1, *np.abs((x - sums / n) @ vectors[:, c] / np.sqrt(variances[c])).round(6)[None]) for i, x in kept for c in range(4))
    got = sorted((r.vec_id, r.deviation, r.component, round(abs(r.whitened), 6)) for r in found)
    assert [g[:3] for g in got] == [w[:3] for w in wanted]
    assert np.allclose([g[3] for g in got], [w[3] for w in wanted], atol=2e-6)
    assert {r.n for r in found} == {n}
    assert all(r.identity_error < 1e-9 for r in found)
    assert np.allclose([r.explained for r in found if r.component == 2], variances[1] / variances.sum())
    # One sign holds for all rows of a component.
    first = {r.vec_id: r.whitened for r in found if r.component == 1}
    signs = {np.sign(first[i] * ((x - sums / n) @ vectors[:, 0])) for i, x in kept if i > 1}
    assert len(signs) == 1


@pytest.mark.parametrize("rows,n_components", [([], 0), ([(1, None)], 0), ([(1, [1.0, 2.0])] * 3, 0), ([(1, [1.0, 2.0]), (2, [3.0, 5.0])], 1)])
def test_few_rows(spark, tmp_path, rows, n_components):
    found = whitening.whitened_embeddings(spark, write(spark, rows, tmp_path)).collect()
    assert len(found) == n_components * len(rows)


def test_vectors_of_two_lengths_are_an_error(spark, tmp_path):
    with pytest.raises(ValueError):
        whitening.whitened_embeddings(spark, write(spark, [(1, [1.0, 2.0]), (2, [3.0])], tmp_path))
