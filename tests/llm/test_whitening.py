"""Whitened embeddings, against exact sums and a plain eigenvalue solver."""

import math

import numpy as np
import pytest

from innsight.llm import eigen, whitening


def test_whitened_vectors_match_a_plain_solution(spark):
    draw = np.random.default_rng(2)
    kept = (draw.normal(size=(300, 40)) @ np.diag(np.linspace(0.1, 3, 40))).astype(np.float32)
    odd = [None, [], [None, *[1.0] * 39], [math.nan] * 40, [math.inf, *[0.0] * 39]]
    rows = [(i, v.tolist()) for i, v in enumerate(kept)] + [(1000 + i, v) for i, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as n", "2 as place").repartition(5)
    found = whitening.whiten(frame).collect()
    assert len(found) == len({(r.vec_id, r.component) for r in found}) == 300 * 32

    whole = np.floor(64 * kept.astype(float)).astype(np.int64) + 1_000_000
    sums, n = whole.sum(0), len(whole)
    exact = {i: sum((n * int(x) - int(s)) ** 2 for x, s in zip(v, sums)) for i, v in enumerate(whole)}
    assert {r.vec_id: int(r.deviation) for r in found} == exact

    centred = whole - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    want = centred @ vectors[:, :32] / np.sqrt(values[:32])
    got = np.zeros((n, 32))
    for r in found:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9) and r.n == n and r.identity_error < 1e-9
    signs = np.sign((got * want).sum(0))
    assert np.allclose(got * signs, want, atol=1e-8)


def test_tables_without_variance_give_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (None, [1.0, 2.0])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).count() == 0
    flat = whitening.whiten(spark.createDataFrame([(1, [1.0, 5.0]), (None, [2.0, 5.0]), (1, [1.0, 5.0])], schema)).collect()
    assert {r.component for r in flat} == {1} and len(flat) == 3


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [3, 3, 3, 1, 1], [1, 1 + 1e-9, 1 + 2e-9, 1e-6, 0], [1e8, 1e8 - 1e-3, 5, 5, 5 - 1e-12], [0, 0, 0, 0, 0]])
def test_eigenvectors_are_exact_also_for_close_values(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(5, 5)))
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = eigen.eigenvectors(matrix)
    scale = max(1e-300, np.abs(values).max())
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-15 * scale * 8)
    assert np.abs(vectors.T @ vectors - np.eye(5)).max() < 1e-15 * 4
    assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-15 * 8 * scale
