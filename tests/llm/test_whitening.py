"""Whitened vectors against numpy on the same rows."""

import numpy as np
import pytest

from songmood.llm.whitening import whiten


def test_whitening_matches_numpy(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(700, 6)) @ rng.normal(size=(6, 6)) + 1e6
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    rows = [(k, v.tolist(), "a") for k, v in enumerate(x)] + [(-1, v, "b") for v in odd]
    found = whiten(spark.createDataFrame(rows, "vec_id long, vector array<double>, whitened string").repartition(7), components=4)
    got = {r.vec_id: r.whitened for r in found.rows.collect()}
    assert found.n == 700 and sorted(got) == list(range(700))
    assert np.allclose(found.sums, x.sum(0))
    variance, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(0)) @ axes[:, ::-1][:, :4] / np.sqrt(variance[::-1][:4])
    values = np.array([got[k] for k in range(700)])
    assert np.allclose(np.abs(values), np.abs(want), atol=1e-5)
    assert np.allclose(values.T @ values / 700, np.eye(4), atol=1e-8) and found.identity_error < 1e-8
    assert np.allclose(found.explained, (variance / variance.sum())[::-1][:4])


@pytest.mark.parametrize("rows", [[], [[3, 4]], [[3, 4]] * 9])
def test_vectors_without_variance_have_no_component(spark, rows):
    found = whiten(spark.createDataFrame([(r,) for r in rows], "vector array<long>"))
    assert [list(r.whitened) for r in found.rows.collect()] == [[]] * len(rows)
    assert (found.n, found.explained) == (len(rows), [])


def test_flat_directions_are_left_out(spark):
    found = whiten(spark.createDataFrame([([k, 2 * k, 5],) for k in range(50)], "vector array<long>"))
    assert found.sums == [1225, 2450, 250] and len(found.explained) == 1
    assert {len(r.whitened) for r in found.rows.collect()} == {1}
