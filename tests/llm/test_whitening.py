"""Whitening against a full eigenvalue decomposition, over made-up vectors."""

import numpy as np
import pytest

from careflow.llm.whitening import strongest_components, whitened_components

SCHEMA = "vec_id long, embedding array<float>, x int"


def whitened(spark, vectors):
    rows = [(k, v, 1) for k, v in enumerate(vectors)]
    return whitened_components(spark, spark.createDataFrame(rows, SCHEMA)).collect()


def test_components_are_those_of_the_covariance(spark):
    rng = np.random.default_rng(7)
    vectors = (rng.standard_normal((400, 40)) * np.linspace(1, 3, 40)).astype("float32").tolist()
    odd = [None, [], [1.0], [None] * 40, [float("nan")] * 40, [float("inf")] + [0.0] * 39]
    rows = whitened(spark, vectors + vectors[:100] + odd)
    x = np.floor(256 * np.array(vectors, float)).astype(np.int64)
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, found = np.linalg.eigh(centred.T @ centred / n)
    assert len(rows) == 4 * 500 and {r.vec_id for r in rows} == set(range(500))
    for component in range(1, 5):
        expected = centred @ found[:, -component] / np.sqrt(values[-component])
        mine = {r.vec_id: r for r in rows if r.component == component}
        got = np.array([mine[k].whitened for k in range(n)])
        assert np.abs(got * np.sign(got @ expected) - expected).max() < 1e-9
        assert mine[0].explained == pytest.approx(values[-component] / values.sum(), rel=1e-9)
        assert [mine[k].deviation for k in range(n)] == ((n * x - sums) ** 2).sum(axis=1).tolist()
        assert mine[7].whitened == mine[n + 7].whitened and mine[0].n == n and mine[0].identity_error < 1e-9


@pytest.mark.parametrize("vectors, spread", [([[1.0, 2.0]] * 3, 0), ([[0.0, 0.0, 0.0], [1.0, 0.0, 0.0]], 1), ([], 0), ([None], 0)])
def test_components_without_variance_whiten_to_zero(spark, vectors, spread):
    rows = whitened(spark, vectors)
    usable = [v for v in vectors if v]
    assert len(rows) == sum(map(len, usable))
    assert len({r.component for r in rows if r.whitened}) == spread
    assert all(r.identity_error < 1e-9 for r in rows)


@pytest.mark.parametrize("size", [1, 5, 33, 120])
def test_close_and_equal_eigenvalues(size):
    rng = np.random.default_rng(size)
    turn, _ = np.linalg.qr(rng.standard_normal((size, size)))
    values = np.sort(np.concatenate([rng.uniform(0.9, 1, size - size // 4), np.full(size // 4, 1.01)]))[::-1]
    matrix = turn * values @ turn.T
    got, found = strongest_components(lambda block: matrix @ block, size, 4)
    assert got == pytest.approx(values[: min(4, size)], abs=1e-11)
    assert np.abs(matrix @ found - found * got).max() < 1e-11
    assert np.abs(found.T @ found - np.eye(len(got))).max() < 1e-12
