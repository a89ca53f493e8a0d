"""Whitening against a dense eigenvalue solver."""

from __future__ import annotations

import numpy as np
import pytest

from carepoints.llm.whitening import leading_components, polar_factor, whiten


@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_components_equal_a_dense_solver(size):
    a = np.random.default_rng(size).normal(size=(size, size))
    values, axes = leading_components(a @ a.T, 16)
    expected, vectors = np.linalg.eigh(a @ a.T)
    assert np.allclose(values, expected[::-1][:16], rtol=1e-12, atol=1e-12 * expected[-1])
    assert np.allclose(np.abs((axes * vectors[:, ::-1][:, :16]).sum(axis=0)), 1, atol=1e-10)


def test_repeated_and_zero_eigenvalues():
    turn, _ = np.linalg.qr(np.random.default_rng(3).normal(size=(6, 6)))
    values, axes = leading_components(turn @ np.diag([5.0, 5, 2, 2, 2, 0]) @ turn.T, 6)
    assert np.allclose(values, [5, 5, 2, 2, 2, 0], atol=1e-12)
    assert np.allclose(axes.T @ axes, np.eye(6), atol=1e-12)
    assert np.allclose(polar_factor(turn), turn)


def test_whitened_vectors_of_a_table_with_odd_rows(spark):
    rng = np.random.default_rng(4)
    good = (rng.normal(size=(60, 5)) * [3, 2, 1, 0.5, 0.1]).tolist()
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf"), 1.0, 1.0, 1.0, 1.0], [1.0, 2.0]]
    rows = [(i, v, "x") for i, v in enumerate([*good, good[0], good[0], *odd])]
    table = spark.createDataFrame(rows, "vec_id int, embedding array<float>, whitened string").repartition(4)
    got = whiten(table, components=3).toPandas()
    x = np.floor(64 * np.array(good, np.float32).astype(float)).astype(int)
    assert sorted(set(got.vec_id)) == list(range(62)) and len(got) == 62 * 3 and set(got.n) == {60}
    assert got.identity_error.max() < 1e-9
    _, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    for k in (1, 2, 3):
        part = got[got.component == k].set_index("vec_id").sort_index()
        along = (x - x.mean(axis=0)) @ vectors[:, -k]
        assert np.allclose(np.abs(part.whitened[:60]), np.abs(along / along.std()))
        assert np.isclose(part.explained[0], along.var() / np.trace(np.cov(x.T, bias=True)))
        assert part.deviation[:60].tolist() == ((60 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert whiten(table.where("vec_id >= 60")).count() == 0
    assert whiten(table.where("false")).count() == 0


def test_a_vector_far_out_has_no_deviation(spark):
    rows = [(1, [1e30, 1.0]), (2, [0.0, 2.0]), (3, [-1.0, 3.0])]
    got = whiten(spark.createDataFrame(rows, "vec_id int, embedding array<double>")).collect()
    assert {r.vec_id for r in got} == {1, 2, 3} and all(r.deviation is None for r in got)
