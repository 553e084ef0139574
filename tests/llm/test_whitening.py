"""Whitened vectors against a full eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from docketflow.llm import whitening
from tests.conftest import table_folder


def expected(rows, k=4, scale=256):
    """From id and vector: deviation and absolute whitened coordinates by id, and shares of the variance."""
    width = max(len(v) for _, v in rows)
    x = np.array([np.pad(np.floor(scale * np.asarray(v, np.float32).astype(float)), (0, width - len(v))) for _, v in rows]).astype(int)
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    values, axes = values[::-1][:k], axes[:, ::-1][:, :k]
    white = np.abs((x - fit.mean(axis=0)) @ axes / np.sqrt(values))
    deviation = ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)
    return len(fit), {i: (int(d), w) for (i, _), d, w in zip(rows, deviation, white)}, values / np.trace(centred.T @ centred / len(fit))


def check(spark, docs, rows, k=4):
    got = whitening.whiten(docs, k).collect()
    n, each, shares = expected(rows, k)
    assert len(got) == k * len(rows) and {r.n for r in got} == {n}
    for r in got:
        deviation, white = each[r.vec_id]
        assert int(r.deviation) == deviation and abs(r.whitened) == pytest.approx(white[r.component - 1], abs=1e-9)
        assert r.explained == pytest.approx(shares[r.component - 1], rel=1e-9) and r.identity_error < 1e-9


def test_matches_an_eigendecomposition(spark):
    docs = spark.read.parquet(f"{table_folder('odd')}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in docs.collect() if r.embedding is not None and np.all(np.isfinite(r.embedding))]
    assert len(rows) > 100
    check(spark, docs.selectExpr("*", "1 as id", "2 as x", "3 as n", "4 as component"), rows)


def test_odd_vectors(spark):
    schema = "vec_id long, embedding array<float>, x string"
    rng = np.random.default_rng(1)
    good = [(i, [float(c) for c in np.float32(rng.normal(size=5) * [8, 4, 2, 1, 0])]) for i in range(40)] + [(40, [1.0, 2.0]), (41, []), (42, [1.0, 2.0])]
    bad = [(50, None), (51, [1.0, None]), (52, [float("nan")] * 5), (53, [float("inf"), 0.0])]
    make = lambda rows: spark.createDataFrame([(i, v, "") for i, v in rows], schema)
    check(spark, make(good + bad), good)
    few = whitening.whiten(make([(1, [1.0, 2.0]), (2, [3.0, 4.0]), (3, [3.0, 4.0])])).collect()  # one direction only
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9)) for r in few) == [(1, 1, 1.0), (2, 1, 1.0), (3, 1, 1.0)]
    for none in (make(bad), make([]), make([(1, [1.0]), (2, [1.0])])):
        assert whitening.whiten(none).count() == 0


def test_equal_values_are_all_found():
    x = np.diag([3.0, 3.0, 3.0, 1.0, 0.0, 0.0])

    def product(c):
        u = x @ c
        return np.concatenate([x.T @ u[:, -1], u.T @ u[:, -1]])

    values, axes = whitening.bidiagonalise(product, 6, 5)
    assert values == pytest.approx([3, 3, 3, 1]) and np.allclose(np.abs(axes.T @ axes), np.eye(4))
