"""Vector search against brute force: recall, order and exact scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from docketflow.llm.vector_search import nearest

SCHEMA = "vec_id long, embedding array<float>, c string, h string"


def brute(rows, queries, k=5):
    ids = [i for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    good = dict(rows)
    vectors = {i: np.array(good[i], float) for i in ids}
    cos = lambda a, b: float(a @ b / np.sqrt(a @ a) / np.sqrt(b @ b))
    return {q: sorted((-round(cos(vectors[q], vectors[i]), 12), i) for i in ids if i != q)[:k] for q in ids if q in queries}


def search(spark, rows):
    df = spark.createDataFrame([(i, v, "x", "y") for i, v in rows], SCHEMA)
    out = {}
    for r in nearest(df, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.rank, -round(r.score, 12), r.vec_id))
    return out


def as_floats(values):
    return [float(x) for x in np.asarray(values, np.float32)]


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, as_floats(rng.normal(size=32))) for i in range(1500)]
    want, got = brute(rows, set(range(0, 1500, 10))), search(spark, rows)
    assert set(got) == set(want) and all([r for r, _, _ in x] == [1, 2, 3, 4, 5] for x in got.values())
    found = sum(len({i for _, i in want[q]} & {i for _, _, i in got[q]}) for q in want)
    assert found >= 0.9 * 5 * len(want)
    exact = {(q, i): s for q in want for s, i in want[q]}
    assert all(exact.get((q, i), s) == s for q in got for _, s, i in got[q])


def test_ties_copies_and_unusable_vectors(spark):
    rng = np.random.default_rng(2)
    one, other = as_floats(rng.normal(size=4)), as_floats(rng.normal(size=4))
    rows = [(i, one) for i in range(40)] + [(i, other) for i in range(40, 44)]
    rows += [(50, None), (51, []), (52, [0.0] * 4), (53, [1.0, None, 0.0, 0.0]), (54, [float("nan")] * 4), (60, [1.0, 2.0])]
    got = search(spark, rows)
    assert set(got) == {0, 10, 20, 30, 40}
    assert [i for _, _, i in got[0]] == [1, 2, 3, 4, 5] and [i for _, _, i in got[30]] == [0, 1, 2, 3, 4]
    assert [i for _, _, i in got[40]] == [41, 42, 43, 0, 1]


def test_few_and_no_vectors(spark):
    assert [i for _, _, i in search(spark, [(0, [1.0, 0.0]), (1, [0.5, 1.0])])[0]] == [1]
    assert search(spark, []) == {} and search(spark, [(0, None)]) == {}
