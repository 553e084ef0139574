"""Mixes come near their targets, repeat no document too often and rerun alike."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from docketflow.llm.source_mixing import closest_subset, cycle_weights, mix, route, take_mix, waterfill
from tests.llm.helpers import documents, odd_texts, prose


def test_waterfill():
    assert waterfill({"a": 100, "b": 100}, {"a": 3, "b": 1}, 3) == {"a": 150, "b": 50}
    got = waterfill({"a": 10, "b": 100, "c": 90}, {"a": 5, "b": 2, "c": 1}, 3)
    assert got["a"] == 30 and got["b"] == pytest.approx(2 * got["c"]) and sum(got.values()) == pytest.approx(200)


def test_route_shares_overlapping_supplies():
    supply, members = {"x": 10, "y": 10, "xy": 10}, {"x": ["x"], "y": ["y"], "xy": ["x", "y"]}
    got = route(supply, members, {"x": 20, "y": 10}, 3)
    assert got == {"x": 10, "y": 10, "xy": 10}  # nothing repeats while fresh words serve
    assert sum(route(supply, members, {"x": 45, "y": 15}, 3).values()) == 60


def test_closest_subset_against_all_subsets():
    sizes = [7, 13, 22, 5, 9]
    sums = [sum(c) for n in range(6) for c in itertools.combinations(sizes, n)]
    for wanted in range(60):
        got = sum(s for s, t in zip(sizes, closest_subset(sizes, wanted)) if t)
        assert abs(got - wanted) == min(abs(s - wanted) for s in sums)


def test_mix_meets_targets(spark):
    texts = [prose(i, 20 + i % 60) for i in range(900)]
    docs = documents(spark, texts, sources=["b", "a", "a", "a", "a", "a", None, "c"])
    taken, plan = mix(docs, F.array("source"), cycle_weights())
    rows = taken.collect()
    assert len(rows) == 900 and {r.copies for r in rows} <= {0, 1, 2, 3}
    for name, target in plan.targets.items():
        words = sum(r["size"] * r.copies for r in rows if r.key == ("[null]" if name is None else f'["{name}"]'))
        assert abs(words - target) <= 2
    again = {(r.id, r.copies) for r in mix(docs.repartition(7), F.array("source"), cycle_weights())[0].collect()}
    assert again == {(r.id, r.copies) for r in rows}


def test_taken_documents_and_odd_rows(spark):
    docs = documents(spark, odd_texts())
    counts = {r.id: r.copies for r in mix(docs, F.array("source"), cycle_weights())[0].collect()}
    out = take_mix(docs, F.array("source"), cycle_weights())
    assert out.columns == docs.columns
    assert {r.doc_id: r["count"] for r in out.groupBy("doc_id").count().collect()} == {i: n for i, n in counts.items() if n}
    assert mix(docs.union(docs), F.array("source"), cycle_weights())[0].count() == 2 * len(odd_texts())
    assert take_mix(docs.limit(0), F.array("source"), cycle_weights()).count() == 0
