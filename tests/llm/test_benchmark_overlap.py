"""Benchmark search against a scan over every word window."""

from __future__ import annotations

import random
import re

import pytest

from docketflow.llm.benchmark_overlap import find_overlaps, overlap_summary
from tests.llm.helpers import documents, odd_texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, window=10):
    own, hit, found = words(text), set(), set()
    for name, item in items:
        w = words(item)
        size = min(window, len(w))
        patterns = {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if size else set()
        for i in range(len(own) - size + 1) if size else ():
            if tuple(own[i:i + size]) in patterns:
                hit |= set(range(i, i + size))
                found.add(str(name))
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("most_bytes", [8 << 20, 300])
def test_hits_equal_brute_force(spark, most_bytes):
    rng = random.Random(4)
    make = lambda n: " ".join(rng.choice(["ab", "Cd", "ef", "gh", "é", "7"]) for _ in range(n))
    items = [(i, make(rng.choice([1, 3, 9, 10, 14, 30]))) for i in range(100, 125)] + [(7, None), (8, "!!"), (9, make(12))]
    texts = [make(rng.randint(0, 300)) for _ in range(60)] + odd_texts()
    for k in range(20):  # passages with other punctuation and case
        texts.append(make(30) + "; " + items[k][1].upper().replace("É", "é").replace(" ", " - ") + ". " + make(40))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = overlap_summary(find_overlaps(documents(spark, texts), benchmark, most_bytes=most_bytes))
    got = {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"])) for r in found.select("row.doc_id", "n_words", "n_hit", "items").collect()}
    assert got == {i: brute(t, items) for i, t in enumerate(texts)}


def test_empty_tables(spark):
    docs = documents(spark, ["a b c"])
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert overlap_summary(find_overlaps(docs, nothing)).first().n_hit == 0
    assert find_overlaps(docs.limit(0), nothing).count() == 0
