"""SimHash fingerprints and groups against plain Python."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from docketflow.llm.components import connected_components
from docketflow.llm.simhash import close_pairs, near_duplicates
from tests.llm.helpers import documents, odd_texts, prose


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    found = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in found) > len(found))


def groups(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_documents_against_all_pairs(spark):
    rng = random.Random(5)
    texts = odd_texts() + [prose(i, 400) for i in range(30)]
    for i in range(60):  # near copies of near copies
        words = texts[-rng.randint(1, 40)].split(" ") if i else texts[-1].split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    prints = [plain_fingerprint(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    want = groups(range(len(texts)), links)
    got = {r.doc_id: (r.fp % 2**64, r.component_id) for r in near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: (prints[i], want[i]) for i in range(len(texts))}
    assert len(set(want.values())) < len(texts) - 20


def test_every_close_pair_is_connected(spark):
    rng = np.random.default_rng(6)
    fps = set()
    for seed in rng.integers(-2**63, 2**63, 60):
        fps |= {int(np.int64(seed) ^ np.int64(sum(1 << int(b) for b in rng.choice(63, rng.integers(0, 4), False)))) for _ in range(40)}
    fps = sorted(fps)
    links = [(a, b) for i, a in enumerate(fps) for b in fps[:i] if ((a ^ b) % 2**64).bit_count() <= 3]
    got = close_pairs(spark.createDataFrame([(x,) for x in fps], "fp long").repartition(5), 3).collect()
    assert groups(fps, [(r.a, r.b) for r in got]) == groups(fps, links)
    assert len(got) < len(links)


def test_components_of_chains_hubs_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(1, i) for i in range(2, 30)] + [(50, 50), (None, 3), (60, 61), (61, 62), (62, 60)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert got == groups({x for e in real for x in e}, real)


def test_empty_table(spark):
    assert near_duplicates(documents(spark, ["a"]).limit(0)).count() == 0
