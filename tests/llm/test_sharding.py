"""Shards: near equal bytes, equal texts together, gapless slots."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np

from docketflow.llm.sharding import assign_shards, pack, with_shard
from tests.llm.helpers import documents, odd_texts, prose


def test_pack_balances_every_resource():
    rng = np.random.default_rng(1)
    demands = rng.lognormal(size=(3000, 3)) * [100, 20, 1]
    load = np.stack([np.bincount(pack(demands, 8), demands[:, k], 8) for k in range(3)])
    assert (load.max(1) / load.mean(1) < 1.01).all()


def test_bytes_are_near_equal_and_copies_stay_together(spark):
    texts = [prose(i % 700, 5 + i % 90) for i in range(2000)] + ["tiny"] * 700
    rows = assign_shards(documents(spark, texts), 8).collect()
    size, slots, home = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        text = texts[r.doc_id].encode()
        assert (r["size"], r.crc) == (len(text) + 8, zlib.crc32(text))
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        home[text].add(r.shard)
    assert len(rows) == 2700 and len(size) == 8
    assert max(size.values()) < 1.01 * sum(size.values()) / 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(x) == 1 for x in home.values())


def test_only_a_group_larger_than_a_shard_is_split(spark):
    texts = [prose(1, 60)] * 600 + [prose(i, 60) for i in range(2, 900)]
    size, home = defaultdict(int), defaultdict(set)
    for r in with_shard(documents(spark, texts), 8).collect():
        size[r.shard] += len(r.text.encode()) + 8
        home[r.text].add(r.shard)
    assert max(size.values()) < 1.1 * min(size.values())
    assert sorted(map(len, home.values()))[-2] == 1


def test_odd_rows(spark):
    docs = documents(spark, odd_texts())
    out = with_shard(docs, 4)
    assert out.columns == [*docs.columns, "shard"] and out.where("shard is null").count() == 0
    assert with_shard(out, 4).columns == out.columns
    assert assign_shards(docs.union(docs), 4).count() == 2 * len(odd_texts())
    assert assign_shards(docs.limit(0), 4).count() == 0
