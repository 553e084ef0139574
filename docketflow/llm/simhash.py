"""SimHash near-duplicates: every pair of fingerprints within a bit distance, found tile by tile.

Distinct fingerprints are laid out in tiles by the population counts of their two halves. Two
fingerprints that differ in few bits also differ little in those counts, so a tile is compared only
with the tiles whose counts lie within the radius: exactly, by exclusive-or and bit counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow.llm.common import portions, saved
from docketflow.llm.components import connected_components

TILE = 2048


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The signed 64-bit fingerprint of a text: the majority of each bit over its shingles' XXH64 (seed 42)."""
    from xxhash import xxh64_intdigest
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    k = min(shingle, len(words))
    starts = [0, *(ends[:len(words) - k] + 1).tolist()]
    found = np.fromiter(starmap(lambda a, b: xxh64_intdigest(joined[a:b], 42), zip(starts, ends[k - 1:].tolist())),
                        np.uint64, len(starts))
    total = np.zeros(64, np.int64)
    for at in range(0, len(found), 1 << 15):  # a few MB of bits at once
        total += np.unpackbits(found[at:at + (1 << 15)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(total * 2 > len(found), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``fp`` of every row. A-Z count as a-z, words end at ASCII white space; a text without words has 0."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches, "text"):
            found = [fingerprint(t, shingle) for t in part.column("text").to_pylist()]
            yield pa.record_batch([part.column("id"), pa.array(found, pa.int64())], names=["id", "fp"])

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(compute, f"id {rows.schema['id'].dataType.simpleString()}, fp long")


def _lower(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``labels`` after joining the classes of all pairs ``i``, ``j``: each entry names its class's first member."""
    while len(i):
        a, b = labels[i], labels[j]
        apart = a != b
        if not apart.any():
            break
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
    return labels


def link_tiles(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what pairs of ``a`` and ``b`` (uint64) within ``radius`` bits connect, at most one per fingerprint."""
    parts = lambda x: np.bitwise_count(x.view(np.uint16).reshape(-1, 4)).astype(np.int8)
    counts_a, counts_b = parts(a), parts(b)
    labels = np.arange(len(a) + len(b))
    kinds, kind = np.unique(counts_a, axis=0, return_inverse=True)
    order = np.argsort(kind.ravel(), kind="stable")
    for counts, rows in zip(kinds, np.split(order, np.cumsum(np.bincount(kind.ravel()))[:-1])):
        near = np.flatnonzero(np.abs(counts_b - counts).sum(1) <= radius)
        i, j = np.nonzero(np.bitwise_count(a[rows][:, None] ^ b[near][None, :]) <= radius)
        labels = _lower(labels, rows[i], near[j] + len(a))
    both = np.concatenate([a, b])
    hung = np.flatnonzero(labels != np.arange(len(labels)))
    return both[hung], both[labels[hung]]


def close_pairs(fps: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints ``fp`` that connect all pairs within ``radius`` bits."""
    cell = [F.bit_count(F.shiftrightunsigned("fp", 32)).alias("hi"), F.bit_count(F.col("fp").bitwiseAND(0xFFFFFFFF)).alias("lo")]
    cells = fps.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("blocks"))  # at most 33 x 33 rows
    tiles = saved(fps.select("fp", *cell).join(F.broadcast(cells), ["hi", "lo"])
                  .groupBy("hi", "lo", F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int").alias("block"))
                  .agg(F.collect_list("fp").alias("fps")), "tiles")
    steps = [(h, w) for h in range(radius + 1) for w in range(-radius, radius + 1) if h + abs(w) <= radius and (h, w) >= (0, 0)]
    step = F.explode(F.array(*[F.struct(F.lit(h).alias("h"), F.lit(w).alias("w")) for h, w in steps]))
    near = (tiles.select("hi", "lo", "block", F.col("fps").alias("a"), step.alias("step"))
            .select("a", "block", (F.col("hi") + F.col("step.h")).alias("hi"), (F.col("lo") + F.col("step.w")).alias("lo"),
                    ((F.col("step.h") == 0) & (F.col("step.w") == 0)).alias("own"))
            .join(F.broadcast(cells), ["hi", "lo"])
            .select("a", "hi", "lo", F.explode(F.sequence(F.when(F.col("own"), F.col("block")).otherwise(0), F.col("blocks") - 1)).alias("block")))
    pairs = near.join(tiles.withColumnRenamed("fps", "b"), ["hi", "lo", "block"]).select("a", "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(batch.column("a"), batch.column("b")):
                u, v = link_tiles(a.values.to_numpy().view(np.uint64), b.values.to_numpy().view(np.uint64), radius)
                yield pa.record_batch([pa.array(u.view(np.int64)), pa.array(v.view(np.int64))], names=["a", "b"])

    return pairs.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row its id, ``fp`` (signed long) and ``component_id``: the smallest id that links reach.

    Fingerprints link at ``radius`` differing bits or fewer; equal ones always do. Documents are first
    grouped by fingerprint, so copies add no comparisons. Null and empty texts share fingerprint 0;
    repeated rows stay; rows without an id join a component but never name it.
    """
    prints = saved(fingerprints(docs, shingle, doc_id, text), "fingerprints")
    classes = saved(prints.groupBy("fp").agg(F.min("id").alias("first_id")), "fingerprints")
    linked = saved(connected_components(close_pairs(classes.select("fp"), radius)), "fingerprints")
    rooted = classes.join(linked, F.col("fp") == F.col("node"), "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = saved(rooted.join(smallest, "root").select("fp", "component_id"), "fingerprints")
    return prints.join(members, "fp").select(F.col("id").alias(doc_id), "fp", "component_id")
