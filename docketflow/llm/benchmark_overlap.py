"""Benchmark decontamination: Wu-Manber multi-pattern search over words.

Patterns are windows of consecutive item words. Shift tables over blocks of two words say how far
the search may jump, buckets by the block a pattern ends with select the patterns to try where it
may not, and the words themselves are compared before an occurrence counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow.llm.common import portions, saved
from docketflow.llm.words import hashes, join_texts, runs

# Word characters are digits, letters (A-Z as a-z) and everything beyond ASCII; other bytes become 0.
_FOLD = np.zeros(256, np.uint8)
for _low, _high in ((0x30, 0x3A), (0x61, 0x7B), (0x80, 0x100)):
    _FOLD[_low:_high] = np.arange(_low, _high)
_FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)

_MIX = np.uint64(0xD6E8FEB86659FD93)
_LANE = 256


def _words(texts: list[bytes | None]):
    """Folded bytes, word starts and ends, word hashes and the number of words before each text."""
    buffer, starts = join_texts(texts)
    folded = _FOLD[buffer]
    first, last = runs(folded > 0)
    return folded, first, last, hashes(folded, first, last), np.searchsorted(first, starts)


class WindowSearch:
    """Finds windows of one length, given as rows of word hashes with the text and item of each."""

    def __init__(self, length: int, windows: np.ndarray, texts: list[bytes], items: list[int]):
        self.length, self.block = length, min(2, length)
        order = np.argsort(self._blocks(windows, np.full(len(windows), length - 1), np.arange(len(windows))), kind="stable")
        self.windows, self.texts, self.items = windows[order], [texts[i] for i in order], np.array(items)[order]
        rows = np.arange(len(windows))
        self.suffix = self._blocks(self.windows, np.full(len(rows), length - 1), rows)
        self.bits = np.uint64(64 - min(24, max(12, int(len(windows) * length * 16).bit_length())))
        self.shift = np.full(1 << (64 - int(self.bits)), length - self.block + 1, np.int32)
        for at in range(self.block - 1, length):
            np.minimum.at(self.shift, self._slots(self._blocks(self.windows, np.full(len(rows), at), rows)), length - 1 - at)

    def _blocks(self, words: np.ndarray, at: np.ndarray, row: np.ndarray | None = None) -> np.ndarray:
        """The hash of the block of words that ends at ``at``."""
        get = (lambda i: words[i]) if row is None else (lambda i: words[row, i])
        return get(at) if self.block == 1 else get(at - 1) * _MIX + get(at)

    def _slots(self, blocks: np.ndarray) -> np.ndarray:
        return (blocks * _MIX) >> self.bits

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Candidate occurrences in a sequence of word hashes: last word and pattern of each.

        The sequence is searched by many cursors side by side, each over its own stretch of ends.
        """
        if len(words) < self.length:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        at = np.arange(self.length - 1, len(words), _LANE)
        stop = np.minimum(at + _LANE, len(words))
        ends = []
        while len(at):
            jump = self.shift[self._slots(self._blocks(words, at))]
            ends.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        end = np.sort(np.concatenate(ends))
        blocks = self._blocks(words, end)
        low, high = np.searchsorted(self.suffix, blocks, "left"), np.searchsorted(self.suffix, blocks, "right")
        n = high - low
        pattern = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
        end = np.repeat(end, n)
        for back in range(self.length):
            same = words[end - back] == self.windows[pattern, self.length - 1 - back]
            end, pattern = end[same], pattern[same]
        return end, pattern


def build_searches(items: list[tuple[str | None, bytes | None]], window: int) -> list[WindowSearch]:
    """One search per window length; an item of fewer words than ``window`` is one window."""
    folded, first, last, words, bounds = _words([text for _, text in items])
    by_length: dict[int, list[tuple[int, int]]] = {}
    for i in range(len(items)):
        size = int(bounds[i + 1] - bounds[i])
        length = min(window, size)
        for at in range(bounds[i], bounds[i + 1] - length + 1) if length else ():
            by_length.setdefault(length, []).append((at, i))
    return [WindowSearch(length, np.stack([words[at:at + length] for at, _ in found]),
                         [_text(folded, first, last, at, at + length) for at, _ in found], [i for _, i in found])
            for length, found in sorted(by_length.items())]


def _text(folded: np.ndarray, first: np.ndarray, last: np.ndarray, start: int, end: int) -> bytes:
    return b" ".join(folded[first[start]:last[end - 1]].tobytes().replace(b"\0", b" ").split())


def find_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 10, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", most_bytes: int = 8 << 20) -> DataFrame:
    """Where documents hold windows of benchmark items.

    Returns ``row`` (the document's own columns but for the text), ``n_words``, ``spans`` (word
    ranges covered by occurrences, merged, end exclusive) and ``items`` (ids found, as text).

    The items are searched in portions of about ``most_bytes`` of text, one pass over the documents
    each, so that what every task loads stays bounded however long the benchmark grows. Null texts
    have no words; items without words match nothing; an item without an id covers words but is not
    listed; repeated rows are searched like any other; empty tables give no spans.
    """
    spark = docs.sparkSession
    total = benchmark.agg(F.sum(F.octet_length(item_text)).alias("n")).first()["n"] or 0
    portions_of_items = -(-total // most_bytes) or 1
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("row"),
                       F.col(text).cast("binary").alias("text"), F.lit(0).cast("long").alias("n_words"),
                       F.array().cast("array<struct<first:long,last:long>>").alias("spans"),
                       F.array().cast("array<string>").alias("items"))
    for k in range(portions_of_items):
        part = [(r[0], bytes(r[1]) if r[1] is not None else None) for r in benchmark.where(
            F.pmod(F.xxhash64(item_id, item_text), F.lit(portions_of_items)) == k)
            .select(F.col(item_id).cast("string"), F.col(item_text).cast("binary")).collect()]
        if k:
            rows = saved(rows, "overlaps")
        rows = _search(rows, spark.sparkContext.broadcast((part, window)), keep_text=k < portions_of_items - 1)
    return rows


def _search(rows: DataFrame, items, keep_text: bool) -> DataFrame:
    kept = rows if keep_text else rows.drop("text")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, window = items.value
        searches = build_searches(part, window)
        for batch in portions(batches, "text"):
            n_words, spans, found = _scan(batch.column("text").to_pylist(), searches, part)
            for i, (old_spans, old_items) in enumerate(zip(batch.column("spans").to_pylist(), batch.column("items").to_pylist())):
                if old_spans:
                    spans[i] = _merged(spans[i] + [(x["first"], x["last"]) for x in old_spans])
                    found[i] = sorted({*found[i], *old_items})
            new = {"n_words": pa.array(n_words, pa.int64()), "items": pa.array(found, pa.list_(pa.string())),
                   "spans": pa.array([[{"first": a, "last": b} for a, b in x] for x in spans],
                                     pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))}
            names = [c for c in batch.schema.names if keep_text or c != "text"]
            yield pa.record_batch([new.get(c, batch.column(c)) for c in names], names=names)

    return rows.mapInArrow(search, kept.schema)


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _scan(texts: list[bytes | None], searches: list[WindowSearch], items) -> tuple[list, list, list]:
    folded, first, last, words, bounds = _words(texts)
    spans: list[list] = [[] for _ in texts]
    found: list[set] = [set() for _ in texts]
    for search in searches:
        end, pattern = search.find(words)
        start = end - search.length + 1
        doc = np.searchsorted(bounds, end, "right") - 1
        inside = start >= bounds[doc]
        for a, p, d in zip(start[inside].tolist(), pattern[inside].tolist(), doc[inside].tolist()):
            if _text(folded, first, last, a, a + search.length) == search.texts[p]:
                own = a - int(bounds[d])
                spans[d].append((own, own + search.length))
                if items[search.items[p]][0] is not None:
                    found[d].add(items[search.items[p]][0])
    return np.diff(bounds).tolist(), [_merged(x) if x else x for x in spans], [sorted(x) for x in found]


def overlap_summary(found: DataFrame) -> DataFrame:
    """``found`` with ``n_hit`` (words inside any occurrence)."""
    covered = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["last"] - x["first"])
    return found.withColumn("n_hit", covered)
