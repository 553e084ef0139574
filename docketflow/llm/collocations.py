"""Phrases whose words stand together more often than the words alone explain.

Each word leads one window of the longest length, its followers beside it as columns and nulls behind a
piece's end. Only these windows are counted: every shorter phrase is a prefix of them, so one ROLLUP over
the window's columns sums all lengths at once, down to the words of a language.

Most windows are rare, so hashed phrases are counted first, length by length and only where all shorter
parts are frequent. A window then ends where its phrase gets too rare. A hash that several phrases share
only keeps windows longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketflow.llm.common import portions, saved
from docketflow.llm.words import hashes, runs

STATEMENT = files("docketflow.llm").joinpath("sql/frequent_collocations.sql").read_text(encoding="utf-8")  # the same result in SQL
FILTER_BITS = 1 << 28  # 32 MB, the most that the filter of one length takes
_BUCKET = 1 << 15  # bits in one value of bitmap_construct_agg
_PARTS = 16  # a group is ranked in parts first, so that the task that ranks it sees so many times the wanted rows at most
_ENDS = b".,;:!?\n\x0b\x0c\r"  # a phrase does not reach over these
_PLAIN = bytes.maketrans(_ENDS + b"\t", b"\n" * len(_ENDS) + b" ")


class Words:
    """The words of many texts: ``code`` of each in the dictionary ``known``, its ``group`` and its ``piece``."""

    def __init__(self, groups: pa.Array, texts: pa.Array):
        parts = [t or b"" for t in texts.to_pylist()]
        buffer = np.frombuffer(b"\n".join(parts).lower().translate(_PLAIN), np.uint8)
        inside = (buffer != 32) & (buffer != 10)
        first, last = runs(inside)
        offsets = np.zeros(len(first) + 1, np.int32)
        np.cumsum(last - first, out=offsets[1:])
        words = pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(buffer[inside])]).dictionary_encode()
        self.known, self.code = words.dictionary, words.indices.to_numpy().astype(np.int64)
        self.piece = np.searchsorted(np.flatnonzero(buffer == 10), first)
        groups = groups.dictionary_encode()
        self.groups = groups.dictionary
        starts = np.cumsum([0, *[len(t) + 1 for t in parts[:-1]]])
        self.group = groups.indices.to_numpy().astype(np.int64)[np.searchsorted(starts, first, "right") - 1]

    def phrases(self, frequent: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Which words start a phrase that passes its filter, for each length from 1 on that has one in ``frequent``.

        Then, for the next length, which words start a phrase whose parts all pass, and its hash of 40 bits with the group.
        """
        ends = np.frombuffer(self.known.buffers()[1], np.int32)[:len(self.known) + 1].astype(np.int64)
        word = hashes(np.frombuffer(self.known.buffers()[2], np.uint8), ends[:-1], ends[1:])
        group = np.array([crc32(g.encode()) for g in self.groups.to_pylist()], np.uint64)
        mixed, passed, starts = word[self.code] + group[self.group], [], np.ones(len(self.code), bool)
        while True:
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            found = (mixed >> np.uint64(24)).astype(np.int64)
            if len(passed) == len(frequent):
                return passed, starts, found
            bits = frequent[len(passed)]
            at = found & (8 * len(bits) - 1)
            passed.append(starts & (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))
            starts = passed[-1][:-1] & passed[-1][1:]
            if len(passed) == 1:
                starts &= self.piece[:-1] == self.piece[1:]
            mixed = mixed[:-1] * np.uint64(0x9E3779B97F4A7C15) + word[self.code[len(passed):]]


def frequent_phrases(rows: DataFrame, shorter: list[np.ndarray], min_count: int) -> np.ndarray:
    """The filter of the length after those of ``shorter``: a bit for each hash found ``min_count`` times, at its remainder by the number of bits."""
    known = rows.sparkSession.sparkContext.broadcast(shorter)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches, "text"):
            words = Words(part.column("grp"), part.column("text"))
            if len(words.code):
                _, starts, found = words.phrases(known.value)
                yield pa.record_batch([pa.array(x) for x in np.unique(found[starts], return_counts=True)], names=["h", "n"])

    found = saved(rows.mapInArrow(count, "h long, n long").groupBy("h").agg(F.sum("n").alias("n"))
                  .where(F.col("n") >= min_count).select("h"), "phrases")
    bits = _BUCKET
    wanted = min(FILTER_BITS, 32 * found.count())
    while bits < wanted:
        bits *= 2
    at = F.pmod("h", F.lit(bits)) + 1  # buckets and positions count from 1
    filled = found.groupBy(F.bitmap_bucket_number(at).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    out = np.zeros((bits // _BUCKET, _BUCKET // 8), np.uint8)
    for r in filled.toLocalIterator():
        out[r["bucket"] - 1] = np.frombuffer(r["bits"], np.uint8)
    return out.ravel()


def windows(rows: DataFrame, size: int, min_count: int) -> DataFrame:
    """``grp``, the word ``w1``, the next ones of its piece ``w2`` .. ``w<size>`` and how often (``n``) a part of the texts holds them.

    Words are null behind the end of a piece and from where the phrase occurs less than ``min_count`` times; the
    windows of rare words, all null, still add to their group's total.
    """
    names = [f"w{k + 1}" for k in range(size)]
    filters: list[np.ndarray] = []
    for _ in names:
        filters.append(frequent_phrases(rows, filters, min_count))
    frequent = rows.sparkSession.sparkContext.broadcast(filters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches, "text"):
            words = Words(part.column("grp"), part.column("text"))
            if not len(words.code):
                continue
            base = len(words.known) + 1
            columns, key = [], words.group
            for k, alive in enumerate(words.phrases(frequent.value)[0]):
                column = np.full(len(key), -1)
                column[:len(alive)] = np.where(alive, words.code[k:], -1)
                columns.append(column)
                key = np.unique(key, return_inverse=True)[1] * base + column + 1  # below 2**63 for any portion
            _, place, n = np.unique(key, return_index=True, return_counts=True)
            taken = [words.known.take(pa.array(c[place], mask=c[place] < 0)) for c in columns]
            yield pa.record_batch([words.groups.take(pa.array(words.group[place])), *taken, pa.array(n)], names=["grp", *names, "n"])

    return rows.mapInArrow(count, ", ".join(f"{c} string" for c in ["grp", *names]) + ", n long")


def phrase_counts(rows: DataFrame, size: int, min_count: int) -> DataFrame:
    """``grp``, ``phrase``, its ``words`` and count ``a`` for phrases of 1 to ``size`` words found ``min_count`` times, and each group's total with 0 words."""
    names = [f"w{k + 1}" for k in range(size)]
    rows = rows.groupBy("grp", *names).agg(F.sum("n").alias("n"))  # so that the ROLLUP repeats each window once, not once a task
    summed = rows.rollup("grp", *names).agg(F.sum("n").alias("a"), F.grouping_id().alias("level"))
    length = sum((F.col("level") < 2 ** k).cast("int") for k in range(size))  # one bit a column that is summed over
    words = F.array_compact(F.array(*names))
    return (summed.where(F.col("level") < 2 ** size).withColumn("words", length)
            .where((F.col("words") == 0) | (F.col("a") >= min_count) & (F.size(words) == F.col("words")))
            .select("grp", F.array_join(words, " ").alias("phrase"), "words", "a"))


def collocations(docs: DataFrame, size: int = 3, min_count: int = 10, absorbed_percent: int = 50, top: int = 2000,
                 group: str = "lang", text: str = "text", unnamed: str = "und") -> DataFrame:
    """The ``top`` phrases of 2 to ``size`` words of every group, best first.

    A phrase found ``a`` times is cut where its two parts, found ``l`` and ``r`` times, explain it best; its
    ``score`` is floor(1,000,000 a a / (l r)) there. It is left out if a longer phrase that holds it occurs in
    ``absorbed_percent`` of its places. Equal scores go by ``a``, then by the phrase's bytes. ``n`` counts the
    group's words. Null texts have no words, rows with a null group share the group ``unnamed``, and repeated
    rows count as often as they stand; an empty table gives an empty result. Texts are read where they lie,
    so no task gathers a language.
    """
    rows = docs.select(F.coalesce(F.col(group).cast("string"), F.lit(unnamed)).alias("grp"), F.col(text).cast("binary").alias("text"))
    counts = saved(phrase_counts(windows(rows, size, min_count), size, min_count), "phrases")
    phrases = counts.where("words > 1")
    part = lambda start, length: F.array_join(F.slice("w", start, length), " ")
    each = phrases.withColumn("w", F.split("phrase", " "))

    inner = each.where("words > 2").select("grp", "a", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("words") - 1), lambda n: F.transform(F.sequence(F.lit(1), F.col("words") - n + 1), lambda at: part(at, n))))).alias("phrase"))
    longer = inner.groupBy("grp", "phrase").agg(F.max("a").alias("most"))
    kept = phrases.join(longer, ["grp", "phrase"], "left").where(
        F.coalesce(100 * F.col("most") < absorbed_percent * F.col("a"), F.lit(True))).select("grp", "phrase")

    cuts = each.join(kept, ["grp", "phrase"], "left_semi").select("grp", "phrase", "a", "w", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("grp", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.size("w")).alias("rest"))
    found = lambda name, n: counts.where("words > 0").select("grp", F.col("phrase").alias(name), F.col("a").alias(n))
    score = F.expr("(1000000BD * cast(a as decimal(15,0)) * cast(a as decimal(15,0))) div (cast(l as decimal(15,0)) * cast(r as decimal(15,0)))")
    scored = (cuts.join(found("first", "l"), ["grp", "first"]).join(found("rest", "r"), ["grp", "rest"])
              .groupBy("grp", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    order = [F.desc("cut.score"), F.desc("a"), F.col("phrase")]
    part_of = F.pmod(F.xxhash64("phrase"), F.lit(_PARTS))
    leading = scored.withColumn("rank", F.row_number().over(Window.partitionBy("grp", part_of).orderBy(*order))).where(F.col("rank") <= top)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("grp").orderBy(*order))).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("grp", F.col("a").alias("n"))
    return ranked.join(totals, "grp").select(F.col("grp").alias(group), F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
