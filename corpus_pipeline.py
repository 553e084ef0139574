"""From raw documents to balanced training shards.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the tables with labels and benchmark
items, and returns the documents it keeps. ``run`` applies all of them and writes what each returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.llm import benchmark_overlap, sharding, simhash, site_quality, source_mixing
from docketflow.llm.common import read, saved


def _matched(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """``docs`` joined by id and content hash to ``keys(doc_id, content)``."""
    keys = keys.select(F.col("doc_id").alias("key_id"), F.col("content").alias("key_content")).distinct()
    same = docs["doc_id"].eqNullSafe(F.col("key_id")) & (F.xxhash64(docs["text"]) == F.col("key_content"))
    return docs.join(keys.hint("shuffle_hash") if how == "left_anti" else keys, same, how)


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` but for the rows whose id and content hash are in ``gone(doc_id, content)``."""
    return _matched(docs, gone, "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    scored = site_quality.score_quality(docs, read(spark, folder, "labels"), F.col("source"), F.col("lang"))
    return _without(docs, scored.where("not keep"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id, null being the largest.

    Id and content together tell documents apart; where both repeat, one row stays.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("content"))
    groups = simhash.near_duplicates(docs.select(key.alias("key"), "text"), doc_id="key")
    found = groups.groupBy("key", (F.col("key") == F.col("component_id")).alias("first")).count()
    found = found.select("key.doc_id", "key.content", "first", "count")
    others = saved(found.where("not first or count > 1"), "near-duplicates")
    repeated = saved(others.where("first"), "near-duplicates")
    return _without(docs, others).union(_matched(docs, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no window of a benchmark item."""
    found = benchmark_overlap.find_overlaps(docs.withColumn("text_kept", F.col("text")), read(spark, folder, "benchmark"))
    return found.where(F.size("spans") == 0).select(*[F.col(f"row.{'text_kept' if c == 'text' else c}").alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Whole documents, some repeated, so that the sources' words come near their target weights."""
    return source_mixing.take_mix(docs, F.array("source"), source_mixing.cycle_weights())


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their ``shard`` of 24."""
    return sharding.with_shard(docs, 24)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``; each one's result is written and read again."""
    docs = read(spark, folder, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, folder), "corpus")
    return docs
