"""The corpus operators over a folder of tables: ``(spark, folder)`` to a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.llm import (benchmark_overlap, collocations, credentials, line_templates, sharding, simhash, site_quality,
                            source_mixing, token_counts, toxicity, vector_search, warc, whitening)
from docketflow.llm.common import read
from docketflow.session import fresh_work_dir


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None, cache_root: str | None = None,
                    limit: int = 1024) -> DataFrame:
    """Tokens of every document, and whether they exceed ``limit``.

    ``tokenizer`` is a vocabulary file, by default the byte-level BPE in the folder TOKENIZER_DIR names.
    Without ``cache_root`` the counts are made anew; with it they are kept for later runs.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(read(spark, folder, "documents"), tokenizer, cache_root).withColumn(
        "over_limit", F.col("n_tokens") > limit)


def documents_without_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines whose template recurs in other documents."""
    return line_templates.drop_template_lines(read(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest vectors of every fiftieth vector, among all."""
    vectors = read(spark, folder, "embeddings")
    return vector_search.nearest(vectors, F.col("vec_id") % 50 == 0)


def _sources() -> Column:
    return F.array("source")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix takes from each document, with sources weighing 5, 2 and 1 in turn and 3 uses at most."""
    taken, plan = source_mixing.mix(read(spark, folder, "documents"), _sources(), source_mixing.cycle_weights())
    totals = [(s, int(plan.sizes[s]), plan.targets[s]) for s in plan.sizes]
    totals = spark.createDataFrame(totals, "source string, source_size long, target double").withColumn(
        "key", source_mixing.set_key(_sources())).drop("source")
    return taken.join(totals, "key").select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                                            (F.col("size") * F.col("copies")).alias("taken"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand inside ten consecutive words of a benchmark item."""
    found = benchmark_overlap.overlap_summary(benchmark_overlap.find_overlaps(
        read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark")))
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(read(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document from its text, its source (as host) and its language there (as path)."""
    return site_quality.score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"),
                                      F.col("source"), F.col("lang")).drop("content")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the patterns' spans, and all spans."""
    found = credentials.find_secrets(read(spark, folder, "documents"))
    as_text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    n = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", n("assign"), n("access"), n("hex"),
                        F.sha2(as_text(F.filter("spans", lambda s: s["kind"] != "tagged")), 256).alias("base_sha256"),
                        as_text(F.col("spans")).alias("spans"))


def held_out(doc_id: str) -> Column:
    """The third of the ids whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    labels = read(spark, folder, "labels").where(~held_out("doc_id"))
    scored = toxicity.score_toxicity(read(spark, folder, "documents"), labels)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document; the shards' bytes are near equal."""
    placed = sharding.assign_shards(read(spark, folder, "documents"), shards)
    return placed.select("doc_id", "size", F.col("crc").alias("text_crc32"), F.lit("bytes").alias("law"),
                         F.col("shard").cast("int").alias("shard"), "slot", F.lit(None).cast("int").alias("grown_shard"))


def frequent_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best phrases of two and three words of every language."""
    return collocations.collocations(read(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector along the first four principal components, with equal variance there."""
    white = whitening.whiten(read(spark, folder, "embeddings"))
    return white.withColumn("deviation", F.expr("try_cast(deviation as long)"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as the archives give it back: payload size and digest, and the page that holds an equal payload."""
    path = fresh_work_dir(spark, "archives")
    warc.write_archives(read(spark, folder, "pages"), path)
    records, _ = warc.read_archives(spark, path, payloads=False)
    return records.select(F.col("record_id").try_cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").try_cast("long").alias("refers_to"))
