"""The corpus pipeline on a small folder of tables made for the test."""

from __future__ import annotations

import tempfile

import corpus_pipeline
from docketflow.llm import queries
from tests.conftest import table_folder
from tests.llm.helpers import prose


def test_stages_take_effect(spark):
    folder = tempfile.mkdtemp(prefix="docketflow-corpus-")
    leaked = prose(5000, 40)
    rows = []
    for i in range(400):
        text = prose(i, 150)
        text = {7: " ".join(f"{w}###" for w in text.split()), 8: prose(i - 1, 150), 9: f"{text} {leaked}"}.get(i % 10, text)
        rows.append((i, text if i % 10 != 8 else rows[-2][1], "en", f"s{i % 3}", len(text)))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 10 != 7), 0) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        kept[name] = {r.doc_id for r in out.select("doc_id").collect()}
    every = set(range(400))
    assert kept["quality classifier"] == {i for i in every if i % 10 != 7}
    assert kept["near duplicates"] == {i for i in every if i % 10 != 8}
    assert kept["benchmark decontamination"] == {i for i in every if i % 10 != 9}
    final = corpus_pipeline.run(spark, folder)
    assert final.columns == [*docs.columns, "shard"] and final.where("shard not between 0 and 23").count() == 0
    assert {r.doc_id for r in final.collect()} <= set.intersection(*kept.values())


def test_repeated_and_null_ids_lose_no_text_of_their_own(spark):
    a, b, c, d, e, f = [prose(i, 150) for i in range(6)]
    rows = [(1, a), (1, a), (None, b), (None, b), (None, c), (2, d), (5, d), (5, e), (None, f), (6, f)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(map(tuple, corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()), key=str)
    assert kept == sorted([(1, a), (None, b), (None, c), (2, d), (5, e), (6, f)], key=str)


def test_queries_take_tables_with_nulls_and_repeats(spark):
    folder = table_folder("odd")
    n = queries.read(spark, folder, "documents").count()
    for query in (queries.document_tokens, queries.documents_without_templates, queries.source_mix, queries.benchmark_hits,
                  queries.simhash_groups, queries.document_quality, queries.document_secrets, queries.document_toxicity,
                  queries.document_shards):
        assert query(spark, folder).count() == n, query.__name__
    assert corpus_pipeline.run(spark, folder).count() > 0
