"""Quality scores: held-out accuracy, shrinkage of hosts, odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from docketflow.llm.site_quality import score_quality
from tests.llm.helpers import documents, odd_texts, prose


def junk(seed):
    """Made-up bad texts: symbols after every word, or one word repeated."""
    return " ".join(f"{w}###" for w in prose(seed, 80).split()) if seed % 2 else "buy " * 90


def test_held_out_accuracy(spark):
    good = [i % 4 != 3 for i in range(400)]
    texts = [prose(i, 60 + i % 50) if ok else junk(i) for i, ok in enumerate(good)]
    labels = spark.createDataFrame([(i, int(good[i])) for i in range(200)] + [(201, None)], "doc_id long, quality int")
    got = {r.doc_id: r.keep for r in score_quality(documents(spark, texts), labels, F.col("source"), F.col("lang")).collect()}
    assert sum(got[i] != good[i] for i in range(200, 400)) <= 2


def test_sparse_hosts_shrink_towards_the_whole(spark):
    rng = random.Random(2)
    hosts = ["bad.example"] * 150 + ["good.example"] * 150 + ["small.example"]
    good = [rng.random() < (0.2 if h[0] == "b" else 0.95) for h in hosts]
    docs = documents(spark, [prose(i, 80) if ok else junk(2 * i + 1) for i, ok in enumerate(good)]).withColumn(
        "source", F.get(F.array(*[F.lit(h) for h in hosts]), F.col("doc_id").cast("int")))
    labels = spark.createDataFrame([(i, int(x)) for i, x in enumerate(good)], "doc_id long, quality int")
    prior = {r.doc_id: r.prior for r in score_quality(docs, labels, F.col("source"), F.col("lang")).collect()}
    assert prior[0] < prior[300] < prior[200]


def test_odd_rows_and_missing_labels(spark):
    docs, labels = documents(spark, odd_texts()), spark.createDataFrame([(4, 1), (8, 0)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        out = score_quality(docs.union(docs), known, F.col("source"), F.col("lang"))
        assert out.count() == 2 * len(odd_texts()) and out.where("score is null or keep is null").count() == 0
        assert score_quality(docs.limit(0), known, F.col("source"), F.col("lang")).count() == 0
