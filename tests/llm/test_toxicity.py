"""Toxicity scores: held-out accuracy and odd rows. The insults are made-up words."""

from __future__ import annotations

import random

from docketflow.llm.toxicity import score_toxicity
from tests.llm.helpers import documents, odd_texts, prose

INSULTS = ["grobnik", "flurpet", "zankel", "morvish"]


def test_held_out_accuracy(spark):
    rng = random.Random(3)
    toxic = [i % 5 == 0 for i in range(900)]
    texts = []
    for i, bad in enumerate(toxic):
        words = prose(i, 60).split()
        for _ in range(rng.randint(1, 4) if bad else 0):
            words.insert(rng.randrange(len(words)), "you " + rng.choice(INSULTS))
        texts.append(" ".join(words))
    labels = spark.createDataFrame([(i, int(toxic[i])) for i in range(600)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in score_toxicity(documents(spark, texts), labels).collect()}
    assert all(0 <= s <= 1 for s in got.values())
    assert sum((got[i] >= 0.7) != toxic[i] for i in range(600, 900)) <= 6


def test_odd_rows_and_missing_labels(spark):
    docs = documents(spark, odd_texts())
    labels = spark.createDataFrame([(3, 1), (4, 0), (5, None)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        out = score_toxicity(docs.union(docs), known)
        assert out.count() == 2 * len(odd_texts()) and out.where("score is null").count() == 0
    assert score_toxicity(docs.limit(0), labels).count() == 0
