"""Toxicity scores: gradient-boosted trees over dense text features, calibrated by isotonic regression.

The lexicon is learned: words that labelled toxic texts hold far more often than others. Features are
its density, how close its words stand to the second person, capitals, punctuation and obfuscation.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow.llm.common import portions, saved

TRAINING_ROWS = 20_000
LEXICON = 2_000
# Second-person words of English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine deinen euch tu te toi ton ta tes vous votre vos tú ti usted ustedes vosotros".split())
_WORD = re.compile(r"[^\W_](?:[^\s,.;:\"()]*[^\W_])?")
_PLAIN = str.maketrans("013457@$!", "oieastasi", "*-_'")
_CAPITALS = re.compile("[A-Z]{3,}")


def features(text: str | None, lexicon: dict[str, float]) -> list[float]:
    text = text or ""
    words = _WORD.findall(text.lower())
    n = max(1, len(words))
    hits = [i for i, w in enumerate(words) if w in lexicon]
    plain = [w for w in words if not w.isalpha() and not w.isdigit()]
    hidden = sum(w.translate(_PLAIN) in lexicon for w in plain)
    near = sum(any(w in SECOND_PERSON for w in words[max(0, i - 4):i + 5]) for i in hits)
    weight = sum(lexicon[words[i]] for i in hits)
    marks = text.count("!") + text.count("?")
    return [math.log1p(len(hits)), 100 * len(hits) / n, weight, weight / n, float(len({words[i] for i in hits})), math.log1p(near),
            math.log1p(hidden), 100 * hidden / n, len(plain) / n, len(_CAPITALS.findall(text)) / n, marks / n, math.log(n)]


def learn_lexicon(texts: DataFrame, min_texts: int = 5, min_odds: float = 8.0) -> dict[str, float]:
    """Words of ``texts(text, label)`` with their log odds of standing in a toxic text: the ``LEXICON`` strongest."""
    total = texts.agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("n")).first()
    toxic, clean = total["toxic"] or 0, total["n"] - (total["toxic"] or 0)
    words = texts.select("label", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)")))).alias("word"))
    odds = F.log((F.col("t") + 0.5) / (toxic + 1) / ((F.col("n") - F.col("t") + 0.5) / (clean + 1)))
    found = (words.groupBy("word").agg(F.sum("label").alias("t"), F.count(F.lit(1)).alias("n"))
             .where(F.col("t") >= min_texts).select("word", odds.alias("odds")).where(F.col("odds") >= math.log(min_odds))
             .orderBy(F.desc("odds"), "word").limit(LEXICON).collect())
    return {r["word"]: r["odds"] for r in found}


def measured(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """``docs`` with ``x``, the features of ``text``, in its place."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    others = [c for c in docs.columns if c != "text"]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches, "text"):
            found = [features(t, shared.value) for t in part.column("text").to_pylist()]
            yield pa.record_batch([*[part.column(c) for c in others], pa.array(found, pa.list_(pa.float64()))], names=[*others, "x"])

    kinds = [f"{f.name} {f.dataType.simpleString()}" for f in docs.schema if f.name != "text"]
    return docs.mapInArrow(compute, ", ".join([*kinds, "x array<double>"]))


def score_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
                   seed: int = 11) -> DataFrame:
    """Per row its id and ``score``, the calibrated chance that its text is toxic.

    ``labels`` holds the labelled ids to learn from; about ``TRAINING_ROWS`` of them are used, picked by
    hash of the id. A quarter calibrates what the trees learn from the rest. Null labels are left out;
    where labels lack one of the classes, every score is the labels' mean (0 without any). Null texts
    count as empty; repeated rows are scored alike.
    """
    known = saved(labels.where(F.col(label).isNotNull()).groupBy(F.col(doc_id).alias("label_id"))
                  .agg(F.max(label).cast("double").alias("label")), "toxicity")
    part = -(-known.count() // TRAINING_ROWS) or 1
    picked = known.where(F.pmod(F.xxhash64("label_id"), F.lit(part)) == 0)  # bounded, so it may be broadcast
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    texts = saved(rows.join(F.broadcast(picked), F.col("id") == F.col("label_id")).select("id", "label", "text")
                  .dropDuplicates(["text", "label"]), "toxicity")
    lexicon = learn_lexicon(texts)
    train = saved(measured(texts, lexicon).select("label", array_to_vector("x").alias("features"),
                                                  (F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(4)) == 0).alias("calibrates")).coalesce(2), "toxicity")
    share = {r["calibrates"]: r["p"] for r in train.groupBy("calibrates").agg(F.avg("label").alias("p")).collect()}
    if any(share.get(k) in (None, 0.0, 1.0) for k in (True, False)):
        mean = texts.agg(F.avg("label").alias("p")).first()["p"] or 0.0
        return rows.select(F.col("id").alias(doc_id), F.lit(mean).alias("score"))
    trees = GBTClassifier(labelCol="label", maxIter=20, maxDepth=3, stepSize=0.3, minInstancesPerNode=2, seed=seed).fit(train.where("not calibrates"))
    chance = vector_to_array("probability")[1].alias("chance")
    calibration = IsotonicRegression(featuresCol="chance", labelCol="label", predictionCol="score").fit(
        trees.transform(train.where("calibrates")).select("label", chance))
    scored = trees.transform(measured(rows, lexicon).withColumn("features", array_to_vector("x"))).select("id", chance)
    return calibration.transform(scored).select(F.col("id").alias(doc_id), "score")
