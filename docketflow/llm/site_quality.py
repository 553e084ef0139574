"""Document quality by hierarchical empirical Bayes over hosts and paths.

A classifier gives each document evidence of its own. Expected shares of good documents are then
estimated for each host and path, sparse ones shrunk towards the level above, and a document's
posterior combines its evidence with the share of its path.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow.llm.common import portions, saved

TRAINING_ROWS = 20_000
_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
_COMMON = _LETTERS + b" \t\n\r\x0b\x0c,.'-" + b"0123456789"


def signals(text: bytes | None) -> list[float]:
    """Measures of a text's form: symbols, capitals, repetition, word lengths and size."""
    text = text or b""
    words = text.lower().split()
    size, n = max(1, len(text)), max(1, len(words))
    letters = size - len(text.translate(None, _LETTERS))
    odd = len(text.translate(None, _COMMON)) / size
    upper = (len(text) - len(text.translate(None, _UPPER))) / max(1, letters)
    repeated = sum(map(eq, words, words[1:])) / n
    # Distinct words against what a text of this length usually holds (their number grows as a power).
    variety = len(set(words)) / n ** 0.85
    return [min(odd * 20, 3.0), float(odd > 0.02), min(upper * 3, 3.0), float(upper > 0.3), min(repeated * 10, 3.0), variety,
            float(variety < 0.5), min(len(text) / n / 10, 3.0), float(np.log10(n)), float(text.count(b"\n") / n > 0.2)]


def measured(docs: DataFrame, host, path, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``content`` (hash of the text), ``host``, ``path`` and the text's ``signals``."""
    def compute(batches):
        for part in portions(batches, "text"):
            found = [signals(t) for t in part.column("text").to_pylist()]
            kept = [part.column(c) for c in ("id", "content", "host", "path")]
            yield pa.record_batch([*kept, pa.array(found, pa.list_(pa.float64()))], names=["id", "content", "host", "path", "x"])

    rows = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("content"), F.coalesce(host, F.lit("")).alias("host"),
                       F.coalesce(path, F.lit("")).alias("path"), F.col(text).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(compute, f"id {kind}, content long, host string, path string, x array<double>")


def _logit(p):
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(p / (1 - p))


def score_quality(docs: DataFrame, labels: DataFrame, host, path, doc_id: str = "doc_id", text: str = "text",
                  label: str = "quality", keep_from: float = 0.2) -> DataFrame:
    """Per row its id and ``content`` hash, ``evidence`` (log odds), ``prior`` (of its path), ``score`` and ``keep``.

    ``host`` and ``path`` are columns of ``docs``; null counts as an empty name. The classifier learns from
    labelled rows, about ``TRAINING_ROWS`` at most, picked by hash of the id; host and path shares come from
    all documents, each leaving the document's own evidence out. Without labels of both classes there is no
    evidence and every score is 1. Null texts count as empty; repeated rows are scored alike.
    """
    rows = saved(measured(docs, host, path, doc_id, text), "quality")
    known = labels.where(F.col(label).isNotNull()).groupBy(F.col(doc_id).alias("label_id")).agg(F.max(label).cast("double").alias("label"))
    n = known.count()
    train = saved(rows.join(known.where(F.pmod(F.xxhash64("label_id"), F.lit(-(-n // TRAINING_ROWS) or 1)) == 0),
                            F.col("id") == F.col("label_id")).select("label", array_to_vector("x").alias("features")).coalesce(4), "quality")
    base = train.agg(F.avg("label").alias("p")).first()["p"]
    if base is None or base in (0.0, 1.0):
        return rows.select(F.col("id").alias(doc_id), "content", F.lit(0.0).alias("evidence"), F.lit(1.0).alias("prior"),
                           F.lit(1.0).alias("score"), F.lit(True).alias("keep"))
    model = LogisticRegression(regParam=0.001, maxIter=60).fit(train)
    p = vector_to_array("probability")[1]
    scored = saved(model.transform(rows.withColumn("features", array_to_vector("x")))
                   .select("id", "content", "host", "path", p.alias("p")), "quality")

    paths = saved(scored.groupBy("host", "path").agg(F.sum("p").alias("good"), F.count(F.lit(1)).alias("n")), "quality")
    hosts = paths.groupBy("host").agg(F.sum("good").alias("host_good"), F.sum("n").alias("host_n"))
    total = hosts.agg(F.sum("host_good").alias("good"), F.sum("host_n").alias("n"), F.count(F.lit(1)).alias("hosts"),
                      F.sum(F.col("host_good") * F.col("host_good") / F.col("host_n")).alias("squares")).first()
    if not total["n"]:
        return scored.select(F.col("id").alias(doc_id), "content", *[F.lit(0.0).alias(c) for c in ("evidence", "prior", "score")], F.lit(True).alias("keep"))
    share = total["good"] / total["n"]
    # Moments of a beta-binomial: what hosts differ by beyond chance says how far a host's own share counts.
    chance = share * (1 - share)
    between = max(total["squares"] / total["n"] - share ** 2 - chance * total["hosts"] / total["n"], 1e-6)
    strength = min(max(chance / between - 1, 1.0), 1e6)
    priors = saved(paths.join(hosts, "host").select(
        F.col("host").alias("h"), F.col("path").alias("t"), "good", "n",
        ((F.col("host_good") + strength * share) / (F.col("host_n") + strength)).alias("host_share")), "quality")
    prior = (F.col("good") - F.col("p") + strength * F.col("host_share")) / (F.col("n") - 1 + strength)
    return (scored.join(priors, (F.col("host") == F.col("h")) & (F.col("path") == F.col("t")))
            .withColumn("evidence", _logit(F.col("p")) - float(np.log(base / (1 - base)))).withColumn("prior", prior)
            .withColumn("score", 1 / (1 + F.exp(-(F.col("evidence") + _logit(F.col("prior"))))))
            .select(F.col("id").alias(doc_id), "content", "evidence", "prior", "score", (F.col("score") >= keep_from).alias("keep")))
