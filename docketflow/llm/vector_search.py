"""Approximate nearest neighbours: inverted lists searched by adaptive dimension scans.

Vectors are scaled to unit length, rotated at random and stored in lists around trained centres. For
each probed list, distances are summed over blocks of rotated dimensions; after every block a
hypothesis test on the partial distance abandons candidates that cannot rank among the nearest.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketflow.llm.common import saved

SAMPLE = 20_000
CELL = 4096
_BLOCK = 16
_CONFIDENCE = 2.1


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, in double precision (first by their largest component, against overflow)."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def train_centres(sample: np.ndarray, lists: int, rounds: int = 10, seed: int = 5) -> np.ndarray:
    """k-means centres of unit vectors; each has at least one vector of the sample."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.permutation(len(sample))[:lists]]
    for k in range(rounds + 1):
        near = (sample @ centres.T).argmax(1)
        used = np.unique(near)
        if k < rounds:
            total = np.zeros_like(centres)
            np.add.at(total, near, sample)
            centres = total[used] / np.maximum(np.linalg.norm(total[used], axis=1, keepdims=True), 1e-12)
    return centres[used]


def scan(queries: np.ndarray, candidates: np.ndarray, ids: np.ndarray, rotation: np.ndarray, k: int):
    """For each query the ``k`` nearest candidates found: row of query, row of candidate, cosine (double)."""
    dims = queries.shape[1]
    turned_q, turned = (queries @ rotation).astype(np.float32), (candidates @ rotation).astype(np.float32)
    columns = [np.ascontiguousarray(turned[:, d:d + _BLOCK]) for d in range(0, dims, _BLOCK)]
    order = np.argsort(ids, kind="stable")
    found = []
    for q in range(len(queries)):
        rows, scores = np.empty(0, np.int64), np.empty(0)
        for start in range(0, len(order), 1024):
            alive = order[start:start + 1024]
            limit = 2 - 2 * scores[k - 1] + 1e-5 if len(scores) >= k else np.inf
            partial = np.zeros(len(alive), np.float32)
            for b, block in enumerate(columns):
                gap = block[alive] - turned_q[q, b * _BLOCK:(b + 1) * _BLOCK]
                partial += (gap * gap).sum(1)
                seen = min(dims, (b + 1) * _BLOCK)
                bound = limit if seen == dims else limit * seen / dims * (1 + _CONFIDENCE / np.sqrt(seen)) ** 2
                keep = partial <= bound
                alive, partial = alive[keep], partial[keep]
                if not len(alive):
                    break
            if len(alive):
                rows = np.concatenate([rows, alive])
                scores = np.concatenate([scores, (candidates[alive] * queries[q]).sum(1)])
                best = np.lexsort((ids[rows], -scores))[:k]
                rows, scores = rows[best], scores[best]
        found.append((np.full(len(rows), q), rows, scores))
    return tuple(map(np.concatenate, zip(*found)))


def nearest(vectors: DataFrame, is_query, k: int = 5, probe_share: float = 0.7, vec_id: str = "vec_id",
            embedding: str = "embedding", seed: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` rows of largest cosine found for each query row.

    ``is_query`` is a condition on the input. Every row is indexed; the centres alone are trained on
    about ``SAMPLE`` rows. Each query looks into ``probe_share`` of the lists, its nearest; vectors
    without clusters need a large share for good recall, clustered ones a small one. Vectors that are null,
    empty, zero, hold null or non-finite components or have another length than most take no part.

    Equal vectors are searched once: of their rows, only the ``k + 1`` smallest ids can rank, as ties
    go to smaller ids. Large lists are cut into cells of ``CELL`` candidates by as many queries.
    """
    spark = vectors.sparkSession
    v = F.col(embedding).cast("array<double>")
    valid = (vectors.select(F.col(vec_id).cast("long").alias("id"), v.alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
             .where(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("v", lambda x: x != 0)))
    sizes = valid.groupBy(F.size("v").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if sizes is None:
        return empty
    dims = sizes["dims"]
    rows = saved(valid.where(F.size("v") == dims).withColumn("h", F.xxhash64("v")), "vectors")
    same = Window.partitionBy("h", "v").orderBy("id")
    classes = saved(rows.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1)
                    .groupBy("h", "v").agg(F.sort_array(F.collect_list("id")).alias("ids"))
                    .select(F.col("ids")[0].alias("c"), "v", "ids"), "vectors")
    asked = saved(rows.where("asks").join(classes.select("c", F.col("v").alias("w")), F.col("v") == F.col("w")).select("id", "c", "v"), "vectors")

    n = classes.count()
    part = -(-n // SAMPLE)
    sample = classes.where(F.pmod(F.xxhash64("c"), F.lit(part)) == 0).select("v").toPandas()["v"]
    sample = unit(np.stack(list(sample)) if len(sample) else np.eye(1, dims))
    centres = train_centres(sample, min(1024, max(1, round(n ** 0.5 / 2))), seed=seed)
    probes = max(k + 1, int(np.ceil(probe_share * len(centres))))
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(dims, dims)))[0]
    model = spark.sparkContext.broadcast((centres, rotation))

    def lists(wanted: int):
        def assign(batches):
            centres = model.value[0]
            for part in batches:
                if len(part):
                    close = unit(np.stack(list(part["v"]))) @ centres.T
                    part["list"] = list(np.argsort(-close, axis=1, kind="stable")[:, :wanted].astype(np.int32))
                    yield part[["c", "v", "list"]]
        return lambda df: df.select("c", "v").mapInPandas(assign, "c long, v array<double>, list array<int>").select(
            "c", "v", F.explode("list").alias("list"))

    members, searches = saved(lists(1)(classes), "lists"), saved(lists(probes)(asked.dropDuplicates(["c"])), "lists")
    cells = lambda df, name: df.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / CELL).cast("int").alias(name))
    blocks = cells(members, "mb").join(cells(searches, "qb"), "list")  # one row a list, 1024 at most
    own, other = (lambda n: F.pmod(F.xxhash64("c"), F.col(n)).cast("int")), (lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1)))
    members = members.join(F.broadcast(blocks), "list").select("c", "v", "list", own("mb").alias("m"), other("qb").alias("q"))
    searches = searches.join(F.broadcast(blocks), "list").select("c", "v", "list", own("qb").alias("q"), other("mb").alias("m"))

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(candidates):
            return pd.DataFrame({"asker": [], "found": [], "score": []})
        ids = candidates["c"].to_numpy()
        q, c, score = scan(unit(np.stack(list(queries["v"]))), unit(np.stack(list(candidates["v"]))), ids, model.value[1], k + 1)
        return pd.DataFrame({"asker": queries["c"].to_numpy()[q], "found": ids[c], "score": score})

    key = ["list", "m", "q"]
    hits = searches.groupBy(*key).cogroup(members.groupBy(*key)).applyInPandas(search, "asker long, found long, score double")
    best = Window.partitionBy("asker").orderBy(F.desc("score"), "found")
    hits = saved(hits.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1), "hits")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.select(F.col("id").alias("query_id"), F.col("c").alias("asker")).join(hits, "asker")
            .join(classes.select(F.col("c").alias("found"), F.explode("ids").alias("vec_id")), "found").where("vec_id <> query_id")
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
