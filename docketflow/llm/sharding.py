"""Sharding by vector bin packing: bytes, tokens and rows are balanced jointly.

Groups of equal texts are placed whole. Each goes to the shard where the dot product of its demand
with the shard's residual capacity is highest, among the shards it fits in.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketflow.llm.common import saved

UNITS = 8192
SLOT_ROWS = 50_000
_WORD = r"[^\x20\x09-\x0D]+"


def pack(demands: np.ndarray, shards: int, slack: float = 0.002) -> np.ndarray:
    """The shard of each row of ``demands`` (one column a resource, any units), largest rows first.

    Where no shard has room in every resource, the one with the most room in the first is taken, so
    that resource stays near equal in any case.
    """
    share = demands / np.maximum(demands.sum(0), 1)
    room = np.full((shards, demands.shape[1]), 1 / shards)
    out = np.empty(len(demands), np.int64)
    for i in np.lexsort((np.arange(len(share)), -share.max(1))):
        fits = (room - share[i] >= -slack / shards).all(1)
        k = int(np.argmax(np.where(fits, room @ share[i], -np.inf) if fits.any() else room[:, 0]))
        room[k] -= share[i]
        out[i] = k
    return out


def measured(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``id``, ``size`` (UTF-8 bytes plus 8), ``tokens`` (words), ``crc`` and ``content``, the hash that groups equal texts."""
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.col(doc_id).alias("id"), (F.octet_length(body) + 8).cast("long").alias("size"),
                       F.regexp_count(body, F.lit(_WORD)).cast("long").alias("tokens"),
                       F.crc32(body).alias("crc"), F.xxhash64(body).alias("content"))


class ShardPlan:
    """Where each group of equal texts goes.

    Groups of a noticeable share are placed one by one; there are at most ``3 * UNITS`` of them. The
    others are placed by bucket of their hash, so what the planner handles is bounded at any input
    size. Only a group larger in bytes than a whole shard is split, by hash of the id.
    """

    def __init__(self, rows: DataFrame, shards: int):
        spark = rows.sparkSession
        groups = saved(rows.groupBy("content").agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"),
                                                   F.count(F.lit(1)).alias("rows")), "shard-groups")
        total = groups.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("size", "tokens", "rows")]).first()
        self.n_rows = total["rows"]
        notable = F.lit(False)
        for c in ("size", "tokens", "rows"):
            notable = notable | (F.col(c) * UNITS > total[c])
        pieces = F.when(F.col("size") * shards > total["size"], F.ceil(F.col("size") * shards / total["size"]) * 8).otherwise(1)
        groups = groups.withColumn("own", notable)
        large = groups.where("own").withColumn("pieces", pieces.cast("long")).orderBy("content").collect()
        small = (groups.where("not own").groupBy(F.pmod("content", F.lit(UNITS)).alias("bucket"))
                 .agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.sum("rows").alias("rows"))
                 .orderBy("bucket").collect())
        units = [(r["content"], r["pieces"], k, r) for r in large for k in range(r["pieces"])]
        demands = np.array([[r[c] / n for c in ("size", "tokens", "rows")] for _, n, _, r in units]
                           + [[r[c] for c in ("size", "tokens", "rows")] for r in small], float).reshape(-1, 3)
        placed = pack(demands, shards).tolist() if len(demands) else []
        own: dict[int, list[int]] = {}
        for (content, *_), k in zip(units, placed):
            own.setdefault(content, []).append(k)
        buckets = [0] * UNITS
        for r, k in zip(small, placed[len(units):]):
            buckets[r["bucket"]] = k
        self.own = spark.createDataFrame(list(own.items()), "shard_content long, shard_own array<int>")
        self.by_bucket = spark.createDataFrame(list(enumerate(buckets)), "shard_bucket long, shard_of_bucket int")

    def place(self, rows: DataFrame, content, doc_id, name: str = "shard") -> DataFrame:
        """``rows`` with the column ``name``; both tables joined have at most ``3 * UNITS`` rows."""
        kept = [F.col(f"`{c}`") for c in rows.columns if c != name]
        piece = F.get("shard_own", F.pmod(F.xxhash64(doc_id), F.size("shard_own")).cast("int"))
        return (rows.join(F.broadcast(self.own), content == F.col("shard_content"), "left")
                .join(F.broadcast(self.by_bucket), F.pmod(content, F.lit(UNITS)) == F.col("shard_bucket"), "left")
                .select(*kept, F.coalesce(piece, "shard_of_bucket").alias(name)))


def assign_shards(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its id, ``size``, ``crc``, ``shard`` and ``slot``, its place within the shard (gapless from 0).

    A null text counts as empty; repeated rows are equal texts and stay together; an empty table gives
    an empty result. Slots are numbered within parts of about ``SLOT_ROWS`` rows.
    """
    rows = saved(measured(docs, doc_id, text), "shard-rows")
    plan = ShardPlan(rows, shards)
    parts = plan.n_rows // (shards * SLOT_ROWS) + 1
    placed = saved(plan.place(rows, F.col("content"), F.col("id"))
                   .withColumn("part", F.pmod(F.xxhash64("id", "content"), F.lit(parts))), "shard-rows")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id", "content"))
    return (placed.withColumn("within", within).join(offsets, ["shard", "part"])
            .select(F.col("id").alias(doc_id), "size", "crc", "shard", (F.col("offset") + F.col("within") - 1).alias("slot")))


def with_shard(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the column ``shard`` (replaced if present); texts are not shuffled."""
    plan = ShardPlan(saved(measured(docs, doc_id, text), "shard-rows"), shards)
    return plan.place(docs, F.xxhash64(F.coalesce(F.col(text), F.lit(""))), F.col(doc_id))
