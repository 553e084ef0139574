"""Connected components of a graph of linked keys, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links(a, b)`` that has a partner.

    Each round hangs every node's larger neighbours, then its smaller ones, on the smallest node it
    knows, until nothing changes; the rounds needed grow with the logarithm of the longest chain.
    Links and minima are written between steps, so a hub's many rows meet in joins that adaptive
    execution can split. Loops and nulls are ignored.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while before != (now := edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()) and now[0]:
        before = now
        both = edges.union(edges.select("v", "u"))
        low = saved(both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("k"), F.least("u", "m").alias("m")), "links")
        larger = saved(edges.join(low, F.col("v") == F.col("k")).select("u", F.col("m").alias("v")).distinct(), "links")
        low = saved(larger.groupBy("u").agg(F.min("v").alias("m")).withColumnRenamed("u", "k"), "links")
        smaller = larger.join(low, F.col("u") == F.col("k")).where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = saved(smaller.union(low.select("k", "m")).distinct(), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())
