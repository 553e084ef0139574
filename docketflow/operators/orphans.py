"""Cases that staged updates with an unknown ref were probably meant for.

Refs one typing error apart have a text in common: one of them whole, or both without one character. Each ref is
filed under these texts, so neighbours meet in an equal join instead of comparing every pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _plain(ref):
    return F.lower(F.regexp_replace(ref, r"[\s\p{Z}\x{85}\x{1c}-\x{1f}]+", ""))


def neighbourhood(texts: DataFrame) -> DataFrame:
    """``plain`` with each text it shares with its neighbours: itself (``at`` 0), and itself without character ``c`` at ``at``."""
    p = F.col("plain")
    whole = F.array(F.struct(p.alias("shared"), F.lit(0).alias("at"), F.lit("").alias("c")))
    without = F.transform(F.sequence(F.lit(1), F.length(p)), lambda i: F.struct(
        F.concat(F.substring(p, F.lit(1), i - 1), F.substring(p, i + 1, F.length(p))).alias("shared"), i.alias("at"), F.substring(p, i, F.lit(1)).alias("c")))
    return texts.select("plain", F.inline(F.when(F.length(p) > 0, F.concat(whole, without)).otherwise(whole)))


def suggest_refs(staging: DataFrame, master: DataFrame) -> DataFrame:
    """Every staged ref without a case, with the case refs at distance 0 or 1.

    Distance 0: equal but for letter case and white space. Distance 1: one character inserted, deleted or
    replaced, or two neighbours swapped. ``n_candidates`` counts a ref's rows, ``n_rows`` its staged rows.
    """
    orphans = staging.groupBy("ref").agg(F.count(F.lit(1)).alias("n_rows")).join(master.select("ref"), "ref", "left_anti")
    orphans = orphans.withColumn("plain", _plain(F.col("ref")))
    cases = master.select(F.col("ref").alias("candidate_ref")).distinct().withColumn("near", _plain(F.col("candidate_ref")))
    one = neighbourhood(orphans.select("plain").distinct())
    other = neighbourhood(cases.select(F.col("near").alias("plain")).distinct()).toDF("near", "shared", "near_at", "near_c")
    at, near = F.col("at"), F.col("near_at")
    swapped = (at > 0) & (near > 0) & (F.abs(at - near) == 1) & (F.col("c") == F.col("near_c"))
    pairs = (one.join(other, "shared").where((at == 0) | (near == 0) | (at == near) | swapped)
             .groupBy("plain", "near").agg(F.min(F.when((at == 0) & (near == 0), 0).otherwise(1)).alias("distance")))
    found = orphans.join(pairs, "plain").join(cases, "near").select("ref", "candidate_ref", "distance", "n_rows")
    counts = found.groupBy("ref").agg(F.count(F.lit(1)).alias("n_candidates"))
    return found.join(counts, "ref").select("ref", "candidate_ref", "distance", "n_candidates", "n_rows")
