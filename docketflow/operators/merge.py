"""Folding staged updates into the master table.

The merge updates matched cases only: a master row whose ``ref`` equals the
ref of at least one staged row gets, for each history, the distinct
(value, timestamp) pairs of its stored history and of all matching staged
rows, in history order. Everything else is unchanged and staged refs absent
from master add nothing. Set union makes the merge idempotent and independent
of the order and batching of staged rows, which is what makes redelivered,
late and re-sent updates harmless.

Plan, designed for hot cases (one ref may hold a large share of staging):

1. One scan of staging emits one long row per staged entry plus one "touch"
   marker per staged row.
2. ``distinct`` on (ref, entry) removes redeliveries with a map-side partial
   aggregate; its shuffle is keyed by the whole entry, so a hot ref spreads
   over many tasks.
3. ``groupBy(ref)`` collects only the distinct entries of each ref.
4. One left join to master (sort-merge, or broadcast when adaptive execution
   measures the staged side as small), then per-row sorting and duplicate
   removal of the stored plus staged entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow.functions import history as H
from docketflow.schemas import MASTER_COLUMNS

_ENTRY = "struct<kind:int,ts:timestamp,estado:string,importe:double>"


def staged_entries(staging: DataFrame, key: str = "ref") -> DataFrame:
    """Distinct staged entries as long rows ``(ref, kind, ts, estado, importe)``.

    ``kind`` 0 marks that the ref has a staged row (even one with empty
    lists), 1 is a state entry and 2 an amount entry.
    """
    touch = F.array(F.struct(F.lit(0).alias("kind"), F.lit(None).cast("timestamp").alias("ts"),
                             F.lit(None).cast("string").alias("estado"),
                             F.lit(None).cast("double").alias("importe")))
    states = F.transform(F.coalesce("estado", F.array().cast("array<struct<estado:string,timestamp:timestamp>>")),
                         lambda x: F.struct(F.lit(1).alias("kind"), x["timestamp"].alias("ts"),
                                            x["estado"].alias("estado"),
                                            F.lit(None).cast("double").alias("importe")))
    amounts = F.transform(F.coalesce("cuantia", F.array().cast("array<struct<importe:double,timestamp:timestamp>>")),
                          lambda x: F.struct(F.lit(2).alias("kind"), x["timestamp"].alias("ts"),
                                             F.lit(None).cast("string").alias("estado"),
                                             x["importe"].alias("importe")))
    long = staging.select(F.col(key).alias("ref"),
                          F.explode(F.concat(touch, states.cast(f"array<{_ENTRY}>"),
                                             amounts.cast(f"array<{_ENTRY}>"))).alias("e"))
    return long.select("ref", "e.*").distinct()


def collect_staged(staging: DataFrame, key: str = "ref") -> DataFrame:
    """One row per staged ref: its distinct staged entries, keyed and sorted.

    Columns: ref, s_estado and s_cuantia (``array<struct<ts, v>>``), touched.
    """
    entries = staged_entries(staging, key)
    return (entries.groupBy("ref").agg(
        F.sort_array(F.collect_list(F.when(F.col("kind") == 1, F.struct(
            F.col("ts"), F.col("estado").alias("v"))))).alias("s_estado"),
        F.sort_array(F.collect_list(F.when(F.col("kind") == 2, F.struct(
            F.col("ts"), F.col("importe").alias("v"))))).alias("s_cuantia"))
        .withColumn("touched", F.lit(True)))


def join_staged(master: DataFrame, grouped: DataFrame) -> DataFrame:
    """Master rows with the grouped staged entries of their ref (left join on exact ref)."""
    return master.join(grouped, on="ref", how="left")


def _merged(joined: DataFrame) -> DataFrame:
    out = H.with_normalized(joined, "estado", "__m_estado", extra=F.col("s_estado"))
    out = H.with_normalized(out, "cuantia", "__m_cuantia", extra=F.col("s_cuantia"))
    return out


def merge_cases(master: DataFrame, staging: DataFrame) -> DataFrame:
    """The new master: matched rows get merged histories, all else unchanged."""
    joined = join_staged(master, collect_staged(staging))
    out = _merged(joined)
    touched = F.col("touched").isNotNull()
    return out.select(
        "ref", "procedimiento", "juzgado",
        F.when(touched, F.col("__m_cuantia")).otherwise(F.col("cuantia")).alias("cuantia"),
        F.when(touched, F.col("__m_estado")).otherwise(F.col("estado")).alias("estado"),
        "fecha_creacion")


def merge_impact(master: DataFrame, staging: DataFrame) -> DataFrame:
    """Per touched master row: history sizes before and after the merge and whether it changes."""
    joined = master.join(collect_staged(staging), on="ref", how="inner")
    out = _merged(joined)

    def size0(c):
        return F.coalesce(F.size(c), F.lit(0)).cast("long")

    empty_s = F.array().cast("array<struct<estado:string,timestamp:timestamp>>")
    empty_c = F.array().cast("array<struct<importe:double,timestamp:timestamp>>")
    changed = ~(F.coalesce("estado", empty_s).eqNullSafe(F.col("__m_estado"))
                & F.coalesce("cuantia", empty_c).eqNullSafe(F.col("__m_cuantia")))
    return out.select(
        "ref",
        size0(F.col("estado")).alias("states_before"),
        size0(F.col("__m_estado")).alias("states_after"),
        size0(F.col("cuantia")).alias("amounts_before"),
        size0(F.col("__m_cuantia")).alias("amounts_after"),
        changed.alias("changed"))


def normalize_histories(master: DataFrame) -> DataFrame:
    """Every row's histories sorted and de-duplicated; null stays null, empty stays empty."""
    out = H.with_normalized(master, "estado", "__n_estado")
    out = H.with_normalized(out, "cuantia", "__n_cuantia")
    return out.select("ref", "procedimiento", "juzgado",
                      F.col("__n_cuantia").alias("cuantia"),
                      F.col("__n_estado").alias("estado"), "fecha_creacion")


def replay_as_of(master: DataFrame, staging: DataFrame, as_of) -> DataFrame:
    """The merge using only staged rows ingested at or before ``as_of``.

    The cutoff is a plain filter on ``ingestion_timestamp``, so it reaches the
    Parquet scan as a pushed filter (and prunes partitions when staging is
    partitioned by ingestion date).
    """
    cutoff = F.lit(as_of).cast("timestamp")
    return merge_cases(master, staging.where(F.col("ingestion_timestamp") <= cutoff))


def unmatched_staged(staging: DataFrame, master: DataFrame) -> DataFrame:
    """Staged rows whose ref is in no master row (orphans), kept for a later merge.

    The orphan refs are found on distinct refs first; the rows are then
    picked with a semi-join against that (usually small) set of refs.
    """
    orphan_refs = staging.select("ref").distinct().join(master.select("ref"), on="ref", how="left_anti")
    return staging.join(orphan_refs, on="ref", how="left_semi")


def conform_master(df: DataFrame) -> DataFrame:
    return df.select(*MASTER_COLUMNS)


def change_feed(master: DataFrame, staging: DataFrame) -> DataFrame:
    """Every history entry the merge adds to a master row, with its position in the merged history."""
    out = master.join(collect_staged(staging), on="ref", how="inner")
    for history in ("estado", "cuantia"):
        out = H.with_additions(out, history, f"s_{history}", f"__a_{history}")

    def added(history: str):
        merged = F.col(f"__a_{history}")
        placed = F.transform(merged, lambda x, i: F.struct(
            F.lit(history).alias("history"),
            (x["v"] if history == "estado" else F.lit(None).cast("string")).alias("estado"),
            (x["v"] if history == "cuantia" else F.lit(None).cast("double")).alias("importe"),
            x["ts"].alias("timestamp"), (i + 1).alias("pos"), (i + 1 == F.size(merged)).alias("is_current"), x["added"].alias("added")))
        return F.filter(placed, lambda x: x["added"])

    return (out.select("ref", F.explode(F.concat(added("estado"), added("cuantia"))).alias("e"))
            .select("ref", *[f"e.{c}" for c in ("history", "estado", "importe", "timestamp", "pos", "is_current")]))


def consolidate(master: DataFrame, repeated: DataFrame) -> DataFrame:
    """Master with one row for each of the ``repeated`` refs: all history entries, the greatest non-null attributes."""
    rows = master.join(repeated.select("ref"), "ref", "left_semi")
    whole = lambda h, v: F.array_distinct(F.flatten(F.collect_list(H.keyed(h, v))))
    joined = rows.groupBy("ref").agg(F.max("procedimiento").alias("procedimiento"), F.max("juzgado").alias("juzgado"),
                                     F.sort_array(whole("cuantia", "importe")).alias("c"), F.sort_array(whole("estado", "estado")).alias("e"),
                                     F.max("fecha_creacion").alias("fecha_creacion"))
    joined = joined.select("ref", "procedimiento", "juzgado", H.unkeyed("c", "importe").alias("cuantia"),
                           H.unkeyed("e", "estado").alias("estado"), "fecha_creacion")
    return conform_master(master.join(repeated.select("ref"), "ref", "left_anti")).unionByName(joined)
