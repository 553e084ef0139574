"""The scheduled merge: staging read as a stream, folded into master every trigger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from docketflow import schemas
from docketflow.operators import merge as M
from docketflow.sources.buckets import BucketedTable
from docketflow.sources.store import BatchTable, VersionedTable

MERGE_INTERVAL = "3 hours"

MERGE_LOG = T.StructType([
    T.StructField("trigger", T.LongType()),
    T.StructField("staged_rows", T.LongType()),
    T.StructField("cases_touched", T.LongType()),
    T.StructField("states_before", T.LongType()),
    T.StructField("states_after", T.LongType()),
    T.StructField("amounts_before", T.LongType()),
    T.StructField("amounts_after", T.LongType()),
    T.StructField("cases_changed", T.LongType()),
    T.StructField("orphan_rows_held", T.LongType()),
])


def trigger_summary(master: DataFrame, staged: DataFrame, held: DataFrame, trigger: int) -> DataFrame:
    """One row describing a merge trigger: rows read, cases touched, entries added, orphans held.

    The per-case merge impact, the staged rows and the held orphans are
    stacked into one table and summarised by a single global aggregation.
    """
    long = F.lit(None).cast("long")
    impact = M.merge_impact(master, staged).select(
        F.lit("impact").alias("src"), "states_before", "states_after", "amounts_before", "amounts_after",
        "changed")
    rows = staged.select(F.lit("staged").alias("src"), long.alias("states_before"), long.alias("states_after"),
                         long.alias("amounts_before"), long.alias("amounts_after"),
                         F.lit(None).cast("boolean").alias("changed"))
    kept = held.select(F.lit("held").alias("src"), long.alias("states_before"), long.alias("states_after"),
                       long.alias("amounts_before"), long.alias("amounts_after"),
                       F.lit(None).cast("boolean").alias("changed"))
    src = F.col("src")
    return impact.unionByName(rows).unionByName(kept).agg(
        F.lit(trigger).cast("long").alias("trigger"),
        F.count_if(src == "staged").alias("staged_rows"),
        F.count_if(src == "impact").alias("cases_touched"),
        F.coalesce(F.sum("states_before"), F.lit(0)).cast("long").alias("states_before"),
        F.coalesce(F.sum("states_after"), F.lit(0)).cast("long").alias("states_after"),
        F.coalesce(F.sum("amounts_before"), F.lit(0)).cast("long").alias("amounts_before"),
        F.coalesce(F.sum("amounts_after"), F.lit(0)).cast("long").alias("amounts_after"),
        F.count_if(F.col("changed")).alias("cases_changed"),
        F.count_if(src == "held").alias("orphan_rows_held"))


class MergeBatch:
    """``foreachBatch`` body: fold new staged rows (and held orphans) into master.

    Master is split into ``buckets`` by ref. A trigger reads and rewrites only those that its staged rows fall
    into, and those of cases loaded since the last merge; all other folders stay as they are. Master may have
    other writers (loads, repairs, a second merge): each merge builds on the latest version and starts over if
    another one is committed first. Staged rows whose ref is not in master yet are kept in the orphan table,
    split alike, and offered again whenever their bucket is merged, so they land once their case is loaded.
    Master is published before the orphans it took in are let go, so after a crash the replayed batch merges
    the same rows again, which by set union changes nothing.
    """

    def __init__(self, master_root: str, orphan_root: str, log_root: str | None = None, buckets: int = 16):
        self.master_root = master_root
        self.orphan_root = orphan_root
        self.log_root = log_root
        self.buckets = buckets

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        self.merge(batch.sparkSession, batch, epoch_id)

    def merge(self, spark: SparkSession, batch: DataFrame | None, epoch_id: int | None = None) -> None:
        """Fold the staged rows ``batch``, if any, into master, with the held orphans of the same buckets."""
        masters = BucketedTable(spark, self.master_root, "ref", self.buckets)
        orphans = BucketedTable(spark, self.orphan_root, "ref", self.buckets)
        new = batch.select(*schemas.STAGING_COLUMNS).persist() if batch is not None else spark.createDataFrame([], schemas.STAGING).limit(0)

        def staged(buckets: set[int]) -> DataFrame:
            return new.unionByName(orphans.rows_in(buckets, schemas.STAGING))

        def merged(master: DataFrame, buckets: set[int]) -> DataFrame:
            if self.log_root is not None and epoch_id is not None:
                # Logged before the merge shows: a replayed trigger finds its row already there.
                others = orphans.rows_in(set(range(self.buckets)) - buckets, schemas.STAGING)
                held = M.unmatched_staged(staged(buckets), master).unionByName(others)
                log = BatchTable.create(spark, self.log_root, MERGE_LOG)
                log.append(trigger_summary(master, staged(buckets), held, epoch_id), f"trigger-{epoch_id:012d}")
            return M.conform_master(M.merge_cases(master, staged(buckets)))

        try:
            touched = masters.buckets_of(new) if batch is not None else set()
            version, touched = masters.update_buckets(touched, merged, schemas.MASTER)
            known = masters.rows_in(touched, schemas.MASTER, version)
            orphans.update_buckets(touched, lambda held, _: M.unmatched_staged(held.unionByName(new), known), schemas.STAGING)
        finally:
            if batch is not None:
                new.unpersist()


def merge_held(spark: SparkSession, master_root: str, orphan_root: str) -> None:
    """Merge the held orphans now, without waiting for new staged rows: run it after loading cases.

    The stream's trigger does the same, but only runs when rows arrive. Do not
    run both at the same moment, as either replaces the orphan table.
    """
    MergeBatch(master_root, orphan_root).merge(spark, None)


def scheduled_merge(spark: SparkSession, staged_stream: DataFrame, master_root: str, orphan_root: str,
                    checkpoint: str, interval: str = MERGE_INTERVAL, available_now: bool = False,
                    query_name: str = "scheduled_merge", log_root: str | None = None) -> StreamingQuery:
    """Start the merge stream: every ``interval`` (default 3 hours), or once over all rows.

    ``master_root`` must hold a committed master version to start from. With
    ``log_root``, every trigger also appends one summary row to that table.
    """
    if VersionedTable(spark, master_root).latest_version() is None:
        raise FileNotFoundError(f"no master version under {master_root}")
    writer = (staged_stream.writeStream.queryName(query_name)
                           .foreachBatch(MergeBatch(master_root, orphan_root, log_root))
                           .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def scheduled_merge_from_table(spark: SparkSession, staging: BatchTable, master_root: str, orphan_root: str,
                               checkpoint: str, interval: str = MERGE_INTERVAL, available_now: bool = False,
                               query_name: str = "scheduled_merge", log_root: str | None = None) -> StreamingQuery:
    """The merge stream over a ``BatchTable`` staging: follows its commit log.

    Each trigger receives the commit markers created since the last one (a
    text file stream over the table's ``_log``), reads exactly those
    committed batch folders and merges them. Uncommitted attempts are never
    read, and the checkpoint records which markers were consumed.
    """
    if VersionedTable(spark, master_root).latest_version() is None:
        raise FileNotFoundError(f"no master version under {master_root}")
    body = MergeBatch(master_root, orphan_root, log_root)

    def merge_committed(markers: DataFrame, epoch_id: int) -> None:
        # Only the folder names of the batches committed since the last
        # trigger come to the Spark driver; the rows stay on the executors.
        folders = sorted({r.value.strip() for r in markers.collect()})
        body.merge(spark, staging.read_folders(folders), epoch_id)

    writer = (spark.readStream.text(staging.log_path).writeStream.queryName(query_name)
                   .foreachBatch(merge_committed).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
