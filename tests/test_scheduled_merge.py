"""The scheduled merge stream: held orphans, restarts and equality with one full merge."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from docketflow import schemas
from docketflow.operators import merge as M
from docketflow.sources.store import VersionedTable
from docketflow.streaming import merge as SM
from docketflow.streaming.sinks import run_to_completion
from tests.conftest import table_folder


def _canon(df):
    return sorted(tuple(str(x) for x in r) for r in df.select(*schemas.MASTER_COLUMNS).collect())


def test_orphans_land_after_their_case_is_loaded(spark):
    folder = table_folder("odd")
    master = spark.read.schema(schemas.MASTER).parquet(f"{folder}/case_master.parquet")
    staging = spark.read.schema(schemas.STAGING).parquet(f"{folder}/staged_updates.parquet")
    held_ref = staging.join(master, "ref", "left_semi").select("ref").orderBy("ref").first().ref
    work = tempfile.mkdtemp(prefix="docketflow-merge-")
    landing = f"{work}/landing"
    masters = VersionedTable(spark, f"{work}/master")
    masters.publish(master.where(F.col("ref") != held_ref), version=0)

    staging.where(F.pmod(F.xxhash64("ref", "ingestion_timestamp"), F.lit(2)) == 0).write.parquet(f"{landing}/a")
    staging.where(F.col("ref") == held_ref).write.parquet(f"{landing}/b")

    def run_once():
        stream = spark.readStream.schema(schemas.STAGING).option("recursiveFileLookup", "true").parquet(landing)
        q = SM.scheduled_merge(spark, stream, masters.root, f"{work}/orphans", f"{work}/checkpoint",
                               available_now=True)
        run_to_completion(q)

    run_once()
    assert masters.read(schemas.MASTER).where(F.col("ref") == held_ref).count() == 0
    # The case is loaded into the current master; its held updates land on the next trigger.
    masters.update(lambda _: master.where(F.col("ref") == held_ref), schemas.MASTER, append=True)
    staging.where(F.pmod(F.xxhash64("ref", "ingestion_timestamp"), F.lit(2)) == 1).write.parquet(f"{landing}/c")
    run_once()
    assert _canon(masters.read(schemas.MASTER)) == _canon(M.merge_cases(master, staging))


def test_merge_follows_a_staging_table_commit_log(spark):
    """Ingest into a staging table, then merge it by following its commit log."""
    from docketflow.sources.store import BatchTable
    from docketflow.sources.tables import read_stream
    from docketflow.streaming import ingest as SI
    folder = table_folder("odd")
    work = tempfile.mkdtemp(prefix="docketflow-log-")
    staging = BatchTable.create(spark, f"{work}/staging", schemas.STAGING)
    quarantine = BatchTable.create(spark, f"{work}/quarantine", schemas.QUARANTINE)
    run_to_completion(SI.ingest_stream(spark, read_stream(spark, f"{folder}/bus_messages.parquet", schemas.BUS_MESSAGE),
                                       staging, quarantine, f"{work}/ingest-ck", available_now=True))
    master = spark.read.schema(schemas.MASTER).parquet(f"{folder}/case_master.parquet")
    masters = VersionedTable(spark, f"{work}/master")
    masters.publish(master, version=0)
    run_to_completion(SM.scheduled_merge_from_table(spark, staging, masters.root, f"{work}/orphans",
                                                    f"{work}/merge-ck", available_now=True))
    assert _canon(masters.read(schemas.MASTER)) == _canon(M.merge_cases(master, staging.read()))


def test_merge_trigger_log_matches_merge_impact(spark):
    from docketflow.plans import streams
    folder = table_folder("odd")
    log = streams.merge_trigger_log(spark, folder).collect()
    master = spark.read.schema(schemas.MASTER).parquet(f"{folder}/case_master.parquet")
    staging = spark.read.schema(schemas.STAGING).parquet(f"{folder}/staged_updates.parquet")
    impact = M.merge_impact(master, staging)
    assert sum(r.staged_rows for r in log) == staging.count()
    last = max(log, key=lambda r: r.trigger)
    assert last.orphan_rows_held == M.unmatched_staged(staging, master).count()
    if len(log) == 1:
        assert last.cases_touched == impact.count()
        assert last.states_after - last.states_before == impact.agg(
            F.sum(F.col("states_after") - F.col("states_before"))).first()[0]
