"""Streaming queries run once over all available rows, returning their output table.

Each starts its Structured Streaming job with an ``availableNow`` trigger on
fresh tables and a fresh checkpoint under the checkpoint root, waits for it
to finish and reads back what the job committed. In production the same
jobs run with a processing-time trigger.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow import schemas
from docketflow.plans import common
from docketflow.session import fresh_work_dir
from docketflow.sources.store import BatchTable, VersionedTable
from docketflow.sources.tables import read_event_stream, read_table_stream, table_path
from docketflow.streaming import ingest as SI
from docketflow.streaming import merge as SM
from docketflow.streaming import monitors as MON
from docketflow.streaming.sinks import run_to_completion


def _name(job: str) -> str:
    """A query name unique to this run, so runs in one session never clash."""
    return f"{job}_{uuid.uuid4().hex[:8]}"


def ingest_messages_to_staging(spark: SparkSession, folder: str, staging_root: str | None = None,
                               quarantine_root: str | None = None) -> DataFrame:
    """Stream the folder's bus messages into staging and quarantine; return what staging holds.

    With ``staging_root`` / ``quarantine_root`` the tables must already exist
    (the ingest never creates them). Without them, a dry run provisions two
    new empty tables under the checkpoint root first.
    """
    work = fresh_work_dir(spark, "ingest")
    staging = (BatchTable(spark, staging_root) if staging_root
               else BatchTable.create(spark, f"{work}/staging", schemas.STAGING))
    quarantine = (BatchTable(spark, quarantine_root) if quarantine_root
                  else BatchTable.create(spark, f"{work}/quarantine", schemas.QUARANTINE))
    messages = read_event_stream(spark, "parquet", path=table_path(folder, "bus_messages"))
    q = SI.ingest_stream(spark, messages, staging, quarantine, f"{work}/checkpoint", available_now=True,
                         query_name=_name("ingest"))
    run_to_completion(q)
    return staging.read()


def scheduled_merge_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the folder's staging, read as a stream, into its master; return the final master."""
    work = fresh_work_dir(spark, "scheduled-merge")
    masters = VersionedTable(spark, f"{work}/master")
    masters.publish(common.master(spark, folder), version=0)
    q = SM.scheduled_merge(spark, read_table_stream(spark, folder, "staged_updates"), masters.root,
                           f"{work}/orphans", f"{work}/checkpoint", available_now=True,
                           query_name=_name("scheduled_merge"))
    run_to_completion(q)
    return masters.read(schemas.MASTER)


def merge_trigger_log(spark: SparkSession, folder: str) -> DataFrame:
    """Run the scheduled merge over the folder's staging and return its per-trigger log."""
    work = fresh_work_dir(spark, "merge-log")
    masters = VersionedTable(spark, f"{work}/master")
    masters.publish(common.master(spark, folder), version=0)
    q = SM.scheduled_merge(spark, read_table_stream(spark, folder, "staged_updates"), masters.root,
                           f"{work}/orphans", f"{work}/checkpoint", available_now=True, log_root=f"{work}/log",
                           query_name=_name("scheduled_merge"))
    run_to_completion(q)
    return BatchTable(spark, f"{work}/log").read()


def archive_raw_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every raw message by publish date; return the archive read back."""
    work = fresh_work_dir(spark, "archive")
    q = MON.archive_stream(read_table_stream(spark, folder, "bus_messages"), f"{work}/archive",
                           f"{work}/checkpoint", available_now=True, query_name=_name("archive"))
    run_to_completion(q)
    a = spark.read.parquet(f"{work}/archive")
    return a.select("message_id", "publish_time", "delivery_attempt", "payload",
                    F.col("publish_date").cast("date").alias("publish_date"))


def _keyed(spark, updates, keys, job, work=None):
    work = work or fresh_work_dir(spark, job)
    q = MON.start_keyed_view(updates, f"{work}/view", keys, f"{work}/checkpoint", _name(job), available_now=True)
    run_to_completion(q)
    return VersionedTable(spark, f"{work}/view").read()


def streaming_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Latest staged state of every case, kept from the staging stream alone."""
    updates = MON.latest_state_updates(read_table_stream(spark, folder, "staged_updates"))
    return _keyed(spark, updates, ["ref"], "streaming_latest_state")


def streaming_step_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly state-entry counts by event time, kept from the staging stream."""
    updates = MON.step_count_updates(read_table_stream(spark, folder, "staged_updates"))
    return _keyed(spark, updates, ["hour", "estado"], "streaming_step_counts")


def reject_rate_by_hour_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Share of rejected bus messages per publish hour, kept from the message stream."""
    updates = MON.reject_rate_updates(spark, read_table_stream(spark, folder, "bus_messages"))
    return _keyed(spark, updates, ["hour"], "reject_rate_by_hour_stream")


def live_court_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Staged updates per court and ingestion day, joining the staging stream to master."""
    updates = MON.court_activity_updates(read_table_stream(spark, folder, "staged_updates"),
                                         common.master(spark, folder))
    return MON.court_activity(_keyed(spark, updates, ["juzgado", "ingest_date", "ref"], "live_court_activity"))


def bus_outages(spark: SparkSession, folder: str, gap: dt.timedelta = dt.timedelta(hours=3), job: str | None = None) -> DataFrame:
    """Bursts of bus traffic and the silences of more than ``gap`` between them, kept from the message stream.

    Late rows may lengthen a burst or join two. With ``job``, a folder of the view and its checkpoint, a later
    run goes on where the last one stopped.
    """
    micros = gap // dt.timedelta(microseconds=1)
    updates = MON.traffic_updates(read_table_stream(spark, folder, "bus_messages"), micros)
    return MON.bursts(_keyed(spark, updates, ["stretch"], "bus_outages", job), micros)
