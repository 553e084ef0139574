"""Reports and batch jobs over raw bus messages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow import schemas
from docketflow.functions import timeutil as TU
from docketflow.operators import ingest as I
from docketflow.operators import workflow as W
from docketflow.plans import common
from docketflow.session import fresh_work_dir, written_once
from docketflow.sources.store import BatchTable


def classify_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered message with its ingest verdict."""
    return I.classify(spark, common.bus(spark, folder))


def reject_counts_by_reason_of(spark: SparkSession, bus: DataFrame) -> DataFrame:
    c = I.classify(spark, bus).where(F.col("verdict") != "accepted")
    return (c.groupBy(TU.utc_date("publish_time").alias("publish_date"), F.col("verdict").alias("reason"))
             .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("message_id").alias("n_messages")))


def reject_counts_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages per publish day and reason."""
    return reject_counts_by_reason_of(spark, common.bus(spark, folder))


def redelivered_messages_of(bus: DataFrame) -> DataFrame:
    return (bus.groupBy("message_id")
               .agg(F.count(F.lit(1)).alias("n_deliveries"), F.max("delivery_attempt").alias("max_attempt"),
                    F.min("publish_time").alias("first_published"))
               .where(F.col("n_deliveries") > 1))


def redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages delivered more than once, with delivery counts."""
    return redelivered_messages_of(common.bus(spark, folder))


def backfill_staging_from_archive(spark: SparkSession, folder: str, start=None, end=None,
                                  staging_root: str | None = None,
                                  quarantine_root: str | None = None) -> DataFrame:
    """Re-run the ingest in batch over messages published in ``[start, end)``.

    Accepted rows are appended to the staging table and rejects to the
    quarantine through the same batch-keyed writer the stream uses. A re-run
    of the same range, say after a parser fix, replaces what the last one wrote. Given tables must exist (they are never created here). Defaults: the
    whole publish period, and, for a dry run, new tables under the
    checkpoint root. Returns the rows this backfill staged.
    """
    bus = common.bus(spark, folder)
    if start is None or end is None:
        b = bus.agg(F.min("publish_time").alias("lo"), F.max("publish_time").alias("hi")).first()
        start = start if start is not None else (b["lo"] or dt.datetime(1970, 1, 1))
        end = end if end is not None else ((b["hi"] or dt.datetime(1970, 1, 1)) + dt.timedelta(microseconds=1))
    work = fresh_work_dir(spark, "backfill")
    staging = (BatchTable(spark, staging_root) if staging_root
               else BatchTable.create(spark, f"{work}/staging", schemas.STAGING))
    quarantine = (BatchTable(spark, quarantine_root) if quarantine_root
                  else BatchTable.create(spark, f"{work}/quarantine", schemas.QUARANTINE))
    # Validated once and kept for both appends; a lost cached block is
    # recomputed from the archive.
    validated = I.validate_range(spark, bus, start, end).persist()
    try:
        micros = spark.range(1).select(*[F.unix_micros(F.lit(t).cast("timestamp")) for t in (start, end)]).first()
        batch_id = f"backfill-{micros[0]}-{micros[1]}"
        staging.replace(I.to_staging_rows(validated, F.col("publish_time")), batch_id)
        quarantine.replace(I.to_quarantine_rows(validated), batch_id)
    finally:
        validated.unpersist()
    return spark.read.schema(schemas.STAGING).parquet(staging.batch_path(batch_id))


def publish_case_events(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Encode every staged update as a UTF-8 JSON message, one per line, and read them back."""
    st = common.staging(spark, folder)
    path = out_path or f"{fresh_work_dir(spark, 'publish')}/messages"
    I.publish_events(st).write.mode("errorifexists").text(path)
    return spark.read.text(path)


def simulate_next_events(spark: SparkSession, folder: str, seed: int = 0, at=None, out_path: str | None = None) -> DataFrame:
    """The next coherent update of every case that can advance, to load-test the bus with realistic messages.

    ``at`` is the time of all events, by default now. The events are also written as JSON messages, one
    per line, under ``out_path``.
    """
    at = F.lit(at if at is not None else dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    events = written_once(W.draw_next_events(common.master(spark, folder), common.rules(spark, folder), int(seed), at), "next-events")
    I.publish_events(events).write.mode("errorifexists").text(out_path or f"{fresh_work_dir(spark, 'publish')}/messages")
    return events
