"""Batch side of the ingest: verdicts, staging rows and quarantine rows from raw messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow import schemas
from docketflow.functions import payload as P


def classify(spark: SparkSession, bus: DataFrame) -> DataFrame:
    """Every message with its verdict: ``accepted`` or the first rejection reason."""
    v = P.validate_messages(spark, bus.select("message_id", "delivery_attempt", "publish_time", "payload"),
                            cleaned=False)
    return v.select("message_id", "delivery_attempt", "publish_time",
                    P.verdict(F.col("reject_reason")).alias("verdict"))


def stamp_ingestion(df: DataFrame, clock=None) -> DataFrame:
    """Add ``ingestion_timestamp``: processing time, or ``clock`` (a Column) for repeatable runs."""
    return df.withColumn("ingestion_timestamp", clock if clock is not None else F.current_timestamp())


def publish_events(events: DataFrame, ref: str = "ref", cuantia: str = "cuantia", estado: str = "estado") -> DataFrame:
    """Any table of case updates as bus messages: one UTF-8 JSON ``value`` per row."""
    from docketflow.functions.encode import case_event_json
    return events.select(case_event_json(ref, cuantia, estado).alias("value"))


def to_staging_rows(validated: DataFrame, ingestion_time=None) -> DataFrame:
    """Accepted rows in the staging schema, stamped with ``ingestion_time`` (a Column; default: now)."""
    ok, _ = P.split_rejects(validated)
    return stamp_ingestion(ok, ingestion_time).select("ref", "cuantia", "estado", "ingestion_timestamp")


def to_quarantine_rows(validated: DataFrame) -> DataFrame:
    _, bad = P.split_rejects(validated)
    return bad.select(*[f.name for f in schemas.BUS_MESSAGE.fields], F.col("reject_reason").alias("reason"))


def backfill(spark: SparkSession, bus: DataFrame, start, end) -> tuple[DataFrame, DataFrame]:
    """(staging rows, quarantine rows) for messages with ``start <= publish_time < end``.

    Each accepted row is stamped with its own publish time, so a re-run over
    the same range produces identical rows. The range is a plain filter on
    ``publish_time`` and reaches the Parquet scan (and, for an archive
    partitioned by publish date, prunes its folders).
    """
    validated = validate_range(spark, bus, start, end)
    return to_staging_rows(validated, F.col("publish_time")), to_quarantine_rows(validated)


def validate_range(spark: SparkSession, bus: DataFrame, start, end) -> DataFrame:
    """Messages with ``start <= publish_time < end``, validated."""
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    rng = bus.where((F.col("publish_time") >= lo) & (F.col("publish_time") < hi))
    return P.validate_messages(spark, rng)
