"""Continuously maintained views over the staging and message streams.

None uses a watermark: the pipeline accepts any lateness, so every late row
still updates its group. State is keyed by case, hour or (court, day), which
grows with the number of cases and the length of the period, not with the
number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docketflow.functions import history as H
from docketflow.functions import payload as P
from docketflow.functions import timeutil as TU
from docketflow.streaming.sinks import KeyedSnapshot


def latest_state_updates(staged: DataFrame) -> DataFrame:
    """Per ref: latest timestamped state entry and row count, as a streaming aggregate."""
    row_last = F.array_max(F.filter(H.keyed("estado", "estado"), lambda x: x["ts"].isNotNull()))
    return (staged.select("ref", row_last.alias("last"))
                  .groupBy("ref")
                  .agg(F.max("last").alias("last"), F.count(F.lit(1)).alias("n_rows"))
                  .select("ref", F.col("last.v").alias("last_estado"), F.col("last.ts").alias("last_state_at"),
                          "n_rows"))


def step_count_updates(staged: DataFrame) -> DataFrame:
    """Per (event hour, state): number of state entries, as a streaming aggregate."""
    e = staged.select(F.explode("estado").alias("e")).where(F.col("e.timestamp").isNotNull())
    return (e.groupBy(TU.utc_hour_start(F.col("e.timestamp")).alias("hour"), F.col("e.estado").alias("estado"))
             .agg(F.count(F.lit(1)).alias("n_entries")))


def reject_rate_updates(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """Per publish hour: rows, rejected rows and their share, as a streaming aggregate."""
    v = P.validate_messages(spark, messages.select("publish_time", "payload"), cleaned=False)
    g = (v.groupBy(TU.utc_hour_start("publish_time").alias("hour"))
          .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("reject_reason").isNotNull()).alias("n_rejected")))
    return g.withColumn("reject_share", F.col("n_rejected") / F.col("n_rows"))


def court_activity_updates(staged: DataFrame, master: DataFrame) -> DataFrame:
    """Per (court, ingestion day, ref): staged rows joined to master and their state entries.

    A stream-static inner join: each micro-batch is joined to the master
    rows of the same ref (a ref on several rows counts under each court). One
    small state row a case and day replaces a growing set of refs;
    ``court_activity`` sums them up when the view is read.
    """
    courts = master.select("ref", "juzgado")
    joined = staged.join(courts, "ref")
    return (joined.groupBy("juzgado", TU.utc_date("ingestion_timestamp").alias("ingest_date"), "ref")
                  .agg(F.count(F.lit(1)).alias("n_updates"),
                       F.sum(F.size("estado")).cast("long").alias("n_state_entries")))


def court_activity(view: DataFrame) -> DataFrame:
    """Per (court, ingestion day): staged rows, state entries and distinct cases, from the maintained view."""
    return view.groupBy("juzgado", "ingest_date").agg(
        F.sum("n_updates").alias("n_updates"), F.sum("n_state_entries").alias("n_state_entries"), F.count(F.lit(1)).alias("n_cases"))


def traffic_updates(messages: DataFrame, gap_micros: int) -> DataFrame:
    """Per stretch of ``gap_micros``: first and last publish time and row count, as a streaming aggregate.

    Rows of one stretch are never more than the gap apart, so bursts can be told from these few rows alone.
    """
    return (messages.groupBy(F.floor(F.unix_micros("publish_time") / F.lit(gap_micros)).alias("stretch"))
                    .agg(F.min("publish_time").alias("first"), F.max("publish_time").alias("last"), F.count(F.lit(1)).alias("n_rows")))


def bursts(view: DataFrame, gap_micros: int) -> DataFrame:
    """Bursts of traffic from the maintained stretches, with the silence before each.

    One task orders the stretches: a row for every ``gap`` with traffic, however many messages it had.
    """
    order = Window.orderBy("stretch")
    silence = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    rows = view.withColumn("silence", silence).withColumn("begins", F.coalesce(F.col("silence") > gap_micros, F.lit(True)))
    rows = rows.withColumn("burst", F.count_if("begins").over(order))
    return rows.groupBy("burst").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("n_rows").alias("n_rows"),
        (F.max(F.when(F.col("begins"), F.col("silence"))) / 1e6).alias("silence_before_s")).drop("burst")


def start_keyed_view(updates: DataFrame, root: str, keys: list[str], checkpoint: str,
                     query_name: str, available_now: bool = False,
                     processing_time: str | None = None) -> StreamingQuery:
    """Run a streaming aggregate in update mode into a keyed snapshot table at ``root``."""
    writer = (updates.writeStream.queryName(query_name).outputMode("update")
                     .foreachBatch(KeyedSnapshot(root, keys))
                     .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def archive_stream(messages: DataFrame, archive_root: str, checkpoint: str, available_now: bool = False,
                   query_name: str = "archive") -> StreamingQuery:
    """Store every raw message unchanged, partitioned by UTC publish date.

    The Parquet file sink records committed files in its own log, so a
    restart neither loses nor repeats rows and readers see only whole batches.
    """
    out = messages.select("message_id", "publish_time", "delivery_attempt", "payload",
                          TU.utc_date("publish_time").alias("publish_date"))
    writer = (out.writeStream.queryName(query_name).format("parquet").outputMode("append")
                 .partitionBy("publish_date")
                 .option("path", archive_root).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
