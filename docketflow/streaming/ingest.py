"""Streaming ingest: raw messages to the staging table and the quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from docketflow.functions import payload as P
from docketflow.operators import ingest as I
from docketflow.sources.store import BatchTable


def ingest_stream(spark: SparkSession, messages: DataFrame, staging: BatchTable, quarantine: BatchTable,
                  checkpoint: str, query_name: str = "ingest", available_now: bool = False,
                  processing_time: str | None = None) -> StreamingQuery:
    """Validate a message stream, append accepted rows to staging and rejects to the quarantine.

    Both tables must already exist; the stream never creates them, so the
    fixed staging schema is decided once, by whoever creates the table.
    Each micro-batch is written under its batch id: a batch replayed after a
    failure replaces its own folder and a committed one is skipped, which
    with the checkpoint gives exactly-once appends. The ingest is stateless;
    redeliveries are stored again and left to the merge.
    """
    for table in (staging, quarantine):
        if not table.exists():
            raise FileNotFoundError(f"{table.root} does not exist; create it before starting the ingest")

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        validated = P.validate_messages(batch.sparkSession, batch).persist()
        try:
            batch_id = f"{query_name}-{epoch_id:012d}"
            staging.append(I.to_staging_rows(validated), batch_id)
            quarantine.append(I.to_quarantine_rows(validated), batch_id)
        finally:
            validated.unpersist()

    writer = (messages.writeStream.queryName(query_name).foreachBatch(write_batch)
                      .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def append_staging(rows: DataFrame, staging: BatchTable, checkpoint: str, query_name: str = "append_staging",
                   available_now: bool = False) -> StreamingQuery:
    """Append a stream of rows already in the staging schema to an existing staging table.

    The table is never created here; each micro-batch is committed once under
    its batch id, so a restart from the checkpoint neither loses nor repeats rows.
    """
    if not staging.exists():
        raise FileNotFoundError(f"{staging.root} does not exist; create it before appending")

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        staging.append(batch, f"{query_name}-{epoch_id:012d}")

    writer = (rows.writeStream.queryName(query_name).foreachBatch(write_batch)
                  .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
