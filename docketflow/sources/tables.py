"""Batch and streaming scans of the case tables.

A table lives in a folder of tables as ``<folder>/<name>.parquet``, which may
be a single Parquet file or a folder of Parquet files. Scans pass the fixed
schema where one exists, so nested columns keep their types and Catalyst can
prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow import schemas
from docketflow.sources import fs

KNOWN_SCHEMAS = {
    "case_master": schemas.MASTER,
    "staged_updates": schemas.STAGING,
    "bus_messages": schemas.BUS_MESSAGE,
    "workflow_rules": schemas.WORKFLOW_RULES,
    "case_load_rows": schemas.CASE_LOAD_ROWS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Full scan of one table, nested columns included."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan table ``name`` of a folder of tables with its fixed schema."""
    return scan_table(spark, table_path(folder, name), KNOWN_SCHEMAS.get(name))


def read_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The workflow rules table."""
    return read_table(spark, folder, "workflow_rules")


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded scan of a Parquet table: files added later are picked up.

    ``path`` may be a folder or a single file; a single file is read through
    its parent folder with a file-name filter, as the file source needs a
    folder to watch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    parent, name = posixpath.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(parent)


def read_table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_stream(spark, table_path(folder, name), KNOWN_SCHEMAS[name])


def read_event_stream(spark: SparkSession, source_format: str = "parquet",
                      options: dict[str, str] | None = None, path: str | None = None,
                      schema=schemas.BUS_MESSAGE) -> DataFrame:
    """Raw message stream with at least a binary ``payload`` column.

    ``parquet`` reads archived or landed bus messages; ``kafka`` (where the
    connector is installed) gives the same payload as its ``value`` column;
    ``text`` reads JSON lines, one message per line.
    """
    if source_format == "parquet":
        return read_stream(spark, path, schema)
    reader = spark.readStream.format(source_format).options(**(options or {}))
    df = reader.load(path) if path else reader.load()
    if source_format == "kafka":
        return df.select(
            # Offsets repeat across partitions; the high bits tell them apart.
            F.shiftleft(F.col("partition").cast("long"), 48).bitwiseOR(F.col("offset")).alias("message_id"),
            F.col("timestamp").alias("publish_time"),
            F.lit(1).alias("delivery_attempt"),
            F.col("value").alias("payload"))
    if source_format == "text":
        return df.select(
            F.lit(None).cast("bigint").alias("message_id"),
            F.current_timestamp().alias("publish_time"),
            F.lit(1).alias("delivery_attempt"),
            F.col("value").cast("binary").alias("payload"))
    return df
