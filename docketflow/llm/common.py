"""Helpers shared by the corpus operators: table scans, intermediate tables and Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from docketflow.session import fresh_work_dir


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder that holds ``<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    Cuts the lineage: what is computed once survives lost executors, and later joins
    see plain scans, whose hot keys adaptive execution can split.
    """
    path = fresh_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def portions(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Slices of Arrow batches whose ``column`` holds about ``most_bytes`` each (one row at least)."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).to_pylist()
        start, total = 0, 0
        for i, size in enumerate(sizes):
            if total and total + (size or 0) > most_bytes:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += (size or 0) + 1
        if start < len(sizes):
            yield batch.slice(start)
