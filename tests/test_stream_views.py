"""Stateful streaming views resume from their checkpoint across a stop."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from docketflow import schemas
from docketflow.sources.store import VersionedTable
from docketflow.streaming import monitors as MON
from docketflow.streaming.sinks import run_to_completion
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark, table_folder
from docketflow.plans.sql import statements


def _run_in_two_landings(spark, make_updates, keys, table):
    folder = table_folder("odd")
    rows = spark.read.schema(schemas.STAGING).parquet(f"{folder}/{table}.parquet")
    work = tempfile.mkdtemp(prefix="docketflow-view-")
    landing = f"{work}/landing"
    half = F.pmod(F.xxhash64("ref", "ingestion_timestamp"), F.lit(2))
    for k, name in enumerate(["a", "b"]):
        rows.where(half == k).write.parquet(f"{landing}/{name}")
        stream = spark.readStream.schema(schemas.STAGING).option("recursiveFileLookup", "true").parquet(landing)
        q = MON.start_keyed_view(make_updates(stream), f"{work}/view", keys, f"{work}/checkpoint", "view",
                                 available_now=True)
        run_to_completion(q)
    return VersionedTable(spark, f"{work}/view").read()


def test_latest_state_view_resumes(spark):
    got = _run_in_two_landings(spark, MON.latest_state_updates, ["ref"], "staged_updates")
    want = rows_of_duck(duck(table_folder("odd")), statements()["streaming_latest_state"])
    assert_same_rows(rows_of_spark(got.select("ref", "last_estado", "last_state_at", "n_rows")), want)


def test_step_count_view_resumes(spark):
    got = _run_in_two_landings(spark, MON.step_count_updates, ["hour", "estado"], "staged_updates")
    want = rows_of_duck(duck(table_folder("odd")), statements()["streaming_step_counts"])
    assert_same_rows(rows_of_spark(got.select("hour", "estado", "n_entries")), want)
