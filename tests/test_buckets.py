"""Merges rewrite only the buckets they touch, and equal a merge of everything."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from docketflow import schemas
from docketflow.operators import merge as M
from docketflow.sources.buckets import BucketedTable
from docketflow.streaming.merge import MergeBatch
from tests.conftest import table_folder


def canon(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_merges_keep_untouched_folders_and_equal_one_merge(spark):
    folder = table_folder("odd")
    master = spark.read.schema(schemas.MASTER).parquet(f"{folder}/case_master.parquet")
    staging = spark.read.schema(schemas.STAGING).parquet(f"{folder}/staged_updates.parquet")
    root = tempfile.mkdtemp(prefix="docketflow-buckets-")
    table = BucketedTable(spark, f"{root}/master", "ref", 8)
    late = F.col("ref").isin([r.ref for r in master.join(staging, "ref", "left_semi").select("ref").distinct().orderBy("ref").limit(3).collect()])
    table.publish(master.where(~late))  # one whole folder: the first merge splits it
    body = MergeBatch(table.root, f"{root}/orphans", buckets=8)
    part = F.pmod(F.xxhash64("ref"), F.lit(8))  # rows of one bucket at a time
    body.merge(spark, staging.where(part == 0), 0)
    assert len(table.folders(1)) == 8
    body.merge(spark, staging.where(part == 1), 1)
    before, after = table.layout(1)[0], table.layout(2)[0]
    assert {b for name, b in after.items() if name not in before} == {1}  # seven folders are those of the last version
    body.merge(spark, staging.where(part > 1), 2)
    table.update(lambda _: master.where(late), schemas.MASTER, append=True)
    body.merge(spark, None)  # held updates of the loaded cases land without new rows
    assert canon(table.read(schemas.MASTER)) == canon(M.merge_cases(master, staging))
    orphans = BucketedTable(spark, f"{root}/orphans", "ref", 8)
    assert canon(orphans.read(schemas.STAGING)) == canon(M.unmatched_staged(staging, master))
    version = table.latest_version()
    body.merge(spark, staging.limit(0), 4)
    assert table.latest_version() == version  # nothing to do, nothing written


def test_another_writer_commits_first(spark):
    schema = "ref string, n long"
    table = BucketedTable(spark, tempfile.mkdtemp(prefix="docketflow-buckets-") + "/t", "ref", 4)
    rows = lambda *refs: spark.createDataFrame([(r, 1) for r in refs], schema)
    table.publish(rows(*"abcdefgh"))
    seen = []

    def build(old, buckets):
        seen.append(old.count())
        if len(seen) == 1:
            table.update(lambda _: rows("x", "y"), schema, append=True)
        return old.withColumn("n", F.col("n") + 1)

    table.update_buckets(set(), build, spark.createDataFrame([], schema).schema)
    assert seen == [8, 10] and table.read(schema).agg(F.sum("n")).first()[0] == 20
    table.update_buckets(set(range(4)), lambda old, _: old.limit(0), spark.createDataFrame([], schema).schema)
    assert table.read().count() == 0 and table.read().columns == ["ref", "n"]
