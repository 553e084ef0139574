"""``foreachBatch`` targets that commit each micro-batch exactly once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from docketflow.sources.store import VersionedTable


class KeyedSnapshot:
    """Keeps a table with one row per key, replacing the rows a micro-batch updates.

    Use with ``outputMode("update")``: each micro-batch carries the new values
    of the keys it touched. Version ``epoch_id`` of the table is the previous
    version with those keys replaced, committed as a whole, so readers never
    see a half-applied batch and a replayed batch id is skipped. Keys compare
    null-safely.
    """

    def __init__(self, root: str, keys: list[str]):
        self.root = root
        self.keys = keys

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        store = VersionedTable(spark, self.root)
        if epoch_id in store.versions():
            return
        # The batch's updates are used twice; they are written once to their
        # own folder (durable, unlike a cache, if an executor is lost) and
        # read back.
        updates_path = f"{self.root}/_updates/epoch-{epoch_id:012d}-{uuid.uuid4().hex}"
        batch.write.mode("errorifexists").parquet(updates_path)
        updates = spark.read.parquet(updates_path)
        previous = store.read() if store.latest_version() is not None else None
        if previous is None:
            new = updates
        else:
            cond = None
            for k in self.keys:
                c = previous[k].eqNullSafe(updates[k])
                cond = c if cond is None else cond & c
            kept = previous.join(updates.select(*self.keys), cond, "left_anti")
            new = kept.unionByName(updates.select(*previous.columns))
        store.publish(new, version=epoch_id)

    def read(self, spark) -> DataFrame:
        return VersionedTable(spark, self.root).read()


def run_to_completion(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
