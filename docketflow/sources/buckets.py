"""A versioned table split by a hash of its key, so that an update rewrites only the buckets it touches."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.sources import fs
from docketflow.sources.store import VersionedTable


class BucketedTable(VersionedTable):
    """Rows with equal ``key`` lie in the folders of one bucket; a version lists its new folders and those it keeps.

    Any ``VersionedTable`` may become one: folders that another writer added whole, such as loaded cases, are
    split into buckets by the next ``update_buckets``. Choose ``buckets`` so that one holds a few hundred MB.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int = 16):
        super().__init__(spark, root)
        self.key, self.buckets, self._column = key, buckets, f"bucket_of_{buckets}"

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def buckets_of(self, rows: DataFrame) -> set[int]:
        """The buckets that ``rows`` fall into."""
        return {r.b for r in rows.select(self.bucket().alias("b")).distinct().collect()}

    def layout(self, version: int) -> tuple[dict[str, int], list[str]]:
        """The version's folders with their bucket, and those not split into buckets (or into another number)."""
        split, whole = {}, []
        for name in self.folders(version):
            column, _, bucket = name.rpartition("/")[2].partition("=")
            if column == self._column:
                split[name] = int(bucket)
            else:
                whole.append(name)
        return split, whole

    def rows_in(self, buckets: Iterable[int], schema, version: int | None = None) -> DataFrame:
        """A version's rows in ``buckets``, by default the latest one's; only their folders, and those not split yet, are read."""
        version, wanted = self.latest_version() if version is None else version, set(buckets)
        split, whole = self.layout(version) if version is not None else ({}, [])
        return self._read([name for name, b in split.items() if b in wanted], schema).unionByName(
            self._read(whole, schema).where(self.bucket().isin(sorted(wanted))))

    def _read(self, names: list[str], schema) -> DataFrame:
        if not names:
            return self.spark.createDataFrame([], schema).limit(0)  # the optimizer drops it from unions
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{name}" for name in names])

    def _write_split(self, df: DataFrame) -> list[str]:
        attempt = self._attempt()
        rows = df.withColumn(self._column, self.bucket()).hint("rebalance", self._column)
        rows.write.mode("errorifexists").partitionBy(self._column).parquet(f"{self.root}/{attempt}")
        return [f"{attempt}/{name}" for name in fs.list_names(self.spark, f"{self.root}/{attempt}") if name.startswith(self._column)]

    def update_buckets(self, touched: set[int], build: Callable[[DataFrame, set[int]], DataFrame], schema) -> tuple[int, set[int]]:
        """Derive the next version by rewriting the buckets ``touched`` and those of rows not split yet.

        ``build`` gets their rows and numbers, and returns their new rows. All other folders are kept, unread.
        If another writer commits first, the work is done again on what it committed. Returns the new version, or
        the latest if there was nothing to do, and the buckets rewritten.
        """
        while True:
            base = self.latest_version()
            split, whole = self.layout(base) if base is not None else ({}, [])
            unsplit = self._read(whole, schema)
            buckets = touched | (self.buckets_of(unsplit) if whole and len(touched) < self.buckets else set())
            if base is not None and not buckets:
                return base, buckets
            old = [name for name, b in split.items() if b in buckets]
            kept = [name for name in split if name not in set(old)]
            rows = build(self._read(old + whole, schema), buckets)
            new = self._write_split(rows)
            if not kept and not new:
                new = [self._write(self.spark.createDataFrame([], schema))]  # a version names a folder, if only for its schema
            version = 0 if base is None else base + 1
            if fs.create_marker(self.spark, self._marker(version), "\n".join([*kept, *new])):
                return version, buckets
