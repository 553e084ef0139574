"""Tables that are replaced or appended to only by complete, committed writes.

Plain Parquet folders have no transactions, so every write goes to a fresh
attempt folder and becomes visible only when a small marker file naming
that folder is created; creating a file that must not exist is atomic on
the file systems Spark uses, so exactly one attempt commits. Nothing is
ever overwritten or deleted: an attempt that failed half-way is simply
never named by a marker.

* ``VersionedTable``: each new state of a table (such as master after a
  merge) is a numbered version. Readers take the newest committed version.
  Writers that derive a version from the latest do so through ``update``,
  which starts over if another writer commits in between.
* ``BatchTable``: an append-only table (staging, quarantine) made of one
  committed folder per write batch, keyed by a caller-chosen id, so a
  replayed micro-batch or a re-run backfill adds nothing twice. Its commit
  markers live in ``_log/`` (one small text file per batch, naming the
  batch's folder), so consumers can follow the table as a stream of newly
  committed folders with Spark's text file source (``log_path``).
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from docketflow.sources import fs

_COMMITTED = ".committed"
_TABLE_MARKER = "_batch_table"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _marker(self, version: int) -> str:
        return f"{self.root}/v={version:012d}{_COMMITTED}"

    def versions(self) -> list[int]:
        out = []
        for name in fs.list_names(self.spark, self.root):
            if name.startswith("v=") and name.endswith(_COMMITTED):
                out.append(int(name[2:-len(_COMMITTED)]))
        return sorted(out)

    def folders(self, version: int) -> list[str]:
        """Names of the folders that together hold committed ``version``."""
        return fs.read_text(self.spark, self._marker(version)).split()

    def latest_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def _attempt(self) -> str:
        """The name of a folder that no writer has used."""
        return f"data-{uuid.uuid4().hex}"

    def _write(self, df: DataFrame) -> str:
        attempt = self._attempt()
        df.write.mode("errorifexists").parquet(f"{self.root}/{attempt}")
        return attempt

    def publish(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as the complete content of a new version; returns its number.

        A given ``version`` that is already committed is left as it is. Without
        one, the next free number is taken, whoever else is publishing.
        """
        if version is not None:
            if not fs.exists(self.spark, self._marker(version)):
                fs.create_marker(self.spark, self._marker(version), self._write(df))
            return version
        attempt = self._write(df)
        while True:
            latest = self.latest_version()
            version = 0 if latest is None else latest + 1
            if fs.create_marker(self.spark, self._marker(version), attempt):
                return version

    def update(self, build: Callable[[DataFrame], DataFrame], schema=None, append: bool = False) -> tuple[int, int]:
        """Derive the next version from the latest: ``build`` gets its rows and returns the new ones.

        With ``append`` the new rows join the latest version's, whose files are
        kept. If another writer commits first, the work is done again on what
        it committed, so no update is lost. Returns the version built on and
        the new one.
        """
        while True:
            base = self.latest_version()
            if base is None:
                raise FileNotFoundError(f"no committed version under {self.root}")
            attempt = self._write(build(self.read_version(base, schema)))
            kept = self.folders(base) if append else []
            if fs.create_marker(self.spark, self._marker(base + 1), "\n".join([*kept, attempt])):
                return base, base + 1

    def difference(self, old: int, new: int, schema) -> tuple[DataFrame, DataFrame]:
        """Rows of the folders that only version ``old`` has, and of those that only ``new`` has.

        Rows in both are the unchanged ones of rewritten folders; folders that both versions share are not read.
        """
        one, other = self.folders(old), self.folders(new)
        only = lambda names, without: [f"{self.root}/{n}" for n in names if n not in without]
        read = lambda paths: self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema).limit(0)
        return read(only(one, set(other))), read(only(other, set(one)))

    def read_version(self, version: int, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*[f"{self.root}/{name}" for name in self.folders(version)])

    def read(self, schema=None) -> DataFrame:
        v = self.latest_version()
        if v is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.read_version(v, schema)


class BatchTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @staticmethod
    def create(spark: SparkSession, root: str, schema) -> "BatchTable":
        """Create an empty table with a fixed schema (an administrative step)."""
        table = BatchTable(spark, root)
        if not table.exists():
            fs.mkdirs(spark, table.log_path)
            fs.create_marker(spark, f"{table.root}/{_TABLE_MARKER}", schema.json())
        return table

    def exists(self) -> bool:
        return fs.exists(self.spark, f"{self.root}/{_TABLE_MARKER}")

    def schema(self):
        from pyspark.sql.types import StructType
        return StructType.fromJson(json.loads(fs.read_text(self.spark, f"{self.root}/{_TABLE_MARKER}")))

    @property
    def log_path(self) -> str:
        """Folder of commit markers: each file's text is a committed batch folder under ``root``."""
        return f"{self.root}/_log"

    def _marker(self, batch_id: str) -> str:
        return f"{self.log_path}/batch-{batch_id}"

    def _markers(self) -> dict[str, str]:
        """The newest commit marker of each batch id; a replaced batch has one for each revision."""
        names = [n for n in fs.list_names(self.spark, self.log_path) if n.startswith("batch-")]
        return {n.partition("~")[0]: n for n in sorted(names)}

    def _folder(self, marker: str) -> str:
        return f"{self.root}/{fs.read_text(self.spark, f'{self.log_path}/{marker}').strip()}"

    def batch_path(self, batch_id: str) -> str:
        """Folder holding committed batch ``batch_id``."""
        return self._folder(self._markers()[f"batch-{batch_id}"])

    def committed_batches(self) -> list[str]:
        """Folders of all committed batches, each once."""
        return list(dict.fromkeys(map(self._folder, self._markers().values())))

    def read_folders(self, folders: list[str]) -> DataFrame:
        """Rows of the given committed batch folders (names relative to ``root``)."""
        schema = self.schema()
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{f}" for f in folders])

    def append(self, df: DataFrame, batch_id: str) -> bool:
        """Append ``df`` as batch ``batch_id``; returns False if that batch was already committed."""
        if not self.exists():
            raise FileNotFoundError(f"{self.root} is not an existing table; create it first")
        if fs.exists(self.spark, self._marker(batch_id)):
            return False
        return fs.create_marker(self.spark, self._marker(batch_id), self._write(df, batch_id))

    def replace(self, df: DataFrame, batch_id: str) -> None:
        """Commit ``df`` as batch ``batch_id``, in place of what that batch held so far.

        The earlier rows stay on disk, but readers no longer see them.
        """
        if self.append(df, batch_id):
            return
        attempt = self._write(df, batch_id)
        while True:
            revision = int(self._markers()[f"batch-{batch_id}"].partition("~")[2] or 0) + 1
            if fs.create_marker(self.spark, f"{self._marker(batch_id)}~{revision:06d}", attempt):
                return

    def _write(self, df: DataFrame, batch_id: str) -> str:
        attempt = f"data/batch-{batch_id}-{uuid.uuid4().hex}"
        df.select(*[f.name for f in self.schema().fields]).write.mode("errorifexists").parquet(f"{self.root}/{attempt}")
        return attempt

    def compact_into(self, new_root: str, files: int | None = None) -> "BatchTable":
        """Copy every committed row into a new table as one batch of fewer, larger files.

        Frequent micro-batches leave many small folders and commit markers;
        readers and writers switch to the compacted table once this returns. It
        knows the ids of all batches, so replaying one adds nothing. The source
        table is left as it is.
        """
        target = BatchTable.create(self.spark, new_root, self.schema())
        markers, rows = self._markers(), self.read()
        target.append(rows.repartition(files) if files else rows, "compacted")
        folder = fs.read_text(self.spark, target._marker("compacted"))
        for marker in markers:
            fs.create_marker(self.spark, f"{target.log_path}/{marker}", folder)
        return target

    def read(self) -> DataFrame:
        schema = self.schema()
        paths = self.committed_batches()
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
