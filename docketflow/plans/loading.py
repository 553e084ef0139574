"""Bulk load of new cases into a master table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from docketflow import schemas
from docketflow.operators import loader as L
from docketflow.operators import merge as M
from docketflow.plans import common
from docketflow.session import fresh_work_dir
from docketflow.sources import fs
from docketflow.sources.store import VersionedTable
from docketflow.sources.tables import read_table


def load_cases(spark: SparkSession, lines: DataFrame, master_root: str, work_dir: str) -> DataFrame:
    """Load JSON case lines into the master store at ``master_root``.

    Checks that master exists, decides every line's status against the
    current master, writes the statuses once (so the report and the load
    agree) and commits a new master version with the loaded lines, which keeps
    the files of the old one. If master changes meanwhile, the lines are judged
    again. Returns ``line_no, ref, status``.
    """
    store = VersionedTable(spark, master_root)
    if store.latest_version() is None:
        raise FileNotFoundError(f"no master table under {master_root}; create it before loading")
    written = []

    def judged(master: DataFrame) -> DataFrame:
        written.append(f"{work_dir}/line_status-{uuid.uuid4().hex}")
        L.line_statuses(spark, lines, master).write.mode("errorifexists").parquet(written[-1])
        return L.loaded_rows(spark.read.parquet(written[-1]))

    store.update(judged, schemas.MASTER, append=True)
    return spark.read.parquet(written[-1]).select("line_no", "ref", "status")


def load_cases_and_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Load the folder's case lines into master, then merge all of staging; returns the new master.

    Updates held for the loaded cases land at once, however long ago they were staged.
    """
    work = fresh_work_dir(spark, "load-merge")
    store = VersionedTable(spark, f"{work}/master")
    store.publish(common.master(spark, folder))
    load_cases(spark, read_table(spark, folder, "case_load_rows"), store.root, work)
    _, version = store.update(lambda master: M.conform_master(M.merge_cases(master, common.staging(spark, folder))), schemas.MASTER)
    return store.read_version(version, schemas.MASTER)


def load_new_cases(spark: SparkSession, folder: str, master_root: str | None = None) -> DataFrame:
    """Bulk-load the folder's case lines into master and report a status per line.

    Without ``master_root``, the folder's master is first published as the
    initial version of a new master store under the checkpoint root.
    """
    work = fresh_work_dir(spark, "load")
    if master_root is None:
        master_root = f"{work}/master"
        VersionedTable(spark, master_root).publish(common.master(spark, folder))
    elif not fs.exists(spark, master_root):
        raise FileNotFoundError(master_root)
    return load_cases(spark, read_table(spark, folder, "case_load_rows"), master_root, work)
