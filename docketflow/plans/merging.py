"""Merge jobs: fold staging into master and publish the result.

Each job writes its output as a complete new table version under the
session's checkpoint root and returns it read back, so the returned
DataFrame has a short lineage and reflects exactly what was published.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow import schemas
from docketflow.functions import history as H
from docketflow.operators import merge as M
from docketflow.plans import common
from docketflow.session import fresh_work_dir
from docketflow.sources.store import VersionedTable


def revise_master(spark: SparkSession, folder: str, change: Callable[[DataFrame], DataFrame], job: str,
                  store_root: str | None = None) -> DataFrame:
    """Publish ``change(master)`` as the next master and read it back.

    With ``store_root`` the change applies to the latest version there, so it keeps what loads, merges and repairs
    have committed; if another one is committed meanwhile, it is applied again to that. An empty store, or the
    new one that is made without ``store_root``, starts from the folder's master.
    """
    store = VersionedTable(spark, store_root or fresh_work_dir(spark, job))
    conformed = lambda master: M.conform_master(change(master))
    if store.latest_version() is None:
        version = store.publish(conformed(common.master(spark, folder)))
    else:
        _, version = store.update(conformed, schemas.MASTER)
    return store.read_version(version, schemas.MASTER)


def merge_staging_into_master(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Fold all staged updates into master and publish the new master."""
    staged = common.staging(spark, folder)
    return revise_master(spark, folder, lambda master: M.merge_cases(master, staged), "master", store_root)


def normalize_master_histories(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Sort and de-duplicate every case's histories and publish the result."""
    return revise_master(spark, folder, M.normalize_histories, "normalized-master", store_root)


def replay_master_as_of(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Master rebuilt from the base master and staging ingested up to ``as_of``.

    Default cutoff: halfway through the ingestion period of the staging log.
    """
    st = common.staging(spark, folder)
    if as_of is None:
        bounds = st.agg(F.min("ingestion_timestamp").alias("lo"), F.max("ingestion_timestamp").alias("hi")).first()
        if bounds["lo"] is None:
            as_of = "1970-01-01 00:00:00"
        else:
            as_of = bounds["lo"] + (bounds["hi"] - bounds["lo"]) / 2
    return M.replay_as_of(common.master(spark, folder), st, as_of)


def merge_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Preview of the next merge: per touched case, history sizes before and after."""
    return M.merge_impact(common.master(spark, folder), common.staging(spark, folder))


def current_states_after_merge(master: DataFrame, staging: DataFrame) -> DataFrame:
    """Each master row's latest state once staging is merged, without building the merge.

    The latest entry of a union is the greater of the latest entries of its
    parts, so staging only needs its latest entry per ref. That is found in
    two aggregations: the newest time per (ref, state), a hash aggregate that
    collapses even a very hot case to a few rows on the map side, then the
    greatest (time, state) per ref over those few rows. The result is joined
    once to master.
    """
    per_state = (staging.select("ref", F.explode("estado").alias("e"))
                        .groupBy("ref", F.col("e.estado").alias("v"))
                        .agg(F.max("e.timestamp").alias("ts")))
    staged_last = per_state.groupBy("ref").agg(F.max(F.struct("ts", "v")).alias("s_last"))
    joined = master.join(staged_last, on="ref", how="left")
    last = F.greatest(H.latest("estado", "estado"), F.col("s_last"))
    return joined.select("ref", last["v"].alias("estado"), last["ts"].alias("last_state_at"))


def cases_by_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """After merging all staged updates, the number of cases in each current state."""
    current = current_states_after_merge(common.master(spark, folder), common.staging(spark, folder))
    return current.groupBy("estado").agg(F.count(F.lit(1)).alias("n_cases"))
