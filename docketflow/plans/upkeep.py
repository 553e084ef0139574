"""Upkeep of master: look a case up, repair repeated refs, follow changes and reconcile with the bus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow import schemas
from docketflow.functions import history as H
from docketflow.functions import payload as P
from docketflow.operators import ingest as I
from docketflow.operators import merge as M
from docketflow.operators import standardize as S
from docketflow.operators import workflow as W
from docketflow.plans import common
from docketflow.plans.dashboard import refresh_dashboard
from docketflow.plans.merging import revise_master
from docketflow.plans.quality import repeated_refs
from docketflow.session import fresh_work_dir
from docketflow.sources.store import BatchTable


def case_history_lookup(spark: SparkSession, folder: str, ref: str = "b29f54d6") -> DataFrame:
    """One case: attributes, status, full timelines and the staged entries still waiting for the merge.

    The filter on ``ref`` reaches both Parquet scans. A case found only in staging has all its entries pending.
    """
    own = F.col("ref") == ref
    stored = W.case_states(common.master(spark, folder).where(own), common.rules(spark, folder))
    found = (stored.select("ref", "procedimiento", "juzgado", "status", "estado", "cuantia")
             .join(M.collect_staged(common.staging(spark, folder).where(own)), "ref", "full"))
    for history in ("estado", "cuantia"):
        found = H.with_additions(found, history, f"s_{history}", f"__a_{history}")

    def lists(history: str, value: str):
        entries = F.col(f"__a_{history}")
        return [H.unkeyed(F.filter(entries, keep), value) for keep in (lambda x: ~x["added"], lambda x: x["added"])]

    (estado, next_estado), (cuantia, next_cuantia) = lists("estado", "estado"), lists("cuantia", "importe")
    return found.select("ref", "procedimiento", "juzgado", "status", estado.alias("estado"), cuantia.alias("cuantia"),
                        next_estado.alias("pending_estado"), next_cuantia.alias("pending_cuantia"))


def consolidate_duplicate_cases(spark: SparkSession, folder: str, report_path: str | None = None,
                                store_root: str | None = None) -> DataFrame:
    """Master with one row a ref, losing no history entry; published as the next master.

    Refs whose rows disagree on procedure, court or creation time are listed with all values under ``report_path``.
    """
    values = {c: F.sort_array(F.collect_set(c)).alias(c) for c in ("procedimiento", "juzgado", "fecha_creacion")}
    judged = []

    def change(master: DataFrame) -> DataFrame:
        judged[:] = [master, repeated_refs(master)]
        return M.consolidate(*judged)

    new = revise_master(spark, folder, change, "consolidated", store_root)
    master, repeated = judged
    (master.join(repeated.select("ref"), "ref", "left_semi").groupBy("ref").agg(*values.values())
     .where(" or ".join(f"size({c}) > 1" for c in values)).write.parquet(report_path or fresh_work_dir(spark, "disagreements")))
    return new


def standardize_case_texts(spark: SparkSession, folder: str, report_path: str | None = None,
                           store_root: str | None = None) -> DataFrame:
    """Master with misspelt procedures, courts and states repaired; published as the next master.

    Texts that match no standard name are counted per column under ``report_path``.
    """
    rules = common.rules(spark, folder)
    repaired = revise_master(spark, folder, lambda master: S.standardize(master, rules), "standardized", store_root)
    S.unmatched_texts(repaired, rules).write.parquet(report_path or fresh_work_dir(spark, "unmatched"))
    return repaired


def master_change_feed(spark: SparkSession, folder: str, log_root: str | None = None, merge_id: str = "next") -> DataFrame:
    """Every entry the next merge adds to master, appended once to a change log under ``merge_id``."""
    root = log_root or f"{fresh_work_dir(spark, 'changes')}/log"
    changes = M.change_feed(common.master(spark, folder), common.staging(spark, folder))
    log = BatchTable.create(spark, root, changes.schema)
    log.append(changes, merge_id)
    return spark.read.schema(log.schema()).parquet(log.batch_path(merge_id))


def reconcile_messages_with_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Entries that only accepted messages or only staging holds."""
    accepted, _ = P.split_rejects(P.validate_messages(spark, common.bus(spark, folder)))
    sides = [M.staged_entries(rows).withColumn("side", F.lit(side)) for side, rows in
             (("bus", accepted), ("staging", common.staging(spark, folder)))]
    value = F.when(F.col("kind") == 1, F.col("estado").isNotNull()).when(F.col("kind") == 2, F.col("importe").isNotNull())
    return (sides[0].unionByName(sides[1]).where(value & F.col("ts").isNotNull())
            .groupBy("ref", F.when(F.col("kind") == 1, "estado").otherwise("cuantia").alias("history"), "estado", "importe",
                     F.col("ts").alias("timestamp"))
            .agg(F.min("side").alias("found_in"), F.max("side").alias("other")).where("found_in = other").drop("other"))


def refresh_master_from_messages(spark: SparkSession, folder: str, staging_root: str | None = None, quarantine_root: str | None = None,
                                 store_root: str | None = None, batch_id: str = "messages") -> DataFrame:
    """The whole flow once: clean all messages, append them to staging, merge, and rebuild the dashboards.

    The messages join the existing tables ``staging_root`` and ``quarantine_root`` as batch ``batch_id``, once however
    often the flow runs, and the merge builds on the latest master of ``store_root``. Without these, new tables are
    made beside a new master, staging from the folder's. Returns the new master.
    """
    work = fresh_work_dir(spark, "refresh")
    staging = BatchTable(spark, staging_root) if staging_root else BatchTable.create(spark, f"{work}/staging", schemas.STAGING)
    quarantine = BatchTable(spark, quarantine_root) if quarantine_root else BatchTable.create(spark, f"{work}/quarantine", schemas.QUARANTINE)
    if not staging_root:
        staging.append(common.staging(spark, folder), "staged-before")
    validated = P.validate_messages(spark, common.bus(spark, folder)).persist()
    try:
        staging.append(I.to_staging_rows(validated), batch_id)
        quarantine.append(I.to_quarantine_rows(validated), batch_id)
    finally:
        validated.unpersist()
    staged = staging.read()
    master = revise_master(spark, folder, lambda master: M.merge_cases(master, staged), "refreshed", store_root)
    refresh_dashboard(spark, master, common.rules(spark, folder), f"{work}/dashboard")
    return master
