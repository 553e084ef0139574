"""Current and past views of each case, and histories flattened into rows.

All of these are narrow: each master row is handled on its own with array
expressions, so the plans are a scan and a projection with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.functions import history as H
from docketflow.plans import common


def latest_state_of(master: DataFrame) -> DataFrame:
    last = H.latest("estado", "estado")
    return master.select("ref", last["v"].alias("last_estado"), last["ts"].alias("last_state_at"))


def latest_amount_of(master: DataFrame) -> DataFrame:
    last = H.latest("cuantia", "importe")
    return master.select("ref", last["v"].alias("last_cuantia"), last["ts"].alias("last_amount_at"))


def case_snapshot_of(master: DataFrame) -> DataFrame:
    return master.select("ref", "procedimiento",
                         H.latest("estado", "estado")["v"].alias("last_estado"),
                         H.latest("cuantia", "importe")["v"].alias("last_cuantia"))


def snapshot_as_of(master: DataFrame, at) -> DataFrame:
    """State and amount of every case as they stood at event time ``at``.

    Entries after ``at`` and entries without a timestamp are ignored; among
    the rest the greatest (timestamp, value) wins.
    """
    cutoff = F.lit(at).cast("timestamp")

    def value_at(history, value):
        upto = F.filter(H.keyed(history, value), lambda x: x["ts"].isNotNull() & (x["ts"] <= cutoff))
        return F.array_max(upto)["v"]

    return master.select("ref", "procedimiento",
                         value_at("estado", "estado").alias("estado_at"),
                         value_at("cuantia", "importe").alias("cuantia_at"))


def unnest_history(master: DataFrame, history: str) -> DataFrame:
    """One row per entry with its 1-based position in history order (a ``posexplode``)."""
    value = "estado" if history == "estado" else "importe"
    return (master.select("ref", F.posexplode(H.ordered(history, value)).alias("p", "e"))
                  .select("ref", (F.col("p") + 1).cast("int").alias("pos"),
                          F.col("e.v").alias(value), F.col("e.ts").alias("timestamp")))


# ---- registered queries -------------------------------------------------

def latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each case's current procedural state and when it was entered."""
    return latest_state_of(common.master(spark, folder))


def latest_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Each case's current claim amount and when it was set."""
    return latest_amount_of(common.master(spark, folder))


def case_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Current view of every case: procedure, latest state and latest amount."""
    return case_snapshot_of(common.master(spark, folder))


def case_snapshot_as_of(spark: SparkSession, folder: str, at=None) -> DataFrame:
    """Each case's state and amount at event time ``at`` (default: the newest state time)."""
    m = common.master(spark, folder)
    if at is None:
        at = common.latest_state_time(m)
    return snapshot_as_of(m, at)


def unnest_state_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state entry as a row with its position in time order."""
    return unnest_history(common.master(spark, folder), "estado")


def unnest_amount_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every claim-amount entry as a row with its position in time order."""
    return unnest_history(common.master(spark, folder), "cuantia")
