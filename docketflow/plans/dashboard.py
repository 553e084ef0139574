"""Dashboard tables computed from the master table.

Each table is one pass over master: per-row array expressions followed by a
grouped aggregate with map-side partial aggregation, so the shuffle carries
one partial row per group and task, not one row per case.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketflow import schemas
from docketflow.functions import history as H
from docketflow.functions import timeutil as TU
from docketflow.operators import merge as M
from docketflow.operators import workflow as W
from docketflow.operators.figures import follow_master
from docketflow.plans import common
from docketflow.session import fresh_work_dir
from docketflow.sources.buckets import BucketedTable
from docketflow.sources.store import VersionedTable


def cases_by_procedure_of(master: DataFrame) -> DataFrame:
    counted = master.groupBy("procedimiento").agg(F.count(F.lit(1)).alias("n_cases"))
    # The grouped result has one row per distinct procedure value: a
    # single-partition window over it is cheap.
    return counted.select("procedimiento", "n_cases",
                          (F.col("n_cases") / F.sum("n_cases").over(Window.partitionBy())).alias("share"))


def frequent_states_of(master: DataFrame) -> DataFrame:
    entries = (master.select("procedimiento", F.explode("estado").alias("e"))
                     .groupBy("procedimiento", F.col("e.estado").alias("estado"))
                     .agg(F.count(F.lit(1)).alias("n_entries")))
    current = (master.where(F.size("estado") > 0)
                     .groupBy("procedimiento", H.latest("estado", "estado")["v"].alias("estado"))
                     .agg(F.count(F.lit(1)).alias("n_current")))
    cond = (entries["procedimiento"].eqNullSafe(current["procedimiento"])
            & entries["estado"].eqNullSafe(current["estado"]))
    joined = entries.join(current, cond, "left").select(
        entries["procedimiento"], entries["estado"], "n_entries",
        F.coalesce(current["n_current"], F.lit(0)).alias("n_current"))
    rank = F.rank().over(Window.partitionBy("procedimiento").orderBy(F.desc("n_entries")))
    return joined.select("procedimiento", "estado", "n_entries", "n_current", rank.cast("int").alias("rank"))


def court_workload_of(master: DataFrame, rules: DataFrame) -> DataFrame:
    c = W.case_states(master, rules)
    return c.groupBy("juzgado").agg(
        F.count(F.lit(1)).alias("n_cases"),
        F.count_if(F.col("status") == "open").alias("n_open"),
        F.sum(H.latest("cuantia", "importe")["v"]).alias("current_amount"))


def state_timeline_of(master: DataFrame) -> DataFrame:
    rows = H.with_positions(master.select("ref", "estado"), "estado", "steps")
    return rows.select("ref", F.explode_outer("steps").alias("s")).where(F.col("s").isNotNull()).select(
        "ref", F.col("s.pos").cast("int").alias("pos"), F.col("s.v").alias("estado"),
        F.col("s.ts").alias("entered_at"), F.col("s.next_ts").alias("left_at"))


def state_progression_of(master: DataFrame) -> DataFrame:
    reached = (master.select("procedimiento", F.explode(F.array_distinct(
                   F.col("estado.estado"))).alias("estado"))
                     .groupBy("procedimiento", "estado").agg(F.count(F.lit(1)).alias("n_reached")))
    totals = master.groupBy(F.col("procedimiento").alias("p")).agg(F.count(F.lit(1)).alias("total"))
    joined = reached.join(totals, reached["procedimiento"].eqNullSafe(totals["p"]))
    return joined.select("procedimiento", "estado", "n_reached",
                         (F.col("n_reached") / F.col("total")).alias("share"))


def step_evolution_of(master: DataFrame, grain: str = "day") -> DataFrame:
    e = master.select(F.explode("estado").alias("e")).where(F.col("e.timestamp").isNotNull())
    return (e.groupBy(TU.period_start(F.col("e.timestamp"), grain).alias("period"),
                      F.col("e.estado").alias("estado"))
             .agg(F.count(F.lit(1)).alias("n_steps")))


def case_kpis_of(master: DataFrame, rules: DataFrame) -> DataFrame:
    c = W.case_states(master, rules)
    return c.agg(
        F.count(F.lit(1)).alias("n_cases"),
        F.count_if(F.col("status") == "open").alias("n_open"),
        F.count_if(H.holds_state("Recurso")).alias("n_appealed"),
        F.sum(H.earliest("cuantia", "importe")["v"]).alias("initial_amount"),
        F.sum(H.latest("cuantia", "importe")["v"]).alias("current_amount"))


def court_state_matrix_of(master: DataFrame) -> DataFrame:
    return (master.groupBy("juzgado", H.latest("estado", "estado")["v"].alias("estado"))
                  .agg(F.count(F.lit(1)).alias("n_cases")))


# ---- registered queries -------------------------------------------------

def cases_by_procedure(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of cases by procedure type."""
    return cases_by_procedure_of(common.master(spark, folder))


def frequent_states(spark: SparkSession, folder: str) -> DataFrame:
    """Most common states per procedure, over all history and as current state, ranked."""
    return frequent_states_of(common.master(spark, folder))


def court_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Per court: cases, open cases and the sum of current claim amounts."""
    return court_workload_of(common.master(spark, folder), common.rules(spark, folder))


def state_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Each case's states as intervals from entering a state to entering the next."""
    return state_timeline_of(common.master(spark, folder))


def state_progression(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each procedure's cases that ever reached each state."""
    return state_progression_of(common.master(spark, folder))


def step_evolution(spark: SparkSession, folder: str, grain: str = "day") -> DataFrame:
    """Steps taken per calendar period (day, week or month) and state."""
    return step_evolution_of(common.master(spark, folder), grain)


def case_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """One row of headline figures."""
    return case_kpis_of(common.master(spark, folder), common.rules(spark, folder))


def court_state_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Cases per court in each current state."""
    return court_state_matrix_of(common.master(spark, folder))


# Accuracy of the quantile sketches: rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def amount_quantiles_of(master: DataFrame) -> DataFrame:
    current = F.array_max(F.filter(H.keyed("cuantia", "importe"), lambda x: x["v"].isNotNull()))["v"]
    c = master.select("procedimiento", current.alias("amount")).where(F.col("amount").isNotNull())
    g = c.groupBy("procedimiento").agg(
        F.count(F.lit(1)).alias("n_cases"),
        F.percentile_approx("amount", [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("q"))
    return g.select("procedimiento", "n_cases", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p75"))


def amount_quantiles_by_procedure(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of current claim amounts per procedure."""
    return amount_quantiles_of(common.master(spark, folder))


DASHBOARD_TABLES = ["cases_by_procedure", "frequent_states", "court_workload", "state_timeline",
                    "state_progression", "step_evolution", "case_kpis", "court_state_matrix",
                    "amount_quantiles_by_procedure"]


def refresh_dashboard(spark: SparkSession, master: DataFrame, rules: DataFrame, out_root: str) -> DataFrame:
    """Write every dashboard table computed from ``master`` under ``out_root``.

    Returns one row per table: its name, path and row count. ``out_root``
    should be new for each refresh (existing tables are never overwritten);
    dashboards switch to it once this returns.
    """
    tables = {
        "cases_by_procedure": cases_by_procedure_of(master),
        "frequent_states": frequent_states_of(master),
        "court_workload": court_workload_of(master, rules),
        "state_timeline": state_timeline_of(master),
        "state_progression": state_progression_of(master),
        "step_evolution": step_evolution_of(master),
        "case_kpis": case_kpis_of(master, rules),
        "court_state_matrix": court_state_matrix_of(master),
        "amount_quantiles_by_procedure": amount_quantiles_of(master),
    }
    written = []
    for name in DASHBOARD_TABLES:
        path = f"{out_root}/{name}"
        tables[name].write.mode("errorifexists").parquet(path)
        written.append((name, path))
    # A global count has a row for an empty table too.
    counts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(n).alias("table"), F.lit(p).alias("path"), "n_rows") for n, p in written]
    return reduce(DataFrame.unionByName, counts)


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Merge staging into master, publish the new master, then rebuild every dashboard table from it."""
    from docketflow.plans.merging import merge_staging_into_master
    work = fresh_work_dir(spark, "dashboard")
    master = merge_staging_into_master(spark, folder, store_root=f"{work}/master")
    return refresh_dashboard(spark, master, common.rules(spark, folder), f"{work}/tables")


def dashboard_changes(spark: SparkSession, folder: str, master_root: str | None = None, figures_root: str | None = None) -> DataFrame:
    """Merge staging into master and bring the stored dashboard figures along, reading only the cases that changed.

    Returns each figure that the merge changed, before and after, but for numbers of cases. With ``master_root`` the merge builds on the
    latest master there, and with ``figures_root`` the figures stored there follow it. By default both are made
    from the folder's master first.
    """
    work = fresh_work_dir(spark, "dashboard")
    masters = BucketedTable(spark, master_root or f"{work}/master", "ref")
    figures = VersionedTable(spark, figures_root or f"{work}/figures")
    rules, staged = common.rules(spark, folder), common.staging(spark, folder)
    if masters.latest_version() is None:
        masters.publish(common.master(spark, folder))
    if figures.latest_version() is None:
        follow_master(spark, figures, masters, rules)
    masters.update_buckets(masters.buckets_of(staged), lambda master, _: M.conform_master(M.merge_cases(master, staged)), schemas.MASTER)
    return follow_master(spark, figures, masters, rules).where("measure <> 'n_cases'")
