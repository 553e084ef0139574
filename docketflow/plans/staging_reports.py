"""Reports on the staging log: redeliveries, orphans, hot cases, delivery delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketflow.functions import timeutil as TU
from docketflow.plans import common

# Relative standard deviation asked of the distinct-count sketch, and the
# estimate below which a day is counted exactly instead.
DISTINCT_RSD = 0.01
EXACT_BELOW = 2_000
# Accuracy of the quantile sketches: rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def _entry_counts():
    return [F.count(F.lit(1)).alias("n_rows"),
            F.sum(F.size("estado")).cast("long").alias("n_state_entries"),
            F.sum(F.size("cuantia")).cast("long").alias("n_amount_entries")]


def staged_redeliveries_of(staging: DataFrame) -> DataFrame:
    """Refs with staged rows stored more than once (same ref and lists)."""
    per_content = staging.groupBy("ref", "cuantia", "estado").agg(F.count(F.lit(1)).alias("n"))
    per_ref = per_content.groupBy("ref").agg(F.sum("n").cast("long").alias("n_rows"),
                                             F.count(F.lit(1)).alias("n_distinct"))
    return (per_ref.withColumn("n_extra", F.col("n_rows") - F.col("n_distinct"))
                   .where(F.col("n_extra") > 0))


def orphans_of(staging: DataFrame, master: DataFrame) -> DataFrame:
    """Staged refs that match no master ref, with their row and entry counts.

    Staging is aggregated per ref first (map-side partial aggregation), so
    the anti-join sees one row per ref however hot a case is.
    """
    per_ref = staging.groupBy("ref").agg(
        *_entry_counts(),
        F.min("ingestion_timestamp").alias("first_ingested"),
        F.max("ingestion_timestamp").alias("last_ingested"))
    return per_ref.join(master.select("ref"), "ref", "left_anti")


def busiest_of(staging: DataFrame, k: int = 10) -> DataFrame:
    """The refs ranking in the top ``k`` by staged rows, ties included.

    The rank of a ref is 1 plus the number of refs with more rows. It is read
    from a histogram of row counts (one row per distinct count, a small
    table) instead of sorting every ref in one task.
    """
    per_ref = staging.groupBy("ref").agg(*_entry_counts())
    hist = per_ref.groupBy("n_rows").agg(F.count(F.lit(1)).alias("n_refs"))
    above = Window.orderBy(F.desc("n_rows")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select("n_rows", (F.coalesce(F.sum("n_refs").over(above), F.lit(0)) + 1).cast("int").alias("rank"))
    ranks = ranks.where(F.col("rank") <= k)
    return per_ref.join(ranks, "n_rows").select("ref", "n_rows", "n_state_entries", "n_amount_entries", "rank")


def _lags(staging: DataFrame) -> DataFrame:
    e = staging.select("ingestion_timestamp", F.explode("estado").alias("e")).where(F.col("e.timestamp").isNotNull())
    return e.select(TU.utc_date("ingestion_timestamp").alias("ingest_date"),
                    TU.seconds_between("ingestion_timestamp", F.col("e.timestamp")).alias("lag"))


def ingestion_lag_stats_of(staging: DataFrame, late_after: float = 3600.0) -> DataFrame:
    return _lags(staging).groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("n_entries"), F.min("lag").alias("min_lag_s"),
        F.avg("lag").alias("avg_lag_s"), F.max("lag").alias("max_lag_s"),
        F.count_if(F.col("lag") > F.lit(float(late_after))).alias("n_late"))


def ingestion_lag_quantiles_of(staging: DataFrame) -> DataFrame:
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    g = _lags(staging).groupBy("ingest_date").agg(F.count(F.lit(1)).alias("n_entries"), q.alias("q"))
    return g.select("ingest_date", "n_entries", F.col("q")[0].alias("p50_lag_s"),
                    F.col("q")[1].alias("p90_lag_s"), F.col("q")[2].alias("p99_lag_s"))


def late_updates_of(staging: DataFrame) -> DataFrame:
    """State entries overtaken by a newer event of the same case ingested earlier.

    M, the newest entry time among strictly earlier rows of the ref, combines
    a running maximum within (ref, ingestion hour) with the maximum over the
    ref's earlier hours, read from a per-(ref, hour) table of at most one
    row per hour. Splitting by hour keeps a hot case from landing in one task.
    """
    rows = staging.select(
        "ref", "ingestion_timestamp", "estado",
        TU.utc_hour_start("ingestion_timestamp").alias("hour"),
        F.unix_micros("ingestion_timestamp").alias("ing_us"),
        F.array_max(F.col("estado.timestamp")).alias("row_max"))
    within = Window.partitionBy("ref", "hour").orderBy("ing_us").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("hour_prior", F.max("row_max").over(within))
    hours = rows.groupBy("ref", "hour").agg(F.max("row_max").alias("hour_max"))
    earlier = Window.partitionBy("ref").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("ref", "hour", F.max("hour_max").over(earlier).alias("before_hour"))
    rows = rows.join(hours, ["ref", "hour"]).withColumn("m", F.greatest("hour_prior", "before_hour"))
    e = rows.select("ref", "ingestion_timestamp", "m", F.explode("estado").alias("e"))
    late = e.where(F.col("e.timestamp").isNotNull() & (F.col("m") > F.col("e.timestamp")))
    return late.select("ref", F.col("e.estado").alias("estado"), F.col("e.timestamp").alias("event_at"),
                       F.col("ingestion_timestamp").alias("ingested_at"),
                       TU.seconds_between("m", F.col("e.timestamp")).alias("overtaken_by_s"))


def changed_since_of(staging: DataFrame, master: DataFrame, since) -> DataFrame:
    cutoff = F.lit(since).cast("timestamp")
    new = staging.where(F.col("ingestion_timestamp") > cutoff)
    per_ref = new.groupBy("ref").agg(F.count(F.lit(1)).alias("n_new_rows"),
                                     F.min("ingestion_timestamp").alias("first_new_ingested"),
                                     F.max("ingestion_timestamp").alias("last_new_ingested"))
    return per_ref.join(master.select("ref"), "ref", "left_semi")


def approx_distinct_per_day_of(staging: DataFrame) -> DataFrame:
    """Distinct refs per ingestion day: a sketch for big days, an exact count for small ones.

    The sketch needs no shuffle of (day, ref) pairs; only days whose estimate
    is small are recounted exactly, which bounds that extra work.
    """
    days = staging.select(TU.utc_date("ingestion_timestamp").alias("ingest_date"), "ref")
    est = days.groupBy("ingest_date").agg(F.approx_count_distinct("ref", DISTINCT_RSD).alias("est"))
    small = est.where(F.col("est") <= EXACT_BELOW).select("ingest_date")
    exact = (days.join(small, "ingest_date", "left_semi")
                 .groupBy("ingest_date").agg(F.count_distinct("ref").alias("exact")))
    return (est.join(exact, "ingest_date", "left")
               .select("ingest_date", F.coalesce("exact", "est").cast("double").alias("est_cases")))


# ---- registered queries -------------------------------------------------

def staged_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Per case, staging rows stored more than once because messages were redelivered."""
    return staged_redeliveries_of(common.staging(spark, folder))


def orphan_staged_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Staged updates whose case is not in master yet."""
    return orphans_of(common.staging(spark, folder), common.master(spark, folder))


def busiest_cases(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top ``k`` cases by staged updates: the hot cases that dominate merge work."""
    return busiest_of(common.staging(spark, folder), k)


def ingestion_lag_stats(spark: SparkSession, folder: str, late_after: float = 3600.0) -> DataFrame:
    """Daily delivery delay of state entries and how many exceeded ``late_after`` seconds."""
    return ingestion_lag_stats_of(common.staging(spark, folder), late_after)


def ingestion_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile delivery delay per ingestion day."""
    return ingestion_lag_quantiles_of(common.staging(spark, folder))


def late_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Staged state events that arrived after a newer event of the same case."""
    return late_updates_of(common.staging(spark, folder))


def changed_cases_since(spark: SparkSession, folder: str, since=None) -> DataFrame:
    """Master cases with staged updates ingested after ``since``.

    ``since`` defaults to halfway through the ingestion period.
    """
    st = common.staging(spark, folder)
    if since is None:
        b = st.agg(F.min("ingestion_timestamp").alias("lo"), F.max("ingestion_timestamp").alias("hi")).first()
        since = "1970-01-01 00:00:00" if b["lo"] is None else b["lo"] + (b["hi"] - b["lo"]) / 2
    return changed_since_of(st, common.master(spark, folder), since)


def approx_distinct_cases_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct cases receiving staged updates per ingestion day."""
    return approx_distinct_per_day_of(common.staging(spark, folder))
