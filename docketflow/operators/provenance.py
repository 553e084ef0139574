"""Where the entries of master came from, and what was known of a case at any moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketflow.functions import history as H
from docketflow.functions import timeutil as TU
from docketflow.operators.merge import staged_entries

_ENTRY = ["ref", "kind", "ts", "estado", "importe"]


def entry_provenance(master: DataFrame, staging: DataFrame, accepted: DataFrame) -> DataFrame:
    """Every entry of the merged master with the staged updates and ``accepted`` bus messages that hold it.

    Rows are reduced to one per entry and message before they meet, keyed by the whole entry, so an active case
    spreads over many tasks.
    """
    def entries(rows: DataFrame, **carried) -> DataFrame:
        """The distinct entries of each row, with columns of the row."""
        states = F.transform(F.array_distinct(F.coalesce("estado", F.array())), lambda e: F.struct(
            F.lit(1).alias("kind"), e["timestamp"].alias("ts"), e["estado"].alias("estado"), F.lit(None).cast("double").alias("importe")))
        amounts = F.transform(F.array_distinct(F.coalesce("cuantia", F.array())), lambda e: F.struct(
            F.lit(2).alias("kind"), e["timestamp"].alias("ts"), F.lit(None).cast("string").alias("estado"), e["importe"].alias("importe")))
        return rows.select("ref", *[F.expr(c).alias(n) for n, c in carried.items()], F.inline(F.concat(states, amounts)))

    stored = staged_entries(master).where("kind > 0").select(*_ENTRY, F.lit(True).alias("stored"))
    staged = entries(staging, at="ingestion_timestamp").groupBy(*_ENTRY).agg(F.count(F.lit(1)).alias("n_staged"), F.min("at").alias("first_ingested"))
    sent = (entries(accepted, id="message_id", at="publish_time").groupBy(*_ENTRY, "id").agg(F.min("at").alias("at"))
            .groupBy(*_ENTRY).agg(F.count(F.lit(1)).alias("n_messages"), F.min(F.struct("at", "id")).alias("first")))
    together = stored.unionByName(staged, allowMissingColumns=True).unionByName(sent, allowMissingColumns=True)
    found = together.groupBy(*_ENTRY).agg(
        F.coalesce(F.bool_or("stored"), F.lit(False)).alias("in_master"), *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in ("n_staged", "n_messages")],
        F.min("first_ingested").alias("first_ingested"), F.min("first").alias("first"))
    return (found.where("in_master or n_staged > 0").join(master.select("ref").distinct(), "ref", "left_semi")
            .select("ref", F.when(F.col("kind") == 1, "estado").otherwise("cuantia").alias("history"), "estado", "importe", F.col("ts").alias("timestamp"),
                    "in_master", "n_staged", "first_ingested", "n_messages", F.col("first.id").alias("first_message_id"), F.col("first.at").alias("first_published")))


def case_versions(master: DataFrame, staging: DataFrame) -> DataFrame:
    """Each master row's latest state and amount over ingestion time, one row per unbroken period.

    The latest entry of a growing history is a running maximum. It is taken within each case and ingestion day,
    on top of the maximum of the days before, so that no task gathers all updates of an active case.
    """
    latest = ["s", "c"]
    moments = (staging.select("ref", F.col("ingestion_timestamp").alias("at"), H.latest("estado", "estado").alias("s"), H.latest("cuantia", "importe").alias("c"))
               .groupBy("ref", "at").agg(*[F.max(x).alias(x) for x in latest]).withColumn("day", TU.utc_date("at")))
    earlier = Window.partitionBy("ref").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("ref", "day").agg(*[F.max(x).alias(x) for x in latest]).select("ref", "day", *[F.max(x).over(earlier).alias(f"{x}0") for x in latest])
    today = Window.partitionBy("ref", "day").orderBy("at")
    so_far = moments.join(days, ["ref", "day"]).select("ref", "day", "at", *[F.greatest(F.max(x).over(today), f"{x}0").alias(x) for x in latest], *[f"{x}0" for x in latest])
    news = so_far.select("ref", "at", *latest, *[F.coalesce(F.lag(x).over(today), f"{x}0").alias(f"{x}0") for x in latest])
    news = news.where(" or ".join(f"not ({x} <=> {x}0)" for x in latest))
    steps = news.groupBy("ref").agg(F.sort_array(F.collect_list(F.struct("at", *latest))).alias("steps"))

    known = lambda at, s, c: F.struct(at.alias("at"), s["v"].alias("estado"), c["v"].alias("importe"))
    s, c, all_, begun = H.latest("estado", "estado"), H.latest("cuantia", "importe"), F.col("all"), F.col("begun")
    rows = master.select("ref", "estado", "cuantia").join(steps, "ref", "left").select("ref", "steps", s.alias("s"), c.alias("c"))
    later = F.transform("steps", lambda x: known(x["at"], F.greatest(x["s"], F.col("s")), F.greatest(x["c"], F.col("c"))))
    first = F.array(known(F.lit(None).cast("timestamp"), F.col("s"), F.col("c")))
    rows = rows.select("ref", F.when(F.col("steps").isNull(), first).otherwise(F.concat(first, later)).alias("all"))
    value = lambda x: F.struct(x["estado"], x["importe"])
    rows = rows.select("ref", F.filter(all_, lambda x, i: (i == 0) | ~value(x).eqNullSafe(value(F.get(all_, i - 1)))).alias("begun"))
    periods = F.transform(begun, lambda x, i: F.struct((i + 1).alias("version"), x["at"].alias("known_from"), F.get(begun, i + 1)["at"].alias("known_to"),
                                                       x["estado"].alias("last_estado"), x["importe"].alias("last_cuantia")))
    return rows.select("ref", F.inline(periods))
