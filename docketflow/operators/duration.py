"""Case-duration prediction from closed cases.

Model: the remaining time to closing depends on where a case stands. From
every closed case and every timestamped entry up to its closing, the
training set takes (flow, state at that entry, days from the entry to
closing); the model is the median of those days per (flow, state), with the
flow's median as fallback. A case's predicted total duration is its elapsed
time (opening to the cut entry) plus the median remaining time from the
state at the cut, and never less than the time already elapsed.

Everything is grouped aggregation and equi-joins; cross-validation trains
all folds in one pass by sending each training row to the folds it trains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketflow.functions import timeutil as TU
from docketflow.operators import workflow as W
from docketflow.session import written_once

QUANTILE_ACCURACY = 10_000


def timelines(master: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows with ``flow``, ``status``, ``opened_at``, ``closed_at`` and ``steps``.

    ``steps`` are the timestamped state entries in history order as
    ``struct(ts, v)``.
    """
    c = W.case_states(master, rules)
    steps = F.sort_array(F.transform(F.filter("estado", lambda x: x["timestamp"].isNotNull()),
                                     lambda x: F.struct(x["timestamp"].alias("ts"), x["estado"].alias("v"))))
    return (c.withColumn("steps", F.coalesce(steps, F.array().cast("array<struct<ts:timestamp,v:string>>")))
             .withColumn("opened_at", W.opening_time())
             .withColumn("closed_at", W.closing_time()))


def training_points(closed: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """(keys, flow, state, remaining_days) for every entry of a closed case up to its closing."""
    keys = keys or []
    e = (closed.select(*keys, "flow", "closed_at", F.explode_outer("steps").alias("s"))
               .where(F.col("s").isNotNull() & (F.col("s.ts") <= F.col("closed_at"))))
    return e.select(*keys, "flow", F.col("s.v").alias("state"),
                    TU.days_between(F.col("closed_at"), F.col("s.ts")).alias("remaining_days"))


def fit(points: DataFrame, keys: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Median remaining days per (keys, flow, state) and per (keys, flow)."""
    keys = keys or []
    med = F.percentile_approx("remaining_days", 0.5, QUANTILE_ACCURACY)
    by_state = points.groupBy(*keys, "flow", "state").agg(med.alias("rem_state"))
    by_flow = points.groupBy(*keys, "flow").agg(med.alias("rem_flow"))
    # A few rows each: with their sizes known, cases are not shuffled on flow and state to meet them.
    return written_once(by_state, "duration-model"), written_once(by_flow, "duration-model")


def predict_at(cases: DataFrame, cut_ts: Column, cut_state: Column, by_state: DataFrame,
               by_flow: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Add ``elapsed_days`` and ``predicted_total_days`` for a cut at (cut_ts, cut_state)."""
    keys = keys or []
    c = (cases.withColumn("cut_ts", cut_ts).withColumn("cut_state", cut_state)
              .withColumn("elapsed_days", TU.days_between(F.col("cut_ts"), F.col("opened_at"))))
    c = c.join(by_state.withColumnRenamed("state", "cut_state"), [*keys, "flow", "cut_state"], "left")
    c = c.join(by_flow, [*keys, "flow"], "left")
    remaining = F.coalesce("rem_state", "rem_flow", F.lit(0.0))
    return c.withColumn("predicted_total_days", F.greatest(F.col("elapsed_days") + remaining, F.col("elapsed_days")))


def predict_open_cases(master: DataFrame, rules: DataFrame) -> DataFrame:
    """``ref, predicted_total_days`` for every open or appealable case with an opening."""
    t = timelines(master, rules)
    by_state, by_flow = fit(training_points(t.where(F.col("closed_at").isNotNull())))
    live = t.where(F.col("opened_at").isNotNull() & F.col("status").isin("open", "appealable"))
    last = F.element_at(F.col("steps"), -1)
    p = predict_at(live, last["ts"], last["v"], by_state, by_flow)
    return p.select("ref", "predicted_total_days")


def cross_validate(master: DataFrame, rules: DataFrame, folds: int = 5, cut_after: int = 2) -> DataFrame:
    """Per fold and overall: MAE of the model and of the per-procedure median baseline.

    Closed cases are split into folds by a hash of the whole row. Test
    histories are cut after their ``cut_after``-th timestamped entry.
    """
    t = timelines(master, rules).where(F.col("closed_at").isNotNull())
    t = t.withColumn("fold", F.pmod(F.xxhash64(*[F.col(c) for c in master.columns]), F.lit(folds)).cast("int"))
    t = t.withColumn("label", TU.days_between(F.col("closed_at"), F.col("opened_at")))
    t = t.where(F.size("steps") >= cut_after)
    # Each training row serves every fold but its own.
    others = F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda f: f != F.col("fold"))
    train = t.withColumn("test_fold", F.explode(others))
    by_state, by_flow = fit(training_points(train, ["test_fold"]), ["test_fold"])
    base = written_once(train.groupBy(F.col("test_fold").alias("b_fold"), F.col("procedimiento").alias("b_proc")).agg(
        F.percentile_approx("label", 0.5, QUANTILE_ACCURACY).alias("base")), "duration-baseline")
    test = t.withColumn("test_fold", F.col("fold"))
    cut = F.element_at(F.col("steps"), cut_after)
    p = predict_at(test, cut["ts"], cut["v"], by_state, by_flow, ["test_fold"])
    p = p.join(base, (p["test_fold"] == base["b_fold"]) & p["procedimiento"].eqNullSafe(base["b_proc"]), "left")
    p = p.select("test_fold", F.abs(F.col("predicted_total_days") - F.col("label")).alias("err"),
                 F.abs(F.col("base") - F.col("label")).alias("base_err"))
    per_fold = p.groupBy(F.col("test_fold").cast("string").alias("fold")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("err").alias("mae_model"), F.avg("base_err").alias("mae_baseline"))
    overall = p.agg(F.count(F.lit(1)).alias("n"), F.avg("err").alias("mae_model"),
                    F.avg("base_err").alias("mae_baseline")).select(F.lit("all").alias("fold"), "*")
    out = per_fold.unionByName(overall)
    return out.withColumn("ratio", F.try_divide(F.col("mae_model"), F.col("mae_baseline")))
