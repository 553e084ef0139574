"""Timeline anomalies: steps, transitions and amounts unlike those of similar cases.

Three kinds of finding, one row each (``ref, pos, kind, detail, score``):

* ``slow_step`` / ``fast_step``: a completed step whose duration is far from
  the median of the same (procedure, state), measured in robust standard
  deviations (1.4826 x median absolute deviation), beyond ``z_limit``.
* ``illegal_transition`` / ``unknown_state`` / ``repeat``: a state change the
  workflow rules do not allow.
* ``amount_increase`` / ``excess_drop`` / ``negative_amount``: a claim-amount
  change that breaks the amount rules.

Medians and deviations come from approximate percentiles per group, so the
statistics cost one aggregation and no sort of the whole data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow.functions import history as H
from docketflow.functions import timeutil as TU
from docketflow.operators import workflow as W
from docketflow.session import written_once

Z_LIMIT = 3.5
QUANTILE_ACCURACY = 10_000
# Scales a median absolute deviation to a standard deviation for normal data.
MAD_SCALE = 1.4826


def step_outliers(master: DataFrame, z_limit: float = Z_LIMIT) -> DataFrame:
    rows = H.with_positions(master.select("ref", "procedimiento", "estado"), "estado", "steps")
    s = rows.select("ref", "procedimiento", F.explode_outer("steps").alias("s")).where(F.col("s").isNotNull()).where(
        F.col("s.ts").isNotNull() & F.col("s.next_ts").isNotNull())
    s = s.select("ref", "procedimiento", F.col("s.pos").alias("pos"), F.col("s.v").alias("estado"),
                 TU.days_between(F.col("s.next_ts"), F.col("s.ts")).alias("days"))
    keys = ["procedimiento", "estado"]
    # A row for each procedure and state: written, so that its size is known and the steps stay where they are.
    med = written_once(s.groupBy(*keys).agg(F.percentile_approx("days", 0.5, QUANTILE_ACCURACY).alias("med")), "step-medians")
    cond = s["procedimiento"].eqNullSafe(med["procedimiento"]) & s["estado"].eqNullSafe(med["estado"])
    s = s.join(med, cond).select(s["*"], med["med"])
    mad = written_once(s.groupBy(*keys).agg(F.percentile_approx(F.abs(F.col("days") - F.col("med")), 0.5,
                                                                QUANTILE_ACCURACY).alias("mad")), "step-deviations")
    cond = s["procedimiento"].eqNullSafe(mad["procedimiento"]) & s["estado"].eqNullSafe(mad["estado"])
    s = s.join(mad, cond).select(s["*"], mad["mad"])
    # A zero deviation (all durations equal) gives no score rather than an error.
    z = F.try_divide(F.col("days") - F.col("med"), F.lit(MAD_SCALE) * F.col("mad"))
    s = s.withColumn("z", F.when(F.col("mad") > 0, z))
    out = s.where(F.abs(F.col("z")) > F.lit(z_limit))
    return out.select(
        "ref", F.col("pos").cast("int").alias("pos"),
        F.when(F.col("z") > 0, F.lit("slow_step")).otherwise(F.lit("fast_step")).alias("kind"),
        F.format_string("%s: %.1f days against a median of %.1f", F.coalesce("estado", F.lit("(null)")),
                        F.col("days"), F.col("med")).alias("detail"),
        F.abs(F.col("z")).alias("score"))


def transition_findings(audit: DataFrame) -> DataFrame:
    bad = audit.where(F.col("verdict") != "ok")
    kind = F.when(F.col("verdict") == "illegal", F.lit("illegal_transition")).otherwise(F.col("verdict"))
    detail = F.format_string("%s -> %s", F.coalesce("from_state", F.lit("(start)")),
                             F.coalesce("to_state", F.lit("(null)")))
    return bad.select("ref", "pos", kind.alias("kind"), detail.alias("detail"), F.lit(1.0).alias("score"))


def amount_findings(amounts: DataFrame, max_drop: float = 500.0) -> DataFrame:
    bad = amounts.where(F.col("verdict") != "ok")
    kind = F.when(F.col("verdict") == "negative", F.lit("negative_amount")).when(
        F.col("verdict") == "increase", F.lit("amount_increase")).otherwise(F.col("verdict"))
    score = F.when(F.col("delta").isNotNull(), F.abs(F.col("delta")) / F.lit(float(max_drop))).otherwise(F.lit(1.0))
    detail = F.format_string("%.2f (change %.2f)", F.col("importe"), F.coalesce("delta", F.lit(0.0)))
    return bad.select("ref", "pos", kind.alias("kind"), detail.alias("detail"), score.alias("score"))


def timeline_anomalies(master: DataFrame, rules: DataFrame, audit_amounts) -> DataFrame:
    audit = W.transition_audit(master, rules)
    return (step_outliers(master)
            .unionByName(transition_findings(audit))
            .unionByName(amount_findings(audit_amounts(master))))
