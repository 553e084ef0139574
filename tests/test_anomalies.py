"""Timeline anomaly findings agree with the audits they are built from."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from docketflow.operators import workflow as W
from docketflow.plans import prediction
from docketflow.plans.workflow_reports import amount_audit_of, step_durations_of
from tests.conftest import table_folder


def test_findings_match_audits(spark):
    folder = table_folder("odd")
    master = spark.read.parquet(f"{folder}/case_master.parquet")
    rules = spark.read.parquet(f"{folder}/workflow_rules.parquet")
    found = prediction.timeline_anomalies(spark, folder).collect()
    kinds = Counter(r.kind for r in found)
    assert set(kinds) <= {"slow_step", "fast_step", "illegal_transition", "unknown_state", "repeat",
                          "amount_increase", "excess_drop", "negative_amount"}
    audit = Counter(r.verdict for r in W.transition_audit(master, rules).where("verdict != 'ok'").collect())
    assert kinds["illegal_transition"] == audit["illegal"]
    assert kinds["unknown_state"] == audit["unknown_state"] and kinds["repeat"] == audit["repeat"]
    amounts = Counter(r.verdict for r in amount_audit_of(master).where("verdict != 'ok'").collect())
    assert kinds["amount_increase"] == amounts["increase"] and kinds["negative_amount"] == amounts["negative"]
    steps = step_durations_of(master).groupBy("procedimiento", "estado").agg(F.count(F.lit(1)).alias("n"))
    assert kinds["slow_step"] + kinds["fast_step"] <= sum(r.n for r in steps.collect())
    assert all(r.score >= 0 for r in found)
