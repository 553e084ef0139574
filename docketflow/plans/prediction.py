"""Duration prediction and timeline anomaly reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from docketflow.operators import anomalies as A
from docketflow.operators import duration as D
from docketflow.plans import common
from docketflow.plans.workflow_reports import amount_audit_of
from docketflow.session import fresh_work_dir

LOG = logging.getLogger("docketflow")


def predict_case_duration(spark: SparkSession, folder: str, report_root: str | None = None) -> DataFrame:
    """Predicted total duration in days of every open case, learned from closed cases.

    Alongside the predictions, the model's 5-fold cross-validated error and
    the per-procedure median baseline's are written to ``report_root`` (a
    new folder under the checkpoint root by default) and logged.
    """
    master, rules = common.master(spark, folder), common.rules(spark, folder)
    report_path = f"{report_root or fresh_work_dir(spark, 'duration-model')}/cross_validation"
    D.cross_validate(master, rules).write.mode("errorifexists").parquet(report_path)
    overall = spark.read.parquet(report_path).where("fold = 'all'").first()
    if overall is not None and overall.mae_model is not None and overall.mae_baseline:
        LOG.info("duration model: MAE %.2f days against %.2f for the baseline (ratio %.3f, %d closed cases); "
                 "report at %s", overall.mae_model, overall.mae_baseline, overall.ratio, overall.n, report_path)
    return D.predict_open_cases(master, rules)


def duration_model_cv(spark: SparkSession, folder: str, folds: int = 5) -> DataFrame:
    """Cross-validated error of the duration model next to the per-procedure median baseline."""
    return D.cross_validate(common.master(spark, folder), common.rules(spark, folder), folds)


def timeline_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Cases whose steps, transitions or amounts look anomalous against similar cases."""
    return A.timeline_anomalies(common.master(spark, folder), common.rules(spark, folder), amount_audit_of)
