"""Helpers shared by the plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.sources.tables import read_rules, read_table


def master(spark: SparkSession, folder: str) -> DataFrame:
    """The master table: one row per case with its two histories."""
    return read_table(spark, folder, "case_master")


def staging(spark: SparkSession, folder: str) -> DataFrame:
    """The append-only staging log of accepted updates."""
    return read_table(spark, folder, "staged_updates")


def bus(spark: SparkSession, folder: str) -> DataFrame:
    """Raw bus messages as delivered, redeliveries included."""
    return read_table(spark, folder, "bus_messages")


def rules(spark: SparkSession, folder: str) -> DataFrame:
    """The workflow rules: allowed transitions per flow with declared probabilities."""
    return read_rules(spark, folder)


def scalar(df: DataFrame, expr):
    """One aggregate value, computed on the cluster and returned to the caller."""
    return df.agg(expr.alias("x")).first()["x"]


def latest_state_time(master_df: DataFrame):
    """The newest state timestamp in master: the data's own "now"."""
    return scalar(master_df.select(F.explode("estado").alias("e")), F.max("e.timestamp"))
