"""Data-quality checks of the master table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.functions import history as H
from docketflow.operators import workflow as W
from docketflow.plans import common

# Shapes of a well-formed case id and court name, and the procedure names.
REF_PATTERN = r"\A[0-9a-f]{8}\z"
COURT_PATTERN = r"\AJuzgado ([1-9]|[1-4][0-9]|50)\z"
PROCEDURES = ["Verbal", "Ordinario"]


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _unsorted(col: str) -> Column:
    """Timestamps not non-decreasing (null counting as smallest)."""
    ts = F.col(f"{col}.timestamp")
    return _false_if_null(~ts.eqNullSafe(F.sort_array(ts)))


def _null_field(col: str, value: str) -> Column:
    return _false_if_null(F.exists(F.col(col), lambda x: x[value].isNull() | x["timestamp"].isNull()))


def master_quality_of(master: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows of master that break the schema's expectations, with sorted problem codes."""
    # Refs on several rows: counting per ref shuffles only the keys, and the
    # (few) duplicated refs are then joined back, instead of shuffling whole
    # rows with their histories through a window.
    dup = repeated_refs(master).select("ref", F.lit(2).alias("__n"))
    m = W.with_profile(master, rules).join(dup, "ref", "left").na.fill(1, ["__n"])
    m = (m.withColumn("__se", F.sort_array(H.keyed("estado", "estado")))
          .withColumn("__sc", F.sort_array(H.keyed("cuantia", "importe"))))
    repeated = (_false_if_null(F.size(H.drop_repeats("__se")) < F.size("__se"))
                | _false_if_null(F.size(H.drop_repeats("__sc")) < F.size("__sc")))
    unknown = _false_if_null(F.exists("estado", lambda x: x["estado"].isNotNull()
                                      & ~F.array_contains(F.col("all_states"), x["estado"])))
    checks = {
        "bad_court": ~_false_if_null(F.col("juzgado").rlike(COURT_PATTERN)),
        "bad_procedure": ~_false_if_null(F.col("procedimiento").isin(*PROCEDURES)),
        "bad_ref": ~_false_if_null(F.col("ref").rlike(REF_PATTERN)),
        "duplicate_ref": F.col("__n") > 1,
        "no_states": _false_if_null(F.size("estado") == 0),
        "null_field": _null_field("estado", "estado") | _null_field("cuantia", "importe"),
        "null_history": F.col("cuantia").isNull() | F.col("estado").isNull(),
        "repeated_entry": repeated,
        "unknown_state": unknown,
        "unsorted": _unsorted("estado") | _unsorted("cuantia"),
    }
    problems = F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in sorted(checks.items())]))
    return m.select("ref", problems.alias("problems")).where(F.size("problems") > 0)


def repeated_refs(master: DataFrame) -> DataFrame:
    """Refs held by two or more master rows (``ref, n_rows``); only keys are shuffled."""
    return (master.groupBy("ref").agg(F.count(F.lit(1)).alias("n_rows"))
                  .where(F.col("n_rows") > 1))


def duplicate_refs_of(master: DataFrame) -> DataFrame:
    """Refs on two or more master rows, their distinct versions and courts.

    Whole rows are compared only for the refs found repeated, so the heavy
    comparison touches a small subset of master.
    """
    master = master.join(repeated_refs(master).select("ref"), "ref", "left_semi")
    whole = F.struct(*[F.col(c) for c in master.columns])
    return (master.groupBy("ref")
                  .agg(F.count(F.lit(1)).alias("n_rows"),
                       F.count_distinct(whole).alias("n_versions"),
                       F.sort_array(F.collect_set("juzgado")).alias("courts"))
                  .where(F.col("n_rows") > 1))


def amount_text(c: Column) -> Column:
    """An amount in plain decimal notation (``1500.0``, ``0.25``), never scientific."""
    text = c.cast("string")
    part = lambda k: F.regexp_extract(text, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", k)
    power = part(4).try_cast("int")
    digits = F.concat(part(2), F.regexp_replace(part(3), "0+$", ""))
    size = F.length(digits)
    large = F.concat(F.substring(F.rpad(digits, F.greatest(size, power + 1), F.lit("0")), F.lit(1), power + 1), F.lit("."),
                     F.when(size > power + 1, F.substring(digits, power + 2, size)).otherwise("0"))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.when(power.isNull(), text).otherwise(F.concat(part(1), F.when(power < 0, small).otherwise(large)))


def conflicting_entries_of(master: DataFrame, staging: DataFrame) -> DataFrame:
    """Instants at which a case's pooled history holds two or more different values.

    Entries of master and staging (orphans included) are pooled and grouped
    once by (ref, history, timestamp): ``collect_set`` removes repeated
    values map-side, so the single shuffle carries each value about once
    per task, and groups are as small as the values recorded at one instant
    (a hot case spreads over its many timestamps). A null value counts as a
    value in ``n_values``; ``values_text`` lists the non-null values as
    text, sorted.
    """
    def long(df, col, value, kind):
        return df.select("ref", F.lit(kind).alias("history"), F.explode(col).alias("e")).select(
            "ref", "history", F.col("e.timestamp").alias("timestamp"),
            (F.col("e.estado") if value == "estado" else F.lit(None).cast("string")).alias("s"),
            (F.col("e.importe") if value == "importe" else F.lit(None).cast("double")).alias("d"))

    pooled = (long(master, "estado", "estado", "estado").unionByName(long(master, "cuantia", "importe", "cuantia"))
              .unionByName(long(staging, "estado", "estado", "estado"))
              .unionByName(long(staging, "cuantia", "importe", "cuantia"))
              .where(F.col("timestamp").isNotNull()))
    is_null = F.when(F.col("history") == "estado", F.col("s").isNull()).otherwise(F.col("d").isNull())
    g = (pooled.groupBy("ref", "history", "timestamp")
               .agg(F.collect_set("s").alias("ss"), F.collect_set("d").alias("ds"),
                    F.max(is_null.cast("int")).alias("has_null")))
    n_values = (F.size("ss") + F.size("ds") + F.col("has_null")).cast("long")
    texts = F.sort_array(F.concat(F.col("ss"), F.transform("ds", amount_text)))
    return (g.select("ref", "history", "timestamp", n_values.alias("n_values"), texts.alias("values_text"))
             .where(F.col("n_values") >= 2))


def master_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Master rows with problems: duplicate or malformed keys, bad attributes, broken histories."""
    return master_quality_of(common.master(spark, folder), common.rules(spark, folder))


def duplicate_master_refs(spark: SparkSession, folder: str) -> DataFrame:
    """Case refs held by more than one master row."""
    return duplicate_refs_of(common.master(spark, folder))


def conflicting_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Instants where a case records two different states or two different amounts."""
    return conflicting_entries_of(common.master(spark, folder), common.staging(spark, folder))
