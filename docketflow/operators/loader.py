"""Bulk-loading new cases from JSON lines into master.

Each line should hold one JSON object with ``Ref``, ``Procedimiento``,
``Juzgado``, ``Cuantia``, ``Estado`` and optionally ``FechaCreacion``. A line
is refused with the first matching reason:

    malformed_json  not exactly one JSON object
    missing_ref     ``Ref`` absent, null, not text, or empty
    bad_value       a field, entry, amount or timestamp that cannot be typed
                    (timestamps are ISO-8601 date and time, zone-less = UTC)
    duplicate_ref   the ref is on another line with a readable ref, or is
                    already in master; every line sharing it is refused

Master refs must stay unique or a merge could not treat a case as one row,
so duplicates are refused here rather than discovered later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.functions import payload as P
from docketflow.schemas import MASTER_COLUMNS
from docketflow.session import written_once

_DUP_KEYS = "spark.sql.variant.allowDuplicateKeys"


_vget = P.variant_field
_present = P.is_present


def _is_container(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return t.startswith("ARRAY") | t.startswith("OBJECT")


def _bad_time(x: Column, path: str) -> Column:
    return _present(x, path) & P.iso_timestamp(_vget(x, path, "string")).isNull()


def _typed_list(v: Column, key: str, value: str, vtype: str) -> tuple[Column, Column]:
    """(typed history or null, flag: the list or one of its entries cannot be typed)."""
    items = _vget(v, f"$.{key}", "array<variant>")
    present = _present(v, f"$.{key}")
    not_list = present & items.isNull()

    def bad_item(x):
        bad = ~F.schema_of_variant(x).startswith("OBJECT")
        bad = bad | _bad_time(x, "$.timestamp")
        if vtype == "double":
            bad = bad | (_present(x, f"$.{value}") & P.amount(x, f"$.{value}").isNull())
        else:
            bad = bad | (_present(x, f"$.{value}") & _is_container(_vget(x, f"$.{value}")))
        return bad

    bad = not_list | F.coalesce(F.exists(items, bad_item), F.lit(False))
    typed = F.transform(items, lambda x: F.struct(
        (P.amount(x, f"$.{value}") if vtype == "double" else _vget(x, f"$.{value}", vtype)).alias(value),
        P.iso_timestamp(_vget(x, "$.timestamp", "string")).alias("timestamp")))
    return typed, bad


def type_lines(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Lines with a first-pass status (duplicates not yet checked) and their typed master columns."""
    previous = spark.conf.get(_DUP_KEYS, "false")
    spark.conf.set(_DUP_KEYS, "true")
    try:
        v = P.parse_json_strict(F.col("body"))
        df = lines.select("line_no", v.alias("__v"))
        v = F.col("__v")
        ref = _vget(v, "$.Ref")
        cuantia, bad_c = _typed_list(v, "Cuantia", "importe", "double")
        estado, bad_e = _typed_list(v, "Estado", "estado", "string")
        bad_attr = ((_present(v, "$.Procedimiento") & _is_container(_vget(v, "$.Procedimiento")))
                    | (_present(v, "$.Juzgado") & _is_container(_vget(v, "$.Juzgado")))
                    | _bad_time(v, "$.FechaCreacion"))
        is_object = F.schema_of_variant(v).startswith("OBJECT")
        ref_text = F.when(F.schema_of_variant(ref) == "STRING", _vget(ref, "$", "string"))
        status = (F.when(v.isNull() | ~is_object, F.lit("malformed_json"))
                   .when(ref_text.isNull() | (ref_text == ""), F.lit("missing_ref"))
                   .when(bad_c | bad_e | bad_attr, F.lit("bad_value")))
        # Out of a one-row generator, below which no later filter moves: each line is parsed once.
        out = df.select("line_no", F.inline(F.array(F.struct(
            F.when(is_object, ref_text).alias("ref"), status.alias("status"),
            _vget(v, "$.Procedimiento", "string").alias("procedimiento"),
            _vget(v, "$.Juzgado", "string").alias("juzgado"),
            cuantia.alias("cuantia"), estado.alias("estado"),
            P.iso_timestamp(_vget(v, "$.FechaCreacion", "string")).alias("fecha_creacion")))))
    finally:
        spark.conf.set(_DUP_KEYS, previous)
    return out


def line_statuses(spark: SparkSession, lines: DataFrame, master: DataFrame) -> DataFrame:
    """Every line with its ref, final status and (for loaded lines) typed master columns."""
    typed = written_once(type_lines(spark, lines), "typed-lines")  # read three times below
    readable = typed.where(F.col("status").isNull() | (F.col("status") == "bad_value"))
    repeated = (readable.groupBy("ref").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
                        .select("ref"))
    # Few lines meet a large master: only the refs they name are taken from it.
    known = master.select("ref").join(readable.select("ref").distinct(), "ref", "left_semi")
    taken = repeated.unionByName(known).distinct().withColumn("__dup", F.lit(True))
    out = typed.join(taken, "ref", "left")
    final = F.coalesce(F.col("status"), F.when(F.col("__dup"), F.lit("duplicate_ref")), F.lit("loaded"))
    return out.select("line_no", "ref", final.alias("status"), *[c for c in MASTER_COLUMNS if c != "ref"])


def loaded_rows(statuses: DataFrame) -> DataFrame:
    return statuses.where(F.col("status") == "loaded").select(*MASTER_COLUMNS)
