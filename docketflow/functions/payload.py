"""Validation and cleaning of raw bus messages, as Column expressions.

A payload is accepted or rejected with the first matching reason:

    bad_encoding    not valid UTF-8
    malformed_json  not exactly one strict JSON value (empty, truncated,
                    single quotes, trailing text, bare NaN / Infinity)
    not_object      valid JSON but not an object
    missing_ref     ``Ref`` absent or falsy: null, "", 0, false, [] or {}
    bad_ref         ``Ref`` a non-empty list or object
    bad_entry       an item of a ``Cuantia`` / ``Estado`` list is not an object
    bad_amount      an amount item with both fields whose ``importe`` is not a
                    number, numeric text or boolean
    bad_timestamp   an item with both fields whose ``timestamp`` is not an
                    ISO-8601 date and time

Keys are case-sensitive and a repeated key keeps its last value. Histories
that are absent or not lists count as empty, and items missing a field are
skipped. Parsing uses Spark's variant type, so JSON types survive (``0`` and
``false`` stay falsy, ``"12.5"`` stays text) and everything runs in the JVM.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REASONS = ["bad_encoding", "malformed_json", "not_object", "missing_ref", "bad_ref",
           "bad_entry", "bad_amount", "bad_timestamp"]

# ISO-8601 date and time in full: date, 'T' or space, hh:mm:ss, optional fraction,
# optional zone ('Z' or +hh:mm). Text without a zone is read as UTC.
ISO_DATETIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
ISO_ZONE = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"
# Its other forms: the basic format, no seconds, a decimal comma, a zone without colon or minutes.
ISO_SHORT = [(r"\A([0-9]{4})([0-9]{2})([0-9]{2})T([0-9]{2})([0-9]{2})", "$1-$2-$3T$4:$5"),
             (r"\A(.{16})([0-9]{2})", "$1:$2"), (r"\A(.{16})(?!:)", "$1:00"),
             (r"(:[0-9]{2}),([0-9])", "$1.$2"), (r"(:[0-9.]+[+-][0-9]{2})([0-9]{2})\z", "$1:$2"), (r"(:[0-9.]+[+-][0-9]{2})\z", "$1:00")]
# A number, a text that reads as one (as JSON text or with spaces around), or a boolean.
AMOUNT = r"(?i)\A\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|[+-]?(nan|inf|infinity)|true|false)\s*\z"

_DUP_KEYS = "spark.sql.variant.allowDuplicateKeys"


def iso_timestamp(text: Column) -> Column:
    """ISO-8601 text to a timestamp (offset applied, zone-less read as UTC); null if not ISO."""
    def typed(full: Column) -> Column:
        zoned = F.when(full.rlike(ISO_ZONE), full).otherwise(F.concat(full, F.lit("Z")))
        return F.when(full.rlike(ISO_DATETIME), zoned.try_cast("timestamp"))

    full = text
    for short, long in ISO_SHORT:
        full = F.regexp_replace(full, short, long)
    return F.when(text.rlike(ISO_DATETIME), typed(text)).otherwise(typed(full))


def variant_field(v: Column, path: str, typ: str = "variant") -> Column:
    """The value at ``path`` of a variant as ``typ``; null when absent or not convertible."""
    return F.try_variant_get(v, path, typ)


def amount(v: Column, path: str) -> Column:
    """The number at ``path`` as a double: a JSON number, numeric text or boolean; else null."""
    return F.when(variant_field(v, path, "string").rlike(AMOUNT), variant_field(v, path, "double"))


def is_present(v: Column, path: str) -> Column:
    """True when ``path`` exists and is not JSON null."""
    x = variant_field(v, path)
    return x.isNotNull() & ~F.is_variant_null(x)


_vget = variant_field
_present = is_present


def _is_object(v: Column) -> Column:
    """True for a JSON object: only an object converts to a struct (here one with no fields)."""
    return _vget(v, "$", "struct<>").isNotNull()


def parse_json_strict(text: Column) -> Column:
    """The one JSON value of ``text`` as a variant, or null unless it is exactly one value.

    ``try_parse_json`` stops after the first value and ignores what follows,
    so the text is parsed as the first item of an array that a random marker
    ends: only if the marker is the second item was the text one whole value.
    """
    marker = uuid.uuid4().hex
    items = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{marker}"]')))
    return F.when((_vget(items, "$[1]", "string") == marker) & _vget(items, "$[2]").isNull(), _vget(items, "$[0]"))


def _falsy(ref: Column) -> Column:
    typ = F.schema_of_variant(ref)
    num = _vget(ref, "$", "double")
    return (ref.isNull() | F.is_variant_null(ref)
            | ((typ == "STRING") & (_vget(ref, "$", "string") == ""))
            | ((typ == "BOOLEAN") & ~_vget(ref, "$", "boolean"))
            | (typ.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
               | typ.startswith("DECIMAL")) & (num == 0)
            | (typ.startswith("ARRAY") & (F.size(_vget(ref, "$", "array<variant>")) == 0))
            | (typ == "OBJECT<>"))


def parse_payloads(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Stage 1: decode UTF-8 (``__text``, null if invalid) and parse one strict JSON value (``__v``)."""
    text = F.try_validate_utf8(F.col(payload).cast("string"))
    return df.withColumn("__text", text).withColumn("__v", parse_json_strict(F.col("__text")))


def extract_fields(parsed: DataFrame) -> DataFrame:
    """Stage 2: pick ``Ref`` (``__ref``) and read each ``Cuantia`` / ``Estado`` item once.

    Keys are case-sensitive; an absent or non-list history becomes empty.
    Each item becomes a struct (is it an object, are both fields present,
    typed value, parsed timestamp), from which both the verdict and the
    cleaned lists are derived.
    """
    v = F.col("__v")
    empty = F.array().cast("array<variant>")

    def items(key: str, value: str, typ: str) -> Column:
        arr = F.coalesce(_vget(v, f"$.{key}", "array<variant>"), empty)
        return F.transform(arr, lambda x: F.struct(
            _is_object(x).alias("obj"),
            _both(x, value).alias("both"),
            (amount(x, f"$.{value}") if typ == "double" else _vget(x, f"$.{value}", typ)).alias("val"),
            conform_timestamp(x).alias("ts")))

    return (parsed.withColumn("__ref", _vget(v, "$.Ref"))
                  .withColumn("__ci", items("Cuantia", "importe", "double"))
                  .withColumn("__ei", items("Estado", "estado", "string")))


def _both(x: Column, value: str) -> Column:
    return _present(x, f"$.{value}") & _present(x, "$.timestamp")


def conform_timestamp(item: Column) -> Column:
    """An item's ``timestamp`` typed as the staging schema wants it: ISO-8601 only, zone-less as UTC."""
    return iso_timestamp(_vget(item, "$.timestamp", "string"))


def require_ref() -> Column:
    """Stage 3: what is wrong with the message's ``Ref``, if anything (``missing_ref`` or ``bad_ref``)."""
    ref = F.col("__ref")
    rtype = F.schema_of_variant(ref)
    return (F.when(_falsy(ref), F.lit("missing_ref"))
             .when(rtype.startswith("ARRAY") | rtype.startswith("OBJECT"), F.lit("bad_ref")))


def _reason() -> Column:
    v, ci, ei = F.col("__v"), F.col("__ci"), F.col("__ei")
    bad_entry = F.exists(ci, lambda y: ~y["obj"]) | F.exists(ei, lambda y: ~y["obj"])
    bad_amount = F.exists(ci, lambda y: y["both"] & y["val"].isNull())
    bad_ts = (F.exists(ci, lambda y: y["both"] & y["ts"].isNull())
              | F.exists(ei, lambda y: y["both"] & y["ts"].isNull()))
    # The text holds exactly one JSON value here, so it is an object when it
    # starts with '{' after white space; no need to walk the parsed value.
    is_object = F.col("__text").rlike(r"^[ \t\n\r]*\{")
    # Stage reasons in order; coalesce stops at the first one that applies.
    return F.coalesce(
        F.when(F.col("__text").isNull(), F.lit("bad_encoding")),
        F.when(v.isNull(), F.lit("malformed_json")),
        F.when(~is_object, F.lit("not_object")),
        require_ref(),
        F.when(bad_entry, F.lit("bad_entry")),
        F.when(bad_amount, F.lit("bad_amount")),
        F.when(bad_ts, F.lit("bad_timestamp")))


def normalize_amounts() -> Column:
    """Stage 4: amount items with both fields, in order, as (importe double, timestamp)."""
    return F.transform(F.filter("__ci", lambda y: y["both"]),
                       lambda y: F.struct(y["val"].alias("importe"), y["ts"].alias("timestamp")))


def normalize_states() -> Column:
    """Stage 5: state items with both fields, in order, as (estado text, timestamp); text is not altered."""
    return F.transform(F.filter("__ei", lambda y: y["both"]),
                       lambda y: F.struct(y["val"].alias("estado"), y["ts"].alias("timestamp")))


def ref_text() -> Column:
    """``Ref`` as text; a number with fraction or exponent keeps the digits of the message.

    The variant turns 1.50 into 1.5 and 1e3 into 1000.0, so such a number is looked up in the text: strings are
    taken out, but for the key, and nested lists and objects from the inside, until only top-level keys are left.
    """
    kind = F.schema_of_variant(F.col("__ref"))
    text = _vget(F.col("__v"), "$.Ref", "string")
    bare = F.regexp_replace(F.regexp_replace("__text", r'("Ref"(?=\s*:))|"[^"\\]*+(?:\\.[^"\\]*+)*+"', "$1"), r"\A\s*\{", "")
    inner = F.length(bare) - F.length(F.translate(bare, "{[", ""))
    top = F.aggregate(F.sequence(F.lit(0), inner), bare, lambda left, _: F.regexp_replace(left, r"[\[{][^\[\]{}]*+[\]}]", ""))
    written = F.regexp_extract_all(top, F.lit(r'"Ref"\s*:\s*(-?[0-9][0-9.eE+-]*)'))
    return F.when(kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"), F.coalesce(F.try_element_at(written, F.lit(-1)), text)).otherwise(text)


def _clean_fields() -> list[Column]:
    return [ref_text().alias("ref"),
            normalize_amounts().alias("cuantia"), normalize_states().alias("estado")]


def validate_messages(spark: SparkSession, df: DataFrame, payload: str = "payload",
                      cleaned: bool = True, parse: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Add ``reject_reason`` (null when accepted) and the cleaned ``ref``, ``cuantia``, ``estado``.

    The cleaned fields are meaningful only for accepted rows; with
    ``cleaned=False`` only the verdict is computed. ``parse`` may read the payload
    in another way than ``parse_payloads``. Works the same on batch and
    streaming DataFrames.

    The results come out of a one-row ``inline`` generator: the optimizer
    does not push a later filter on ``reject_reason`` below it, so the
    payload is parsed once per message even when rows are then split into
    accepted and rejected.
    """
    previous = spark.conf.get(_DUP_KEYS, "false")
    # The JSON parser reads this setting when the plan is built; with it a
    # repeated key keeps its last value instead of failing the parse.
    spark.conf.set(_DUP_KEYS, "true")
    try:
        parsed = extract_fields(parse(df) if parse else parse_payloads(df, payload))
        result = F.struct(_reason().alias("reject_reason"), *(_clean_fields() if cleaned else []))
        out = parsed.select(*df.columns, F.inline(F.array(result)))
    finally:
        spark.conf.set(_DUP_KEYS, previous)
    return out


def split_rejects(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): only accepted rows may reach the staging sink."""
    ok = validated.where(F.col("reject_reason").isNull())
    bad = validated.where(F.col("reject_reason").isNotNull())
    return ok, bad


def verdict(reason: Column) -> Column:
    return F.coalesce(reason, F.lit("accepted"))
