"""Repairing misspelt procedures, courts and states.

Two texts match if they differ only in letter case, accents (composed or decomposed), white space at the ends
and repeated white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketflow import schemas
from docketflow.operators import workflow as W

PROCEDURES = (W.VERBAL, W.ORDINARIO)
COURT = "Juzgado"
COURT_NUMBER = "[1-9]|[1-4][0-9]|50"
_ACCENTED, _BARE = "àáâãäåèéêëìíîïòóôõöùúûüñçýÿ", "aaaaaaeeeeiiiiooooouuuuncyy"


def _matches(a: Column, b: Column) -> Column:
    bare = lambda text: F.translate(F.lower(F.regexp_replace(text, r"[\x{300}-\x{36f}]", "")), _ACCENTED, _BARE)
    return bare(a) == bare(b)


def _tidy(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"[\s\p{Z}]+", " "))


def standard_of(text: Column, names: Column) -> Column:
    """The entry of ``names`` that ``text`` matches, an equal one first; otherwise ``text`` itself."""
    found = F.get(F.filter(names, lambda name: _matches(_tidy(name), _tidy(text))), 0)
    return F.when(text.isNull() | F.array_contains(names, text), text).otherwise(F.coalesce(found, text))


def standard_court(text: Column) -> Column:
    """``Juzgado n`` (1 to 50) for any spelling of it, leading zeros included; otherwise ``text`` itself."""
    parts = rf"\A(.*) 0*({COURT_NUMBER})\z"
    name, number = (F.regexp_extract(_tidy(text), parts, k) for k in (1, 2))
    return F.when((number != "") & _matches(name, F.lit(COURT)), F.concat(F.lit(f"{COURT} "), number)).otherwise(text)


def standardize(master: DataFrame, rules: DataFrame) -> DataFrame:
    """Master with standard procedures, courts and states; what matches nothing, and nulls, stay as stored."""
    entry = lambda e: F.when(e.isNotNull(), F.struct(standard_of(e["estado"], F.col("all_states")).alias("estado"), e["timestamp"].alias("timestamp")))
    return (W.with_profile(master, rules)
            .withColumn("procedimiento", standard_of(F.col("procedimiento"), F.array(*map(F.lit, PROCEDURES))))
            .withColumn("juzgado", standard_court(F.col("juzgado")))
            .withColumn("estado", F.transform("estado", entry)).select(*schemas.MASTER_COLUMNS))


def unmatched_texts(standardized: DataFrame, rules: DataFrame) -> DataFrame:
    """``column``, ``text`` and ``n``: the texts of a standardized master that are no standard name."""
    def odd(column: str, texts: Column, known) -> Column:
        return F.transform(F.filter(texts, lambda x: x.isNotNull() & ~known(x)), lambda x: F.struct(F.lit(column).alias("column"), x.alias("text")))

    found = F.concat(odd("procedimiento", F.array("procedimiento"), lambda x: x.isin(*PROCEDURES)),
                     odd("juzgado", F.array("juzgado"), lambda x: x.rlike(rf"\A{COURT} ({COURT_NUMBER})\z")),
                     odd("estado", F.coalesce("estado.estado", F.array().cast("array<string>")), lambda x: F.array_contains("all_states", x)))
    return (W.with_profile(standardized, rules).select(F.explode(found).alias("x"))
            .groupBy("x.column", "x.text").agg(F.count(F.lit(1)).alias("n")))
