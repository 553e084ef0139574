"""Builders for small test tables."""

from __future__ import annotations

import datetime as dt

from docketflow import schemas

T0 = dt.datetime(2024, 1, 1)


def t(day: int | None) -> dt.datetime | None:
    """The instant ``day`` days after 2024-01-01 (None stays None)."""
    return None if day is None else T0 + dt.timedelta(days=day)


def states(*pairs):
    return [(v, t(d)) for v, d in pairs]


def amounts(*pairs):
    return [(float(v) if v is not None else None, t(d)) for v, d in pairs]


def master_df(spark, rows):
    """rows: (ref, procedimiento, juzgado, cuantia, estado)."""
    return spark.createDataFrame([(r[0], r[1], r[2], r[3], r[4], None) for r in rows], schemas.MASTER)


def staging_df(spark, rows):
    """rows: (ref, cuantia, estado, ingestion day)."""
    return spark.createDataFrame([(r[0], r[1], r[2], t(r[3])) for r in rows], schemas.STAGING)


def rules_df(spark):
    """The workflow rules of both flows (as in the tables)."""
    rows = [
        ("Verbal", None, "Demanda", 1.0), ("Verbal", "Demanda", "Contestación", 1.0),
        ("Verbal", "Contestación", "Vista", 0.4), ("Verbal", "Contestación", "Sentencia", 0.6),
        ("Verbal", "Vista", "Sentencia", 1.0), ("Verbal", "Sentencia", "Recurso", 0.2),
        ("Verbal", "Recurso", "Oposición a recurso", 1.0),
        ("Verbal", "Oposición a recurso", "Sentencia definitiva", 1.0),
        ("Ordinario", None, "Demanda", 1.0), ("Ordinario", "Demanda", "Contestación", 1.0),
        ("Ordinario", "Contestación", "Audiencia Previa", 1.0),
        ("Ordinario", "Audiencia Previa", "Juicio", 0.2), ("Ordinario", "Audiencia Previa", "Sentencia", 0.8),
        ("Ordinario", "Juicio", "Sentencia", 1.0), ("Ordinario", "Sentencia", "Recurso", 0.2),
        ("Ordinario", "Recurso", "Oposición a recurso", 1.0),
        ("Ordinario", "Oposición a recurso", "Sentencia definitiva", 1.0),
    ]
    return spark.createDataFrame(rows, schemas.WORKFLOW_RULES)
