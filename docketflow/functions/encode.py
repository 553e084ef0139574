"""Encoding case updates as bus messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON writer options: ISO-8601 UTC with exactly six fraction digits and a
# 'Z', independent of the session time zone, so microseconds survive a round
# trip through the parser.
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    "timeZone": "UTC",
}


def case_event_json(ref="ref", cuantia="cuantia", estado="estado") -> Column:
    """``{"Ref", "Cuantia", "Estado"}`` as one JSON object; a null list is written as ``[]``."""
    def col(c):
        return F.col(c) if isinstance(c, str) else c

    empty_c = F.array().cast("array<struct<importe:double,timestamp:timestamp>>")
    empty_e = F.array().cast("array<struct<estado:string,timestamp:timestamp>>")
    body = F.struct(col(ref).alias("Ref"),
                    F.coalesce(col(cuantia), empty_c).alias("Cuantia"),
                    F.coalesce(col(estado), empty_e).alias("Estado"))
    return F.to_json(body, JSON_OPTIONS)
