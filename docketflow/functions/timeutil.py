"""UTC calendar arithmetic on timestamps.

Timestamps are instants. These helpers work on microseconds since the epoch,
so days, hours, weeks and months are UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _floor_micros(ts, unit: int) -> Column:
    us = F.unix_micros(_c(ts))
    return us - F.pmod(us, F.lit(unit))


def utc_date(ts) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date((_floor_micros(ts, MICROS_PER_DAY) / MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts) -> Column:
    return F.timestamp_micros(_floor_micros(ts, MICROS_PER_HOUR))


def utc_day_start(ts) -> Column:
    return F.timestamp_micros(_floor_micros(ts, MICROS_PER_DAY))


def date_start(d) -> Column:
    """Midnight UTC at the start of a date, as an instant."""
    return F.timestamp_micros(F.unix_date(_c(d)).cast("long") * MICROS_PER_DAY)


def utc_week_start_date(ts) -> Column:
    """Monday of the UTC week holding the instant (1970-01-01 was a Thursday)."""
    days = F.unix_date(utc_date(ts))
    return F.date_from_unix_date(days - F.pmod(days + 3, F.lit(7)))


def utc_month_start_date(ts) -> Column:
    return F.trunc(utc_date(ts), "month")


def period_start(ts, grain: str) -> Column:
    """Start instant of the UTC day, week (Monday) or month holding ``ts``."""
    if grain == "day":
        return utc_day_start(ts)
    if grain == "week":
        return date_start(utc_week_start_date(ts))
    if grain == "month":
        return date_start(utc_month_start_date(ts))
    raise ValueError(f"grain must be day, week or month, not {grain!r}")


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds, fractional, exact to the microsecond."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(float(MICROS_PER_SECOND))


def days_between(later, earlier) -> Column:
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(float(MICROS_PER_DAY))
