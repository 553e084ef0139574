"""Expressions over histories: arrays of (value, timestamp) structs.

Every history operation uses one order: timestamp ascending with null
timestamps first, ties broken by value ascending with null values first.
Re-keying each entry as ``struct(ts, v)`` makes that order the natural order
of the struct, so ``sort_array`` sorts a history in one O(n log n) pass and
``array_max`` / ``array_min`` find the latest / earliest entry in one O(n)
pass, without exploding rows or shuffling.

Duplicate removal sorts first and then keeps an entry only when it differs
from its left neighbour (null-safe), which stays O(n log n) even for a very
long history, where pairwise ``array_distinct`` on structs is quadratic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketflow.schemas import VALUE_FIELD


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def keyed(history, value: str) -> Column:
    """Entries re-keyed as ``struct(ts, v)`` so that struct order is history order."""
    return F.transform(_c(history), lambda x: F.struct(x["timestamp"].alias("ts"), x[value].alias("v")))


def unkeyed(keyed_history, value: str) -> Column:
    """Back from ``struct(ts, v)`` to the stored ``struct(<value>, timestamp)`` shape."""
    return F.transform(_c(keyed_history), lambda x: F.struct(x["v"].alias(value), x["ts"].alias("timestamp")))


def ordered(history, value: str) -> Column:
    """Keyed entries in history order, repeated entries kept."""
    return F.sort_array(keyed(history, value))


def order_history(history, value: str) -> Column:
    """The history rebuilt in history order, repeated entries kept, in its stored shape."""
    return unkeyed(ordered(history, value), value)


def drop_repeats(sorted_col: str) -> Column:
    """Drop entries equal to their left neighbour; the input must be sorted.

    ``sorted_col`` must name a materialised column so that the sorted array
    is computed once per row, not once per element.
    """
    s = F.col(sorted_col)
    return F.filter(s, lambda x, i: (i == 0) | ~x.eqNullSafe(F.get(s, i - 1)))


def latest(history, value: str) -> Column:
    """The last entry in history order as ``struct(ts, v)``; null if none."""
    return F.array_max(keyed(history, value))


def earliest(history, value: str) -> Column:
    """The first entry in history order as ``struct(ts, v)``; null if none."""
    return F.array_min(keyed(history, value))


def holds_state(state: str, estado="estado") -> Column:
    """True when the state history has an entry whose text is exactly ``state``.

    Works on the ``estado`` field array alone, so scans can skip timestamps.
    """
    texts = _c(estado)["estado"]
    return F.coalesce(F.exists(texts, lambda x: x == F.lit(state)), F.lit(False))


def latest_state(estado="estado") -> Column:
    return latest(estado, "estado")["v"]


def with_normalized(df: DataFrame, history: str, out: str, keep_null: bool = True,
                    extra=None) -> DataFrame:
    """Add ``out``: ``history`` (plus optional extra keyed entries) sorted and de-duplicated.

    ``extra`` is a column of already keyed entries appended before sorting.
    A null history stays null when ``keep_null`` and nothing is appended;
    otherwise null counts as empty. The result has the stored entry shape.
    """
    value = VALUE_FIELD[history]
    tmp = f"__sorted_{out}"
    base = keyed(history, value)
    if extra is not None or not keep_null:
        base = F.coalesce(base, F.array().cast(f"array<struct<ts:timestamp,v:{_value_type(value)}>>"))
    if extra is not None:
        base = F.concat(base, extra)
    return (df.withColumn(tmp, F.sort_array(base))
              .withColumn(out, unkeyed(drop_repeats(tmp), value))
              .drop(tmp))


def with_union(df: DataFrame, history: str, other_keyed: str, out: str) -> DataFrame:
    """Add ``out``: distinct entries of ``history`` and of ``other_keyed`` (keyed entries), in history order.

    A null on either side counts as empty. This is the per-case union the
    merge applies to stored and staged entries.
    """
    other = F.coalesce(F.col(other_keyed), F.array().cast(keyed_type(history)))
    return with_normalized(df, history, out, extra=other)


def with_additions(df: DataFrame, history: str, other_keyed: str, out: str) -> DataFrame:
    """Add ``out``: the entries of ``with_union`` as ``struct(ts, v, added)``; ``added`` if only ``other_keyed`` holds them.

    Stored entries sort before equal other ones, so one sort tells the two
    apart, where ``array_except`` on structs is quadratic.
    """
    tmp = f"__sorted_{out}"
    s = F.col(tmp)

    def marked(entries: Column, added: bool) -> Column:
        return F.transform(F.coalesce(entries, F.array().cast(keyed_type(history))),
                           lambda x: F.struct(x["ts"].alias("ts"), x["v"].alias("v"), F.lit(added).alias("added")))

    def differs(x: Column, i: Column) -> Column:
        left = F.get(s, i - 1)
        return (i == 0) | ~(x["ts"].eqNullSafe(left["ts"]) & x["v"].eqNullSafe(left["v"]))

    both = F.concat(marked(keyed(history, VALUE_FIELD[history]), False), marked(F.col(other_keyed), True))
    return df.withColumn(tmp, F.sort_array(both)).withColumn(out, F.filter(s, differs)).drop(tmp)


def _value_type(value: str) -> str:
    return "double" if value == "importe" else "string"


def keyed_type(history: str) -> str:
    return f"array<struct<ts:timestamp,v:{_value_type(VALUE_FIELD[history])}>>"


def with_positions(df: DataFrame, history: str, out: str) -> DataFrame:
    """Add ``out``: history-ordered ``struct(pos, prev, prev_ts, ts, v, next_ts, next_v)``.

    Repeated entries are kept. ``pos`` is 1-based; ``prev*`` / ``next*`` are
    the neighbouring entries (null at the ends), read with ``get`` from the
    sorted array: a per-row lag and lead that need no window and no shuffle.
    """
    value = VALUE_FIELD[history]
    tmp = f"__sorted_{out}"
    s = F.col(tmp)
    return (df.withColumn(tmp, ordered(history, value))
              .withColumn(out, F.transform(s, lambda x, i: F.struct(
                  (i + 1).alias("pos"),
                  F.get(s, i - 1)["v"].alias("prev"),
                  F.get(s, i - 1)["ts"].alias("prev_ts"),
                  x["ts"].alias("ts"),
                  x["v"].alias("v"),
                  F.get(s, i + 1)["ts"].alias("next_ts"),
                  F.get(s, i + 1)["v"].alias("next_v"))))
              .drop(tmp))
