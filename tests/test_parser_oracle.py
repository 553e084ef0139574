"""The Spark validator against a plain-Python statement of the same rules, on the message tables."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from docketflow import schemas
from docketflow.functions import payload as P
from tests.conftest import table_folder

ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?$")


def _reject_constant(name):
    raise ValueError(name)


def _ts(value):
    if not isinstance(value, str) or not ISO.match(value):
        return None
    text = value.replace(" ", "T")
    text = text[:-1] + "+00:00" if text.endswith("Z") else text
    if not re.search(r"[+-][0-9]{2}:[0-9]{2}$", text):
        text += "+00:00"
    frac = re.search(r"\.([0-9]+)", text)
    if frac and len(frac.group(1)) > 6:
        text = text.replace(frac.group(0), "." + frac.group(1)[:6])
    try:
        return dt.datetime.fromisoformat(text).astimezone(dt.timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def _number(value):
    if isinstance(value, (bool, int, float)):
        return float(value)
    if isinstance(value, str):
        try:
            return float(value)
        except ValueError:
            return None
    return None


def _text(value):
    return value if isinstance(value, str) else json.dumps(value, separators=(",", ":"))


def brute_force(payload: bytes):
    """(reason or None, ref, amounts, states) following the ingest rules."""
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_encoding", None, None, None
    try:
        data = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return "malformed_json", None, None, None
    if not isinstance(data, dict):
        return "not_object", None, None, None
    ref = data.get("Ref")
    if not ref:
        return "missing_ref", None, None, None
    if isinstance(ref, (list, dict)):
        return "bad_ref", None, None, None
    amounts = data.get("Cuantia") if isinstance(data.get("Cuantia"), list) else []
    states = data.get("Estado") if isinstance(data.get("Estado"), list) else []
    if any(not isinstance(x, dict) for x in amounts + states):
        return "bad_entry", None, None, None
    both_a = [x for x in amounts if x.get("importe") is not None and x.get("timestamp") is not None]
    both_s = [x for x in states if x.get("estado") is not None and x.get("timestamp") is not None]
    if any(_number(x["importe"]) is None for x in both_a):
        return "bad_amount", None, None, None
    if any(_ts(x["timestamp"]) is None for x in both_a + both_s):
        return "bad_timestamp", None, None, None
    return (None, _text(ref), tuple((_number(x["importe"]), _ts(x["timestamp"])) for x in both_a),
            tuple((_text(x["estado"]), _ts(x["timestamp"])) for x in both_s))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_validator_matches_brute_force(spark, folder):
    bus = spark.read.schema(schemas.BUS_MESSAGE).parquet(f"{table_folder(folder)}/bus_messages.parquet")
    bus = bus.withColumn("row", F.monotonically_increasing_id())
    got = {r.row: r for r in P.validate_messages(spark, bus).collect()}
    reasons = Counter()
    for r in got.values():
        want = brute_force(bytes(r.payload))
        reasons[want[0]] += 1
        assert r.reject_reason == want[0], (bytes(r.payload)[:200], r.reject_reason, want[0])
        if want[0] is None:
            amounts = tuple((c.importe, c.timestamp) for c in r.cuantia)
            states = tuple((e.estado, e.timestamp) for e in r.estado)
            assert (r.ref, amounts, states) == want[1:], bytes(r.payload)[:200]
    assert reasons[None] > 0 and len(reasons) > 3


def _load_status(body: str):
    """(ref, first-pass status) of a case line, duplicates not yet checked."""
    try:
        data = json.loads(body, parse_constant=_reject_constant)
    except ValueError:
        return None, "malformed_json"
    if not isinstance(data, dict):
        return None, "malformed_json"
    ref = data.get("Ref")
    if not isinstance(ref, str):
        return None, "missing_ref"
    if ref == "":
        return ref, "missing_ref"

    def bad_item(x, value, numeric):
        if not isinstance(x, dict):
            return True
        v, t = x.get(value), x.get("timestamp")
        if t is not None and _ts(t) is None:
            return True
        if v is None:
            return False
        return _number(v) is None if numeric else isinstance(v, (list, dict))

    bad = any(isinstance(data.get(k), (list, dict)) for k in ("Procedimiento", "Juzgado"))
    for key, value, numeric in (("Cuantia", "importe", True), ("Estado", "estado", False)):
        items = data.get(key)
        if items is None:
            continue
        if not isinstance(items, list) or any(bad_item(x, value, numeric) for x in items):
            bad = True
    if data.get("FechaCreacion") is not None and _ts(data.get("FechaCreacion")) is None:
        bad = True
    return ref, ("bad_value" if bad else None)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_loader_matches_brute_force(spark, folder):
    from docketflow.operators import loader as L
    path = table_folder(folder)
    lines = spark.read.schema(schemas.CASE_LOAD_ROWS).parquet(f"{path}/case_load_rows.parquet")
    master = spark.read.schema(schemas.MASTER).parquet(f"{path}/case_master.parquet")
    got = {r.line_no: (r.ref, r.status) for r in L.line_statuses(spark, lines, master).collect()}
    first = {r.line_no: _load_status(r.body) for r in lines.collect()}
    readable = Counter(ref for ref, status in first.values() if status in (None, "bad_value"))
    in_master = {r.ref for r in master.select("ref").collect()}
    want = {}
    for line_no, (ref, status) in first.items():
        if status is None:
            status = "duplicate_ref" if readable[ref] > 1 or ref in in_master else "loaded"
        want[line_no] = (ref, status)
    assert got == want
    assert Counter(s for _, s in want.values())["loaded"] > 0


def test_reject_counts_match_brute_force(spark):
    from docketflow.plans import bus_reports
    path = table_folder("odd")
    bus = spark.read.schema(schemas.BUS_MESSAGE).parquet(f"{path}/bus_messages.parquet").collect()
    rows, ids = Counter(), {}
    for r in bus:
        reason = brute_force(bytes(r.payload))[0]
        if reason is not None:
            key = (r.publish_time.date(), reason)
            rows[key] += 1
            ids.setdefault(key, set()).add(r.message_id)
    want = {k: (n, len(ids[k])) for k, n in rows.items()}
    got = {(r.publish_date, r.reason): (r.n_rows, r.n_messages)
           for r in bus_reports.reject_counts_by_reason(spark, path).collect()}
    assert got == want
