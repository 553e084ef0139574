"""Several writers share a table store, batches are replaced, and the parser's edge cases."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from docketflow import schemas
from docketflow.functions import payload as P
from docketflow.plans.loading import load_cases
from docketflow.sources.store import BatchTable, VersionedTable
from docketflow.streaming import merge as SM
from docketflow.streaming.sinks import run_to_completion
from tests.helpers import master_df, staging_df, states


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="docketflow-safety-")


def test_merge_load_and_repair_share_one_master(spark):
    work = _scratch()
    masters = VersionedTable(spark, f"{work}/master")
    masters.publish(master_df(spark, [("a", "Verbal", "Juzgado 1", [], states(("Demanda", 1)))]))
    masters.publish(masters.read(schemas.MASTER))  # a second writer takes the next version
    staging = BatchTable.create(spark, f"{work}/staging", schemas.STAGING)

    def merge():
        run_to_completion(SM.scheduled_merge_from_table(spark, staging, masters.root, f"{work}/orphans", f"{work}/ck",
                                                        available_now=True, log_root=f"{work}/log"))

    merge()  # the staging table is still empty
    staging.append(staging_df(spark, [("a", [], states(("Vista", 2)), 3), ("new", [], states(("Juicio", 2)), 3)]), "b1")
    merge()
    line = spark.createDataFrame([(1, "f", '{"Ref":"new","Procedimiento":"Verbal"}')], schemas.CASE_LOAD_ROWS)
    assert load_cases(spark, line, masters.root, work).first().status == "loaded"
    SM.merge_held(spark, masters.root, f"{work}/orphans")  # no new rows arrive
    got = {r.ref: [e.estado for e in r.estado] for r in masters.read(schemas.MASTER).collect()}
    assert got == {"a": ["Demanda", "Vista"], "new": ["Juicio"]}
    assert VersionedTable(spark, f"{work}/orphans").read().count() == 0
    assert [r.orphan_rows_held for r in BatchTable(spark, f"{work}/log").read().collect()] == [1]


def test_update_starts_over_when_another_writer_commits_first(spark):
    store = VersionedTable(spark, f"{_scratch()}/t")
    store.publish(spark.range(1))
    seen = []

    def build(rows):
        seen.append(rows.count())
        if len(seen) == 1:
            store.publish(spark.range(5))
        return rows.union(spark.range(100, 101))

    assert store.update(build) == (1, 2) and seen == [1, 5] and store.read().count() == 6


def test_replaced_and_compacted_batches(spark):
    table = BatchTable.create(spark, f"{_scratch()}/t", spark.range(1).schema)
    for n in (3, 4, 2):
        table.replace(spark.range(n), "range-1")
        assert table.read().count() == n
    table.append(spark.range(1), "other")
    compact = table.compact_into(f"{_scratch()}/c")
    assert compact.append(spark.range(1), "other") is False and compact.read().count() == 3


@pytest.mark.parametrize("text,want", [
    ("2024-01-01T10:00Z", dt.datetime(2024, 1, 1, 10)), ("20240101T100000Z", dt.datetime(2024, 1, 1, 10)),
    ("20240101T1000", dt.datetime(2024, 1, 1, 10)), ("2024-01-01T10:00:00+0130", dt.datetime(2024, 1, 1, 8, 30)),
    ("2024-01-01T10:00:00,5Z", dt.datetime(2024, 1, 1, 10, 0, 0, 500000)), ("2024-01-01T10:00:00.5-01", dt.datetime(2024, 1, 1, 11, 0, 0, 500000)), ("2024-01-01T10:00:00Z\n", None),
    ("2024-01-01", None), ("10:00:00", None), ("2024-13-01T10:00:00Z", None)])
def test_iso_timestamps(spark, text, want):
    assert spark.range(1).select(P.iso_timestamp(F.lit(text)).alias("t")).first().t == want


def test_amounts_and_numeric_refs(spark):
    def message(ref="\"x\"", amount="1"):
        return f'{{"Ref":{ref},"Cuantia":[{{"importe":{amount},"timestamp":"2024-01-01T00:00:00Z"}}]}}'

    amounts = {"1.5": 1.5, '"12.5"': 12.5, '" 7 "': 7.0, "true": 1.0, '"1e2"': 100.0, '"12.5d"': None, '"0x1p3"': None, '"n/d"': None}
    refs = {"1.50": "1.50", "1e3": "1e3", "12": "12", "-0.5": "-0.5", '"a"': "a", '1.50,"x":{"Ref":1.5,"y":[{"Ref":1.5}]},"z":"{\\\"Ref\\\":1.5"': "1.50"}
    rows = [(message(amount=a),) for a in amounts] + [(message(ref=r),) for r in refs] + [(message() + " x",), (message() + ',"x"',)]
    got = P.validate_messages(spark, spark.createDataFrame(rows, "payload string").coalesce(1)).collect()
    assert [r.cuantia[0].importe if r.reject_reason is None else None for r in got[:len(amounts)]] == list(amounts.values())
    assert [r.reject_reason for r in got[:len(amounts)]] == [None if v is not None else "bad_amount" for v in amounts.values()]
    assert [r.ref for r in got[len(amounts):-2]] == list(refs.values())
    assert [r.reject_reason for r in got[-2:]] == ["malformed_json"] * 2
