"""Look-ups, repairs, change feed and reconciliation against hand-written rows and their laws."""

from __future__ import annotations

import tempfile
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from docketflow import schemas
from docketflow.functions import payload as P
from docketflow.operators import loader as L
from docketflow.operators import merge as M
from docketflow.operators import standardize as S
from docketflow.operators import workflow as W
from docketflow.plans import common, loading, merging, quality, upkeep, workflow_reports
from docketflow.sources.store import BatchTable, VersionedTable
from tests.conftest import table_folder
from tests.helpers import amounts, master_df, rules_df, staging_df, states, t


@pytest.fixture(scope="module")
def folder(spark):
    root = tempfile.mkdtemp(prefix="docketflow-upkeep-")
    master_df(spark, [
        ("a", "Verbal", "Juzgado 1", amounts((100, 1)), states(("Contestación", 2), ("Demanda", 1), ("Demanda", 1))),
        ("b", None, "Juzgado 2", None, None), ("b", "Verbal", None, amounts((5, 1)), states(("Demanda", 1))),
        ("c", "Ordinario", "Juzgado 1\n", [], states(("Rara", 1)))]).write.parquet(f"{root}/case_master.parquet")
    staging_df(spark, [("a", amounts((90, 3), (100, 1)), states(("Vista", 3)), 4), ("a", [], states(("Vista", 3)), 5),
                       ("z", [], states(("Demanda", 1)), 2)]).write.parquet(f"{root}/staged_updates.parquet")
    rules_df(spark).where("flow = 'Verbal'").write.parquet(f"{root}/workflow_rules.parquet")
    return root


@pytest.fixture(scope="module")
def long_case(spark):
    """One case whose first state is stored and which has 100,000 states and amounts staged, made up for the test."""
    root = tempfile.mkdtemp(prefix="docketflow-long-")
    rows = spark.range(100_000).withColumn("timestamp", F.timestamp_seconds(F.col("id") + 1_700_000_000)).select(
        F.lit("a").alias("ref"), F.array(F.struct(F.col("id").cast("double").alias("importe"), "timestamp")).alias("cuantia"),
        F.array(F.struct(F.lit("Demanda").alias("estado"), "timestamp")).alias("estado"), F.col("timestamp").alias("ingestion_timestamp"))
    rows.write.parquet(f"{root}/staged_updates.parquet")
    first = rows.orderBy("ingestion_timestamp").first().estado
    master_df(spark, [("a", "Verbal", None, None, first)]).write.parquet(f"{root}/case_master.parquet")
    rules_df(spark).write.parquet(f"{root}/workflow_rules.parquet")
    return root


def test_case_lookup(spark, folder):
    r = upkeep.case_history_lookup(spark, folder, "a").first()
    assert (r.procedimiento, r.juzgado, r.status) == ("Verbal", "Juzgado 1", "open")
    assert [tuple(x) for x in r.estado] == states(("Demanda", 1), ("Contestación", 2))
    assert [tuple(x) for x in r.pending_estado] == states(("Vista", 3)) and [tuple(x) for x in r.pending_cuantia] == amounts((90, 3))
    z = upkeep.case_history_lookup(spark, folder, "z").first()
    assert z.status is None and z.estado == [] and z.cuantia == [] and [x.estado for x in z.pending_estado] == ["Demanda"]
    assert upkeep.case_history_lookup(spark, folder, "none").count() == 0


def test_lookup_of_a_long_history(spark, long_case):
    """The time grows with the history, not with its square (which would take minutes here)."""
    start = time.monotonic()
    r = upkeep.case_history_lookup(spark, long_case, "a").select(
        F.size("estado"), F.size("cuantia"), F.size("pending_estado"), F.size("pending_cuantia"),
        F.col("pending_estado") == F.array_sort("pending_estado"), F.element_at("pending_cuantia", -1)["importe"]).first()
    assert tuple(r) == (1, 0, 99_999, 100_000, True, 99_999.0)
    assert time.monotonic() - start < 60


def test_consolidation(spark, folder):
    got = {r.ref: r for r in upkeep.consolidate_duplicate_cases(spark, folder).collect()}
    assert set(got) == {"a", "b", "c"} and len(got["a"].estado) == 3
    assert (got["b"].procedimiento, got["b"].juzgado) == ("Verbal", "Juzgado 2")
    assert [tuple(x) for x in got["b"].estado] == states(("Demanda", 1)) and [tuple(x) for x in got["b"].cuantia] == amounts((5, 1))


def test_change_feed(spark, folder):
    got = {(r.ref, r.history, r.estado, r.importe, r.timestamp, r.pos, r.is_current) for r in upkeep.master_change_feed(spark, folder).collect()}
    assert got == {("a", "estado", "Vista", None, t(3), 3, True), ("a", "cuantia", None, 90.0, t(3), 2, True)}


def test_change_feed_of_a_long_history(spark, long_case):
    """The time grows with the history, not with its square (which would take minutes here)."""
    start = time.monotonic()
    rows = upkeep.master_change_feed(spark, long_case).groupBy("history").agg(
        F.count("*"), F.countDistinct("pos"), F.min("pos"), F.max("pos"), F.max_by("is_current", "pos"), F.count_if("is_current")).collect()
    assert {tuple(r) for r in rows} == {("estado", 99_999, 99_999, 2, 100_000, True, 1), ("cuantia", 100_000, 100_000, 1, 100_000, True, 1)}
    assert time.monotonic() - start < 60


def test_feed_and_stored_entries_are_the_merged_history(spark):
    odd = table_folder("odd")
    master = spark.read.schema(schemas.MASTER).parquet(f"{odd}/case_master.parquet")
    staging = spark.read.schema(schemas.STAGING).parquet(f"{odd}/staged_updates.parquet")
    assert M.change_feed(master, staging).count() > 0
    assert M.change_feed(M.merge_cases(master, staging), staging).count() == 0


def canon(df):
    return sorted(tuple(str(x) for x in r) for r in df.select(*schemas.MASTER_COLUMNS).collect())


def test_reconciliation(spark):
    odd = table_folder("odd")
    accepted, _ = P.split_rejects(P.validate_messages(spark, common.bus(spark, odd)))
    entries = lambda rows: {(r.ref, history, str(e[value]), e.timestamp) for r in rows.collect() for history, value in (("estado", "estado"), ("cuantia", "importe"))
                            for e in r[history] if e[value] is not None and e.timestamp is not None}
    bus, staged = entries(accepted), entries(common.staging(spark, odd))
    got = {(r.ref, r.history, str(r.estado if r.history == "estado" else r.importe), r.timestamp, r.found_in) for r in upkeep.reconcile_messages_with_staging(spark, odd).collect()}
    assert got == {(*e, "bus") for e in bus - staged} | {(*e, "staging") for e in staged - bus} and got


def test_refresh_and_load_with_merge(spark):
    odd = table_folder("odd")
    master, staging = common.master(spark, odd), common.staging(spark, odd)
    accepted, _ = P.split_rejects(P.validate_messages(spark, common.bus(spark, odd)))
    every = staging.unionByName(accepted.select("ref", "cuantia", "estado").withColumn("ingestion_timestamp", F.lit(t(0))))
    assert canon(upkeep.refresh_master_from_messages(spark, odd)) == canon(M.merge_cases(master, every))
    lines = L.loaded_rows(L.line_statuses(spark, spark.read.parquet(f"{odd}/case_load_rows.parquet"), master))
    assert canon(loading.load_cases_and_merge(spark, odd)) == canon(M.merge_cases(master.unionByName(lines), staging))


def test_writers_share_one_master(spark, folder):
    """Merges, repairs and the full refresh keep cases that a load committed in between."""
    work = tempfile.mkdtemp(prefix="docketflow-shared-")
    store, root = VersionedTable(spark, f"{work}/master"), f"{work}/master"
    merging.merge_staging_into_master(spark, folder, root)
    line = lambda i: spark.createDataFrame([(i, "f", f'{{"Ref":"new{i}","Procedimiento":"verbal"}}')], schemas.CASE_LOAD_ROWS)
    spark.createDataFrame([(1, t(1), 1, b'{"Ref":"new0","Estado":[{"estado":"Vista","timestamp":"2024-01-01T00:00:00Z"}]}')],
                          schemas.BUS_MESSAGE).write.mode("ignore").parquet(f"{folder}/bus_messages.parquet")
    tables = [BatchTable.create(spark, f"{work}/{name}", schema).root for name, schema in (("staging", schemas.STAGING), ("quarantine", schemas.QUARANTINE))]
    writers = [lambda: upkeep.refresh_master_from_messages(spark, folder, *tables, root), lambda: upkeep.standardize_case_texts(spark, folder, store_root=root),
               lambda: upkeep.consolidate_duplicate_cases(spark, folder, store_root=root), lambda: merging.normalize_master_histories(spark, folder, root),
               lambda: merging.merge_staging_into_master(spark, folder, root)]
    for i, write in enumerate(writers):
        assert loading.load_cases(spark, line(i), root, f"{work}/{i}").first().status == "loaded"
        refs = {r.ref for r in write().collect()}
        assert refs == {"a", "b", "c", *[f"new{k}" for k in range(i + 1)]}
    got = {r.ref: r for r in store.read(schemas.MASTER).collect()}
    assert [e.estado for e in got["new0"].estado] == ["Vista"] and len(got) == 8 and got["new0"].procedimiento == "Verbal"
    assert BatchTable(spark, tables[0]).read().count() == 1


def test_flow_without_rules_and_line_ends(spark, folder):
    problems = {r.ref: r.problems for r in quality.master_quality_report(spark, folder).collect() if r.ref != "b"}
    assert problems["c"] == ["bad_court", "bad_ref", "unknown_state"]
    steps = {r.ref: r.expected_steps for r in workflow_reports.expected_remaining_steps(spark, folder).collect()}
    assert steps["a"] == pytest.approx(1 + 0.4 + 0.2 * 3) and steps["b"] in (0.0, 3.0)


def test_expected_steps_with_cycles():
    got = W.expected_steps([(None, "a", 1.0), ("a", "b", 1.0), ("b", "a", 0.5), ("x", "y", 1.0), ("y", "x", 1.0)])
    assert got["b"] == pytest.approx(2.0) and got["a"] == pytest.approx(3.0) and got["x"] == float("inf")


def test_amount_texts(spark):
    values = [0.30000000000000004, 0.3, 1e-12, 1e30, 1500.0, -1.25e-7, 12345678.9, 1e7]
    got = [r.x for r in spark.createDataFrame([(v,) for v in values], "v double").coalesce(1).select(quality.amount_text(F.col("v")).alias("x")).collect()]
    assert got == ["0.30000000000000004", "0.3", "0.000000000001", "1" + "0" * 30 + ".0", "1500.0", "-0.000000125", "12345678.9", "10000000.0"]


def test_misspelt_texts_are_repaired(spark):
    rows = [("a", "ORDINARIO ", "juzgado  07", amounts((5, 1), (5, 1)), states((" contestacion", 2), ("Demanda", 1), (None, None), ("SENTENCIA\u00a0 Definitiva", 3))),
            ("b", "verbál", "JUZGADO 50", None, None), ("f", "\uff36erbal", "Juz\u200bgado 5", None, None), ("c", "Monitorio", "Juzgado 51", [], states(("Contestacio\u0301n", 1), ("Suspendido", 2), ("Suspendido", 3))),
            ("d", None, None, None, []), ("e", "Verbal", "Juzgado 00", None, states(("Oposicion  a  Recurso", None)))]
    master = master_df(spark, rows)
    once = S.standardize(master, rules_df(spark))
    got = {r.ref: (r.procedimiento, r.juzgado, r.estado and [tuple(x) for x in r.estado]) for r in once.collect()}
    assert got == {
        "a": ("Ordinario", "Juzgado 7", states(("Contestación", 2), ("Demanda", 1), (None, None), ("Sentencia definitiva", 3))),
        "b": ("Verbal", "Juzgado 50", None), "f": ("\uff36erbal", "Juz\u200bgado 5", None),  # other letters, not other accents
        "c": ("Monitorio", "Juzgado 51", states(("Contestación", 1), ("Suspendido", 2), ("Suspendido", 3))),
        "d": (None, None, []), "e": ("Verbal", "Juzgado 00", states(("Oposición a recurso", None)))}
    assert S.standardize(once, rules_df(spark)).exceptAll(once).count() == 0
    assert once.select("ref", "cuantia", "fecha_creacion").exceptAll(master.select("ref", "cuantia", "fecha_creacion")).count() == 0
    assert {tuple(r) for r in S.unmatched_texts(once, rules_df(spark)).collect()} == {
        ("procedimiento", "\uff36erbal", 1), ("juzgado", "Juz\u200bgado 5", 1), ("procedimiento", "Monitorio", 1), ("juzgado", "Juzgado 51", 1), ("juzgado", "Juzgado 00", 1), ("estado", "Suspendido", 2)}


def test_drawn_events_follow_the_declared_shares(spark):
    n = 20_000
    one = lambda x, kind: F.array(F.struct(x.alias(kind), F.lit(t(1)).alias("timestamp")))
    ids = spark.range(n)
    master = ids.select(F.concat(F.lit("r"), "id").alias("ref"), F.lit("Verbal").alias("procedimiento"), F.lit("Juzgado 1").alias("juzgado"),
                        one(F.when(F.col("id") % 4 == 0, 0.5).when(F.col("id") % 4 == 1, 3.25).when(F.col("id") % 4 == 2, 9000.0), "importe").alias("cuantia"),
                        one(F.when(F.col("id") % 2 == 0, "Contestación").otherwise("Sentencia"), "estado").alias("estado"),
                        F.lit(None).cast("timestamp").alias("fecha_creacion"))
    draw = lambda seed: W.draw_next_events(master, rules_df(spark), seed, F.lit(t(9)))
    events = draw(1).collect()
    near = lambda count, of, p: abs(count / of - p) <= 5 * (p * (1 - p) / of) ** 0.5
    steps = Counter(e.estado[0].estado for e in events)
    assert set(steps) == {"Vista", "Sentencia", "Recurso"} and steps["Vista"] + steps["Sentencia"] == n // 2
    assert near(steps["Vista"], n // 2, 0.4) and near(steps["Recurso"], n // 2, 0.2)
    kind = lambda e: int(e.ref[1:]) % 4
    valued = [e for e in events if kind(e) < 3]
    assert near(sum(len(e.cuantia) for e in valued), len(valued), 0.4) and not any(e.cuantia for e in events if kind(e) == 3)
    drawn = [{e.cuantia[0].importe for e in valued if e.cuantia and kind(e) == k} for k in range(3)]
    assert drawn[0] == {0.0} and drawn[1] == {0.25, 1.25, 2.25}
    assert all(8500 <= x <= 8999 and x == int(x) for x in drawn[2]) and len(drawn[2]) > 300
    assert {e.estado[0].timestamp for e in events} == {t(9)}
    assert draw(1).exceptAll(draw(1)).count() == 0 and draw(1).exceptAll(draw(2)).count() > 0
