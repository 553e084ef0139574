"""Writing jobs, streams and sketches: round trips, restarts and tolerances."""

from __future__ import annotations

import math
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from docketflow import schemas
from docketflow.functions import encode
from docketflow.functions import payload as P
from docketflow.operators import loader as L
from docketflow.plans import dashboard, staging_reports, workflow_reports
from docketflow.plans.loading import load_cases
from docketflow.sources.store import BatchTable, VersionedTable
from docketflow.sources.tables import read_stream
from docketflow.streaming import ingest as SI
from docketflow.streaming.sinks import run_to_completion
from tests.conftest import table_folder


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="docketflow-job-")


def test_publish_then_parse_round_trip(spark):
    st = spark.read.schema(schemas.STAGING).parquet(f"{table_folder('odd')}/staged_updates.parquet")
    msgs = st.select("ref", "cuantia", "estado", encode.case_event_json().alias("value"))
    parsed = P.validate_messages(spark, msgs.select(F.col("value").cast("binary").alias("payload"), "ref",
                                                    F.col("cuantia").alias("c0"), F.col("estado").alias("e0")))
    bad = parsed.where(F.col("reject_reason").isNotNull()).count()
    assert bad == 0
    keep_c = F.filter("c0", lambda x: x["importe"].isNotNull() & x["timestamp"].isNotNull())
    keep_e = F.filter("e0", lambda x: x["estado"].isNotNull() & x["timestamp"].isNotNull())
    diff = parsed.where(~(F.col("cuantia").eqNullSafe(keep_c) & F.col("estado").eqNullSafe(keep_e)))
    assert diff.count() == 0
    sample = msgs.select("value").first().value
    assert '"timestamp":"' in sample and sample.count(".") >= 1


def test_microseconds_survive_encoding(spark):
    import datetime as dt
    ts = dt.datetime(2024, 5, 6, 7, 8, 9, 123456)
    df = spark.createDataFrame([("x", [(1.5, ts)], [("Vista", ts)])],
                               "ref string, cuantia array<struct<importe:double,timestamp:timestamp>>, "
                               "estado array<struct<estado:string,timestamp:timestamp>>")
    value = df.select(encode.case_event_json().alias("v")).first().v
    assert "2024-05-06T07:08:09.123456Z" in value


def test_ingest_stream_restart_loses_and_repeats_nothing(spark):
    """Two landings of message files, a stop between them: every row exactly once."""
    src = f"{_scratch()}/landing"
    bus = spark.read.schema(schemas.BUS_MESSAGE).parquet(f"{table_folder('odd')}/bus_messages.parquet")
    part = F.pmod(F.col("message_id"), F.lit(2))
    bus.where(part == 0).write.parquet(f"{src}/a")
    work = _scratch()
    staging = BatchTable.create(spark, f"{work}/staging", schemas.STAGING)
    quarantine = BatchTable.create(spark, f"{work}/quarantine", schemas.QUARANTINE)
    for round_ in range(2):
        if round_ == 1:
            bus.where(part == 1).write.parquet(f"{src}/b")
        stream = spark.readStream.schema(schemas.BUS_MESSAGE).option("recursiveFileLookup", "true").parquet(src)
        q = SI.ingest_stream(spark, stream, staging, quarantine, f"{work}/checkpoint", available_now=True)
        run_to_completion(q)
    total = staging.read().count() + quarantine.read().count()
    assert total == bus.count()
    accepted = P.validate_messages(spark, bus).where(F.col("reject_reason").isNull())
    want = Counter((r.ref, str(r.cuantia), str(r.estado)) for r in accepted.select("ref", "cuantia", "estado").collect())
    got = Counter((r.ref, str(r.cuantia), str(r.estado)) for r in staging.read().select("ref", "cuantia", "estado").collect())
    assert got == want


def test_ingest_refuses_missing_staging(spark):
    work = _scratch()
    stream = read_stream(spark, f"{table_folder('odd')}/bus_messages.parquet", schemas.BUS_MESSAGE)
    with pytest.raises(FileNotFoundError):
        SI.ingest_stream(spark, stream, BatchTable(spark, f"{work}/nope"), BatchTable(spark, f"{work}/q"),
                         f"{work}/ck", available_now=True)


def test_batch_table_append_is_idempotent(spark):
    table = BatchTable.create(spark, f"{_scratch()}/t", schemas.STAGING)
    rows = spark.read.schema(schemas.STAGING).parquet(f"{table_folder('odd')}/staged_updates.parquet").limit(5)
    assert table.append(rows, "b1") is True
    assert table.append(rows, "b1") is False
    assert table.read().count() == 5


def test_loader_statuses(spark):
    # Case lines made up for the test.
    lines = [
        (1, "f", '{"Ref":"aaaaaaa1","Procedimiento":"Verbal","Juzgado":"Juzgado 1","Cuantia":[{"importe":1,"timestamp":"2024-01-01T00:00:00"}],"Estado":[]}'),
        (2, "f", '{"Ref":"aaaaaaa2","Cuantia":[],"Estado":[]} x'),
        (3, "f", '{"Procedimiento":"Verbal"}'),
        (4, "f", '{"Ref":7}'),
        (5, "f", '{"Ref":"aaaaaaa5","Estado":[{"estado":"Demanda","timestamp":"31/12/2024"}]}'),
        (6, "f", '{"Ref":"dup00001"}'),
        (7, "g", '{"Ref":"dup00001","Juzgado":"Juzgado 2"}'),
        (8, "g", '{"Ref":"inmaster"}'),
        (9, "g", '{"Ref":"aaaaaaa9","Cuantia":[{"importe":"n/d","timestamp":"2024-01-01T00:00:00Z"}]}'),
    ]
    df = spark.createDataFrame(lines, schemas.CASE_LOAD_ROWS)
    master = spark.createDataFrame([("inmaster", "Verbal", "Juzgado 1", [], [], None)], schemas.MASTER)
    got = {r.line_no: (r.ref, r.status) for r in L.line_statuses(spark, df, master).collect()}
    assert got == {1: ("aaaaaaa1", "loaded"), 2: (None, "malformed_json"), 3: (None, "missing_ref"),
                   4: (None, "missing_ref"), 5: ("aaaaaaa5", "bad_value"), 6: ("dup00001", "duplicate_ref"),
                   7: ("dup00001", "duplicate_ref"), 8: ("inmaster", "duplicate_ref"), 9: ("aaaaaaa9", "bad_value")}
    root = f"{_scratch()}/master"
    VersionedTable(spark, root).publish(master)
    load_cases(spark, df, root, _scratch())
    loaded = VersionedTable(spark, root).read(schemas.MASTER)
    assert sorted(r.ref for r in loaded.collect()) == ["aaaaaaa1", "inmaster"]
    row = loaded.where("ref = 'aaaaaaa1'").first()
    assert row.procedimiento == "Verbal" and row.cuantia[0].importe == 1.0 and row.fecha_creacion is None


def _rank_ok(values, got, q, tol=0.01):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= max(1, tol * n) for r in ranks)


def test_quantile_sketches_within_rank_tolerance(spark):
    folder = table_folder("sf0.01")
    lags = staging_reports._lags(spark.read.schema(schemas.STAGING).parquet(f"{folder}/staged_updates.parquet"))
    by_day = {}
    for r in lags.collect():
        by_day.setdefault(r.ingest_date, []).append(r.lag)
    for r in staging_reports.ingestion_lag_quantiles(spark, folder).collect():
        vals = by_day[r.ingest_date]
        assert r.n_entries == len(vals)
        for q, got in ((0.5, r.p50_lag_s), (0.9, r.p90_lag_s), (0.99, r.p99_lag_s)):
            assert _rank_ok(vals, got, q)


def test_approx_distinct_exact_for_small_days(spark):
    folder = table_folder("sf0.01")
    st = spark.read.schema(schemas.STAGING).parquet(f"{folder}/staged_updates.parquet")
    exact = {r.d: r.n for r in st.groupBy(F.to_date(F.col("ingestion_timestamp")).alias("d"))
             .agg(F.count_distinct("ref").alias("n")).collect()}
    got = {r.ingest_date: r.est_cases for r in staging_reports.approx_distinct_cases_per_day(spark, folder).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert got[d] == n if n <= 1000 else abs(got[d] - n) <= 0.05 * n


def test_reachable_states_match_breadth_first_search(spark):
    folder = table_folder("odd")
    from docketflow.operators.graph import observed_edges
    master = spark.read.schema(schemas.MASTER).parquet(f"{folder}/case_master.parquet")
    edges = [(r.procedimiento, r.from_state, r.to_state) for r in observed_edges(master).collect()]
    want = {}
    for proc in {e[0] for e in edges}:
        adj = {}
        for p, a, b in edges:
            if p == proc:
                adj.setdefault(a, set()).add(b)
        for start in adj:
            frontier, hops, seen = {start}, 0, {}
            while frontier:
                hops += 1
                nxt = set()
                for s in frontier:
                    for b in adj.get(s, ()):
                        if b not in seen:
                            seen[b] = hops
                            nxt.add(b)
                frontier = nxt
            for b, h in seen.items():
                want[(proc, start, b)] = h
    got = {(r.procedimiento, r.from_state, r.to_state): r.min_hops
           for r in workflow_reports.reachable_states(spark, folder).collect()}
    assert got == want


def test_dashboard_refresh_writes_every_table(spark):
    out = {r.table: r.n_rows for r in dashboard.dashboard_refresh(spark, table_folder("sf0.001")).collect()}
    assert set(out) == set(dashboard.DASHBOARD_TABLES)
    assert out["case_kpis"] == 1


def test_backfill_equals_stream_ingest(spark):
    from docketflow.plans import bus_reports, streams
    folder = table_folder("odd")
    stream_rows = streams.ingest_messages_to_staging(spark, folder)
    batch_rows = bus_reports.backfill_staging_from_archive(spark, folder)

    def bag(df):
        return Counter((r.ref, str(r.cuantia), str(r.estado)) for r in df.select("ref", "cuantia", "estado").collect())

    assert bag(stream_rows) == bag(batch_rows)
    assert batch_rows.where("ingestion_timestamp is null").count() == 0


def test_reject_rate_stream_equals_batch(spark):
    from docketflow.operators import ingest as I
    from docketflow.plans import streams
    from docketflow.functions import timeutil as TU
    folder = table_folder("odd")
    bus = spark.read.schema(schemas.BUS_MESSAGE).parquet(f"{folder}/bus_messages.parquet")
    c = I.classify(spark, bus)
    want = {(r.hour, r.n, r.bad) for r in c.groupBy(TU.utc_hour_start("publish_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("verdict") != "accepted").alias("bad")).collect()}
    got = {(r.hour, r.n_rows, r.n_rejected) for r in streams.reject_rate_by_hour_stream(spark, folder).collect()}
    assert got == want


def test_amount_and_dwell_quantiles_within_rank_tolerance(spark):
    folder = table_folder("sf0.01")
    master = spark.read.schema(schemas.MASTER).parquet(f"{folder}/case_master.parquet")
    d = workflow_reports.step_durations_of(master).collect()
    groups = {}
    for r in d:
        groups.setdefault((r.procedimiento, r.estado), []).append(r.days)
    for r in workflow_reports.state_dwell_quantiles(spark, folder).collect():
        vals = groups[(r.procedimiento, r.estado)]
        assert r.n == len(vals)
        assert _rank_ok(vals, r.p50_days, 0.5) and _rank_ok(vals, r.p90_days, 0.9)
    from docketflow.functions import history as H
    cur = master.select("procedimiento", F.array_max(F.filter(H.keyed("cuantia", "importe"),
                                                              lambda x: x["v"].isNotNull()))["v"].alias("a"))
    amounts = {}
    for r in cur.where("a is not null").collect():
        amounts.setdefault(r.procedimiento, []).append(r.a)
    for r in dashboard.amount_quantiles_by_procedure(spark, folder).collect():
        vals = amounts[r.procedimiento]
        assert r.n_cases == len(vals)
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(vals, got, q)


def test_registered_ingest_never_creates_given_tables(spark):
    from docketflow.plans import bus_reports, streams
    missing = f"{_scratch()}/absent"
    with pytest.raises(FileNotFoundError):
        streams.ingest_messages_to_staging(spark, table_folder("sf0.001"), staging_root=missing,
                                           quarantine_root=f"{missing}-q")
    with pytest.raises(FileNotFoundError):
        bus_reports.backfill_staging_from_archive(spark, table_folder("sf0.001"), staging_root=missing,
                                                  quarantine_root=f"{missing}-q")


def test_compaction_keeps_every_row(spark):
    table = BatchTable.create(spark, f"{_scratch()}/t", schemas.STAGING)
    rows = spark.read.schema(schemas.STAGING).parquet(f"{table_folder('odd')}/staged_updates.parquet")
    part = F.pmod(F.xxhash64("ref", "ingestion_timestamp"), F.lit(5))
    for k in range(5):
        table.append(rows.where(part == k), f"b{k}")
    compacted = table.compact_into(f"{_scratch()}/c", files=2)
    assert len(compacted.committed_batches()) == 1
    want = Counter(tuple(str(x) for x in r) for r in rows.collect())
    assert Counter(tuple(str(x) for x in r) for r in compacted.read().collect()) == want
    assert table.read().count() == rows.count()
