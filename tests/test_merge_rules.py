"""Merge rules on hand-made cases, and the merge's laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from docketflow.operators import merge as M
from tests.helpers import amounts, master_df, staging_df, states, t


def _merged(spark, master_rows, staged_rows):
    out = M.merge_cases(master_df(spark, master_rows), staging_df(spark, staged_rows))
    return {r.ref: r for r in out.collect()}


def _hist(row):
    return [(e.estado, e.timestamp) for e in row.estado] if row.estado is not None else None


def test_merge_cases(spark):
    m = [
        ("append", "Verbal", "J", [], states(("A", 1))),
        ("redelivery", "Verbal", "J", [], states(("A", 1))),
        ("late", "Verbal", "J", [], states(("A", 1), ("B", 3))),
        ("same_value", "Verbal", "J", [], states(("A", 1))),
        ("tie", "Verbal", "J", [], states(("B", 1))),
        ("untouched", "Verbal", "J", [], states(("B", 2), ("A", 1), ("A", 1))),
        ("empty_row", "Verbal", "J", [], states(("B", 2), ("A", 1), ("A", 1))),
        ("null_hist", "Verbal", "J", None, None),
        ("null_time", "Verbal", "J", [], states(("A", 1), ("B", None))),
    ]
    s = [
        ("append", [], states(("B", 2)), 5),
        ("redelivery", [], states(("A", 1)), 5), ("redelivery", [], states(("B", 2)), 5),
        ("redelivery", [], states(("B", 2)), 6),
        ("late", [], states(("C", 2)), 5),
        ("same_value", [], states(("A", 2)), 5),
        ("tie", [], states(("A", 1)), 5),
        ("empty_row", [], [], 5),
        ("null_hist", amounts((7, 1)), states(("A", 1)), 5),
        ("null_time", [], [], 5),
        ("orphan", [], states(("A", 1)), 5),
    ]
    got = _merged(spark, m, s)
    assert _hist(got["append"]) == states(("A", 1), ("B", 2))
    assert _hist(got["redelivery"]) == states(("A", 1), ("B", 2))
    assert _hist(got["late"]) == states(("A", 1), ("C", 2), ("B", 3))
    assert _hist(got["same_value"]) == states(("A", 1), ("A", 2))
    assert _hist(got["tie"]) == states(("A", 1), ("B", 1))
    assert _hist(got["untouched"]) == states(("B", 2), ("A", 1), ("A", 1))
    assert _hist(got["empty_row"]) == states(("A", 1), ("B", 2))
    assert _hist(got["null_hist"]) == states(("A", 1))
    assert [(c.importe, c.timestamp) for c in got["null_hist"].cuantia] == [(7.0, t(1))]
    assert _hist(got["null_time"]) == states(("B", None), ("A", 1))
    assert "orphan" not in got
    assert got["untouched"].cuantia == []


def test_duplicate_master_refs_each_updated(spark):
    m = [("dup", "Verbal", "J 1", [], states(("A", 1))), ("dup", "Verbal", "J 2", [], states(("C", 3)))]
    out = M.merge_cases(master_df(spark, m), staging_df(spark, [("dup", [], states(("B", 2)), 5)])).collect()
    assert sorted(_hist(r) for r in out) == sorted([states(("A", 1), ("B", 2)), states(("B", 2), ("C", 3))])


def _canon(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_merge_laws_on_odd_tables(spark):
    """Merging twice equals once; any split of staging into batches gives the same master."""
    from tests.conftest import table_folder
    folder = table_folder("odd")
    master = spark.read.parquet(f"{folder}/case_master.parquet")
    staging = spark.read.parquet(f"{folder}/staged_updates.parquet")
    once = M.merge_cases(master, staging)
    twice = M.merge_cases(once, staging)
    assert _canon(once) == _canon(twice)
    part = F.pmod(F.xxhash64("ref", "ingestion_timestamp"), F.lit(3))
    stepwise = master
    for k in range(3):
        stepwise = M.merge_cases(stepwise, staging.where(part == k))
    assert _canon(stepwise) == _canon(once)


def test_normalize_matches_merge_with_empty_row(spark):
    m = [("a", "Verbal", "J", amounts((5, 2), (5, 2), (4, 1)), states(("B", 2), ("A", 1), ("A", 1))),
         ("n", "Verbal", "J", None, [])]
    norm = {r.ref: r for r in M.normalize_histories(master_df(spark, m)).collect()}
    merged = _merged(spark, m, [("a", [], [], 1)])
    assert norm["a"].estado == merged["a"].estado and norm["a"].cuantia == merged["a"].cuantia
    assert norm["n"].cuantia is None and norm["n"].estado == []


def test_history_union_and_order(spark):
    from docketflow.functions import history as H
    df = master_df(spark, [("a", "Verbal", "J", [], states(("B", 2), ("A", 1), ("B", 2), ("A", None)))])
    ordered = df.select(H.order_history("estado", "estado").alias("o")).first().o
    assert [(e.estado, e.timestamp) for e in ordered] == states(("A", None), ("A", 1), ("B", 2), ("B", 2))
    extra = df.select("estado", F.array(F.struct(F.lit(t(3)).alias("ts"), F.lit("C").alias("v")),
                                        F.struct(F.lit(t(1)).alias("ts"), F.lit("A").alias("v"))).alias("x"))
    union = H.with_union(extra, "estado", "x", "u").first().u
    assert [(e.estado, e.timestamp) for e in union] == states(("A", None), ("A", 1), ("B", 2), ("C", 3))


def test_merge_with_one_case_holding_a_third_of_staging(spark):
    """Made-up rows: case 'hot' holds a third of all staged rows, most of them redelivered."""
    import random
    rng = random.Random(7)
    master_rows = [(f"c{i:03d}", "Verbal", "Juzgado 1", amounts((1000, 0)), states(("Demanda", 0)))
                   for i in range(60)] + [("hot", "Ordinario", "Juzgado 2", None, states(("Demanda", 0)))]
    staged = []
    for k in range(600):
        ref = "hot" if k % 3 == 0 else f"c{rng.randrange(70):03d}"
        day = rng.randrange(1, 40)
        staged.append((ref, amounts((1000 - day, day)) if k % 2 else [], states((rng.choice("ABC"), day)), k))
    got = {r.ref: r for r in M.merge_cases(master_df(spark, master_rows), staging_df(spark, staged)).collect()}

    def key(e):
        return (e[1] is not None, e[1] or t(0), e[0] is not None, e[0] or "")

    for ref, _, _, cuantia, estado in master_rows:
        rows = [s for s in staged if s[0] == ref]
        if not rows:
            continue
        want_e = sorted(set(estado or []) | {e for s in rows for e in s[2]}, key=key)
        want_c = sorted(set(cuantia or []) | {c for s in rows for c in s[1]}, key=key)
        assert [(e.estado, e.timestamp) for e in got[ref].estado] == want_e, ref
        assert [(c.importe, c.timestamp) for c in got[ref].cuantia] == want_c, ref
    assert len(got) == len(master_rows)
