"""Investigations against plain statements of their rules, on the odd tables and on small rows."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import math
import random
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from docketflow import schemas
from docketflow.operators.alignment import align, align_cases
from docketflow.operators.orphans import suggest_refs
from docketflow.plans import common, streams
from tests.conftest import table_folder
from tests.helpers import master_df, rules_df, staging_df, states, t


@pytest.fixture(scope="module")
def odd(spark):
    folder = table_folder("odd")
    return {"folder": folder, "master": common.master(spark, folder).collect(), "staged": common.staging(spark, folder).collect(),
            "rules": common.rules(spark, folder).collect(), "bus": common.bus(spark, folder).collect()}


def rows(df):
    return Counter(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect())


def in_order(history, value):
    """(timestamp, value) pairs: by time, then by value, nulls first."""
    return sorted(((e.timestamp, e[value]) for e in history or []), key=lambda e: (e[0] is not None, e[0] or dt.datetime.min, e[1] is not None, e[1] or type(e[1])()))


def flow(case):
    return "Verbal" if case.procedimiento == "Verbal" else "Ordinario"


def test_refs_one_typing_error_apart(spark, odd):
    plain = lambda ref: "".join(ref.split()).lower()

    def distance(a, b):
        if a == b:
            return 0
        edits = {a[:i] + a[i + 1:] for i in range(len(a))} | {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
        near = b in edits or a in {b[:i] + b[i + 1:] for i in range(len(b))}
        return 1 if near or len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1 else None

    def expected(staged, cases):
        found = [(o, c, d) for o in staged.keys() - cases for c in cases if (d := distance(plain(o), plain(c))) is not None]
        n = Counter(o for o, _, _ in found)
        return Counter((o, c, d, n[o], staged[o]) for o, c, d in found)

    cases = {r.ref for r in odd["master"]}
    rng = random.Random(3)
    typos = [c[:3] + rng.choice("0123456789abcdef") + c[4:] for c in sorted(cases)[:40]]  # made-up typing errors
    staged = Counter([r.ref for r in odd["staged"]] + typos)
    staging = staging_df(spark, [(r, [], [], 1) for r in staged.elements()])
    assert rows(suggest_refs(staging, common.master(spark, odd["folder"]))) == expected(staged, cases)
    cases = {"0a1b2c3d", "0a1b2c3e", "aab", "x", "", "AB C", "ñu"}
    staged = Counter(["0A1B2C3D ", "a01b2c3d", "ab", "aaab", "aba", "baa", " ", "y", "cab", "bac", "abdc", "uñ", "x", "x", "ab", "zz"])
    got = rows(suggest_refs(staging_df(spark, [(r, [], [], 1) for r in staged.elements()]), master_df(spark, [(c, None, None, [], []) for c in cases])))
    assert got == expected(staged, cases) and ("0A1B2C3D ", "0a1b2c3e", 1, 2, 1) in got


def best_alignment(groups, edges, longest=8):
    """Every legal path, every order of tied entries, every matching."""
    paths, todo = [()], [(s,) for s in edges.get(None, [])]
    while todo:
        path = todo.pop()
        paths.append(path)
        todo += [(*path, s) for s in edges.get(path[-1], [])] if len(path) < longest else []
    orders = {tuple(itertools.chain(*p)) for p in itertools.product(*[set(itertools.permutations(g)) for g in groups])}
    best = None
    for path in paths:
        for n in range(len(path), -1, -1):
            for kept in itertools.combinations(range(len(path)), n):
                want = [path[i] for i in kept]
                for order in orders:
                    left = iter(order)
                    if all(s in left for s in want):
                        cost = -n, len(path) - n, [s for i, s in enumerate(path) if i not in kept]
                        best = min(best or cost, cost)
                        break
    return -best[0], best[2]


@pytest.mark.parametrize("edges", [
    {None: ["a"], "a": ["b", "c"], "b": ["c", "d"], "c": ["d"]}, {None: ["a", "b"], "a": ["b"], "b": ["c", "a"], "c": ["d"]}, {}])
def test_alignment_equals_exhaustive_search(edges):
    rng = random.Random(1)
    for _ in range(60):
        groups = [[rng.choice("abcdx") for _ in range(n)] for n in rng.choice([[], [1], [3], [1, 1, 2], [2, 1], [1, 1, 1, 1], [2, 2]])]
        assert align([Counter(g) for g in groups], edges) == best_alignment(groups, edges), groups


def test_cases_against_the_workflow(spark):
    cases = [("skip", None, None, [], states(("Demanda", 1), ("Contestación", 2), ("Sentencia", 3))), ("none", None, None, [], None),
             ("tied", "Verbal", None, [], states(("Demanda", 1), ("Vista", 2), ("Contestación", 2))), ("late", "Verbal", None, [], states(("Demanda", 5), ("Vista", 2), ("Rara", None))),
             ("fine", "Verbal", None, [], states(("Contestación", 2), ("Demanda", 2))), ("twice", "Verbal", None, [], states(("Demanda", 1), ("Demanda", 1), (None, 2)))]
    got = {r.ref: tuple(r)[1:] for r in align_cases(master_df(spark, cases), rules_df(spark)).collect()}
    assert got == {"skip": (0, ["Audiencia Previa"], False), "none": (0, [], False), "tied": (0, [], False), "late": (2, [], False),
                   "fine": (0, [], True), "twice": (2, [], False)}


def branch_changes(cases, rules, threshold=15):
    trials = defaultdict(Counter)
    for r in cases:
        h = in_order(r.estado, "estado")
        for (at, state), (_, following) in zip(h, h[1:]):
            if at:
                trials[flow(r), state][at.date().replace(day=1), following] += 1

    def ll(n, k):
        return sum(x * math.log(x / n) for x in (k, n - k) if x)

    want = {}
    for r in rules:
        seen = trials[r.flow, r.from_state] if r.from_state is not None else {}
        months = sorted({m for m, _ in seen})
        count = lambda part, hit: sum(n for (m, s), n in seen.items() if m in part and (not hit or s == r.to_state))
        splits = []
        for k in range(1, len(months)):
            (n, a), (m, b) = [(count(p, False), count(p, True)) for p in (months[:k], months[k:])]
            splits.append((2 * (ll(n, a) + ll(m, b) - ll(n + m, a + b)), months[k], a / n, b / m))
        if splits:
            top = max(s[0] for s in splits)
            gain, month, before, after = next(s for s in splits if s[0] >= top - 1e-9)
            want[r.flow, r.from_state, r.to_state] = (month, pytest.approx(before), pytest.approx(after), pytest.approx(gain, abs=2e-6), gain >= threshold)
    return want


def walk(value, path):
    kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
    yield path, kind
    for key, item in value.items() if isinstance(value, dict) else []:
        yield from walk(item, f"{path}.{key}")
    for item in value if isinstance(value, list) else []:
        yield from walk(item, f"{path}[]")


def refuse(token):
    raise ValueError(token)


def test_outages_in_any_order_and_across_restarts(spark, odd):
    def expected(times, gap):
        out = []
        for at in sorted(times):
            if out and at - out[-1][1] <= gap:
                out[-1][1:] = at, out[-1][2] + 1
            else:
                out.append([at, at, 1])
        return [(a, b, n, None if not i else pytest.approx((a - out[i - 1][1]).total_seconds())) for i, (a, b, n) in enumerate(out)]

    same = lambda got, want: sorted(map(tuple, got), key=lambda r: r[0]) == want
    gap = dt.timedelta(hours=3)
    assert same(streams.bus_outages(spark, odd["folder"]).collect(), expected([r.publish_time for r in odd["bus"]], gap))
    root, gap = tempfile.mkdtemp(prefix="docketflow-outages-"), dt.timedelta(days=2)
    folder, seen = f"{root}/in", []
    for part in ([1, 2, 9, 20], [5, 3, 7, 7], [40, 0, 11]):  # late rows join bursts
        seen += map(t, part)
        spark.createDataFrame([(d, t(d), 1, b"") for d in part], schemas.BUS_MESSAGE).coalesce(1).write.mode("append").parquet(f"{folder}/bus_messages.parquet")
        assert same(streams.bus_outages(spark, folder, gap, f"{root}/job").collect(), expected(seen, gap))
