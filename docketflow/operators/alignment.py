"""The legal path closest to what a case records: which steps its history skips, and which entries are too many."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow.functions import history as H
from docketflow.operators import workflow as W
from docketflow.session import written_once

_PATTERN = "array<struct<tied:boolean,estado:string>>"


def align(groups: list[Counter], edges: dict[str | None, list[str]]) -> tuple[int, list[str]]:
    """(entries matched, states skipped) of the legal path that fits ``groups`` of entries best.

    Entries of a group may stand in any order. ``edges`` gives each state's next ones, None's the first ones. Best
    is most matches, then fewest skips, then the skipped states' text order. The search walks the rules group by
    group and keeps the best way to each state; where rules form a cycle it also tells apart which entries of the
    group that the cycle can still meet are used up.
    """
    ahead = {s: set() for s in edges}
    for start in edges:
        todo = list(edges[start])
        while todo:
            s = todo.pop()
            if s not in ahead[start]:
                ahead[start].add(s)
                todo += edges.get(s, [])
    best = {None: (0, 0, ())}
    for group in groups:
        ways = {(s, frozenset()): cost for s, cost in best.items()}
        todo = list(ways)
        while todo:
            state, used = todo.pop()
            matched, n, skipped = ways[state, used]
            taken = dict(used)
            for following in edges.get(state, []):
                moves = [((matched, n + 1, (*skipped, following)), taken)]
                if taken.get(following, 0) < group[following]:
                    moves.append(((matched - 1, n, skipped), taken | {following: taken.get(following, 0) + 1}))
                for cost, after in moves:
                    key = following, frozenset((s, k) for s, k in after.items() if s in ahead.get(following, ()))
                    if key not in ways or cost < ways[key]:
                        ways[key] = cost
                        todo.append(key)
        best = {}
        for (state, _), cost in ways.items():
            best[state] = min(cost, best.get(state, cost))
    matched, _, skipped = min(best.values())
    return -matched, list(skipped)


def align_cases(master: DataFrame, rules: DataFrame) -> DataFrame:
    """Per master row: ``n_surplus`` entries, ``skipped`` states, and whether entries of equal time had to be reordered.

    Many cases share a history but for its times, so each distinct sequence of states is aligned once. Entries
    without a time come first and, like entries of equal time, may stand in any order; ``order_matters`` if the
    order by text would give more surplus or skipped steps. The rules, checked to be few, go to every task.
    """
    edges: dict[str, dict] = {W.VERBAL: {}, W.ORDINARIO: {}}
    found = rules.where("to_state is not null").select("flow", "from_state", "to_state").distinct().limit(W.MAX_BROADCAST_RULES + 1).collect()
    if len(found) > W.MAX_BROADCAST_RULES:
        raise ValueError(f"more than {W.MAX_BROADCAST_RULES} rules")
    for r in found:
        edges.setdefault(r.flow, {}).setdefault(r.from_state, []).append(r.to_state)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for flow, pattern in zip(batch.column("flow").to_pylist(), batch.column("pattern").to_pylist()):
                groups: list[Counter] = []
                for entry in pattern:
                    if not entry["tied"]:
                        groups.append(Counter())
                    groups[-1][entry["estado"]] += 1
                matched, skipped = align(groups, edges[flow])
                fixed = matched, len(skipped)
                if any(len(g) > 1 for g in groups):
                    fixed = (x := align([Counter([e["estado"]]) for e in pattern], edges[flow]))[0], len(x[1])
                out.append({"n_surplus": len(pattern) - matched, "skipped": skipped, "order_matters": fixed != (matched, len(skipped))})
            kinds = pa.struct([("n_surplus", pa.int32()), ("skipped", pa.list_(pa.string())), ("order_matters", pa.bool_())])
            yield pa.record_batch([*batch.columns, *pa.array(out, kinds).flatten()], [*batch.schema.names, *[f.name for f in kinds]])

    s = F.col("s")
    pattern = F.transform(s, lambda x, i: F.struct(((i > 0) & x["ts"].eqNullSafe(F.get(s, i - 1)["ts"])).alias("tied"), x["v"].alias("estado")))
    cases = master.select("ref", W.flow_of().alias("flow"), F.coalesce(H.ordered("estado", "estado"), F.array().cast(H.keyed_type("estado"))).alias("s"))
    cases = cases.select("ref", "flow", pattern.cast(_PATTERN).alias("pattern"))
    patterns = cases.select("flow", "pattern").distinct().mapInArrow(
        aligned, f"flow string, pattern {_PATTERN}, n_surplus int, skipped array<string>, order_matters boolean")
    return cases.join(written_once(patterns, "alignments"), ["flow", "pattern"]).select("ref", "n_surplus", "skipped", "order_matters")
