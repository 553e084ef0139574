"""Mixing sources to target weights by min-cost flow.

Documents are aggregated by the set of sources they belong to. Words flow from these sets to the
sources' targets; each further repetition of a document costs more, so documents repeat only where a
target needs it. Each set then takes whole documents, in a seeded order, up to its flow.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketflow.llm.common import saved

WORD = r"[^\x20\x09-\x0D]+"
_BITS, _STEP, _NEAR = 60, 12, 32


def waterfill(sizes: dict, weights: dict, most: float) -> dict:
    """Targets that share the sum of ``sizes`` by weight, none above ``most`` times its own size."""
    free, left, targets = set(sizes), float(sum(sizes.values())), {}
    while free:
        share = left / sum(weights[k] for k in free)
        full = {k for k in free if share * weights[k] > most * sizes[k]}
        if not full:
            return targets | {k: share * weights[k] for k in free}
        targets |= {k: float(most * sizes[k]) for k in full}
        left -= sum(targets[k] for k in full)
        free -= full
    return targets


def route(supply: dict, members: dict, quotas: dict, most: int) -> dict:
    """Words taken from each supply so that quotas are met at the least repetition cost.

    ``members`` names the quotas a supply may serve. The r-th use of a supply costs r - 1 a word.
    Successive shortest paths with potentials over the graph source - supplies - quotas - sink.
    """
    names = ["from", *[("s", k) for k in supply], *[("q", k) for k in quotas], "to"]
    node = {k: i for i, k in enumerate(names)}
    graph: list[list[int]] = [[] for _ in names]
    to, room, cost = [], [], []

    def arc(a, b, capacity, price):
        for x, y, c, p in ((a, b, capacity, price), (b, a, 0, -price)):
            graph[node[x]].append(len(to))
            to.append(node[y])
            room.append(c)
            cost.append(p)

    for k, size in supply.items():
        for r in range(most):
            arc("from", ("s", k), size, r)
        for q in members[k]:
            arc(("s", k), ("q", q), most * size, 0)
    for q, n in quotas.items():
        arc(("q", q), "to", n, 0)
    start, end = node["from"], node["to"]
    potential = [0] * len(names)
    while True:
        far = [float("inf")] * len(names)
        far[start], came, queue = 0, [-1] * len(names), [(0, start)]
        while queue:
            d, u = heapq.heappop(queue)
            if d > far[u]:
                continue
            for e in graph[u]:
                new = d + cost[e] + potential[u] - potential[to[e]]
                if room[e] and new < far[to[e]]:
                    far[to[e]], came[to[e]] = new, e
                    heapq.heappush(queue, (new, to[e]))
        if came[end] < 0:
            break
        reached = max(x for x in far if x < float("inf"))
        potential = [p + min(d, reached) for p, d in zip(potential, far)]
        path, u = [], end
        while u != start:
            path.append(came[u])
            u = to[came[u] ^ 1]
        flow = min(room[e] for e in path)
        for e in path:
            room[e] -= flow
            room[e ^ 1] += flow
    taken = dict.fromkeys(supply, 0)
    for k in supply:
        taken[k] = sum(room[e ^ 1] for e in graph[node["s", k]] if not e % 2)
    return taken


def closest_subset(sizes: list[int], wanted: int) -> list[bool]:
    """Which of ``sizes`` to take so that their sum comes closest to ``wanted`` (to 1 in 200,000 of their sum)."""
    unit = max(1, sum(sizes) // 200_000)
    steps = [round(s / unit) for s in sizes]
    reach = [1]
    for s in steps:
        reach.append(reach[-1] | reach[-1] << s)
    goal = max(0, round(wanted / unit))
    under, over = reach[-1] & ((2 << goal) - 1), reach[-1] >> goal
    best = under.bit_length() - 1
    if over and (above := goal + (over & -over).bit_length() - 1) - goal < goal - best:
        best = above
    out = []
    for i in range(len(steps) - 1, -1, -1):
        skip = reach[i] >> best & 1
        out.append(not skip)
        best -= 0 if skip else steps[i]
    return out[::-1]


class MixPlan:
    """How often each document is taken, as small tables by membership set.

    ``rows`` has ``key`` (the membership set as JSON), ``id`` and ``size``. At most ``most_sets``
    distinct sets are planned for; more raise an error, as their flow would not fit one machine.
    """

    def __init__(self, rows: DataFrame, weights: Callable[[list], dict], most: int, seed: int, most_sets: int = 20_000):
        spark = rows.sparkSession
        self.seed = seed
        sets = rows.groupBy("key").agg(F.sum("size").alias("size")).orderBy("key").limit(most_sets + 1).collect()
        if len(sets) > most_sets:
            raise ValueError(f"more than {most_sets} distinct sets of sources")
        supply = {r["key"]: r["size"] for r in sets}
        members = {k: json.loads(k) for k in supply}
        self.sizes: dict = {}
        for k, names in members.items():
            for s in names:
                self.sizes[s] = self.sizes.get(s, 0) + supply[k] / len(names)
        self.targets = waterfill(self.sizes, weights(sorted(self.sizes, key=lambda s: (s is None, s))), most)
        taken = route(supply, members, {s: round(t) for s, t in self.targets.items()}, most)
        base = {k: min(most - 1, taken[k] // supply[k]) if supply[k] else 0 for k in supply}
        extra = {k: taken[k] - base[k] * supply[k] for k in supply}

        # Narrow the place in the seeded order where each set's remaining words end, a few bits a round.
        cut = {k: (0, extra[k], 0) for k in supply}  # prefix found, words still to place, bits of the prefix
        order = self._order(F.col("id"))
        open_sets = [k for k in supply if 0 < extra[k] < supply[k]]
        while open_sets:
            state = spark.createDataFrame([(k, *cut[k]) for k in open_sets], "key string, prefix long, words long, bits int")
            part = F.call_function("shiftright", order, F.lit(_BITS) - F.col("bits") - _STEP)
            narrowed = (rows.join(F.broadcast(state), "key").where(F.call_function("shiftright", part, F.lit(_STEP)) == F.col("prefix"))
                        .groupBy("key", "words", part.alias("part")).agg(F.sum("size").alias("size"), F.count_distinct("id").alias("n"))
                        .withColumn("until", F.sum("size").over(Window.partitionBy("key").orderBy("part")))
                        .where(F.col("until") > F.col("words")).groupBy("key")
                        .agg(F.min_by(F.struct("part", (F.col("words") - F.col("until") + F.col("size")).alias("words"), "n"), "part").alias("x"))
                        .select("key", "x.*").collect())
            cut |= {r["key"]: (r["part"], r["words"], cut[r["key"]][2] + _STEP) for r in narrowed}
            open_sets = [r["key"] for r in narrowed if r["n"] > _NEAR and cut[r["key"]][2] + _STEP <= _BITS]
        plan = [(k, int(base[k]), (1 << _BITS) if extra[k] >= supply[k] > 0 else cut[k][0] << (_BITS - cut[k][2]), int(cut[k][1]))
                for k in supply]
        self.plan = spark.createDataFrame(plan, "mix_key string, mix_base int, mix_cut long, mix_words long")
        self.near = self._round_off(rows, order)

    def _order(self, doc_id):
        """A seeded place in [0, 2**60) for each document."""
        return F.shiftrightunsigned(F.xxhash64(F.lit(self.seed), doc_id), 64 - _BITS)

    def _round_off(self, rows: DataFrame, order) -> DataFrame:
        """Documents near each cut are chosen so that their sizes add up to what is left, as closely as possible."""
        near = (rows.withColumn("at", order).join(F.broadcast(self.plan), F.col("key") == F.col("mix_key"))
                .where((F.col("mix_cut") > 0) | (F.col("mix_words") > 0)).where(F.col("mix_cut") < (1 << _BITS))
                .withColumn("under", F.col("at") < F.col("mix_cut"))
                .withColumn("gap", F.abs(F.col("at") - F.col("mix_cut"))))
        rank = F.dense_rank().over(Window.partitionBy("key", "under").orderBy("gap"))
        near = (near.withColumn("rank", rank).where(F.col("rank") <= 2 * _NEAR)
                .groupBy("key", "id", "at", "under", "mix_words").agg(F.sum("size").alias("size")))

        def choose(part: pd.DataFrame) -> pd.DataFrame:
            part = part.sort_values(["at", "size"], kind="stable")
            wanted = int(part["mix_words"].iloc[0]) + int(part["size"][part["under"]].sum())
            part["mix_taken"] = closest_subset(part["size"].astype(int).tolist(), wanted)
            return part[["key", "at", "mix_taken"]].rename(columns={"key": "mix_set", "at": "mix_at"})

        return near.groupBy("key").applyInPandas(choose, "mix_set string, mix_at long, mix_taken boolean").groupBy(
            "mix_set", "mix_at").agg(F.max("mix_taken").alias("mix_taken"))

    def copies(self, rows: DataFrame, key, doc_id, name: str) -> DataFrame:
        """``rows`` with ``name``: how often each is taken."""
        at = self._order(doc_id)
        kept = [F.col(f"`{c}`") for c in rows.columns if c != name]
        chosen = F.coalesce("mix_taken", at < F.col("mix_cut")).cast("int")
        return (rows.join(F.broadcast(self.plan), key == F.col("mix_key"))
                .join(self.near, (F.col("mix_key") == F.col("mix_set")) & (at == F.col("mix_at")), "left")
                .select(*kept, (F.col("mix_base") + chosen).alias(name)))


def measured(docs: DataFrame, members, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``key`` (sorted distinct sources as JSON) and ``size`` (words; a null text has none)."""
    return docs.select(F.col(doc_id).alias("id"), set_key(members).alias("key"),
                       F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def set_key(members):
    return F.to_json(F.sort_array(F.array_distinct(members)))


def cycle_weights(cycle: tuple = (5, 2, 1)) -> Callable[[list], dict]:
    """Weights that repeat ``cycle`` over the sources in order."""
    return lambda names: {s: cycle[i % len(cycle)] for i, s in enumerate(names)}


def mix(docs: DataFrame, members, weights: Callable[[list], dict], most: int = 3, seed: int = 7,
        doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, MixPlan]:
    """Per row ``id``, ``key``, ``size`` and ``copies`` (0 to ``most``), and the plan with sizes and targets.

    ``members`` is the array of a document's sources, null being a source of its own; a document of
    several sources counts in equal parts to each. ``weights`` maps the sources, in code-point order
    with null last, to their weights. Rows with equal ids share one place in the seeded order and are
    taken alike; an empty table gives an empty mix.
    """
    rows = saved(measured(docs, members, doc_id, text), "mix-rows")
    plan = MixPlan(rows, weights, most, seed)
    return plan.copies(rows, F.col("key"), F.col("id"), "copies"), plan


def take_mix(docs: DataFrame, members, weights: Callable[[list], dict], most: int = 3, seed: int = 7,
             doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents of the mix, each as often as it is taken; texts are not shuffled."""
    plan = MixPlan(saved(measured(docs, members, doc_id, text), "mix-rows"), weights, most, seed)
    counted = plan.copies(docs, set_key(members), F.col(doc_id), "mix_copies")
    return counted.withColumn("mix_copies", F.explode(F.sequence(F.lit(0), F.col("mix_copies")))).where("mix_copies > 0").drop("mix_copies")
