"""Workflow rules applied to stored histories.

The rules are a small table of allowed transitions per flow
(``flow, from_state, to_state, p``; ``from_state`` null is the start edge).
A case follows flow ``Verbal`` only when its procedure is exactly ``Verbal``
and ``Ordinario`` otherwise, null included.

The rules are summarised into one *profile* row per flow: the states it
names, its edges and its final states. Each case gets its profile through
one equi-join on the flow; the profile side holds one row per flow, so the
planner broadcasts it by its measured size. Everything else is evaluated
inside the row with array functions, so no per-entry shuffle is needed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketflow.functions import history as H
from docketflow.session import written_once

VERBAL = "Verbal"
ORDINARIO = "Ordinario"
# Tolerance when comparing a sum of declared probabilities with 1.
P_EPSILON = 1e-9
# Largest rules table whose per-flow profiles are broadcast to every task.
MAX_BROADCAST_RULES = 100_000


def flow_of(procedimiento="procedimiento") -> Column:
    """``Verbal`` only for exactly ``Verbal``; every other value, null included, is ``Ordinario``."""
    proc = F.col(procedimiento) if isinstance(procedimiento, str) else procedimiento
    return F.when(proc == F.lit(VERBAL), F.lit(VERBAL)).otherwise(F.lit(ORDINARIO))


def flow_profiles(rules: DataFrame) -> DataFrame:
    """One row per flow: ``edges`` (from_state, to_state, p), ``states``, ``finals``, ``all_states``.

    ``states`` are the non-null from/to states of the flow, ``finals`` the
    to_states no rule of the flow leaves, and ``all_states`` the states of
    every flow. One grouping collects each flow's rules (exact copies
    collapse); the rest is computed inside the row.
    """
    # Both flows get a profile, an empty one if the table has no rule of theirs.
    both = rules.sparkSession.createDataFrame([(VERBAL,), (ORDINARIO,)], "flow string")
    rules = rules.select("flow", "from_state", "to_state", "p").unionByName(both, allowMissingColumns=True)
    edge = F.struct("from_state", "to_state", F.col("p").cast("double").alias("p"))
    edges = rules.groupBy("flow").agg(
        F.array_sort(F.collect_set(F.when(F.col("to_state").isNotNull(), edge))).alias("edges"))
    named = F.concat(F.transform("edges", lambda e: e["from_state"]), F.transform("edges", lambda e: e["to_state"]))
    states = F.array_sort(F.array_distinct(F.array_compact(named)))
    # Null-safe: the start edge's null from_state must not turn the test null.
    finals = F.filter(states, lambda st: ~F.exists("edges", lambda e: e["from_state"].eqNullSafe(st))
                      & F.exists("edges", lambda e: e["to_state"].eqNullSafe(st)))
    prof = edges.select("flow", "edges", states.alias("states")).withColumn("finals", finals)
    # The profile table has one row per flow, so a window over all of it is tiny.
    every = F.array_sort(F.array_distinct(F.flatten(F.collect_list("states").over(Window.partitionBy()))))
    return prof.withColumn("all_states", every)


def profiles_for_join(rules: DataFrame) -> DataFrame:
    """Flow profiles ready to be joined to every case.

    A case table joins its profile on ``flow``, which has only a few values,
    so a shuffle join would send all cases to a few tasks. The profiles are
    therefore broadcast, after checking that the rules table (which bounds
    their size) is small; beyond that bound the planner chooses the join.
    """
    prof = flow_profiles(rules)
    if rules.limit(MAX_BROADCAST_RULES + 1).count() <= MAX_BROADCAST_RULES:
        prof = F.broadcast(prof)
    return prof


def with_profile(cases: DataFrame, rules: DataFrame, procedimiento: str = "procedimiento") -> DataFrame:
    """Attach the flow and its profile (``edges``, ``states``, ``finals``, ``all_states``) to every row."""
    prof = profiles_for_join(rules).withColumnRenamed("flow", "__flow")
    out = cases.withColumn("flow", flow_of(procedimiento))
    out = out.join(prof, out["flow"] == prof["__flow"], "left").drop("__flow")
    return (out.withColumn("all_states", F.coalesce("all_states", F.array().cast("array<string>")))
               .withColumn("edges", F.coalesce("edges", F.array().cast(
                "array<struct<from_state:string,to_state:string,p:double>>")))
               .withColumn("states", F.coalesce("states", F.array().cast("array<string>")))
               .withColumn("finals", F.coalesce("finals", F.array().cast("array<string>"))))


def leaving(state: Column) -> Column:
    """Edges of the row's profile that leave ``state`` (null means the start edge)."""
    return F.filter(F.col("edges"), lambda e: e["from_state"].eqNullSafe(state))


def p_out(state: Column) -> Column:
    return F.aggregate(leaving(state), F.lit(0.0), lambda acc, e: acc + e["p"])


def is_known(state: Column) -> Column:
    return F.array_contains(F.col("states"), state)


def edge_exists(from_state: Column, to_state: Column) -> Column:
    return F.exists(F.col("edges"), lambda e: e["from_state"].eqNullSafe(from_state) & (e["to_state"] == to_state))


def status_of(current: Column) -> Column:
    """``not_started``, ``unknown_state``, ``closed``, ``appealable`` or ``open`` (first match)."""
    return (F.when(current.isNull(), F.lit("not_started"))
             .when(~is_known(current), F.lit("unknown_state"))
             .when(F.size(leaving(current)) == 0, F.lit("closed"))
             .when(p_out(current) < F.lit(1.0 - P_EPSILON), F.lit("appealable"))
             .otherwise(F.lit("open")))


def closing_time(estado: str = "estado") -> Column:
    """Earliest timestamped entry whose state is final in the row's flow."""
    return F.array_min(F.transform(
        F.filter(F.col(estado), lambda x: x["timestamp"].isNotNull() & F.array_contains(F.col("finals"), x["estado"])),
        lambda x: x["timestamp"]))


def opening_time(estado: str = "estado") -> Column:
    """Earliest non-null timestamp of the state history.

    Reads the history's ``timestamp`` field as an array (``estado.timestamp``),
    so the Parquet scan can skip the state texts.
    """
    return F.array_min(F.col(f"{estado}.timestamp"))


def last_change_time(estado: str = "estado") -> Column:
    """Latest non-null timestamp of the state history."""
    return F.array_max(F.col(f"{estado}.timestamp"))


def case_states(master: DataFrame, rules: DataFrame) -> DataFrame:
    """Master rows with flow profile, current state and status attached."""
    out = with_profile(master, rules)
    out = out.withColumn("current", H.latest("estado", "estado")["v"])
    return out.withColumn("status", status_of(F.col("current")))


def case_status(master: DataFrame, rules: DataFrame) -> DataFrame:
    return case_states(master, rules).select("ref", "status")


def next_steps(master: DataFrame, rules: DataFrame) -> DataFrame:
    """Allowed successors of each case's current state with declared probabilities."""
    out = with_profile(master, rules).withColumn("current", H.latest("estado", "estado")["v"])
    return (out.select("ref", "current", F.explode(leaving(F.col("current"))).alias("e"))
               .select("ref", F.col("current").alias("estado"),
                       F.col("e.to_state").alias("to_state"), F.col("e.p").alias("p")))


def _chance(seed: int, purpose: str, *cols: str) -> Column:
    """A number in [0, 1) that depends on the seed, the purpose and the row's columns alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(purpose), *cols), 11) * F.lit(2.0 ** -53)


def draw_next_events(master: DataFrame, rules: DataFrame, seed: int, at: Column) -> DataFrame:
    """At most one coherent next update of every case, as ``ref``, ``cuantia`` and ``estado``.

    Each master row draws one of its next steps with the declared probabilities; what they leave open
    draws none. Of the rows with a finite current amount 40% also get a new one, lower by a whole
    number up to 500 but never negative. Draws depend on the seed and the row, so reruns agree.
    """
    row = master.columns
    out = with_profile(master, rules).withColumn("current", H.latest("estado", "estado")["v"])
    start = F.struct(_chance(seed, "step", *row).alias("left"), F.lit(None).cast("string").alias("to_state"))

    def draw(acc: Column, e: Column) -> Column:
        p = F.coalesce(e["p"], F.lit(0.0))
        hit = (acc["left"] >= 0) & (acc["left"] < p)
        return F.struct((acc["left"] - p).alias("left"), F.when(hit, e["to_state"]).otherwise(acc["to_state"]).alias("to_state"))

    amount = F.col("amount")
    most = F.least(F.lit(500), F.floor(amount))
    lower = F.when(amount < 1, F.lit(0.0)).otherwise(amount - 1 - F.floor(F.col("cut") * most))
    changes = (_chance(seed, "amount", *row) < 0.4) & ~F.isnan(amount) & (F.abs(amount) < float("inf"))
    return (out.withColumn("to_state", F.aggregate(leaving(F.col("current")), start, draw)["to_state"]).where(F.col("to_state").isNotNull())
               .withColumn("amount", H.latest("cuantia", "importe")["v"]).withColumn("cut", _chance(seed, "cut", *row))
               .select("ref", F.when(changes, F.array(F.struct(lower.alias("importe"), at.alias("timestamp"))))
                       .otherwise(F.array().cast("array<struct<importe:double,timestamp:timestamp>>")).alias("cuantia"),
                       F.array(F.struct(F.col("to_state").alias("estado"), at.alias("timestamp"))).alias("estado")))


def transition_audit(master: DataFrame, rules: DataFrame) -> DataFrame:
    """Verdict for every state entry: ``unknown_state``, ``repeat``, ``ok`` or ``illegal``."""
    out = H.with_positions(with_profile(master, rules), "estado", "steps")
    out = out.select("ref", "edges", "states", F.explode_outer("steps").alias("s")).where(F.col("s").isNotNull())
    prev, cur = F.col("s.prev"), F.col("s.v")
    verdict = (F.when(cur.isNull() | ~is_known(cur), F.lit("unknown_state"))
                .when(cur == prev, F.lit("repeat"))
                .when(edge_exists(prev, cur), F.lit("ok"))
                .otherwise(F.lit("illegal")))
    return out.select("ref", F.col("s.pos").cast("int").alias("pos"),
                      prev.alias("from_state"), cur.alias("to_state"), verdict.alias("verdict"))


def branch_rates(master: DataFrame, rules: DataFrame) -> DataFrame:
    """Observed against declared branch probabilities, one row per rule.

    For a rule a -> b, ``n`` counts consecutive entry pairs (a, b) in the
    flow's histories and the denominator counts every entry equal to a, so
    cases that stop at a count; for the start rule, ``n`` counts histories
    starting with b and the denominator the flow's non-empty histories.
    """
    rows = H.with_positions(master.select(flow_of().alias("flow"), "estado"), "estado", "steps")
    entries = rows.select("flow", F.explode_outer("steps").alias("s")).where(F.col("s").isNotNull())
    # One pass over master; what follows works on a row for each kind of transition.
    kinds = written_once(entries.groupBy("flow", F.col("s.prev").alias("prev"), F.col("s.v").alias("v"),
                                         (F.col("s.pos") == 1).alias("first")).agg(F.count(F.lit(1)).alias("n")), "branch-rates")
    pairs = (kinds.where(~F.col("first")).groupBy("flow", F.col("prev").alias("from_state"), F.col("v").alias("to_state"))
                  .agg(F.sum("n").alias("n_pair")))
    firsts = kinds.where("first").groupBy("flow", F.col("v").alias("to_state")).agg(F.sum("n").alias("n_first"))
    per_state = kinds.groupBy("flow", F.col("v").alias("from_state")).agg(F.sum("n").alias("d_state"))
    started = kinds.where("first").groupBy("flow").agg(F.sum("n").alias("d_start"))
    r = rules.select("flow", "from_state", "to_state", "p")
    out = (r.join(pairs, ["flow", "from_state", "to_state"], "left")
            .join(firsts, ["flow", "to_state"], "left")
            .join(per_state, ["flow", "from_state"], "left")
            .join(started, ["flow"], "left"))
    start = F.col("from_state").isNull()
    n = F.coalesce(F.when(start, F.col("n_first")).otherwise(F.col("n_pair")), F.lit(0)).cast("long")
    d = F.coalesce(F.when(start, F.col("d_start")).otherwise(F.col("d_state")), F.lit(0))
    return out.select("flow", "from_state", "to_state", n.alias("n"),
                      F.when(d > 0, n / d).alias("observed"), F.col("p").cast("double").alias("p"))


def expected_steps(edges: list[tuple]) -> dict[str | None, float]:
    """Expected further steps from each state of ``edges`` (from_state, to_state, p); None is the start.

    ``E(x) = sum over rules leaving x of p * (1 + E(to_state))``; a state with
    no leaving rule has E = 0 and missing probability mass ends the case. The
    equations are solved together, so rules may contain cycles; from states
    that may enter a cycle no case can leave, the number is infinite.
    """
    states = list(dict.fromkeys([None, *[x for a, b, _ in edges for x in (a, b)]]))
    at = {x: i for i, x in enumerate(states)}
    step = np.zeros((len(states), len(states)))
    for a, b, p in edges:
        step[at[a], at[b]] += p or 0.0
    reach = (step > 0) | np.eye(len(states), dtype=bool)
    for k in range(len(states)):
        reach |= reach[:, [k]] & reach[[k]]
    ends = (reach & (step.sum(1) < 1 - P_EPSILON)).any(1)
    finite = ~(reach & ~ends).any(1)
    out = np.full(len(states), np.inf)
    own = step[np.ix_(finite, finite)]
    out[finite] = np.linalg.solve(np.eye(len(own)) - own, own.sum(1))
    return dict(zip(states, out.tolist()))


def with_expected_steps(profiles: DataFrame) -> DataFrame:
    """Add to each flow profile ``expected`` (state -> E) and ``expected_start``.

    The rules of a flow are solved on the Spark driver; there may be
    ``MAX_BROADCAST_RULES`` flows at most.
    """
    rows = profiles.select("flow", "edges").limit(MAX_BROADCAST_RULES + 1).collect()
    if len(rows) > MAX_BROADCAST_RULES:
        raise ValueError(f"more than {MAX_BROADCAST_RULES} flows")
    solved = [(r["flow"], expected_steps([tuple(e) for e in r["edges"]])) for r in rows]
    solved = [(flow, {k: v for k, v in e.items() if k is not None}, e[None]) for flow, e in solved]
    table = profiles.sparkSession.createDataFrame(solved, "flow string, expected map<string,double>, expected_start double")
    return F.broadcast(profiles.join(F.broadcast(table), "flow"))
