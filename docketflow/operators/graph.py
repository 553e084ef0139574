"""Reachability over observed state transitions, as iterated joins.

The graph is small (states of a workflow), but it is derived from the data
and kept as a DataFrame: each round is one join, and the loop stops when a
round adds nothing. Intermediate results are checkpointed to the
session's checkpoint folder so lineage stays short however many rounds run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow.session import ensure_checkpoint_dir


def observed_edges(master: DataFrame, group: str = "procedimiento") -> DataFrame:
    """Distinct (group, a, b) with consecutive entries a then b in some history."""
    from docketflow.functions import history as H
    rows = H.with_positions(master.select(group, "estado"), "estado", "steps")
    return (rows.select(group, F.explode_outer("steps").alias("s")).where(F.col("s").isNotNull())
                .where(F.col("s.pos") > 1)
                .select(group, F.col("s.prev").alias("from_state"), F.col("s.v").alias("to_state"))
                .distinct())


def reachability(edges: DataFrame, group: str = "procedimiento") -> DataFrame:
    """All (group, from_state, to_state) connected by >= 1 edge, with the fewest edges.

    Breadth-first: round k extends the pairs first found in round k - 1 by one
    edge and keeps those not found before. Null is a value for every column.
    """
    keys = [group, "from_state", "to_state"]
    ensure_checkpoint_dir(edges.sparkSession)
    # Materialise the edges once: every round joins them again.
    edges = edges.checkpoint()
    found = edges.select(*keys, F.lit(1).alias("min_hops")).checkpoint()
    frontier = found
    hops = 1
    while True:
        hops += 1
        step = frontier.alias("f").join(
            edges.alias("e"),
            F.col(f"f.{group}").eqNullSafe(F.col(f"e.{group}")) & F.col("f.to_state").eqNullSafe(F.col("e.from_state")))
        step = step.select(F.col(f"f.{group}").alias(group), F.col("f.from_state").alias("from_state"),
                           F.col("e.to_state").alias("to_state")).distinct()
        new = step.alias("n").join(
            found.alias("d"),
            F.col(f"n.{group}").eqNullSafe(F.col(f"d.{group}"))
            & F.col("n.from_state").eqNullSafe(F.col("d.from_state"))
            & F.col("n.to_state").eqNullSafe(F.col("d.to_state")), "left_anti")
        new = new.select(*keys, F.lit(hops).alias("min_hops")).checkpoint()
        if new.isEmpty():
            return found
        found = found.unionByName(new).checkpoint()
        frontier = new
