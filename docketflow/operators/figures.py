"""Dashboard figures that follow master by adding and taking away what its changed cases contribute.

Every additive figure is a sum over cases: of ones for counts, of amounts for totals. When master changes, the
contributions of the rows it lost are taken away and those of its new rows added; no other case is read. The
figures are kept in one table, a row per dashboard row and measure, from which each dashboard is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketflow import schemas
from docketflow.functions import history as H
from docketflow.functions import timeutil as TU
from docketflow.operators import workflow as W
from docketflow.session import written_once
from docketflow.sources.store import VersionedTable

# A dashboard row is named by those of these columns that it has; the others are null.
KEY = ["dashboard", "procedimiento", "juzgado", "estado", "period", "measure"]
# Cases or entries behind a figure (none: no such row), its count or number of amounts, the finite amounts' sum,
# and how many amounts are not finite. All are sums, so what was added can be taken away again.
SUMS = ["n_behind", "n", "total", "n_nan", "n_above", "n_below"]
_AMOUNT_STEP = 0.005  # smaller differences between two sums of amounts are rounding


def contributions(master: DataFrame, rules: DataFrame) -> DataFrame:
    """What each case adds to each figure: ``KEY`` and ``SUMS``, one row per case or entry and measure."""
    def part(dashboard: str, measure: str, count=None, amount: Column | None = None, **key: Column) -> Column:
        finite = F.lit(True) if amount is None else ~F.isnan(amount) & (F.abs(amount) < float("inf"))
        flag = lambda test: F.coalesce(test.cast("long"), F.lit(0).cast("long"))
        named = [F.lit(dashboard), *[key.get(c, F.lit(None)).cast("timestamp" if c == "period" else "string") for c in KEY[1:-1]], F.lit(measure)]
        sums = ([F.lit(1), F.lit(1) if count is None else count, F.lit(0.0), *[F.lit(0)] * 3] if amount is None else
                [F.lit(1), flag(amount.isNotNull()), F.when(finite, amount).otherwise(0.0),
                 flag(F.isnan(amount)), flag(~F.isnan(amount) & (amount == float("inf"))), flag(amount == float("-inf"))])
        kinds = ["double" if name == "total" else "long" for name in SUMS]
        return F.struct(*[c.alias(n) for c, n in zip(named, KEY)], *[c.cast(t).alias(n) for c, t, n in zip(sums, kinds, SUMS)])

    proc, court, now = F.col("procedimiento"), F.col("juzgado"), F.col("current")
    entries = F.coalesce("estado", F.array().cast(schemas.MASTER["estado"].dataType))
    is_open = (F.col("status") == "open").cast("long")
    first, last = H.earliest("cuantia", "importe")["v"], H.latest("cuantia", "importe")["v"]
    each = F.flatten(F.transform(entries, lambda e: F.array(
        part("frequent_states", "n_entries", procedimiento=proc, estado=e["estado"]),
        part("frequent_states", "n_current", count=F.lit(0), procedimiento=proc, estado=e["estado"]))))
    steps = F.transform(F.filter(entries, lambda e: e["timestamp"].isNotNull()),
                        lambda e: part("step_evolution", "n_steps", period=TU.period_start(e["timestamp"], "day"), estado=e["estado"]))
    reached = F.transform(F.array_distinct(F.transform(entries, lambda e: e["estado"])),
                          lambda s: part("state_progression", "n_reached", procedimiento=proc, estado=s))
    current = F.filter(F.array(part("frequent_states", "n_current", procedimiento=proc, estado=now)), lambda _: F.size(entries) > 0)
    whole = F.array(
        part("cases_by_procedure", "n_cases", procedimiento=proc), part("court_state_matrix", "n_cases", juzgado=court, estado=now),
        part("court_workload", "n_cases", juzgado=court), part("court_workload", "n_open", count=is_open, juzgado=court),
        part("court_workload", "current_amount", amount=last, juzgado=court),
        part("case_kpis", "n_cases"), part("case_kpis", "n_open", count=is_open),
        part("case_kpis", "n_appealed", count=H.holds_state("Recurso").cast("long")),
        part("case_kpis", "initial_amount", amount=first), part("case_kpis", "current_amount", amount=last))
    cases = W.case_states(master, rules).select(F.explode(F.array(each, steps, reached, current, whole)).alias("parts"))
    return cases.select(F.inline("parts"))


def figures_of(master: DataFrame, rules: DataFrame) -> DataFrame:
    """All figures of ``master``."""
    return contributions(master, rules).groupBy(*KEY).agg(*[F.sum(c).alias(c) for c in SUMS])


def value(prefix: str = "") -> Column:
    """A figure as its dashboard shows it: null without a row, or for a sum without amounts."""
    behind, n, total, nan, above, below = [F.col(prefix + c) for c in SUMS]
    amount = (F.when((nan > 0) | (above > 0) & (below > 0), float("nan")).when(above > 0, float("inf"))
              .when(below > 0, float("-inf")).when(n > 0, total))
    return F.when(behind > 0, F.when(F.col("measure").endswith("amount"), amount).otherwise(n.cast("double")))


def follow_master(spark: SparkSession, figures: VersionedTable, masters: VersionedTable, rules: DataFrame) -> DataFrame:
    """Bring the stored ``figures`` to the latest version of master; returns the figures that changed.

    A version of the figures has the number of the master version it shows, so a retried update finds its work
    done. Only the folders that one of the two master versions lacks are read. Without any figures yet, they
    are built from all of master, and nothing has changed. Columns: ``KEY``, ``before`` and ``after``.
    """
    shown, latest = figures.latest_version(), masters.latest_version()
    if shown is None:
        figures.publish(figures_of(masters.read(schemas.MASTER), rules), latest)
        shown = latest
    stored = figures.read_version(shown)
    sides = [stored.select(*KEY, *SUMS, *[F.col(c).alias(f"old_{c}") for c in SUMS])]
    for rows, sign in zip(masters.difference(shown, latest, schemas.MASTER), (-1, 1)):
        signed = [(sign * F.col(c)).alias(c) for c in SUMS]
        sides.append(contributions(rows, rules).select(*KEY, *signed, *[F.lit(0).cast(stored.schema[c].dataType).alias(f"old_{c}") for c in SUMS]))
    both = sides[0].unionByName(sides[1]).unionByName(sides[2]).groupBy(*KEY).agg(*[F.sum(c).alias(c) for c in (*SUMS, *[f"old_{c}" for c in SUMS])])
    both = written_once(both, "dashboard-changes")
    if latest > shown:
        figures.publish(both.where("n_behind > 0").select(*KEY, *SUMS), latest)
    before, after = F.col("before"), F.col("after")
    apart = before.isNull() | after.isNull() | ~F.col("measure").endswith("amount") | (F.abs(before - after) >= _AMOUNT_STEP)
    return both.select(*KEY, value("old_").alias("before"), value().alias("after")).where(~before.eqNullSafe(after) & apart)


def dashboard_from(figures: DataFrame, name: str) -> DataFrame:
    """One dashboard from the stored figures, with the columns that a full rebuild gives it."""
    keys = {"cases_by_procedure": ["procedimiento"], "court_state_matrix": ["juzgado", "estado"], "court_workload": ["juzgado"], "case_kpis": [],
            "frequent_states": ["procedimiento", "estado"], "state_progression": ["procedimiento", "estado"], "step_evolution": ["period", "estado"]}[name]
    measures = {"frequent_states": ["n_entries", "n_current"], "state_progression": ["n_reached"], "step_evolution": ["n_steps"],
                "court_workload": ["n_cases", "n_open", "current_amount"],
                "case_kpis": ["n_cases", "n_open", "n_appealed", "initial_amount", "current_amount"]}.get(name, ["n_cases"])
    kind = lambda m: "double" if m.endswith("amount") else "long"
    table = (figures.where(F.col("dashboard") == name).withColumn("value", value())
             .groupBy(*keys).agg(*[F.max(F.when(F.col("measure") == m, F.col("value"))).cast(kind(m)).alias(m) for m in measures]))
    if name == "cases_by_procedure":
        return table.withColumn("share", F.col("n_cases") / F.sum("n_cases").over(Window.partitionBy()))
    if name == "frequent_states":
        return table.withColumn("rank", F.rank().over(Window.partitionBy("procedimiento").orderBy(F.desc("n_entries"))))
    if name == "state_progression":
        cases = dashboard_from(figures, "cases_by_procedure").select(F.col("procedimiento").alias("p"), "n_cases")
        return table.join(cases, F.col("procedimiento").eqNullSafe(F.col("p"))).select(*keys, "n_reached", (F.col("n_reached") / F.col("n_cases")).alias("share"))
    return table
