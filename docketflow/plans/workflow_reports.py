"""Workflow and lifecycle reports: status, next steps, audits, openings and closings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketflow.functions import history as H
from docketflow.functions import timeutil as TU
from docketflow.operators import graph as G
from docketflow.operators import workflow as W
from docketflow.plans import common
from docketflow.session import written_once


def case_status(spark: SparkSession, folder: str) -> DataFrame:
    """Every case classified as not_started, unknown_state, closed, appealable or open."""
    return W.case_status(common.master(spark, folder), common.rules(spark, folder))


def next_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Allowed next states of every case from its current state, with their probabilities."""
    return W.next_steps(common.master(spark, folder), common.rules(spark, folder))


def transition_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every recorded state change checked against the workflow rules."""
    return W.transition_audit(common.master(spark, folder), common.rules(spark, folder))


def branch_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Observed branch frequencies next to the declared probabilities."""
    return W.branch_rates(common.master(spark, folder), common.rules(spark, folder))


def expected_remaining_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Expected number of further steps of each case from its current state."""
    profiles = W.with_expected_steps(W.profiles_for_join(common.rules(spark, folder)))
    profiles = profiles.select(F.col("flow").alias("__flow"), "states", "expected", "expected_start")
    cases = common.master(spark, folder).select(
        "ref", W.flow_of().alias("flow"), H.latest("estado", "estado")["v"].alias("current"))
    joined = cases.join(profiles, cases["flow"] == profiles["__flow"])
    known = F.col("current").isNull() | F.array_contains(F.col("states"), F.col("current"))
    value = F.when(F.col("current").isNull(), F.col("expected_start")).otherwise(
        F.element_at(F.col("expected"), F.col("current")))
    return joined.where(known).select("ref", F.col("current").alias("estado"), value.alias("expected_steps"))


def reachable_states(spark: SparkSession, folder: str) -> DataFrame:
    """From each state, the states cases went on to reach and the fewest transitions needed."""
    edges = G.observed_edges(common.master(spark, folder))
    return G.reachability(edges).select("procedimiento", "from_state", "to_state",
                                        F.col("min_hops").cast("int").alias("min_hops"))


def _lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    cases = W.with_profile(common.master(spark, folder), common.rules(spark, folder))
    return (cases.withColumn("opened_at", W.opening_time())
                 .withColumn("closed_at", W.closing_time()))


def court_monthly_intake(spark: SparkSession, folder: str) -> DataFrame:
    """New cases per court and calendar month, a case opening at its first state time."""
    m = common.master(spark, folder).withColumn("opened_at", W.opening_time())
    return (m.where(F.col("opened_at").isNotNull())
             .groupBy("juzgado", TU.utc_month_start_date("opened_at").alias("month"))
             .agg(F.count(F.lit(1)).alias("n_opened")))


def court_monthly_closures(spark: SparkSession, folder: str) -> DataFrame:
    """Cases closed per court and calendar month, closing at the first final state."""
    m = _lifecycle(spark, folder)
    return (m.where(F.col("closed_at").isNotNull())
             .groupBy("juzgado", TU.utc_month_start_date("closed_at").alias("month"))
             .agg(F.count(F.lit(1)).alias("n_closed")))


def court_clearance_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per court and month: cases opened, cases closed and the clearance rate (closed / opened).

    A rate above 1 means the court closed more cases than it received that
    month. Months with openings or closings appear; the rate is null when
    nothing was opened.
    """
    opened = court_monthly_intake(spark, folder)
    closed = court_monthly_closures(spark, folder).select(
        F.col("juzgado").alias("c_juzgado"), F.col("month").alias("c_month"), "n_closed")
    cond = opened["juzgado"].eqNullSafe(closed["c_juzgado"]) & (opened["month"] == closed["c_month"])
    both = opened.join(closed, cond, "full_outer")
    court = F.when(F.col("month").isNotNull(), F.col("juzgado")).otherwise(F.col("c_juzgado"))
    out = both.select(court.alias("juzgado"),
                      F.coalesce("month", "c_month").alias("month"),
                      F.coalesce("n_opened", F.lit(0)).cast("long").alias("n_opened"),
                      F.coalesce("n_closed", F.lit(0)).cast("long").alias("n_closed"))
    return out.withColumn("clearance_rate", F.when(F.col("n_opened") > 0, F.col("n_closed") / F.col("n_opened")))


def daily_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Open cases per day with the cases opened and closed that day.

    Openings and closings are counted per day (a small table: one row per
    day), then a running sum over the days gives the backlog.
    """
    m = _lifecycle(spark, folder).where(F.col("opened_at").isNotNull())
    m = m.withColumn("last_at", W.last_change_time())
    events = m.select(F.explode(F.array(
        F.struct(TU.utc_date("opened_at").alias("day"), F.lit(1).alias("o"), F.lit(0).alias("c")),
        F.struct(TU.utc_date("closed_at").alias("day"), F.lit(0).alias("o"), F.lit(1).alias("c")))).alias("e"))
    per_day = (events.where(F.col("e.day").isNotNull())
                     .groupBy(F.col("e.day").alias("day"))
                     .agg(F.sum("e.o").cast("long").alias("n_opened"), F.sum("e.c").cast("long").alias("n_closed")))
    calendar = (m.agg(F.min(TU.utc_date("opened_at")).alias("lo"), F.max(TU.utc_date("last_at")).alias("hi"))
                 .where(F.col("lo").isNotNull())
                 .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day")))
    days = calendar.join(per_day, "day", "left").na.fill(0, ["n_opened", "n_closed"])
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("day", "n_opened", "n_closed",
                       (F.sum("n_opened").over(running) - F.sum("n_closed").over(running)).cast("long").alias("n_open"))


def _at_default(spark, folder, at):
    return at if at is not None else common.latest_state_time(common.master(spark, folder))


def stalled_cases(spark: SparkSession, folder: str, at=None, min_days: float = 90) -> DataFrame:
    """Open or appealable cases whose state has not changed for over ``min_days`` at ``at``.

    ``at`` defaults to the newest state time in master.
    """
    at = F.lit(_at_default(spark, folder, at)).cast("timestamp")
    c = W.case_states(common.master(spark, folder), common.rules(spark, folder))
    c = c.withColumn("last_change_at", W.last_change_time())
    c = c.withColumn("idle_days", TU.days_between(at, F.col("last_change_at")))
    return (c.where(F.col("status").isin("open", "appealable") & F.col("last_change_at").isNotNull()
                    & (F.col("idle_days") > F.lit(float(min_days))))
             .select("ref", "juzgado", F.col("current").alias("estado"), "last_change_at", "idle_days"))


def open_case_ages(spark: SparkSession, folder: str, at=None) -> DataFrame:
    """Age at ``at`` (default: newest state time) of every unfinished case, from its first state."""
    at = F.lit(_at_default(spark, folder, at)).cast("timestamp")
    c = W.case_states(common.master(spark, folder), common.rules(spark, folder))
    c = c.withColumn("opened_at", W.opening_time())
    return (c.where(F.col("status").isin("open", "appealable") & F.col("opened_at").isNotNull())
             .select("ref", "procedimiento", "juzgado", "opened_at",
                     TU.days_between(at, F.col("opened_at")).alias("age_days")))


def _steps(master: DataFrame, *cols) -> DataFrame:
    rows = H.with_positions(master.select(*cols, "estado"), "estado", "steps")
    return rows.select(*cols, F.explode_outer("steps").alias("s")).where(F.col("s").isNotNull())


def transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Observed transition matrix per procedure, allowed or not."""
    s = _steps(common.master(spark, folder), "ref", "procedimiento").where(F.col("s.pos") > 1)
    return (s.groupBy("procedimiento", F.col("s.prev").alias("from_state"), F.col("s.v").alias("to_state"))
             .agg(F.count(F.lit(1)).alias("n_transitions"), F.count_distinct("ref").alias("n_refs")))


def path_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct state sequences followed by cases, with their frequency per procedure."""
    m = common.master(spark, folder)
    paths = m.select("procedimiento", F.coalesce(
        F.transform(H.ordered("estado", "estado"), lambda x: x["v"]), F.array().cast("array<string>")).alias("path"))
    counted = paths.groupBy("procedimiento", "path").agg(F.count(F.lit(1)).alias("n_cases"))
    totals = written_once(m.groupBy(F.col("procedimiento").alias("p")).agg(F.count(F.lit(1)).alias("total")), "path-totals")
    joined = counted.join(totals, counted["procedimiento"].eqNullSafe(totals["p"]))
    return joined.select("procedimiento", "path", "n_cases", (F.col("n_cases") / F.col("total")).alias("share"))


def _month_index(d):
    return F.year(d) * 12 + F.month(d) - 1


def _month_of_index(i):
    return F.make_date((i / 12).cast("int"), (F.pmod(i, F.lit(12)) + 1).cast("int"), F.lit(1))


def _month_spans(timed: DataFrame, keep: list[str], hi):
    """Months each entry holds: from its own month to the month before the next entry (or ``hi``).

    ``timed`` has ``h``, the timestamped entries of a history in history order
    as ``struct(ts, v)``, plus the ``keep`` columns.
    """
    spans = timed.select(*keep, F.posexplode("h").alias("i", "e"), "h").select(
        *keep, F.col("e.v").alias("v"),
        _month_index(TU.utc_date("e.ts")).alias("m1"),
        F.coalesce(_month_index(TU.utc_date(F.get(F.col("h"), F.col("i") + 1)["ts"])) - 1, F.lit(hi)).alias("m2"))
    return spans.where(F.col("m2") >= F.col("m1"))


def _levels_by_month(spans: DataFrame, keys: list[str], weight, hi) -> DataFrame:
    """Running totals per ``keys`` and month from +weight / -weight deltas at span ends.

    Each span adds its weight at its first month and removes it after its
    last, so the work is proportional to the entries, not to cases x months.
    """
    deltas = spans.select(*keys, F.explode(F.array(
        F.struct(F.col("m1").alias("m"), weight.alias("d")),
        F.struct((F.col("m2") + 1).alias("m"), (-weight).alias("d")))).alias("x"))
    per_month = (deltas.where(F.col("x.m") <= F.lit(hi))
                       .groupBy(*keys, F.col("x.m").alias("m")).agg(F.sum("x.d").alias("d")))
    w = Window.partitionBy(*keys).orderBy("m")
    levels = per_month.select(*keys, "m",
                              F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("n"),
                              F.coalesce(F.lead("m").over(w) - 1, F.lit(hi)).alias("until"))
    return levels.select(*keys, "n", F.explode(F.sequence("m", "until")).alias("m"))


def _month_bounds(timed: DataFrame):
    b = timed.select(F.explode("h").alias("e")).agg(
        F.min(_month_index(TU.utc_date("e.ts"))).alias("lo"), F.max(_month_index(TU.utc_date("e.ts"))).alias("hi"))
    return b.first()


def state_counts_by_month_end(spark: SparkSession, folder: str) -> DataFrame:
    """Cases standing in each state at the end of every calendar month.

    An entry holds a case's state at the end of every month from its own
    month up to the month before the next timestamped entry (or the last
    month). Instead of pairing every case with every month, each entry adds
    +1 at its first month and -1 after its last, and a running sum per state
    over the (few) months gives the counts.
    """
    m = common.master(spark, folder)
    timed = m.select(F.sort_array(F.filter(H.keyed("estado", "estado"), lambda x: x["ts"].isNotNull())).alias("h"))
    b = _month_bounds(timed)
    if b["lo"] is None:
        return spark.createDataFrame([], "month date, estado string, n_cases bigint")
    spans = _month_spans(timed, [], b["hi"]).withColumnRenamed("v", "estado")
    levels = _levels_by_month(spans, ["estado"], F.lit(1), b["hi"])
    return (levels.where(F.col("n") > 0)
                  .select(_month_of_index(F.col("m")).alias("month"), "estado",
                          F.col("n").cast("long").alias("n_cases")))


def court_backlog_by_month_end(spark: SparkSession, folder: str) -> DataFrame:
    """Open cases per court at the end of every calendar month.

    A case is open at a month end when it opened (first timestamped state)
    before the next month began and had not closed (first final state) by
    then. Each case adds +1 at its opening month and -1 at its closing
    month; a running sum per court over the months gives the backlog. Months
    run over all state timestamps; only months with open cases appear.
    """
    m = _lifecycle(spark, folder).where(F.col("opened_at").isNotNull())
    b = m.agg(F.min(_month_index(TU.utc_date("opened_at"))).alias("lo"),
              F.max(_month_index(TU.utc_date(W.last_change_time()))).alias("hi")).first()
    if b["lo"] is None:
        return spark.createDataFrame([], "juzgado string, month date, n_open bigint")
    spans = m.select("juzgado", _month_index(TU.utc_date("opened_at")).alias("m1"),
                     F.coalesce(_month_index(TU.utc_date("closed_at")) - 1, F.lit(b["hi"])).alias("m2"),
                     F.lit(None).cast("string").alias("v"))
    spans = spans.where(F.col("m2") >= F.col("m1"))
    levels = _levels_by_month(spans, ["juzgado"], F.lit(1), b["hi"])
    return (levels.where(F.col("n") > 0)
                  .select("juzgado", _month_of_index(F.col("m")).alias("month"),
                          F.col("n").cast("long").alias("n_open")))


def claim_exposure_by_month_end(spark: SparkSession, folder: str) -> DataFrame:
    """Total claimed amount outstanding per procedure at the end of every calendar month.

    A case's claim at a month end is the importe of its latest amount entry
    with a timestamp before the next month (ties by importe, greatest
    last); null and non-finite amounts are dropped first. Months run over the amount
    timestamps. Same delta technique as the state counts, weighted by the
    amount.
    """
    m = common.master(spark, folder)
    amounts = F.filter(H.keyed("cuantia", "importe"), lambda x: x["ts"].isNotNull() & (F.abs(x["v"]) < float("inf")))
    timed = m.select("procedimiento", F.sort_array(amounts).alias("h"))
    b = _month_bounds(timed)
    if b["lo"] is None:
        return spark.createDataFrame([], "month date, procedimiento string, n_cases bigint, claimed double")
    spans = _month_spans(timed, ["procedimiento"], b["hi"])
    counts = _levels_by_month(spans, ["procedimiento"], F.lit(1), b["hi"]).withColumnRenamed("n", "n_cases")
    sums = _levels_by_month(spans, ["procedimiento"], F.col("v"), b["hi"]).withColumnRenamed("n", "claimed")
    cond = counts["procedimiento"].eqNullSafe(sums["procedimiento"]) & (counts["m"] == sums["m"])
    joined = counts.join(sums, cond).select(counts["procedimiento"], counts["m"], "n_cases", "claimed")
    return (joined.where(F.col("n_cases") > 0)
                  .select(_month_of_index(F.col("m")).alias("month"), "procedimiento",
                          F.col("n_cases").cast("long").alias("n_cases"), F.col("claimed").cast("double")))


def procedure_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Cases whose history holds states that only the other procedure's workflow uses.

    Such a case was probably filed under the wrong procedure (or its
    procedure is misspelt and defaulted to ``Ordinario``). One row per such
    master row: ref, procedimiento as stored, the flow it follows and the
    sorted foreign states found.
    """
    cases = W.with_profile(common.master(spark, folder), common.rules(spark, folder))
    texts = F.array_distinct(F.col("estado.estado"))
    foreign = F.array_sort(F.filter(texts, lambda s: ~F.array_contains(F.col("states"), s)
                                    & F.array_contains(F.col("all_states"), s)))
    out = cases.select("ref", "procedimiento", "flow", foreign.alias("foreign_states"))
    return out.where(F.size("foreign_states") > 0)


def step_durations_of(master: DataFrame) -> DataFrame:
    """(procedimiento, estado, days) for every completed step."""
    s = _steps(master, "procedimiento")
    done = s.where(F.col("s.ts").isNotNull() & F.col("s.next_ts").isNotNull())
    return done.select("procedimiento", F.col("s.v").alias("estado"),
                       TU.days_between(F.col("s.next_ts"), F.col("s.ts")).alias("days"))


def step_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Days spent in each completed step, per procedure and state."""
    d = step_durations_of(common.master(spark, folder))
    return d.groupBy("procedimiento", "estado").agg(
        F.count(F.lit(1)).alias("n"), F.min("days").alias("min_days"),
        F.avg("days").alias("avg_days"), F.max("days").alias("max_days"))


def amount_audit_of(master: DataFrame, max_drop: float = 500.0) -> DataFrame:
    amounts = F.filter(H.ordered("cuantia", "importe"), lambda x: x["v"].isNotNull())
    rows = master.select("ref", amounts.alias("h"))
    s = F.col("h")
    rows = rows.select("ref", F.explode(F.transform(s, lambda x, i: F.struct(
        (i + 1).alias("pos"), x["v"].alias("importe"), (x["v"] - F.get(s, i - 1)["v"]).alias("delta")))).alias("e"))
    delta, imp = F.col("e.delta"), F.col("e.importe")
    verdict = (F.when(imp < 0, F.lit("negative"))
                .when(delta > 0, F.lit("increase"))
                .when(delta < -F.lit(float(max_drop)), F.lit("excess_drop"))
                .otherwise(F.lit("ok")))
    return rows.select("ref", F.col("e.pos").cast("int").alias("pos"), imp.alias("importe"),
                       delta.alias("delta"), verdict.alias("verdict"))


def amount_audit(spark: SparkSession, folder: str, max_drop: float = 500.0) -> DataFrame:
    """Every claim-amount change checked: amounts only fall, by at most ``max_drop``, never below 0."""
    return amount_audit_of(common.master(spark, folder), max_drop)


def appeals_by_court(spark: SparkSession, folder: str) -> DataFrame:
    """Per court: cases, cases that reached a judgment, appealed cases and the appeal rate."""
    m = common.master(spark, folder)
    g = m.groupBy("juzgado").agg(
        F.count(F.lit(1)).alias("n_cases"),
        F.count_if(H.holds_state("Sentencia")).alias("n_sentenced"),
        F.count_if(H.holds_state("Recurso")).alias("n_appealed"))
    return g.withColumn("appeal_rate", F.when(F.col("n_sentenced") > 0,
                                              F.col("n_appealed") / F.col("n_sentenced")))


def amount_reduction_by_court(spark: SparkSession, folder: str) -> DataFrame:
    """Per court: total initial and current claim amounts and their reduction."""
    m = common.master(spark, folder)
    amounts = F.filter(H.keyed("cuantia", "importe"), lambda x: x["v"].isNotNull())
    c = m.select("juzgado", F.array_min(amounts)["v"].alias("initial"), F.array_max(amounts)["v"].alias("current"))
    g = (c.where(F.col("initial").isNotNull())
          .groupBy("juzgado").agg(F.count(F.lit(1)).alias("n_with_amounts"),
                                  F.sum("initial").alias("initial_total"),
                                  F.sum("current").alias("current_total")))
    g = g.withColumn("reduction", F.col("initial_total") - F.col("current_total"))
    return g.withColumn("reduction_share", F.when(F.col("initial_total") != 0,
                                                  F.col("reduction") / F.col("initial_total")))


# Accuracy of the quantile sketches: rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def state_dwell_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of days spent in each state, per procedure."""
    d = step_durations_of(common.master(spark, folder))
    g = d.groupBy("procedimiento", "estado").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("days", [0.5, 0.9], QUANTILE_ACCURACY).alias("q"))
    return g.select("procedimiento", "estado", "n", F.col("q")[0].alias("p50_days"), F.col("q")[1].alias("p90_days"))
