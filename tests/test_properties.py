"""Property tests: legal workflow paths pass the audit; amounts that only fall pass theirs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from docketflow.operators import workflow as W
from docketflow.plans.workflow_reports import amount_audit_of
from tests.helpers import amounts, master_df, rules_df, states

RULES = {
    "Verbal": {None: ["Demanda"], "Demanda": ["Contestación"], "Contestación": ["Vista", "Sentencia"],
               "Vista": ["Sentencia"], "Sentencia": ["Recurso"], "Recurso": ["Oposición a recurso"],
               "Oposición a recurso": ["Sentencia definitiva"]},
    "Ordinario": {None: ["Demanda"], "Demanda": ["Contestación"], "Contestación": ["Audiencia Previa"],
                  "Audiencia Previa": ["Juicio", "Sentencia"], "Juicio": ["Sentencia"],
                  "Sentencia": ["Recurso"], "Recurso": ["Oposición a recurso"],
                  "Oposición a recurso": ["Sentencia definitiva"]},
}


@st.composite
def legal_case(draw):
    flow = draw(st.sampled_from(sorted(RULES)))
    path, state = [], None
    for _ in range(draw(st.integers(0, 8))):
        options = RULES[flow].get(state)
        if not options:
            break
        state = draw(st.sampled_from(options))
        path.append(state)
    return flow, path


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(legal_case(), min_size=20, max_size=40))
def test_legal_paths_pass_the_transition_audit(spark, cases):
    rows = [(f"c{i}", flow, "Juzgado 1", [], states(*[(s, d) for d, s in enumerate(path)]))
            for i, (flow, path) in enumerate(cases)]
    verdicts = {r.verdict for r in W.transition_audit(master_df(spark, rows), rules_df(spark)).collect()}
    assert verdicts <= {"ok"}


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(st.integers(0, 500), min_size=0, max_size=6), min_size=10, max_size=20),
       st.integers(0, 10_000))
def test_falling_amounts_pass_the_amount_audit(spark, drops, start):
    rows = []
    for i, steps in enumerate(drops):
        value, hist = float(start + 500 * len(steps)), []
        for d, drop in enumerate([0] + steps):
            value -= drop
            hist.append((value, d))
        rows.append((f"a{i}", "Verbal", "Juzgado 1", amounts(*hist), []))
    verdicts = {r.verdict for r in amount_audit_of(master_df(spark, rows)).collect()}
    assert verdicts <= {"ok"}


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(
    st.text(min_size=1, max_size=12),
    st.lists(st.tuples(st.floats(allow_nan=False, allow_infinity=False, width=64),
                       st.datetimes(min_value=__import__("datetime").datetime(1971, 1, 1),
                                    max_value=__import__("datetime").datetime(2200, 1, 1))), max_size=3),
    st.lists(st.tuples(st.text(max_size=12),
                       st.datetimes(min_value=__import__("datetime").datetime(1971, 1, 1),
                                    max_value=__import__("datetime").datetime(2200, 1, 1))), max_size=3)),
    min_size=30, max_size=60))
def test_publish_then_parse_returns_the_rows(spark, rows):
    """Random text (any Unicode, quotes, escapes), amounts and microsecond times survive a round trip."""
    from pyspark.sql import functions as F
    from docketflow import schemas
    from docketflow.functions import encode
    from docketflow.functions import payload as P
    data = [(ref, c, e, None) for ref, c, e in rows]
    df = spark.createDataFrame(data, schemas.STAGING)
    msgs = df.select("ref", "cuantia", "estado", encode.case_event_json().cast("binary").alias("payload"))
    out = P.validate_messages(spark, msgs.withColumnRenamed("ref", "r0").withColumnRenamed("cuantia", "c0")
                              .withColumnRenamed("estado", "e0"))
    bad = out.where(F.col("reject_reason").isNotNull() | (F.col("ref") != F.col("r0"))
                    | ~F.col("cuantia").eqNullSafe(F.col("c0")) | ~F.col("estado").eqNullSafe(F.col("e0")))
    problems = bad.collect()
    assert not problems, problems[:3]
