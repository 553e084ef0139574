"""Workflow operators on hand-made cases."""

from __future__ import annotations

import pytest

from docketflow.operators import workflow as W
from docketflow.plans.workflow_reports import amount_audit_of
from tests.helpers import amounts, master_df, rules_df, states

CASES = [
    ("c1", "Verbal", [], [], ["not_started"], ["Demanda"]),
    ("c2", "Verbal", ["Demanda", "Contestación"], ["ok", "ok"], ["open"], ["Vista", "Sentencia"]),
    ("c3", "Verbal", ["Demanda", "Contestación", "Sentencia"], ["ok", "ok", "ok"], ["appealable"], ["Recurso"]),
    ("c4", "Ordinario", ["Demanda", "Contestación", "Sentencia"], ["ok", "ok", "illegal"], ["appealable"], ["Recurso"]),
    ("c5", None, ["Demanda", "Contestación"], ["ok", "ok"], ["open"], ["Audiencia Previa"]),
    ("c6", "Verbal", ["Demanda", "Demanda"], ["ok", "repeat"], ["open"], ["Contestación"]),
    ("c7", "Verbal", ["Demanda", "Juicio"], ["ok", "unknown_state"], ["unknown_state"], []),
    ("c8", "Verbal", ["Demanda", "Sentencia definitiva"], ["ok", "illegal"], ["closed"], []),
]


@pytest.fixture(scope="module")
def master(spark):
    rows = [(ref, proc, "Juzgado 1", [], states(*[(s, i) for i, s in enumerate(path)]))
            for ref, proc, path, *_ in CASES]
    return master_df(spark, rows)


def test_status_audit_next_steps(spark, master):
    rules = rules_df(spark)
    status = {r.ref: r.status for r in W.case_status(master, rules).collect()}
    audit = {}
    for r in W.transition_audit(master, rules).orderBy("ref", "pos").collect():
        audit.setdefault(r.ref, []).append(r.verdict)
    nxt = {}
    for r in W.next_steps(master, rules).collect():
        nxt.setdefault(r.ref, []).append(r.to_state)
    for ref, _, _, verdicts, st, successors in CASES:
        assert status[ref] == st[0], ref
        assert audit.get(ref, []) == verdicts, ref
        assert sorted(nxt.get(ref, [])) == sorted(successors), ref


def test_expected_steps_values(spark):
    prof = W.with_expected_steps(W.flow_profiles(rules_df(spark)))
    rows = {r.flow: r for r in prof.collect()}
    assert rows["Verbal"].expected["Demanda"] == pytest.approx(3.0)
    assert rows["Verbal"].expected_start == pytest.approx(4.0)
    assert rows["Verbal"].expected["Sentencia definitiva"] == 0.0
    assert rows["Ordinario"].expected["Sentencia"] == pytest.approx(0.6)


def test_amount_audit_example(spark):
    m = master_df(spark, [("a", "Verbal", "J", amounts((2000, 1), (1500, 2), (999, 3), (1000, 4), (1000, 5), (-1, 6),
                                                         (None, 7)), [])])
    got = [r.verdict for r in amount_audit_of(m).orderBy("pos").collect()]
    assert got == ["ok", "ok", "excess_drop", "increase", "ok", "negative"]


def test_final_states_ignore_start_edge(spark):
    prof = {r.flow: r for r in W.flow_profiles(rules_df(spark)).collect()}
    assert prof["Verbal"].finals == ["Sentencia definitiva"]
    assert prof["Ordinario"].finals == ["Sentencia definitiva"]
