"""Dashboards that follow master equal dashboards built anew."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from docketflow import schemas
from docketflow.operators import figures as G
from docketflow.operators import merge as M
from docketflow.plans import dashboard as D
from docketflow.plans.workflow_reports import common
from docketflow.sources.buckets import BucketedTable
from docketflow.sources.store import VersionedTable
from tests.conftest import assert_same_rows, rows_of_spark, table_folder
from tests.helpers import amounts, master_df, states


def rebuilt(master, rules):
    return {"cases_by_procedure": D.cases_by_procedure_of(master), "court_state_matrix": D.court_state_matrix_of(master),
            "court_workload": D.court_workload_of(master, rules), "case_kpis": D.case_kpis_of(master, rules),
            "frequent_states": D.frequent_states_of(master), "state_progression": D.state_progression_of(master), "step_evolution": D.step_evolution_of(master)}


def rows_in_cents(df):
    rounded = [F.round(c, 2).alias(c) if c.endswith("amount") else c for c in df.columns]
    return rows_of_spark(df.select(*rounded))


def test_figures_follow_merges_and_loads(spark):
    folder = table_folder("odd")
    master, staging, rules = common.master(spark, folder), common.staging(spark, folder), common.rules(spark, folder)
    root = tempfile.mkdtemp(prefix="docketflow-figures-")
    masters, figures = BucketedTable(spark, f"{root}/master", "ref", 4), VersionedTable(spark, f"{root}/figures")
    masters.publish(master)
    assert G.follow_master(spark, figures, masters, rules).count() == 0
    for k in range(3):
        some = staging.where(F.pmod(F.xxhash64("ref", "ingestion_timestamp"), F.lit(3)) == k)
        masters.update_buckets(masters.buckets_of(some), lambda rows, _: M.conform_master(M.merge_cases(rows, some)), schemas.MASTER)
        if k == 1:  # loaded meanwhile, with amounts that are no numbers
            new = master_df(spark, [("new", "Verbal", "Juzgado 1", amounts((float("inf"), 1)), states(("Demanda", 1))), ("newer", "Verbal", None, amounts((float("nan"), 1)), None)])
            masters.update(lambda _: new, schemas.MASTER, append=True)
        assert G.follow_master(spark, figures, masters, rules).count() > 0
    assert G.follow_master(spark, figures, masters, rules).count() == 0  # a retry changes nothing
    for name, table in rebuilt(masters.read(schemas.MASTER), rules).items():
        got = G.dashboard_from(figures.read(), name)
        assert got.columns == table.columns
        assert_same_rows(rows_in_cents(got), rows_in_cents(table))


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_changes_are_the_differences_of_two_rebuilds(spark, name):
    folder = table_folder(name)
    master, rules = common.master(spark, folder), common.rules(spark, folder)
    keys = ["procedimiento", "juzgado", "estado", "period"]

    def values(of):
        out = {}
        for dashboard, table in rebuilt(of, rules).items():
            for r in table.collect():
                row = r.asDict()
                for measure in set(row) - set(keys) - {"share", "rank", "n_cases"}:
                    out[(dashboard, *[row.get(k) for k in keys], measure)] = row[measure]
        return out

    before, after = values(master), values(M.merge_cases(master, common.staging(spark, folder)))
    want = {k: (before.get(k), after.get(k)) for k in before.keys() | after.keys() if before.get(k) != after.get(k)}
    want = {k: v for k, v in want.items() if None in v or not k[-1].endswith("amount") or abs(v[0] - v[1]) >= 0.005}
    got = {tuple(r[:6]): (r.before, r.after) for r in D.dashboard_changes(spark, folder).collect()}
    assert got.keys() == want.keys() and want
    assert all(g == pytest.approx(want[k], abs=0.005) if None not in g else g == want[k] for k, g in got.items())
