"""Calendar results are UTC whatever the session time zone is."""

from __future__ import annotations

import pytest

from docketflow.plans.sql import statements
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark, table_folder
from tests.registry import QUERIES

DATE_SENSITIVE = ["court_monthly_intake", "court_monthly_closures", "daily_backlog", "step_evolution",
                  "ingestion_lag_stats", "state_counts_by_month_end", "live_court_activity", "streaming_step_counts",
                  "archive_raw_messages"]


@pytest.mark.parametrize("name", DATE_SENSITIVE)
def test_utc_calendar_in_other_session_zone(spark, name):
    folder = table_folder("odd")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = rows_of_spark(QUERIES[name](spark, folder))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert_same_rows(got, rows_of_duck(duck(folder), statements()[name]))


@pytest.mark.parametrize("grain", ["week", "month"])
def test_step_evolution_grains(spark, grain):
    from docketflow.plans import dashboard
    folder = table_folder("odd")
    got = rows_of_spark(dashboard.step_evolution(spark, folder, grain=grain))
    sql = f"""
        SELECT timezone('UTC', date_trunc('{grain}', timezone('UTC', u.x."timestamp"))) AS period,
               u.x.estado AS estado, count(*) AS n_steps
        FROM (SELECT UNNEST(estado) AS x FROM case_master) AS u
        WHERE u.x."timestamp" IS NOT NULL GROUP BY 1, 2"""
    assert_same_rows(got, rows_of_duck(duck(folder), sql))
