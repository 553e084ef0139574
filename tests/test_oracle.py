"""Each query with an SQL statement of its result must agree with it."""

from __future__ import annotations

import pytest

from docketflow.plans.sql import statements
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark, table_folder
from tests.registry import QUERIES

SQL = statements()
FOLDERS = ["odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, name, folder):
    path = table_folder(folder)
    got = QUERIES[name](spark, path)
    con = duck(path)
    want = rows_of_duck(con, SQL[name])
    assert_same_rows(rows_of_spark(got), want)
