"""Phrases against an SQL statement that counts every length on its own."""

from __future__ import annotations

import duckdb
import pytest

from docketflow.llm import collocations, queries
from tests.conftest import table_folder
from tests.llm.helpers import documents, odd_texts


def stated(table: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS {table}")
    return sorted(con.execute(collocations.STATEMENT).fetchall())


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_phrases_match_the_statement(spark, folder):
    path = table_folder(folder)
    got = sorted(tuple(r) for r in queries.frequent_collocations(spark, path).collect())
    assert got == stated(f"SELECT * FROM read_parquet('{path}/documents.parquet')") and got


def test_cuts_pieces_and_absorbed_phrases(spark):
    texts = ["New York City. the city\tof  NEW YORK; new york. new, york"] * 12 + ["york city " * 3, "Ärger Ärger ärger"] * 10 + odd_texts()
    docs = documents(spark, texts).selectExpr("*", "1 as grp", "2 as w1", "3 as phrase", "4 as a").withColumnRenamed("n_chars", "n")
    got = {r.phrase: r for r in collocations.collocations(docs).collect()}
    assert (got["new york"].a, got["new york"].l, got["new york"].r) == (36, 48, 78)  # "new, york" is no phrase
    assert "york city" in got and "city of" not in got  # inside "the city of"
    assert got["Ärger Ärger ärger"].a == 10  # only A-Z are lower-cased
    assert sorted(r.rank for r in got.values()) == list(range(1, len(got) + 1))


def test_empty_and_null_groups(spark):
    docs = documents(spark, ["a b"] * 10)
    assert collocations.collocations(docs.limit(0)).count() == 0
    assert [r.lang for r in collocations.collocations(docs.selectExpr("text", "cast(null as string) lang")).collect()] == ["und"]


def test_few_words_and_longer_phrases(spark):
    docs = documents(spark, ["a"] * 3 + ["a b"] * 4 + ["a b c d e"] * 10 + ["x a b c d"] * 5)
    got = {r.phrase: r.a for r in collocations.collocations(docs, size=4, absorbed_percent=101).collect()}
    assert got == {"a b": 19, "b c": 15, "c d": 15, "d e": 10, "a b c": 15, "b c d": 15, "c d e": 10, "a b c d": 15, "b c d e": 10}


def test_a_crowded_filter_changes_nothing(spark, monkeypatch):
    path = table_folder("sf0.001")
    before = sorted(map(tuple, queries.frequent_collocations(spark, path).collect()))
    monkeypatch.setattr(collocations, "FILTER_BITS", 1)  # the smallest filter, shared by many phrases
    assert sorted(map(tuple, queries.frequent_collocations(spark, path).collect())) == before
