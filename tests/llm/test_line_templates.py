"""Lines of recurring templates go, other lines stay."""

from __future__ import annotations

from docketflow.llm.line_templates import drop_template_lines
from tests.llm.helpers import documents, odd_texts, prose


def test_templates_with_variable_fields_are_dropped(spark):
    names = ["alpha", "beta", "gamma", "delta"]
    texts = [f"{prose(i, 30)}\nThis page was printed for {names[i]} on day {i}7 of the year\n{prose(90 + i, 20)}" for i in range(4)]
    texts += [prose(50, 40)]
    got = {r.doc_id: r for r in drop_template_lines(documents(spark, texts)).collect()}
    for i in range(4):
        assert got[i].n_dropped == 1 and got[i].n_sentences >= 6
        assert got[i].text == "\n".join(x for x in texts[i].split("\n") if "printed" not in x)
    assert got[4].n_dropped == 0 and got[4].text == texts[4]


def test_long_passages_shared_by_documents_are_dropped(spark):
    passage = " ".join(prose(7, 80).split())
    texts = [f"{prose(i, 30)}\n{passage}" for i in range(3)] + [f"{prose(8, 30)}\nonly here and nowhere else in this table"]
    got = {r.doc_id: r.text for r in drop_template_lines(documents(spark, texts)).collect()}
    assert all(passage not in got[i] for i in range(3)) and got[3] == texts[3]


def test_passages_inside_lines_are_dropped(spark):
    shared = [" ".join(prose(200 + k, 12).split()).rstrip(".") + "." for k in range(5)]
    texts = [f"Begin {i}. {' '.join(prose(i, 9).split())}. {' '.join(shared)} {' '.join(prose(60 + i, 9).split())}.\nLast  line {i}." for i in range(4)]
    got = {r.doc_id: r.text for r in drop_template_lines(documents(spark, texts)).collect()}
    assert got == {i: t.replace(" ".join(shared) + " ", "") for i, t in enumerate(texts)}
    texts = [f"Own {i}. {shared[0]}\nNext {i}." for i in range(3)]  # the line end stays
    got = {r.doc_id: r.text for r in drop_template_lines(documents(spark, texts)).collect()}
    assert got == {i: f"Own {i}. \nNext {i}." for i in range(3)}


def test_long_passages_that_two_texts_hold_are_dropped(spark):
    long = "\n".join(["six words or more stand here today", *prose(300, 30).split("\n"), "short end 7", "", *prose(301, 14).split("\n")])
    short = prose(302, 40)
    texts = [f"{prose(i, 30)}\n{long}\n{prose(70 + i, 20)}\n{short}" for i in range(2)]
    texts += [texts[0], prose(303, 20)]  # a copy of the first text
    got = {r.doc_id: r.text for r in drop_template_lines(documents(spark, texts)).collect()}
    assert got == {i: "\n".join(x for x in t.split("\n") if not x or x not in long.split("\n")) for i, t in enumerate(texts)}


def test_odd_rows(spark):
    texts = odd_texts()
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in drop_template_lines(docs).collect()}
    assert {i: r.text for i, r in got.items()} == dict(enumerate(texts))  # copies of one text are one text
    assert got[0].n_sentences == 0 and got[1].n_sentences == 1
    assert drop_template_lines(docs.union(docs)).count() == 2 * len(texts)
    assert drop_template_lines(docs.limit(0)).count() == 0
