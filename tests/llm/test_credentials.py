"""Secrets: pattern spans against their plain statement, and what the tagger adds. All credentials are made up."""

from __future__ import annotations

import random
import re

import numpy as np

from docketflow.llm.credentials import KINDS, SecretTagger, find_secrets, learn_tagger, tag_texts
from tests.llm.helpers import documents, odd_texts, prose

RULES = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile("[0-9a-f]+"), 0, 16),
}


def plain_spans(text):
    found = [(m.start(), i, m.end()) for i, (rule, group, least) in enumerate(RULES.values())
             for m in rule.finditer(text or "") if len(m[group]) >= least]
    return [(KINDS[k], a, b) for a, k, b in sorted(found)]


def test_pattern_spans_in_random_texts(spark):
    rng = random.Random(7)
    parts = ["token", "API_KEY", "apikey", "secret", " ", " = ", ":", '"', "'", "AKIA", "ABCDEFGH1234567", "0123456789abcdef", "é", "中", "zz-y/x.w+v_u", "\n", "ſecret", "to"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(800)] + odd_texts()
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(documents(spark, texts)).collect()}
    assert {i: [s for s in x if s[0] != "tagged"] for i, x in got.items()} == {i: plain_spans(t) for i, t in enumerate(texts)}


def test_tagger_finds_secrets_the_patterns_miss():
    rng = random.Random(8)
    key = lambda: "".join(rng.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ0123456789", k=36))
    texts = [f"{prose(i, 60)} {'token' if i % 2 else 'password'} = \"{key()}\" {prose(i + 500, 60)}" if i % 3 == 0 else prose(i, 120) for i in range(600)]
    tagger = learn_tagger(texts)
    secret = key()
    text = f"é {prose(900, 30)} credential = \"{secret}\" {prose(901, 30)}"
    assert [text[a:b] for a, _, b in tag_texts([text], tagger)[0]] == [secret]
    clean = [prose(i, 200) for i in range(1000, 1100)]
    assert not any(tag_texts(clean, tagger))


def viterbi(e, steps):
    """The best path over the tags 0, 1 and 2, which cannot start with 2."""
    best = {0: (e[0][0], [0]), 1: (e[0][1], [1]), 2: (-1e4 + e[0][2], [2])}
    for now in e[1:]:
        best = {j: max((best[i][0] + steps[i][j] + now[j], best[i][1] + [j]) for i in best) for j in best}
    return max(best.values())[1]


def test_decoding_by_stretches_is_exact():
    rng = np.random.default_rng(9)
    tagger = SecretTagger()
    tagger.weights = [rng.normal(size=w.shape) * 2 for w in tagger.weights]
    tagger.weights[0][:, 0] += 6
    tagger.steps = rng.normal(size=(3, 3))
    x = np.stack([rng.integers(0, len(w), 3000) for w in tagger.weights], 1)
    text = np.sort(rng.integers(0, 40, 3000))
    got = list(zip(*[a.tolist() for a in tagger.decode(x, text)]))
    want = []
    for i in range(40):
        own = np.flatnonzero(text == i)
        if len(own):
            tags = viterbi(tagger.emissions(x[own]), tagger.all_steps())
            for k, tag in enumerate(tags):
                if tag == 1:
                    want.append((own[k], own[k]))
                elif tag == 2:
                    want[-1] = (want[-1][0], own[k])
    assert got == want and want


def test_repeated_rows_and_empty_table(spark):
    docs = documents(spark, ["nothing here"])
    assert find_secrets(docs.union(docs)).count() == 2
    assert find_secrets(docs.limit(0)).count() == 0
