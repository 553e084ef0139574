"""Token counts against the tokenizer library itself."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

from docketflow.llm.token_counts import TokenCounter, count_tokens
from tests.llm.helpers import documents, odd_texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def library_counts(texts):
    from tokenizers import Tokenizer
    model = Tokenizer.from_file(FILE)
    return [len(model.encode(t or "", add_special_tokens=False)) for t in texts]


def test_counts_equal_the_library_on_random_characters():
    rng = random.Random(3)
    texts = ["".join(rng.choices("a bB'stlrev019.,!?\n\t\r  é½²µ×÷\xa0\x85\x1c中​ñ<|-_", k=rng.randint(0, 40))) for _ in range(3000)]
    texts += ["a<|endoftext|>b", "it's we'll 'tis", " " * 50]
    with open(FILE, "rb") as f:
        counter = TokenCounter(FILE, f.read(), most_pieces=500)  # forgets pieces on the way
    assert counter.count(texts) == library_counts(texts)


def test_documents_and_cache(spark):
    texts = odd_texts()
    docs = documents(spark, texts)
    cache = tempfile.mkdtemp(prefix="docketflow-cache-") + "/counts"
    want = {i: (len((t or "").encode()), n) for i, (t, n) in enumerate(zip(texts, library_counts(texts)))}
    for _ in range(2):
        got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, FILE, cache).collect()}
        assert got == want
    stored = spark.read.parquet(*[f"{cache}/data/{d}" for d in os.listdir(f"{cache}/data")])
    assert stored.count() == len({t or "" for t in texts})  # each distinct text was encoded once, over both runs


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_other_tokenizers(spark, file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    got = {r.doc_id: r.n_tokens for r in count_tokens(documents(spark, ["Hello  World", None, "a b"]), path).collect()}
    assert got[1] == 0 and got[0] > 1 and got[2] == 2


def test_repeated_rows_and_empty_table(spark):
    docs = documents(spark, ["same text"] * 3)
    assert count_tokens(docs.union(docs), FILE).count() == 6
    assert count_tokens(docs.limit(0), FILE).count() == 0
