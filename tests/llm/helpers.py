"""Small document tables with the cases every corpus operator has to take."""

from __future__ import annotations

import random

_LETTERS = str.maketrans("0123456789", "ghijklmnop")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, content string, key string, row string"


def prose(seed: int, words: int, vocabulary: int = 4000) -> str:
    """Made-up words in lines of ten."""
    rng = random.Random(seed)
    out = [f"{rng.randrange(vocabulary):x}q".translate(_LETTERS) for _ in range(words)]
    return "\n".join(" ".join(out[i:i + 10]) for i in range(0, words, 10))


def documents(spark, texts, sources=("a", "b", None)):
    """One row a text, with columns whose names the operators use themselves."""
    rows = [(i, t, "en", sources[i % len(sources)], len(t or ""), -1, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list[str | None]:
    """Null, empty, blank, very long, repeated and non-ASCII texts, and one long word."""
    return [None, "", "  \n\t ", prose(1, 20_000), prose(2, 50), prose(2, 50), prose(2, 50), "Ünïcödé 中文   text", "x" * 5000, "one", None]
