"""Secrets in texts: fixed patterns, and a linear-chain conditional random field that adds to them.

The field tags tokens as outside (O), begin (B) or inside (I) of a secret from their shape, the
words beside them and the file they stand in. It learns from what the patterns find in a sample.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow.llm.common import portions
from docketflow.llm.words import hashes, join_texts, runs

KINDS = ("assign", "access", "hex", "tagged")
SAMPLE = 2_000
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile("AKIA[A-Z0-9]{14,}")
_HEX = re.compile("[0-9a-f]{16,}")
_NAMES = (b"passw", b"secret", b"token", b"api")

# Byte kinds: 0 between tokens, 1 lower case and beyond ASCII, 2 capitals, 3 digits, 4 joining marks.
_KIND = np.zeros(256, np.int8)
_KIND[97:123] = _KIND[128:] = 1
_KIND[65:91], _KIND[48:58] = 2, 3
_KIND[[ord(c) for c in "+/_.-"]] = 4
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_WORDS, _SHAPES, _GAPS, _FILES = 1 << 12, 6 * 4 * 2 * 2 * 4, 3, 8
_NEVER = -1e4
_WINDOW = 32


def pattern_spans(text: str, raw: bytes) -> list[tuple[int, int, int]]:
    """Start, kind and end (code points) of what the patterns find, in order."""
    found = [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)] if b"AKIA" in raw else []
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    low = raw.lower()
    if any(name in low for name in _NAMES):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    return sorted(found)


def _tokens(texts: list[bytes]):
    """Token starts and ends in the joined bytes, the text each is in, text starts, and the tokens' features."""
    buffer, starts = join_texts(texts)
    kind = _KIND[buffer]
    first, last = runs(kind > 0)
    text = np.searchsorted(starts, first, "right") - 1
    if not len(first):
        return first, last, text, starts, np.zeros((0, 5), np.int32)

    def count(marks: np.ndarray) -> np.ndarray:
        total = np.zeros(len(buffer) + 1, np.int32)
        np.cumsum(marks, out=total[1:])
        return total

    size = last - first
    digits, upper, lower = ((t := count(kind == k))[last] - t[first] for k in (3, 2, 1))
    turns = (t := count(np.diff(kind, prepend=0) != 0))[last] - t[np.minimum(first + 1, last)]
    length = np.searchsorted([4, 8, 12, 16, 24], size, "right")
    shape = (((length * 4 + np.minimum(3, 4 * digits // size)) * 2 + (upper > 0)) * 2 + (lower > 0)) * 4 + np.minimum(3, 8 * turns // size)
    assigned = count((buffer == 61) | (buffer == 58))
    quoted = count((buffer == 34) | (buffer == 39))
    before = np.concatenate([starts[:1], last[:-1]])
    gap = np.where(assigned[first] > assigned[before], 2, np.where(quoted[first] > quoted[before], 1, 0))
    word = (hashes(_FOLD[buffer], first, last) % np.uint64(_WORDS - 1)).astype(np.int32) + 1
    same = text[1:] == text[:-1]
    previous, following = np.zeros(len(first), np.int32), np.zeros(len(first), np.int32)
    previous[1:], following[:-1] = word[:-1] * same, word[1:] * same
    n = np.maximum(1, np.bincount(text, minlength=len(texts)))
    rate = lambda x: np.bincount(text, x, len(texts)) / n
    file = np.searchsorted([0.01, 0.05, 0.2], rate(digits > 0)) * 2 + (rate(gap == 2) > 0.05)
    return first, last, text, starts, np.stack([shape, gap, previous, following, file[text]], 1).astype(np.int32)


class SecretTagger:
    """Weights of each feature value for the tags O, B and I, and of each step between tags."""

    def __init__(self):
        self.weights = [np.zeros((n, 3)) for n in (_SHAPES, _GAPS, _WORDS, _WORDS, _FILES)]
        self.steps = np.zeros((3, 3))

    def emissions(self, x: np.ndarray) -> np.ndarray:
        out = self.weights[0][x[:, 0]]
        for k in range(1, len(self.weights)):
            out += self.weights[k][x[:, k]]
        return out

    def all_steps(self) -> np.ndarray:
        return self.steps + np.array([[0, 0, _NEVER], [0, 0, 0], [0, 0, 0]])  # nothing is inside without a begin

    def train(self, x: np.ndarray, tags: np.ndarray, rounds: int = 60, rate: float = 0.3, decay: float = 1e-4) -> None:
        """Gradient ascent on the likelihood of windows: ``x`` (windows, tokens, features), ``tags`` (windows, tokens)."""
        n, size, _ = x.shape
        flat, squares = x.reshape(n * size, -1), [np.full_like(w, 1e-8) for w in [*self.weights, self.steps]]
        truth = np.eye(3)[tags]
        for _ in range(rounds):
            e, steps = self.emissions(flat).reshape(n, size, 3), np.exp(self.all_steps())
            e = np.exp(e - e.max(2, keepdims=True))
            ahead, back, scale = np.empty_like(e), np.ones_like(e), np.empty((n, size, 1))
            for t in range(size):  # forward and backward sums, scaled to 1 at every token
                ahead[:, t] = e[:, t] * (ahead[:, t - 1] @ steps if t else [1, 1, 0])
                scale[:, t] = ahead[:, t].sum(1, keepdims=True)
                ahead[:, t] /= scale[:, t]
            for t in range(size - 2, -1, -1):
                back[:, t] = (e[:, t + 1] * back[:, t + 1] / scale[:, t + 1]) @ steps.T
            wrong = truth - ahead * back
            pairs = steps * np.einsum("nti,ntj->ij", ahead[:, :-1], (e * back / scale)[:, 1:])
            slopes = [np.stack([np.bincount(flat[:, k], wrong[..., tag].ravel(), len(w)) for tag in range(3)], 1)
                      for k, w in enumerate(self.weights)]
            slopes.append(np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:]) - pairs)
            for w, g, s in zip([*self.weights, self.steps], slopes, squares):
                g = g - decay * n * w
                s += g * g
                w += rate * g / np.sqrt(s)

    def decode(self, x: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last token of each secret on the best path (Viterbi).

        Where O leads by more than steps could ever make up, even if the next token then has to begin
        rather than continue, the best path passes through O; only the stretches between such tokens
        need decoding, which changes no result.
        """
        steps, e = self.all_steps(), self.emissions(x)
        allowed = steps[steps > _NEVER / 2]
        lead = e[:, 0] - np.maximum(e[:, 1], e[:, 2])
        begin_next = np.append(np.maximum(0, e[1:, 2] - e[1:, 1]), 0)[:len(e)]
        open_ = lead <= 3 * (allowed.max() - allowed.min()) + begin_next
        edge = np.flatnonzero(np.diff(text)) + 1  # texts end stretches
        start, stop = runs(open_)
        inner = edge[(edge > 0) & open_[edge - 1] & open_[edge]]
        start, stop = np.sort(np.concatenate([start, inner])), np.sort(np.concatenate([stop, inner]))
        if not len(start):
            return start, stop
        follows = (start > 0) & (text[start - 1] == text[start])
        entry = np.where(follows[:, None], steps[0], [0, 0, _NEVER])
        goes_on = (stop < len(text)) & (text[np.minimum(stop, len(text) - 1)] == text[stop - 1])
        tags = best_tags(e, steps, start, stop, entry, np.where(goes_on[:, None], steps[:, 0], 0.0))
        begins = np.flatnonzero(tags == 1)
        outside = np.append(np.flatnonzero(tags != 2), len(tags))  # where a secret can no longer go on
        return begins, outside[np.searchsorted(outside, begins, "right")] - 1


def best_tags(e: np.ndarray, steps: np.ndarray, start: np.ndarray, stop: np.ndarray, entry: np.ndarray, leave: np.ndarray) -> np.ndarray:
    """The best tag of each token in the stretches ``start[i]:stop[i]``, decoded side by side; 0 elsewhere."""
    order = np.argsort(start - stop, kind="stable")  # longest first, so those still running come first
    start, size, entry, leave = start[order], (stop - start)[order], entry[order], leave[order]
    came, tags = np.zeros((len(e), 3), np.int8), np.zeros(len(e), np.int8)
    best = entry + e[start]
    running = [int(np.searchsorted(-size, -t)) for t in range(int(size[0]) + 1)]  # stretches longer than t
    for t in range(1, int(size[0])):
        n = running[t]
        into = best[:n, :, None] + steps
        came[start[:n] + t] = into.argmax(1)
        best[:n] = into.max(1) + e[start[:n] + t]
    tag = (best + leave).argmax(1)
    tags[start + size - 1] = tag
    for t in range(int(size[0]) - 1, 0, -1):
        n = running[t]
        tag[:n] = came[start[:n] + t, tag[:n]]
        tags[start[:n] + t - 1] = tag[:n]
    return tags


def _places(raw: bytes) -> np.ndarray:
    """The code point at each byte offset."""
    return np.concatenate([[0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)])


def learn_tagger(texts: list[str], seed: int = 3) -> SecretTagger:
    """A tagger trained on windows of ``texts``: all that hold a pattern's find, and three times as many others."""
    raws = [t.encode() for t in texts]
    first, last, text, starts, x = _tokens(raws)
    tags = np.zeros(len(first), np.int64)
    for i, (t, raw) in enumerate(zip(texts, raws)):
        place = None
        for a, kind, b in pattern_spans(t, raw):
            place = _places(raw) if place is None else place
            if kind == 0:  # the value, without its name
                a += _ASSIGN.match(t[a:b]).start(2)
            low, high = np.searchsorted(place, [a + 1, b + 1]) - 1
            own = np.arange(np.searchsorted(last, starts[i] + low, "right"), np.searchsorted(first, starts[i] + high))
            tags[own], tags[own[:1]] = 2, 1
    tagger = SecretTagger()
    n = len(first) // _WINDOW
    if n:
        x, tags = x[:n * _WINDOW].reshape(n, _WINDOW, -1), tags[:n * _WINDOW].reshape(n, _WINDOW)
        tags = np.where((tags == 2) & (np.pad(tags, ((0, 0), (1, 0)))[:, :-1] == 0), 1, tags)
        held = (tags > 0).any(1)
        others = np.random.default_rng(seed).permutation(np.flatnonzero(~held))[:max(2000, 3 * held.sum())]
        use = np.sort(np.concatenate([np.flatnonzero(held), others]))
        tagger.weights[0][:, 0] = 1.0
        tagger.train(x[use], tags[use])
    return tagger


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row its id and ``spans``: ``kind`` (of ``KINDS``), ``start`` and ``end`` in code points, in order.

    The tagger learns from about ``SAMPLE`` texts, picked by hash; every whole text is searched and
    tagged. Its spans are added where they touch no pattern's. Null texts are empty and hold none;
    repeated rows are searched alike; an empty table gives an empty result.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    part = -(-docs.count() // SAMPLE) or 1
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(part)) == 0).orderBy("id", F.xxhash64("text")).select("text").toArrow()
    model = docs.sparkSession.sparkContext.broadcast(learn_tagger(sample.column("text").to_pylist()))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches, "text"):
            found = tag_texts(part.column("text").to_pylist(), model.value)
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in x] for x in found]
            yield pa.record_batch([part.column("id"), pa.array(spans, pa.list_(span))], names=["id", "spans"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(search, f"id {kind}, spans array<struct<kind:string,start:long,end:long>>").withColumnRenamed("id", doc_id)


def tag_texts(texts: list[str], tagger: SecretTagger) -> list[list[tuple[int, int, int]]]:
    """Start, kind and end of every span of each text: the patterns' and the tagger's."""
    raws = [t.encode() for t in texts]
    found = [pattern_spans(t, raw) for t, raw in zip(texts, raws)]
    first, last, text, starts, x = _tokens(raws)
    begins, ends = tagger.decode(x, text)
    place: dict[int, np.ndarray] = {}
    added: dict[int, list] = {}
    for a, b in zip(begins.tolist(), ends.tolist()):
        i = int(text[a])
        if i not in place:
            place[i] = _places(raws[i])
        added.setdefault(i, []).append((int(place[i][first[a] - starts[i]]), int(place[i][last[b] - starts[i]])))
    for i, spans in added.items():
        fixed = np.zeros(len(texts[i]) + 1, np.int32)
        for a, _, b in found[i]:
            fixed[a] += 1
            fixed[b] -= 1
        covered = np.concatenate([[0], np.cumsum(np.cumsum(fixed) > 0)])
        found[i] = sorted(found[i] + [(a, 3, b) for a, b in spans if covered[b] == covered[a]])
    return found
