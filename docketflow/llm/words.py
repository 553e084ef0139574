"""Words of many texts at once: positions and hashes from one byte buffer with numpy."""

from __future__ import annotations

import numpy as np

_FACTOR = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))
_SPAN = 1 << 19


def join_texts(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one buffer, a space after each, and where each text starts (one more entry for the end)."""
    buffer = np.frombuffer(b"".join(x for t in texts for x in (t or b"", b" ")), np.uint8)
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t or b"") + 1 for t in texts], out=starts[1:])
    return buffer, starts


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of each maximal run of true entries."""
    edge = np.diff(inside.astype(np.int8), prepend=0, append=0)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def hashes(buffer: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes ``first[i]:last[i]``; equal runs have equal hashes."""
    out = np.empty(len(first), np.uint64)
    at = 0
    power = inverse = np.empty(0, np.uint64)
    while at < len(first):
        to = max(at + 1, int(np.searchsorted(last, first[at] + _SPAN, "right")))
        base, end = first[at], last[to - 1]
        if len(power) < end - base + 1:
            n = int(max(end - base, _SPAN)) + 1
            power, inverse = np.full(n, _FACTOR), np.full(n, _INVERSE)
            power[0] = inverse[0] = 1
            np.multiply.accumulate(power, out=power)
            np.multiply.accumulate(inverse, out=inverse)
        total = np.zeros(end - base + 1, np.uint64)
        np.cumsum((buffer[base:end] + np.uint64(1)) * power[:end - base], out=total[1:])
        a, b = first[at:to] - base, last[at:to] - base
        x = (total[b] - total[a]) * inverse[a]
        out[at:to] = x ^ (x >> np.uint64(29))
        at = to
    return out
