"""Archives give back what was written, also around damage."""

from __future__ import annotations

import base64
import hashlib
import random
import tempfile
import zlib
from pathlib import Path

from docketflow.llm import queries, warc
from tests.conftest import table_folder


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def expected(pages):
    """Page id, bytes, digest, type and the page it refers to, by a loop over all pages."""
    last = {}
    for i, data in pages:
        last[data] = max(i, last.get(data, i))
    return sorted(((i, len(d), sha1(d)) + (("response", None) if last[d] == i else ("revisit", last[d])) for i, d in pages), key=str)


def test_pages_come_back(spark):
    folder = table_folder("odd")
    pages = [(r.page_id, (r.html or "").encode()) for r in spark.read.parquet(f"{folder}/pages.parquet").collect()]
    assert sorted(map(tuple, queries.archived_pages(spark, folder).collect()), key=str) == expected(pages)


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "http://a/ b\r\nX: y", ""), (3, "u", "é" * 70_000), (4, "u", "WARC/1.1\r\nWARC-Type: response\r\n\r\n"),
            (5, "u", "x" * (17 << 20)), (None, "u", "same"), (6, "u", "same"), (6, "u", "same")]  # over 16 MB; repeated rows
    pages = spark.createDataFrame([(*r, "", "") for r in rows], "page_id long, url string, html string, digest string, member string")
    path = tempfile.mkdtemp(prefix="warc-") + "/a"
    warc.write_archives(pages, path)
    records, gaps = warc.read_archives(spark, path)
    got = sorted((r.record_id, r.record_type, r.refers_to, r.payload_bytes) for r in records.collect())
    assert got == [("", "revisit", "6", 4), ("1", "revisit", "2", 0), ("2", "response", None, 0), ("3", "response", None, 140_000), ("4", "response", None, 33),
                   ("5", "response", None, 17 << 20), ("6", "response", None, 4), ("6", "response", None, 4)]
    assert {bytes(r.payload).decode() for r in records.where("record_type = 'response'").collect()} == {r[2] or "" for r in rows}
    assert gaps.count() == 0
    warc.write_archives(pages.limit(0), f"{path}-none")
    assert warc.read_archives(spark, f"{path}-none")[0].count() == 0


def archive(n: int, zipped: bool) -> list[bytes]:
    """Records with random made-up payloads."""
    rng = random.Random(n)
    payloads = [rng.randbytes(rng.randrange(3000)).hex().encode() for _ in range(n)]
    records = [warc._record(str(i), None, "2024-01-01T00:00:00Z", None, sha1(p), p) for i, p in enumerate(payloads)]
    return [warc._zipped(r) for r in records] if zipped else records


def test_salvage_loses_only_damaged_records():
    for seed in range(60):
        rng = random.Random(seed)
        parts = archive(12, zipped=seed % 2 == 0)
        hurt = set(rng.sample(range(12), 3))
        for i in hurt:  # deliberately corrupted for the test: cut short, overwritten in the middle, or garbage
            at = rng.randrange(20, max(21, len(parts[i]) - 12))
            parts[i] = rng.choice([parts[i][:at], parts[i][:at] + b"\x00\xff\x13\x37" + parts[i][at + 4:], rng.randbytes(500)])
        data = b"".join(parts)
        rows = list(warc.salvage(data))
        found = {r["record_id"]: r for r in rows if "problem" not in r}
        assert set(found) >= {str(i) for i in range(12) if i not in hurt}
        for i, r in found.items():
            at = next((k for k, part in enumerate(parts) if data[r["start"]:r["stop"]] == part), None)
            assert i == str(at) or at in hurt  # a header has no checksum, so damage to an id can't be told
        spans = [(r["start"], r["stop"]) for r in rows]
        assert spans[0][0] == 0 and spans[-1][1] == len(data) and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))


def test_gaps_are_logged(spark):
    root = Path(tempfile.mkdtemp(prefix="warc-"))
    good = archive(3, zipped=True)
    (root / "a.warc.gz").write_bytes(good[0] + b"junk" + good[1])
    (root / "b.warc").write_bytes(b"".join(archive(3, zipped=False)))
    (root / "c.warc.gz").write_bytes(zlib.compress(b"".join(archive(3, zipped=False)), wbits=31))  # all records in one member
    (root / "empty.warc").write_bytes(b"")
    records, gaps = warc.read_archives(spark, str(root))
    assert records.count() == 2 + 3 + 3
    (gap,) = gaps.collect()
    assert (gap.start, gap.stop) == (len(good[0]), len(good[0]) + 4) and gap.file.endswith("a.warc.gz") and gap.problem
