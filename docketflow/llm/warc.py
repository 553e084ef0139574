"""Web archives (WARC): written with repeated payloads stored once, and read even where they are damaged."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.llm.common import portions, saved

_ID = "urn:record:"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_START = re.compile(rb"\x1f\x8b\x08|WARC/[0-9.]+\r\n")  # a gzip member or a version line
_LONGEST_HEADER = 1 << 16
_OUT = pa.schema([("file", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("problem", pa.string()), ("record_type", pa.string()),
                  ("record_id", pa.string()), ("uri", pa.string()), ("refers_to", pa.string()), ("payload_digest", pa.string()),
                  ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def _zipped(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _record(row_id: str | None, uri: str | None, date: str, refers_to: str | None, digest: str, payload: bytes) -> bytes:
    """A response, or a revisit of the record ``refers_to``, which keeps the payload's length but not the payload."""
    name = lambda x: f"<{_ID}{quote(x or '')}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": name(row_id), "WARC-Date": date,
              "WARC-Target-URI": re.sub(r"[\x00-\x20]", lambda m: quote(m[0]), uri or name(row_id)[1:-1]), "WARC-Payload-Digest": f"sha1:{digest}"}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": name(refers_to), "WARC-Profile": _REVISIT}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    return f"WARC/1.1\r\n{''.join(f'{k}: {v}\r\n' for k, v in fields.items())}\r\n".encode() + block + b"\r\n\r\n"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", page_id: str = "page_id", uri: str = "url",
                   payload: str = "html", least_bytes: int = 0) -> None:
    """Write a record per row to gzipped archives in the new folder ``path``, one archive a task.

    Of equal payloads of ``least_bytes`` or more the row with the largest id is a response; the others revisit it.
    A null payload is written as an empty one, a null id as an empty id; rows that repeat the largest id are
    responses too. An empty table gives a folder without records.

    The archives go through Spark's text writer, so they land in any store and lost tasks leave nothing behind.
    That writer ends each row with a separator: the zero byte that ends a gzip member of under 16 MB anyway.
    """
    rows = pages.select(F.col(page_id).alias("id"), F.col(uri).cast("string").alias("uri"), F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    repeated = rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.max("id").alias("first"), F.count(F.lit(1)).alias("n"))
    repeated = saved(repeated.where("n > 1").select("digest", "first"), "payloads")
    rows = rows.join(repeated, "digest", "left").select(
        F.col("id").cast("string").alias("id"), "uri", F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).cast("string").alias("refers_to"), "payload")

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "payload"):
            out = []
            for row in batch.to_pylist():
                data = _zipped(_record(row["id"], row["uri"], date, row["refers_to"], _digest(row["payload"]), row["payload"]))
                out.append((data if data.endswith(b"\0") else data + _zipped(b""))[:-1])
            yield pa.record_batch({"member": pa.array(out, pa.binary())})

    rows.mapInArrow(members, "member binary").select(F.col("member").cast("string")).write.option("lineSep", "\0").text(path)


def _unzipped(data: bytes, at: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``at``, and its end."""
    member, out, view = zlib.decompressobj(31), [], memoryview(data)
    while not member.eof:
        if at >= len(data):
            raise ValueError("truncated member")
        out.append(member.decompress(view[at:at + 65536]))
        at += 65536
        if len(out) == 1 and out[0] and not b"WARC/".startswith(out[0][:5]):
            raise ValueError("no record in member")
    return b"".join(out), min(at, len(data)) - len(member.unused_data)


def _fields(head: bytes) -> dict[str, str]:
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _parsed(data: bytes, at: int) -> tuple[dict, int]:
    """The record whose version line is at ``at``, and its end; an error tells which check failed."""
    if not data.startswith(b"WARC/", at):
        raise ValueError("no version line")
    body = data.find(b"\r\n\r\n", at, at + _LONGEST_HEADER) + 4
    if body < 4 or _START.search(data, at + 1, body):
        raise ValueError("no end of header")
    fields = _fields(data[at:body - 4])
    if not {"warc-type", "warc-record-id"} <= fields.keys() or not fields.get("content-length", "").isdecimal():
        raise ValueError("incomplete header")
    stop = body + int(fields["content-length"])
    if data[stop:stop + 4] != b"\r\n\r\n":
        raise ValueError("wrong length")
    block, kind = data[body:stop], fields.get("warc-type")
    payload, size = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = len(payload)
        if kind == "revisit":
            told = _fields(http).get("content-length", "")
            size = int(told) if told.isdecimal() else None
    for name, content in (("warc-block-digest", block), ("warc-payload-digest", payload)):
        value = fields.get(name, "")
        if value.startswith("sha1:") and (kind != "revisit" or content is block) and value[5:] != _digest(content):
            raise ValueError("wrong digest")
    bare = lambda x: x and unquote(x.strip("<>").removeprefix(_ID))
    return {"record_type": kind, "record_id": bare(fields.get("warc-record-id")), "uri": fields.get("warc-target-uri"),
            "refers_to": bare(fields.get("warc-refers-to")), "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "payload_bytes": size, "payload": payload}, stop + 4


def salvage(data: bytes) -> Iterator[dict]:
    """Every record that passes its checks, and a row with ``problem`` for each gap between them, in order.

    After a failed check the search goes on behind the failed start, at the next gzip member or version line that
    begins a whole record. Checks are the member's checksum, the record's length and end, and its SHA-1 digests.
    """
    at, gap, problem = 0, None, None
    while at < len(data):
        try:
            if data.startswith(b"\x1f\x8b", at):
                content, stop = _unzipped(data, at)
                found = list(salvage(content))
            else:
                record, stop = _parsed(data, at)
                found = [record]
        except (ValueError, zlib.error) as failure:
            if gap is None:
                gap, problem = at, str(failure)
            after = _START.search(data, at + 1)
            at = after.start() if after else len(data)
            continue
        if gap is not None:
            yield {"start": gap, "stop": at, "problem": problem}
            gap = None
        yield from ({**x, "start": at, "stop": stop} for x in found)
        at = stop
    if gap is not None:
        yield {"start": gap, "stop": len(data), "problem": problem}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> tuple[DataFrame, DataFrame]:
    """The records of all archives under ``path``, gzipped or plain, and the log of byte gaps that hold no valid record.

    Both have the ``file`` and the bytes ``start`` to ``stop`` (those of the gzip member, where there is one). Records
    have their type, id, address, payload with digest and size, and what a revisit ``refers_to``. Gaps have the
    ``problem`` first met. Without ``payloads`` only sizes and digests are kept. Empty files give no rows.
    A task reads one archive whole; Spark's limit for such files is 2 GB.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path"), batch.column("content")):
                rows, size = [], 0
                for row in salvage(content.as_py()):
                    row = row | {"file": file.as_py()} | ({} if payloads else {"payload": None})
                    rows.append(row)
                    size += len(row.get("payload") or b"") + 500
                    if size > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, _OUT)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, _OUT)

    kinds = ", ".join(f"{f.name} {'long' if f.type == pa.int64() else f.type}" for f in _OUT)
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    found = saved(files.mapInArrow(scan, kinds), "archive-records")
    return found.where("problem is null").drop("problem"), found.where("problem is not null").select("file", "start", "stop", "problem")
