"""Writing web archives (WARC) that store each payload once.

Pages with equal payloads are found by digest.  The one with the smallest id
is written as a response, the others as revisit records that refer to it.
Each record is a gzip member of its own, so readers can start at any record.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import read_table
from eventide.session import new_run_dir

# Smaller payloads are stored again: a reference would save nothing.
MIN_SHARED_BYTES = 100
# Archives are read whole, so they stay far below the size that one row can hold.
FILE_BYTES = 32 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Names the records of a page, so that a rewritten archive has the same ones.
RECORD_NAMES = uuid.UUID("5a0d8a3e-51a5-4c0e-9d52-3a5b0d0f6f10")
# A gzip member without content.  Spark's text writer puts one byte after each
# row: every row ends with this member less its last byte, which is that byte.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
HEADER_END = b"\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def resolved(pages: DataFrame, key: str = "page_id", payload: str = "html") -> DataFrame:
    """``pages`` with ``__digest`` and ``__refers_to``, the id of the page that holds the payload.

    The originals are found among digests and ids alone; pages then meet them by
    digest, and move only if the shared digests are too many to be sent to all
    tasks.  ``__refers_to`` is null for a page that is its own original, for payloads under 100 bytes,
    and for a page without an id.
    """
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    rows = pages.withColumn("__digest", F.sha2(body, 256))
    originals = (pages.select(F.col(key).alias("id"), F.sha2(body, 256).alias("__digest"),
                              F.octet_length(body).alias("size"))
                 .where(F.col("size") >= MIN_SHARED_BYTES)
                 .groupBy("__digest").agg(F.min("id").alias("__original"), F.max("id").alias("last"))
                 .where("__original < last").drop("last"))
    return (rows.join(originals, "__digest", "left")
            .withColumn("__refers_to", F.when(F.col(key) > F.col("__original"), F.col("__original")))
            .drop("__original"))


def record(page: int | None, url: str | None, date: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record, as a gzip member.

    Its block is an HTTP response: status line, headers and, unless the record
    refers to another, the payload.
    """
    def name(of: int | None) -> str:
        return f"<urn:uuid:{uuid.uuid5(RECORD_NAMES, str(of))}>"

    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name(page),
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "").split()) or "urn:page:unknown",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "X-Page-ID": "" if page is None else str(page),
        "X-Payload-Length": str(len(payload)),
        "Content-Type": "application/http; msgtype=response",
    }
    block = HTTP_HEAD.format(len(payload)).encode()
    if refers_to is not None:
        headers |= {"WARC-Refers-To": name(refers_to), "WARC-Profile": PROFILE, "X-Refers-To-Page": str(refers_to)}
    else:
        block += payload
    headers["Content-Length"] = str(len(block))
    head = "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items())]).encode()
    return gzip.compress(head + HEADER_END + block + HEADER_END, compresslevel=4, mtime=0)


def write_archives(pages: DataFrame, path: str, date: str, key: str = "page_id", url: str = "url",
                   payload: str = "html", file_bytes: int = FILE_BYTES) -> None:
    """Write ``pages`` as deduplicated archives below ``path``, a new folder.

    ``date`` is the capture time in ISO form.  A null payload is empty, rows that
    repeat are all written, and columns other than those named are left out.  A
    file holds up to ``file_bytes``, or one record that is larger.
    """
    source = resolved(pages, key, payload).select(
        F.col(key).cast("long"), F.col(url), F.coalesce(F.col(payload), F.lit("")).cast("binary"),
        "__digest", F.col("__refers_to").cast("long"))

    def archive(members: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([b"".join([*members, EMPTY_MEMBER[:-1]])], pa.binary())], ["archive"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                for page, link, body, digest, original in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns)):
                    member = record(page, link, date, body, digest, original)
                    if held and size + len(member) > file_bytes:
                        yield archive(held)
                        held, size = [], 0
                    held.append(member)
                    size += len(member)
        if held:
            yield archive(held)

    (source.mapInArrow(run, "archive binary").select(F.col("archive").cast("string").alias("value"))
     .write.option("lineSep", EMPTY_MEMBER[-1:].decode()).option("maxRecordsPerFile", 1).text(path))


def records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and content of every record in an archive file."""
    at = 0
    while at < len(data):
        member = zlib.decompressobj(31)
        text = member.decompress(memoryview(data)[at:at + 65536])
        parts, read = [text], at + 65536
        while not member.eof:
            parts.append(member.decompress(memoryview(data)[read:read + 65536]))
            read += 65536
        at = min(read, len(data)) - len(member.unused_data)
        text = b"".join(parts)
        if text:
            head, _, rest = text.partition(HEADER_END)
            headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield headers, rest[:int(headers["Content-Length"])]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives below ``path``.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_bytes``, ``payload_digest`` and ``payload``, which is null for
    revisits.  Digest and length of a response are those of the bytes read.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for headers, block in records(content.as_py()):
                    body = block.partition(HEADER_END)[2]
                    response = headers["WARC-Type"] == "response"
                    page, original = headers["X-Page-ID"], headers.get("X-Refers-To-Page")
                    rows.append({
                        "page_id": int(page) if page else None, "url": headers["WARC-Target-URI"],
                        "record_type": headers["WARC-Type"], "refers_to": int(original) if original else None,
                        "payload_bytes": len(body) if response else int(headers["X-Payload-Length"]),
                        "payload_digest": hashlib.sha256(body).hexdigest() if response
                        else headers["WARC-Payload-Digest"].removeprefix("sha256:"),
                        "payload": body if response else None})
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_pylist(rows, schema=RECORD_COLUMNS)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=RECORD_COLUMNS)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(run, "page_id bigint, url string, record_type string, refers_to bigint,"
                                 " payload_bytes bigint, payload_digest string, payload binary")


RECORD_COLUMNS = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's record, written to deduplicated archives and read back."""
    path = new_run_dir(spark, "archives")
    write_archives(read_table(spark, base_dir, "pages"), path, date="2026-01-01T00:00:00Z")
    return read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
