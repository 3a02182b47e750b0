"""Web archives written and read back. All pages are made up."""

from __future__ import annotations

import gzip
import hashlib
from urllib.parse import urlparse

from eventide.llm.archives import read_archives, record, records, write_archives
from eventide.session import new_run_dir

BODY = "<p>é shared</p>\r\n\r\nWARC/1.1\r\n" * 10
PAGES = [(5, "http://a.example/ x", BODY), (3, "http://b.example/", BODY), (9, None, BODY), (4, "u", "short"),
         (6, "u", "short"), (7, "u", None), (8, "u", ""), (3, "http://b.example/", BODY), (None, "u", BODY),
         (10, "u", "y" * 300_000)]


def test_round_trip(spark):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, original string")
    path = new_run_dir(spark, "archives")
    write_archives(pages.repartition(3), path, "2026-01-01T00:00:00Z")
    found = read_archives(spark, path).collect()
    assert len(found) == len(PAGES)
    by_id = {r.page_id: r for r in found}
    for page, _, html in PAGES:
        raw = (html or "").encode()
        row = by_id[page]
        assert (row.payload_bytes, row.payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        original = 3 if html == BODY and page in (5, 9) else None
        assert (row.record_type, row.refers_to) == ("revisit" if original else "response", original)
        assert row.payload == (None if original else raw)


def test_files_are_plain_gzip(spark):
    path = new_run_dir(spark, "archives")
    write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string").coalesce(1), path,
                   "2026-01-01T00:00:00Z")
    row, = spark.read.format("binaryFile").load(path).collect()
    assert urlparse(row.path).path.endswith(".txt")
    assert gzip.decompress(row.content).count(b"WARC-Record-ID") == len(PAGES) == len(list(records(row.content)))


def test_archives_are_cut_by_size(spark):
    import random

    rng = random.Random(1)
    # Texts that don't compress well, one of them larger than a file.
    pages = [(k, "u", "%x" % rng.getrandbits(4 * size)) for k, size in enumerate([3000] * 40 + [90_000] + [200] * 100)]
    path = new_run_dir(spark, "archives")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), path,
                   "2026-01-01T00:00:00Z", file_bytes=20_000)
    files = [r.content for r in spark.read.format("binaryFile").load(path).collect()]
    assert len(files) > 5
    assert all(len(data) <= 20_100 or len(list(records(data))) == 1 for data in files)
    assert {r.page_id: r.payload.decode() for r in read_archives(spark, path).collect()} == {k: t for k, _, t in pages}


def test_blocks_are_http_responses():
    from email.parser import BytesParser

    body = BODY.encode()
    for original in (None, 3):
        (headers, block), = records(record(5, "u", "2026-01-01T00:00:00Z", body, "0" * 64, original))
        assert headers["Content-Type"] == "application/http; msgtype=response"
        status, _, rest = block.partition(b"\r\n")
        assert status == b"HTTP/1.1 200 OK"
        assert BytesParser().parsebytes(rest, headersonly=True)["Content-Length"] == str(len(body))
        assert rest.endswith(b"\r\n\r\n" + (b"" if original else body))


def test_no_pages(spark):
    path = new_run_dir(spark, "archives")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path, "2026-01-01T00:00:00Z")
    assert read_archives(spark, path).count() == 0
