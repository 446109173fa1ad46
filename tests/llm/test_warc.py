"""Archives written and read back, with payloads that look like archives themselves."""

import base64
import gzip
import hashlib

from pyspark.sql import functions as F

from loom.llm.warc import MAGIC, archive_pages, read_archives, write_archives


def record(content, length=None):
    """A made-up WARC record, for payloads that hold records."""
    return f"{MAGIC}WARC-Type: response\r\nContent-Length: {len(content) if length is None else length}\r\n\r\n{content}\r\n\r\n"


PAGES = [
    (7, "http://a", "<p>same</p>"), (3, "http://b", "<p>same</p>"), (9, None, "<p>same</p>"), (1, "x y\r\nz", None), (2, "u", ""),
    (4, "u", MAGIC), (5, "u", "a" + MAGIC + "b" + MAGIC + "\r\n"), (6, "u", record("inner")), (8, "u", record("x") + record("y") + record("z", 10**6)),
    (10, "u", "\r\n\r\n" + record("q", 0) * 5 + "end\r\n\r\n"), (11, "u", "é漢😀\n" * 5000), (12, "u", "Content-Length: 5\r\n\r\n" * 3), (None, "u", "no id"),
]


def test_round_trip(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    rows = archive_pages(pages).collect()
    got = {r.page_id: tuple(r)[1:] for r in rows}
    assert len(rows) == len(PAGES)
    for page, _, html in PAGES:
        data = (html or "").encode()
        first = min(p for p, _, h in PAGES if (h or "") == (html or "") and (p is not None or page is None))if page is not None else None
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert got[page] == (len(data), digest, "response" if first == page else "revisit", None if first == page else first), page


def test_payloads_survive(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("refers_to", F.lit(None).cast("long"))
    write_archives(pages.coalesce(1), str(tmp_path / "out"), "page_id", "url", "html")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        found = read_archives(spark, str(tmp_path / "out")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    names = {r.record_id: bytes(r.payload).decode() for r in found}
    assert len(found) == len(PAGES)
    assert names == {f"<urn:page:{'' if p is None else p}>": h or "" for p, _, h in PAGES}


def test_small_payloads_are_all_responses_and_empty_tables(spark):
    pages = spark.createDataFrame([(1, "u", "aa"), (2, "u", "aa"), (3, "u", "b"), (4, "u", "b")], "page_id long, url string, html string")
    assert {r.page_id: r.refers_to for r in archive_pages(pages, least_bytes=2).collect()} == {1: None, 2: 1, 3: None, 4: None}
    assert archive_pages(pages.limit(0)).count() == 0


def test_records_of_version_1_0(spark, tmp_path):
    """A made-up archive as crawls publish it: gzip members, a description, then a page about archives."""
    def part(kind, content_type, block):
        return (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{kind}>\r\nContent-Type: {content_type}\r\n"
                f"Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n")

    page = "about WARC/1.0 and WARC/1.\r\n" + record("inner") + part("response", "text/plain", "x")
    parts = [part("warcinfo", "application/warc-fields", "software: none\r\n"),
             part("response", "application/http; msgtype=response", "HTTP/1.1 200 OK\r\nContent-Length: 9\r\n\r\n" + page),
             part("metadata", "application/warc-fields", "")]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(gzip.compress(p.encode()) for p in parts))
    found = {r.record_type: (r.start, bytes(r.payload).decode()) for r in read_archives(spark, str(tmp_path / "a.warc.gz")).collect()}
    assert found == {"warcinfo": (0, "software: none\r\n"), "response": (len(parts[0]), page), "metadata": (len(parts[0] + parts[1]), "")}
