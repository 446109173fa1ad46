"""Web archives (WARC): writing records with revisits, and reading them back safely.

Archives of versions 1.0 and 1.1 are read; 1.1 is written.

A WARC file is split wherever a record header may start. A payload may hold such
a line itself, so each part is only a candidate: its header says where its successor must
start. Following successors from the start of each file, by pointers that double their
reach with every step, leaves the true records; other candidates are content of the
record before them. Only narrow rows take part in this. Payloads are measured where they
are read, and only records that hold a header line are put together again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loom.session import cut_lineage, work_dir

MAGIC = "WARC/1.1\r\n"
SPLIT = "WARC/1."  # what the headers of all versions start with
GAP = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32 = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of ``payload`` in upper-case base32, as WARC headers give it."""
    blocks = [F.lpad(F.conv(F.substring(F.sha1(payload), 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*blocks), *BASE32)


def mark_revisits(pages: DataFrame, id_col: str, payload_col: str, least_bytes: int = 0) -> DataFrame:
    """``pages`` with ``refers_to``: the smallest id of the pages with the same payload, if
    the page itself is another one. Payloads under ``least_bytes`` never refer. Rows that
    share the smallest id are all originals, and so are pages without an id."""
    digest, long = F.sha1(payload_col), F.octet_length(payload_col) >= least_bytes
    repeated = cut_lineage(pages.where(long).groupBy(digest.alias("_digest")).agg(
        F.min(id_col).alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"), "warc")
    joined = pages.withColumn("_digest", F.when(long, digest)).join(repeated, "_digest", "left")
    return joined.withColumn("refers_to", F.when(F.col(id_col) != F.col("_first"), F.col("_first"))).drop("_digest", "_first")


def write_archives(pages: DataFrame, path: str, id_col: str, url_col: str, payload_col: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Writes ``pages`` with ``refers_to`` as WARC files in the new folder ``path``.

    A page is a response with its payload, or a revisit that holds headers only. Record
    ids are ``urn:page:`` and the page's id. Spark's text writer puts the bytes out as they are.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length(payload).cast("string"), F.lit(GAP))
    block = F.when(revisit, http).otherwise(F.concat(http, payload))
    address = F.regexp_replace(F.coalesce(F.col(url_col), F.lit("about:blank")), r"[\x00-\x20]+", "%20")
    header = F.concat(
        F.lit(MAGIC + "WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name(id_col),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {PROFILE}\r\nWARC-Refers-To: "), name("refers_to"))).otherwise(""),
        F.lit("\r\nWARC-Target-URI: "), address,
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Payload-Digest: sha1:"), payload_digest(payload.cast("binary")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit(GAP))
    pages.select(F.concat(header, block, F.lit("\r\n"))).write.option("lineSep", "\r\n").text(path)


def _parts(spark: SparkSession, path: str) -> DataFrame:
    """The file parts between header lines, in file order by ``_block`` and ``_row``."""
    raw = spark.read.option("lineSep", SPLIT).text(path)
    return raw.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("_block"),
                      F.monotonically_increasing_id().alias("_row"), F.col("value"))


def _field(header: Column, name: str) -> Column:
    found = F.regexp_extract(header, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def _described(parts: DataFrame, measures: Callable[[Column], dict[str, Column]]) -> DataFrame:
    """Adds header fields and ``measures`` of the payload to parts that start with a header."""
    split = parts.withColumn("_header", F.substring_index("value", GAP, 1)).withColumns({
        "_start": F.octet_length("_header") + len(GAP),
        "_content": _field(F.col("_header"), "Content-Length").try_cast("long"),
    })
    block = split.withColumn("_block_bytes", F.substring(F.col("value").cast("binary"), F.col("_start") + 1, F.col("_content").cast("int")))
    http = F.substring_index(F.col("_block_bytes").cast("string"), GAP, 1)
    after = F.substring(F.col("_block_bytes"), F.octet_length(http) + len(GAP) + 1, F.lit(2**31 - 1))
    payload = F.when(F.lower(_field(F.col("_header"), "Content-Type")).startswith("application/http"), after).otherwise(F.col("_block_bytes"))
    return block.withColumn("_http", http).withColumns({
        "size": F.col("_start") + F.col("_content") + len(SPLIT + GAP),
        "record_type": _field(F.col("_header"), "WARC-Type"),
        "record_id": _field(F.col("_header"), "WARC-Record-ID"),
        "refers_to": _field(F.col("_header"), "WARC-Refers-To"),
        "target_uri": _field(F.col("_header"), "WARC-Target-URI"),
        "header_digest": F.regexp_replace(_field(F.col("_header"), "WARC-Payload-Digest"), "^sha1:", ""),
        "http_length": _field(F.col("_http"), "Content-Length").try_cast("long"),
        **measures(payload),
    }).drop("_header", "_start", "_content", "_block_bytes", "_http")


def reachable(candidates: DataFrame) -> DataFrame:
    """The rows ``(file, start)`` of ``candidates`` ``(file, start, next)`` that are reached
    from ``start`` 0 over ``next``. Every step doubles the reach of the pointers."""
    table = cut_lineage(candidates.select("file", "start", F.col("next").alias("to"), (F.col("start") == 0).alias("hit")), "warc")
    before = -1
    while (now := table.where("hit").count()) != before:
        before = now
        targets = table.where("hit AND to IS NOT NULL").select("file", F.col("to").alias("start"), F.lit(True).alias("_reached"))
        further = table.select("file", F.col("start").alias("to"), F.col("to").alias("_further"))
        table = cut_lineage(
            table.join(further, ["file", "to"], "left").join(targets.distinct(), ["file", "start"], "left")
            .select("file", "start", F.col("_further").alias("to"), (F.col("hit") | F.col("_reached").isNotNull()).alias("hit")), "warc")
    return table.where("hit").select("file", "start")


def read_archives(spark: SparkSession, path: str, measures: Callable[[Column], dict[str, Column]] = lambda p: {"payload": p}) -> DataFrame:
    """One row per record: ``file``, ``start``, header fields, and ``measures`` of its payload
    (the payload itself if not given).

    The payload of an HTTP message is what follows its headers, that of any other record all of it.
    Reading a file ends at a record whose header gives no length. Header lines inside a
    payload are content, also where whole archives are nested.
    """
    parts = _parts(spark, path)
    found = _described(parts.withColumns({"_bytes": F.octet_length("value"), "_mark": F.xxhash64("value")}), measures).drop("value")
    found = cut_lineage(found, "warc")
    order = Window.partitionBy("file").orderBy("_block", "_row")
    ends = F.sum(F.col("_bytes") + len(SPLIT)).over(order.rowsBetween(Window.unboundedPreceding, -1))
    placed = found.withColumn("start", ends - len(SPLIT)).where("start IS NOT NULL").withColumn("next", F.col("start") + F.col("size"))
    placed = cut_lineage(placed, "warc")
    true = cut_lineage(reachable(placed.select("file", "start", "next")).withColumn("_true", F.lit(True)), "warc")
    owned = placed.join(true, ["file", "start"], "left").withColumn(
        "_record", F.last(F.when(F.col("_true"), F.col("start")), ignorenulls=True).over(Window.partitionBy("file").orderBy("start")))
    owned = cut_lineage(owned, "warc")
    columns = [c for c in found.columns if c[0] != "_" and c != "size"]
    columns.insert(1, "start")
    whole = F.col("size") <= F.col("_bytes") + len(SPLIT)
    records = owned.where(F.col("_true") & whole).select(columns)
    torn = owned.where(F.col("_true") & ~whole).select("file", F.col("start").alias("_record"))
    pieces = cut_lineage(owned.join(torn, ["file", "_record"]).select("file", "_record", "start", "_mark", "_bytes"), "warc")
    if pieces.isEmpty():
        return records
    wanted = pieces.select("_mark", "_bytes").distinct()
    texts = parts.withColumns({"_bytes": F.octet_length("value"), "_mark": F.xxhash64("value")}).join(wanted, ["_mark", "_bytes"])
    texts = cut_lineage(texts.groupBy("_mark", "_bytes").agg(F.first("value").alias("value")), "warc")
    joined = pieces.join(texts, ["_mark", "_bytes"]).groupBy("file", "_record").agg(
        F.sort_array(F.collect_list(F.struct("start", "value"))).alias("_all"))
    again = joined.select("file", F.col("_record").alias("start"), F.array_join("_all.value", SPLIT).alias("value"))
    return records.unionByName(_described(again, measures).select(columns))


def archive_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", least_bytes: int = 0) -> DataFrame:
    """Writes ``pages`` to archives in the shared work folder and reads them back:
    ``(id_col, payload_bytes, payload_digest, record_type, refers_to)``. A revisit takes the
    length and digest of the full payload from its headers. A null payload is an empty one."""
    spark = pages.sparkSession
    path = work_dir(spark, "archives")
    plain = pages.select(id_col, url_col, F.coalesce(F.col(payload_col), F.lit("")).alias(payload_col))
    write_archives(mark_revisits(plain, id_col, payload_col, least_bytes), path, id_col, url_col, payload_col)
    records = read_archives(spark, path, lambda p: {"read_bytes": F.octet_length(p).cast("long"), "read_digest": payload_digest(p)})
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(.*)>$", 1).try_cast(pages.schema[id_col].dataType)
    revisit = F.col("record_type") == "revisit"
    return records.select(
        page("record_id").alias(id_col),
        F.when(revisit, F.col("http_length")).otherwise(F.col("read_bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("header_digest")).otherwise(F.col("read_digest")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
