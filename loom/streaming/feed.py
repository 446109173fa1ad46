"""A clean table of feed records, kept current while files arrive.

Lines of the feed may repeat a record, bring a newer version of it, or be unreadable. Each
micro-batch is parsed once. Its records are merged by id, and what they add is stored as one set
of changes: the newest version, first and last arrival, and the number of deliveries. Merging such
rows again, in any order, gives the same result, so no micro-batch has to look at earlier ones and
no operator state grows with the feed. Every ``MERGE_EVERY`` micro-batches the whole table is
written out, and readers merge only what came later. Unreadable lines go to a quarantine.

A micro-batch that is replayed after a stop writes the same rows under a new attempt, of which
readers take one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.functions.text import utc_time
from loom.sources.json_lines import extract_fields
from loom.streaming import change_log as C
from loom.streaming.jobs import JSON_SCHEMA, process_stream, read_stream

MERGE_EVERY = 20
ARRIVAL = ["received_at", "file", "line_no"]  # of two versions, the greater arrival counts
VERSION = ["created_at", "handle", "lang", "text"]
MERGED_SCHEMA = ("record_id long, newest struct<received_at: timestamp, file: string, line_no: long, created_at: timestamp, "
                 "handle: string, lang: string, text: string>, first_received timestamp, last_received timestamp, deliveries long")


def parse_feed(lines: DataFrame) -> DataFrame:
    """Every line with its arrival, and either a ``record_id`` and the fields of that version or
    the ``reason`` why it gives no record.

    An id is a 64-bit integer, or a string of digits that names one.
    """
    fields = extract_fields(lines, ["id", "created_at", ("user", "handle"), "lang", "text"], [*ARRIVAL, "line"], reason="reason")
    named = (F.col("id.kind") == "long") | ((F.col("id.kind") == "string") & F.col("id.text").rlike(r"\A[0-9]+\z"))
    string = lambda c: F.when(F.col(c)["kind"] == "string", F.col(c)["text"])
    return fields.withColumn("record_id", F.when(named, F.col("id.text").try_cast("long"))).select(
        *ARRIVAL, "record_id", utc_time(string("created_at")).alias("created_at"), string("handle").alias("handle"),
        string("lang").alias("lang"), F.col("text.text").alias("text"), "line",
        F.when(F.col("record_id").isNull(), F.coalesce("reason", F.lit("no id"))).alias("reason"))


def merge_records(records: DataFrame) -> DataFrame:
    """One row per ``record_id`` from rows that each stand for one or more deliveries of it."""
    return records.groupBy("record_id").agg(
        F.max("newest").alias("newest"), F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"), F.sum("deliveries").alias("deliveries"))


def _deliveries(parsed: DataFrame) -> DataFrame:
    return parsed.where("record_id IS NOT NULL").select(
        "record_id", F.struct(*ARRIVAL, *VERSION).alias("newest"), F.col("received_at").alias("first_received"),
        F.col("received_at").alias("last_received"), F.lit(1).cast("long").alias("deliveries"))


def _merged(spark: SparkSession, state_dir: str) -> DataFrame:
    """The last whole table and all changes since, merged."""
    whole, last = C.read_last(spark, os.path.join(state_dir, "whole"), MERGED_SCHEMA)
    changes = C.read_batches(spark, os.path.join(state_dir, "changes"), MERGED_SCHEMA, after=last)
    return merge_records(whole.unionByName(changes))


def run_feed_records(spark: SparkSession, source: str, state_dir: str, trigger: dict | None = None, files_per_batch: int | None = None):
    """Merges the lines that have arrived in ``source`` into the table kept in ``state_dir``."""

    def upsert(lines: DataFrame, batch_id: int) -> None:
        parsed = parse_feed(lines).persist()
        try:
            C.write_changes(merge_records(_deliveries(parsed)), batch_id, os.path.join(state_dir, "changes"))
            C.write_changes(parsed.where("reason IS NOT NULL").select(*ARRIVAL, "line", "reason"), batch_id, os.path.join(state_dir, "rejected"))
        finally:
            parsed.unpersist()
        if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
            C.write_changes(_merged(spark, state_dir), batch_id, os.path.join(state_dir, "whole"))

    builder = read_stream(spark, source, JSON_SCHEMA, files_per_batch).writeStream.foreachBatch(upsert)
    return process_stream(builder, os.path.join(state_dir, "checkpoint"), trigger)


def current_feed_records(spark: SparkSession, state_dir: str) -> DataFrame:
    """``(record_id, created_at, handle, lang, text, first_received, last_received, deliveries)``:
    each record in the version that arrived last."""
    return _merged(spark, state_dir).select(
        "record_id", *[F.col(f"newest.{c}").alias(c) for c in VERSION], "first_received", "last_received", "deliveries")


def rejected_feed_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    """``(received_at, file, line_no, line, reason)`` of the lines that gave no record."""
    return C.read_batches(spark, os.path.join(state_dir, "rejected"),
                          "received_at timestamp, file string, line_no long, line string, reason string")
