"""Streaming versions of the counting and extraction jobs.

Every job reads a folder of arriving Parquet files (or a glob of them), keeps its
progress and operator state in a checkpoint folder, and can be stopped and
restarted at any point: the file source and the checkpoint make each input
file count once, and the outputs are written so a replayed micro-batch
replaces rather than repeats its output.

``run_*`` functions process whatever has arrived (``availableNow``) and return;
given another trigger, for example ``{"processingTime": "1 minute"}``, the same
queries keep running and the started query is returned.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loom.functions.text import space_tokens
from loom.operators import graph as G
from loom.operators import history as H
from loom.sources.edges import parse_edge_lines
from loom.sources.json_lines import extract_fields
from loom.streaming import change_log as C

LINES_SCHEMA = "file string, line_no long, line string"
RUN_FOLDERS = 64
JSON_SCHEMA = "file string, line_no long, received_at timestamp, line string"
BATCH_LOG_SCHEMA = (
    "run string, epoch int, split string, batch int, batch_size int, loss double, correct int, logged_at timestamp"
)


def read_stream(spark: SparkSession, source: str, schema: str | StructType, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def process_stream(query_builder, checkpoint: str, trigger: dict | None):
    """Starts the query; without a ``trigger``, waits until all that has arrived is processed."""
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    q = writer.start()
    if trigger is None:
        q.awaitTermination()
    return q


# ------------------------------------------------------------------ word count


def word_count_query(lines: DataFrame) -> DataFrame:
    return lines.select(F.explode(space_tokens(F.col("line"))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def run_word_count(spark: SparkSession, source: str, state_dir: str, trigger: dict | None = None, files_per_batch: int | None = None):
    """Keeps ``(word, n)`` current in ``state_dir/counts``."""
    counts = os.path.join(state_dir, "counts")
    changes = word_count_query(read_stream(spark, source, LINES_SCHEMA, files_per_batch))
    builder = changes.writeStream.outputMode("update").foreachBatch(lambda df, i: C.write_changes(df, i, counts))
    return process_stream(builder, os.path.join(state_dir, "checkpoint"), trigger)


def current_word_count(spark: SparkSession, state_dir: str) -> DataFrame:
    return C.read_current(spark, os.path.join(state_dir, "counts"), ["word"], ["n"], "word string, n long")


# ----------------------------------------------------------------- edge degrees


def edge_degree_query(lines: DataFrame) -> DataFrame:
    """Distinct undirected edges (state keeps every edge seen), then degrees per node."""
    pairs = parse_edge_lines(lines)
    edges = pairs.select(F.least("u", "v").alias("src"), F.greatest("u", "v").alias("dst")).where(F.col("src") != F.col("dst"))
    return G.node_degrees(edges.dropDuplicates(["src", "dst"]))


def run_edge_degrees(spark: SparkSession, source: str, state_dir: str, trigger: dict | None = None, files_per_batch: int | None = None):
    degrees = os.path.join(state_dir, "degrees")
    changes = edge_degree_query(read_stream(spark, source, LINES_SCHEMA, files_per_batch))
    builder = changes.writeStream.outputMode("update").foreachBatch(lambda df, i: C.write_changes(df, i, degrees))
    return process_stream(builder, os.path.join(state_dir, "checkpoint"), trigger)


def current_edge_degrees(spark: SparkSession, state_dir: str) -> DataFrame:
    return C.read_current(spark, os.path.join(state_dir, "degrees"), ["node"], ["degree"], "node long, degree long")


# ----------------------------------------------------------------- JSON extract


def run_json_extract(spark: SparkSession, source: str, state_dir: str, trigger: dict | None = None, files_per_batch: int | None = None):
    """Appends ``(file, line_no, text)`` of each record line to ``state_dir/text`` exactly once."""
    lines = read_stream(spark, source, JSON_SCHEMA, files_per_batch)
    texts = extract_fields(lines, ["text"], ["file", "line_no"]).select("file", "line_no", "text.text")
    builder = texts.writeStream.outputMode("append").format("parquet").option("path", os.path.join(state_dir, "text"))
    return process_stream(builder, os.path.join(state_dir, "checkpoint"), trigger)


def current_json_text(spark: SparkSession, state_dir: str) -> DataFrame:
    written = C.read_if_present(spark, os.path.join(state_dir, "text"))
    if written is None:
        return spark.createDataFrame([], "file string, line_no long, text string")
    return written.select("file", "line_no", "text")


# ------------------------------------------------------------- training history


def run_training_history(spark: SparkSession, source: str, state_dir: str, trigger: dict | None = None, files_per_batch: int | None = None):
    """Keeps the latest record per batch in operator state and, after every
    micro-batch, upserts the history rows of the epochs it touched.

    Stored records lie in folders by a hash of their run. A micro-batch reads only the folders
    of the runs it touched.
    """
    batches_path = os.path.join(state_dir, "batches")
    history_path = os.path.join(state_dir, "history")
    log = read_stream(spark, source, BATCH_LOG_SCHEMA, files_per_batch)
    latest = H.latest_batches(log)

    def upsert(changed: DataFrame, batch_id: int) -> None:
        # Read the stored changes back rather than running the micro-batch plan twice.
        dealt = changed.withColumn("_folder", F.pmod(F.xxhash64("run"), F.lit(RUN_FOLDERS)).cast("int"))
        changed = spark.read.parquet(C.write_changes(dealt, batch_id, batches_path, ["_folder"]))
        folders = [r[0] for r in changed.select("_folder").distinct().collect()]
        current = C.read_current(
            spark, batches_path, H.BATCH_KEY, ["loss", "batch_size", "correct", "logged_at"],
            "run string, epoch int, split string, batch int, loss double, batch_size int, correct int, logged_at timestamp",
            F.col("_folder").isin(folders),
        )
        touched = changed.select(*H.EPOCH_KEY).distinct()
        rows = H.epoch_history(current.join(touched, H.EPOCH_KEY, "left_semi"))
        C.write_changes(rows, batch_id, history_path)

    builder = latest.writeStream.outputMode("update").foreachBatch(upsert)
    return process_stream(builder, os.path.join(state_dir, "checkpoint"), trigger)


def current_training_history(spark: SparkSession, state_dir: str) -> DataFrame:
    return C.read_current(
        spark, os.path.join(state_dir, "history"), H.EPOCH_KEY, ["batches", "rows", "loss", "accuracy"],
        "run string, epoch int, split string, batches long, rows long, loss double, accuracy double",
    )
