"""Incremental merge of arriving edge-list files into a maintained edge table.

The table folder holds four parts, the first three with one folder per run:

* ``edges/``  - the ``(src, dst, first_file)`` rows of the files that the run merged;
* ``files/``  - the names of those files, so that later runs skip them;
* ``quarantine/`` - their lines that give no edge;
* ``commits/`` - one row per finished run, written last.

Readers use finished runs only, so what a stopped run left behind never counts and its
files are merged anew. ``compact_edges`` writes the edges of all runs so far as one, with
one row per edge; readers then start from it. A merge does so itself after every few runs, so
reading never combines many. One process at a time may write to a table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.sources.edges import parse_edge_lines, rejected_edge_lines
from loom.streaming.change_log import read_if_present

EDGE_SCHEMA = "src long, dst long, first_file string"
MOST_RUNS = 16  # runs that readers combine before a merge compacts them


def _new_run() -> str:
    return f"run-{uuid.uuid4().hex}"


def _commits(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(number, run, oldest)``: finished runs in order, and from which one on edges are read."""
    found = read_if_present(spark, os.path.join(table_dir, "commits"))
    return spark.createDataFrame([], "number long, run string, oldest long") if found is None else found


def _commit(spark: SparkSession, table_dir: str, run: str, compacted: bool = False) -> None:
    last = _commits(spark, table_dir).orderBy(F.desc("number")).first()
    number = last.number + 1 if last else 0
    oldest = number if compacted or not last else last.oldest
    row = spark.range(1).select(F.lit(number).cast("long").alias("number"), F.lit(run).alias("run"), F.lit(oldest).cast("long").alias("oldest"))
    row.write.mode("append").parquet(os.path.join(table_dir, "commits"))


def _finished(spark: SparkSession, table_dir: str, part: str, schema: str) -> DataFrame:
    """Rows of a part of the table that finished runs wrote."""
    rows = read_if_present(spark, os.path.join(table_dir, part))
    if rows is None:
        return spark.createDataFrame([], schema)
    return rows.join(_commits(spark, table_dir).select("run"), "run", "left_semi").drop("run")


def merge_edge_files(lines: DataFrame, table_dir: str) -> int:
    """Merges the files of ``lines`` not merged before; returns how many files were new."""
    spark = lines.sparkSession
    new_lines = lines.join(_finished(spark, table_dir, "files", "file string"), "file", "left_anti")
    new_files = new_lines.select("file").distinct()
    count = new_files.count()
    if count == 0:
        return 0
    run = _new_run()
    pairs = parse_edge_lines(new_lines, keep=("file",))
    edges = pairs.select(
        F.least("u", "v").alias("src"), F.greatest("u", "v").alias("dst"), "file"
    ).where(F.col("src") != F.col("dst"))
    first = edges.groupBy("src", "dst").agg(F.min("file").alias("first_file"))
    rejected = rejected_edge_lines(new_lines).select("file", "line_no", "line")
    for part, rows in {"edges": first, "quarantine": rejected, "files": new_files}.items():
        rows.write.parquet(os.path.join(table_dir, part, f"run={run}"))
    _commit(spark, table_dir, run)
    last = _commits(spark, table_dir).orderBy(F.desc("number")).first()
    if last.number - last.oldest + 1 >= MOST_RUNS:
        compact_edges(spark, table_dir)
    return count


def compact_edges(spark: SparkSession, table_dir: str) -> None:
    """Writes the current edges as one run, which replaces the edges of all earlier ones."""
    run = _new_run()
    current_edges(spark, table_dir).write.parquet(os.path.join(table_dir, "edges", f"run={run}"))
    _commit(spark, table_dir, run, compacted=True)


def current_edges(spark: SparkSession, table_dir: str) -> DataFrame:
    """The maintained table: one row per distinct edge with its smallest file name."""
    commits = _commits(spark, table_dir)
    last = commits.orderBy(F.desc("number")).first()
    if last is None:
        return spark.createDataFrame([], EDGE_SCHEMA)
    runs = spark.read.parquet(os.path.join(table_dir, "edges")).join(
        commits.where(F.col("number") >= last.oldest).select("run"), "run", "left_semi")
    return runs.groupBy("src", "dst").agg(F.min("first_file").alias("first_file"))


def quarantined_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(file, line_no, line)``: every line of the merged files that gives no edge."""
    return _finished(spark, table_dir, "quarantine", "file string, line_no long, line string")
