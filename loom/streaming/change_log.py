"""A keyed result table kept current by a streaming query, stored as a change log.

Each micro-batch writes the rows it changed into ``_batch=<id>/_attempt=<uuid>``.
A batch replayed after a restart writes the same rows again under a new attempt;
nothing is removed. An attempt counts once it is listed in ``_complete``, which is
written after its rows, so what a stopped run left behind is never read; readers take
one listed attempt per batch. The current table is the newest
row of each key across the batches; it can be compacted by writing that view out.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

BATCH_COL = "_batch"
ATTEMPT_COL = "_attempt"
COMPLETE = "_complete"


def write_changes(changes: DataFrame, batch_id: int, path: str, folders: list[str] | None = None) -> str:
    """Store one attempt of a micro-batch's changed rows; returns its folder. Rows are laid out
    by the columns ``folders``, so that readers who filter by them skip the others."""
    attempt = f"run-{uuid.uuid4().hex}"
    target = os.path.join(path, f"{BATCH_COL}={int(batch_id)}", f"{ATTEMPT_COL}={attempt}")
    changes.write.mode("errorifexists").partitionBy(*(folders or [])).parquet(target)
    done = changes.sparkSession.range(1).select(F.lit(int(batch_id)).alias(BATCH_COL), F.lit(attempt).alias(ATTEMPT_COL))
    done.write.mode("append").parquet(os.path.join(path, COMPLETE))
    return target


def one_attempt_per_batch(log: DataFrame, complete: DataFrame) -> DataFrame:
    """Rows of one complete attempt of every batch (replays hold the same rows)."""
    chosen = complete.groupBy(BATCH_COL).agg(F.min(ATTEMPT_COL).alias(ATTEMPT_COL))
    return log.join(chosen, [BATCH_COL, ATTEMPT_COL], "left_semi")


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet data under ``path``, or ``None`` when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def read_current(spark: SparkSession, path: str, keys: list[str], values: list[str], schema: str, part: Column | None = None) -> DataFrame:
    """The newest row per key over all stored batches, or over the ``part`` of the log for which a
    condition holds."""
    complete = read_if_present(spark, os.path.join(path, COMPLETE))
    log = None if complete is None else read_if_present(spark, path)
    if log is None:
        return spark.createDataFrame([], schema)
    log = log if part is None else log.where(part)
    latest = one_attempt_per_batch(log, complete).groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def read_batches(spark: SparkSession, path: str, schema: str, after: int = -1) -> DataFrame:
    """All rows of the batches later than ``after``, each batch once."""
    complete = read_if_present(spark, os.path.join(path, COMPLETE))
    log = None if complete is None else spark.read.schema(schema).parquet(path)
    if log is None:
        return spark.createDataFrame([], schema)
    return one_attempt_per_batch(log.where(F.col(BATCH_COL) > after), complete).drop(BATCH_COL, ATTEMPT_COL)


def read_last(spark: SparkSession, path: str, schema: str) -> tuple[DataFrame, int]:
    """The rows of the last batch and its number, -1 if there is none."""
    complete = read_if_present(spark, os.path.join(path, COMPLETE))
    last = -1 if complete is None else complete.agg(F.max(BATCH_COL)).first()[0]
    return read_batches(spark, path, schema, after=last - 1), last
