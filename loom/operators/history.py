"""Training history rebuilt from per-batch logs.

A batch may be logged several times: exact copies, and re-runs after a restart.
The record with the latest ``logged_at`` wins for each ``(run, epoch, split,
batch)``; ``max_by`` does that inside one partial aggregate, so copies collapse
before any shuffle. Per-epoch rows are a second aggregate, and the per-run
checkpoint selection works on those few rows per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BATCH_KEY = ["run", "epoch", "split", "batch"]
EPOCH_KEY = ["run", "epoch", "split"]


def latest_batches(log: DataFrame) -> DataFrame:
    """One record per ``(run, epoch, split, batch)``: the one logged last."""
    latest = log.groupBy(*BATCH_KEY).agg(
        F.max_by(F.struct("loss", "batch_size", "correct", "logged_at"), "logged_at").alias("r")
    )
    return latest.select(*BATCH_KEY, "r.loss", "r.batch_size", "r.correct", "r.logged_at")


def epoch_history(batches: DataFrame) -> DataFrame:
    """``(run, epoch, split, batches, rows, loss, accuracy)``; loss is a mean of batch means."""
    return batches.groupBy(*EPOCH_KEY).agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("batch_size").cast("long").alias("rows"),
        F.avg("loss").alias("loss"),
        (F.sum("correct") / F.sum("batch_size")).alias("accuracy"),
    )


def training_history(log: DataFrame) -> DataFrame:
    return epoch_history(latest_batches(log))


def best_epochs(history: DataFrame, split: str = "val") -> DataFrame:
    """Per run and epoch of ``split``: which epochs improve loss or accuracy, and the best ones.

    An epoch improves loss when its loss is below every earlier non-NaN loss (NaN never
    improves); accuracy when it is above every earlier accuracy. The best epoch is
    the last improving one, so ties go to the earliest epoch reaching the value.
    """
    val = history.where(F.col("split") == split).select(
        "run", "epoch", F.col("loss").alias("val_loss"), F.col("accuracy").alias("val_accuracy")
    )
    earlier = Window.partitionBy("run").orderBy("epoch").rowsBetween(Window.unboundedPreceding, -1)
    number = F.when(~F.isnan("val_loss"), F.col("val_loss"))
    prior_loss = F.min(number).over(earlier)
    prior_acc = F.max("val_accuracy").over(earlier)
    flagged = val.select(
        "run",
        "epoch",
        "val_loss",
        "val_accuracy",
        (number.isNotNull() & (prior_loss.isNull() | (F.col("val_loss") < prior_loss))).alias("improves_loss"),
        (F.col("val_accuracy").isNotNull() & (prior_acc.isNull() | (F.col("val_accuracy") > prior_acc))).alias(
            "improves_accuracy"
        ),
    )
    per_run = Window.partitionBy("run")
    last_loss = F.max(F.when(F.col("improves_loss"), F.col("epoch"))).over(per_run)
    last_acc = F.max(F.when(F.col("improves_accuracy"), F.col("epoch"))).over(per_run)
    return flagged.select(
        "run",
        "epoch",
        "val_loss",
        "val_accuracy",
        "improves_loss",
        "improves_accuracy",
        F.coalesce(F.col("epoch") == last_loss, F.lit(False)).alias("is_best_loss"),
        F.coalesce(F.col("epoch") == last_acc, F.lit(False)).alias("is_best_accuracy"),
    )


def run_leaderboard(history: DataFrame, split: str = "val") -> DataFrame:
    """Runs ranked within their task by best validation loss (nulls last, ties by run)."""
    val = history.where(F.col("split") == split)
    best = F.min(F.when(~F.isnan("loss"), F.struct(F.col("loss"), F.col("epoch"), F.col("accuracy"))))
    per_run = val.groupBy("run").agg(F.countDistinct("epoch").alias("epochs"), best.alias("b"))
    task = F.substring_index(F.col("run"), "-", 1)
    rows = per_run.select(
        task.alias("task"),
        "run",
        F.col("epochs").cast("long").alias("epochs"),
        F.col("b.epoch").cast("int").alias("best_epoch"),
        F.col("b.loss").alias("best_val_loss"),
        F.col("b.accuracy").alias("val_accuracy"),
    )
    order = Window.partitionBy("task").orderBy(F.col("best_val_loss").asc_nulls_last(), F.col("run").asc())
    return rows.withColumn("rank", F.row_number().over(order))
