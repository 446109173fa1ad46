"""Training networks in mini-batches, side by side on parts of the rows.

An epoch is one pass of Spark tasks over the training rows, dealt and ordered anew. Each task
starts from the same weights, reads its rows as a stream, takes a step of the optimizer after
every batch, and hands in its weights. Their mean, by rows, starts the next epoch. A task has many
batches, so small tables are trained by one task, exactly as on one machine, and large ones by as
many as the cluster runs at once.

No task keeps its rows, and a task that is lost is simply run again. Only the mean weights pass
through the driver, which keeps the best and stops when neither validation loss nor accuracy
improves. (Summing gradients after every batch takes Spark's barrier mode, whose exchange
waits a full second each time.)
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loom.operators.networks import Network
from loom.session import work_dir

LEAST_BATCHES = 32  # batches of an epoch that are worth a task of their own
LOG = "epoch int, split string, task int, batch int, batch_size int, loss double, correct int, state binary"


class Checkpoint(NamedTuple):
    epoch: int
    value: float
    weights: np.ndarray


@dataclass
class Training:
    """What training leaves: ``log`` has a row per batch, ``best`` the weights of the epochs with
    the lowest validation ``loss`` and the highest ``accuracy``, the earliest of equal ones."""

    log: DataFrame
    history: list[dict] = field(default_factory=list)
    best: dict[str, Checkpoint] = field(default_factory=dict)


def _slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Rows in slices of ``rows``; only the last is shorter."""
    held: pa.Table | None = None
    for batch in batches:
        held = pa.Table.from_batches([*(held.to_batches() if held else []), batch])
        while held.num_rows >= rows:
            yield held.slice(0, rows).combine_chunks().to_batches()[0]
            held = held.slice(rows)
    if held is not None and held.num_rows:
        yield held.combine_chunks().to_batches()[0]


def _update(state: np.ndarray, gradient: np.ndarray, step: int, rate: float) -> None:
    """One step of the Adam optimizer on ``state``: weights, mean gradient, mean square."""
    state[1] += 0.1 * (gradient - state[1])
    state[2] += 0.001 * (gradient**2 - state[2])
    state[0] -= rate * (state[1] / (1 - 0.9**step)) / (np.sqrt(state[2] / (1 - 0.999**step)) + 1e-8)


def _step(network: Network, state: np.ndarray, batch: pa.RecordBatch, learn: bool, step: int, rate: float) -> np.ndarray:
    """Rows, weight, loss and correct ones of a batch, from which ``state`` learns if asked to."""
    sums = network.totals(state[0], batch, learn)
    if learn:
        _update(state, sums[4:] / sums[1], step, rate)
    return sums[:4]


def _pass(network: Network, rows: DataFrame, state: np.ndarray, epoch: int, batch_size: int, learn: bool, steps: int, rate: float) -> DataFrame:
    """A row per batch and, if the tasks ``learn``, one with the weights that each arrives at."""
    shared, split = rows.sparkSession.sparkContext.broadcast(state), "train" if learn else "val"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, log, seen, task = shared.value.copy(), [], 0, TaskContext.get().partitionId()
        for number, batch in enumerate(_slices(batches, batch_size)):
            size, weight, loss, correct = _step(network, own, batch, learn, steps + number + 1, rate)
            seen += batch.num_rows
            log.append((epoch, split, task, number, int(size), loss / weight, int(correct), None))
        if learn and log:
            log.append((epoch, "state", task, len(log), seen, None, None, own.tobytes()))
        if log:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*log), kinds)], names)

    names = [c.split()[0] for c in LOG.split(", ")]
    kinds = [pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.float64(), pa.int32(), pa.binary()]
    return rows.mapInArrow(run, LOG)


def _mean_state(log: DataFrame) -> tuple[np.ndarray, int] | None:
    """The mean of the tasks' states, weighted by rows, and the most steps any task took. One task
    adds them up as they arrive."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows, steps = 0.0, 0, 0
        for batch in batches:
            for state, size, taken in zip(*batch.columns):
                total = total + np.frombuffer(state.as_py(), np.float64) * size.as_py()
                rows, steps = rows + size.as_py(), max(steps, taken.as_py())
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array([(total / rows).tobytes()], pa.binary()), pa.array([steps], pa.int32())], ["state", "steps"])

    states = log.where("split = 'state'").select("state", "batch_size", "batch").coalesce(1)
    found = states.mapInArrow(add, "state binary, steps int").collect()
    return (np.frombuffer(found[0].state, np.float64).reshape(3, -1).copy(), found[0].steps) if found else None


def train(network: Network, rows: DataFrame, epochs: int, batch_size: int, rate: float = 0.002, patience: int | None = None, seed: int = 17,
          name: str = "training") -> Training:
    """Trains ``network`` on the rows whose ``split`` is ``train`` and measures it on ``val``.

    ``rows`` is a stored table of ``key`` (any value that tells rows apart), ``split``, and the
    columns that the network reads. Training stops after ``epochs``, or when validation loss and
    accuracy have not improved for ``patience`` epochs. Without validation rows the last weights
    are the best ones; without training rows the initial ones stay.
    """
    spark, path = rows.sparkSession, os.path.join(work_dir(rows.sparkSession, name), "log")
    learned, checked = (rows.where(F.col("split") == s).drop("split") for s in ("train", "val"))
    tasks = max(1, min(spark.sparkContext.defaultParallelism, learned.count() // (batch_size * LEAST_BATCHES)))
    state, steps, found = np.stack([network.start(seed), *np.zeros((2, network.size))]), 0, Training(rows)
    for epoch in range(1, epochs + 1):
        order = F.xxhash64(F.lit(epoch), F.lit(seed), "key")
        dealt = learned.withColumn("_order", order).repartition(tasks, "_order").sortWithinPartitions("_order").drop("_order")
        target = os.path.join(path, f"number={epoch}")
        _pass(network, dealt, state, epoch, batch_size, True, steps, rate).write.parquet(target)
        if mean := _mean_state(spark.read.schema(LOG).parquet(target)):
            state, steps = mean[0], steps + mean[1]
        _pass(network, checked, state, epoch, batch_size, False, steps, rate).write.mode("append").parquet(target)
        measured = spark.read.schema(LOG).parquet(target).where("split <> 'state'").groupBy("split").agg(
            F.avg("loss").alias("loss"), (F.sum("correct") / F.sum("batch_size")).alias("accuracy")).collect()
        found.history += [{"epoch": epoch, "split": r.split, "loss": r.loss, "accuracy": r.accuracy} for r in measured]
        loss, accuracy = next(((r.loss, r.accuracy) for r in measured if r.split == "val"), (-epoch, epoch))
        for kind, value, better in (("loss", loss, lambda new, old: new < old), ("accuracy", accuracy, lambda new, old: new > old)):
            if kind not in found.best or better(value, found.best[kind].value):
                found.best[kind] = Checkpoint(epoch, value, state[0].copy())
        if patience and epoch - max(b.epoch for b in found.best.values()) >= patience:
            break
    found.log = spark.read.schema(LOG).parquet(path).where("split <> 'state'").drop("state")
    return found


def score(network: Network, weights: np.ndarray, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` and what the network finds for each row, in small batches."""
    shared = df.sparkSession.sparkContext.broadcast(weights)
    schema = df.select(*keep, *[F.lit(None).cast(kind).alias(name) for name, kind in network.output.items()]).schema

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], *network.found(shared.value, batch)], schema.names)

    return df.mapInArrow(of, schema)
