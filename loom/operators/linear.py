"""Linear classifiers applied to array columns in Arrow batches.

A stored linear head is a small, fixed-size parameter table (one row per class:
bias and weight vector). It is read once with Spark and shipped to the tasks;
its size depends on the model, not on the data. Rows flow through
``mapInArrow`` so each batch is one NumPy matrix product instead of per-row work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


SLICE_ROWS = 64


@dataclass(frozen=True)
class LinearHead:
    """``scores = bias + weights @ x`` with ``weights`` of shape ``(classes, features)``."""

    bias: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_table(cls, heads: DataFrame, model: str) -> "LinearHead":
        """Reads one model's rows (``model, class_id, bias, weights``); copies count once."""
        rows = (
            heads.where(F.col("model") == model)
            .select("class_id", "bias", "weights")
            .distinct()
            .orderBy("class_id")
            .collect()
        )
        if not rows:
            raise ValueError(f"no rows for model {model!r}")
        ids = [r["class_id"] for r in rows]
        if ids != list(range(len(ids))):
            raise ValueError(f"model {model!r} needs one row per class 0..K-1, got {ids}")
        return cls(np.array([r["bias"] for r in rows], dtype=np.float64), np.array([r["weights"] for r in rows], dtype=np.float64))

    @property
    def classes(self) -> int:
        return int(self.bias.shape[0])

    @property
    def features(self) -> int:
        return int(self.weights.shape[1])

    def scores(self, x: np.ndarray) -> np.ndarray:
        return x @ self.weights.T + self.bias

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return softmax(self.scores(x))

    def loss_gradient(self, x: np.ndarray, target: np.ndarray) -> np.ndarray:
        """``d(-log p_target)/dx = (p - onehot(target)) @ W`` for each row."""
        p = self.probabilities(x)
        p[np.arange(len(target)), target] -= 1.0
        return p @ self.weights

    def predict(self, x: np.ndarray) -> np.ndarray:
        return np.argmax(self.scores(x), axis=1).astype(np.int32)


def softmax(s: np.ndarray) -> np.ndarray:
    e = np.exp(s - s.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def targeted_step(x: np.ndarray, grad: np.ndarray, eps: float, clip: tuple[float, float]) -> np.ndarray:
    """Step against the gradient of the target-class loss: ``clip(x - eps sign(g))``."""
    return np.clip(x - eps * np.sign(grad), clip[0], clip[1])


def untargeted_step(x: np.ndarray, grad: np.ndarray, eps: float) -> np.ndarray:
    """Step along the gradient in 0..1 space for inputs normalized with mean and std 0.5."""
    u = np.clip(x * 0.5 + 0.5 + eps * np.sign(grad), 0.0, 1.0)
    return (u - 0.5) / 0.5


def list_matrix(column: pa.Array, width: int) -> np.ndarray:
    """An Arrow list column whose rows all hold ``width`` numbers, as a float64 matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), width)


def matrix_list(m: np.ndarray, value_type: pa.DataType = pa.float64()) -> pa.Array:
    """A 2-D array as an Arrow list column (one list per row)."""
    rows, width = m.shape
    offsets = pa.array(np.arange(0, rows * width + 1, width, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(m.reshape(-1), type=value_type))


def map_batches(
    df: DataFrame,
    fn: Callable[[pa.RecordBatch], dict[str, pa.Array]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``fn`` on slices of every Arrow batch; it returns the output columns by name.

    Slices have at most ``SLICE_ROWS`` rows, which bounds what ``fn`` has to hold.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                yield pa.RecordBatch.from_pydict(fn(batch.slice(start, SLICE_ROWS)))

    return df.mapInArrow(run, schema)


def normalized(pixels: np.ndarray) -> np.ndarray:
    """``(v / 255 - 0.5) / 0.5``: 0..255 values to -1..1."""
    return (pixels / 255.0 - 0.5) / 0.5


def score_pixels(df: DataFrame, head: LinearHead, pixels: str, keep: list[str], keep_types: str) -> DataFrame:
    """Adds ``scores`` (one per class) for 0..255 pictures in ``pixels``, normalized to -1..1."""

    def fn(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        x = normalized(list_matrix(batch.column(pixels), head.features))
        out = {k: batch.column(k) for k in keep}
        out["scores"] = matrix_list(head.scores(x))
        return out

    return map_batches(df, fn, f"{keep_types}, scores array<double>")


def input_gradients(df: DataFrame, head: LinearHead, pixels: str, label: str, keep: list[str], keep_types: str) -> DataFrame:
    """Adds ``grad``: the cross-entropy gradient at ``label`` for each normalized input value."""

    def fn(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        x = normalized(list_matrix(batch.column(pixels), head.features))
        y = batch.column(label).to_numpy(zero_copy_only=False).astype(np.int64)
        out = {k: batch.column(k) for k in keep}
        out["grad"] = matrix_list(head.loss_gradient(x, y))
        return out

    return map_batches(df, fn, f"{keep_types}, grad array<double>")


def targeted_sign_step(df: DataFrame, head: LinearHead, pixels: str, target: int, eps: float, clip: tuple[float, float], keep: list[str], keep_types: str) -> DataFrame:
    """Targeted fast-gradient-sign step in normalized space toward ``target``.

    ``x' = clip(x - eps * sign(grad of -log p_target), clip)``; adds the clean and
    perturbed predictions.
    """

    def fn(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        x = normalized(list_matrix(batch.column(pixels), head.features))
        g = head.loss_gradient(x, np.full(len(x), target, dtype=np.int64))
        adv = targeted_step(x, g, eps, clip)
        out = {k: batch.column(k) for k in keep}
        out["clean_prediction"] = pa.array(head.predict(x))
        out["adv_prediction"] = pa.array(head.predict(adv))
        return out

    return map_batches(df, fn, f"{keep_types}, clean_prediction int, adv_prediction int")


def untargeted_sign_steps(df: DataFrame, head: LinearHead, x_col: str, label: str, epsilons: list[float], keep: list[str], keep_types: str) -> DataFrame:
    """Fast-gradient-sign steps away from ``label`` for inputs normalized with mean and std 0.5.

    For each epsilon: ``u = clip(x * 0.5 + 0.5 + eps * sign(g), 0, 1)``, ``x' = (u - 0.5) / 0.5``.
    One output row per input row and epsilon, with clean and perturbed predictions.
    """

    def fn(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        x = list_matrix(batch.column(x_col), head.features)
        y = batch.column(label).to_numpy(zero_copy_only=False).astype(np.int64)
        grad = head.loss_gradient(x, y)
        clean = head.predict(x)
        out: dict[str, list] = {k: [] for k in keep}
        out.update(epsilon=[], clean_prediction=[], adv_prediction=[])
        keep_cols = {k: batch.column(k).to_pylist() for k in keep}
        for eps in epsilons:
            adv = head.predict(untargeted_step(x, grad, eps))
            for k in keep:
                out[k].extend(keep_cols[k])
            out["epsilon"].extend([float(eps)] * len(x))
            out["clean_prediction"].extend(clean.tolist())
            out["adv_prediction"].extend(adv.tolist())
        types = {k: batch.schema.field(k).type for k in keep}
        types.update(epsilon=pa.float64(), clean_prediction=pa.int32(), adv_prediction=pa.int32())
        return {k: pa.array(v, type=types[k]) for k, v in out.items()}

    return map_batches(df, fn, f"{keep_types}, epsilon double, clean_prediction int, adv_prediction int")


def perturbed_pictures(df: DataFrame, head: LinearHead, x_col: str, label: str, epsilons: list[float], keep: list[str]) -> DataFrame:
    """One row per input row and epsilon: ``keep``, ``epsilon``, the ``prediction`` for the
    picture after a sign step away from ``label``, and that ``picture`` with values 0..1."""

    def fn(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        x = list_matrix(batch.column(x_col), head.features)
        grad = head.loss_gradient(x, batch.column(label).to_numpy(zero_copy_only=False).astype(np.int64))
        steps = np.concatenate([untargeted_step(x, grad, eps) for eps in epsilons])
        again = pa.array(np.tile(np.arange(len(x)), len(epsilons)))
        return {
            **{k: batch.column(k).take(again) for k in keep},
            "epsilon": pa.array(np.repeat(np.array(epsilons, np.float64), len(x))),
            "prediction": pa.array(head.predict(steps)),
            "picture": matrix_list(steps * 0.5 + 0.5),
        }

    added = {"epsilon": F.lit(0.0), "prediction": F.lit(0), "picture": F.array().cast("array<double>")}
    return map_batches(df, fn, df.select(*keep).withColumns(added).schema)
