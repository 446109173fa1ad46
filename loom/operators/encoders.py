"""A frozen convolutional picture encoder, applied in small Arrow batches.

The encoder is a stored table of filters whose size is that of a model. It is read once
and sent to the tasks, which resize and encode one picture at a time, so memory stays
bounded however many pictures a batch has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loom.operators.linear import matrix_list
from loom.operators.resize import resample_matrix

INPUT_SIZE = 224
MEAN = np.array([0.485, 0.456, 0.406])
DEVIATION = np.array([0.229, 0.224, 0.225])
BATCH = 64

#: Biases ``(out,)`` and filters ``(out, in, 3, 3)`` of every layer.
Layers = list[tuple[np.ndarray, np.ndarray]]


def read_encoder(table: DataFrame, model: str) -> Layers:
    """The layers of a stored encoder (``model, layer, channel, bias, weights``)."""
    rows = table.where(F.col("model") == model).distinct().orderBy("layer", "channel").collect()
    if not rows:
        raise ValueError(f"no rows for model {model!r}")
    layers = []
    for layer in sorted({r["layer"] for r in rows}):
        own = [r for r in rows if r["layer"] == layer]
        filters = np.array([r["weights"] for r in own], np.float32).reshape(len(own), -1, 3, 3)
        layers.append((np.array([r["bias"] for r in own], np.float32), filters))
    return layers


def respond(picture: np.ndarray, bias: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """3x3 filters over a ``(channel, row, column)`` picture with a border of zeros, negatives
    set to 0, as ``(channel, row, 2, column, 2)`` blocks."""
    channels, height, width = picture.shape
    framed = np.pad(picture, ((0, 0), (1, 1), (1, 1)))
    near = np.empty((3, 3, *picture.shape), picture.dtype)
    for y in range(3):
        for x in range(3):
            near[y, x] = framed[:, y:y + height, x:x + width]
    total = filters.transpose(0, 2, 3, 1).reshape(len(bias), -1) @ near.reshape(9 * channels, -1)
    total += bias[:, None]
    return np.maximum(total, 0, out=total).reshape(len(bias), height // 2, 2, width // 2, 2)


def largest(blocks: np.ndarray) -> np.ndarray:
    """The largest response of every 2x2 block."""
    rows = np.maximum(blocks[:, :, 0], blocks[:, :, 1])
    return np.maximum(rows[..., 0], rows[..., 1])


def convolve_back(blocks: np.ndarray, best: np.ndarray, filters: np.ndarray, error: np.ndarray) -> np.ndarray:
    """Gradient of a layer's input from that of its output ``best``. Only the largest response of a
    block passes it on, the first of equal ones, and none that is 0."""
    channels, rows, _, columns, _ = blocks.shape
    passed, left = np.empty(blocks.shape, error.dtype), error * (best > 0)
    for y in range(2):
        for x in range(2):
            own = left * (blocks[:, :, y, :, x] == best)
            passed[:, :, y, :, x] = own
            left -= own
    parts = filters.transpose(2, 3, 1, 0).reshape(-1, channels) @ passed.reshape(channels, -1)
    parts = parts.reshape(3, 3, -1, 2 * rows, 2 * columns)
    found = np.zeros((filters.shape[1], 2 * rows + 2, 2 * columns + 2), passed.dtype)
    for y in range(3):
        for x in range(3):
            found[:, y:y + 2 * rows, x:x + 2 * columns] += parts[y, x]
    return found[:, 1:-1, 1:-1]


def resized(data: np.ndarray, height: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The encoder's input for an interleaved RGB picture with values 0..255, resized by bilinear
    interpolation, and the two matrices that resize it."""
    rows, columns = (resample_matrix(n, INPUT_SIZE, "bilinear", widen=False) for n in (height, width))
    scaled = (data.reshape(height, width, 3) / 255.0 - MEAN) / DEVIATION
    return np.stack([rows @ scaled[:, :, c] @ columns.T for c in range(3)]), rows, columns


def encode_picture(data: np.ndarray, height: int, width: int, layers: Layers) -> np.ndarray:
    """Features of one picture."""
    picture = resized(data, height, width)[0].astype(layers[0][1].dtype)
    for bias, filters in layers:
        picture = largest(respond(picture, bias, filters))
    return picture.reshape(-1).astype(np.float64)


def evidence_gradient(data: np.ndarray, height: int, width: int, layers: Layers, direction: np.ndarray) -> tuple[float, np.ndarray]:
    """The features' inner product with ``direction``, and its derivative by each value of ``data``."""
    picture, rows, columns = resized(data, height, width)
    picture, seen = picture.astype(layers[0][1].dtype), []
    for bias, filters in layers:
        blocks = respond(picture, bias, filters)
        picture = largest(blocks)
        seen.append((blocks, picture))
    error = direction.reshape(picture.shape).astype(picture.dtype)
    for (blocks, best), (_, filters) in zip(reversed(seen), reversed(layers)):
        error = convolve_back(blocks, best, filters, error)
    found = np.stack([rows.T @ error[c] @ columns for c in range(3)], axis=2) / (255.0 * DEVIATION)
    return float(picture.reshape(-1).astype(np.float64) @ direction), found.reshape(-1)


def class_directions(features: DataFrame, label: str) -> dict[int, np.ndarray]:
    """For each class, how its mean features differ from those of all rows. Its size is that of a
    linear model."""
    values = features.select(label, F.posexplode("features").alias("at", "value"))
    sums = values.groupBy(label, "at").agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n")).toArrow().to_pandas()
    if not len(sums):
        return {}
    totals, counts = (sums.pivot(index=label, columns="at", values=c).fillna(0) for c in ("total", "n"))
    mean = totals.sum().to_numpy() / counts.sum().to_numpy()
    return {int(c): totals.loc[c].to_numpy() / counts.loc[c].to_numpy() - mean for c in totals.index}


def picture_evidence(df: DataFrame, layers: Layers, directions: dict[int, np.ndarray], label: str, data: str, height: str, width: str) -> DataFrame:
    """``df`` with ``evidence`` for the picture's class and ``gradient``, its derivative by each RGB
    value, in place of the picture columns. Rows of other classes drop out."""
    keep = [c for c in df.columns if c not in (data, height, width)]
    shared = df.sparkSession.sparkContext.broadcast((layers, directions))
    schema = df.select(*keep, F.lit(0.0).alias("evidence"), F.array().cast("array<double>").alias("gradient")).schema

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ways = shared.value
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH):
                batch = whole.slice(start, BATCH)
                rows = zip(batch.column(data), *(batch.column(c).to_pylist() for c in (height, width, label)))
                found = [evidence_gradient(p.values.to_numpy(zero_copy_only=False), h, w, known, ways[c]) for p, h, w, c in rows]
                gradients = pa.array([g for _, g in found], pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], pa.array([e for e, _ in found]), gradients], schema.names)

    return df.where(F.col(label).isin(*directions)).mapInArrow(measure, schema)


def encode_pictures(df: DataFrame, layers: Layers, data: str, height: str, width: str) -> DataFrame:
    """``df`` with ``features`` in place of the picture columns."""
    keep = [c for c in df.columns if c not in (data, height, width)]
    shared = df.sparkSession.sparkContext.broadcast(layers)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH):
                batch = whole.slice(start, BATCH)
                sizes = zip(batch.column(height).to_pylist(), batch.column(width).to_pylist())
                found = [encode_picture(p.values.to_numpy(zero_copy_only=False), h, w, shared.value)
                         for p, (h, w) in zip(batch.column(data), sizes)]
                yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], matrix_list(np.stack(found))], [*keep, "features"])

    return df.mapInArrow(encode, df.select(*keep, F.array().cast("array<double>").alias("features")).schema)
