"""Picture resampling in Arrow batches.

Cubic convolution (a = -0.5) with pixel centres aligned, the kernel widened by the
shrink factor when shrinking, and edge pixels repeated. Each picture is resized
by two small matrix products (rows, then columns), with the matrices cached per
source size inside the task.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loom.operators.linear import map_batches

CUBIC_A = -0.5


def cubic(t: np.ndarray, a: float = CUBIC_A) -> np.ndarray:
    t = np.abs(t)
    near = ((a + 2) * t - (a + 3)) * t * t + 1
    far = ((a * t - 5 * a) * t + 8 * a) * t - 4 * a
    return np.where(t <= 1, near, np.where(t < 2, far, 0.0))


def triangle(t: np.ndarray) -> np.ndarray:
    """The linear (bilinear when applied on both axes) kernel."""
    return np.clip(1.0 - np.abs(t), 0.0, None)


KERNELS = {"bicubic": (cubic, 2.0), "bilinear": (triangle, 1.0)}


@lru_cache(maxsize=256)
def resample_matrix(src: int, dst: int, method: str = "bicubic", widen: bool = True) -> np.ndarray:
    """``(dst, src)`` weights mapping a line of ``src`` samples to ``dst`` samples.

    ``widen=False`` keeps the kernel's width when shrinking, which is plain interpolation.
    """
    kernel, support = KERNELS[method]
    scale = src / dst
    stretch = max(scale, 1.0) if widen else 1.0
    centre = (np.arange(dst) + 0.5) * scale - 0.5
    reach = support * stretch
    m = np.zeros((dst, src))
    for i, c in enumerate(centre):
        taps = np.arange(int(np.floor(c - reach)), int(np.ceil(c + reach)) + 1)
        w = kernel((taps - c) / stretch)
        total = w.sum()
        if total != 0:
            w = w / total
        np.add.at(m[i], np.clip(taps, 0, src - 1), w)
    return m


def resize_picture(data: np.ndarray, height: int, width: int, size: int, channels: int = 3, method: str = "bicubic") -> np.ndarray:
    """One interleaved picture to ``size x size``, rounded and clipped to 0..255."""
    img = data.reshape(height, width, channels).astype(np.float64)
    if height == size and width == size:
        return data.astype(np.int32)
    rows = resample_matrix(height, size, method)
    cols = resample_matrix(width, size, method)
    # Rows first, then columns: two small contractions instead of one five-index one.
    tall = np.tensordot(rows, img, axes=(1, 0))
    out = np.tensordot(tall, cols, axes=(1, 1)).transpose(0, 2, 1)
    return np.clip(np.floor(out + 0.5), 0, 255).astype(np.int32).reshape(-1)


def resize_images(df: DataFrame, size: int, data: str, height: str, width: str, keep: list[str], keep_types: str, method: str = "bicubic") -> DataFrame:
    """Adds ``data`` resized to ``size x size`` (3 interleaved channels in and out) by
    ``'bicubic'`` or ``'bilinear'`` resampling."""

    def fn(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        hs = batch.column(height).to_numpy(zero_copy_only=False)
        ws = batch.column(width).to_numpy(zero_copy_only=False)
        pictures = batch.column(data)
        offsets = pictures.offsets.to_numpy()
        values = pictures.values.to_numpy(zero_copy_only=False)
        out = np.empty((batch.num_rows, size * size * 3), dtype=np.int32)
        for i in range(batch.num_rows):
            out[i] = resize_picture(values[offsets[i]:offsets[i + 1]], int(hs[i]), int(ws[i]), size, method=method)
        cols = {k: batch.column(k) for k in keep}
        offsets_out = pa.array(np.arange(0, out.size + 1, size * size * 3, dtype=np.int32))
        cols["data"] = pa.ListArray.from_arrays(offsets_out, pa.array(out.reshape(-1), type=pa.int32()))
        return cols

    return map_batches(df, fn, f"{keep_types}, data array<int>")
