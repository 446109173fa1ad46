"""Random picture augmentation and heat-map overlays in Arrow batches.

Every random draw comes from a generator seeded with ``(seed, epoch, row id,
operation)``, so a picture's augmentation is reproducible whatever partition or
batch it lands in, and differs between epochs.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loom.operators.linear import map_batches, matrix_list
from loom.operators.resize import resample_matrix


def row_rng(seed: int, epoch: int, row_id: int, op: str) -> np.random.Generator:
    return np.random.default_rng([int(seed) & 0xFFFFFFFF, int(epoch), int(row_id) & 0xFFFFFFFFFFFFFFFF, zlib.crc32(op.encode())])


def as_bytes(pixels: Column) -> Column:
    """Values 0 to 255 less 128, one byte each: a batch of pictures takes a quarter of the memory."""
    return F.transform(pixels, lambda v: (v - 128).cast("tinyint"))


def _pictures(batch: pa.RecordBatch, col: str, size: int) -> np.ndarray:
    """One picture a row, given as numbers or ``as_bytes``."""
    flat = batch.column(col).flatten()
    values = flat.to_numpy(zero_copy_only=False).astype(np.float64) + (128 if flat.type == pa.int8() else 0)
    return values.reshape(batch.num_rows, size)


def bilinear_sample(img: np.ndarray, ys: np.ndarray, xs: np.ndarray, fill: float = 0.0) -> np.ndarray:
    """Samples a 2-D picture at real coordinates; points outside get ``fill``."""
    h, w = img.shape
    y0, x0 = np.floor(ys).astype(int), np.floor(xs).astype(int)
    out = np.zeros(ys.shape)
    for dy in (0, 1):
        for dx in (0, 1):
            yy, xx = y0 + dy, x0 + dx
            wgt = (1 - np.abs(ys - yy)) * (1 - np.abs(xs - xx))
            inside = (yy >= 0) & (yy < h) & (xx >= 0) & (xx < w)
            vals = np.where(inside, img[np.clip(yy, 0, h - 1), np.clip(xx, 0, w - 1)], fill)
            out += wgt * vals
    return out


def affine_picture(img: np.ndarray, rng: np.random.Generator, rotate: float, shift: float, shear: float, zoom: tuple[float, float]):
    h, w = img.shape
    angle = np.deg2rad(rng.uniform(-rotate, rotate))
    sh = np.deg2rad(rng.uniform(-shear, shear))
    tx, ty = rng.uniform(-shift, shift) * w, rng.uniform(-shift, shift) * h
    s = rng.uniform(*zoom)
    forward = np.array([[np.cos(angle), -np.sin(angle + sh)], [np.sin(angle), np.cos(angle + sh)]]) * s
    inverse = np.linalg.inv(forward)
    cy, cx = (h - 1) / 2, (w - 1) / 2
    yy, xx = np.mgrid[0:h, 0:w].astype(np.float64)
    dx, dy = xx - cx - tx, yy - cy - ty
    src_x = inverse[0, 0] * dx + inverse[0, 1] * dy + cx
    src_y = inverse[1, 0] * dx + inverse[1, 1] * dy + cy
    return bilinear_sample(img, src_y, src_x), (np.rad2deg(angle), tx, ty, np.rad2deg(sh), s)


def affine_augment(df: DataFrame, pixels: str, height: int, width: int, seed: int, epoch: int,
                   rotate: float = 15.0, shift: float = 0.2, shear: float = 15.0, zoom=(0.85, 1.15)) -> DataFrame:
    """``(row_id, rotation, shift_x, shift_y, shear, zoom, pixels)`` with one random affine map per picture."""

    def fn(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        imgs = _pictures(batch, pixels, height * width)
        ids = batch.column("row_id").to_numpy(zero_copy_only=False)
        out = np.empty_like(imgs)
        params = np.empty((len(ids), 5))
        for i, rid in enumerate(ids):
            warped, p = affine_picture(imgs[i].reshape(height, width), row_rng(seed, epoch, rid, "affine"), rotate, shift, shear, zoom)
            out[i], params[i] = warped.reshape(-1), p
        cols = {"row_id": batch.column("row_id")}
        for j, name in enumerate(["rotation", "shift_x", "shift_y", "shear", "zoom"]):
            cols[name] = pa.array(params[:, j])
        cols["pixels"] = matrix_list(np.clip(np.floor(out + 0.5), 0, 255).astype(np.int32), pa.int32())
        return cols

    return map_batches(df, fn, "row_id long, rotation double, shift_x double, shift_y double, shear double, zoom double, pixels array<int>")


def _rgb_to_hsv(rgb: np.ndarray) -> np.ndarray:
    r, g, b = rgb[..., 0], rgb[..., 1], rgb[..., 2]
    mx, mn = rgb.max(axis=-1), rgb.min(axis=-1)
    d = mx - mn
    h = np.zeros_like(mx)
    safe = np.where(d == 0, 1, d)
    h = np.where(mx == r, ((g - b) / safe) % 6, h)
    h = np.where(mx == g, (b - r) / safe + 2, h)
    h = np.where(mx == b, (r - g) / safe + 4, h)
    h = np.where(d == 0, 0, h) / 6.0
    s = np.where(mx == 0, 0, d / np.where(mx == 0, 1, mx))
    return np.stack([h % 1.0, s, mx], axis=-1)


def _hsv_to_rgb(hsv: np.ndarray) -> np.ndarray:
    h, s, v = hsv[..., 0] * 6, hsv[..., 1], hsv[..., 2]
    i = np.floor(h).astype(int) % 6
    f = h - np.floor(h)
    p, q, t = v * (1 - s), v * (1 - s * f), v * (1 - s * (1 - f))
    choices = [(v, t, p), (q, v, p), (p, v, t), (p, q, v), (t, p, v), (v, p, q)]
    out = np.zeros(hsv.shape)
    for k, (r, g, b) in enumerate(choices):
        m = i == k
        out[..., 0] = np.where(m, r, out[..., 0])
        out[..., 1] = np.where(m, g, out[..., 1])
        out[..., 2] = np.where(m, b, out[..., 2])
    return out


def jitter_picture(rgb: np.ndarray, rng: np.random.Generator, brightness: float, contrast: float, saturation: float, hue: float):
    """Brightness, contrast and saturation factors and a hue shift on 0..1 RGB values."""
    b = rng.uniform(1 - brightness, 1 + brightness)
    c = rng.uniform(1 - contrast, 1 + contrast)
    s = rng.uniform(1 - saturation, 1 + saturation)
    dh = rng.uniform(-hue, hue)
    x = np.clip(rgb * b, 0, 1)
    grey_mean = (x @ np.array([0.299, 0.587, 0.114])).mean()
    x = np.clip((x - grey_mean) * c + grey_mean, 0, 1)
    grey = (x @ np.array([0.299, 0.587, 0.114]))[..., None]
    x = np.clip((x - grey) * s + grey, 0, 1)
    hsv = _rgb_to_hsv(x)
    hsv[..., 0] = (hsv[..., 0] + dh) % 1.0
    return _hsv_to_rgb(hsv), (b, c, s, dh)


def color_jitter_augment(df: DataFrame, pixels: str, size: int, seed: int, epoch: int,
                         brightness: float = 0.2, contrast: float = 0.2, saturation: float = 0.2, hue: float = 0.1) -> DataFrame:
    """Grey pictures taken as three equal channels, jittered; returns interleaved RGB ``pixels``.

    On a grey picture saturation and hue leave the values grey; brightness and
    contrast change them.
    """

    def fn(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        imgs = _pictures(batch, pixels, size) / 255.0
        ids = batch.column("row_id").to_numpy(zero_copy_only=False)
        out = np.empty((len(ids), size * 3))
        params = np.empty((len(ids), 4))
        for i, rid in enumerate(ids):
            rgb = np.repeat(imgs[i][:, None], 3, axis=1)
            res, p = jitter_picture(rgb, row_rng(seed, epoch, rid, "jitter"), brightness, contrast, saturation, hue)
            out[i], params[i] = res.reshape(-1), p
        cols = {"row_id": batch.column("row_id")}
        for j, name in enumerate(["brightness", "contrast", "saturation", "hue"]):
            cols[name] = pa.array(params[:, j])
        cols["pixels"] = matrix_list(np.clip(np.floor(out * 255 + 0.5), 0, 255).astype(np.int32), pa.int32())
        return cols

    return map_batches(df, fn, "row_id long, brightness double, contrast double, saturation double, hue double, pixels array<int>")


def cutout_noise_augment(df: DataFrame, pixels: str, height: int, width: int, seed: int, epoch: int,
                         holes: int = 2, hole_size: int = 2, p_cutout: float = 0.5, p_noise: float = 0.2, noise_std: float = 0.05) -> DataFrame:
    """With probability ``p_cutout`` zeroes ``holes`` square patches; with ``p_noise`` adds
    Gaussian noise (``noise_std`` of the value range)."""

    def fn(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        imgs = _pictures(batch, pixels, height * width)
        ids = batch.column("row_id").to_numpy(zero_copy_only=False)
        out = np.empty_like(imgs)
        cut, noisy = np.zeros(len(ids), bool), np.zeros(len(ids), bool)
        for i, rid in enumerate(ids):
            rng = row_rng(seed, epoch, rid, "cutout")
            img = imgs[i].reshape(height, width).copy()
            if rng.random() < p_cutout:
                cut[i] = True
                for _ in range(holes):
                    y, x = rng.integers(0, height), rng.integers(0, width)
                    img[max(0, y - hole_size // 2): y + (hole_size + 1) // 2, max(0, x - hole_size // 2): x + (hole_size + 1) // 2] = 0
            if rng.random() < p_noise:
                noisy[i] = True
                img = img + rng.normal(0, noise_std * 255, img.shape)
            out[i] = img.reshape(-1)
        return {
            "row_id": batch.column("row_id"),
            "cutout": pa.array(cut),
            "noise": pa.array(noisy),
            "pixels": matrix_list(np.clip(np.floor(out + 0.5), 0, 255).astype(np.int32), pa.int32()),
        }

    return map_batches(df, fn, "row_id long, cutout boolean, noise boolean, pixels array<int>")


def jet(v: np.ndarray) -> np.ndarray:
    """The 'jet' colour map of 0..1 values as 0..1 RGB."""
    r = np.clip(1.5 - np.abs(4 * v - 3), 0, 1)
    g = np.clip(1.5 - np.abs(4 * v - 2), 0, 1)
    b = np.clip(1.5 - np.abs(4 * v - 1), 0, 1)
    return np.stack([r, g, b], axis=-1)


def overlay_heatmaps(df: DataFrame, heat: str, heat_h: int, heat_w: int, pixels: str, height: int, width: int, alpha: float = 0.5) -> DataFrame:
    """Resizes each 0..255 heat map to the picture, colours it and blends ``alpha`` of it
    into the grey picture; returns interleaved RGB ``overlay`` values."""

    def fn(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        heats = _pictures(batch, heat, heat_h * heat_w)
        imgs = _pictures(batch, pixels, height * width)
        rows, cols = resample_matrix(heat_h, height), resample_matrix(heat_w, width)
        out = np.empty((batch.num_rows, height * width * 3))
        for i in range(batch.num_rows):
            big = np.clip(rows @ heats[i].reshape(heat_h, heat_w) @ cols.T, 0, 255) / 255.0
            colour = jet(big) * 255.0
            grey = np.repeat(imgs[i].reshape(height, width)[..., None], 3, axis=2)
            out[i] = ((1 - alpha) * grey + alpha * colour).reshape(-1)
        return {
            "map_id": batch.column("map_id"),
            "row_id": batch.column("row_id"),
            "target_class": batch.column("target_class"),
            "overlay": matrix_list(np.clip(np.floor(out + 0.5), 0, 255).astype(np.int32), pa.int32()),
        }

    return map_batches(df, fn, "map_id long, row_id long, target_class int, overlay array<int>")
