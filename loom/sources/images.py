"""Decoded colour pictures: ``image struct<height, width, channels, data array<int>>``,
row-major with channels interleaved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_images(df: DataFrame, col: str = "image") -> DataFrame:
    """Rows whose image is present and holds ``height x width x channels`` values (1, 3 or 4 channels)."""
    img = F.col(col)
    ok = (
        img.isNotNull()
        & img["data"].isNotNull()
        & (img["height"] > 0)
        & (img["width"] > 0)
        & img["channels"].isin(1, 3, 4)
        & (F.size(img["data"]) == img["height"] * img["width"] * img["channels"])
    )
    return df.where(ok)


def rgb_data(image: Column) -> Column:
    """Three interleaved channels: a fourth channel is dropped, a single one repeated."""
    data, channels = image["data"], image["channels"]
    return (
        F.when(channels == 3, data)
        .when(channels == 4, F.filter(data, lambda v, i: i % 4 != 3))
        .when(channels == 1, F.flatten(F.transform(data, lambda v: F.array(v, v, v))))
    )


def luma(image: Column) -> Column:
    """Grey value per pixel, ``0.299 R + 0.587 G + 0.114 B``; a 1-channel picture keeps its values."""
    data, channels = image["data"], image["channels"]
    pixels = image["height"] * image["width"]
    grey = F.transform(
        F.sequence(F.lit(0), pixels - 1),
        lambda p: F.lit(0.299) * F.get(data, p * channels)
        + F.lit(0.587) * F.get(data, p * channels + 1)
        + F.lit(0.114) * F.get(data, p * channels + 2),
    )
    return F.when(channels == 1, F.transform(data, lambda v: v.cast("double"))).otherwise(grey)


def mirror(data: Column, width: Column, channels: int = 3) -> Column:
    """Left-right mirror of interleaved data: pixel ``(y, x)`` from ``(y, width - 1 - x)``."""
    row = width * channels

    def source(j: Column) -> Column:
        y = F.floor(j / row)
        x = F.floor((j % row) / channels)
        c = j % channels
        return F.get(data, (y * row + (width - 1 - x) * channels + c).cast("int"))

    return F.transform(data, lambda v, j: source(j))


def channel_first(data: Column, height: int, width: int, channels: int = 3) -> Column:
    """Interleaved ``(y, x, c)`` order to channel-first ``(c, y, x)`` order."""
    plane = height * width
    return F.transform(
        F.sequence(F.lit(0), F.lit(plane * channels - 1)),
        lambda k: F.get(data, (k % plane) * channels + F.floor(k / plane).cast("int")),
    )
