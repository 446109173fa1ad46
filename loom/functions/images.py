"""Column functions over flat picture arrays (values in one array, a known layout)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Per-channel mean and standard deviation of the ImageNet pictures (red, green, blue).
IMAGENET_MEAN = (0.485, 0.456, 0.406)
IMAGENET_STD = (0.229, 0.224, 0.225)


def to_unit_range(values: Column) -> Column:
    """0..255 values to 0..1."""
    return F.transform(values, lambda v: v / 255.0)


def _channel_stat(stats: tuple[float, ...], plane: int):
    """A function of a value's index giving its channel's statistic (channel-first layout)."""
    table = F.array(*[F.lit(float(x)) for x in stats])
    return lambda i: F.get(table, F.floor(i / plane).cast("int"))


def normalize(values: Column, mean: tuple[float, ...], std: tuple[float, ...], plane: int) -> Column:
    """``(x - mean_c) / std_c`` for channel-first values (``plane`` values per channel)."""
    m, s = _channel_stat(mean, plane), _channel_stat(std, plane)
    return F.transform(values, lambda v, i: (v - m(i)) / s(i))


def denormalize(values: Column, mean: tuple[float, ...], std: tuple[float, ...], plane: int, clip: tuple[float, float] | None = None) -> Column:
    """``x * std_c + mean_c``, optionally clipped."""
    m, s = _channel_stat(mean, plane), _channel_stat(std, plane)

    def back(v, i):
        x = v * s(i) + m(i)
        return F.least(F.greatest(x, F.lit(float(clip[0]))), F.lit(float(clip[1]))) if clip else x

    return F.transform(values, back)


def grey_channels(grey: Column, channels: int = 3) -> Column:
    """A grey picture repeated on each channel, channel-first."""
    return F.flatten(F.array_repeat(grey, channels))
