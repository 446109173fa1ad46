"""Grey pictures stored as whitespace-separated pixel strings (one CSV field per picture)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loom.functions.text import whitespace_items

# One ASCII-digit token with value 0..255 (leading zeros allowed).
PIXEL_TOKEN = r"^0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])$"

# Class names of the facial-expression codes 0..6, in code order.
EMOTION_NAMES = ["Angry", "Disgust", "Fear", "Happy", "Sad", "Surprise", "Neutral"]


def pixel_tokens(pixels: Column) -> Column:
    return whitespace_items(pixels)


def with_pixel_check(df: DataFrame, height: int = 48, width: int = 48, col: str = "pixels") -> DataFrame:
    """Adds ``_tokens``, ``n_values`` and ``reason`` (null for a valid picture, else
    ``'count'`` or ``'value'``)."""
    size = height * width
    tokens = df.withColumn("_tokens", pixel_tokens(F.col(col)))
    k = F.size("_tokens")
    all_pixels = F.forall(F.col("_tokens"), lambda t: t.rlike(PIXEL_TOKEN))
    return tokens.withColumn("n_values", k.cast("int")).withColumn(
        "reason", F.when(k != size, "count").when(~all_pixels, "value")
    )


def parse_pixels(df: DataFrame, height: int = 48, width: int = 48, col: str = "pixels") -> DataFrame:
    """Valid rows only, with ``col`` replaced by the picture as ``array<int>`` (row-major)."""
    checked = with_pixel_check(df, height, width, col)
    return (
        checked.where(F.col("reason").isNull())
        .withColumn(col, F.transform("_tokens", lambda t: t.cast("int")))
        .drop("_tokens", "n_values", "reason")
    )


def rejected_pixels(df: DataFrame, height: int = 48, width: int = 48, col: str = "pixels", id_col: str = "row_id") -> DataFrame:
    """``(id, n_values, reason)`` for rows that are not a ``height x width`` picture."""
    checked = with_pixel_check(df, height, width, col)
    return checked.where(F.col("reason").isNotNull()).select(id_col, "n_values", "reason")


def emotion_name(code: Column) -> Column:
    """Class name of an emotion code (null outside 0..6)."""
    return F.get(F.array(*[F.lit(n) for n in EMOTION_NAMES]), code)


def usage_split(usage: Column, train_value: str = "Training") -> Column:
    """'train' for the training usage value, 'test' for every other value."""
    return F.when(usage == train_value, "train").otherwise("test")
