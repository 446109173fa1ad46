"""Dataset preparation: exact random splits, batches, per-class picks and class statistics.

Random choices are a fixed function of a seed and the row id ("hash order":
``md5(seed:id)``, then the id), so reruns and task retries give the same rows
whatever the partitioning. Splits and batches need a total order and use the
distributed ``global_rank``; per-class picks use ``row_number() <= k``, which
Spark plans as a group limit that trims each class map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loom.operators.ranking import global_rank


def hash_order(seed, id_col: str) -> list[Column]:
    """The seeded pseudo-random total order: ``md5('seed:id')``, then the id."""
    return [F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(id_col).cast("string"))).asc(), F.col(id_col).asc()]


def uniform_draw(*parts: Column) -> Column:
    """A deterministic draw in ``[0, 1)`` from the given columns (53 bits of their hash)."""
    return (F.xxhash64(*parts).bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)


def exact_split(df: DataFrame, id_col: str, fractions: list[float], names: list[str], seed=0, col: str = "part") -> DataFrame:
    """Assigns ``col`` so the first parts hold exactly ``int(f * N)`` rows; the last takes the rest."""
    if len(names) != len(fractions):
        raise ValueError("one name per fraction")
    n = df.agg(F.count(F.lit(1)).cast("double")).scalar()
    ranked = global_rank(df, hash_order(seed, id_col), "_r")
    cut = F.lit(0).cast("long")
    part = None
    for name, fraction in zip(names[:-1], fractions[:-1]):
        cut = cut + F.floor(F.lit(float(fraction)) * n).cast("long")
        part = (F.when(F.col("_r") <= cut, name) if part is None else part.when(F.col("_r") <= cut, name))
    part = F.lit(names[-1]) if part is None else part.otherwise(names[-1])
    return ranked.withColumn(col, part).drop("_r")


def shuffled_order(seed, epoch: int, id_col: str) -> list[Column]:
    """A fresh pseudo-random order for every epoch: hash order of ``seed:epoch``."""
    return hash_order(f"{seed}:{epoch}", id_col)


def assign_batches(df: DataFrame, order: list[Column], size: int) -> DataFrame:
    """Adds ``batch`` and ``position``: consecutive batches of ``size`` rows in ``order``
    (the row order for an unshuffled loader, ``shuffled_order`` for a shuffled one);
    the last batch may be short."""
    ranked = global_rank(df, order, "_r")
    r = F.col("_r") - 1
    return ranked.withColumn("batch", F.floor(r / size).cast("int")).withColumn(
        "position", F.pmod(r, F.lit(size)).cast("int")
    ).drop("_r")


def first_k_per_class(df: DataFrame, class_col: str, order: list[Column], k: int, col: str = "position") -> DataFrame:
    """The first ``k`` rows of each class under ``order`` with ``col`` = 1..k."""
    w = Window.partitionBy(class_col).orderBy(*order)
    return df.withColumn(col, F.row_number().over(w)).where(F.col(col) <= k)


def sample_per_class(df: DataFrame, class_col: str, id_col: str, k: int, seed=0) -> DataFrame:
    """``min(k, n)`` rows per class picked in hash order of ``(seed, id)``."""
    return first_k_per_class(df, class_col, hash_order(seed, id_col), k, "_pick").drop("_pick")


def class_balance(df: DataFrame, split_col: str, class_col: str) -> DataFrame:
    """Rows per split and class, with the split's largest-to-smallest class ratio."""
    counts = df.groupBy(split_col, class_col).agg(F.count(F.lit(1)).alias("n"))
    per_split = Window.partitionBy(split_col)
    return counts.withColumn("imbalance", F.max("n").over(per_split) / F.min("n").over(per_split))


def class_weights(df: DataFrame, class_col: str, num_classes: int) -> DataFrame:
    """``(class, n, weight = N / (num_classes * n))`` for classes present."""
    total = df.agg(F.count(F.lit(1)).cast("double")).scalar()
    counts = df.groupBy(class_col).agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("weight", total / (F.lit(float(num_classes)) * F.col("n")))


def split_sizes(df: DataFrame, dataset: str, split_col: str) -> DataFrame:
    """``(dataset, split, n)`` rows per split value."""
    return df.groupBy(F.col(split_col).alias("split")).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(dataset).alias("dataset"), "split", "n"
    )
