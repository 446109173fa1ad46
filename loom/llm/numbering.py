"""Gapless numbers within groups, also where one group holds a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 100_000


def number_within(df: DataFrame, group: str, key: list[str], name: str, rows: int | None = None) -> DataFrame:
    """Adds ``name``: 0, 1, 2, ... within each value of ``group``.

    Each group is dealt by the hash of ``key`` into buckets of about ``ROWS_PER_BUCKET``
    rows. Rows are numbered inside their bucket and shifted by the sizes of the buckets
    before it, so no task has to hold a whole group. ``df`` is read twice and must give
    the same rows each time, as a table or a column computation does. ``rows`` is the
    row count, if known. Rows with a null group form a group.
    """
    n = df.count() if rows is None else rows
    buckets = max(1, -(-n // ROWS_PER_BUCKET))
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*key), F.lit(buckets))).withColumn(
        "_group", F.coalesce(F.col(group).cast("string"), F.lit("")))
    sizes = dealt.groupBy("_group", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_group").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_group", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_group", "_bucket").orderBy(*key)
    numbered = dealt.withColumn("_at", F.row_number().over(inside) - 1)
    return numbered.join(starts, ["_group", "_bucket"]).withColumn(name, F.col("_start") + F.col("_at")).drop(
        "_group", "_bucket", "_at", "_start")
