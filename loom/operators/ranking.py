"""Distributed total ranking without a single-partition window.

``global_rank`` numbers rows 1..N under a total order. Rows are range-partitioned
on the order (Spark samples the keys to pick balanced bounds, so a hot key value
is spread as long as the order has a unique tie-breaker), sorted inside each
partition, and numbered by their position there. A tiny table of partition sizes
(one row per partition) turns local positions into global ranks.

The numbered partitions are written once, and sizes and ranks are both read from what
was written: computed twice, the bounds could come from two different samples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loom.session import cut_lineage

_PARTITION_SHIFT = 33  # monotonically_increasing_id puts the partition index above bit 33


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def global_rank(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row under ``order``.

    ``order`` must be a total order (end it with a unique column) so the result
    is deterministic and survives task retries.
    """
    n = _partitions(df, partitions)
    ranged = cut_lineage(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_rk_id", F.monotonically_increasing_id())
        .withColumn("_rk_part", F.shiftrightunsigned("_rk_id", _PARTITION_SHIFT)),
        "ranking",
    )
    sizes = ranged.groupBy("_rk_part").agg(F.count(F.lit(1)).alias("_rk_n"))
    before = Window.orderBy("_rk_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_rk_part", F.coalesce(F.sum("_rk_n").over(before), F.lit(0)).alias("_rk_off"))
    local = F.col("_rk_id") - F.shiftleft(F.col("_rk_part"), _PARTITION_SHIFT)
    return (
        ranged.join(F.broadcast(offsets), "_rk_part")
        .withColumn(name, F.col("_rk_off") + local + F.lit(1))
        .drop("_rk_id", "_rk_part", "_rk_off")
    )
