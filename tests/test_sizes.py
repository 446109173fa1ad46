"""Results that must not depend on the size of the input or the number of partitions."""

import os

import pytest
from pyspark.sql import functions as F

from loom.operators import datasets as D
from loom.operators import graph as G
from loom.operators.ranking import global_rank
from loom.plans import graph_jobs, review_jobs


@pytest.mark.parametrize("reuse, partitions", [("true", 8), ("false", 13)])
def test_ranks_and_splits_are_exact_with_extra_columns(spark, reuse, partitions):
    rows = spark.range(300_000).withColumn("extra", F.concat(F.lit("row "), F.col("id").cast("string")))
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        ranks = global_rank(rows, D.hash_order(3, "id"), partitions=partitions)
        assert ranks.agg(F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()[:] == (300_000, 1, 300_000)
        sizes = D.exact_split(rows, "id", [0.7, 0.15, 0.15], ["a", "b", "c"]).groupBy("part").count()
        assert dict(map(tuple, sizes.collect())) == {"a": 210_000, "b": 45_000, "c": 45_000}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_review_splits_are_exact_on_the_large_table(spark, data_root):
    rows = review_jobs.review_sentiment_dataset(spark, os.path.join(data_root, "sf0.1"))
    assert dict(map(tuple, rows.groupBy("split").count().collect())) == {"train": 2100, "val": 450, "test": 450}


def test_a_hub_with_a_small_id_gives_few_wedges(spark):
    spokes = spark.range(1, 3001).select(F.lit(0).cast("long").alias("src"), F.col("id").alias("dst"))
    ring = spark.range(1, 3000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    edges = spokes.union(ring)
    assert G.from_lower_degree(edges).groupBy("tip").count().agg(F.max("count")).first()[0] <= 3
    assert G.triangles(edges).count() == 2999


def test_the_trace_keeps_its_order(spark, data_root):
    rows = graph_jobs.triangle_trace(spark, os.path.join(data_root, "sf0.1")).collect()
    key = lambda r: (graph_jobs.TRACE_STAGES.index(r.stage), *[-1 if v is None else v for v in r[1:]])
    assert all(key(x) <= key(y) for x, y in zip(rows, rows[1:]))
