"""PageRank of a directed graph by repeated passes over its links.

Each pass hands every node's rank to the nodes it points to, in equal parts, and adds a
constant. Nodes that point nowhere share their rank among all, which raises every rank by
the same factor, so it is enough to scale the sum to 1 at the end. A few passes run as one
job; its ranks are written as a table, so a lost executor repeats that job only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loom.session import cut_lineage

DAMPING = 0.85
PASSES = 5  # passes that run as one job


def pagerank(links: DataFrame, damping: float = DAMPING, tolerance: float = 1e-3) -> DataFrame:
    """``(node, in_links, out_links, pagerank)`` for distinct links ``(src, dst)`` without self-loops.

    Passes go on until one changes no node's rank by more than ``tolerance`` of itself.
    Ranks sum to 1.
    """
    links = cut_lineage(links.select("src", "dst"), "pagerank")
    ends = links.select(F.explode(F.array(
        F.struct(F.col("src").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")),
        F.struct(F.col("dst").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("into")),
    )).alias("e"))
    ranks = ends.groupBy("e.node").agg(F.sum("e.into").alias("in_links"), F.sum("e.out").alias("out_links"))
    ranks = cut_lineage(ranks.withColumn("rank", F.lit(1.0)), "pagerank")
    change = 1.0
    while change > tolerance:
        for _ in range(PASSES):
            shares = ranks.where("out_links > 0").select(F.col("node").alias("src"), (F.col("rank") / F.col("out_links")).alias("share"))
            received = links.join(shares, "src").groupBy(F.col("dst").alias("node")).agg(F.sum("share").alias("received"))
            ranks = ranks.select("node", "in_links", "out_links", F.col("rank").alias("before")).join(received, "node", "left").select(
                "node", "in_links", "out_links", "before", (1 + damping * F.coalesce("received", F.lit(0.0))).alias("rank"))
        ranks = cut_lineage(ranks, "pagerank")
        change = ranks.agg(F.max(F.abs(F.col("rank") - F.col("before")) / F.col("rank"))).first()[0] or 0.0
    return ranks.select("node", "in_links", "out_links", (F.col("rank") / ranks.agg(F.sum("rank")).scalar()).alias("pagerank"))
