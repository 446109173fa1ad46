"""Connected components of an undirected graph by alternating star contraction.

Every step hangs nodes below the smallest neighbour they know: first the larger
neighbours of each node, then its smaller ones. Components shrink to stars around
their smallest node in a number of steps that grows with the logarithm of the graph,
and the number of links never grows. Each step is written as a table, so a lost
executor repeats one step only; nothing but a row count and a checksum reaches the
driver. A node with very many links is one row of the table of smallest neighbours,
and Spark can split its links when it joins them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loom.session import cut_lineage


def _hang(links: DataFrame, node: str, other: str) -> DataFrame:
    """Distinct links from ``other`` to the smallest node that ``node`` knows, itself included.

    In the end one node has a link to every other of its component. Its links pass by a hash table of
    smallest neighbours and are dealt out again before duplicates go, so no task has to hold them.
    """
    lowest = cut_lineage(links.groupBy(node).agg(F.least(F.min(other), F.col(node)).alias("_low")), "components")
    hung = links.join(lowest.hint("shuffle_hash"), node).select(F.col(other).alias("_down"), F.col("_low").alias("_up"))
    return hung.where("_down > _up").repartition("_down").distinct()


def connected_components(edges: DataFrame, a: str = "src", b: str = "dst") -> DataFrame:
    """``(node, component)`` for every node on an edge; the component is its smallest node.

    Self-loops give a component of their own, edges with a null end are ignored.
    """
    known = edges.select(F.col(a).alias("_a"), F.col(b).alias("_b")).dropna()
    down, up = F.greatest("_a", "_b").alias("_down"), F.least("_a", "_b").alias("_up")
    links = cut_lineage(known.select(down, up).distinct(), "components")
    nodes = links.select(F.col("_up").alias("node")).union(links.select("_down")).distinct()
    before = None
    while True:
        size, mark = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("_down", "_up"))).first()
        if (size, mark) == before:
            break
        before = (size, mark)
        both = links.union(links.select(F.col("_up"), F.col("_down"))).where("_down != _up")
        larger = cut_lineage(_hang(both, "_down", "_up"), "components")
        lowest = larger.groupBy("_down").agg(F.min("_up").alias("_up"))
        smaller = _hang(larger, "_down", "_up")
        links = cut_lineage(smaller.union(lowest).distinct(), "components")
    roots = links.select(F.col("_down").alias("node"), F.col("_up").alias("component"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
