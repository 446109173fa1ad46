"""Graph operators for heavy-hitter triangle listing.

An undirected graph is a DataFrame ``(src, dst)`` of distinct edges with
``src < dst``. Thresholds are one-row aggregates used as scalar subqueries, so
the whole job stays one lazy plan and Spark evaluates each threshold once.

Scale notes:

* degrees and counts are hash aggregates with map-side partial aggregation, so a
  node touching a tenth of all edges costs one partial row per task;
* under the square-root rule at most ``2m / floor(sqrt(m))`` (about ``2 sqrt(m)``)
  nodes are heavy, a proven bound, so the heavy-node set is broadcast; for other
  rules no bound exists and the join strategy is left to Spark;
* neighbour pairs (wedges, two-hop paths) are emitted by a self-join that splits
  any node with many neighbours into slices, so one hub never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loom.operators.ranking import global_rank

# Nodes with more neighbours than this are split over several join slices.
PAIR_SLICE = 2048


def canonical_edges(pairs: DataFrame, directed: bool = False, keep_self_loops: bool = False) -> DataFrame:
    """Distinct edges from ``(u, v)`` pairs.

    Undirected: ``src = least(u, v)``, ``dst = greatest(u, v)``. Directed: the
    ordered pair is kept. Self-loops are dropped unless ``keep_self_loops``.
    """
    if directed:
        edges = pairs.select(F.col("u").alias("src"), F.col("v").alias("dst"))
    else:
        edges = pairs.select(F.least("u", "v").alias("src"), F.greatest("u", "v").alias("dst"))
    if not keep_self_loops:
        edges = edges.where(F.col("src") != F.col("dst"))
    return edges.distinct()


def node_degrees(edges: DataFrame) -> DataFrame:
    """``(node, degree)``: edges incident to each node (in plus out for directed edges)."""
    return (
        edges.select(F.explode(F.array("src", "dst")).alias("node"))
        .groupBy("node")
        .agg(F.count(F.lit(1)).alias("degree"))
    )


def endpoint_counts(edges: DataFrame) -> DataFrame:
    """``(node, src_count, dst_count)``: how often a node is each endpoint; 0 when never."""
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("node"), F.lit(True).alias("is_src")),
                F.struct(F.col("dst").alias("node"), F.lit(False).alias("is_src")),
            )
        ).alias("e")
    )
    return ends.groupBy(F.col("e.node").alias("node")).agg(
        F.count_if(F.col("e.is_src")).alias("src_count"),
        F.count_if(~F.col("e.is_src")).alias("dst_count"),
    )


def edge_count(edges: DataFrame) -> Column:
    """``m`` as a scalar subquery column."""
    return edges.agg(F.count(F.lit(1)).alias("m")).scalar()


def sqrt_threshold(edges: DataFrame, floor: bool = True) -> Column:
    """``floor(sqrt(m))`` (or ``sqrt(m)`` unfloored) as a scalar column."""
    root = F.sqrt(edge_count(edges).cast("double"))
    return F.floor(root).cast("long") if floor else root


def sigma_stats(degrees: DataFrame, k: float = 1.0) -> DataFrame:
    """One row: ``nodes``, ``mean_degree``, ``std_degree`` (sample; 0 for one node), ``threshold``.

    ``threshold = floor(mean + k * std)``. With no nodes every column but ``nodes`` is null.
    """
    stats = degrees.agg(
        F.count(F.lit(1)).alias("nodes"),
        F.avg(F.col("degree").cast("double")).alias("mean_degree"),
        F.stddev_samp(F.col("degree").cast("double")).alias("_std"),
    )
    std = F.when(F.col("nodes") == 1, F.lit(0.0)).otherwise(F.col("_std"))
    return stats.select(
        "nodes",
        "mean_degree",
        std.alias("std_degree"),
        F.floor(F.col("mean_degree") + F.lit(float(k)) * std).cast("long").alias("threshold"),
    )


def quantile_stats(degrees: DataFrame, q: float = 0.9, rel_error: float = 0.01) -> DataFrame:
    """One row: ``nodes`` and the ``q`` quantile of degree (``threshold``).

    Uses Spark's mergeable quantile sketch with accuracy ``1 / rel_error``; the
    returned value's rank is within ``rel_error * nodes`` of the exact rank. With
    ``rel_error=0`` the value is exact: the first degree that a share ``q`` of the nodes does
    not exceed, read off the running sum of the degree histogram. A graph of ``m`` edges has at most
    ``2 sqrt(m)`` different degrees, so that sum is short.
    """
    if not rel_error:
        histogram = degrees.groupBy("degree").agg(F.count(F.lit(1)).alias("n"))
        summed = histogram.select("degree", F.sum("n").over(Window.orderBy("degree")).alias("reached"), F.sum("n").over(Window.partitionBy()).alias("nodes"))
        enough = F.col("reached") >= F.greatest(F.lit(1), F.ceil(F.lit(float(q)) * F.col("nodes")))
        return summed.agg(F.coalesce(F.max("nodes"), F.lit(0)).alias("nodes"), F.min(F.when(enough, F.col("degree"))).cast("long").alias("threshold"))
    accuracy = max(1, int(round(1.0 / rel_error)))
    return degrees.agg(
        F.count(F.lit(1)).alias("nodes"),
        F.percentile_approx("degree", float(q), accuracy).cast("long").alias("threshold"),
    )


def heavy_nodes(degrees: DataFrame, threshold: Column, strict: bool = False) -> DataFrame:
    """Nodes whose degree reaches (or, with ``strict``, exceeds) ``threshold``."""
    test = F.col("degree") > threshold if strict else F.col("degree") >= threshold
    return degrees.where(test)


def heavy_edges(edges: DataFrame, heavy: DataFrame, broadcast_heavy: bool = False) -> DataFrame:
    """Edges whose two endpoints are both in ``heavy`` (two semi-joins, edges never shuffle
    when the heavy set is broadcast)."""
    nodes = heavy.select("node")
    if broadcast_heavy:
        nodes = F.broadcast(nodes)
    return (
        edges.join(nodes.withColumnRenamed("node", "src"), "src", "left_semi")
        .join(nodes.withColumnRenamed("node", "dst"), "dst", "left_semi")
        .select("src", "dst")
    )


def neighbour_pairs(adj: DataFrame, key: str, nbr: str, slice_size: int = PAIR_SLICE) -> DataFrame:
    """``(key, lo, hi)`` for every pair ``lo < hi`` of neighbours sharing ``key``.

    A key with ``k`` neighbours is split into ``ceil(k / slice_size)`` slices: the
    smaller member of a pair is hashed to one slice and the larger is copied into
    every slice of its key, so each pair is produced once and no task handles
    more than ``slice_size`` left rows of a key.
    """
    sizes = adj.groupBy(key).agg(F.count(F.lit(1)).alias("_k"))
    sized = adj.join(sizes, key)
    slices = F.greatest(F.lit(1), F.ceil(F.col("_k") / F.lit(slice_size))).cast("int")
    left = sized.select(key, F.col(nbr).alias("lo"), F.pmod(F.xxhash64(nbr), slices).cast("int").alias("_s"))
    right = sized.select(key, F.col(nbr).alias("hi"), F.explode(F.sequence(F.lit(0), slices - 1)).alias("_s"))
    return left.join(right, [key, "_s"]).where(F.col("lo") < F.col("hi")).select(key, "lo", "hi")


def wedges(edges: DataFrame, slice_size: int = PAIR_SLICE) -> DataFrame:
    """``(a, b, c)`` with ``a < b < c`` where ``a-b`` and ``a-c`` are edges."""
    return neighbour_pairs(edges, "src", "dst", slice_size).select(
        F.col("src").alias("a"), F.col("lo").alias("b"), F.col("hi").alias("c")
    )


def wedge_count(edges: DataFrame) -> Column:
    """Number of wedges, ``sum k(k-1)/2`` over out-degrees, without listing them."""
    per_node = edges.groupBy("src").agg(F.count(F.lit(1)).alias("k"))
    return per_node.agg(F.coalesce(F.sum(F.col("k") * (F.col("k") - 1) / 2), F.lit(0)).cast("long")).scalar()


def close_wedges(wedge_rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Wedges whose ``b-c`` is an edge: each triangle once, as ``a < b < c``."""
    closing = edges.select(F.col("src").alias("b"), F.col("dst").alias("c"))
    return wedge_rows.join(closing, ["b", "c"], "left_semi").select("a", "b", "c")


def mark_closed(wedge_rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Wedges with ``closed`` = whether ``b-c`` is an edge."""
    closing = edges.select(F.col("src").alias("b"), F.col("dst").alias("c"), F.lit(True).alias("_edge"))
    return wedge_rows.join(closing, ["b", "c"], "left").select(
        "a", "b", "c", F.coalesce(F.col("_edge"), F.lit(False)).alias("closed")
    )


def from_lower_degree(edges: DataFrame) -> DataFrame:
    """``(tip, far)``: every edge as seen from its end of lower degree, ties from the smaller
    node. No node then has more than about ``sqrt(2m)`` far ends, also where it is a hub."""
    degrees = node_degrees(edges)
    ends = edges.join(degrees.select(F.col("node").alias("src"), F.col("degree").alias("_s")), "src").join(
        degrees.select(F.col("node").alias("dst"), F.col("degree").alias("_d")), "dst")
    first = F.col("_s") <= F.col("_d")
    return ends.select(F.when(first, F.col("src")).otherwise(F.col("dst")).alias("tip"),
                       F.when(first, F.col("dst")).otherwise(F.col("src")).alias("far"))


def triangles(edges: DataFrame, slice_size: int = PAIR_SLICE) -> DataFrame:
    """All triangles of an undirected edge table ``src < dst``, as ``a < b < c``.

    Each is found once, from its corner of lowest degree.
    """
    pairs = neighbour_pairs(from_lower_degree(edges), "tip", "far", slice_size)
    found = close_wedges(pairs.select(F.col("tip").alias("a"), F.col("lo").alias("b"), F.col("hi").alias("c")), edges)
    corners = F.array_sort(F.array("a", "b", "c"))
    return found.select(*[corners[i].alias(n) for i, n in enumerate("abc")])


def symmetrize(edges: DataFrame) -> DataFrame:
    """Every edge in both directions, without duplicates."""
    forward = edges.select("src", "dst")
    backward = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return forward.unionByName(backward).distinct()


def two_hop_paths(edges: DataFrame, slice_size: int = PAIR_SLICE) -> DataFrame:
    """``(a, b, c)``: paths ``a-b-c`` of the symmetric graph, distinct nodes, ``a < c``."""
    both = symmetrize(edges)
    return neighbour_pairs(both, "src", "dst", slice_size).select(
        F.col("lo").alias("a"), F.col("src").alias("b"), F.col("hi").alias("c")
    )


def centred_triangles(triangle_rows: DataFrame) -> DataFrame:
    """Each triangle once per middle node: ``(a, b, c)`` with ``b`` the middle and ``a < c``."""
    return triangle_rows.select(
        F.explode(
            F.array(
                F.struct(F.col("b").alias("a"), F.col("a").alias("b"), F.col("c").alias("c")),
                F.struct(F.col("a").alias("a"), F.col("b").alias("b"), F.col("c").alias("c")),
                F.struct(F.col("a").alias("a"), F.col("c").alias("b"), F.col("b").alias("c")),
            )
        ).alias("t")
    ).select("t.a", "t.b", "t.c")


def triangle_participation(heavy: DataFrame, triangle_rows: DataFrame) -> DataFrame:
    """``(node, degree, triangles)`` for every heavy node, 0 when in no triangle."""
    members = triangle_rows.select(F.explode(F.array("a", "b", "c")).alias("node"))
    counts = members.groupBy("node").agg(F.count(F.lit(1)).alias("triangles"))
    return heavy.select("node", "degree").join(counts, "node", "left").select(
        "node", "degree", F.coalesce(F.col("triangles"), F.lit(0)).cast("long").alias("triangles")
    )


def degree_ranking(degrees: DataFrame, threshold: Column) -> DataFrame:
    """``(node, degree, heavy, rank)``: rank 1 is the highest degree, ties by node id."""
    ranked = global_rank(degrees, [F.col("degree").desc(), F.col("node").asc()], "rank")
    return ranked.select("node", "degree", (F.col("degree") >= threshold).alias("heavy"), "rank")


class HeavyGraph:
    """The stages of one heavy-hitter triangle job, built lazily from distinct edges.

    ``rule`` is ``"sqrt"`` (``floor(sqrt(m))``, or ``sqrt(m)`` with ``floor=False``),
    ``"sigma"`` (mean plus one sample deviation), ``"quantile"`` (approximate 90th
    percentile) or a number used as the threshold itself.
    """

    def __init__(self, edges: DataFrame, rule: str | float = "sqrt", strict: bool = False, floor: bool = True):
        self.edges = edges
        self.degrees = node_degrees(edges)
        self.rule = rule
        if rule == "sqrt":
            self.threshold = sqrt_threshold(edges, floor)
            bounded = True
        elif rule == "sigma":
            self.threshold = sigma_stats(self.degrees).select("threshold").scalar()
            bounded = False
        elif rule == "quantile":
            self.threshold = quantile_stats(self.degrees).select("threshold").scalar()
            bounded = False
        else:
            self.threshold = F.lit(rule)
            bounded = False
        self.heavy = heavy_nodes(self.degrees, self.threshold, strict)
        self.heavy_edges = heavy_edges(edges, self.heavy, broadcast_heavy=bounded)

    def wedges(self) -> DataFrame:
        return wedges(self.heavy_edges)

    def triangles(self) -> DataFrame:
        # Both ends of a closing edge are heavy, so closing against heavy edges is enough.
        return triangles(self.heavy_edges)
