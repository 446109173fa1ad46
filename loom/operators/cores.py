"""Core numbers of an undirected graph.

A node's core number is the largest k for which it belongs to a part of the graph where every node
has k neighbours. It is what remains when every node repeatedly lowers its value, at first its
degree, to the largest h such that h of its neighbours have values of h or more.

Each node keeps a tally of its neighbours by value. After a pass only nodes whose value fell tell
their neighbours, and only nodes that may have lost support by it look at their tally again. Links,
values and tallies are stored by node, so what such news need is all that a pass shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loom.session import cut_by_key, cut_lineage, growing_table, shuffle_parts


def _told(links: DataFrame, values: DataFrame, parts: int) -> DataFrame:
    """``(node, now, before, n)``: how many neighbours of a node went from one value to another."""
    fallen = values.where("before IS NULL OR core < before").select("node", F.col("core").alias("now"), "before")
    news = links.join(fallen, "node").select(F.col("other").alias("node"), "now", "before")
    return news.repartition(parts, "node").groupBy("node", "now", "before").agg(F.count(F.lit(1)).alias("n"))


def _supported(tallies: DataFrame) -> DataFrame:
    """``(node, h)``: the largest h such that h neighbours have values of h or more."""
    counts = tallies.select("node", F.explode(F.array(
        F.struct(F.col("now").alias("value"), "n"), F.struct(F.col("before").alias("value"), (-F.col("n")).alias("n")))).alias("e"))
    counts = counts.where("e.value IS NOT NULL").groupBy("node", F.col("e.value").alias("value")).agg(F.sum("e.n").alias("n"))
    at_least = F.sum("n").over(Window.partitionBy("node").orderBy(F.desc("value")))
    return counts.select("node", F.least("value", at_least).alias("h")).groupBy("node").agg(F.max("h").alias("h"))


def core_numbers(edges: DataFrame) -> DataFrame:
    """``(node, degree, core)`` for every node of the distinct edges ``(src, dst)``.

    Passes go on until no value changes. Each is written as a table.
    """
    parts = shuffle_parts(edges.sparkSession)
    edges = cut_lineage(edges.select("src", "dst"), "cores")
    both = edges.toDF("node", "other").union(edges.select("dst", "src"))
    links = cut_by_key(both.repartition(parts, "node"), "node", "cores")
    degrees = links.groupBy("node").agg(F.count(F.lit(1)).alias("degree"))
    values = cut_by_key(degrees.select("node", "degree", F.col("degree").alias("core"), F.lit(None).cast("long").alias("before")), "node", "cores")
    turn = 0
    with growing_table(edges.sparkSession, "node", "cores") as add:
        while values.where("before IS NULL OR core < before").limit(1).count():
            tallies = add(_told(links, values, parts).withColumn("turn", F.lit(turn)))
            news = tallies.where(F.col("turn") == turn).join(values.select("node", "core"), "node")
            shaken = news.where("now < core AND before >= core OR before IS NULL").select("node")
            reached = _supported(tallies.join(shaken, "node", "left_semi"))
            values = cut_by_key(values.join(reached, "node", "left").select(
                "node", "degree", F.least("core", "h").alias("core"), F.col("core").alias("before")), "node", "cores")
            turn += 1
    return values.select("node", "degree", "core")
