"""Triangle job on small hand-made graphs, against known answers and brute force."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from loom.operators import graph as G
from loom.plans import graph_jobs
from loom.sources.edges import parse_delimited_edges, parse_edge_lines, rejected_edge_lines

# Ten lines with irregular spacing; every node is heavy at threshold 3.
G1_LINES = ["1 2 ", "  4  1", "  5  1", "2 4", "2 3", "4 3", "6  3", "6  4", "4 5", "6  5"]
G1_TRIANGLES = {(1, 2, 4), (1, 4, 5), (2, 3, 4), (3, 4, 6), (4, 5, 6)}
G1_WEDGES = {(1, 2, 4), (1, 2, 5), (1, 4, 5), (2, 3, 4), (3, 4, 6), (4, 5, 6)}

# Repeated and reversed edges; heavy nodes at threshold 4 are 1, 3, 7 and 8.
G2_LINES = ["1 2", "1 3", "1 4", "1 5", "1 6", "3 8", "3 7", "3 2", "3 4", "1 8", "2 8",
            "4 7", "5 8", "5 7", "6 8", "6 7", "7 8", "2 1", "8 3", "7 4", "4 7", "1 5 "]


def lines_df(spark, lines):
    return spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(lines)], "file string, line_no long, line string")


def rows(df, cols=("a", "b", "c")):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def brute_triangles(edges, heavy):
    adj = {(min(u, v), max(u, v)) for u, v in edges if u != v}
    nodes = sorted(heavy)
    return {(a, b, c) for a, b, c in itertools.combinations(nodes, 3) if {(a, b), (a, c), (b, c)} <= adj}


def test_g1_every_stage(spark):
    graph = G.HeavyGraph(graph_jobs.undirected_edges(lines_df(spark, G1_LINES)))
    assert graph.edges.count() == 10
    degrees = {r["node"]: r["degree"] for r in graph.degrees.collect()}
    assert degrees == {1: 3, 2: 3, 3: 3, 4: 5, 5: 3, 6: 3}
    assert graph.heavy.count() == 6 and graph.heavy_edges.count() == 10
    assert rows(graph.wedges()) == G1_WEDGES
    assert rows(graph.triangles()) == G1_TRIANGLES
    summary = graph_jobs.triangle_summary_of(graph).first().asDict()
    assert summary == {"edges": 10, "threshold": 3, "heavy_nodes": 6, "heavy_edges": 10, "wedges": 6, "triangles": 5}


def test_g1_variant_rules(spark):
    edges = graph_jobs.undirected_edges(lines_df(spark, G1_LINES))
    assert rows(G.HeavyGraph(edges, strict=True).triangles()) == set()
    assert rows(G.HeavyGraph(edges, floor=False).triangles()) == set()
    assert G.sigma_stats(G.node_degrees(edges)).first()["threshold"] == 4
    assert G.quantile_stats(G.node_degrees(edges)).first()["threshold"] == 5


def test_g2_heavy_edges_and_triangles(spark):
    graph = G.HeavyGraph(graph_jobs.undirected_edges(lines_df(spark, G2_LINES)))
    assert graph.edges.count() == 17
    assert rows(graph.heavy_edges, ("src", "dst")) == {(1, 3), (1, 8), (3, 7), (3, 8), (7, 8)}
    assert rows(graph.triangles()) == {(1, 3, 8), (3, 7, 8)}
    assert G.HeavyGraph(graph.edges, rule=0).triangles().count() == 11


def test_edge_parsing_rules(spark):
    lines = ["# note", "", "7", "3 3", "2\t1", "1 2 9", "-5 6", "99999999999999999999 1", "x12 \t 13y", "１ 2"]
    df = lines_df(spark, lines)
    pairs = {(r["u"], r["v"]) for r in parse_edge_lines(df).collect()}
    assert pairs == {(3, 3), (2, 1), (1, 2), (5, 6), (12, 13)}
    assert rows(graph_jobs.undirected_edges(df), ("src", "dst")) == {(1, 2), (5, 6), (12, 13)}
    assert {r["line_no"] for r in rejected_edge_lines(df).collect()} == {1, 2, 3, 8, 10}
    delimited = {(r["u"], r["v"]) for r in parse_delimited_edges(df).collect()}
    assert delimited == {(3, 3), (2, 1), (1, 2), (-5, 6)}


def test_directed_variant_lists_each_triangle_per_middle(spark):
    df = lines_df(spark, ["1 2", "2 3", "3 1", "1 3"])
    got = rows(graph_jobs.directed_triangles_of(df))
    assert got == {(2, 1, 3), (1, 2, 3), (1, 3, 2)}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_graphs_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    hubs = [rnd.randrange(10**12, 10**13) for _ in range(6)]
    nodes = hubs + [rnd.randrange(1, 10**6) for _ in range(30)]
    edges = [(rnd.choice(hubs), rnd.choice(nodes)) for _ in range(120)] + [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(60)]
    lines = [f"{u} {v}" if rnd.random() < 0.5 else f"{v}\t{u}" for u, v in edges]
    graph = G.HeavyGraph(graph_jobs.undirected_edges(lines_df(spark, lines)))
    heavy = {r["node"] for r in graph.heavy.collect()}
    assert rows(graph.triangles()) == brute_triangles(edges, heavy)
    # the slicing of large neighbourhoods must not change the answer
    assert rows(G.close_wedges(G.wedges(graph.heavy_edges, slice_size=3), graph.heavy_edges)) == brute_triangles(edges, heavy)


def test_degrees_sum_to_twice_the_edges(spark):
    edges = graph_jobs.undirected_edges(lines_df(spark, G2_LINES))
    total = G.node_degrees(edges).agg(F.sum("degree")).first()[0]
    assert total == 2 * edges.count()


def test_empty_graph_summary_is_zero(spark):
    graph = G.HeavyGraph(graph_jobs.undirected_edges(lines_df(spark, ["# nothing", ""])))
    summary = graph_jobs.triangle_summary_of(graph).first().asDict()
    assert set(summary.values()) == {0}


def test_degree_ranking_is_total(spark):
    edges = graph_jobs.undirected_edges(lines_df(spark, G2_LINES))
    ranked = G.degree_ranking(G.node_degrees(edges), G.sqrt_threshold(edges)).collect()
    order = sorted(ranked, key=lambda r: (-r["degree"], r["node"]))
    assert [r["rank"] for r in order] == list(range(1, len(order) + 1))


def test_triangles_do_not_depend_on_partitioning(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = rows(graph_jobs.heavy_hitter_triangles(spark, small_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = rows(graph_jobs.heavy_hitter_triangles(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many and few
