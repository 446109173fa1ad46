"""Connected components against a union-find, PageRank against the solved equation."""

import random
from collections import Counter

import numpy as np
import pytest

from loom.operators.components import _hang, connected_components
from loom.operators.cores import  core_numbers
from loom.operators.pagerank import pagerank
from loom.plans import graph_jobs


def union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {x: root(x) for x in parent}


@pytest.mark.parametrize("edges", [
    [(i, i + 1) for i in range(40)],
    [(0, i) for i in range(1, 60)] + [(100, 100), (101, 102)],
    [(random.Random(7).randrange(10**9) % 300 + i % 7, (i * 7919) % 300) for i in range(150)],
])
def test_components_match_union_find(spark, edges):
    got = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert {r.node: r.component for r in got} == union_find(edges)
    assert len(got) == len({x for e in edges for x in e})


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_links_of_a_hub_are_neither_sorted_nor_gathered(spark):
    links = spark.createDataFrame([(i, 0) for i in range(1, 9)] + [(9, 8)], "_down long, _up long")
    hung = _hang(links, "_up", "_down")
    assert sorted(map(tuple, hung.collect())) == [(i, 0) for i in range(1, 9)] + [(9, 8)]
    plan = _hang(links, "_up", "_down")._jdf.queryExecution().executedPlan().toString()
    dealt, joined = plan.index("REPARTITION_BY_COL"), plan.index("ShuffledHashJoin")
    assert "Sort" not in plan and "Aggregate" not in plan[dealt:joined]


def test_parts_of_the_edge_files_carry_their_size(spark, tiny_dir):
    edges = [tuple(r) for r in graph_jobs.graph_edges(spark, tiny_dir).collect()]
    parts = union_find(edges)
    sizes = Counter(parts.values())
    got = {r["node"]: (r["component"], r["nodes"]) for r in graph_jobs.connected_components(spark, tiny_dir).collect()}
    assert got == {node: (low, sizes[low]) for node, low in parts.items()}


@pytest.mark.parametrize("links", [
    [(1, 2), (2, 3), (3, 1), (3, 4)],  # 4 points nowhere
    [(0, i) for i in range(1, 9)] + [(i, 0) for i in range(1, 5)] + [(20, 21)],
])
def test_pagerank_solves_its_equation(spark, links):
    nodes = sorted({x for link in links for x in link})
    at, n = {x: i for i, x in enumerate(nodes)}, len(nodes)
    out = Counter(a for a, _ in links)
    step = np.zeros((n, n))
    for a, b in links:
        step[at[b], at[a]] = 1 / out[a]
    for x in nodes:
        if not out[x]:
            step[:, at[x]] = 1 / n
    exact = np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))
    rows = pagerank(spark.createDataFrame(links, "src long, dst long")).collect()
    assert len(rows) == n and sum(r["pagerank"] for r in rows) == pytest.approx(1)
    for r in rows:
        assert r["pagerank"] == pytest.approx(exact[at[r["node"]]], rel=0.01)
        assert (r["in_links"], r["out_links"]) == (sum(b == r["node"] for _, b in links), out[r["node"]])


def test_pagerank_of_no_links_is_empty(spark):
    assert pagerank(spark.createDataFrame([], "src long, dst long")).collect() == []


def peeled(edges):
    """Core numbers by taking away the node of lowest degree again and again."""
    near = {}
    for u, v in edges:
        near.setdefault(u, set()).add(v)
        near.setdefault(v, set()).add(u)
    found, depth = {}, 0
    while near:
        node = min(near, key=lambda n: len(near[n]))
        depth = max(depth, len(near[node]))
        found[node] = depth
        for other in near.pop(node):
            near[other].discard(node)
    return found


@pytest.mark.parametrize("n", [12, 60])
def test_core_numbers_equal_peeling(spark, n):
    rng = random.Random(n)
    edges = {tuple(sorted(rng.sample(range(n), 2))) for _ in range(4 * n)} | {(0, i) for i in range(1, n)} | {(900, 901)}
    rows = core_numbers(spark.createDataFrame(sorted(edges), "src long, dst long")).collect()
    assert {r.node: r.core for r in rows} == peeled(edges)
    assert all(1 <= r.core <= r.degree for r in rows)
    assert core_numbers(spark.createDataFrame([], "src long, dst long")).collect() == []
