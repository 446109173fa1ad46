"""Communities against moving one node at a time, on graphs with planted groups."""

import random
from collections import Counter

import pytest
from loom.plans import graph_jobs
from test_components import union_find


def quality(edges, part):
    m, volume = len(edges), Counter(part[x] for e in edges for x in e)
    return sum(part[u] == part[v] for u, v in edges) / m - sum((d / 2 / m) ** 2 for d in volume.values())


def one_at_a_time(edges):
    """Each node in turn joins the community that raises modularity most, then communities do."""
    near = {}
    for u, v in edges:
        near.setdefault(u, Counter())[v] += 1
        near.setdefault(v, Counter())[u] += 1
    total, part = 2 * len(edges), {u: u for u in near}
    while True:
        degree = {u: sum(w.values()) for u, w in near.items()}
        group, volume, settled = {u: u for u in near}, dict(degree), False
        while not settled:
            settled = True
            for u in sorted(near):
                volume[group[u]] -= degree[u]
                links = Counter({group[u]: 0})
                for v, w in near[u].items():
                    links[group[v]] += w * (v != u)
                gain = lambda c: round(links[c] - volume[c] * degree[u] / total, 9)
                best = max(sorted(links), key=gain)
                if gain(best) > gain(group[u]):
                    group[u], settled = best, False
                volume[group[u]] += degree[u]
        if len(set(group.values())) == len(near):
            return part
        part = {u: group[c] for u, c in part.items()}
        merged = {}
        for u, links in near.items():
            for v, w in links.items():
                merged.setdefault(group[u], Counter())[group[v]] += w
        near = merged


def check(edges, part):
    """Communities are whole: joined by their own edges and named by their smallest node."""
    assert set(part) == {x for e in edges for x in e}
    inner = union_find([(u, v) for u, v in edges if part[u] == part[v]])
    assert part == {x: inner.get(x, x) for x in part}
    assert quality(edges, part) >= 0.95 * quality(edges, one_at_a_time(edges))


def test_edge_files(spark, tiny_dir):
    edges = {tuple(r) for r in graph_jobs.graph_edges(spark, tiny_dir).collect()}
    rows = graph_jobs.graph_communities(spark, tiny_dir).collect()
    part, sizes = {r.node: r.community for r in rows}, Counter(r.community for r in rows)
    check(edges, part)
    assert all(r.nodes == sizes[r.community] for r in rows)


def shuffled_rows(plan):
    """Rows that the shuffles of an executed physical plan wrote; a reused one counts once."""
    name = plan.getClass().getSimpleName()
    if name.startswith("Reused"):
        return 0
    below = [plan.executedPlan()] if name == "AdaptiveSparkPlanExec" else [plan.plan()] if name.endswith("QueryStageExec") else [
        plan.children().apply(i) for i in range(plan.children().size())]
    own = plan.metrics().apply("shuffleRecordsWritten").value() if name == "ShuffleExchangeExec" else 0
    return own + sum(map(shuffled_rows, below))
