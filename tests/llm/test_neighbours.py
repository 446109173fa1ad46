"""Top-k search against all scores, with ties, odd vectors and one very common vector."""

import numpy as np
from pyspark.sql import Row
from pyspark.sql import functions as F

from loom.llm import neighbours


def test_matches_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(5, 16)) * 200
    rows = [(i, np.floor(centres[i % 5] + rng.normal(size=16) * 30).tolist()) for i in range(600)]
    rows += [(1000 + i, rows[3][1]) for i in range(300)] + [(2000 + i, [float(i % 3), 1.0]) for i in range(30)] + [(3000, [2.0**40] * 16)]
    odd = [(None, rows[0][1]), (4000, None), (4010, [None] * 16), (4020, [float("nan")] * 16), (4030, [float("inf")] * 16), (4040, [7.0] * 3), (4050, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>").repartition(6)
    expected = set()
    for q, v in rows:
        if q % 10 == 0:
            scores = sorted((-int(np.dot(v, w)), i) for i, w in rows if i != q and len(w) == len(v))[:5]
            expected |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)}
    for part, block, pivots in ((16384, 2048, 8), (200, 64, 40)):
        monkeypatch.setattr(neighbours, "PIVOTS", pivots)
        monkeypatch.setattr(neighbours, "PART_ROWS", part)
        monkeypatch.setattr(neighbours, "DATA_BLOCK", block)
        got = {tuple(r) for r in neighbours.top_k(table, F.col("vec_id") % 10 == 0, 5).collect()}
        assert got == expected
    assert neighbours.top_k(table.limit(0), F.col("vec_id") % 10 == 0, 5).count() == 0


def test_repeated_queries_and_ids(spark):
    rows = [(0, [1.0])] * 40 + [(i, [float(i)]) for i in range(1, 9)] + [(8, [8.0])]
    found = neighbours.top_k(spark.createDataFrame(rows, "vec_id long, vector array<double>"), F.col("vec_id") == 0, 5).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in found) == [(1, 8, 8), (2, 8, 8), (3, 7, 7), (4, 6, 6), (5, 5, 5)]


def test_far_groups_are_not_needed():
    """Two queries on opposite sides each need only the data on their own side."""
    centres = np.array([[100.0, 0.0], [-100.0, 0.0]])
    groups = [Row(dim=2, cell=0, radius=5.0, ids=50, n=50), Row(dim=2, cell=1, radius=5.0, ids=3, n=40000)]
    near, parts = neighbours._needed(groups, {(2, 0): 1.0, (2, 1): 1.0}, lambda dim: centres, 2)
    assert {g: c.tolist() for g, c in near.items()} == {(2, 0): [0], (2, 1): [1]} and parts == {(2, 0): 1, (2, 1): 3}
    near, _ = neighbours._needed(groups, {(2, 0): 1.0, (2, 1): 1.0}, lambda dim: centres, 5)
    assert near[2, 0].tolist() == [0, 1]  # three ids don't suffice for five neighbours
