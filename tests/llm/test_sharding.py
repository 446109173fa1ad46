"""Placement on shard trees: balance, stability and numbering."""

from collections import Counter

from loom.llm import numbering
from loom.llm.sharding import balanced_tree, shard_documents


def test_growth_moves_documents_only_into_the_new_shard(spark, monkeypatch):
    monkeypatch.setattr(numbering, "ROWS_PER_BUCKET", 500)
    docs = spark.range(8000).selectExpr("id AS doc_id", "repeat('é', int(id % 7)) AS text", "'x' AS shard")
    rows = shard_documents(docs, balanced_tree(8), balanced_tree(9)).collect()
    assert all(r.grown_shard in (r.shard, 8) for r in rows)
    sizes, grown = Counter(r.shard for r in rows), Counter(r.grown_shard for r in rows)
    assert set(sizes) == set(range(8)) and max(sizes.values()) < 1.2 * 1000 and 0.8 * 889 < grown[8] < 1.2 * 889
    for shard, n in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    assert all(r.size == 2 * (r.doc_id % 7) + 1 for r in rows)


def test_a_changed_weight_moves_documents_only_there(spark):
    tree, heavier = balanced_tree(8), balanced_tree(8)
    heavier["region-1"]["rack-2"][5] = 3.0
    rows = shard_documents(spark.range(3000).selectExpr("id AS doc_id", "'' AS text"), tree, heavier).collect()
    assert all(r.grown_shard == r.shard or r.grown_shard // 4 == 1 for r in rows)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None), (None, "a"), (1, "a"), (1, "a")], "doc_id long, text string")
    rows = shard_documents(docs, balanced_tree(1)).collect()
    assert sorted(r.slot for r in rows) == [0, 1, 2, 3] and {r.grown_shard for r in rows} == {None}
    assert shard_documents(docs.limit(0), balanced_tree(8)).count() == 0
