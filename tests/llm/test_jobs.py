"""Columns that the jobs derive from the operators' results, recomputed in plain Python."""

import hashlib
import os
import re
from collections import Counter

import pytest
from test_codes import brute_force
from test_mixing import shares
from test_resampling import brute_force as draw

from loom.llm import jobs

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Small tables: vectors with missing, infinite and repeated values."""
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, [((i * j * 37) % 101 - 50) / 77 for j in range(16)], None if i % 5 == 0 else i % 3) for i in range(1, 90)]
    rows += [(200, None, 1), (201, [float("inf")] * 16, 1), (202, [None] * 16, 2), (203, rows[0][1], None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(os.path.join(path, "embeddings.parquet"))
    return path


def test_compressed_vectors(spark, folder):
    rows = sorted(spark.read.parquet(folder + "/embeddings.parquet").where("vec_id < 200 OR vec_id > 202").collect())
    codes, errors, books = brute_force([[int(x * 4096 // 1) for x in r.embedding] for r in rows])
    by_label = Counter()
    for r, e in zip(rows, errors.tolist()):
        by_label[r.label] += e
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    expected = [(r.vec_id, "".join(f"{c:02x}" for c in own), e, by_label[r.label], digest) for r, own, e in zip(rows, codes, errors.tolist())]
    assert sorted(map(tuple, jobs.compressed_vectors(spark, folder).collect())) == expected


def test_benchmark_like_documents(spark, tiny_dir):
    docs = [tuple(r) for r in spark.read.parquet(tiny_dir + "/documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(tiny_dir + "/benchmark.parquet").collect()]
    found = jobs.benchmark_like_documents(spark, tiny_dir).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found} == draw(docs, target)


def test_mixed_sources(spark, tiny_dir):
    docs = {r.doc_id: r for r in spark.read.parquet(tiny_dir + "/documents.parquet").collect()}
    sizes, taken = Counter(), Counter()
    for r in docs.values():
        sizes[r.source] += len(WORDS.findall(r.text or ""))
    targets = shares(sizes)
    for r in jobs.mixed_sources(spark, tiny_dir).collect():
        source = docs.pop(r.doc_id).source
        taken[source] += r.taken
        assert r.source_size == sizes[source] and r.target == pytest.approx(targets[source]) and r.taken <= 3 * r["size"]
    assert not docs and all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
