import hashlib
import math
import re
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from loom.llm.resampling import draw_highest, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets(text):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = WORD.findall(lower)
    return [crc32(r.encode()) % 10000 for r in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def brute_force(docs, target):
    s, t = [0] * 10000, [0] * 10000
    for counts, texts in ((s, [d[1] for d in docs]), (t, target)):
        for text in texts:
            for b in buckets(text):
                counts[b] += 1
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10000) / ((a + 1) * (sum(t) + 10000)))) for a, b in zip(s, t)]
    rows = {}
    for doc_id, text in docs:
        runs = buckets(text)
        weight = sum(gain[b] for b in runs) // len(runs) if runs else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        rows[doc_id] = [len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((-r[2], i) for i, r in rows.items() if r[0] >= 39)
    for rank, (_, doc_id) in enumerate(able[:len(able) * 25 // 100], 1):
        rows[doc_id][3] = rank
    return rows


def made_up_texts():
    """Made-up texts: near the target or far from it, short, empty, null, accented, with a long one."""
    near, far = "Red foxes run-over the Élan hills; 12 of them ", "grey stones lie still under cold deep water "
    texts = [(near if i % 3 else far) * (i % 7) + f"number {i}" for i in range(200)]
    return list(enumerate([*texts, "", None, "one", "\x00\x01 ##", near * 3000]))


def test_equals_a_plain_computation(spark):
    docs, target = made_up_texts(), ["red foxes run over hills", None, "RED FOXES"]
    rows = spark.createDataFrame([(i, t, "own") for i, t in docs], "doc_id long, text string, score string")
    found = resample(rows.repartition(4), spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found} == brute_force(docs, target)


@pytest.mark.parametrize("percent", [0, 1, 25, 50, 99, 100])
@pytest.mark.parametrize("scores", ["id % 3", "0", "id", "CASE WHEN id < 5 THEN -id ELSE 1000000 END"])
def test_draws_by_score_and_then_by_id(spark, percent, scores):
    rows = spark.range(400).selectExpr("id", f"CAST({scores} AS BIGINT) AS score").cache()
    found = {r.id: r["rank"] for r in draw_highest(rows, F.col("id") != 7, percent, [F.asc("id")]).collect()}
    order = sorted((-r.score, r.id) for r in rows.collect() if r.id != 7)
    ranks = {i: n for n, (_, i) in enumerate(order[:399 * percent // 100], 1)}
    assert found == {i: ranks.get(i) for i in range(400)}


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = "word " * 30
    rows = spark.createDataFrame([(None, text)] * 4 + [(1, text)] * 4, "doc_id long, text string")
    none = rows.limit(0).select("text")
    found = resample(rows, none).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2] and len(found) == 8
    assert resample(rows.limit(0), none).collect() == []
