"""Repeated windows against brute force over all windows."""

import random
from collections import Counter

import pytest

from loom.llm.passages import cut_words, remove_repeats


def brute_force(texts, window):
    words = [(t or "").encode().split() for t in texts]
    counts = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {i + k for i in range(len(w) - window + 1) if counts[tuple(w[i:i + window])] > 1 for k in range(window)}
        out.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return out


@pytest.mark.parametrize("window", [35, 12])
def test_matches_brute_force(spark, window):
    rng = random.Random(window)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    passage, long = words(60), words(400)
    edited = list(long)
    edited[200] = "changed"
    texts = [words(50) + passage + words(30), passage + words(9), words(3) + passage[4:50], long, edited, long, words(34), ["la"] * 90,
             ["a", "b", "c"] * 40, words(20) + passage + words(5) + passage, words(500)]
    texts = [" ".join(t) for t in texts] + [None, "", " \n ", "one", "\n\n".join(passage), "é " * 40]
    rows = [(i if i != 3 else None, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "x"), (0, "other text", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(5)
    got = remove_repeats(docs, window=window)
    assert got.columns == ["doc_id", "text", "n_words", "n_removed"]
    found = Counter((r.doc_id, r.n_words, r.n_removed, " ".join((r.text or "").split())) for r in got.collect())
    expected = Counter((r[0], *b) for r, b in zip(rows, brute_force([r[1] for r in rows], window)))
    assert found == expected


def test_layout_of_what_stays():
    assert cut_words(b" a  b\nc d\n", [(1, 2), (1, 3)]) == (b" a  d\n", 4, 2)
    assert cut_words(b"a b", []) == (b"a b", 2, 0)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
