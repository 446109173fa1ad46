"""Fingerprints and groups against brute force over all pairs."""

import random

import numpy as np
import xxhash

from loom.llm import near_copies, passages
from test_components import union_find


def brute_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split() if w]
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(spark):
    texts = [None, "", " \n\t", "One", "One TWO", "a b c", "É\x0bmile É\x0cmile x y z", "word " * 300, "a b c a b c a b  c"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in near_copies.fingerprints(rows).collect()}
    assert got == {i: brute_fingerprint(t) for i, t in enumerate(texts)}


def test_words_within_two_bits_share_a_codeword():
    rng = np.random.default_rng(3)
    words = rng.integers(0, 1 << 23, 3000)
    near = near_copies.nearby_codewords(words)
    assert {len(set(row)) for row in near.tolist()} == {1, 6}
    for _ in range(4):
        flips = (1 << rng.integers(0, 23, 3000)) ^ (1 << rng.integers(0, 23, 3000))
        other = near_copies.nearby_codewords(words ^ flips)
        assert all(set(a) & set(b) for a, b in zip(near.tolist(), other.tolist()))


def test_links_connect_what_brute_force_connects(spark, monkeypatch):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for start in list(prints)[:12]:  # chains and crowds around some fingerprints
        for _ in range(25):
            start ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64))
            prints.add(start)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    expected = union_find([(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2])
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    for limit in (64, 2):
        monkeypatch.setattr(near_copies, "CROWDED", limit)
        assert union_find([(r.a, r.b) for r in near_copies.links(table).collect()]) == expected


def test_groups(spark):
    base = " ".join(f"w{i}" for i in range(400))
    rows = [(5, base, "x"), (3, base, "y"), (9, base + " end", "z"), (1, "other text entirely here", "x"), (7, None, None), (8, "", None), (None, base, "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = {r.doc_id: r.component_id for r in near_copies.near_copy_groups(docs).collect()}
    far = (brute_fingerprint(base) ^ brute_fingerprint(base + " end")).bit_count() > 2
    assert got == {5: 3, 3: 3, 9: 9 if far else 3, 1: 1, 7: 7, 8: 7, None: 3}
    kept = near_copies.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(got.values()))
    assert near_copies.near_copy_groups(docs.limit(0)).count() == 0


def test_one_row_stays_where_ids_repeat_or_are_missing(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(1, text("a")), (1, text("a")), (None, text("b")), (None, text("b")), (2, text("c")), (None, text("c")),
            (3, text("d")), (3, text("e")), (4, text("e")), (None, text("f")), (None, None)]
    kept = near_copies.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    expected = {(1, text("a")), (None, text("b")), (2, text("c")), (3, text("d")), (3, text("e")), (None, text("f")), (None, None)}
    got = [tuple(r) for r in kept.collect()]
    assert len(got) == len(expected) and set(got) == expected
    whole = passages.remove_repeats(kept.where("doc_id < 3")).collect()
    assert {(r.doc_id, r.text) for r in whole} == {(1, text("a")), (2, text("c"))}
