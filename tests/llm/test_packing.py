"""Token ids against the tokenizers library, and packings against their own rules."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from loom.llm.packing import Encoder, pack, pack_documents, plan, tokenize

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = ["", "Hello world", " lead", "a  b   c", "x\n\n y \n z\t\tq ", "don't we'll 12ab34 çédille ß 漢字 😀😀", "end<|endoftext|>of text",
         "a\n b", "a \n \n b", " x  y", "1 234,5 --- !!", "é" * 50, "tab\t x", "'s 's", " ", "  "]


def test_ids_equal_the_library():
    library = Tokenizer.from_file(FILE)
    encode = Encoder(open(FILE, encoding="utf-8").read()).encode
    rng = random.Random(1)
    mixed = ["".join(rng.choice([" ", "a", "B", "\n", "é", "1", "'", "s", ".", "\t", "the"]) for _ in range(40)) for _ in range(300)]
    for text in TEXTS + mixed:
        assert np.frombuffer(encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("seed", range(4))
def test_plans_use_every_piece_and_leave_little_room(seed):
    rng = random.Random(seed)
    counts = Counter(min(2048, max(1, int(rng.lognormvariate(5.5, 1.2)))) for _ in range(4000))
    patterns = plan(dict(counts))
    used = Counter()
    for pattern, times in patterns:
        assert sum(pattern) <= 2048 and times > 0
        for length in pattern:
            used[length] += times
    assert used == counts
    least = -(-sum(length * n for length, n in counts.items()) // 2048)
    assert sum(times for _, times in patterns) <= least * 1.01 + 1


def test_plans_of_few_lengths():
    assert plan({}) == []
    assert plan({2048: 5}) == [((2048,), 5)]
    assert sum(t for _, t in plan({1024: 3})) == 2
    assert sum(t for _, t in plan({1500: 2, 300: 2, 200: 2, 48: 2})) == 2


def test_packed_documents(spark):
    texts = TEXTS + [None, "word " * 5000, "long text " * 1024] + ["same text"] * 50
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(3)
    pieces = {(r.doc_id, r.piece): r for r in tokenize(docs, FILE).collect()}
    rows = pack_documents(docs, FILE).collect()
    assert {(r.doc_id, r.piece) for r in rows} == set(pieces)
    library = Tokenizer.from_file(FILE)
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces.values() if p.doc_id == i), key=lambda p: p.piece)
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(p.length == 2048 for p in own[1:]) and [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) == -(-sum(r.length for r in rows) // 2048)


def test_no_documents_and_bad_lengths(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0
    with pytest.raises(ValueError):
        pack(spark.createDataFrame([(1, 0)], "doc_id long, length long"), ["doc_id"])
