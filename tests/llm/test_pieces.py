"""Piece ids and decoded texts against the SentencePiece library."""

import os
import random
import time

import pyarrow as pa
import pytest
import sentencepiece

from loom.llm.pieces import PieceTransducer, Remembered, encode_pieces

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=FILE)


def test_same_ids_and_texts(library):
    rng = random.Random(2)
    own = PieceTransducer(open(FILE, "rb").read())
    syllables = ["the", "er", "tion", "ing", "a", "o", "ss", "ß", "é", "ung", "x", "S", "TH", "1", "20", "...", "((", "漢", "字", "😀", "\n", "\t", "'s", "="]
    texts = ["".join(rng.choice([" ", "", "", ""]) + rng.choice(syllables) for _ in range(rng.randrange(1, 60))) for _ in range(3000)]
    texts += [" " * n + "word" for n in range(40)] + [" " * n for n in range(40)] + ["a" * n for n in range(50)] + ["▁ x", "é", "<s>", "<0x0A>"]
    texts += [" " * rng.randrange(4) + rng.choice("ab(=-") * rng.randrange(90) + " " * rng.randrange(300) + rng.choice("ab(=") for _ in range(400)]
    expected = [library.encode(t) for t in texts]
    for text, ids in zip(texts, expected):
        assert own.encode(text).tolist() == ids, repr(text)
    assert own.decode(pa.array(expected, pa.list_(pa.int32()))).to_pylist() == [library.decode(i) for i in expected]


def test_long_runs_take_time_by_length(library):
    own = PieceTransducer(open(FILE, "rb").read())
    started = time.monotonic()
    for text in ("x" + " " * 100_000 + "y", "=" * 100_000, "ab" * 50_000):
        assert own.encode(text).tolist() == library.encode(text)
    assert time.monotonic() - started < 30


def test_remembers_what_is_asked_for_again():
    asked = []
    known = Remembered(lambda x: asked.append(x) or x, 3)
    assert [known[x] for x in [0, 1, 2, 0, 3, 0, 4, 5, 0, 1]] == [0, 1, 2, 0, 3, 0, 4, 5, 0, 1]
    assert asked == [0, 1, 2, 3, 4, 5, 1]


def test_documents(spark, library, tiny_dir):
    docs = spark.read.parquet(os.path.join(tiny_dir, "documents.parquet")).select("doc_id", "text")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (None, "no id"), (-3, "long " * 9000)], "doc_id long, text string")
    texts = {r.doc_id: r.text for r in docs.union(odd).collect()}
    rows = encode_pieces(docs.union(odd), FILE).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id]
        assert r.ids == (None if text is None else library.encode(text)) and r.decoded == text
