"""Subword encoding of tagged sentences with a given vocabulary of pieces.

The vocabulary is uncased and without accents. A word is cut at punctuation marks, and
each part is spelled with the longest pieces that fit, from left to right; pieces that
continue a part begin with ``##``. A vocabulary has a fixed size, whatever the corpus, so
it is sent to the tasks, which remember the words they have cut.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loom.operators.linear import map_batches, matrix_list

PAD, UNKNOWN, START, END = "[PAD]", "[UNK]", "[CLS]", "[SEP]"
PARTS = regex.compile(r"[\p{P}$+<=>^`|~]|[^\s\p{P}$+<=>^`|~]+")
KEPT_WORDS = 1 << 18


class WordPieces:
    """Cuts words into piece ids."""

    def __init__(self, vocab: dict[str, int]):
        self.vocab = vocab
        self.longest = max(map(len, vocab))
        self.known: dict[str, list[int]] = {}

    def part(self, text: str) -> list[int]:
        """Ids of a part without punctuation; one unknown id if it cannot be spelled."""
        ids, start = [], 0
        while start < len(text):
            mark = "##" if start else ""
            ends = range(min(len(text), start + self.longest), start, -1)
            end = next((e for e in ends if mark + text[start:e] in self.vocab), None)
            if end is None:
                return [self.vocab[UNKNOWN]]
            ids.append(self.vocab[mark + text[start:end]])
            start = end
        return ids

    def word(self, word: str) -> list[int]:
        """Ids of a word, in lower case and without accents. A word of marks alone has none."""
        if word not in self.known:
            if len(self.known) >= KEPT_WORDS:
                self.known.clear()
            plain = "".join(c for c in unicodedata.normalize("NFD", word.lower()) if unicodedata.category(c) != "Mn")
            self.known[word] = [i for part in PARTS.findall(plain) for i in self.part(part)]
        return self.known[word]


def read_vocabulary(table: DataFrame) -> dict[str, int]:
    """The pieces of a vocabulary table with their ids. Its size is that of a model."""
    return {r["piece"]: r["piece_id"] for r in table.select("piece", "piece_id").collect()}


def subword_encode(sentences: DataFrame, vocab: dict[str, int], max_len: int = 64, tokens: str = "tokens") -> DataFrame:
    """Adds ``input_ids``, ``attention_mask``, ``word_ids`` and ``continues`` to sentences.

    ``input_ids`` is ``[CLS] pieces [SEP]``, with at most ``max_len - 2`` pieces, padded to
    ``max_len``; ``attention_mask`` is 1 at real positions; ``word_ids`` gives each piece's
    word (-1 for other positions); ``continues`` is 1 for pieces that continue the one before.
    """
    later = frozenset(i for piece, i in vocab.items() if piece.startswith("##"))
    pieces = WordPieces(vocab)
    names = sentences.columns
    added = ("input_ids", "attention_mask", "word_ids", "continues")

    def encode(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        found = {name: np.zeros((batch.num_rows, max_len), np.int32) for name in added}
        found["input_ids"] += vocab[PAD]
        found["word_ids"] -= 1
        for row, words in enumerate(batch.column(tokens).to_pylist()):
            body = [(i, at) for at, word in enumerate(words or []) for i in pieces.word(word)][:max_len - 2]
            end = len(body) + 1
            found["input_ids"][row, :end + 1] = [vocab[START], *[i for i, _ in body], vocab[END]]
            found["attention_mask"][row, :end + 1] = 1
            found["word_ids"][row, 1:end] = [at for _, at in body]
            found["continues"][row, 1:end] = [i in later for i, _ in body]
        return {**{n: batch.column(n) for n in names}, **{n: matrix_list(m, pa.int32()) for n, m in found.items()}}

    schema = sentences.withColumns({name: F.array().cast("array<int>") for name in added}).schema
    return map_batches(sentences, encode, schema)
