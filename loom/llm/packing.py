"""Tokenizing documents and packing them into as few fixed-length sequences as possible.

Packing looks only at how many pieces there are of each length, at most one number per
length whatever the corpus. The plan takes the longest piece left and looks for one, two
or three others that fill the gap exactly; failing that it adds the best fit and looks
again. Each pattern is used as often as its lengths last, so a plan has a few thousand
patterns at any scale. Pieces are then numbered within their length and look up their
sequence by that number, each on its own.
"""

from __future__ import annotations

import functools
import struct
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loom.llm.numbering import number_within
from loom.session import cut_lineage

CAPACITY = 2048
END = 0  # the id that ends a document
KEPT_WORDS = 1 << 19  # encoded words that a Python worker remembers
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_names() -> dict[str, int]:
    """The character by which byte-level vocabularies write each byte: itself if printable,
    else the next from code point 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Encodes texts with a byte-level BPE tokenizer file, without special tokens added.

    The ids are those of the ``tokenizers`` library. Since no token spans a space that
    follows a word, texts are encoded word by word and words are remembered.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        names = byte_names()
        ranks = {bytes(names[c] for c in token): i for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items()
                 if all(c in names for c in token)}
        added = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        ranks = {token: i for token, i in ranks.items() if token.decode("utf-8", "replace") not in added}
        self.words = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.odd = regex.compile("|".join([r" \s", *map(regex.escape, added)]))
        self.known: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        if len(self.known) >= KEPT_WORDS:
            self.known.clear()
        ids = self.words.encode_ordinary(word)
        self.known[word] = found = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        if self.odd.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        first, *rest = text.split(" ")
        known = self.known
        return b"".join([known.get(w) or self._word(w) for w in [first, *[" " + r for r in rest]]])


@functools.lru_cache(2)
def encoder(definition: str) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    return Encoder(definition)


def tokenize(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """``(id_col, piece, start, length, ids)`` with the ids of every whole text and an end id.

    Only a document longer than ``capacity`` is cut, into pieces of that length; its first
    piece holds what is left over. ``ids`` are little-endian unsigned 32-bit numbers. A null
    text is an empty one. The driver reads the tokenizer file and sends it to the tasks.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    schema = rows.select(id_col, *[F.lit(0).cast("int" if c == "piece" else "long").alias(c) for c in ("piece", "start", "length")],
                         F.lit(b"").alias("ids")).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value).encode
        for batch in batches:
            for part in range(0, batch.num_rows, 512):
                names, texts = (c.slice(part, 512) for c in batch.columns)
                at, pieces = [], []
                for row, text in enumerate(texts):
                    ids = encode(text.as_py()) + struct.pack("<I", END)
                    n, end = len(ids) // 4, 0
                    for piece in range(-(-n // capacity)):
                        start, end = end, end + (capacity if piece or n % capacity == 0 else n % capacity)
                        at.append(row)
                        pieces.append((piece, start, end - start, ids[4 * start:4 * end]))
                piece, start, length, ids = zip(*pieces)
                yield pa.RecordBatch.from_arrays([names.take(pa.array(at)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                                                  pa.array(length, pa.int64()), pa.array(ids, pa.binary())], schema.names)

    return rows.mapInArrow(cut, schema)


class Lengths:
    """Available pieces by length, with look-ups of sums that fill a gap exactly."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = np.zeros(capacity + 1, np.int64)
        for length, n in counts.items():
            self.left[length] = n

    def largest(self, limit: int) -> int:
        """The longest length up to ``limit`` that is left, or 0."""
        found = np.flatnonzero(self.left[:limit + 1])
        return int(found[-1]) if len(found) else 0

    def exact(self, gap: int, taken: Counter) -> tuple[int, ...] | None:
        """One to three lengths that sum to ``gap``, the longest first, beside those ``taken``."""
        free = self.left.copy()
        for length, n in taken.items():
            free[length] -= n
        if free[gap] > 0:
            return (gap,)
        if pair := self._pair(free, gap):
            return pair
        for first in np.flatnonzero(free[:gap] > 0)[::-1].tolist():
            free[first] -= 1
            if (pair := self._pair(free, gap - first)) and pair[0] <= first:
                return (first, *pair)
            free[first] += 1
            if 3 * first < gap:
                break
        return None

    @staticmethod
    def _pair(free: np.ndarray, total: int) -> tuple[int, int] | None:
        low = free[1:total // 2 + 1] > 0
        high = free[total - 1:total - total // 2 - 1:-1] > 0
        both = low & high
        if total % 2 == 0 and len(both) and free[total // 2] < 2:
            both[-1] = False
        found = np.flatnonzero(both)
        return (total - int(found[0]) - 1, int(found[0]) + 1) if len(found) else None


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths with the number of sequences that use each; all pieces are used."""
    lengths, patterns = Lengths(counts, capacity), []
    while longest := lengths.largest(capacity):
        pattern, gap = [longest], capacity - longest
        while gap:
            taken = Counter(pattern)
            if fill := lengths.exact(gap, taken):
                pattern += fill
                break
            free = lengths.left.copy()
            for length, n in taken.items():
                free[length] -= n
            fits = np.flatnonzero(free[:gap + 1] > 0)
            if not len(fits):
                break
            pattern.append(int(fits[-1]))
            gap -= pattern[-1]
        taken = Counter(pattern)
        times = min(int(lengths.left[length]) // n for length, n in taken.items())
        for length, n in taken.items():
            lengths.left[length] -= n * times
        patterns.append((tuple(pattern), times))
    return patterns


def _places(patterns: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows ``(length, first number, first sequence, offset)``, sorted: pieces of a length from
    that number on go to consecutive sequences, at that offset."""
    used, sequence, rows = Counter(), 0, []
    for pattern, times in patterns:
        offset = 0
        for length in pattern:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, key: list[str], length_col: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each lies when all are packed into
    sequences of at most ``capacity``. ``key`` names a piece; lengths run from 1 to ``capacity``.
    ``pieces`` is read more than once and should be a written table."""
    counts = {r[0]: r[1] for r in pieces.groupBy(length_col).count().collect()}
    if any(not 1 <= length <= capacity for length in counts):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    shared = pieces.sparkSession.sparkContext.broadcast(_places(plan(counts, capacity)))
    numbered = number_within(pieces.drop("sequence_id", "offset"), length_col, key, "_number", sum(counts.values()))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = shared.value
        starts = places[:, 0] << 48 | places[:, 1]
        for batch in batches:
            number = batch.column("_number").to_numpy(zero_copy_only=False)
            found = places[np.searchsorted(starts, batch.column(length_col).to_numpy(zero_copy_only=False) << 48 | number, "right") - 1]
            columns = [c for n, c in zip(batch.schema.names, batch.columns) if n != "_number"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found[:, 2] + number - found[:, 1]), pa.array(found[:, 3])], names)

    schema = numbered.drop("_number").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    names = schema.names
    return numbered.mapInArrow(look_up, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenizes and packs documents: ``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``.

    The checksum of the ids stands for them, so that numbering moves narrow rows only.
    """
    pieces = tokenize(docs, tokenizer_file, capacity=capacity)
    table = cut_lineage(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "packing")
    return pack(table, ["doc_id", "piece", "ids_crc32"], capacity=capacity)
