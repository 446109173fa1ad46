"""SentencePiece encoding and decoding as a weighted transducer.

The transducer is compiled from a model file: the normaliser maps spaces to the word mark
and puts one before the text, every piece is a path from its characters to its id, and a
character outside the vocabulary is a path over its UTF-8 bytes. Composed with a text this
gives a lattice of segmentations. In a byte-pair model a step from one piece to the next
weighs nothing if merging leaves that pair side by side, and is infinite otherwise; the
shortest path then is the segmentation that merging by rank arrives at.

No piece holds a word mark behind another character, so a text falls into words, each with
the marks before it. Their shortest paths are remembered.
"""

from __future__ import annotations

import collections
import functools
import itertools
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

MARK = "▁"
KEPT_WORDS = 3 << 17
INFINITE = float("inf")


class Remembered(dict):
    """Values of a function by argument. When ``size`` are known, only those asked for again
    before the next ``size`` are kept."""

    def __init__(self, of: Callable, size: int):
        super().__init__()
        self.of, self.size, self.older = of, size, {}

    def __missing__(self, key):
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        value = self.older.pop(key, None)
        self[key] = value = self.of(key) if value is None else value
        return value


class PieceTransducer:
    """Encodes and decodes with a byte-pair SentencePiece model that has byte fallback."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        kind, norm = sentencepiece_model_pb2.ModelProto.SentencePiece, proto.normalizer_spec
        if proto.trainer_spec.model_type != proto.trainer_spec.BPE or norm.name != "identity" or norm.remove_extra_whitespaces:
            raise ValueError("only byte-pair models that leave the text as it is are supported")
        self.prefix = " " if norm.add_dummy_prefix else ""
        normal = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kind.NORMAL}
        order = sorted(normal, key=lambda p: (-proto.pieces[normal[p]].score, normal[p]))
        scores = [proto.pieces[normal[p]].score for p in order]
        ranks = itertools.accumulate((a != b for a, b in zip(scores, [None, *scores])), initial=0)
        self.rank = {p: r if len(p) > 1 else -1 for p, r in zip(order, itertools.islice(ranks, 1, None))}
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == kind.BYTE}
        if any(MARK in p.lstrip(MARK) for p in normal) or len(self.bytes) != 256:
            raise ValueError("pieces must not span words, and every byte needs a piece")
        surface = {i: p.replace(MARK, " ").encode() for p, i in normal.items()} | {i: bytes([b]) for b, i in self.bytes.items()}
        self.surfaces = pa.array([surface.get(i, b"") for i in range(len(proto.pieces))], pa.binary())
        self.halves: dict[str, tuple[str, str] | None] = {}
        self.names = {i: p for p, i in normal.items()}
        self.lattice = ahocorasick.Automaton()
        for piece, number in normal.items():
            if len(piece) == 1 or self.split(piece):
                self.lattice.add_word(piece, (number, len(piece)))
        self.lattice.make_automaton()
        self.steps: dict[int, dict[int, bool]] = collections.defaultdict(dict)
        self.n_steps = 0
        self.words = Remembered(self.word, KEPT_WORDS)

    def merge(self, text: str) -> tuple[list[str], tuple[str, str] | None]:
        """The pieces that merging by rank makes of a short text, and the last pair merged."""
        parts, last = list(text), None
        while len(parts) > 1:
            rank, at = min((self.rank.get(a + b, INFINITE), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == INFINITE:
                break
            last = (parts[at], parts[at + 1])
            parts[at:at + 2] = ["".join(last)]
        return parts, last

    def split(self, piece: str) -> tuple[str, str] | None:
        """The two pieces that ``piece`` was merged from; None if merging never makes it."""
        if piece not in self.halves:
            parts, last = self.merge(piece)
            self.halves[piece] = last if len(parts) == 1 else None
        return self.halves[piece]

    def weightless(self, left: int, right: int) -> bool:
        """``follows`` for a pair of ids not met before. Pairs are forgotten before they fill the memory."""
        self.n_steps += 1
        if self.n_steps > 8 * KEPT_WORDS:
            self.steps.clear()
            self.n_steps = 0
        self.steps[left][right] = found = self.follows(self.names[left], self.names[right])
        return found

    def follows(self, left: str, right: str) -> bool:
        """Whether ``right`` after ``left`` weighs nothing: merging leaves them apart.

        The merges that made both are taken back, the latest first. A pair at the border
        would have merged if its rank came before the merges taken back so far. Of equal
        ranks the leftmost pair merges first.
        """
        limit, rank = INFINITE, self.rank
        while rank.get(left + right, INFINITE) >= limit:
            if len(left) == len(right) == 1:
                return True
            if rank[left] > rank[right]:
                limit, left = rank[left], self.split(left)[1]
            else:
                limit, right = rank[right] + 0.5, self.split(right)[0]
        return False

    def shortest_path(self, text: str) -> list[int]:
        """The ids on the shortest path through the lattice of ``text``.

        One path into each position has finite weight. Behind a character outside the
        vocabulary there is none; its bytes are the path, and any piece may follow.
        """
        into: list[int | None] = [None] * (len(text) + 1)
        for last, (piece, size) in self.lattice.iter(text):
            if into[last + 1] is None:
                left = into[last + 1 - size]
                if left is not None:
                    known = self.steps[left]
                    if not (known[piece] if piece in known else self.weightless(left, piece)):
                        continue
                into[last + 1] = piece
        path, end = [], len(text)
        while end:
            piece = into[end]
            if piece is None:
                path += [self.bytes[b] for b in reversed(text[end - 1].encode())]
                end -= 1
            else:
                path.append(piece)
                end -= len(self.names[piece])
        return path[::-1]

    def word(self, text: str, mark: str = MARK) -> bytes:
        """Ids of one word after a word mark, as 32-bit integers. Spaces in it are further marks."""
        return np.array(self.shortest_path(mark + text.replace(" ", MARK)), np.int32).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, as the SentencePiece library gives them."""
        if not text:
            return np.empty(0, np.int32)
        marked = (self.prefix + text).replace(MARK, " ")
        first, *words = marked.split(" ")
        if "  " in marked:
            words = re.findall(" ( *[^ ]*)", marked)
        return np.frombuffer(self.word(first, "") + b"".join(map(self.words.__getitem__, words)), np.int32)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """The texts of lists of ids. Control pieces have none."""
        found = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.surfaces.take(ids.flatten())), b"")
        texts = [None if t is None else t.decode("utf-8", "replace").removeprefix(self.prefix) for t in found.to_pylist()]
        return pa.array([t if i.is_valid else None for t, i in zip(texts, ids)], pa.string())


@functools.lru_cache(2)
def transducer(model: bytes) -> PieceTransducer:
    """One transducer for all tasks of a Python worker."""
    return PieceTransducer(model)


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, ids, decoded)``: the piece ids of every whole text, and the text that they
    decode to. A null text has null ids. The driver reads the model file and sends it out."""
    model = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())
    rows = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    schema = rows.select(id_col, F.lit(None).cast("array<int>").alias("ids"), F.lit(None).cast("string").alias("decoded")).schema

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = transducer(model.value)
        for batch in batches:
            for part in range(0, batch.num_rows, 512):
                names, texts = (c.slice(part, 512) for c in batch.columns)
                ids = [known.encode(t.as_py()) if t.is_valid else None for t in texts]
                ends = np.cumsum([0, *[0 if i is None else len(i) for i in ids]])
                flat = pa.array(np.concatenate([i for i in ids if i is not None] or [np.empty(0, np.int32)]))
                starts = pa.array(ends, pa.int32(), mask=np.array([*[i is None for i in ids], False]))
                lists = pa.ListArray.from_arrays(starts, flat)
                yield pa.RecordBatch.from_arrays([names, lists, known.decode(lists)], schema.names)

    return rows.mapInArrow(of, schema)
