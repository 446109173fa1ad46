"""Removal of repeated passages: windows of words that start at two places or more.

Every window is assigned to its anchor, the short word sequence of smallest hash inside
it. Equal windows have equal anchors, so a window can repeat only if its anchor does.
Neighbouring windows mostly share one anchor, which leaves one block for many windows.

1. Each task counts its anchors in a count-min sketch; the sketches are merged slice by
   slice. A sketch can only overestimate, so no repeated anchor is lost.
2. A second pass keeps the blocks whose anchor is estimated to repeat, and groups them
   exactly: first whole blocks, then, for anchors with differing blocks, single windows.
3. The spans found return to their documents, where the words are cut.

The hashes of words and windows have 64 bits, and windows are compared only below equal
anchors, so two differing windows are mistaken for each other only if both hashes agree.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loom.session import cut_lineage

WINDOW = 35
ANCHOR = 8
DEPTH = 2
SLICE_BITS = 18
SPREADERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
WORD = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive elements, from hashes of shorter runs."""
    width = 1
    while 2 * width <= length:
        hashes = _mix(hashes[:-width], hashes[width:])
        width *= 2
    rest = length - width
    return _mix(hashes[:-rest], hashes[rest:]) if rest else hashes


class Blocks(NamedTuple):
    """Blocks of consecutive windows with one anchor: first window, number, anchor hash;
    ``windows`` has the hash of every window."""

    starts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray
    windows: np.ndarray


def blocks(text: bytes, window: int = WINDOW) -> Blocks | None:
    """The blocks of a text, or None if it has fewer words than a window."""
    words = text.split()
    if len(words) < window:
        return None
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    short = _runs(hashes, ANCHOR)
    places = np.lib.stride_tricks.sliding_window_view(short, window - ANCHOR + 1).argmin(axis=1)
    places += np.arange(len(places))
    starts = np.flatnonzero(np.diff(places, prepend=-1))
    return Blocks(starts, np.diff(starts, append=len(places)), short[places[starts]], _runs(hashes, window))


def _cells(anchors: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (anchors * SPREADERS[row]) >> np.uint64(64 - bits)


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Texts as bytes with the two hashes that name a document: of its id and of its text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.xxhash64(id_col).alias("_id"), F.xxhash64(text).alias("_text"), text.cast("binary").alias("_bytes"))


def repeated_anchors(texts: DataFrame, bits: int, window: int = WINDOW) -> np.ndarray:
    """A bit for each cell of the merged sketch, in ``DEPTH`` rows: whether its count is two or more."""
    low = min(SLICE_BITS, bits)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [b.anchors for t in batch.column(0) if (b := blocks(t.as_py(), window))]
            for row in range(DEPTH if found else 0):
                cells, counts = np.unique(_cells(np.concatenate(found), row, bits), return_counts=True)
                slices = (cells >> np.uint64(low)).astype(np.int64)
                inside = (cells & np.uint64((1 << low) - 1)).astype(np.uint32)
                cuts = np.flatnonzero(np.diff(slices, prepend=-1))
                parts = [(inside[a:b], counts[a:b] > 1) for a, b in zip(cuts, [*cuts[1:], len(cells)])]
                yield pa.RecordBatch.from_arrays([
                    pa.array((row << 32) + slices[cuts]),
                    pa.array([c[~more].tobytes() for c, more in parts], pa.binary()),
                    pa.array([c[more].tobytes() for c, more in parts], pa.binary()),
                ], ["slice", "once", "more"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, seen, twice = None, None, None
        done = lambda: pa.RecordBatch.from_arrays([pa.array([now]), pa.array([np.packbits(twice).tobytes()], pa.binary())], ["slice", "bits"])
        for batch in batches:
            for part, once, more in zip(*(c.to_pylist() for c in batch.columns)):
                if part != now:
                    if now is not None:
                        yield done()
                    now, seen, twice = part, np.zeros(1 << low, bool), np.zeros(1 << low, bool)
                single = np.frombuffer(once, np.uint32)
                twice[single[seen[single]]] = True
                seen[single] = True
                repeated = np.frombuffer(more, np.uint32)
                seen[repeated] = twice[repeated] = True
        if now is not None:
            yield done()

    counted = texts.select("_bytes").mapInArrow(sketch, "slice long, once binary, more binary")
    merged = counted.repartition("slice").sortWithinPartitions("slice").mapInArrow(merge, "slice long, bits binary")
    table = np.zeros((DEPTH, max(1, (1 << bits) // 8)), np.uint8)
    for part in merged.toLocalIterator(prefetchPartitions=True):
        at = (part.slice & 0xFFFFFFFF) << low >> 3
        table[part.slice >> 32, at:at + len(part.bits)] = np.frombuffer(part.bits, np.uint8)
    return table


def sketch_bits(docs: DataFrame, text_col: str) -> int:
    """Log2 of the sketch's width: about four cells to an anchor, of which a text has one
    every 80 bytes. At most 2^30 cells, 128 MB a row; beyond about 20 GB of text a sketch
    this wide overestimates more, and the exact grouping has more to do."""
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return min(30, max(SLICE_BITS, math.ceil(math.log2(size / 20 + 1))))


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``(_id, _text, spans)``: per document the word spans ``[a, b)`` that repeated windows
    cover. Documents are named by the hashes of their id and text."""
    texts = _texts(docs, id_col, text_col)
    bits = sketch_bits(docs, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(repeated_anchors(texts, bits, window))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            rows = []
            for key, mark, text in zip(*(c.to_pylist() for c in batch.columns)):
                if not (found := blocks(text, window)):
                    continue
                likely = np.ones(len(found.starts), bool)
                for row in range(DEPTH):
                    cells = _cells(found.anchors, row, bits)
                    likely &= (table[row, cells >> np.uint64(3)] >> (np.uint64(7) - (cells & np.uint64(7))).astype(np.uint8) & 1).astype(bool)
                starts, sizes = found.starts[likely], found.sizes[likely]
                if not len(starts):
                    continue
                whole = _mix(_mix(found.windows[starts], found.windows[starts + sizes - 1]), sizes.astype(np.uint64)).view(np.int64)
                order = np.argsort(whole, kind="stable")
                cuts = np.flatnonzero(np.diff(whole[order], prepend=whole[order[0]] ^ 1))
                for group in np.split(order, cuts[1:]):
                    first = group[0]
                    rows.append((key, mark, int(found.anchors[likely][first].view(np.int64)), int(whole[first]), starts[group].tolist(),
                                 found.windows[starts[first]:starts[first] + sizes[first]].view(np.int64).tolist()))
            if rows:
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

    schema = pa.schema([("_id", pa.int64()), ("_text", pa.int64()), ("anchor", pa.int64()), ("block", pa.int64()),
                        ("starts", pa.list_(pa.int32())), ("windows", pa.list_(pa.int64()))])
    found = cut_lineage(texts.mapInArrow(
        candidates, "_id long, _text long, anchor long, block long, starts array<int>, windows array<long>"), "passages")
    kinds = cut_lineage(found.groupBy("anchor", "block").agg(
        F.sum(F.size("starts")).alias("n"), F.first("windows").alias("windows")), "passages")
    whole = kinds.where("n > 1").select("anchor", "block", F.lit(None).cast("array<int>").alias("at"))
    mixed = cut_lineage(kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("_kinds")).where("_kinds > 1").select("anchor"), "passages")
    single = cut_lineage(kinds.join(mixed, "anchor").select(
        "anchor", "block", "n", F.posexplode("windows").alias("at", "window")), "passages")
    again = cut_lineage(single.groupBy("anchor", "window").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"), "passages")
    partly = single.where("n = 1").join(again, ["anchor", "window"]).groupBy("anchor", "block").agg(F.collect_set("at").alias("at"))
    repeated = cut_lineage(whole.union(partly), "passages")
    size = F.size("windows")
    spans = F.when(F.col("at").isNull(), F.transform("starts", lambda s: F.struct(s.alias("a"), (s + size + window - 1).alias("b")))).otherwise(
        F.transform("at", lambda o: F.struct((F.col("starts")[0] + o).alias("a"), (F.col("starts")[0] + o + window).alias("b"))))
    return found.join(repeated, ["anchor", "block"]).select("_id", "_text", spans.alias("spans")).groupBy("_id", "_text").agg(
        F.flatten(F.collect_list("spans")).alias("spans"))


def cut_words(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """The text without the words of ``spans``, its number of words, and how many went.

    White space after a word goes with it, so the words that stay keep their distance.
    """
    if not spans:
        return text, len(text.split()), 0
    words = WORD.findall(text)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, [a for a, _ in spans], 1)
    np.add.at(edges, [b for _, b in spans], -1)
    stay = np.cumsum(edges)[:-1] == 0
    lead = text[:len(text) - sum(map(len, words))]
    return lead + b"".join([w for w, s in zip(words, stay.tolist()) if s]), len(words), int(len(words) - stay.sum())


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with every word cut from the text that a repeated window covers, and the
    columns ``n_words`` (before) and ``n_removed``.

    A window repeats if its word sequence also starts elsewhere, in any document; all its
    places are cut, the first as well. Documents with nothing to cut keep their text
    unchanged, and a null text stays null with no words. Documents left without words stay.
    """
    plain = docs.drop("n_words", "n_removed")
    spans = cut_lineage(repeated_spans(plain, id_col, text_col, window), "passages")
    keyed = plain.withColumns({"_id": F.xxhash64(id_col), "_text": F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))})
    joined = keyed.join(spans, ["_id", "_text"], "left").drop("_id", "_text")
    names = [*plain.columns, "n_words", "n_removed"]
    at = plain.columns.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, words, gone = [], [], []
            for text, found in zip(batch.column(at), batch.column("spans")):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                left, n, removed = cut_words(data, [(s["a"], s["b"]) for s in found.as_py() or []])
                texts.append(left.decode("utf-8", "replace") if text.is_valid else None)
                words.append(n)
                gone.append(removed)
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(words, pa.int64()), pa.array(gone, pa.int64())], names)

    schema = plain.withColumns({text_col: F.col(text_col).cast("string"), "n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    return joined.mapInArrow(cut, schema)
