"""Vector compression by product codes, whose codebooks are fitted with ball k-means.

Vectors are cut into equal parts, and each part is replaced by the index of the nearest entry
in a codebook for its position. Codebooks are refined in rounds: assign every part to its
nearest entry, then move each entry to the mean of its parts.

The parts of an entry form a ball around it. Another entry can take a part over only if it is
no farther from this entry than twice the part's distance, so the ball's radius tells which
entries are neighbours at all. Parts in the core of the ball, nearer than half the way to the
closest neighbour, stay without any comparison. The others lie in rings, each of which adds
one neighbour to the candidates. All of it is whole-number arithmetic, so results are exact.

A part starts from the entry stored with it. Codes are stored again after the first rounds, in
which most parts move; for later rounds they stay a good start, and no table is written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loom.session import cut_lineage

PARTS = 8
ENTRIES = 16
ROUNDS = 6
STORED_ROUNDS = (1, 3)
#: Components at or beyond this size could overflow a squared distance.
LIMIT = 1 << 28


def nearest_entries(parts: np.ndarray, entries: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, ties to the lower index, and its squared distance.
    ``start`` holds any entry for each part; the nearer it is, the less is compared."""
    between = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
    found, least = start.copy(), ((parts - entries[start]) ** 2).sum(axis=1)
    for own in np.unique(start):
        ball = np.flatnonzero(start == own)
        reach = 4 * least[ball]
        for other in np.argsort(between[own], kind="stable"):
            if between[own, other] > reach.max():
                break
            ring = ball[reach >= between[own, other]]
            gaps = ((parts[ring] - entries[other]) ** 2).sum(axis=1)
            nearer = (gaps < least[ring]) | (gaps == least[ring]) & (other < found[ring])
            found[ring[nearer]], least[ring[nearer]] = other, gaps[nearer]
    return found, least


def _assign(batch: pa.RecordBatch, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut vectors, their codes and their squared distances, from the last two columns of a batch."""
    positions, _, width = books.shape
    lists, codes = batch.columns[-2:]
    sizes = np.diff(lists.offsets.to_numpy())
    vectors = np.zeros((len(sizes), positions * width), np.int64)
    vectors[np.arange(positions * width) < sizes[:, None]] = lists.flatten().to_numpy()
    parts = vectors.reshape(-1, positions, width)
    start = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(-1, positions).astype(np.int64)
    pairs = [nearest_entries(parts[:, p], books[p], start[:, p]) for p in range(positions)]
    return parts, np.stack([f for f, _ in pairs], axis=1), np.stack([d for _, d in pairs], axis=1)


def _with_codes(table: DataFrame, books: np.ndarray) -> DataFrame:
    """``table`` with the codes of ``books`` and ``error``, the sum of squared distances, for its old codes."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, codes, gaps = _assign(batch, books)
            stored = pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], stored, pa.array(gaps.sum(axis=1))], [*batch.schema.names, "error"])

    return table.mapInArrow(of, table.withColumn("error", F.lit(0).cast("long")).schema)


def _moved(table: DataFrame, books: np.ndarray) -> np.ndarray:
    """``books`` with each entry at the mean, rounded down, of the parts nearest to it. Tasks
    send one sum for each component of an entry; an entry without parts stays."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            parts, codes, _ = _assign(batch, books)
            for p in range(len(books)):
                np.add.at(totals[p], codes[:, p], parts[:, p])
                counts[p] += np.bincount(codes[:, p], minlength=books.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(books.size)), pa.array(totals.ravel()), pa.array(np.repeat(
            counts.ravel(), books.shape[2]))], ["at", "total", "n"])

    found = table.mapInArrow(sums, "at long, total long, n long").groupBy("at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow()
    at, total, n = (found.column(c).to_numpy() for c in ("at", "total", "n"))
    moved = books.copy().ravel()
    moved[at[n > 0]] = total[n > 0] // n[n > 0]
    return moved.reshape(books.shape)


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "vector", parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with ``codes`` (binary, one byte per part) and ``error`` instead of the vector, and
    the codebooks as an array of position, entry and component. Columns of these names are replaced.

    Vectors are arrays of whole numbers. The first entries are the parts of the vectors with
    the smallest ids, missing ids last and equal ids by vector. Null vectors and those that
    hold a null or a component of ``LIMIT`` or more drop out. Lengths that differ or don't
    divide by ``parts`` count as filled up with zeros. With fewer vectors than ``entries``
    codebooks are shorter; without any they are empty.
    """
    sound = F.col(vector_col).isNotNull() & F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < LIMIT))
    names = [c for c in vectors.columns if c not in (vector_col, "codes", "error")]
    table = cut_lineage(vectors.where(sound).select(
        F.struct(*names).alias("row"), F.col(vector_col).cast("array<long>").alias("vector"), F.lit(bytes(parts)).alias("codes")), "codes")
    longest = table.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-longest // parts))
    first = table.orderBy(F.asc_nulls_last(F.col("row")[id_col]), "vector").limit(entries).select("vector").collect()
    filled = [r.vector + [0] * (parts * width - len(r.vector)) for r in first]
    books = np.array(filled, np.int64).reshape(-1, parts, width).transpose(1, 0, 2).copy()
    for number in range(rounds if first else 0):
        if number in STORED_ROUNDS:
            table = cut_lineage(_with_codes(table, books).drop("error"), "codes")
        books = _moved(table, books)
    return _with_codes(table, books).select("row.*", "codes", "error"), books
