"""Exact top-k search by inner product, as a join over Voronoi cells.

Queries and data are grouped by their nearest pivot, of which there are more the more queries there
are. A query lies within the radius r of its cell around the pivot p, and a vector within the
radius R of its group around g, so every score between the two lies within
``|p| R + r (|g| + R)`` of ``p . g``. These summaries tell which groups a cell needs at all.

Among them, the score of a vector x lies within ``r |x|`` of ``p . x``. One pass finds, for every
cell, k + 1 ids of the highest lower bound; the last of these bounds is a score that each of its
queries will reach. The next pass sends a vector only to cells where its upper bound reaches that
score. There, blocks of queries and vectors are multiplied, and the best of all blocks remain.

Blocks have a bounded size and a cell is spread over as many parts as its groups need, so
neither a full cell nor one very common vector burdens a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from loom.session import cut_lineage

PIVOTS = 8  # at least; otherwise one for every block of queries
MOST_PIVOTS = 2048  # every task holds all pivots
QUERY_BLOCK = 512
DATA_BLOCK = 2048
PART_ROWS = 16384
BLOCK = "dim int, cell int, part int, ids binary, vectors binary"


def _matrices(ids: pa.Array, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and a matrix for every vector length in a batch."""
    sizes = np.diff(vectors.offsets.to_numpy())
    for dim in np.unique(sizes):
        at = np.flatnonzero(sizes == dim)
        own = vectors.take(pa.array(at))
        yield ids.to_numpy(zero_copy_only=False)[at], own.flatten().to_numpy(zero_copy_only=False).reshape(len(at), dim)


def _block(dim: int, cell: int, part: int, ids: np.ndarray, vectors: np.ndarray) -> dict:
    order = np.argsort(ids, kind="stable")
    return dict(dim=dim, cell=cell, part=part, ids=ids[order].astype(np.int64).tobytes(), vectors=vectors[order].astype(np.float32 if np.abs(
        vectors).max(initial=0) < 1 << 24 else np.float64).tobytes())


def _unblock(ids: bytes, vectors: bytes, dim: int) -> tuple[np.ndarray, np.ndarray]:
    names = np.frombuffer(ids, np.int64)
    kind = np.float32 if len(vectors) == 4 * dim * len(names) else np.float64
    return names, np.frombuffer(vectors, kind).reshape(len(names), dim).astype(np.float64)


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the ``k`` highest whole-number scores of each row, ties to the first column."""
    width = scores.shape[1]
    if np.abs(scores).max(initial=0) >= 2.0**62 / width:
        return np.argsort(-scores, axis=1, kind="stable")[:, :k]
    keys = scores.astype(np.int64) * width + np.arange(width)[::-1]
    return np.argpartition(keys, width - k, axis=1)[:, width - k:] if k < width else np.broadcast_to(np.arange(width), scores.shape)


def _highest(lows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest of ``lows`` with different ids."""
    order = np.argsort(-lows, kind="stable")
    _, first = np.unique(ids[order], return_index=True)
    kept = order[np.sort(first)[:k]]
    return lows[kept], ids[kept]


def _nearest(matrix: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of every row, and the distance to it."""
    cells = ((centres**2).sum(axis=1) - 2 * (matrix @ centres.T)).argmin(axis=1)
    return cells, np.linalg.norm(matrix - centres[cells], axis=1)


def _needed(groups: list[Row], radius: dict[tuple[int, int], float], centres: Callable[[int], np.ndarray],
            k: int) -> tuple[dict[tuple[int, int], np.ndarray], dict[tuple[int, int], int]]:
    """From summaries alone: the cells that need each group of data, and the parts of each cell.

    A group is needed if its highest possible score reaches one that k + 1 ids are sure to have.
    """
    near: dict[tuple[int, int], list[int]] = {}
    parts = {}
    for dim in {g.dim for g in groups}:
        own = [g for g in groups if g.dim == dim]
        at, wide, ids, n = (np.array([g[c] for g in own]) for c in ("cell", "radius", "ids", "n"))
        middle, norms = centres(dim)[at], np.linalg.norm(centres(dim), axis=1)
        for cell in [c for d, c in radius if d == dim]:
            reach = (norms[cell] * wide + radius[dim, cell] * (norms[at] + wide)) * (1 + 1e-9) + 1e-3
            score = middle @ centres(dim)[cell]
            order = np.argsort(reach - score, kind="stable")
            enough = np.flatnonzero(np.cumsum(ids[order]) > k)
            sure = (score - reach)[order[enough[0]]] if len(enough) else -np.inf
            needed = score + reach >= sure
            parts[dim, cell] = -(-int(n[needed].sum()) // PART_ROWS)
            for group in at[needed].tolist():
                near.setdefault((dim, group), []).append(cell)
    return {group: np.array(cells) for group, cells in near.items()}, parts


def top_k(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """``(query_id, rank, id_col, score)``: for each row where ``is_query`` holds, the ``k`` other
    rows of highest inner product, ties to the smaller id; all, if there are fewer.

    Vectors hold whole numbers as doubles, and scores are exact below 2^53. Rows with a null
    id, a null vector or a component that is null or not finite take no part. Only vectors of
    one length are compared. Rows that share the query's id count as the query itself; of
    several query rows with one id, that with the smallest vector asks.
    """
    sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = cut_lineage(vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & sound).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("query")), "neighbours")
    queries = rows.where("query").groupBy("id").agg(F.min("vector").alias("vector"))
    wanted = min(MOST_PIVOTS, max(PIVOTS, queries.count() // QUERY_BLOCK))
    sample = queries.orderBy(F.xxhash64("id"), "id").limit(wanted).select("vector").collect()
    pivots: dict[int, np.ndarray] = {}
    for dim in {len(r.vector) for r in sample}:
        pivots[dim] = np.array([r.vector for r in sample if len(r.vector) == dim]).reshape(-1, dim)

    def centres(dim: int) -> np.ndarray:
        return pivots.get(dim, np.zeros((1, dim)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, matrix in _matrices(batch.column(0), batch.column(1)):
                dim = matrix.shape[1]
                cells, gaps = _nearest(matrix, centres(dim))
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids), pa.array(np.full(len(ids), dim, np.int32)), pa.array(cells.astype(np.int32)), pa.array(gaps),
                    pa.ListArray.from_arrays(np.arange(len(ids) + 1, dtype=np.int32) * dim, matrix.ravel())], ["id", "dim", "cell", "gap", "vector"])

    cells = "id long, dim int, cell int, gap double, vector array<double>"
    grouped = cut_lineage(queries.select("id", "vector").mapInArrow(assign, cells), "neighbours")
    data = cut_lineage(rows.select("id", "vector").mapInArrow(assign, cells).repartitionByRange("dim", "cell", "id").sortWithinPartitions(
        "dim", "cell"), "neighbours")
    radius = {(r.dim, r.cell): r.radius for r in grouped.groupBy("dim", "cell").agg(F.max("gap").alias("radius")).collect()}
    groups = data.groupBy("dim", "cell", "id").agg(F.max("gap").alias("gap"), F.count(F.lit(1)).alias("n")).groupBy("dim", "cell").agg(
        F.max("gap").alias("radius"), F.count(F.lit(1)).alias("ids"), F.sum("n").alias("n")).collect()
    near, parts = _needed(groups, radius, centres, k)

    def bounds(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Per cell that needs a group of the batch: middle and reach of the scores of its vectors."""
        dims, own = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("dim", "cell"))
        cuts = np.flatnonzero((np.diff(dims, prepend=-1) != 0) | (np.diff(own, prepend=-1) != 0))
        for start, end in zip(cuts, [*cuts[1:], len(own)]):
            dim, needing = int(dims[start]), near.get((int(dims[start]), int(own[start])), ())
            part = batch.slice(start, end - start)
            for ids, matrix in _matrices(part.column("id"), part.column("vector")) if len(needing) else ():
                norms, middles = np.linalg.norm(matrix, axis=1), centres(dim)[needing] @ matrix.T
                for cell, middle in zip(needing.tolist(), middles):
                    yield dim, cell, ids, matrix, middle, norms * radius[dim, cell] * (1 + 1e-9) + 1e-3

    def reached(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for dim, cell, ids, _, middle, reach in bounds(batch):
                lows, names = best.get((dim, cell), (np.empty(0), np.empty(0, np.int64)))
                low = middle - reach
                better = low > (lows[-1] if len(lows) > k else -np.inf)
                if better.any():
                    best[dim, cell] = _highest(np.concatenate([lows, low[better]]), np.concatenate([names, ids[better]]), k + 1)
        for (dim, cell), (lows, names) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array([dim] * len(lows), pa.int32()), pa.array([cell] * len(lows), pa.int32()), pa.array(names),
                                              pa.array(lows)], ["dim", "cell", "id", "low"])

    lows = data.mapInArrow(reached, "dim int, cell int, id long, low double").groupBy("dim", "cell", "id").agg(
        F.max("low").alias("low")).groupBy("dim", "cell").agg(F.get(F.sort_array(F.collect_list("low"), asc=False), F.lit(k)).alias("low")).collect()
    least = {(r.dim, r.cell): r.low for r in lows if r.low is not None}

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, cell, ids, matrix, middle, reach in bounds(batch):
                kept = np.flatnonzero(middle + reach >= least.get((dim, cell), -np.inf))
                for own in [kept[i:i + DATA_BLOCK] for i in range(0, len(kept), DATA_BLOCK)]:
                    yield pa.RecordBatch.from_pylist([_block(dim, cell, int(ids[own[0]]) // 7 % parts[dim, cell], ids[own], matrix[own])], arrow)

    arrow = pa.schema([("dim", pa.int32()), ("cell", pa.int32()), ("part", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary())])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims, cells = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("dim", "cell"))
            for dim, cell in sorted(set(zip(dims.tolist(), cells.tolist()))):
                own = batch.take(pa.array(np.flatnonzero((dims == dim) & (cells == cell))))
                for ids, matrix in _matrices(own.column("id"), own.column("vector")):
                    for i in range(0, len(ids), QUERY_BLOCK):
                        yield pa.RecordBatch.from_pylist([_block(dim, cell, parts[dim, cell], ids[i:i + QUERY_BLOCK], matrix[i:i + QUERY_BLOCK])], arrow)

    sorted_queries = grouped.repartitionByRange("dim", "cell", "id").sortWithinPartitions("dim", "cell")
    asked = sorted_queries.mapInArrow(gather, BLOCK).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("part") - 1)))
    pairs = data.mapInArrow(replicate, BLOCK).join(asked.withColumnsRenamed({"ids": "query_ids", "vectors": "queries"}), ["dim", "cell", "part"])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                dim, ids, known, query_ids, asked_for = (c[row].as_py() for c in batch.columns)
                names, matrix = _unblock(ids, known, dim)
                query_names, query_matrix = _unblock(query_ids, asked_for, dim)
                scores = query_matrix @ matrix.T
                own = np.searchsorted(names, query_names, "left"), np.searchsorted(names, query_names, "right")
                for query in np.flatnonzero(own[1] > own[0]):
                    scores[query, own[0][query]:own[1][query]] = scores.min() - 1
                best = _best(scores, min(k, len(names)))
                at = np.repeat(np.arange(len(query_names)), best.shape[1])
                found = best.ravel()
                other = names[found] != query_names[at]
                at, found = at[other], found[other]
                yield pa.RecordBatch.from_arrays([pa.array(query_names[at]), pa.array(names[found]), pa.array(scores[at, found].astype(np.int64))],
                                                 ["query_id", id_col, "score"])

    found = pairs.select("dim", "ids", "vectors", "query_ids", "queries").mapInArrow(solve, f"query_id long, `{id_col}` long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", id_col, "score")
