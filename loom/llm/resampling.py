"""Importance resampling: drawing the documents that look most like a target text collection.

Runs of one and two words are hashed into buckets. A bucket's gain is the logarithm of how
much more frequent it is in the target than in the corpus, and a document weighs the mean
gain of its runs. Adding Gumbel noise to the weights and taking the highest sums draws
documents without replacement, with chances by weight.

The cutoff is found without sorting the corpus. A quantile sketch gives two scores that
should enclose it. Exact counts of the rows above and inside tell whether they do; if not,
the bracket is widened. Only the rows inside the bracket are sorted to find the last one drawn.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loom.llm.licenses import TO_WORDS
from loom.operators.ranking import global_rank
from loom.session import cut_lineage

BUCKETS = 10_000
SCALE = 1000
BRACKET = 0.005  # first guess of how far the sketch may be off, as a share of the rows
LEAST_WORDS = 20


def run_buckets(text: bytes) -> np.ndarray:
    """The buckets of all words and of all pairs of neighbouring words, joined by a space."""
    words = text.translate(TO_WORDS).split()
    single = list(map(crc32, words))
    pairs = map(crc32, [b" " + w for w in words[1:]], single)
    return np.fromiter(chain(single, pairs), np.int64, max(0, 2 * len(words) - 1)) % BUCKETS


def _as_bytes(text_col: str) -> Column:
    return F.coalesce(F.col(text_col), F.lit("")).cast("binary")


def bucket_counts(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many runs of all texts fall into each bucket, summed inside tasks and then by Spark."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(run_buckets(text.as_py()), minlength=BUCKETS)
        used = total.nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    table = texts.select(_as_bytes(text_col)).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[table.column("bucket").to_numpy()] = table.column("n").to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's smoothed frequencies, rounded down."""
    of_corpus, of_target = (int(c.sum()) + BUCKETS for c in (corpus, target))
    return np.array([math.floor(SCALE * math.log((t + 1) * of_corpus / ((s + 1) * of_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, text_col: str = "text") -> DataFrame:
    """``docs``, with ``n_features`` and ``weight`` in place of the text."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)
    rows = docs.select(*[c for c in docs.columns if c != text_col], _as_bytes(text_col).alias("_bytes"))
    schema = rows.drop("_bytes").withColumns({"n_features": F.lit(0).cast("long"), "weight": F.lit(0).cast("long")}).schema

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [run_buckets(t.as_py()) for t in batch.column(batch.num_columns - 1)]
            weights = [int(shared.value[r].sum()) // max(1, len(r)) for r in runs]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(map(len, runs), pa.int64()), pa.array(weights, pa.int64())], schema.names)

    return rows.mapInArrow(of, schema)


def gumbel_noise(key: Column) -> Column:
    """Thousandths of a Gumbel-distributed number that the text ``key`` decides, rounded down."""
    uniform = (F.conv(F.substring(F.sha2(key.cast("binary"), 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-SCALE * F.log(-F.log(uniform)))


def score_bracket(rows: DataFrame, take: int, total: int, width: float = BRACKET) -> tuple[int, int, int]:
    """``(low, high, above)``: scores that enclose the ``take``-th highest of ``total``, and how
    many rows lie above ``high``."""
    share = 1 - take / total
    while True:
        low, high = rows.agg(F.percentile_approx("score", [max(0.0, share - width), min(1.0, share + width)], round(2 / BRACKET))).first()[0]
        above, reached = rows.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score") >= low)).first()
        if above < take <= reached:
            return low, high, above
        width *= 4


def draw_highest(rows: DataFrame, eligible: Column, percent: int, ties: list[Column]) -> DataFrame:
    """Adds ``rank``: 1, 2, 3, ... for the ``percent`` of the eligible rows, rounded down, with the
    highest ``score``, ties in the order of ``ties``; null for others. ``rows`` is a stored table."""
    able, unranked = rows.where(eligible), F.lit(None).cast("long").alias("rank")
    total = able.count()
    take = total * percent // 100
    if not take:
        return rows.select("*", unranked)
    low, high, above = score_bracket(able, take, total)
    order = [F.desc("score"), *ties]
    inside = global_rank(able.where(F.col("score").between(low, high)), order).withColumn("rank", F.col("rank") + above)
    drawn = inside.withColumn("rank", F.when(F.col("rank") <= take, F.col("rank")))
    certain = global_rank(able.where(F.col("score") > high), order)
    rest = rows.where(~F.coalesce(eligible, F.lit(False)) | (F.col("score") < low)).select("*", unranked)
    return certain.unionByName(drawn).unionByName(rest)


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7, id_col: str = "doc_id", text_col: str = "text",
             target_col: str = "text") -> DataFrame:
    """``(id_col, n_features, weight, score, rank)`` for every document. ``rank`` numbers the drawn
    ones, ``percent`` of those with at least ``LEAST_WORDS`` words, from the highest score down.

    Ties go to the smaller id, a missing id last, then to the smaller hash of the text; of
    equal rows as many are drawn as there is room for. A null text is an empty one, with weight
    zero. Without target texts all buckets are judged by the corpus alone.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, target_col))
    keyed = docs.select(F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_mark"), F.col(text_col).alias("_text"))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("_id").cast("string"), F.lit("")))
    rows = cut_lineage(weigh(keyed, gains, "_text").withColumn("score", F.col("weight") + gumbel_noise(key)), "resampling")
    drawn = draw_highest(rows, F.col("n_features") >= 2 * LEAST_WORDS - 1, percent, [F.asc_nulls_last("_id"), F.asc("_mark")])
    return drawn.select(F.col("_id").alias(id_col), "n_features", "weight", "score", "rank")
