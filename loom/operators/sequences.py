"""Tagging whole sentences with a hidden Markov model.

The model counts how often words bear tags and tags follow each other, each count plus one. A
sentence takes the tag sequence of highest probability, found by the Viterbi recursion.
Counts by word stay a table that is joined to the words of a sentence, so the vocabulary may
outgrow any machine; only the counts by pairs of tags are sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START = -1


def likeliest_path(words: np.ndarray, moves: np.ndarray, first: np.ndarray) -> tuple[list[int], float]:
    """The best states and their log-probability. ``words`` has a row per item and a column per
    state, ``moves`` a row per previous state."""
    best, came = first + words[0], []
    for item in words[1:]:
        through = best[:, None] + moves
        came.append(through.argmax(axis=0))
        best = through.max(axis=0) + item
    path = [int(best.argmax())]
    for previous in reversed(came):
        path.append(int(previous[path[-1]]))
    return path[::-1], float(best.max())


def tag_sequences(train: DataFrame, sentences: DataFrame, id_col: str = "sent_id") -> DataFrame:
    """``(id_col, tokens, tags, pred_tags, log_probability)`` for ``sentences``, by a model of
    ``train``; both have ``tokens`` and ``tags`` arrays. Sentences without items drop out, and all
    do if no tag was learned."""
    items = train.select(F.explode(F.arrays_zip("tokens", "tags")).alias("i")).select(F.col("i.tokens").alias("word"), F.col("i.tags").alias("tag"))
    tags = [r.tag for r in items.select("tag").distinct().orderBy("tag").collect()]
    if not tags:
        return sentences.select(id_col, "tokens", "tags", F.col("tags").alias("pred_tags"), F.lit(0.0).alias("log_probability")).limit(0)
    known, size = F.array(*[F.lit(t) for t in tags]), len(tags)
    at = lambda tag: (F.array_position(known, tag) - 1).cast("int")
    steps = F.transform("tags", lambda t, i: F.struct(F.when(i == 0, START).otherwise(at(F.get("tags", i - 1))).alias("left"), at(t).alias("right")))
    pairs = np.ones((size + 1, size))
    for r in train.select(F.explode(steps).alias("s")).groupBy("s.left", "s.right").count().collect():
        pairs[r["left"], r["right"]] += r["count"]
    moves = np.log(pairs / pairs.sum(axis=1, keepdims=True))

    counts = items.groupBy("word", at(F.col("tag")).alias("tag")).count()
    by_word = counts.groupBy("word").agg(F.collect_list(F.struct("tag", "count")).alias("seen"))
    totals = np.zeros(size)
    for r in counts.groupBy("tag").agg(F.sum("count").alias("n")).collect():
        totals[r.tag] = r.n
    vocabulary = by_word.count() + 1
    placed = sentences.select(id_col, F.posexplode(F.arrays_zip("tokens", "tags")).alias("at", "i")).select(
        id_col, "at", F.col("i.tokens").alias("word"), F.col("i.tags").alias("tag")).join(by_word, "word", "left")
    whole = placed.groupBy(id_col).agg(F.sort_array(F.collect_list(F.struct("at", "word", "tag", "seen"))).alias("items")).select(
        id_col, F.col("items.word").alias("tokens"), F.col("items.tag").alias("tags"), F.col("items.seen").alias("seen"))
    schema = whole.drop("seen").withColumns({"pred_tags": F.col("tags"), "log_probability": F.lit(0.0)}).schema

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for sentence in batch.column("seen"):
                words = np.ones((len(sentence), size))
                for row, seen in zip(words, sentence.as_py()):
                    for s in seen or []:
                        row[s["tag"]] += s["count"]
                found.append(likeliest_path(np.log(words / (totals + vocabulary)), moves[:-1], moves[START]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array([[tags[i] for i in path] for path, _ in found], pa.list_(pa.string())),
                                              pa.array([value for _, value in found], pa.float64())], schema.names)

    return whole.mapInArrow(solve, schema)
