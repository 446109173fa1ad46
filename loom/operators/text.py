"""Word counts and word co-occurrence counts over lines of text.

Co-occurrence is quadratic in the number of distinct words of a line, so each
line is first reduced to its distinct words with their counts (inside the row):
two different words ``x < y`` add ``c_x * c_y`` pairs and a repeated word adds
``c (c - 1) / 2`` self-pairs. Each word of a line then emits only its pairs with
the later words, so no row ever holds all of a line's pairs, and the final
``groupBy`` combines pairs map-side before they are shuffled. Lines are spread over all
tasks first: they are far smaller than their pairs, and a small file may be a single split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loom.functions.text import space_tokens, unicode_words, with_term_counts


def word_count(lines: DataFrame, line_col: str = "line", tokenizer=space_tokens) -> DataFrame:
    """``(word, n)`` over every token of every line (all rows count)."""
    return (
        lines.select(F.explode(tokenizer(F.col(line_col))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def word_cooccurrence(lines: DataFrame, line_col: str = "line", tokenizer=unicode_words) -> DataFrame:
    """``(word1, word2, n)`` with ``word1 <= word2``: pairs of token positions in the same line."""
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = lines.select(F.col(line_col).alias("_line")).repartition(tasks)
    terms = with_term_counts(spread.select(tokenizer(F.col("_line")).alias("_tokens")), F.col("_tokens"))
    # posexplode_outer: a plain explode makes Spark add a size(terms) > 0 filter and
    # push it below the projections, recomputing the sort inside every lambda call.
    per_term = terms.select("terms", F.posexplode_outer("terms").alias("i", "t"))
    k = F.size("terms")
    later = F.slice(F.col("terms"), F.col("i") + 2, F.greatest(k - F.col("i") - 1, F.lit(0)))
    # Pairs of a term with each later term: a plain explode, so the product below is
    # ordinary generated code rather than a lambda per element.
    cross = per_term.select("t", F.explode_outer(later).alias("u")).where(F.col("u").isNotNull()).select(
        F.col("t.w").alias("word1"), F.col("u.w").alias("word2"), (F.col("t.c") * F.col("u.c")).alias("n")
    )
    self_pairs = per_term.where(F.col("t.c") >= 2).select(
        F.col("t.w").alias("word1"),
        F.col("t.w").alias("word2"),
        (F.col("t.c") * (F.col("t.c") - 1) / 2).cast("long").alias("n"),
    )
    pairs = cross.unionByName(self_pairs)
    return pairs.groupBy("word1", "word2").agg(F.sum("n").cast("long").alias("n"))


def top_pairs(pairs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent pairs (ties by word1, word2) with ``rank`` 1..k.

    ``orderBy`` + ``limit`` plans as a distributed top-k; only the ``k`` survivors
    meet in one task to be numbered.
    """
    order = [F.col("n").desc(), F.col("word1").asc(), F.col("word2").asc()]
    top = pairs.orderBy(*order).limit(k)
    return top.select("word1", "word2", "n", F.row_number().over(Window.orderBy(*order)).alias("rank"))
