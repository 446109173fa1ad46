"""Vocabularies and id encoding for token sequences.

A vocabulary is a table ``(token, token_id, n)``; it can hold millions of rows,
so ids come from the distributed ``global_rank`` and encoding is a join (Spark
broadcasts the vocabulary at run time when it is small, and sort-merges it
otherwise). Sequences are exploded with their positions, joined, and put back
together per sequence by sorting the ``(position, id)`` pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loom.operators.ranking import global_rank


def token_positions(df: DataFrame, id_col: str, tokens: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(id, *keep, position, token)``: one row per token with its 0-based position."""
    return df.select(id_col, *keep, F.posexplode(tokens).alias("position", "token"))


def build_vocab(
    positions: DataFrame,
    id_col: str,
    specials: tuple[str, ...] = (),
    ties: str = "first",
    start: int | None = None,
    name: str = "token",
    id_name: str = "token_id",
) -> DataFrame:
    """Specials first (``n = 0``), then tokens by falling count.

    ``ties='first'`` breaks ties by the first occurrence (least ``(id, position)``),
    ``ties='alpha'`` by code point. Ids start after the specials unless ``start`` is given.
    """
    counts = positions.groupBy(F.col("token").alias(name)).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(F.col(id_col), F.col("position"))).alias("_first")
    )
    if ties == "first":
        order = [F.col("n").desc(), F.col("_first").asc(), F.col(name).asc()]
    elif ties == "alpha":
        order = [F.col("n").desc(), F.col(name).asc()]
    else:
        raise ValueError("ties must be 'first' or 'alpha'")
    offset = len(specials) if start is None else start
    ranked = global_rank(counts, order, "_r").select(
        name, (F.col("_r") - 1 + offset).cast("int").alias(id_name), F.col("n").cast("long").alias("n")
    )
    if not specials:
        return ranked
    spark = positions.sparkSession
    head = spark.createDataFrame(
        [(s, i, 0) for i, s in enumerate(specials)], f"{name} string, {id_name} int, n long"
    )
    return head.unionByName(ranked.join(head.select(name), name, "left_anti"))


def encode(
    positions: DataFrame,
    vocab: DataFrame,
    id_col: str,
    keep: tuple[str, ...] = (),
    token: str = "token",
    vocab_token: str = "token",
    vocab_id: str = "token_id",
    unknown: int | None = None,
    out: str = "ids",
) -> DataFrame:
    """Re-assembles ``(id, *keep, out array<int>)`` in position order; unknown tokens get
    ``unknown`` (null when ``None``). Adds ``_unknown`` = the count of tokens not found."""
    lookup = vocab.select(F.col(vocab_token).alias(token), F.col(vocab_id).alias("_id"))
    joined = positions.join(lookup, token, "left")
    found = F.col("_id").isNotNull()
    value = F.col("_id") if unknown is None else F.coalesce(F.col("_id"), F.lit(unknown))
    grouped = joined.groupBy(id_col, *keep).agg(
        F.sort_array(F.collect_list(F.struct(F.col("position"), value.alias("v")))).alias("_pairs"),
        F.count_if(~found).alias("_unknown"),
    )
    return grouped.select(id_col, *keep, F.transform("_pairs", lambda p: p["v"]).alias(out), "_unknown")
