"""Mixing sources to target weights, in DataFrame functions only.

Every source gets a budget of words: its share by weight, but at most a few times its own
size. The part of a budget beyond whole copies of the source is drawn by hash threshold:
documents whose hash lies below it give one copy more. Thresholds come from histograms. The
words of each source are summed by hash bucket, the running sum shows the bucket where the
budget ends, and only that bucket is divided further. So no document is ever sorted, the
same documents are drawn in every run, and a larger budget keeps all that a smaller one drew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loom.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
LEVEL_BITS = 10
LEVELS = 5


def source_targets(totals: DataFrame, weights: tuple[float, ...], most: int) -> DataFrame:
    """Adds ``target`` to a table of ``source`` and ``source_size``, one row per source.

    In order of name, null last, sources weigh ``weights``, repeating. They share the sum of
    all sizes by weight; one that would exceed ``most`` times its size stops there, and the
    rest is shared again. That ends at one common level of words per weight: among the levels
    met when sources are filled up in the order in which they stop, the highest.
    """
    everything = Window.partitionBy()
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    weighed = totals.withColumns({"_weight": F.get(F.array(*[F.lit(float(w)) for w in weights]), turn), "_most": most * F.col("source_size")})
    order = (F.col("_most") / F.col("_weight"), F.col("source"))
    from_here = Window.orderBy(*order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    stopped = F.sum("_most").over(everything) - F.sum("_most").over(from_here)
    level = (F.sum("source_size").over(everything) - stopped) / F.sum("_weight").over(from_here)
    return weighed.withColumn("_level", level).select(
        "source", "source_size", F.least("_most", F.max("_level").over(everything) * F.col("_weight")).cast("double").alias("target"))


def _prefix(level: int) -> Column:
    """The first ``level`` parts of a row's hash."""
    return F.shiftright("_hash", LEVEL_BITS * (LEVELS - level))


def thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """``(source, _limit, _rest, _there)``: the hash at which the documents of a source reach
    ``_rest`` of ``budgets``, the words still missing before it, and the words at that hash."""
    limits = budgets.select("source", F.lit(0).cast("long").alias("_limit"), "_rest")
    for level in range(1, LEVELS + 1):
        of = limits.withColumnRenamed("source", "_of")
        inside = rows.join(of, F.col("source").eqNullSafe(F.col("_of")) & (_prefix(level - 1) == F.col("_limit")))
        buckets = inside.groupBy("source", _prefix(level).alias("_bucket")).agg(F.sum("size").alias("_there"), F.first("_rest").alias("_rest"))
        reached = F.sum("_there").over(Window.partitionBy("source").orderBy("_bucket"))
        ends = buckets.withColumn("_reached", reached).where("_rest < _reached AND _rest >= _reached - _there")
        limits = cut_lineage(ends.select(
            "source", F.col("_bucket").alias("_limit"), (F.col("_rest") - F.col("_reached") + F.col("_there")).alias("_rest"), "_there"), "mixing")
    return limits


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text", seed: int = 0) -> DataFrame:
    """``(id_col, size, source_size, target, taken)``: the words of each document, of its source,
    the words that its source should give, and those that the document gives, repeats counted.

    ``taken // size`` is how often the whole document is used. Only the document at the
    threshold also gives a part, its first ``taken % size`` words, so each source meets its
    target to the word. Rows with equal id and text lie at one hash and give equal parts,
    which can miss the target by less than a word each. A null text has no words. A null
    source is a source of its own. Texts without words take and give nothing.
    """
    size = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long")
    hashed = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col, text_col), 64 - LEVEL_BITS * LEVELS)
    rows = cut_lineage(docs.select(F.col(id_col).alias("_id"), F.col(source_col).alias("source"), size.alias("size"), hashed.alias("_hash")), "mixing")
    totals = cut_lineage(rows.groupBy("source").agg(F.sum("size").alias("source_size")), "mixing")
    words, whole = F.round("target").cast("long"), F.greatest("source_size", F.lit(1))
    budgets = cut_lineage(source_targets(totals, weights, most).withColumns(
        {"_copies": F.floor(words / whole), "_rest": words % whole}), "mixing")
    limits = thresholds(rows.where("size > 0"), budgets).withColumnRenamed("source", "_of")
    known = budgets.drop("_rest").join(limits, F.col("source").eqNullSafe(F.col("_of")), "left").drop("_of").withColumnRenamed("source", "_of")
    more = F.when(F.col("_hash") < F.col("_limit"), F.col("size")).when(
        F.col("_hash") == F.col("_limit"), F.floor(F.col("size") * F.col("_rest") / F.col("_there"))).otherwise(0)
    return rows.join(known, F.col("source").eqNullSafe(F.col("_of"))).select(
        F.col("_id").alias(id_col), "size", "source_size", "target", (F.col("size") * F.col("_copies") + more).cast("long").alias("taken"))
