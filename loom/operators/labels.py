"""Label maps, class filters and id decoding for labelled tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loom.operators.ranking import global_rank


def map_labels(code: Column, mapping: dict, default=None) -> Column:
    """Looks ``code`` up in a small literal map; ``default`` for codes not in it."""
    table = F.create_map(*[F.lit(x) for pair in mapping.items() for x in pair])
    found = F.try_element_at(table, code)
    return found if default is None else F.coalesce(found, F.lit(default))


def class_subset(df: DataFrame, col: str, labels: list) -> DataFrame:
    """Rows of the given classes."""
    return df.where(F.col(col).isin(*labels))


def drop_empty(df: DataFrame, col: str) -> DataFrame:
    """Rows whose array ``col`` holds at least one element."""
    return df.where(F.size(col) > 0)


def filter_confidence(df: DataFrame, col: str = "confidence", above: float | None = None, at_most: float | None = None) -> DataFrame:
    """Rows whose confidence is ``> above`` and/or ``<= at_most``."""
    out = df
    if above is not None:
        out = out.where(F.col(col) > F.lit(above))
    if at_most is not None:
        out = out.where(F.col(col) <= F.lit(at_most))
    return out


def preview(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """The first ``n`` rows under a stated order (a distributed top-k)."""
    return df.orderBy(*order).limit(n)


def pool_splits(*dfs: DataFrame) -> DataFrame:
    """Concatenates datasets, keeping duplicates."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def distinct_values(*dfs: DataFrame, col: str) -> DataFrame:
    """Sorted distinct non-null values of ``col`` over several tables."""
    pooled = pool_splits(*[df.select(col) for df in dfs])
    return pooled.where(F.col(col).isNotNull()).distinct().orderBy(col)


def label_index(df: DataFrame, col: str, order: str = "frequency", id_col: str | None = None, pos_col: str | None = None) -> DataFrame:
    """Zero-based ids of the distinct values of ``col``.

    ``order`` is ``'frequency'`` (falling count, ties by first appearance when
    ``id_col`` is given, else by value), ``'first'`` (first appearance, by
    ``(id_col, pos_col)``) or ``'alpha'`` (code point order).
    """
    first = F.struct(*[F.col(c) for c in (id_col, pos_col) if c]) if id_col else None
    aggs = [F.count(F.lit(1)).alias("n")] + ([F.min(first).alias("_first")] if first is not None else [])
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(*aggs)
    if order == "frequency":
        keys = [F.col("n").desc()] + ([F.col("_first")] if first is not None else []) + [F.col(col)]
    elif order == "first":
        if first is None:
            raise ValueError("order='first' needs id_col")
        keys = [F.col("_first"), F.col(col)]
    elif order == "alpha":
        keys = [F.col(col)]
    else:
        raise ValueError("order must be 'frequency', 'first' or 'alpha'")
    ranked = global_rank(counts, keys, "_r")
    return ranked.select(col, (F.col("_r") - 1).cast("int").alias("label_id"), "n")


def decode_ids(df: DataFrame, id_col: str, ids: str, index: DataFrame, index_id: str, index_name: str, out: str, ignore: int = -100) -> DataFrame:
    """``(id_col, position, id, out)``: each id of the array ``ids`` with its name from
    ``index``; ignored positions (padding) are dropped."""
    rows = df.select(id_col, F.posexplode(ids).alias("position", "_id")).where(F.col("_id") != ignore)
    names = index.select(F.col(index_id).alias("_id"), F.col(index_name).alias(out))
    return rows.join(names, "_id", "left").select(id_col, "position", F.col("_id").alias("id"), out)


def align_labels(word_ids: Column, word_labels: Column, ignore: int = -100) -> Column:
    """Every subword takes its word's label; special and padding positions (null or
    negative word ids) take ``ignore``."""
    return F.transform(
        word_ids,
        lambda w: F.when(w.isNull() | (w < 0), F.lit(ignore)).otherwise(F.coalesce(F.get(word_labels, w), F.lit(ignore))),
    )
