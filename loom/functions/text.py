"""Column functions for tokenizing and re-assembling text. All run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Runs of characters that are not Unicode letters, digits or underscore.
NON_WORD_RUN = r"[^\p{L}\p{N}_]+"
# Runs of Unicode letters, digits, underscores and apostrophes (review tokens).
REVIEW_TOKEN = r"[\p{L}\p{N}_']+"
# ASCII whitespace: space, tab, newline, carriage return, form feed, vertical tab.
ASCII_SPACE_RUN = r"[ \t\n\r\f\x0B]+"


def space_tokens(line: Column) -> Column:
    """Pieces between single spaces; repeated, leading or trailing spaces give empty tokens."""
    return F.split(line, " ", -1)


def unicode_words(line: Column) -> Column:
    """Lower-cased line split on runs of non-word characters, empty pieces at either end kept."""
    return F.split(F.lower(line), NON_WORD_RUN, -1)


def review_tokens(text: Column) -> Column:
    """Lower-cased runs of letters, digits, underscores and apostrophes."""
    return F.regexp_extract_all(F.lower(text), F.lit(REVIEW_TOKEN), 0)


def clean_tokens(text: Column, stop_words: list[str]) -> Column:
    """Review tokens without the given (lower-case) stop words; repeats are kept."""
    tokens = review_tokens(text)
    return F.filter(tokens, lambda t: ~t.isin(*stop_words)) if stop_words else tokens


def whitespace_items(text: Column) -> Column:
    """Non-empty pieces of ``text`` split on runs of ASCII whitespace."""
    return F.filter(F.split(text, ASCII_SPACE_RUN, -1), lambda x: x != "")


def tagged_items(text: Column) -> Column:
    """``word/TAG`` items as ``array<struct<word, tag>>``; items without a slash are skipped.

    The word is everything before the last slash, the tag everything after it.
    """
    with_slash = F.filter(whitespace_items(text), lambda x: F.instr(x, "/") > 0)

    def item(x: Column) -> Column:
        tag = F.substring_index(x, "/", -1)
        word = F.substring(x, F.lit(1), F.length(x) - F.length(tag) - F.lit(1))
        return F.struct(word.alias("word"), tag.alias("tag"))

    return F.transform(with_slash, item)


def render_tagged(tokens: Column, tags: Column) -> Column:
    """``word/TAG`` items joined by single spaces."""
    return F.array_join(F.zip_with(tokens, tags, lambda w, t: F.concat(w, F.lit("/"), t)), " ")


def pad_truncate(values: Column, length: int, pad) -> Column:
    """Cut to ``length`` or right-pad with ``pad``."""
    padding = F.array_repeat(F.lit(pad), F.lit(length))
    return F.slice(F.concat(values, padding), 1, length)


def with_term_counts(df: DataFrame, tokens: Column, out: str = "terms") -> DataFrame:
    """Adds ``out``: distinct tokens with their counts, sorted by code point, as
    ``array<struct<w string, c long>>``.

    Sorts once and finds run boundaries, so a line of ``n`` tokens costs
    ``O(n log n)`` and never leaves its row. The sorted tokens and the run starts
    are separate columns so the lambdas below read them instead of recomputing them.
    """
    sorted_df = df.withColumn("_tc_s", F.sort_array(tokens))
    s = F.col("_tc_s")
    n = F.size(s)
    with_starts = sorted_df.withColumn(
        "_tc_starts",
        F.filter(
            F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
            lambda i: (n > 0) & ((i == 1) | (F.get(s, i - 1) != F.get(s, i - 2))),
        ),
    )
    starts = F.col("_tc_starts")
    return with_starts.withColumn(
        out,
        F.transform(
            starts,
            lambda i, j: F.struct(
                F.get(s, i - 1).alias("w"),
                (F.coalesce(F.get(starts, j + 1), n + 1) - i).cast("long").alias("c"),
            ),
        ),
    ).drop("_tc_s", "_tc_starts")


def utc_time(text: Column) -> Column:
    """The time that ``text`` names in the form ``2026-03-01T08:05:00Z``, or null."""
    formed = F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"), text)
    return F.try_to_timestamp(formed, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
