"""Word counts, co-occurrence and JSON feed jobs over line tables.

``corpus_lines`` and ``json_records`` hold one text line per row with its file
and line number. The ``*_SQL`` constants give the same results in DuckDB SQL.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.functions.text import unicode_words, utc_time
from loom.operators import text as T
from loom.session import cut_lineage, read_table, work_dir
from loom.sources.json_lines import extract_fields, print_schema_tree, rejected_records, schema_inventory
from loom.sources.sinks import write_lines


def corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space-separated tokens of every line, case and punctuation kept; also written as
    text, one ``{"word": ..., "n": ...}`` line per word (escaped, so any token survives)."""
    counts = T.word_count(corpus_lines(spark, data_dir))
    path = os.path.join(work_dir(spark, "word_count"), "counts")
    write_lines(counts.select(F.to_json(F.struct("word", "n")).alias("line")), path)
    return spark.read.schema("word string, n long").json(path)


def word_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of word pairs over all pairs of token positions in each line."""
    return T.word_cooccurrence(corpus_lines(spark, data_dir))


def cooccurrence_top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent co-occurring word pairs, ranked."""
    return T.top_pairs(T.word_cooccurrence(corpus_lines(spark, data_dir)), 20)


def cooccurrence_pmi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pointwise mutual information of every co-occurring word pair: how much more often
    the two share a line than their own frequencies explain."""
    lines = corpus_lines(spark, data_dir)
    pairs = cut_lineage(T.word_cooccurrence(lines), "cooccurrence_pmi")
    words = cut_lineage(T.word_count(lines, tokenizer=unicode_words), "cooccurrence_pmi")
    total = lambda counts: counts.agg(F.sum("n").cast("double")).scalar()
    counted = pairs.join(words.select(F.col("word").alias("word1"), F.col("n").alias("count1")), "word1").join(
        words.select(F.col("word").alias("word2"), F.col("n").alias("count2")), "word2")
    orders = F.when(F.col("word1") == F.col("word2"), 1.0).otherwise(2.0)
    expected = orders * (F.col("count1") / total(words)) * (F.col("count2") / total(words))
    return counted.select("word1", "word2", "n", "count1", "count2", F.log2(F.col("n") / total(pairs) / expected).alias("pmi"))


def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "json_records")


def json_text_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(file, line_no, text)`` per record line, after printing the inferred schema."""
    lines = json_records(spark, data_dir)
    print_schema_tree(schema_inventory(lines))
    texts = extract_fields(lines, ["text"], ["file", "line_no"]).select("file", "line_no", "text.text")
    path = os.path.join(work_dir(spark, "json_text_extract"), "text")
    write_lines(texts.select(F.to_json(F.struct("file", "line_no", "text")).alias("line")), path)
    return spark.read.schema("file string, line_no long, text string").json(path)


def json_schema_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field path of the feed with its type merged over records."""
    return schema_inventory(json_records(spark, data_dir))


def json_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the feed that gives no record, with the reason, for inspecting what the
    other feed jobs leave out."""
    return rejected_records(json_records(spark, data_dir).select("file", "line_no", "line"))


def feed_word_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of the feed's texts per day of creation, with their share of the day's words.

    A record that was delivered again counts once; records without a text or without a
    valid time of creation are left out.
    """
    records = extract_fields(json_records(spark, data_dir).select("line").distinct(), ["text", "created_at"], [])
    created = F.col("created_at.text")
    dated = records.where("text.kind = 'string' AND created_at.kind = 'string'").select(
        F.substring(F.when(utc_time(created).isNotNull(), created), 1, 10).cast("date").alias("day"),
        F.explode(F.regexp_extract_all(F.lower("text.text"), F.lit(r"[\p{L}\p{N}_]+"), F.lit(0))).alias("word"))
    counts = dated.where("day IS NOT NULL").groupBy("day", "word").agg(F.count(F.lit(1)).alias("n"))
    counts = cut_lineage(counts, "feed_word_trends")
    days = counts.groupBy("day").agg(F.sum("n").alias("_all"))
    return counts.join(days, "day").select("day", "word", "n", (F.col("n") / F.col("_all")).alias("share"))


# ------------------------------------------------------------------ oracle SQL

WORD_COUNT_SQL = """
SELECT word, count(*) AS n
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM corpus_lines)
GROUP BY word
"""

_POSITIONS_SQL = r"""
WITH l AS (
  SELECT row_number() OVER () AS id, string_split_regex(lower(line), '[^\p{L}\p{N}_]+') AS toks FROM corpus_lines),
t AS (SELECT id, unnest(toks) AS w, unnest(generate_series(1, len(toks))) AS pos FROM l),
tc AS (SELECT id, w, count(*) AS c FROM t GROUP BY id, w),
pairs AS (
  SELECT a.w AS word1, b.w AS word2,
         sum(CASE WHEN a.w = b.w THEN a.c * (a.c - 1) // 2 ELSE a.c * b.c END)::BIGINT AS n
  FROM tc a JOIN tc b ON a.id = b.id AND a.w <= b.w
  GROUP BY 1, 2 HAVING sum(CASE WHEN a.w = b.w THEN a.c * (a.c - 1) // 2 ELSE a.c * b.c END) > 0)
"""

WORD_COOCCURRENCE_SQL = _POSITIONS_SQL + "SELECT word1, word2, n FROM pairs"

COOCCURRENCE_TOP_PAIRS_SQL = _POSITIONS_SQL + """
SELECT word1, word2, n, CAST(row_number() OVER (ORDER BY n DESC, word1, word2) AS INTEGER) AS rank
FROM pairs ORDER BY n DESC, word1, word2 LIMIT 20
"""

COOCCURRENCE_PMI_SQL = _POSITIONS_SQL + """,
c AS (SELECT w, count(*) AS n FROM t GROUP BY w)
SELECT word1, word2, p.n, c1.n AS count1, c2.n AS count2,
       log2((p.n / (SELECT sum(n) FROM pairs))
            / ((CASE WHEN word1 = word2 THEN 1 ELSE 2 END) * c1.n::DOUBLE * c2.n::DOUBLE / (SELECT sum(n)::DOUBLE ^ 2 FROM c))) AS pmi
FROM pairs p JOIN c c1 ON c1.w = word1 JOIN c c2 ON c2.w = word2
"""

FEED_WORD_TRENDS_SQL = r"""
WITH records AS (
  SELECT DISTINCT line FROM json_records WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
dated AS (
  SELECT CAST(try_strptime(json_extract_string(line, '$.created_at'), '%Y-%m-%dT%H:%M:%SZ') AS DATE) AS day,
         json_extract_string(line, '$.text') AS text
  FROM records
  WHERE json_type(line, '$.text') = 'VARCHAR' AND json_type(line, '$.created_at') = 'VARCHAR'
    AND regexp_full_match(json_extract_string(line, '$.created_at'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')),
words AS (SELECT day, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+')) AS word FROM dated WHERE day IS NOT NULL),
counts AS (SELECT day, word, count(*) AS n FROM words GROUP BY day, word)
SELECT day, word, n, n / sum(n) OVER (PARTITION BY day) AS share FROM counts
"""

JSON_TEXT_EXTRACT_SQL = """
SELECT file, line_no, json_extract_string(line, '$.text') AS text
FROM json_records
WHERE json_valid(line) AND json_type(line) = 'OBJECT'
"""
