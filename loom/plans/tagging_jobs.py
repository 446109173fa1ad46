"""Part-of-speech data jobs over ``tagged_sentences`` and ``tag_predictions``.

A tagged sentence is ``word/TAG`` items separated by whitespace; items without a
slash are skipped and an item splits at its last slash. Vocabularies are built
from the 'train' split only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loom.functions.pos_rules import raw_tokens, tag_tokens
from loom.functions.text import pad_truncate, render_tagged, tagged_items
from loom.operators import metrics as M
from loom.operators import vocab as V
from loom.operators.subwords import read_vocabulary, subword_encode
from loom.session import cut_lineage, read_table, work_dir

MAX_LEN = 64
PAD, UNK = "<PAD>", "<UNK>"
IGNORE_LABEL = -100


def parsed_sentences(spark: SparkSession, data_dir: str, keep_empty: bool = False) -> DataFrame:
    """``(sent_id, split, tokens, tags)`` from the tagged text."""
    raw = read_table(spark, data_dir, "tagged_sentences")
    items = raw.select("sent_id", "split", tagged_items(F.col("tagged")).alias("_items"))
    parsed = items.select(
        "sent_id",
        "split",
        F.transform("_items", lambda x: x["word"]).alias("tokens"),
        F.transform("_items", lambda x: x["tag"]).alias("tags"),
    )
    return parsed if keep_empty else parsed.where(F.size("tokens") > 0)


def tagged_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parallel word and tag arrays of every non-empty tagged sentence."""
    return parsed_sentences(spark, data_dir)


def tagged_text_render(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed sentences rendered back to ``word/TAG`` text."""
    return parsed_sentences(spark, data_dir).select("sent_id", render_tagged(F.col("tokens"), F.col("tags")).alias("text"))


def item_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(sent_id, split, position, word, tag)`` for every parsed item."""
    s = parsed_sentences(spark, data_dir)
    return s.select(
        "sent_id", "split", F.posexplode(F.arrays_zip(F.col("tokens").alias("word"), F.col("tags").alias("tag"))).alias("position", "it")
    ).select("sent_id", "split", "position", F.col("it.word").alias("word"), F.col("it.tag").alias("tag"))


def tag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag counts, shares and ranks per split."""
    counts = item_rows(spark, data_dir).groupBy("split", "tag").agg(F.count(F.lit(1)).alias("n"))
    per_split = Window.partitionBy("split")
    ranked = counts.withColumn("share", F.col("n") / F.sum("n").over(per_split)).withColumn(
        "rank", F.row_number().over(per_split.orderBy(F.col("n").desc(), F.col("tag").asc()))
    )
    return ranked.select("split", "tag", "n", "share", "rank")


def _train_positions(items: DataFrame, what: str) -> DataFrame:
    train = items.where(F.col("split") == "train")
    return train.select("sent_id", "position", F.col(what).alias("token"))


def word_index_of(items: DataFrame) -> DataFrame:
    return V.build_vocab(_train_positions(items, "word"), "sent_id", specials=(PAD, UNK))


def tag_index_of(items: DataFrame) -> DataFrame:
    return V.build_vocab(_train_positions(items, "tag"), "sent_id", name="tag", id_name="tag_id", start=0).select(
        "tag", "tag_id", "n"
    )


def token_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training word vocabulary: padding 0, unknown 1, then by falling count, first-seen ties."""
    return word_index_of(item_rows(spark, data_dir))


def tag_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based training tag ids by falling count, first-seen ties."""
    return tag_index_of(item_rows(spark, data_dir))


def encoded_sentences(items: DataFrame, words: DataFrame | None = None, tags: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Word- and tag-encoded sentences of every split, with the two indexes."""
    words = word_index_of(items) if words is None else words
    tags = tag_index_of(items) if tags is None else tags
    word_ids = V.encode(
        items.select("sent_id", "split", "position", F.col("word").alias("token")),
        words, "sent_id", ("split",), unknown=1, out="word_ids",
    ).drop("_unknown")
    tag_ids = V.encode(
        items.select("sent_id", "position", F.col("tag").alias("token")),
        tags, "sent_id", vocab_token="tag", vocab_id="tag_id", out="tag_ids",
    )
    both = word_ids.join(tag_ids, "sent_id")
    return both, words, tags


def pos_tagging_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-length ids per sentence; also writes both indexes, the quarantine and each split.

    The indexes are written first and read back for encoding, and the encoded
    sentences are checkpointed, so each stage runs once for all outputs.
    """
    base = work_dir(spark, "pos_tagging_dataset")
    items = cut_lineage(item_rows(spark, data_dir), "pos_tagging_items")
    word_index_of(items).write.parquet(os.path.join(base, "word_index"))
    tag_index_of(items).write.parquet(os.path.join(base, "tag_index"))
    words = spark.read.parquet(os.path.join(base, "word_index"))
    tags = spark.read.parquet(os.path.join(base, "tag_index"))
    both, _, _ = encoded_sentences(items, words, tags)
    both = cut_lineage(both)
    both.where(F.col("_unknown") > 0).select("sent_id", "split", F.col("_unknown").alias("unknown_tags")).write.parquet(
        os.path.join(base, "quarantine")
    )
    dataset = both.where(F.col("_unknown") == 0).select(
        "sent_id",
        "split",
        pad_truncate(F.col("word_ids"), MAX_LEN, 0).alias("input_ids"),
        pad_truncate(F.col("tag_ids"), MAX_LEN, IGNORE_LABEL).alias("label_ids"),
    )
    path = os.path.join(base, "splits")
    dataset.write.partitionBy("split").parquet(path)
    return spark.read.parquet(path).select("sent_id", "split", "input_ids", "label_ids")


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split, the share of tokens the training vocabulary does not know."""
    items = item_rows(spark, data_dir)
    known = items.where(F.col("split") == "train").select("word").distinct().withColumn("_known", F.lit(True))
    counts = items.groupBy("split", "word").agg(F.count(F.lit(1)).alias("_n"))
    marked = counts.join(known, "word", "left")
    stats = marked.groupBy("split").agg(
        F.sum("_n").alias("tokens"), F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_n"))), F.lit(0)).alias("unknown")
    )
    return stats.select(
        "split", F.col("tokens").cast("long"), F.col("unknown").cast("long"),
        F.when(F.col("tokens") > 0, F.col("unknown") / F.col("tokens")).alias("unknown_share"),
    )


def token_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(run, sent_id, split, position, word, true_tag, pred_tag, correct)`` per aligned token."""
    preds = read_table(spark, data_dir, "tag_predictions").distinct()
    sentences = parsed_sentences(spark, data_dir, keep_empty=True)
    joined = preds.join(sentences, "sent_id")
    n = F.least(F.size("tokens"), F.size("pred_tags"), F.lit(MAX_LEN))
    zipped = F.arrays_zip(
        F.slice("tokens", 1, n).alias("word"), F.slice("tags", 1, n).alias("true_tag"), F.slice("pred_tags", 1, n).alias("pred_tag")
    )
    rows = joined.select("run", "sent_id", "split", F.posexplode(zipped).alias("position", "z"))
    return rows.select(
        "run", "sent_id", "split", F.col("position").cast("int"),
        F.col("z.word").alias("word"), F.col("z.true_tag").alias("true_tag"), F.col("z.pred_tag").alias("pred_tag"),
        (F.col("z.true_tag") == F.col("z.pred_tag")).alias("correct"),
    )


def token_level_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagger output aligned to the parsed sentences, one row per token."""
    return token_predictions(spark, data_dir)


def tagging_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tagger run and tag: precision, recall, F1, support and the run's accuracy."""
    tokens = token_predictions(spark, data_dir)
    report = M.classification_report(
        tokens.select("run", F.col("true_tag").alias("label"), F.col("pred_tag").alias("prediction")), ["run"]
    )
    accuracy = tokens.groupBy("run").agg(F.avg(F.col("correct").cast("double")).alias("accuracy"))
    return report.join(accuracy, "run").select(
        "run", F.col("class_id").alias("tag"), "precision", "recall", "f1", "support", "accuracy"
    )


def compare_tagger_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two tagger runs and true tag: on how many shared tokens both, one or none is right.

    Runs meet as whole sentences, so only arrays of tags move before tokens are counted.
    """
    runs = read_table(spark, data_dir, "tag_predictions").distinct()
    first, second = (runs.select("sent_id", F.col("run").alias(f"run_{x}"), F.col("pred_tags").alias(f"_{x}")) for x in "ab")
    pairs = first.join(second, "sent_id").where("run_a < run_b").join(
        parsed_sentences(spark, data_dir, keep_empty=True).select("sent_id", "tags"), "sent_id")
    n = F.least(F.size("tags"), F.size("_a"), F.size("_b"), F.lit(MAX_LEN))
    tokens = pairs.select("run_a", "run_b", F.explode(F.arrays_zip(
        *[F.slice(c, 1, n).alias(name) for c, name in (("tags", "tag"), ("_a", "a"), ("_b", "b"))])).alias("t"))
    a, b = (F.coalesce(F.col(f"t.{x}") == F.col("t.tag"), F.lit(False)) for x in "ab")
    return tokens.groupBy("run_a", "run_b", F.col("t.tag").alias("tag")).agg(
        F.count(F.lit(1)).alias("tokens"), F.count_if(a & b).alias("both_right"), F.count_if(a & ~b).alias("only_a_right"),
        F.count_if(~a & b).alias("only_b_right"), F.count_if(~a & ~b).alias("both_wrong"))


# ------------------------------------------------------------------ oracle SQL

_ITEMS_SQL = r"""
WITH raw AS (
  SELECT sent_id, split,
         list_filter(list_filter(regexp_split_to_array(tagged, '[ \t\n\r\f\v]+'), lambda t: t <> ''),
                     lambda t: contains(t, '/')) AS items
  FROM tagged_sentences),
par AS (
  SELECT sent_id, split,
         list_transform(items, lambda t: regexp_extract(t, '^(.*)/([^/]*)$', 1)) AS tokens,
         list_transform(items, lambda t: regexp_extract(t, '^(.*)/([^/]*)$', 2)) AS tags
  FROM raw),
it AS (
  SELECT sent_id, split, unnest(range(len(tokens))) AS position, unnest(tokens) AS word, unnest(tags) AS tag FROM par)
"""
TAGGED_TOKENS_SQL = _ITEMS_SQL + "SELECT sent_id, split, tokens, tags FROM par WHERE len(tokens) > 0"
TAGGED_TEXT_RENDER_SQL = _ITEMS_SQL + """
SELECT sent_id, array_to_string(list_transform(range(len(tokens)), lambda i: tokens[i + 1] || '/' || tags[i + 1]), ' ') AS text
FROM par WHERE len(tokens) > 0
"""
TAG_DISTRIBUTION_SQL = _ITEMS_SQL + """
SELECT split, tag, n, n / sum(n) OVER (PARTITION BY split) AS share,
       CAST(row_number() OVER (PARTITION BY split ORDER BY n DESC, tag) AS INTEGER) AS rank
FROM (SELECT split, tag, count(*) AS n FROM it GROUP BY ALL)
"""
_VOCAB_BODY = """
SELECT '<PAD>' AS token, 0 AS token_id, 0 AS n UNION ALL SELECT '<UNK>', 1, 0
UNION ALL
SELECT word, CAST(row_number() OVER (ORDER BY n DESC, f) + 1 AS INTEGER), n FROM (
  SELECT word, count(*) AS n, min((sent_id, position)) AS f FROM it WHERE split = 'train' GROUP BY word)
"""
_TAG_INDEX_BODY = """
SELECT tag, CAST(row_number() OVER (ORDER BY n DESC, f) - 1 AS INTEGER) AS tag_id, n FROM (
  SELECT tag, count(*) AS n, min((sent_id, position)) AS f FROM it WHERE split = 'train' GROUP BY tag)
"""
TOKEN_VOCABULARY_SQL = _ITEMS_SQL + _VOCAB_BODY
TAG_INDEX_SQL = _ITEMS_SQL + _TAG_INDEX_BODY
POS_TAGGING_DATASET_SQL = _ITEMS_SQL + f""",
vocab AS ({_VOCAB_BODY}),
tagix AS ({_TAG_INDEX_BODY}),
enc AS (
  SELECT it.sent_id, any_value(it.split) AS split,
         list(coalesce(v.token_id, 1) ORDER BY it.position) AS w,
         list(t.tag_id ORDER BY it.position) AS g,
         count(*) FILTER (WHERE t.tag_id IS NULL) AS unknown
  FROM it LEFT JOIN vocab v ON v.token = it.word LEFT JOIN tagix t ON t.tag = it.tag
  GROUP BY it.sent_id)
SELECT sent_id, split, list_resize(w, 64, 0) AS input_ids, list_resize(g, 64, -100) AS label_ids
FROM enc WHERE unknown = 0
"""
VOCABULARY_COVERAGE_SQL = _ITEMS_SQL + """
SELECT split, count(*) AS tokens, count(*) FILTER (WHERE word NOT IN (SELECT word FROM it WHERE split = 'train')) AS unknown,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE word NOT IN (SELECT word FROM it WHERE split = 'train')) / count(*) END AS unknown_share
FROM it GROUP BY split
"""
_TOKEN_PRED_SQL = _ITEMS_SQL + """,
pr AS (SELECT DISTINCT run, sent_id, pred_tags FROM tag_predictions),
tp AS (
  SELECT pr.run, pr.sent_id, par.split, unnest(range(least(len(par.tokens), len(pr.pred_tags), 64))) AS p, par.tokens, par.tags, pr.pred_tags
  FROM pr JOIN par USING (sent_id)),
tok AS (
  SELECT run, sent_id, split, CAST(p AS INTEGER) AS position, tokens[p + 1] AS word, tags[p + 1] AS true_tag,
         pred_tags[p + 1] AS pred_tag, tags[p + 1] = pred_tags[p + 1] AS correct
  FROM tp)
"""
TOKEN_LEVEL_PREDICTIONS_SQL = _TOKEN_PRED_SQL + "SELECT * FROM tok"
COMPARE_TAGGER_RUNS_SQL = _TOKEN_PRED_SQL + """
SELECT a.run AS run_a, b.run AS run_b, a.true_tag AS tag, count(*) AS tokens,
       count(*) FILTER (WHERE a.correct AND b.correct) AS both_right,
       count(*) FILTER (WHERE a.correct AND NOT b.correct) AS only_a_right,
       count(*) FILTER (WHERE NOT a.correct AND b.correct) AS only_b_right,
       count(*) FILTER (WHERE NOT a.correct AND NOT b.correct) AS both_wrong
FROM tok a JOIN tok b ON a.sent_id = b.sent_id AND a.position = b.position AND a.run < b.run
GROUP BY ALL
"""
TAGGING_REPORT_SQL = _TOKEN_PRED_SQL + """,
k AS (
  SELECT run, cls, sum(sup) AS support, sum(t) AS tp, sum(pp) AS predicted
  FROM (SELECT run, true_tag AS cls, 1 AS sup, CASE WHEN correct THEN 1 ELSE 0 END AS t, 0 AS pp FROM tok
        UNION ALL SELECT run, pred_tag, 0, 0, 1 FROM tok) GROUP BY ALL),
r AS (SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
                CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall FROM k)
SELECT r.run, cls AS tag, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       support, a.accuracy
FROM r JOIN (SELECT run, avg(CASE WHEN correct THEN 1.0 ELSE 0.0 END) AS accuracy FROM tok GROUP BY run) a USING (run)
"""


def tag_raw_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(file, line_no, tokens, tags)``: every word and mark of each raw corpus line, tagged by rule."""
    lines = read_table(spark, data_dir, "corpus_lines")
    tokens = lines.select("file", "line_no", raw_tokens(F.col("line")).alias("tokens"))
    return tokens.select("file", "line_no", "tokens", tag_tokens(F.col("tokens")).alias("tags"))


def subword_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed sentences with the ids, mask and word index of their first 62 pieces."""
    vocab = read_vocabulary(read_table(spark, data_dir, "subword_vocab"))
    return subword_encode(parsed_sentences(spark, data_dir), vocab, MAX_LEN)


def pos_subword_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subword ids, attention mask, word index and word-aligned tag labels (length 64) for
    every sentence; sentences with a tag that training never shows are left out."""
    items = cut_lineage(item_rows(spark, data_dir), "pos_subword_items")
    tags = V.encode(
        items.select("sent_id", "position", F.col("tag").alias("token")),
        cut_lineage(tag_index_of(items), "pos_subword_items"), "sent_id", vocab_token="tag", vocab_id="tag_id", out="tag_ids",
    ).where("_unknown = 0").select("sent_id", "tag_ids")
    labels = F.transform("word_ids", lambda w: F.when(w < 0, F.lit(IGNORE_LABEL)).otherwise(F.get("tag_ids", w)))
    return subword_sentences(spark, data_dir).join(tags, "sent_id").select(
        "sent_id", "split", "input_ids", "attention_mask", "word_ids", labels.alias("label_ids"))
