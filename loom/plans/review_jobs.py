"""Review sentiment jobs over ``reviews`` (``review_id, split, label 1|2, text``).

Tokens are the lower-cased text's runs of letters, digits, underscores and
apostrophes. Labels are recoded to 0 (given label 1) and 1 (anything else).
"""

from __future__ import annotations

import os

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.functions.text import pad_truncate, review_tokens
from loom.operators import datasets as D
from loom.operators import vocab as V
from loom.session import cut_lineage, read_table, work_dir

SEQ_LEN = 256
SEED = 17


def binary_label(label) -> F.Column:
    return F.when(label == 1, 0).otherwise(1)


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct review labels with their 0/1 recoding."""
    labels = reviews(spark, data_dir).select("label").where(F.col("label").isNotNull()).distinct()
    return labels.select("label", binary_label(F.col("label")).cast("int").alias("encoded")).orderBy("label")


def default_stop_words() -> list[str]:
    """Spark's English stop-word list (lower case)."""
    return StopWordsRemover.loadDefaultStopWords("english")


def encoded_reviews(spark: SparkSession, data_dir: str, base: str, stop_words: list[str] | None = None, seed=SEED) -> DataFrame:
    """``(review_id, label, split, ids)``: all reviews pooled, split 70/15/15 exactly and encoded
    whole, by a vocabulary of the train part that is written below ``base``."""
    stop = default_stop_words() if stop_words is None else list(stop_words)
    pooled = reviews(spark, data_dir).select(
        "review_id",
        binary_label(F.col("label")).cast("int").alias("label"),
        F.filter(review_tokens(F.col("text")), lambda t: ~t.isin(*stop) if stop else F.lit(True)).alias("tokens"),
    )
    split = D.exact_split(pooled, "review_id", [0.7, 0.15, 0.15], ["train", "val", "test"], seed, col="split")
    split = cut_lineage(split)
    positions = V.token_positions(split, "review_id", "tokens", ("split",))
    V.build_vocab(positions.where(F.col("split") == "train"), "review_id", ties="alpha", start=1).write.parquet(
        os.path.join(base, "vocabulary")
    )
    vocab = spark.read.parquet(os.path.join(base, "vocabulary"))
    encoded = V.encode(positions.select("review_id", "position", "token"), vocab, "review_id", unknown=0, out="ids")
    return split.join(encoded.select("review_id", "ids"), "review_id", "left").select(
        "review_id", "split", "label", F.coalesce(F.col("ids"), F.array().cast("array<int>")).alias("ids"))


def review_sentiment_dataset(spark: SparkSession, data_dir: str, stop_words: list[str] | None = None, seed=SEED) -> DataFrame:
    """Pools all reviews, splits them 70/15/15 exactly, builds the vocabulary on the train
    part and encodes every review as 256 ids; writes the vocabulary and the three splits."""
    base = work_dir(spark, "review_sentiment_dataset")
    dataset = encoded_reviews(spark, data_dir, base, stop_words, seed).select(
        "review_id", "split", "label", pad_truncate(F.col("ids"), SEQ_LEN, 0).alias("input_ids"))
    dataset.write.partitionBy("split").parquet(os.path.join(base, "splits"))
    return spark.read.parquet(os.path.join(base, "splits")).select("review_id", "split", "label", "input_ids")


def word_weights(tokens: DataFrame) -> DataFrame:
    """``(token, weight)``: how much a word speaks for label 1, as the difference of its
    smoothed log-probabilities under multinomial naive Bayes. ``tokens`` has ``label, token``."""
    one, zero = (F.count_if(F.col("label") == y).cast("double") for y in (1, 0))
    counts = cut_lineage(tokens.groupBy("token").agg(one.alias("one"), zero.alias("zero")), "word_weights")
    words = counts.agg(F.count(F.lit(1)).cast("double")).scalar()
    share = lambda c: F.log((F.col(c) + 1) / (counts.agg(F.sum(c)).scalar() + words))
    return counts.select("token", (share("one") - share("zero")).alias("weight"))


def fit_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes over all words of the train split; predicts every test review.

    Fitting is grouped counts per word, and scoring joins each review's words to their
    weights, so no vocabulary has to fit on one machine. Words unseen in training and
    reviews without words leave the decision to the share of the labels.
    """
    rows = reviews(spark, data_dir).select(
        "review_id", "split", binary_label(F.col("label")).cast("int").alias("label"), review_tokens(F.col("text")).alias("tokens")
    )
    base = work_dir(spark, "fit_sentiment_classifier")
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    word_weights(train.select("label", F.explode("tokens").alias("token"))).write.parquet(os.path.join(base, "weights"))
    weights = spark.read.parquet(os.path.join(base, "weights"))
    prior = train.agg(F.log((F.count_if(F.col("label") == 1) + 1) / (F.count_if(F.col("label") == 0) + 1))).scalar()
    scores = test.select("review_id", F.explode("tokens").alias("token")).join(weights, "token").groupBy("review_id").agg(
        F.sum("weight").alias("score"))
    preds = test.join(scores, "review_id", "left").select(
        "review_id", "label", (F.coalesce("score", F.lit(0.0)) + prior > 0).cast("int").alias("prediction"))
    path = os.path.join(base, "predictions")
    preds.write.parquet(path)
    return spark.read.parquet(path)


DISTINCT_LABELS_SQL = """
SELECT DISTINCT label, CASE WHEN label = 1 THEN 0 ELSE 1 END AS encoded FROM reviews WHERE label IS NOT NULL
"""
