"""Fitting models on the labelled tables: a class-weighted emotion head and a tagger.

The tagger is a frequency model: each word takes its most frequent training tag;
a word never seen in training falls back to its lower-cased form, then to its
three-letter suffix, then to its shape (digits, capitals, punctuation), then to
the most frequent tag overall. Training is a handful of grouped counts and
prediction a few joins, so both scale with the corpus.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loom.operators import fitting as FT
from loom.operators import metrics as M
from loom.operators.sequences import tag_sequences
from loom.plans import face_jobs, tagging_jobs
from loom.session import cut_lineage, work_dir

Features = list[tuple[str, Column]]


def fit_emotion_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted multinomial logistic regression on training faces; predicts test faces."""
    faces = face_jobs.valid_faces(spark, data_dir).withColumn(
        "x", F.transform("pixels", lambda v: (v / 255.0 - 0.5) / 0.5)
    )
    train = faces.where(F.col("usage") == face_jobs.TRAIN_USAGE)
    weights = face_jobs.emotion_class_weights(spark, data_dir).select("emotion", F.col("weight").alias("w"))
    weighted = train.join(weights, "emotion")
    model = FT.fit_logistic(weighted, "x", "emotion", weight="w", max_iter=100, reg=1e-2)
    base = work_dir(spark, "fit_emotion_head")
    coefficients = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()
    table = spark.createDataFrame(
        [(int(k), float(intercepts[k]), [float(v) for v in coefficients[k]]) for k in range(len(intercepts))],
        "class_id int, bias double, weights array<double>",
    )
    table.write.parquet(os.path.join(base, "weights"))
    test = faces.where(F.col("usage") != face_jobs.TRAIN_USAGE)
    preds = FT.predict_classes(model, test, "x", ["row_id", "emotion"])
    path = os.path.join(base, "predictions")
    preds.select("row_id", F.col("emotion").alias("label"), "prediction").write.parquet(path)
    return spark.read.parquet(path)


def word_shape(word: Column) -> Column:
    """A coarse shape class of a word."""
    return (
        F.when(word.rlike(r"^[0-9]+([.,/:-][0-9]+)*$"), "digits")
        .when(word.rlike(r"^[^\p{L}\p{N}]+$"), "punct")
        .when(word.rlike(r"^\p{Lu}+$"), "upper")
        .when(word.rlike(r"^\p{Lu}"), "capital")
        .when(word.rlike(r"[0-9]"), "mixed")
        .otherwise("lower")
    )


def word_features(word: Column) -> Features:
    """What the tagger looks at, from the most to the least specific."""
    return [
        ("word", word),
        ("lower", F.lower(word)),
        ("suffix", F.concat(F.lit("~"), F.substring(F.lower(word), -3, 3))),
        ("shape", word_shape(word)),
    ]


def fit_frequency_tagger(items: DataFrame, features: Features) -> DataFrame:
    """``(kind, key, tag)``: the most frequent tag of each feature value (ties by tag)."""
    parts = []
    for kind, value in features:
        parts.append(items.select(F.lit(kind).alias("kind"), value.alias("key"), "tag"))
    parts.append(items.select(F.lit("any").alias("kind"), F.lit("").alias("key"), "tag"))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    counts = stacked.groupBy("kind", "key", "tag").agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.withColumn(
        "_r", F.row_number().over(Window.partitionBy("kind", "key").orderBy(F.col("n").desc(), F.col("tag").asc()))
    )
    return ranked.where(F.col("_r") == 1).select("kind", "key", "tag")


def apply_frequency_tagger(items: DataFrame, model: DataFrame, features: Features) -> DataFrame:
    """Adds ``pred_tag`` from the first feature of each row that the model knows."""
    tagged = items
    found = None
    for kind, value in features:
        table = model.where(F.col("kind") == kind).select(F.col("key").alias(f"_k_{kind}"), F.col("tag").alias(f"_t_{kind}"))
        tagged = tagged.join(table, value == F.col(f"_k_{kind}"), "left")
        found = F.col(f"_t_{kind}") if found is None else F.coalesce(found, F.col(f"_t_{kind}"))
    fallback = model.where(F.col("kind") == "any").select(F.max("tag")).scalar()
    out = tagged.withColumn("pred_tag", F.coalesce(found, fallback))
    return out.drop(*[c for c in out.columns if c.startswith("_k_") or c.startswith("_t_")])


def fit_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits the frequency tagger on train sentences, writes it, and tags every test token."""
    items = tagging_jobs.item_rows(spark, data_dir)
    features = word_features(F.col("word"))
    model = fit_frequency_tagger(items.where(F.col("split") == "train"), features)
    base = work_dir(spark, "fit_tagger")
    path = os.path.join(base, "model")
    model.write.parquet(path)
    model = spark.read.parquet(path)
    test = items.where(F.col("split") == "test")
    tagged = apply_frequency_tagger(test, model, features).select(
        "sent_id", F.col("position").cast("int"), "word", F.col("tag").alias("true_tag"), "pred_tag"
    )
    out = os.path.join(base, "test_tags")
    tagged.write.parquet(out)
    return spark.read.parquet(out)


def piece_runs(sentences: DataFrame) -> DataFrame:
    """Encoded sentences as runs: a piece with those that continue it, in text order.

    A run never spans words. ``ids`` lists its pieces; ``position``, ``word`` and ``tag``
    belong to the word it came from.
    """
    real = F.filter(F.arrays_zip("input_ids", "word_ids", "continues"), lambda p: p["word_ids"] >= 0)
    pieces = sentences.select("sent_id", "split", "tokens", "tags", F.posexplode(real).alias("at", "p"))
    text_order = Window.partitionBy("sent_id").orderBy("at")
    numbered = pieces.select(
        "sent_id", "split", "at", F.col("p.input_ids").alias("id"), F.col("p.word_ids").alias("position"),
        F.get("tokens", F.col("p.word_ids")).alias("word"), F.get("tags", F.col("p.word_ids")).alias("tag"),
        F.sum(1 - F.col("p.continues")).over(text_order).alias("run"))
    return numbered.groupBy("sent_id", "run").agg(
        *[F.first(c).alias(c) for c in ("split", "position", "word", "tag")],
        F.sort_array(F.collect_list(F.struct("at", "id"))).alias("_pieces"),
    ).withColumn("ids", F.col("_pieces.id")).drop("_pieces")


def fit_subword_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits a tagger on subword-encoded train sentences and gives each word of the test
    sentences one tag; writes the model, the overall scores and a report per tag.

    All pieces of a run take the tag that training shows most often for that run, else for
    its last two pieces, else for the last one. A word takes the tag of its first run.
    """
    base = work_dir(spark, "fit_subword_tagger")
    runs = cut_lineage(piece_runs(tagging_jobs.subword_sentences(spark, data_dir)), "fit_subword_tagger")
    ending = lambda n: F.array_join(F.slice("ids", -F.least(F.size("ids"), F.lit(n)), n).cast("array<string>"), " ")
    features = [("run", F.array_join(F.col("ids").cast("array<string>"), " ")), ("last two", ending(2)), ("last", ending(1))]
    path = os.path.join(base, "model")
    fit_frequency_tagger(runs.where(F.col("split") == "train"), features).write.parquet(path)
    tagged = apply_frequency_tagger(runs.where(F.col("split") == "test"), spark.read.parquet(path), features)
    words = tagged.groupBy("sent_id", "position").agg(
        F.first("word").alias("word"), F.sum(F.size("ids")).cast("int").alias("pieces"),
        F.first("tag").alias("true_tag"), F.min_by("pred_tag", "run").alias("pred_tag"))
    out = os.path.join(base, "test_tags")
    words.write.parquet(out)
    words = spark.read.parquet(out)
    M.summary_metrics(words, [], "true_tag", "pred_tag").select("n", "accuracy", "macro_precision", "macro_recall").write.parquet(os.path.join(base, "scores"))
    M.classification_report(words, [], "true_tag", "pred_tag").write.parquet(os.path.join(base, "tag_report"))
    return words


def likeliest_tag_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most probable tag sequence of every test sentence as a whole, by how often words bear
    tags and tags follow each other in training; writes the accuracy over all items."""
    sentences = tagging_jobs.parsed_sentences(spark, data_dir)
    base = work_dir(spark, "likeliest_tag_sequences")
    path = os.path.join(base, "test_tags")
    found = tag_sequences(sentences.where(F.col("split") == "train"), sentences.where(F.col("split") == "test"))
    found.select("sent_id", F.col("tokens").alias("words"), F.col("tags").alias("true_tags"), "pred_tags", "log_probability").write.parquet(path)
    tagged = spark.read.parquet(path)
    items = tagged.select(F.explode(F.arrays_zip("true_tags", "pred_tags")).alias("i"))
    items.agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("i.true_tags") == F.col("i.pred_tags")).cast("double")).alias("accuracy")).write.parquet(
        os.path.join(base, "scores"))
    return tagged
