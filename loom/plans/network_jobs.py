"""Training small networks in mini-batches on the labelled tables, and scoring with them.

Each job writes a row per batch and a history per epoch, the weights it scores with, and scores
of the test rows, all below a fresh folder of the session's checkpoint folder.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.operators import metrics as M
from loom.operators.datasets import class_weights, exact_split
from loom.operators.networks import AttentionNetwork, DenseNetwork, RecurrentNetwork
from loom.operators.training import Training, score, train
from loom.plans import face_jobs, review_jobs, sign_jobs, tagging_jobs
from loom.session import cut_lineage, work_dir

EMOTIONS = 7
FREQUENT_WORDS, SHARED_WORDS = 4096, 1024
WORD_CELLS, ENDING_CELLS = 4096, 1024
HISTORY = "epoch int, split string, loss double, accuracy double"
WEIGHTS = "checkpoint string, epoch int, value double, weights array<double>"


def keep_training(spark: SparkSession, base: str, found: Training) -> None:
    """Writes the history per epoch and the best weights of a training below ``base``."""
    spark.createDataFrame([tuple(h.values()) for h in found.history], HISTORY).write.parquet(os.path.join(base, "history"))
    rows = [(k, b.epoch, float(b.value), b.weights.tolist()) for k, b in found.best.items()]
    spark.createDataFrame(rows, WEIGHTS).write.parquet(os.path.join(base, "weights"))


def train_emotion_checkpoints(spark: SparkSession, data_dir: str, epochs: int = 50, patience: int = 5) -> DataFrame:
    """A class-weighted emotion classifier trained epoch by epoch; predictions for the test faces by
    the weights of the lowest validation loss and by those of the highest validation accuracy."""
    base = work_dir(spark, "train_emotion_checkpoints")
    x = F.transform("pixels", lambda v: (v - 128).cast("tinyint"))
    faces = face_jobs.valid_faces(spark, data_dir).select("row_id", "usage", F.col("emotion").alias("label"), x.alias("x"))
    parts = face_jobs.emotion_train_val_split(spark, data_dir).select("row_id", F.col("part").alias("split"))
    rows = faces.where(F.col("usage") == face_jobs.TRAIN_USAGE).join(parts, "row_id")
    rows = cut_lineage(rows.select(F.col("row_id").alias("key"), "split", "label", "x"), "train_emotion_checkpoints")
    weights = class_weights(rows.where("split = 'train'"), "label", EMOTIONS).select("label", "weight")
    weighted = cut_lineage(rows.join(weights, "label", "left").fillna(1.0, ["weight"]), "train_emotion_checkpoints")
    levels = ((np.arange(256) / 255.0 - 0.5) / 0.5).astype(np.float32).astype(np.float64)
    network = DenseNetwork(48 * 48, (), EMOTIONS, levels)
    found = train(network, weighted, epochs, 64, rate=0.002, patience=patience, name="train_emotion_checkpoints")
    keep_training(spark, base, found)
    test, path = faces.where(F.col("usage") != face_jobs.TRAIN_USAGE), os.path.join(base, "predictions")
    for name, best in found.best.items():
        shares = score(network, best.weights, test, ["row_id", "label"])
        top = F.array_max("probabilities")
        shares.select(F.lit(name).alias("checkpoint"), F.lit(best.epoch).alias("epoch"), "row_id", "label",
                      (F.array_position("probabilities", top) - 1).cast("int").alias("prediction"), top.alias("confidence"),
                      (-F.log(F.get("probabilities", F.col("label")))).alias("loss")).write.mode("append").parquet(path)
    scored = spark.read.parquet(path)
    losses = scored.groupBy("checkpoint").agg(F.avg("loss").alias("loss"))
    M.summary_metrics(scored, ["checkpoint"]).join(losses, "checkpoint").write.parquet(os.path.join(base, "scores"))
    return scored.drop("loss")


def sign_minibatch_head(spark: SparkSession, data_dir: str, epochs: int = 40, patience: int = 4) -> DataFrame:
    """A head with a hidden layer trained in mini-batches on the frozen encoder's features of the
    training pictures, a fifth of which decide when to stop; predicts every usable test picture."""
    base = work_dir(spark, "sign_minibatch_head")
    features = sign_jobs.encode_sign_images(spark, data_dir)
    known = features.where("split = 'train'")
    size, width, classes = known.agg(
        F.sqrt(F.avg(F.aggregate("features", F.lit(0.0), lambda s, v: s + v * v) / F.size("features"))), F.max(F.size("features")),
        F.max("class_id")).first()
    scaled = features.withColumn("x", F.transform("features", lambda v: v / (size or 1.0)).cast("array<float>"))
    parts = exact_split(known.select("image_id"), "image_id", [0.8, 0.2], ["train", "val"], sign_jobs.SEED, col="split")
    rows = cut_lineage(scored_rows(scaled.where("split = 'train'").drop("split").join(parts, "image_id")), "sign_minibatch_head")
    network = DenseNetwork(width, (64,), classes + 1)
    found = train(network, rows, epochs, 128, patience=patience, name="sign_minibatch_head")
    keep_training(spark, base, found)
    shares = score(network, found.best["loss"].weights, scaled.where("split = 'test'"), ["image_id", "class_id"])
    path = os.path.join(base, "predictions")
    shares.select("image_id", F.col("class_id").alias("label"), (F.array_position("probabilities", F.array_max("probabilities")) - 1).cast(
        "int").alias("prediction")).write.parquet(path)
    return spark.read.parquet(path)


def scored_rows(pictures: DataFrame) -> DataFrame:
    """Pictures as the trainer reads them."""
    return pictures.select(F.col("image_id").alias("key"), "split", F.col("class_id").alias("label"), "x")


def compare_recurrent_sentiment(spark: SparkSession, data_dir: str, epochs: int = 8) -> DataFrame:
    """A plain recurrent network and one with long short-term memory, trained to read whole reviews
    in both directions; the probability of a positive test review by each.

    The most frequent words have embeddings of their own, the others share some by id, so the
    size of the networks does not follow the vocabulary.
    """
    base = work_dir(spark, "compare_recurrent_sentiment")
    ids = F.transform("ids", lambda i: F.when(i < FREQUENT_WORDS, i).otherwise(FREQUENT_WORDS + i % SHARED_WORDS).cast("int"))
    rows = cut_lineage(review_jobs.encoded_reviews(spark, data_dir, base).select(
        F.col("review_id").alias("key"), "split", "label", ids.alias("ids")), "compare_recurrent_sentiment")
    path = os.path.join(base, "predictions")
    for name, gated in (("rnn", False), ("lstm", True)):
        network = RecurrentNetwork(FREQUENT_WORDS + SHARED_WORDS, 32, 16, 2, gated)
        found = train(network, rows, epochs, 128, rate=0.01, name="compare_recurrent_sentiment")
        keep_training(spark, os.path.join(base, name), found)
        shares = score(network, found.best["accuracy"].weights, rows.where("split = 'test'"), ["key", "label"])
        chance = F.get("probabilities", F.lit(1))
        shares.select(F.lit(name).alias("model"), F.col("key").alias("review_id"), "label", chance.alias("probability"),
                      (chance > 0.5).cast("int").alias("prediction")).write.mode("append").parquet(path)
    scored = spark.read.parquet(path)
    M.summary_metrics(scored, ["model"]).write.parquet(os.path.join(base, "scores"))
    return scored


def train_attention_tagger(spark: SparkSession, data_dir: str, epochs: int = 5) -> DataFrame:
    """A part-of-speech tagger that gathers from all words of a sentence by attention; the tag of
    every test item and how much its decision looked at each item of the sentence."""
    base = work_dir(spark, "train_attention_tagger")
    sentences = tagging_jobs.parsed_sentences(spark, data_dir)
    tags = [r.tag for r in sentences.where("split = 'train'").select(F.explode("tags").alias("tag")).distinct().orderBy("tag").collect()]
    if not tags:
        raise ValueError("a tagger needs tagged training sentences")
    known = F.array(*[F.lit(t) for t in tags])
    cell = lambda value, cells: F.pmod(F.xxhash64(value), F.lit(cells)).cast("int")
    rows = cut_lineage(sentences.select(
        F.col("sent_id").alias("key"), F.when(F.col("split") == "validation", "val").otherwise(F.col("split")).alias("split"), "tokens", "tags",
        F.transform("tokens", lambda t: cell(t, WORD_CELLS)).alias("words"),
        F.transform("tokens", lambda t: cell(F.substring(F.lower(t), -3, 3), ENDING_CELLS)).alias("endings"),
        F.transform("tags", lambda t: (F.array_position(known, t) - 1).cast("int")).alias("label")), "train_attention_tagger")
    network = AttentionNetwork(WORD_CELLS, ENDING_CELLS, 24, 2, len(tags))
    learned = rows.where(F.forall("label", lambda t: t >= 0)).drop("tokens", "tags")
    found = train(network, learned, epochs, 16, rate=0.005, name="train_attention_tagger")
    keep_training(spark, base, found)
    tagged = score(network, found.best["loss"].weights, rows.where("split = 'test'"), ["key", "tokens", "tags", "words", "endings"])
    items = tagged.select(F.col("key").alias("sent_id"), F.posexplode(F.arrays_zip("tokens", "tags", "classes", "attention")).alias("position", "i"))
    path = os.path.join(base, "test_tags")
    items.select("sent_id", F.col("position").cast("int"), F.col("i.tokens").alias("word"), F.col("i.tags").alias("true_tag"),
                 F.get(known, F.col("i.classes")).alias("pred_tag"), F.col("i.attention").alias("attention")).write.parquet(path)
    items = spark.read.parquet(path)
    M.summary_metrics(items, [], "true_tag", "pred_tag").select("n", "accuracy", "macro_precision", "macro_recall").write.parquet(os.path.join(base, "scores"))
    M.classification_report(items, [], "true_tag", "pred_tag").write.parquet(os.path.join(base, "tag_report"))
    return items
