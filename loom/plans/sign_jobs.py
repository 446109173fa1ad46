"""Traffic-sign picture jobs over ``sign_images`` and the stored ``sign-linear-v1`` head.

A picture is usable when present and holding ``height x width x channels`` values;
it is brought to three channels and, where needed, to 32 x 32 by cubic
resampling. The stored head scores the channel-first picture normalized to -1..1.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.operators import fitting as FT
from loom.operators import linear as L
from loom.operators import metrics as M
from loom.operators.activation_maps import grad_cam, scale_heatmap
from loom.operators.datasets import uniform_draw
from loom.operators.encoders import class_directions, encode_pictures, picture_evidence, read_encoder
from loom.operators.resize import resize_images
from loom.session import read_table, work_dir
from loom.sources.images import channel_first, luma, mirror, rgb_data, usable_images

SIGN_MODEL = "sign-linear-v1"
ENCODER = "image-encoder-v1"
SIZE = 32
EPSILONS = [0.0, 0.01, 0.03, 0.05, 0.07, 0.1]
SEED = 17


def usable_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(image_id, split, class_id, height, width, rgb)`` for usable pictures."""
    signs = usable_images(read_table(spark, data_dir, "sign_images"))
    return signs.select(
        "image_id", "split", "class_id",
        F.col("image.height").alias("height"), F.col("image.width").alias("width"),
        rgb_data(F.col("image")).alias("rgb"),
    )


def resize_signs(signs: DataFrame) -> DataFrame:
    """``(image_id, split, class_id, data)`` at 32 x 32, interleaved RGB."""
    return resize_images(
        signs, SIZE, "rgb", "height", "width", ["image_id", "split", "class_id"], "image_id long, split string, class_id int"
    )


def resize_sign_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable sign picture at 32 x 32 RGB by cubic resampling."""
    return resize_signs(usable_signs(spark, data_dir))


def grayscale_sign_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grey levels of every usable sign picture by luma weights."""
    signs = usable_images(read_table(spark, data_dir, "sign_images"))
    return signs.select(
        "image_id", F.col("image.height").alias("height"), F.col("image.width").alias("width"), luma(F.col("image")).alias("gray")
    )


def random_flip_augment(spark: SparkSession, data_dir: str, seed=SEED, epoch: int = 0) -> DataFrame:
    """Training pictures mirrored left-right with probability 0.5 per (seed, epoch, image)."""
    train = usable_signs(spark, data_dir).where(F.col("split") == "train")
    draw = uniform_draw(F.lit(str(seed)), F.lit(epoch), F.col("image_id"), F.lit("flip"))
    flipped = train.withColumn("flipped", draw < 0.5)
    return flipped.select(
        "image_id", "flipped",
        F.when(F.col("flipped"), mirror(F.col("rgb"), F.col("width"))).otherwise(F.col("rgb")).alias("data"),
    )


def normalize_signs(signs: DataFrame) -> DataFrame:
    """Usable pictures as the stored head reads them: resized, channel-first, in -1..1."""
    x = F.transform(channel_first(F.col("data"), SIZE, SIZE), lambda v: (v / 255.0 - 0.5) / 0.5)
    return resize_signs(signs).select("image_id", "split", "class_id", x.alias("x"))


def normalized_signs(spark: SparkSession, data_dir: str, split: str | None = None) -> DataFrame:
    """Normalized pictures, of one split if given."""
    signs = usable_signs(spark, data_dir)
    return normalize_signs(signs if split is None else signs.where(F.col("split") == split))


def sign_head(spark: SparkSession, data_dir: str) -> L.LinearHead:
    return L.LinearHead.from_table(read_table(spark, data_dir, "linear_heads"), SIGN_MODEL)


def perturbed_test_signs(spark: SparkSession, data_dir: str, epsilons: list[float]) -> DataFrame:
    test = normalized_signs(spark, data_dir, "test")
    return L.untargeted_sign_steps(
        test, sign_head(spark, data_dir), "x", "class_id", epsilons, ["image_id", "class_id"], "image_id long, class_id int"
    )


def sign_fgsm_robustness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted F1 of the stored sign head under sign steps of several sizes."""
    steps = perturbed_test_signs(spark, data_dir, EPSILONS)
    summary = M.summary_metrics(steps, ["epsilon"], "class_id", "adv_prediction")
    return summary.select("epsilon", "n", "accuracy", "weighted_f1")


def sign_prediction_flips(spark: SparkSession, data_dir: str, eps: float = 0.01) -> DataFrame:
    """Test pictures the stored head gets right before and wrong after a sign step."""
    steps = perturbed_test_signs(spark, data_dir, [eps])
    flips = steps.where((F.col("clean_prediction") == F.col("class_id")) & (F.col("adv_prediction") != F.col("class_id")))
    return flips.select("image_id", F.col("class_id").alias("label"), "clean_prediction", "adv_prediction")


def fit_sign_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression on resized training pictures; writes its parameters, predicts test pictures."""
    model = FT.fit_logistic(normalized_signs(spark, data_dir, "train"), "x", "class_id", max_iter=100, reg=1e-2)
    base = work_dir(spark, "fit_sign_head")
    FT.save_weights(model, base)
    test = normalized_signs(spark, data_dir, "test")
    preds = FT.predict_classes(model, test, "x", ["image_id", "class_id"])
    path = os.path.join(base, "predictions")
    preds.select("image_id", F.col("class_id").alias("label"), "prediction").write.parquet(path)
    return spark.read.parquet(path)


def sign_adversarial_examples(spark: SparkSession, data_dir: str, seed: int = SEED, classes: int = 3) -> DataFrame:
    """One test picture each of some random classes, as it is and after sign steps of several
    sizes, with the stored head's prediction; for looking at what a step changes."""
    test = usable_signs(spark, data_dir).where(F.col("split") == "test")
    firsts = test.groupBy("class_id").agg(F.min("image_id").alias("image_id"))
    drawn = firsts.orderBy(F.xxhash64(F.lit(seed), "class_id"), "class_id").limit(classes).select("image_id")
    shown = normalize_signs(test.join(drawn, "image_id", "left_semi")).withColumnRenamed("class_id", "label")
    return L.perturbed_pictures(shown, sign_head(spark, data_dir), "x", "label", EPSILONS, ["image_id", "label"])


def encode_sign_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vectors of every usable sign picture by the stored frozen encoder, written
    as a table for training classifiers on it."""
    layers = read_encoder(read_table(spark, data_dir, "image_encoder"), ENCODER)
    path = os.path.join(work_dir(spark, "encode_sign_images"), "features")
    encode_pictures(usable_signs(spark, data_dir), layers, "rgb", "height", "width").write.parquet(path)
    return spark.read.parquet(path)


def per_stored_value(gradient, channels):
    """A gradient by three interleaved channels as one by the values that a picture stores."""
    pixel = lambda p, c: F.get(gradient, 3 * p + c)
    pixels = F.sequence(F.lit(0), (F.size(gradient) / 3 - 1).cast("int"))
    return (
        F.when(channels == 3, gradient)
        .when(channels == 4, F.flatten(F.transform(pixels, lambda p: F.array(pixel(p, 0), pixel(p, 1), pixel(p, 2), F.lit(0.0)))))
        .when(channels == 1, F.transform(pixels, lambda p: pixel(p, 0) + pixel(p, 1) + pixel(p, 2)))
    )


def sign_encoder_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each stored value of a sign picture changes the evidence for its class: the inner product
    of its encoder features with what sets the class's training pictures apart from all."""
    layers = read_encoder(read_table(spark, data_dir, "image_encoder"), ENCODER)
    directions = class_directions(encode_sign_images(spark, data_dir).where(F.col("split") == "train"), "class_id")
    signs = usable_images(read_table(spark, data_dir, "sign_images")).select(
        "image_id", "split", "class_id", F.col("image.channels").alias("channels"), F.col("image.height").alias("height"),
        F.col("image.width").alias("width"), rgb_data(F.col("image")).alias("rgb"))
    found = picture_evidence(signs, layers, directions, "class_id", "rgb", "height", "width")
    return found.select("image_id", "split", "class_id", "evidence", per_stored_value(F.col("gradient"), F.col("channels")).alias("gradient"))


def sign_encoder_heatmaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-activation maps of the usable test pictures from the stored encoder's last layer, whose
    gradient is what sets the training pictures of the class apart."""
    features = encode_sign_images(spark, data_dir)
    directions = class_directions(features.where(F.col("split") == "train"), "class_id")
    ways = spark.createDataFrame([(c, d.tolist()) for c, d in directions.items()], "class_id int, gradients array<double>")
    channels = len(read_encoder(read_table(spark, data_dir, "image_encoder"), ENCODER)[-1][0])
    side = F.sqrt(F.size("features") / channels).cast("int")
    maps = features.where(F.col("split") == "test").join(ways, "class_id").select(
        "image_id", "class_id", F.col("features").alias("activations"), "gradients", F.lit(channels).alias("channels"),
        side.alias("height"), side.alias("width"))
    return scale_heatmap(grad_cam(maps)).select("image_id", "class_id", "height", "width", "heatmap")


def sign_transfer_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """A logistic head fitted on the frozen encoder's features of the training pictures;
    predicts every usable test picture."""
    features = encode_sign_images(spark, data_dir)
    base = work_dir(spark, "sign_transfer_head")
    model = FT.fit_logistic(features.where(F.col("split") == "train"), "features", "class_id", max_iter=100, reg=1e-3, standardize=True)
    FT.save_weights(model, base)
    preds = FT.predict_classes(model, features.where(F.col("split") == "test"), "features", ["image_id", "class_id"])
    path = os.path.join(base, "predictions")
    preds.select("image_id", F.col("class_id").alias("label"), "prediction").write.parquet(path)
    return spark.read.parquet(path)


def sign_multilayer_head(spark: SparkSession, data_dir: str, hidden: tuple[int, ...] = (64,)) -> DataFrame:
    """A head with hidden layers fitted on the frozen encoder's features of the training
    pictures, for classes that no linear head separates; predicts every usable test picture."""
    features = encode_sign_images(spark, data_dir)
    train = features.where(F.col("split") == "train")
    classes = train.agg(F.max("class_id")).first()[0] + 1
    base = work_dir(spark, "sign_multilayer_head")
    model = FT.fit_multilayer(train, "features", "class_id", list(hidden), classes)
    FT.save_weights(model, base)
    preds = FT.predict_classes(model, features.where(F.col("split") == "test"), "features", ["image_id", "class_id"])
    path = os.path.join(base, "predictions")
    preds.select("image_id", F.col("class_id").alias("label"), "prediction").write.parquet(path)
    return spark.read.parquet(path)


GRAYSCALE_SIGN_IMAGES_SQL = """
SELECT image_id, image.height AS height, image.width AS width,
       CASE WHEN image.channels = 1 THEN list_transform(image.data, lambda v: CAST(v AS DOUBLE))
            ELSE list_transform(range(image.height * image.width), lambda p:
                   0.299::DOUBLE * image.data[p * image.channels + 1]
                 + 0.587::DOUBLE * image.data[p * image.channels + 2]
                 + 0.114::DOUBLE * image.data[p * image.channels + 3]) END AS gray
FROM sign_images
WHERE image IS NOT NULL AND image.data IS NOT NULL AND image.height > 0 AND image.width > 0
  AND image.channels IN (1, 3, 4) AND len(image.data) = image.height * image.width * image.channels
"""
