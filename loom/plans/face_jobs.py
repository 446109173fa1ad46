"""Facial-expression picture jobs over ``face_pixels`` and the stored ``linear_heads``.

A ``face_pixels`` row is a valid picture when its pixel string holds exactly
48 x 48 ASCII-digit tokens of value 0..255; its split is 'train' for usage
'Training' and 'test' otherwise. The stored model ``emotion-linear-v1`` scores a
picture normalized to -1..1 as ``bias + weights . x``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loom.functions.arrays import argmax, cross_entropy, softmax_confidence
from loom.operators import augment as A
from loom.operators import datasets as D
from loom.operators.activation_maps import grad_cam, scale_heatmap
from loom.operators import linear as L
from loom.operators import metrics as M
from loom.session import read_table, work_dir
from loom.sources.pixels import emotion_name, parse_pixels, rejected_pixels, usage_split
from loom.sources.sinks import write_by_class

EMOTION_MODEL = "emotion-linear-v1"
NUM_EMOTIONS = 7
TRAIN_USAGE = "Training"
SEED = 17


def face_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "face_pixels")


def valid_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(row_id, emotion, usage, split, pixels array<int>)`` for valid pictures."""
    faces = parse_pixels(face_rows(spark, data_dir))
    return faces.withColumn("split", usage_split(F.col("usage"), TRAIN_USAGE))


def emotion_head(spark: SparkSession, data_dir: str) -> L.LinearHead:
    return L.LinearHead.from_table(read_table(spark, data_dir, "linear_heads"), EMOTION_MODEL)


def scored_faces(spark: SparkSession, data_dir: str, faces: DataFrame | None = None) -> DataFrame:
    """Valid faces with ``scores``, ``prediction`` and ``confidence`` under the stored model."""
    faces = valid_faces(spark, data_dir) if faces is None else faces
    scored = L.score_pixels(
        faces, emotion_head(spark, data_dir), "pixels", ["row_id", "emotion", "usage"], "row_id long, emotion int, usage string"
    )
    return scored.withColumn("prediction", argmax(F.col("scores"))).withColumn(
        "confidence", softmax_confidence(F.col("scores"))
    )


def test_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_faces(spark, data_dir).where(F.col("usage") != TRAIN_USAGE)


# ---------------------------------------------------------------- dataset build


def emotion_dataset(faces: DataFrame) -> DataFrame:
    return faces.select("row_id", "split", emotion_name(F.col("emotion")).alias("class_name"), "pixels")


def run_emotion_dataset_build(raw: DataFrame, out_dir: str) -> dict[str, str]:
    """Quarantines invalid rows, writes valid pictures by split and class, and reports counts."""
    paths = {k: os.path.join(out_dir, k) for k in ("quarantine", "images", "counts")}
    rejected_pixels(raw).write.parquet(paths["quarantine"])
    valid = parse_pixels(raw).withColumn("split", usage_split(F.col("usage"), TRAIN_USAGE))
    write_by_class(emotion_dataset(valid), paths["images"])
    images = raw.sparkSession.read.parquet(paths["images"])
    images.groupBy("split", "class_name").agg(F.count(F.lit(1)).alias("n")).write.parquet(paths["counts"])
    return paths


def emotion_dataset_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pictures by split and class name, written by class after quarantining bad rows."""
    paths = run_emotion_dataset_build(face_rows(spark, data_dir), work_dir(spark, "emotion_dataset_build"))
    return spark.read.parquet(paths["images"]).select("row_id", "split", "class_name", "pixels")


def rejected_pixel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pixel rows that are not a 48 x 48 picture, with the value count and the reason."""
    return rejected_pixels(face_rows(spark, data_dir))


def image_folder_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes valid pictures into split/class folders, reads them back and labels classes
    by their position among the train folders' names (code-point order)."""
    path = os.path.join(work_dir(spark, "image_folder_labels"), "images")
    write_by_class(emotion_dataset(valid_faces(spark, data_dir)), path)
    images = spark.read.parquet(path).select("row_id", "split", "class_name")
    names = images.where(F.col("split") == "train").select("class_name").distinct()
    by_name = Window.orderBy("class_name")
    labels = names.select("class_name", (F.row_number().over(by_name) - 1).cast("int").alias("folder_label"))
    # At most seven class names exist (the emotion names), so the label table is tiny.
    return images.join(F.broadcast(labels), "class_name", "left").select("row_id", "split", "class_name", "folder_label")


def emotion_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pictures per split and emotion, with each split's largest-to-smallest ratio."""
    balance = D.class_balance(valid_faces(spark, data_dir), "split", "emotion")
    return balance.select("split", "emotion", emotion_name(F.col("emotion")).alias("class_name"), "n", "imbalance")


def training_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_faces(spark, data_dir).where(F.col("usage") == TRAIN_USAGE)


def emotion_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse-frequency weights N / (7 n_c) over valid training pictures."""
    return D.class_weights(training_faces(spark, data_dir), "emotion", NUM_EMOTIONS).select("emotion", "n", "weight")


def emotion_train_val_split(spark: SparkSession, data_dir: str, seed=SEED) -> DataFrame:
    """Exact seeded 80/20 split of the valid training pictures."""
    split = D.exact_split(training_faces(spark, data_dir), "row_id", [0.8, 0.2], ["train", "val"], seed)
    return split.select("row_id", "part")


def first_k_per_class(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The first ``k`` valid training pictures of each emotion by row id."""
    rows = D.first_k_per_class(training_faces(spark, data_dir), "emotion", [F.col("row_id").asc()], k)
    return rows.select("emotion", emotion_name(F.col("emotion")).alias("class_name"), "row_id", F.col("position").cast("int"))


def sample_per_class(spark: SparkSession, data_dir: str, k: int = 1, seed=SEED) -> DataFrame:
    """``k`` seeded random valid test pictures of each emotion."""
    return D.sample_per_class(test_faces(spark, data_dir), "emotion", "row_id", k, seed).select("emotion", "row_id")


def assign_batches(spark: SparkSession, data_dir: str, size: int = 64) -> DataFrame:
    """Valid test pictures numbered into batches of ``size`` in row order."""
    return D.assign_batches(test_faces(spark, data_dir), [F.col("row_id").asc()], size).select("row_id", "batch", "position")


# -------------------------------------------------------------- stored model


def score_emotion_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every valid picture; the prediction table is also written as Parquet."""
    table = scored_faces(spark, data_dir).select(
        "row_id", F.col("emotion").alias("label"), "scores", "prediction", "confidence"
    )
    path = os.path.join(work_dir(spark, "score_emotion_linear"), "predictions")
    table.write.parquet(path)
    return spark.read.parquet(path)


def emotion_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted/macro scores on valid test pictures; confusion matrix as a side table."""
    scored = scored_faces(spark, data_dir, test_faces(spark, data_dir))
    side = os.path.join(work_dir(spark, "emotion_model_evaluation"), "confusion")
    M.confusion_matrix(scored.withColumn("_k", F.lit(NUM_EMOTIONS)), [], F.col("_k"), "emotion").write.parquet(side)
    return M.summary_metrics(scored, [], "emotion")


def input_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-entropy gradient at the true class for every input value of each valid picture."""
    faces = valid_faces(spark, data_dir)
    grads = L.input_gradients(faces, emotion_head(spark, data_dir), "pixels", "emotion", ["row_id", "emotion"], "row_id long, emotion int")
    return grads.select("row_id", F.col("emotion").alias("label"), "grad")


def emotion_targeted_attack(spark: SparkSession, data_dir: str, source: int = 2, target: int = 3, eps: float = 0.03, clip=(-1.0, 1.0)) -> DataFrame:
    """Success rate (percent) of a targeted sign step on correctly classified ``source`` test faces.

    One batched pass scores each test face and its perturbed copy; the attacked rows
    are those of class ``source`` that the clean prediction gets right.
    """
    faces = test_faces(spark, data_dir).where(F.col("emotion") == source)
    stepped = L.targeted_sign_step(
        faces, emotion_head(spark, data_dir), "pixels", target, eps, clip, ["row_id", "emotion"], "row_id long, emotion int"
    ).where(F.col("clean_prediction") == source)
    stats = stepped.agg(
        F.count(F.lit(1)).alias("attacked"), F.count_if(F.col("adv_prediction") == target).alias("succeeded")
    )
    return stats.select(
        F.lit(source).alias("source"),
        F.lit(target).alias("target"),
        F.lit(float(eps)).alias("epsilon"),
        F.col("attacked").cast("long").alias("attacked"),
        F.col("succeeded").cast("long").alias("succeeded"),
        F.coalesce(F.try_divide(100.0 * F.col("succeeded"), F.col("attacked")), F.lit(0.0)).alias("success_rate"),
    )


def confident_correct_samples(spark: SparkSession, data_dir: str, above: float = 0.65, seed=SEED) -> DataFrame:
    """Per emotion, one seeded random test picture classified right with high confidence."""
    scored = scored_faces(spark, data_dir, test_faces(spark, data_dir))
    candidates = scored.where((F.col("prediction") == F.col("emotion")) & (F.col("confidence") > F.lit(above)))
    picked = D.sample_per_class(candidates, "emotion", "row_id", 1, seed)
    return picked.select("emotion", "row_id", "confidence")


def emotion_weighted_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted and plain mean cross-entropy on valid test faces (weights from training counts)."""
    weights = emotion_class_weights(spark, data_dir).select(F.col("emotion"), "weight")
    scored = scored_faces(spark, data_dir, test_faces(spark, data_dir))
    nll = scored.select("emotion", cross_entropy(F.col("scores"), F.col("emotion")).alias("nll"))
    weighted = nll.join(weights, "emotion", "left").withColumn("w", F.coalesce(F.col("weight"), F.lit(0.0)))
    agg = weighted.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("w") * F.col("nll")).alias("wl"),
        F.sum("w").alias("ws"),
        F.avg("nll").alias("unweighted_loss"),
    )
    return agg.select(
        F.col("n").cast("long").alias("n"),
        F.when((F.col("n") > 0) & (F.col("ws") > 0), F.col("wl") / F.col("ws")).alias("loss"),
        F.when(F.col("n") > 0, F.col("unweighted_loss")).alias("unweighted_loss"),
    )


def dataset_split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per split value of each labelled table."""
    parts = [
        D.split_sizes(read_table(spark, data_dir, "reviews"), "reviews", "split"),
        D.split_sizes(read_table(spark, data_dir, "tagged_sentences"), "tagged_sentences", "split"),
        D.split_sizes(face_rows(spark, data_dir), "face_pixels", "usage"),
        D.split_sizes(read_table(spark, data_dir, "sign_images"), "sign_images", "split"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ oracle SQL

_VALID_SQL = r"""
WITH tok AS (
  SELECT *, list_filter(regexp_split_to_array(pixels, '[ \t\n\r\f\v]+'), lambda t: t <> '') AS toks FROM face_pixels),
chk AS (
  SELECT *, len(toks) AS k,
         list_bool_and(list_transform(toks, lambda t: regexp_full_match(t, '0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])'))) AS ok
  FROM tok),
valid AS (
  SELECT row_id, emotion, usage, CASE WHEN usage = 'Training' THEN 'train' ELSE 'test' END AS split,
         list_transform(toks, lambda t: CAST(t AS INTEGER)) AS pix
  FROM chk WHERE k = 2304 AND ok),
names AS (SELECT ['Angry', 'Disgust', 'Fear', 'Happy', 'Sad', 'Surprise', 'Neutral'] AS n)
"""

_SCORES_SQL = _VALID_SQL + """,
head AS (SELECT DISTINCT class_id, bias, weights FROM linear_heads WHERE model = 'emotion-linear-v1'),
xv AS (SELECT row_id, unnest(range(len(pix))) AS i, unnest(pix) AS v FROM valid),
wv AS (SELECT class_id, bias, unnest(range(len(weights))) AS i, unnest(weights) AS w FROM head),
sc AS (SELECT row_id, class_id, any_value(bias) + sum(w * ((v / 255.0 - 0.5) / 0.5)) AS score
       FROM xv JOIN wv USING (i) GROUP BY row_id, class_id),
sl AS (SELECT row_id, list(score ORDER BY class_id) AS scores FROM sc GROUP BY row_id),
scored AS (
  SELECT v.row_id, v.emotion, v.usage, sl.scores,
         CAST(list_position(sl.scores, list_max(sl.scores)) - 1 AS INTEGER) AS prediction,
         1.0 / list_sum(list_transform(sl.scores, lambda s: exp(s - list_max(sl.scores)))) AS confidence,
         list_max(sl.scores) + ln(list_sum(list_transform(sl.scores, lambda s: exp(s - list_max(sl.scores))))) - sl.scores[v.emotion + 1] AS nll
  FROM valid v JOIN sl USING (row_id))
"""

REJECTED_PIXEL_ROWS_SQL = _VALID_SQL + """
SELECT row_id, CAST(k AS INTEGER) AS n_values, CASE WHEN k <> 2304 THEN 'count' ELSE 'value' END AS reason
FROM chk WHERE NOT (k = 2304 AND ok)
"""
EMOTION_DATASET_BUILD_SQL = _VALID_SQL + "SELECT row_id, split, (SELECT n FROM names)[emotion + 1] AS class_name, pix AS pixels FROM valid"
IMAGE_FOLDER_LABELS_SQL = _VALID_SQL + """,
ds AS (SELECT row_id, split, (SELECT n FROM names)[emotion + 1] AS class_name FROM valid),
lab AS (SELECT class_name, CAST(row_number() OVER (ORDER BY class_name) - 1 AS INTEGER) AS folder_label
        FROM (SELECT DISTINCT class_name FROM ds WHERE split = 'train'))
SELECT row_id, split, ds.class_name, folder_label FROM ds LEFT JOIN lab USING (class_name)
"""
EMOTION_CLASS_BALANCE_SQL = _VALID_SQL + """,
c AS (SELECT split, emotion, count(*) AS n FROM valid GROUP BY ALL)
SELECT split, emotion, (SELECT n FROM names)[emotion + 1] AS class_name, n,
       max(n) OVER (PARTITION BY split) / min(n) OVER (PARTITION BY split) AS imbalance
FROM c
"""
EMOTION_CLASS_WEIGHTS_SQL = _VALID_SQL + """
SELECT emotion, count(*) AS n,
       (SELECT count(*) FROM valid WHERE usage = 'Training') / (7.0 * count(*)) AS weight
FROM valid WHERE usage = 'Training' GROUP BY emotion
"""
EMOTION_TRAIN_VAL_SPLIT_SQL = _VALID_SQL + f"""
SELECT row_id,
       CASE WHEN row_number() OVER (ORDER BY md5(concat_ws(':', '{SEED}', CAST(row_id AS VARCHAR))), row_id)
                 <= floor(0.8 * (SELECT count(*) FROM valid WHERE usage = 'Training'))
            THEN 'train' ELSE 'val' END AS part
FROM valid WHERE usage = 'Training'
"""
FIRST_K_PER_CLASS_SQL = _VALID_SQL + """
SELECT emotion, class_name, row_id, CAST(position AS INTEGER) AS position FROM (
  SELECT emotion, (SELECT n FROM names)[emotion + 1] AS class_name, row_id,
         row_number() OVER (PARTITION BY emotion ORDER BY row_id) AS position
  FROM valid WHERE usage = 'Training') WHERE position <= 5
"""
SAMPLE_PER_CLASS_SQL = _VALID_SQL + f"""
SELECT emotion, row_id FROM (
  SELECT emotion, row_id,
         row_number() OVER (PARTITION BY emotion ORDER BY md5(concat_ws(':', '{SEED}', CAST(row_id AS VARCHAR))), row_id) AS r
  FROM valid WHERE usage <> 'Training') WHERE r = 1
"""
ASSIGN_BATCHES_SQL = _VALID_SQL + """
SELECT row_id, CAST((r - 1) // 64 AS INTEGER) AS batch, CAST((r - 1) % 64 AS INTEGER) AS position FROM (
  SELECT row_id, row_number() OVER (ORDER BY row_id) AS r FROM valid WHERE usage <> 'Training')
"""
SCORE_EMOTION_LINEAR_SQL = _SCORES_SQL + "SELECT row_id, emotion AS label, scores, prediction, confidence FROM scored"
EMOTION_MODEL_EVALUATION_SQL = _SCORES_SQL + """,
l AS (SELECT emotion AS label, prediction FROM scored WHERE usage <> 'Training'),
k AS (
  SELECT cls, sum(sup) AS support, sum(tp) AS tp, sum(pp) AS predicted
  FROM (SELECT label AS cls, 1 AS sup, CASE WHEN label = prediction THEN 1 ELSE 0 END AS tp, 0 AS pp FROM l
        UNION ALL SELECT prediction, 0, 0, 1 FROM l) GROUP BY cls),
r AS (SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS p,
                CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS rc FROM k),
f AS (SELECT *, CASE WHEN p + rc = 0 THEN 0.0 ELSE 2 * p * rc / (p + rc) END AS f1 FROM r)
SELECT coalesce(sum(support), 0) AS n, sum(tp) / sum(support) AS accuracy,
       sum(p * support) / sum(support) AS weighted_precision, sum(rc * support) / sum(support) AS weighted_recall,
       sum(f1 * support) / sum(support) AS weighted_f1,
       avg(p) AS macro_precision, avg(rc) AS macro_recall, avg(f1) AS macro_f1
FROM f
"""
CONFIDENT_CORRECT_SAMPLES_SQL = _SCORES_SQL + f"""
SELECT emotion, row_id, confidence FROM (
  SELECT emotion, row_id, confidence,
         row_number() OVER (PARTITION BY emotion ORDER BY md5(concat_ws(':', '{SEED}', CAST(row_id AS VARCHAR))), row_id) AS r
  FROM scored WHERE usage <> 'Training' AND prediction = emotion AND confidence > 0.65) WHERE r = 1
"""
EMOTION_WEIGHTED_LOSS_SQL = _SCORES_SQL + """,
w AS (SELECT emotion, (SELECT count(*) FROM valid WHERE usage = 'Training') / (7.0 * count(*)) AS weight
      FROM valid WHERE usage = 'Training' GROUP BY emotion),
t AS (SELECT s.emotion, s.nll, coalesce(w.weight, 0.0) AS wt FROM scored s LEFT JOIN w USING (emotion) WHERE s.usage <> 'Training')
SELECT count(*) AS n,
       CASE WHEN count(*) > 0 AND sum(wt) > 0 THEN sum(wt * nll) / sum(wt) END AS loss,
       CASE WHEN count(*) > 0 THEN avg(nll) END AS unweighted_loss
FROM t
"""
DATASET_SPLIT_SIZES_SQL = """
SELECT 'reviews' AS dataset, split, count(*) AS n FROM reviews GROUP BY split
UNION ALL SELECT 'tagged_sentences', split, count(*) FROM tagged_sentences GROUP BY split
UNION ALL SELECT 'face_pixels', usage, count(*) FROM face_pixels GROUP BY usage
UNION ALL SELECT 'sign_images', split, count(*) FROM sign_images GROUP BY split
"""



# ------------------------------------------------------------ activation maps


def emotion_grad_cam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scaled class-activation maps of the captured feature maps."""
    maps = read_table(spark, data_dir, "feature_maps")
    return scale_heatmap(grad_cam(maps)).select("map_id", "row_id", "target_class", "heatmap")


EMOTION_GRAD_CAM_SQL = """
WITH f AS (
  SELECT map_id, row_id, target_class, channels AS c, height * width AS hw,
         list_transform(activations, lambda v: CAST(v AS DOUBLE)) AS a,
         list_transform(gradients, lambda v: CAST(v AS DOUBLE)) AS g
  FROM feature_maps),
al AS (SELECT *, list_transform(range(c), lambda k: list_sum(g[k * hw + 1 : (k + 1) * hw]) / hw) AS alpha FROM f),
x AS (SELECT map_id, row_id, target_class, unnest(range(hw)) AS j, a, alpha, hw FROM al),
cam AS (
  SELECT map_id, row_id, target_class, j,
         greatest(0.0, list_sum(list_transform(range(len(alpha)), lambda k: alpha[k + 1] * a[k * hw + j + 1]))) AS v
  FROM x),
mm AS (SELECT map_id, min(v) AS lo, max(v) AS hi FROM cam GROUP BY map_id)
SELECT cam.map_id, any_value(row_id) AS row_id, any_value(target_class) AS target_class,
       list(CASE WHEN hi > lo THEN CAST(floor(255.0 * (v - lo) / (hi - lo)) AS INTEGER) ELSE 0 END ORDER BY j) AS heatmap
FROM cam JOIN mm USING (map_id) GROUP BY cam.map_id
"""


# ------------------------------------------------------------- augmentation

AUGMENT_EPOCH = 0


def training_pictures(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(row_id, pixels)`` of the valid training pictures, with a byte for each pixel."""
    return training_faces(spark, data_dir).select("row_id", A.as_bytes(F.col("pixels")).alias("pixels"))


def affine_augment(spark: SparkSession, data_dir: str, seed=SEED, epoch: int = AUGMENT_EPOCH) -> DataFrame:
    """Random rotation, shift, shear and zoom of the valid training pictures."""
    return A.affine_augment(training_pictures(spark, data_dir), "pixels", 48, 48, seed, epoch)


def color_jitter_augment(spark: SparkSession, data_dir: str, seed=SEED, epoch: int = AUGMENT_EPOCH) -> DataFrame:
    """Random brightness, contrast, saturation and hue changes of the valid training pictures."""
    return A.color_jitter_augment(training_pictures(spark, data_dir), "pixels", 48 * 48, seed, epoch)


def cutout_noise_augment(spark: SparkSession, data_dir: str, seed=SEED, epoch: int = AUGMENT_EPOCH) -> DataFrame:
    """Random cut-out patches and Gaussian noise on the valid training pictures."""
    return A.cutout_noise_augment(training_pictures(spark, data_dir), "pixels", 48, 48, seed, epoch)


def overlay_heatmaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each activation map, resized and colour-mapped, blended half and half into its picture."""
    maps = emotion_grad_cam(spark, data_dir).select("map_id", "row_id", "target_class", F.col("heatmap"))
    faces = valid_faces(spark, data_dir).select("row_id", "pixels")
    joined = maps.join(faces, "row_id")
    return A.overlay_heatmaps(joined, "heatmap", 6, 6, "pixels", 48, 48, 0.5)
