"""Laws that the jobs must keep on the given tables, checked against direct computations."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from loom.plans import face_jobs, graph_jobs, model_jobs, review_jobs, sign_jobs
from support import duckdb_over


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.1")


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_quantile_threshold_meets_rank_bound(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    row = graph_jobs.quantile_threshold(spark, d).first()
    degrees = sorted(r[0] for r in duckdb_over(d).execute(graph_jobs.NODE_DEGREES_SQL.replace("SELECT node, degree FROM deg", "SELECT degree FROM deg")).fetchall())
    n = len(degrees)
    assert row["nodes"] == n
    target, slack = math.ceil(0.9 * n), math.ceil(0.01 * n)
    positions = [i + 1 for i, d in enumerate(degrees) if d == row["threshold"]]
    assert any(abs(p - target) <= slack for p in positions)


def test_quantile_rule_triangles_use_that_threshold(spark, small_dir):
    t = graph_jobs.quantile_threshold(spark, small_dir).first()["threshold"]
    got = {tuple(r) for r in graph_jobs.heavy_triangles_quantile_rule(spark, small_dir).collect()}
    sql = graph_jobs._heavy_sql("SELECT a, b, c FROM tri", threshold=str(t))
    assert got == {tuple(r) for r in duckdb_over(small_dir).execute(sql).fetchall()}


def test_flip_share_and_mirror(spark, mid_dir):
    rows = sign_jobs.random_flip_augment(spark, mid_dir).collect()
    n = len(rows)
    share = sum(r["flipped"] for r in rows) / n
    assert abs(share - 0.5) <= 4 * math.sqrt(0.25 / n)
    originals = {r["image_id"]: (r["width"], r["rgb"]) for r in sign_jobs.usable_signs(spark, mid_dir).collect()}
    for r in rows[:20]:
        width, rgb = originals[r["image_id"]]
        img = np.array(rgb).reshape(-1, width, 3)
        expected = img[:, ::-1, :] if r["flipped"] else img
        assert (np.array(r["data"]).reshape(img.shape) == expected).all()


def test_fitted_tagger_accuracy(spark, mid_dir):
    rows = model_jobs.fit_tagger(spark, mid_dir)
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("true_tag") == F.col("pred_tag")).cast("double")).alias("acc")).first()
    assert stats["n"] >= 5000 and stats["acc"] >= 0.85


def test_fitted_sentiment_accuracy(spark, mid_dir):
    rows = review_jobs.fit_sentiment_classifier(spark, mid_dir)
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("acc")).first()
    assert stats["n"] >= 1000 and stats["acc"] >= 0.6


def test_fitted_emotion_head(spark, mid_dir):
    rows = model_jobs.fit_emotion_head(spark, mid_dir)
    acc = rows.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    predicted = {r[0] for r in rows.select("prediction").distinct().collect()}
    trained = {r[0] for r in face_jobs.training_faces(spark, mid_dir).select("emotion").distinct().collect()}
    assert acc >= 0.5 and trained <= predicted


def test_fitted_sign_head(spark, mid_dir):
    rows = sign_jobs.fit_sign_head(spark, mid_dir)
    assert rows.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0] >= 0.6


def test_targeted_attack_matches_numpy(spark, small_dir):
    head = face_jobs.emotion_head(spark, small_dir)
    faces = face_jobs.test_faces(spark, small_dir).collect()
    attacked = succeeded = 0
    for f in faces:
        x = (np.array(f["pixels"], dtype=float) / 255.0 - 0.5) / 0.5
        s = head.bias + head.weights @ x
        if f["emotion"] != 2 or int(np.argmax(s)) != 2:
            continue
        attacked += 1
        p = np.exp(s - s.max()) / np.exp(s - s.max()).sum()
        p[3] -= 1
        adv = np.clip(x - 0.03 * np.sign(p @ head.weights), -1, 1)
        succeeded += int(np.argmax(head.bias + head.weights @ adv)) == 3
    row = face_jobs.emotion_targeted_attack(spark, small_dir).first()
    assert (row["attacked"], row["succeeded"]) == (attacked, succeeded)
    assert row["success_rate"] == pytest.approx(100.0 * succeeded / attacked if attacked else 0.0)


def test_input_gradients_match_numpy(spark, small_dir):
    head = face_jobs.emotion_head(spark, small_dir)
    rows = {r["row_id"]: r for r in face_jobs.input_gradients(spark, small_dir).collect()}
    for f in face_jobs.valid_faces(spark, small_dir).limit(5).collect():
        x = (np.array(f["pixels"], dtype=float) / 255.0 - 0.5) / 0.5
        s = head.bias + head.weights @ x
        p = np.exp(s - s.max()) / np.exp(s - s.max()).sum()
        p[f["emotion"]] -= 1
        assert np.allclose(rows[f["row_id"]]["grad"], p @ head.weights)


def test_robustness_at_zero_epsilon_is_clean_accuracy(spark, mid_dir):
    rows = {r["epsilon"]: r for r in sign_jobs.sign_fgsm_robustness(spark, mid_dir).collect()}
    assert sorted(rows) == sign_jobs.EPSILONS
    assert len({r["n"] for r in rows.values()}) == 1
    assert rows[0.0]["accuracy"] >= rows[0.1]["accuracy"]


def test_transfer_head_on_frozen_features(spark, mid_dir):
    rows = sign_jobs.sign_transfer_head(spark, mid_dir)
    test_rows = sign_jobs.usable_signs(spark, mid_dir).where(F.col("split") == "test").count()
    assert rows.count() == test_rows
    assert rows.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0] >= 0.6


def test_multilayer_head_learns(spark, mid_dir):
    rows = sign_jobs.sign_multilayer_head(spark, mid_dir).collect()
    assert len({r.image_id for r in rows}) == len(rows) > 0
    assert sum(r.label == r.prediction for r in rows) / len(rows) >= 0.5
