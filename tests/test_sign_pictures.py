"""Encoded and perturbed sign pictures, and the subword tagger, against direct computations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from loom.operators.encoders import INPUT_SIZE, MEAN, DEVIATION, read_encoder
from loom.plans import model_jobs, sign_jobs, tagging_jobs
from loom.session import read_table


def interpolated(picture: np.ndarray) -> np.ndarray:
    """Bilinear resizing by looking up the four neighbours of every point."""
    axes = []
    for size in picture.shape[:2]:
        at = (np.arange(INPUT_SIZE) + 0.5) * size / INPUT_SIZE - 0.5
        low = np.floor(at).astype(int)
        axes.append((np.clip(low, 0, size - 1), np.clip(low + 1, 0, size - 1), at - low))
    (y0, y1, fy), (x0, x1, fx) = axes
    fy, fx = fy[:, None, None], fx[None, :, None]
    row = lambda y: picture[y][:, x0] * (1 - fx) + picture[y][:, x1] * fx
    return row(y0) * (1 - fy) + row(y1) * fy


def test_features_match_a_direct_convolution(spark, tiny_dir):
    layers = read_encoder(read_table(spark, tiny_dir, "image_encoder"), sign_jobs.ENCODER)
    row = sign_jobs.usable_signs(spark, tiny_dir).orderBy("image_id").first()
    x = interpolated(np.array(row["rgb"], float).reshape(row["height"], row["width"], 3))
    x = ((x / 255 - MEAN) / DEVIATION).transpose(2, 0, 1)
    for bias, filters in layers:
        views = np.lib.stride_tricks.sliding_window_view(np.pad(x, ((0, 0), (1, 1), (1, 1))), (3, 3), axis=(1, 2))
        x = np.maximum(np.tensordot(filters, views, axes=([1, 2, 3], [0, 3, 4])) + bias[:, None, None], 0)
        x = np.maximum(np.maximum(x[:, ::2, ::2], x[:, 1::2, ::2]), np.maximum(x[:, ::2, 1::2], x[:, 1::2, 1::2]))
    found = sign_jobs.encode_sign_images(spark, tiny_dir)
    assert found.count() == sign_jobs.usable_signs(spark, tiny_dir).count()
    got = np.array(found.where(F.col("image_id") == row["image_id"]).first()["features"])
    assert got.shape == (32 * 7 * 7,) and np.linalg.norm(got - x.reshape(-1)) <= 1e-4 * np.linalg.norm(x)


def test_adversarial_pictures_and_flips_match_numpy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    head = sign_jobs.sign_head(spark, folder)
    test = {r["image_id"]: r for r in sign_jobs.normalized_signs(spark, folder, "test").collect()}

    def step(row, eps):
        x = np.array(row["x"])
        scores = head.weights @ x + head.bias
        p = np.exp(scores - scores.max()) / np.exp(scores - scores.max()).sum()
        p[row["class_id"]] -= 1
        return np.clip(x * 0.5 + 0.5 + eps * np.sign(p @ head.weights), 0, 1)

    predict = lambda u: int(np.argmax(head.weights @ ((u - 0.5) / 0.5) + head.bias))
    rows = sign_jobs.sign_adversarial_examples(spark, folder).collect()
    assert len(rows) == 3 * len(sign_jobs.EPSILONS) and len({r["label"] for r in rows}) == 3
    for r in rows:
        assert r["image_id"] == min(i for i, t in test.items() if t["class_id"] == r["label"])
        assert r["picture"] == pytest.approx(step(test[r["image_id"]], r["epsilon"]).tolist())
        assert r["prediction"] == predict(np.array(r["picture"]))
    flips = {r["image_id"]: (r["clean_prediction"], r["adv_prediction"]) for r in sign_jobs.sign_prediction_flips(spark, folder, eps=0.05).collect()}
    expected = {i: (predict(step(t, 0)), predict(step(t, 0.05))) for i, t in test.items()}
    assert flips and flips == {i: p for i, p in expected.items() if p[0] == test[i]["class_id"] != p[1]}


def test_subword_tagger_gives_every_encoded_word_a_tag(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = model_jobs.fit_subword_tagger(spark, folder).collect()
    sentences = {r["sent_id"]: r for r in tagging_jobs.subword_sentences(spark, folder).where("split = 'test'").collect()}
    expected = {(s, w) for s, r in sentences.items() for w in r["word_ids"] if w >= 0}
    assert len(rows) == len(expected) and {(r["sent_id"], r["position"]) for r in rows} == expected
    for r in rows:
        s = sentences[r["sent_id"]]
        assert (r["word"], r["true_tag"], r["pieces"]) == (
            s["tokens"][r["position"]], s["tags"][r["position"]], s["word_ids"].count(r["position"]))
    assert np.mean([r["true_tag"] == r["pred_tag"] for r in rows]) >= 0.85
