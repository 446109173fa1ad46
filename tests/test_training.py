"""Trained networks, whole-sentence tagging and the backward pass through the stored encoder."""

import itertools
import math
import os
from collections import Counter

import numpy as np
import pytest

from loom.operators.encoders import encode_picture, evidence_gradient, read_encoder
from loom.operators.networks import DenseNetwork
from loom.operators.sequences import likeliest_path, tag_sequences
from loom.operators.training import train
from loom.plans import model_jobs, network_jobs, sign_jobs


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.1")


def share(rows, label="label", prediction="prediction"):
    return sum(r[label] == r[prediction] for r in rows) / len(rows)


def two_classes(spark, n):
    rows = [(i, "val" if i % 5 == 0 else "train", i % 2, [float(i % 2), math.sin(i), 1.0]) for i in range(n)]
    return spark.createDataFrame(rows, "key long, split string, label int, x array<double>")


def test_many_tasks_train_one_network(spark):
    """Enough rows for several tasks, whose weights are averaged."""
    network = DenseNetwork(3, (), 2)
    found = train(network, two_classes(spark, 2000), 6, 8, rate=0.05, patience=1)
    assert found.log.where("split = 'train' AND epoch = 1").select("task").distinct().count() > 1
    sizes = Counter()
    for r in found.log.collect():
        sizes[r.epoch, r.split] += r.batch_size
        assert r.correct <= r.batch_size <= 8
    assert set(sizes.values()) == {1600, 400} and found.best["accuracy"].value == 1
    again = train(network, two_classes(spark, 2000).repartition(3), 1, 8, rate=0.05)
    assert again.best["loss"].weights == pytest.approx(train(network, two_classes(spark, 2000), 1, 8, rate=0.05).best["loss"].weights, abs=1e-9)


def test_without_rows_the_first_weights_stay(spark):
    network = DenseNetwork(3, (), 2)
    assert (train(network, two_classes(spark, 0), 2, 8).best["loss"].weights == network.start(17)).all()


def test_emotion_checkpoints(spark, mid_dir):
    rows = network_jobs.train_emotion_checkpoints(spark, mid_dir).collect()
    for name in ("loss", "accuracy"):
        own = [r for r in rows if r.checkpoint == name]
        assert share(own) >= 0.5 and len({r.epoch for r in own}) == 1 and len(own) * 2 == len(rows)
    assert all(0 < r.confidence <= 1 for r in rows)


def test_minibatch_head_of_signs(spark, mid_dir):
    assert share(network_jobs.sign_minibatch_head(spark, mid_dir).collect()) >= 0.6


def test_recurrent_networks(spark, small_dir):
    rows = network_jobs.compare_recurrent_sentiment(spark, small_dir, epochs=2).collect()
    by_model = {m: {r.review_id for r in rows if r.model == m} for m in ("rnn", "lstm")}
    assert by_model["rnn"] == by_model["lstm"] and len(rows) == 2 * len(by_model["rnn"])
    assert all(0 <= r.probability <= 1 and r.prediction == (r.probability > 0.5) for r in rows)


def test_attention_tagger(spark, mid_dir):
    rows = network_jobs.train_attention_tagger(spark, mid_dir).collect()
    assert share(rows, "true_tag", "pred_tag") >= 0.85
    sizes = Counter(r.sent_id for r in rows)
    assert all(len(r.attention) == sizes[r.sent_id] and min(r.attention) >= 0 and abs(sum(r.attention) - 1) < 1e-3 for r in rows)


def test_likeliest_path_equals_trying_all():
    draw = np.random.default_rng(6)
    for n in range(1, 6):
        words, moves, first = draw.normal(size=(n, 3)), draw.normal(size=(3, 3)), draw.normal(size=3)
        value = lambda p: first[p[0]] + sum(words[i, s] for i, s in enumerate(p)) + sum(moves[a, b] for a, b in zip(p, p[1:]))
        best = max(itertools.product(range(3), repeat=n), key=value)
        path, found = likeliest_path(words, moves, first)
        assert tuple(path) == best and found == pytest.approx(value(best))


def test_tag_sequences(spark, mid_dir):
    rows = model_jobs.likeliest_tag_sequences(spark, mid_dir).collect()
    items = [(t, p) for r in rows for t, p in zip(r.true_tags, r.pred_tags)]
    rules = model_jobs.fit_tagger(spark, mid_dir).collect()
    assert sum(t == p for t, p in items) / len(items) >= 0.9 and len(items) == len(rules)
    nothing = spark.createDataFrame([], "sent_id long, tokens array<string>, tags array<string>")
    assert tag_sequences(nothing, nothing).collect() == []


def test_encoder_gradient_equals_finite_differences(spark, tiny_dir):
    layers = [(b.astype(np.float64), f.astype(np.float64)) for b, f in read_encoder(
        spark.read.parquet(f"{tiny_dir}/image_encoder.parquet"), sign_jobs.ENCODER)]
    draw = np.random.default_rng(9)
    data, direction = draw.uniform(0, 255, 20 * 17 * 3), draw.normal(size=1568)
    evidence, gradient = evidence_gradient(data, 20, 17, layers, direction)
    assert evidence == pytest.approx(encode_picture(data, 20, 17, layers) @ direction)
    for _ in range(4):
        step = draw.normal(size=data.shape)
        slope = (encode_picture(data + step * 1e-4, 20, 17, layers) - encode_picture(data - step * 1e-4, 20, 17, layers)) @ direction / 2e-4
        assert gradient @ step == pytest.approx(slope, rel=1e-4)


def test_sign_encoder_gradients(spark, tiny_dir):
    signs = {r.image_id: r for r in sign_jobs.usable_images(spark.read.parquet(f"{tiny_dir}/sign_images.parquet")).collect()}
    rows = sign_jobs.sign_encoder_gradients(spark, tiny_dir).collect()
    trained = {r.class_id for r in signs.values() if r.split == "train"}
    assert {r.image_id for r in rows} == {i for i, r in signs.items() if r.class_id in trained}
    for r in rows:
        image = signs[r.image_id].image
        assert len(r.gradient) == len(image.data)
        assert image.channels != 4 or not any(r.gradient[3::4])
    maps = sign_jobs.sign_encoder_heatmaps(spark, tiny_dir).collect()
    assert all(len(m.heatmap) == 49 and 0 <= min(m.heatmap) <= max(m.heatmap) <= 255 for m in maps)
