"""Readers, label helpers and picture functions on small hand-made inputs."""

import os
import struct
import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from loom.functions.images import IMAGENET_MEAN, IMAGENET_STD, denormalize, grey_channels, normalize, to_unit_range
from loom.functions.text import clean_tokens
from loom.operators import labels as LB
from loom.operators.datasets import assign_batches, shuffled_order
from loom.operators.metrics import mean_cross_entropy
from loom.operators.resize import resize_picture
from loom.sources.files import read_image_folder, read_labelled_csv, read_lines, read_splits


def _png(path, pixels):
    """Writes a made-up 8-bit grey picture as a PNG file."""
    h, w = pixels.shape
    raw = b"".join(b"\x00" + bytes(row.astype(np.uint8)) for row in pixels)

    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)

    with open(path, "wb") as f:
        f.write(b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 0, 0, 0, 0)) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


def test_read_image_folder_takes_split_and_class_from_folders(spark):
    root = tempfile.mkdtemp(prefix="loom-images-")
    for split, cls in [("train", "Happy"), ("train", "Sad"), ("test", "Happy")]:
        os.makedirs(f"{root}/{split}/{cls}")
        _png(f"{root}/{split}/{cls}/1.png", np.arange(12).reshape(3, 4) * 20)
    rows = read_image_folder(spark, root).select("split", "class_name", "image.height", "image.width").collect()
    assert sorted(tuple(r) for r in rows) == [("test", "Happy", 3, 4), ("train", "Happy", 3, 4), ("train", "Sad", 3, 4)]


def test_text_and_csv_readers(spark):
    d = tempfile.mkdtemp(prefix="loom-files-")
    with open(f"{d}/a.txt", "w") as f:
        f.write("x y\n\nz\n")
    with open(f"{d}/faces.csv", "w") as f:
        f.write("emotion,pixels,Usage\n3,1 2 3,Training\n0,4 5,PublicTest\n")
    assert [r["line"] for r in read_lines(spark, f"{d}/a.txt").collect()] == ["x y", "", "z"]
    rows = read_labelled_csv(spark, f"{d}/faces.csv").collect()
    assert [(r["emotion"], r["Usage"]) for r in rows] == [(3, "Training"), (0, "PublicTest")]
    spark.createDataFrame([(1,)], "v int").write.parquet(f"{d}/tr")
    spark.createDataFrame([(2,)], "v int").write.parquet(f"{d}/te")
    both = read_splits(spark, {"train": f"{d}/tr", "test": f"{d}/te"})
    assert sorted((r["split"], r["v"]) for r in both.collect()) == [("test", 2), ("train", 1)]


def test_label_helpers(spark):
    df = spark.createDataFrame([(1, 1, 0.9), (2, 2, 0.5), (3, 7, 0.96)], "id long, label int, confidence double")
    mapped = df.select(LB.map_labels(F.col("label"), {1: 0}, default=1).alias("y")).collect()
    assert [r["y"] for r in mapped] == [0, 1, 1]
    assert LB.class_subset(df, "label", [1, 7]).count() == 2
    assert [r["id"] for r in LB.filter_confidence(df, above=0.45, at_most=0.95).collect()] == [1, 2]
    assert [r["id"] for r in LB.preview(df, 2, [F.col("confidence").desc()]).collect()] == [3, 1]


def test_label_index_orders(spark):
    df = spark.createDataFrame([(1, 0, "b"), (1, 1, "a"), (2, 0, "c"), (2, 1, "c")], "id long, pos int, tag string")
    freq = {r["tag"]: r["label_id"] for r in LB.label_index(df, "tag", "frequency", "id", "pos").collect()}
    first = {r["tag"]: r["label_id"] for r in LB.label_index(df, "tag", "first", "id", "pos").collect()}
    alpha = {r["tag"]: r["label_id"] for r in LB.label_index(df, "tag", "alpha").collect()}
    assert freq == {"c": 0, "b": 1, "a": 2} and first == {"b": 0, "a": 1, "c": 2} and alpha == {"a": 0, "b": 1, "c": 2}


def test_align_and_decode(spark):
    df = spark.createDataFrame([(1, [None, 0, 1, 1, None], [3, 7], [5, -100])], "id long, w array<int>, t array<int>, p array<int>")
    assert df.select(LB.align_labels(F.col("w"), F.col("t"))).first()[0] == [-100, 3, 7, 7, -100]
    index = spark.createDataFrame([(5, "NOUN")], "tag_id int, tag string")
    decoded = LB.decode_ids(df, "id", "p", index, "tag_id", "tag", "pred_tag").collect()
    assert [(r["position"], r["pred_tag"]) for r in decoded] == [(0, "NOUN")]


def test_picture_functions(spark):
    df = spark.createDataFrame([([0.0, 255.0, 51.0, 204.0, 0.0, 255.0],)], "v array<double>")
    unit = df.select(to_unit_range(F.col("v")).alias("u"))
    assert unit.first()["u"] == pytest.approx([0, 1, 0.2, 0.8, 0, 1])
    half = unit.select(normalize(F.col("u"), (0.5, 0.5, 0.5), (0.5, 0.5, 0.5), 2).alias("n"))
    assert half.first()["n"] == pytest.approx([-1, 1, -0.6, 0.6, -1, 1])
    back = half.select(denormalize(F.col("n"), (0.5,) * 3, (0.5,) * 3, 2).alias("b")).first()["b"]
    assert back == pytest.approx([0, 1, 0.2, 0.8, 0, 1])
    net = unit.select(denormalize(normalize(F.col("u"), IMAGENET_MEAN, IMAGENET_STD, 2), IMAGENET_MEAN, IMAGENET_STD, 2, (0.0, 1.0)).alias("r"))
    assert net.first()["r"] == pytest.approx([0, 1, 0.2, 0.8, 0, 1])
    grey = spark.createDataFrame([([1, 2],)], "g array<int>").select(grey_channels(F.col("g"))).first()[0]
    assert grey == [1, 2, 1, 2, 1, 2]


def test_clean_tokens_keep_repeats(spark):
    df = spark.createDataFrame([("The film, the FILM's <br />end!",)], "t string")
    assert df.select(clean_tokens(F.col("t"), ["the", "br"])).first()[0] == ["film", "film's", "end"]


def test_shuffled_batches_cover_rows_once(spark):
    df = spark.range(130).withColumnRenamed("id", "row_id")
    a = assign_batches(df, shuffled_order(5, 0, "row_id"), 64).collect()
    b = assign_batches(df, shuffled_order(5, 1, "row_id"), 64).collect()
    assert sorted((r["batch"], r["position"]) for r in a) == sorted((i // 64, i % 64) for i in range(130))
    assert {r["row_id"]: r["batch"] for r in a} != {r["row_id"]: r["batch"] for r in b}


def test_weighted_cross_entropy_ignores_padding(spark):
    df = spark.createDataFrame([([0.0, 0.0], 0, 1.0), ([2.0, 0.0], 0, 3.0), ([1.0, 1.0], -100, 5.0)], "s array<double>, y int, w double")
    row = mean_cross_entropy(df, "s", "y", "w").first()
    expected = (1 * np.log(2) + 3 * (np.log(np.exp(2) + 1) - 2)) / 4
    assert row["n"] == 2 and row["loss"] == pytest.approx(expected)


def test_bilinear_resize_keeps_flat_pictures():
    assert (resize_picture(np.full(10 * 7 * 3, 9), 10, 7, 32, method="bilinear") == 9).all()
