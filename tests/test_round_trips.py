"""Jobs without a SQL statement of their result, checked by brute force, round trips or laws."""

import json
import os
import unicodedata
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loom.functions.text import clean_tokens
from loom.operators.subwords import read_vocabulary
from loom.plans import face_jobs, review_jobs, sign_jobs, tagging_jobs, text_jobs
from loom.session import read_table
from support import duckdb_over


def _walk(value, path, out):
    kind = None if value is None else {dict: "struct", list: "array", str: "string", bool: "boolean", int: "long", float: "double"}[type(value)]
    out.setdefault(path, set()).add(kind)
    if isinstance(value, dict):
        for k, v in value.items():
            _walk(v, f"{path}.{k}" if path else k, out)
    elif isinstance(value, list):
        for v in value:
            _walk(v, f"{path}[]", out)


def test_json_inventory_matches_python_on_the_feed(spark, small_dir):
    seen = {}
    for (line,) in duckdb_over(small_dir).execute("SELECT line FROM json_records").fetchall():
        try:
            rec = json.loads(line)
        except ValueError:
            continue
        if isinstance(rec, dict):
            for k, v in rec.items():
                _walk(v, k, seen)

    def merge(kinds):
        kinds = kinds - {None}
        if len(kinds) == 1:
            return kinds.pop()
        return "double" if kinds and kinds <= {"long", "double"} else "string"

    got = {r["path"]: r["type"] for r in text_jobs.json_schema_inventory(spark, small_dir).collect()}
    assert got == {p: merge(k) for p, k in seen.items()}


def test_fgsm_robustness_matches_numpy(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    head = sign_jobs.sign_head(spark, d)
    rows = sign_jobs.normalized_signs(spark, d).where(F.col("split") == "test").collect()
    x = np.array([r["x"] for r in rows])
    y = np.array([r["class_id"] for r in rows])
    p = np.exp(x @ head.weights.T + head.bias - (x @ head.weights.T + head.bias).max(axis=1, keepdims=True))
    p = p / p.sum(axis=1, keepdims=True)
    p[np.arange(len(y)), y] -= 1
    sign = np.sign(p @ head.weights)
    got = {r["epsilon"]: r for r in sign_jobs.sign_fgsm_robustness(spark, d).collect()}
    for eps in sign_jobs.EPSILONS:
        adv = (np.clip(x * 0.5 + 0.5 + eps * sign, 0, 1) - 0.5) / 0.5
        pred = np.argmax(adv @ head.weights.T + head.bias, axis=1)
        assert got[eps]["n"] == len(y)
        assert got[eps]["accuracy"] == pytest.approx(float((pred == y).mean()))


def test_augmentations_are_reproducible_and_in_range(spark, small_dir):
    for job in (face_jobs.affine_augment, face_jobs.color_jitter_augment, face_jobs.cutout_noise_augment):
        a = {r["row_id"]: r["pixels"] for r in job(spark, small_dir, seed=5, epoch=0).collect()}
        b = {r["row_id"]: r["pixels"] for r in job(spark, small_dir, seed=5, epoch=0).collect()}
        c = {r["row_id"]: r["pixels"] for r in job(spark, small_dir, seed=5, epoch=1).collect()}
        assert a == b and a
        assert all(0 <= v <= 255 for px in a.values() for v in px)
        if job is not face_jobs.cutout_noise_augment:
            assert a != c
    train = face_jobs.training_faces(spark, small_dir).count()
    assert len(a) == train


def test_overlay_shape_and_range(spark, small_dir):
    rows = face_jobs.overlay_heatmaps(spark, small_dir).collect()
    assert rows and all(len(r["overlay"]) == 48 * 48 * 3 and 0 <= min(r["overlay"]) and max(r["overlay"]) <= 255 for r in rows)


def test_subword_ids_spell_the_words(spark, small_dir):
    rows = tagging_jobs.pos_subword_dataset(spark, small_dir).collect()
    sentences = {r["sent_id"]: r for r in tagging_jobs.tagged_tokens(spark, small_dir).collect()}
    pieces = {i: p for p, i in read_vocabulary(read_table(spark, small_dir, "subword_vocab")).items()}
    tag_ids = {r["tag"]: r["tag_id"] for r in tagging_jobs.tag_index(spark, small_dir).collect()}
    checked = 0
    for r in rows:
        ids, words, labels = r["input_ids"], r["word_ids"], r["label_ids"]
        assert len(ids) == len(words) == len(labels) == 64 and pieces[ids[0]] == "[CLS]"
        s = sentences[r["sent_id"]]
        spelled = {}
        for i, w in zip(ids, words):
            if w >= 0:
                spelled.setdefault(w, []).append(pieces[i])
        for w, parts in spelled.items():
            assert labels[words.index(w)] == tag_ids[s["tags"][w]]
            text = "".join(p[2:] if p.startswith("##") else p for p in parts)
            cut = w == max(spelled)  # the last word present may be cut by the length limit
            if "[UNK]" not in parts and not cut:
                plain = unicodedata.normalize("NFD", s["tokens"][w].lower())
                assert text == "".join(c for c in plain if unicodedata.category(c) != "Mn")
                checked += 1
    assert checked > 100


def test_review_dataset_split_sizes_and_train_vocabulary(spark, small_dir):
    rows = review_jobs.review_sentiment_dataset(spark, small_dir).collect()
    n = spark.read.parquet(os.path.join(small_dir, "reviews.parquet")).count()
    sizes = {s: sum(r["split"] == s for r in rows) for s in ("train", "val", "test")}
    assert sizes["train"] == int(0.7 * n) and sizes["val"] == int(0.15 * n) and sum(sizes.values()) == n
    assert all(len(r["input_ids"]) == 256 and r["label"] in (0, 1) for r in rows)
    raw = spark.read.parquet(os.path.join(small_dir, "reviews.parquet"))
    stop = review_jobs.default_stop_words()
    tokens = {r["review_id"]: r["t"] for r in raw.select("review_id", clean_tokens(F.col("text"), stop).alias("t")).collect()}
    split = {r["review_id"]: r["split"] for r in rows}
    counts = Counter(t for rid, ts in tokens.items() if split[rid] == "train" for t in ts)
    ids = {t: i + 1 for i, (t, _) in enumerate(sorted(counts.items(), key=lambda kv: (-kv[1], kv[0])))}
    for r in rows:
        expected = [ids.get(t, 0) for t in tokens[r["review_id"]]][:256]
        assert r["input_ids"] == expected + [0] * (256 - len(expected))


def test_rule_tagger_tags_every_token(spark, small_dir):
    rows = tagging_jobs.tag_raw_sentences(spark, small_dir).collect()
    assert rows and all(len(r["tokens"]) == len(r["tags"]) for r in rows)
    pairs = {(t.lower(), g) for r in rows for t, g in zip(r["tokens"], r["tags"])}
    assert ("the", "DET") in pairs and ("of", "ADP") in pairs
    assert all(g == "NUM" for t, g in ((t, g) for r in rows for t, g in zip(r["tokens"], r["tags"])) if t.isdigit())
