"""Small hand-made inputs with known answers for the text, dataset, metric and picture operators."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from loom.functions.text import pad_truncate, tagged_items, unicode_words
from loom.operators import datasets as D
from loom.operators import history as H
from loom.operators import metrics as M
from loom.operators import vocab as V
from loom.operators.linear import targeted_step, untargeted_step
from loom.operators.ranking import global_rank
from loom.operators.resize import resize_picture
from loom.operators.text import top_pairs, word_cooccurrence, word_count
from loom.sources.json_lines import extract_fields, schema_inventory
from loom.sources.pixels import parse_pixels, rejected_pixels

LINES = ["the cat the", "A  b.", ""]


def lines_df(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "line string")


def test_word_count_keeps_empty_tokens(spark):
    got = {r["word"]: r["n"] for r in word_count(lines_df(spark, LINES)).collect()}
    assert got == {"the": 2, "cat": 1, "A": 1, "b.": 1, "": 2}


def test_cooccurrence_pairs_and_law(spark):
    got = {(r["word1"], r["word2"]): r["n"] for r in word_cooccurrence(lines_df(spark, LINES)).collect()}
    assert got == {("cat", "the"): 2, ("the", "the"): 1, ("a", "b"): 1, ("", "a"): 1, ("", "b"): 1}
    long_line = " ".join(["x", "y", "x", "z"] * 30)
    n = sum(r["n"] for r in word_cooccurrence(lines_df(spark, [long_line])).collect())
    assert n == 120 * 119 // 2


def test_cooccurrence_top_pairs_order(spark):
    top = top_pairs(word_cooccurrence(lines_df(spark, LINES)), 2).collect()
    assert [(r["word1"], r["word2"], r["n"], r["rank"]) for r in top] == [("cat", "the", 2, 1), ("", "a", 1, 2)]


def test_unicode_words_split(spark):
    row = spark.createDataFrame([("Café au lait.",)], "s string").select(unicode_words(F.col("s")).alias("w")).first()
    assert row["w"] == ["café", "au", "lait", ""]


def test_tagged_items_split_at_last_slash(spark):
    row = spark.createDataFrame([("a/DET 1/2/NUM oops  w//X",)], "s string").select(tagged_items(F.col("s")).alias("i")).first()
    assert [(x["word"], x["tag"]) for x in row["i"]] == [("a", "DET"), ("1/2", "NUM"), ("w/", "X")]


@pytest.mark.parametrize("ties,expected", [("first", {"c": 2, "b": 3, "a": 4}), ("alpha", {"c": 2, "a": 3, "b": 4})])
def test_vocabulary_ties(spark, ties, expected):
    df = spark.createDataFrame([(1, ["b", "a", "c", "c"])], "id long, tokens array<string>")
    vocab = V.build_vocab(V.token_positions(df, "id", "tokens"), "id", specials=("<PAD>", "<UNK>"), ties=ties)
    got = {r["token"]: r["token_id"] for r in vocab.collect()}
    assert got == {"<PAD>": 0, "<UNK>": 1, **expected}


def test_pad_truncate(spark):
    df = spark.createDataFrame([([5, 6],), ([1, 2, 3, 4, 5],), ([],)], "v array<int>")
    assert [r[0] for r in df.select(pad_truncate(F.col("v"), 4, 0)).collect()] == [[5, 6, 0, 0], [1, 2, 3, 4], [0, 0, 0, 0]]


@pytest.mark.parametrize("n,sizes", [(10, [7, 1, 2]), (90, [62, 13, 15])])
def test_exact_split_sizes(spark, n, sizes):
    df = spark.range(n).withColumnRenamed("id", "row_id").repartition(7)
    split = D.exact_split(df, "row_id", [0.7, 0.15, 0.15], ["train", "val", "test"], seed=3)
    counts = {r["part"]: r["count"] for r in split.groupBy("part").count().collect()}
    assert [counts.get(p, 0) for p in ("train", "val", "test")] == sizes
    again = D.exact_split(df.repartition(3), "row_id", [0.7, 0.15, 0.15], ["train", "val", "test"], seed=3)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, again.collect()))


def test_global_rank_ignores_partitioning(spark):
    df = spark.range(500).select((F.col("id") % 13).alias("k"), F.col("id"))
    a = {r["id"]: r["rank"] for r in global_rank(df, [F.col("k").desc(), F.col("id")], partitions=3).collect()}
    b = {r["id"]: r["rank"] for r in global_rank(df.repartition(11), [F.col("k").desc(), F.col("id")], partitions=8).collect()}
    assert a == b and sorted(a.values()) == list(range(1, 501))


def test_pixel_parse_and_rejects(spark):
    # made-up pixel strings for a 2x2 picture
    df = spark.createDataFrame([(1, " 0 255  51 204 "), (2, "1 2 3"), (3, "1 2 3 256"), (4, "")], "row_id long, pixels string")
    valid = parse_pixels(df, 2, 2).collect()
    assert [(r["row_id"], r["pixels"]) for r in valid] == [(1, [0, 255, 51, 204])]
    assert [((v / 255 - 0.5) / 0.5) for v in valid[0]["pixels"]] == pytest.approx([-1, 1, -0.6, 0.6])
    rejected = {r["row_id"]: (r["n_values"], r["reason"]) for r in rejected_pixels(df, 2, 2).collect()}
    assert rejected == {2: (3, "count"), 3: (4, "value"), 4: (0, "count")}


def test_class_weights(spark):
    df = spark.createDataFrame([(x,) for x in [0, 0, 0, 1, 1, 2]], "label int")
    got = {r["label"]: r["weight"] for r in D.class_weights(df, "label", 3).collect()}
    assert got == pytest.approx({0: 2 / 3, 1: 1.0, 2: 2.0})


def test_summary_metrics(spark):
    df = spark.createDataFrame(list(zip([0, 0, 0, 1, 1, 2], [0, 0, 1, 1, 0, 1])), "label int, prediction int")
    r = M.summary_metrics(df, []).first()
    assert r["accuracy"] == pytest.approx(0.5)
    assert (r["macro_precision"], r["macro_recall"], r["macro_f1"]) == pytest.approx((1 / 3, 0.388889, 0.355556), abs=1e-6)
    assert (r["weighted_precision"], r["weighted_recall"], r["weighted_f1"]) == pytest.approx((0.444444, 0.5, 0.466667), abs=1e-6)
    assert r["weighted_recall"] == pytest.approx(r["accuracy"])


def test_best_epochs_ties_go_early(spark):
    import datetime

    t0 = datetime.datetime(2026, 3, 1)
    rows = [("r", e, "val", 0, 10, loss, 5, t0) for e, loss in zip([1, 2, 3, 4], [0.9, 0.7, 0.7, 0.8])]
    log = spark.createDataFrame(rows, "run string, epoch int, split string, batch int, batch_size int, loss double, correct int, logged_at timestamp")
    got = {r["epoch"]: (r["improves_loss"], r["is_best_loss"]) for r in H.best_epochs(H.training_history(log)).collect()}
    assert got == {1: (True, False), 2: (True, True), 3: (False, False), 4: (False, False)}


def test_sign_steps():
    x, g = np.array([-1.0, 0.0, 0.98]), np.array([-2.0, 0.0, 3.0])
    assert untargeted_step(x, g, 0.03) == pytest.approx([-1, 0, 1])
    assert targeted_step(x, g, 0.03, (-1, 1)) == pytest.approx([-0.97, 0, 0.95])
    assert targeted_step(x, g, 0.03, (0, 1)) == pytest.approx([0, 0, 0.95])


def test_resize_passes_32_through_and_keeps_flat_pictures():
    rng = np.random.default_rng(0)
    img = rng.integers(0, 256, 32 * 32 * 3)
    assert (resize_picture(img, 32, 32, 32) == img).all()
    flat = np.full(17 * 23 * 3, 77)
    assert (resize_picture(flat, 17, 23, 32) == 77).all()


def _walk(value, path, out):
    kind = {dict: "struct", list: "array", str: "string", bool: "boolean", int: "long", float: "double"}.get(type(value))
    if value is None:
        kind = None
    out.setdefault(path, set()).add(kind)
    if isinstance(value, dict):
        for k, v in value.items():
            _walk(v, f"{path}.{k}" if path else k, out)
    if isinstance(value, list):
        for v in value:
            _walk(v, f"{path}[]", out)


def test_schema_inventory_matches_a_direct_walk(spark):
    # invented feed lines for the test, with a type conflict, nesting and a broken line
    lines = ['{"id": 1, "t": "a", "u": {"h": "x", "f": 3}, "tags": ["p"]}', '{"id": "2", "u": {"f": 2.5}, "geo": null}',
             '{"m": [{"k": true}], "tags": []}', '{"broken": ', "", "[1, 2]"]
    got = {r["path"]: r["type"] for r in schema_inventory(lines_df(spark, lines)).collect()}
    seen = {}
    for line in lines:
        try:
            rec = json.loads(line)
        except ValueError:
            continue
        if isinstance(rec, dict):
            for k, v in rec.items():
                _walk(v, k, seen)

    def merge(kinds):
        kinds = kinds - {None}
        if not kinds:
            return "string"
        if len(kinds) == 1:
            return kinds.pop()
        return "double" if kinds <= {"long", "double"} else "string"

    assert got == {p: merge(k) for p, k in seen.items()}


def test_resampling_matches_the_formula_pixel_by_pixel():
    from loom.operators.resize import cubic

    rng = np.random.default_rng(7)
    h, w, size = 9, 13, 5
    img = rng.integers(0, 256, (h, w, 3)).astype(float)

    def weights(src, dst, out):
        scale = src / dst
        stretch = max(scale, 1.0)
        centre = (out + 0.5) * scale - 0.5
        taps = np.arange(int(np.floor(centre - 2 * stretch)), int(np.ceil(centre + 2 * stretch)) + 1)
        wts = cubic((taps - centre) / stretch)
        return np.clip(taps, 0, src - 1), wts / wts.sum()

    expected = np.zeros((size, size, 3))
    for y in range(size):
        ys, wy = weights(h, size, y)
        for x in range(size):
            xs, wx = weights(w, size, x)
            for c in range(3):
                expected[y, x, c] = sum(wy[i] * wx[j] * img[ys[i], xs[j], c] for i in range(len(ys)) for j in range(len(xs)))
    expected = np.clip(np.floor(expected + 0.5), 0, 255).reshape(-1)
    assert (resize_picture(img.reshape(-1).astype(int), h, w, size) == expected).all()


def test_records_are_strict_and_numbers_keep_their_text(spark):
    # invented feed lines for the test: number forms, trailing text, a repeated key, a constant
    lines = ['{"text": 5.10}', '{"text": 1e3}', '{"text": "a"} junk', '{"text": "a", "text": "b"}', '{"text": NaN}',
             '{"text": null}', '{}', '{"text": {"n": 1.0, "l": [true, "x"]}}', '"text"', " ", '{"text": "\\u00e9 "}']
    rows = extract_fields(lines_df(spark, lines), ["text"], ["line"]).select("line", "text.*").collect()
    assert {r["line"]: (r["text"], r["kind"]) for r in rows} == {
        lines[0]: ("5.10", "double"), lines[1]: ("1e3", "double"), lines[3]: ("b", "string"), lines[5]: (None, None), lines[6]: (None, None),
        lines[7]: ('{"n":1.0,"l":[true,"x"]}', "struct"), lines[10]: ("\u00e9 ", "string")}
