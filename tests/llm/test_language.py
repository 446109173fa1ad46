"""Accuracy on held-out documents, and texts without a language."""

from loom.llm import jobs, language


def test_held_out_accuracy(spark, small_dir):
    rows = jobs.predicted_languages(spark, small_dir).collect()
    labels = {r.doc_id: r.lang for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    held = [r for r in rows if r.held_out]
    assert len(rows) == len(labels) and 0.15 < len(held) / len(rows) < 0.35
    assert sum(r.lang_pred == labels[r.doc_id] for r in held) >= 0.98 * len(held)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark):
    known = spark.createDataFrame([("der die das und nicht", "de"), ("the and of that", "en"), (None, "en"), ("x", None)], "text string, lang string")
    model = language.fit(known)
    texts = [None, "", "123 !", "the", "und", "that " * 50000]
    docs = spark.createDataFrame([(t, "kept") for t in texts], "text string, score string")
    rows = language.predict_language(docs, model).collect()
    assert [r.lang_pred for r in rows] == ["und", "und", "und", "en", "de", "en"]
    nothing = language.fit(known.limit(0))
    assert {r.lang_pred for r in language.predict_language(docs, nothing).collect()} == {"und"}
