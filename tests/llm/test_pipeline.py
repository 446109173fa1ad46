"""The stages on their own table and on made-up rows."""

from pyspark.sql import functions as F

import corpus_pipeline
from loom.session import read_table


def test_stages_keep_the_columns(spark, tiny_dir):
    docs = read_table(spark, tiny_dir, "documents")
    odd = spark.createDataFrame([(None, None, None, None, None), (-5, "", "en", None, 0)], docs.schema)
    docs, before = docs.unionByName(odd), docs.count() + 2
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.cut_lineage(stage(spark, docs, tiny_dir))
        assert kept.schema == docs.schema and 0 < kept.count() <= before
        docs, before = kept, kept.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tiny_dir).collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in docs.collect()}


def test_empty_table(spark, tiny_dir):
    empty = read_table(spark, tiny_dir, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, tiny_dir).count() == 0


def test_columns_of_any_name_come_through(spark, tiny_dir):
    names = ["kept", "distance", "base_failed", "n_words", "_group", "_key", "score", "lang_pred", "fit", "_row", "n_removed", "_id", "_text",
             "spans", "other_columns", "fingerprint", "component_id", "_counts", "a.b"]
    docs = read_table(spark, tiny_dir, "documents")
    for i, name in enumerate(names):
        docs = docs.withColumn(name, F.concat(F.lit(f"{i}:"), "doc_id"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.cut_lineage(stage(spark, docs, tiny_dir))
    rows = docs.collect()
    assert rows and all(r[name] == f"{i}:{r.doc_id}" for r in rows for i, name in enumerate(names))
    assert corpus_pipeline.STAGES[-1][1](spark, docs, tiny_dir).count() >= len(rows)


def test_texts_in_an_unknown_language_go(spark, tiny_dir):
    """Made-up texts of Finnish and Turkish words, which no labelled document teaches."""
    docs = read_table(spark, tiny_dir, "documents")
    finnish = "hyvää päivää kaikille että tämä lause on kirjoitettu suomeksi eikä millään muulla kielellä " * 4
    turkish = "bugün hava çok güzel olduğu için bütün çocuklar bahçede oynuyorlar ve şarkı söylüyorlar " * 4
    foreign = spark.createDataFrame([(-1, finnish, None, "s", 0), (-2, turkish, None, "s", 0)], docs.schema)
    left = {r.doc_id for r in corpus_pipeline.language_id(spark, docs.unionByName(foreign), tiny_dir).collect()}
    assert not left & {-1, -2} and len(left) >= 0.98 * docs.count()
