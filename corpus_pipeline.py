"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, data_dir)`` over everything that its
predecessor kept. All but the last return the columns of ``documents``, and any further ones
of their input, whatever their names; the last tells where each token piece of the remaining
texts lies in the training sequences.

    import corpus_pipeline
    corpus_pipeline.run(spark, "/path/to/tables")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.llm import jobs, language, near_copies, packing, passages, quality
from loom.llm.columns import put_back, set_aside
from loom.session import cut_lineage, read_table

#: A text whose n-grams are less likely than this, as a logarithm against the training texts of
#: its language, is in none of the learned languages.
LEAST_LANGUAGE_FIT = -2.0


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that are too short, too repetitive, or far from the bulk of their
    language and source."""
    stats = quality.text_statistics(set_aside(docs, "text", "lang", "source"))
    return put_back(quality.quality_verdicts(stats).where("kept"), docs.columns)


def language_id(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without letters and those in a language of which there are no labelled
    documents to learn from. Without any labelled document all stay that have letters."""
    model = language.fit(docs)
    found = language.predict_language(set_aside(docs, "text"), model)
    known = F.col("fit") >= LEAST_LANGUAGE_FIT if model.languages else F.col("text").rlike(r"\p{L}")
    return put_back(found.where(known), docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near copies."""
    return put_back(near_copies.keep_one_of_each(set_aside(docs, "doc_id", "text")), docs.columns)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages of 35 or more words that occur at two places or more out of the texts."""
    left = put_back(passages.remove_repeats(set_aside(docs, "doc_id", "text")), docs.columns)
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def packing_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenizes the texts and packs them into sequences of at most 2,048 ids."""
    return packing.pack_documents(docs, jobs.tokenizer_file(jobs.BPE_FILE))


STAGES = [
    ("quality rules", quality_rules),
    ("language identification", language_id),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packing", packing_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``, each written as Parquet and read again."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir), "pipeline")
    return docs
