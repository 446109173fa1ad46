"""Corpus jobs over a folder of Parquet tables, each ``(spark, data_dir) -> DataFrame``.

They apply the operators of this package to whole tables and describe the results by
lengths, checksums and spans, so that runs can be compared without moving texts again.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.llm import (
    codes,
    language,
    licenses,
    mixing,
    near_copies,
    neighbours,
    packing,
    passages,
    pieces,
    quality,
    resampling,
    sharding,
    warc,
)
from loom.session import cut_lineage, read_table

BPE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
SHARDS = 8
TRAINING_FOLDS = 4
HELD_OUT_FOLD = 2


def tokenizer_file(name: str) -> str:
    """A file in the folder of public tokenizers that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-identical documents: the SimHash fingerprint of each and the smallest
    id among the documents that links of at most two differing bits connect it to."""
    groups = near_copies.near_copy_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token sequences of at most 2,048 ids: where each piece lies, with a
    checksum of its ids."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file(BPE_FILE))


def encoded_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to the same text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = pieces.encode_pieces(docs.withColumn("_id", F.struct("doc_id", F.xxhash64("text").alias("mark"))), tokenizer_file(PIECE_FILE), "_id")
    return found.select(F.col("_id.doc_id").alias("doc_id"), F.size("ids").cast("long").alias("n_ids"),
                        (F.xxhash64("decoded") == F.col("_id.mark")).alias("decodes"), "ids")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web pages written to WARC files and read back: length and digest of each payload, and
    the page that holds it if another one does."""
    return warc.archive_pages(read_table(spark, data_dir, "pages"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices per document: exact places of the counted phrases, all labels, and how
    closely the best notice matches."""
    found = licenses.find_notices(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    counted = F.array(*[F.lit(n.label) for n in licenses.COUNTED])
    exact = F.filter("notices", lambda n: (n["similarity"] == 1) & F.array_contains(counted, n["label"]))
    labels = lambda c: F.array_join(F.array_sort(F.array_distinct(F.col(f"{c}.label"))), ",")
    return found.withColumn("exact", exact).select(
        "doc_id", "n_words", F.size("exact").cast("long").alias("n_base"), F.array_min("exact.first_word").alias("first_word"),
        F.array_max("exact.first_word").alias("last_word"), labels("exact").alias("base_labels"), labels("notices").alias("labels"),
        F.coalesce(F.array_max("notices.similarity"), F.lit(0.0)).alias("score"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones; the
    rest, marked ``held_out``, can measure its accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % TRAINING_FOLDS == HELD_OUT_FOLD
    model = language.fit(docs.where(~held_out))
    found = language.predict_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document among eight, its place there, and its shard if a ninth
    were added. The id and the number of shards decide alone."""
    tree, grown = sharding.balanced_tree(SHARDS), sharding.balanced_tree(SHARDS + 1)
    placed = sharding.shard_documents(read_table(spark, data_dir, "documents"), tree, grown)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of 35 or more words that also occur
    elsewhere, and a digest of the words that stay."""
    cut = passages.remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.regexp_replace(F.btrim(F.coalesce("text", F.lit("")), F.lit(quality.SPACE_CHARS)), quality.SPACE + "+", " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def quality_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is fit for training."""
    stats = quality.text_statistics(read_table(spark, data_dir, "documents").select("doc_id", "lang", "source", "text")).drop("text")
    return quality.quality_verdicts(stats).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def _whole_vectors(table: DataFrame, scale: int) -> DataFrame:
    """Adds ``vector``: the components of the embedding times ``scale``, rounded down. Null if the
    embedding is, or holds a component that is null or not finite."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return table.withColumn("vector", F.when(usable, F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding the five others of highest inner product, exactly, after
    rounding components down to multiples of 1/256."""
    table = _whole_vectors(read_table(spark, data_dir, "embeddings"), 256)
    return neighbours.top_k(table.select("vec_id", "vector"), F.col("vec_id") % 50 == 0, 5)


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as eight 4-bit codes, with its squared error, that of all vectors of its
    label, and a digest of the codebooks. Components are multiples of 1/4096."""
    table = _whole_vectors(read_table(spark, data_dir, "embeddings"), 4096)
    found, books = codes.compress(table.select("vec_id", "label", "vector"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    rows = cut_lineage(found, "codes")
    by_label = rows.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return rows.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of all documents, drawn with chances by how much their words and word pairs
    resemble the benchmark texts: weight, score and rank of each."""
    return resampling.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document gives to a mix of the sources by weight 1, 2, 3, repeating,
    that is as large as the corpus and uses no document more than three times."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))
