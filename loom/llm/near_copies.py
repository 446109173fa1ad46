"""Near-duplicate documents: 64-bit SimHash fingerprints linked at a few differing bits.

Fingerprints are cut into three segments. Two fingerprints that differ in at most two
bits agree in one segment and differ by at most two bits in the next, so they share a
key made of the equal segment and a codeword of the binary Golay code near the other:
a segment is decoded together with its one-bit neighbours, which gives it one or six
codewords, and segments within two bits of each other have one in common. Fingerprints
that share a key are compared, and links become groups by connected components.

Documents with the same fingerprint are one node from the start. Keys that many
fingerprints share are not compared pair by pair: those fingerprints meet at the
points one bit away from them instead. All that meet at a point are within two bits of
each other, so linking them to the smallest one loses no group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loom.operators.components import connected_components
from loom.session import cut_lineage

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 2
SEGMENTS = ((42, 22), (21, 21), (0, 21))  # lowest bit and width of each part of the fingerprint
CROWDED = 64  # fingerprints of one key that are still compared pair by pair

GOLAY_GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
GOLAY_LENGTH, GOLAY_CHECK = 23, 11


def simhash(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of a UTF-8 text: a bit is set if more than half of
    the hashed shingles set it. A text with fewer words is one shingle, one without any
    has fingerprint zero."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    digest = xxhash.xxh64_digest
    if len(tokens) <= words:
        hashes = digest(b" ".join(tokens), SEED)
    else:
        hashes = b"".join([digest(b" ".join(t), SEED) for t in zip(*(tokens[i:] for i in range(words)))])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(bits)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id_col, fingerprint)`` per document, the fingerprint as a signed long.

    Letters A-Z count as lower case; a null text is an empty one.
    """
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("_text"))
    schema = rows.select(id_col).withColumn("fingerprint", F.lit(0).cast("long")).schema

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t.as_py(), words) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], [id_col, "fingerprint"])

    return rows.mapInArrow(of, schema)


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words, as polynomials over two elements, by the generator."""
    left = words.copy()
    for bit in range(GOLAY_LENGTH - 1, GOLAY_CHECK - 1, -1):
        left ^= np.where(left >> bit & 1, GOLAY_GENERATOR << (bit - GOLAY_CHECK), 0)
    return left


def _corrections() -> np.ndarray:
    """For every remainder, the error pattern of at most three bits that causes it."""
    bits = [0] + [1 << i for i in range(GOLAY_LENGTH)]
    patterns = np.unique([a | b | c for a in bits for b in bits for c in bits])
    table = np.zeros(1 << GOLAY_CHECK, np.int64)
    table[_remainder(patterns)] = patterns
    return table


CORRECTIONS = _corrections()


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Per 23-bit word the indices of the codewords that it and its one-bit neighbours
    decode to, sorted, 24 to a row with repeats. Words within two bits share one."""
    flips = np.array([0] + [1 << i for i in range(GOLAY_LENGTH)], np.int64)
    around = words[:, None] ^ flips
    return np.sort((around ^ CORRECTIONS[_remainder(around)]) >> GOLAY_CHECK, axis=1)


def segment_keys(prints: np.ndarray) -> list[np.ndarray]:
    """The distinct keys of each fingerprint; two within two bits of each other share one."""
    parts = [(prints >> low) & ((1 << width) - 1) for low, width in SEGMENTS]
    near = [nearby_codewords(p) for p in parts]
    columns = []
    for i, part in enumerate(parts):
        columns.append((i << 40 | part << 12)[:, None] | near[(i + 1) % len(parts)])
    return [np.unique(row) for row in np.concatenate(columns, axis=1)]


def _with_keys(prints: DataFrame) -> DataFrame:
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(0).to_numpy(zero_copy_only=False)
            for start in range(0, len(found), 4096):
                part = found[start:start + 4096]
                keys = segment_keys(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(part, [len(k) for k in keys])), pa.array(np.concatenate(keys))], ["fingerprint", "key"]
                )

    return prints.select("fingerprint").mapInArrow(of, "fingerprint long, key long")


def _differing(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def links(prints: DataFrame) -> DataFrame:
    """``(a, b)`` links between distinct fingerprints at most two bits apart, enough of them
    to connect all that are linked directly."""
    keyed = _with_keys(prints)
    shared = cut_lineage(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "near-copies")
    members = cut_lineage(keyed.join(shared, "key"), "near-copies")
    few = members.where(F.col("n") <= CROWDED)
    left = few.select("key", F.col("fingerprint").alias("a"))
    right = few.select("key", F.col("fingerprint").alias("b"))
    close = left.join(right, "key").where((F.col("a") < F.col("b")) & (_differing("a", "b") <= MAX_BITS)).select("a", "b")
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64)])
    crowd = members.where(F.col("n") > CROWDED).select("fingerprint").distinct()
    meeting = crowd.select("fingerprint", F.explode(flips).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point")
    )
    met = meeting.groupBy("point").agg(F.collect_set("fingerprint").alias("all")).where(F.size("all") > 1)
    stars = met.select(F.array_min("all").alias("a"), F.explode("all").alias("b")).where("a < b")
    return close.union(stars).distinct()


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id_col, fingerprint, component_id)`` per document: the smallest id that it reaches
    over links of at most two differing fingerprint bits, its own included.

    Texts without a word share fingerprint zero and are linked like any others. Rows
    without an id keep their fingerprint and take part; they never name a group.
    """
    found = cut_lineage(fingerprints(docs, id_col, text_col, words), "near-copies")
    prints = cut_lineage(
        found.groupBy("fingerprint").agg(F.min(id_col).alias("_first"), F.count(F.lit(1)).alias("_n")), "near-copies"
    )
    parts = cut_lineage(connected_components(links(prints), "a", "b"), "near-copies")
    joined = prints.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    linked = cut_lineage(joined.where("_n > 1 OR component IS NOT NULL").select(
        "fingerprint", "_first", F.coalesce("component", "fingerprint").alias("_part")
    ), "near-copies")
    names = linked.groupBy("_part").agg(F.min("_first").alias("component_id"))
    named = cut_lineage(linked.join(names, "_part").select("fingerprint", "component_id"), "near-copies")
    return found.join(named, "fingerprint", "left").select(
        id_col, "fingerprint", F.coalesce("component_id", id_col).alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` without near copies: of each group the document with the smallest id stays.

    Rows are told apart by id and content, so that exactly one row of a group stays also
    where ids repeat or are missing. A row without an id stays only if no row of its group
    has one.
    """
    row = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.xxhash64(*docs.columns).alias("content"))
    keyed = docs.withColumn("_row", row)
    groups = near_copy_groups(keyed, "_row", text_col, words)
    tally = groups.groupBy("_row").agg(F.count(F.lit(1)).alias("_n"), F.min("component_id").alias("_kept"))
    copies = cut_lineage(tally.where((F.col("_n") > 1) | (F.col("_row") != F.col("_kept"))), "near-copies")
    single = keyed.join(copies.select("_row"), "_row", "left_anti")
    repeated = keyed.join(copies.where(F.col("_row") == F.col("_kept")).select("_row"), "_row", "left_semi")
    return single.select(docs.columns).unionByName(repeated.select(docs.columns).distinct())
