"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of labelled texts per language, summed inside each task and
then by Spark. The smoothed log-probabilities form one matrix of ``CELLS`` rows and a
column per language, small whatever the corpus, which is broadcast for scoring.

The probability of a language is shared among the learned ones, so it is high for any text.
Whether a text is in a learned language at all shows in ``fit``: the mean log-probability of
its n-grams, compared with that of the language's training texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELLS = 1 << 16
SIZES = (2, 3)
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)


def ngram_cells(text: str) -> np.ndarray:
    """The hash cells of all character n-grams of a lower-cased text, repeats included."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    found = []
    for size in SIZES:
        mixed = np.full(max(0, len(points) - size + 1), size, np.uint32)
        for i in range(size):
            mixed = (mixed ^ points[i:i + len(mixed)]) * MULTIPLIERS[i]
            mixed ^= mixed >> 15
        found.append(mixed % CELLS)
    return np.concatenate(found)


@dataclass
class LanguageModel:
    """``weights[cell, language]`` are log-probabilities of n-gram cells, and ``usual`` their mean
    over all n-grams of a language's training texts."""

    languages: list[str]
    weights: np.ndarray
    usual: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, float | None]:
        """The likeliest language, its probability under equal priors, and the fit; ``und``, zero
        and null for a text that is null or has no letter, or if no language was learned."""
        if not text or not self.languages or not LETTER.search(text):
            return UNKNOWN, 0.0, None
        cells = ngram_cells(text)
        likelihood = self.weights.take(cells, axis=0).sum(axis=0, dtype=np.float64)
        best = int(likelihood.argmax())
        return self.languages[best], float(1 / np.exp(likelihood - likelihood[best]).sum()), float(likelihood[best] / len(cells) - self.usual[best])


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learns from all rows with a text and a language.

    The driver receives at most ``CELLS`` counts for each language.
    """
    rows = labelled.select(F.col(text_col), F.col(lang_col)).dropna()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1)):
                total = sums.setdefault(lang.as_py(), np.zeros(CELLS, np.int64))
                cells = ngram_cells(text.as_py())
                if len(cells) < CELLS // 8:
                    np.add.at(total, cells, 1)
                else:
                    total += np.bincount(cells, minlength=CELLS)
        for lang, total in sums.items():
            used = total.nonzero()[0]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(total[used])], ["lang", "cell", "n"])

    table = rows.mapInArrow(count, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(table.column("lang").to_pylist()))
    counts = np.ones((CELLS, len(languages)))
    if languages:
        columns = np.searchsorted(np.array(languages), np.array(table.column("lang").to_pylist()))
        counts[table.column("cell").to_numpy(), columns] += table.column("n").to_numpy()
    weights = np.log(counts / counts.sum(axis=0))
    seen = counts - 1
    return LanguageModel(languages, weights.astype(np.float32), (seen * weights).sum(axis=0) / np.maximum(seen.sum(axis=0), 1))


def predict_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score``, the probability of that language, and ``fit``."""
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.weights, model.usual))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LanguageModel(*shared.value)
        for batch in batches:
            found = [known.predict(t.as_py()) for t in batch.column(text_col)]
            added = [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], schema.names)

    plain = docs.drop("lang_pred", "score", "fit")
    schema = plain.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "fit": F.lit(None).cast("double")}).schema
    return plain.mapInArrow(score, schema)
