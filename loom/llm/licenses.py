"""Licence notices in texts: known phrases, spelled exactly or with a few errors.

A notice of n characters may hold n // 10 errors (inserted, missing or wrong characters).
Cut into one part more than that, it must show at least one part unchanged. Those parts
are searched as plain bytes; around each place found, the regex library matches the whole
notice with bounded errors and reports the span. Words that tell one licence from another,
such as a version number, must be right.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
TO_WORDS = bytes(b + 32 if 0x41 <= b <= 0x5A else 0x20 if b in SEPARATORS else b for b in range(256))
CHARACTERS_PER_ERROR = 10


class Notice(NamedTuple):
    """A phrase in lower-case words, its licence, and the words that must be exact."""

    phrase: str
    label: str
    exact_words: tuple[str, ...] = ()


#: Phrases whose exact places are counted, and further notices that only add labels.
COUNTED = (
    Notice("under the mit license", "mit", ("mit",)),
    Notice("apache license version 2", "apache-2", ("2",)),
    Notice("cc by nc", "cc-by-nc"),
)
FURTHER = (
    Notice("gnu general public license version 2", "gpl-2", ("2",)),
    Notice("gnu general public license version 3", "gpl-3", ("3",)),
    Notice("gnu lesser general public license version 2", "lgpl-2", ("2", "lesser")),
    Notice("gnu lesser general public license version 3", "lgpl-3", ("3", "lesser")),
    Notice("gnu affero general public license version 3", "agpl-3", ("3", "affero")),
    Notice("mozilla public license version 2", "mpl-2", ("2",)),
    Notice("bsd 2 clause license", "bsd-2", ("bsd", "2")),
    Notice("bsd 3 clause license", "bsd-3", ("bsd", "3")),
    Notice("redistribution and use in source and binary forms with or without modification", "bsd"),
    Notice("permission is hereby granted free of charge to any person obtaining a copy", "expat"),
    Notice("creative commons attribution 4 0 international", "cc-by-4", ("4",)),
    Notice("creative commons attribution sharealike 4 0 international", "cc-by-sa-4", ("4", "sharealike")),
    Notice("creative commons attribution noderivatives 4 0 international", "cc-by-nd-4", ("4", "noderivatives")),
    Notice("cc by sa", "cc-by-sa"),
    Notice("cc by nd", "cc-by-nd"),
    Notice("cc0 1 0 universal", "cc0", ("cc0",)),
)


class Search:
    """Finds the places of one notice in a normalised text."""

    def __init__(self, notice: Notice):
        self.label, self.phrase = notice.label, notice.phrase.encode()
        self.exact = f" {notice.phrase} ".encode()
        self.errors = len(self.phrase) // CHARACTERS_PER_ERROR
        cuts = [len(self.phrase) * i // (self.errors + 1) for i in range(self.errors + 2)]
        self.seeds = [(a, self.phrase[a:b]) for a, b in zip(cuts, cuts[1:])]
        self.fuzzy = regex.compile(rb"(?b)(?<= )(?:%s){e<=%d}(?= )" % (regex.escape(self.phrase, literal_spaces=True), self.errors))
        self.required = {w.encode() for w in notice.exact_words}

    def places(self, text: bytes) -> list[tuple[int, int, int]]:
        """``(start, end, errors)`` of all exact and nearly exact places, in bytes."""
        found, at = [], text.find(self.exact)
        while at >= 0:
            found.append((at + 1, at + len(self.exact) - 1, 0))
            at = text.find(self.exact, at + 1)
        if not self.errors:
            return found
        taken = {start for start, _, _ in found}
        for offset, seed in self.seeds:
            at = text.find(seed)
            while at >= 0:
                low = at - offset
                if low not in taken:
                    match = self.fuzzy.search(text, max(0, low - self.errors - 1), low + len(self.phrase) + self.errors + 1)
                    if match and match.start() not in taken and self.required <= set(match.group().split()):
                        taken.add(match.start())
                        found.append((match.start(), match.end(), sum(match.fuzzy_counts)))
                at = text.find(seed, at + 1)
        return found


def find_notices(docs: DataFrame, notices: tuple[Notice, ...] = COUNTED + FURTHER, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``notices``, an array of ``(label, first_word, words, similarity)``.

    Words are runs of ASCII letters and digits and of all other characters beyond ASCII,
    with A-Z in lower case. ``similarity`` is 1 for an exact place, less by the share of
    errors for others. A null text has no words.
    """
    plain = docs.drop("n_words", "notices")
    kind = "array<struct<label:string,first_word:bigint,words:bigint,similarity:double>>"
    schema = plain.withColumns({"n_words": F.lit(0).cast("long"), "notices": F.array().cast(kind)}).schema
    item = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("words", pa.int64()), ("similarity", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [Search(n) for n in notices]
        for batch in batches:
            counts, places = [], []
            for value in batch.column(text_col):
                words = (value.as_py() or "").encode().translate(TO_WORDS).split()
                text = b" %s " % b" ".join(words)
                counts.append(len(words))
                found, word, reached = [], -1, 0
                for start, end, errors, search in sorted((*place, i) for i, s in enumerate(searches) for place in s.places(text)):
                    word += text.count(b" ", reached, start)
                    reached, own = start, searches[search]
                    found.append({"label": own.label, "first_word": word, "words": text.count(b" ", start, end) + 1,
                                  "similarity": 1 - errors / len(own.phrase)})
                places.append(found)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64()), pa.array(places, item)], schema.names)

    return plain.mapInArrow(scan, schema)
