"""Licence notices on made-up lines, and exact places against a word-by-word search."""

import os
import random
import re
import time

from loom.llm.jobs import license_notices
from loom.llm.licenses import COUNTED, FURTHER, find_notices

LINES = {
    "Released under the MIT License.": {"mit"},
    "Released under teh MIT License!": {"mit"},
    "under the WIT license": set(),
    "Apache License, Version 2.0": {"apache-2"},
    "apache licence version 2": {"apache-2"},
    "apache license version 1": set(),
    "CC-BY-NC 4.0": {"cc-by-nc"},
    "cc by nd": {"cc-by-nd"},
    "cc by xx": set(),
    "GNU Lesser General Public License version 2.1": {"lgpl-2"},
    "BSD 3-Clause License": {"bsd-3"},
    "Permission is hereby granted, free of charge, to any person obtaining a copy": {"expat"},
    "GNU General Public License, version 3": {"gpl-3"},
    "under the mit license under the mit license cc by nc": {"mit", "cc-by-nc"},
    "nothing": set(), "": set(),
}


def test_labels(spark):
    docs = spark.createDataFrame([(t, 1) for t in LINES] + [(None, 1)], "text string, notices int")
    rows = find_notices(docs).collect()
    assert {r.text: {n.label for n in r.notices} for r in rows} == {**LINES, None: set()}
    assert all(0 < n.similarity <= 1 for r in rows for n in r.notices)


def test_exact_places(spark, tmp_path):
    rng = random.Random(4)
    words = ["under", "the", "MIT", "license", "cc", "by-nc", "apache", "License,", "version 2", "é", "x9", "\n"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(200))) for _ in range(80)] + ["UNDER the MIT\nlicense"] * 3 + ["", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in license_notices(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        places = [(k, n.label) for n in COUNTED for k in range(len(own)) if own[k:k + len(n.phrase.split())] == n.phrase.split()]
        starts = [p[0] for p in places]
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(own), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({p[1] for p in places})) and set(r.base_labels.split(",")) - {""} <= set(r.labels.split(","))
        assert (r.score == 1) >= bool(places)


def test_many_notices_take_time_by_number(spark):
    docs = spark.createDataFrame([("released under the mit license " * 80_000,)], "text string")
    started = time.monotonic()
    found = find_notices(docs).selectExpr("size(notices) AS n", "notices[79999].first_word AS last").first()
    assert tuple(found) == (80_000, 5 * 79_999 + 1) and time.monotonic() - started < 60
