"""Text statistics against a plain recount, and verdicts on made-up sources."""

import os
import random
import re
from collections import Counter

from loom.llm.quality import quality_verdicts, text_statistics


def recount(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_statistics(spark, tiny_dir):
    rng = random.Random(6)
    odd = [None, "", " ", "\n\n \n", "a", "la " * 50, "  x\x0by\x0c😀", "a b c d e f g h " * 2, "x\r\nx\r\n x\nx", "#" * 20]
    odd += [" ".join(rng.choice("abc") for _ in range(rng.randrange(200))) for _ in range(40)]
    texts = odd + [r.text for r in spark.read.parquet(os.path.join(tiny_dir, "documents.parquet")).collect()]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    for r in text_statistics(table).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == recount(texts[r.doc_id]), repr(texts[r.doc_id])


def test_verdicts(spark):
    rng = random.Random(7)
    words = lambda n: [rng.choice("et stan orel tima kora nu sel bardo ilme vast".split()) + rng.choice(["", "a", "en"]) for _ in range(n)]
    rows = [(i, " ".join(words(150)), rng.choice(["en", "de", None]), "web") for i in range(300)]
    rows += [(1000 + i, " ".join(w + "***" for w in words(150)), "en", "web") for i in range(20)]
    rows += [(2000, "too short", "en", "web"), (2001, "la " * 300, "en", "web"), (2002, None, "en", None), (2003, " ".join(words(90)), "en", "alone")]
    got = {r.doc_id: r.kept for r in quality_verdicts(text_statistics(spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string"))).collect()}
    assert got == {r[0]: r[0] < 1000 or r[0] == 2003 for r in rows}
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert quality_verdicts(text_statistics(empty)).count() == 0


def test_junk_of_one_kind_in_a_third_of_a_source(spark):
    rng = random.Random(9)
    words = lambda n: [rng.choice("et stan orel tima kora nu sel bardo ilme vast".split()) + rng.choice(["", "a", "en"]) for _ in range(n)]
    rows = [(i, " ".join(words(150)), "en", "web") for i in range(200)]
    rows += [(1000 + i, " ".join(w + "***" for w in words(150)), "en", "web") for i in range(100)]
    rows += [(2000 + i, " ".join(words(30 + 200 * i)), "en", f"small {i // 3}") for i in range(6)]
    got = {r.doc_id: r.kept for r in quality_verdicts(text_statistics(spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string"))).collect()}
    assert got == {r[0]: not 1000 <= r[0] < 2000 for r in rows}
