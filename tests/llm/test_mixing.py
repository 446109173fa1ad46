import collections
import math

import pytest

from loom.llm.mixing import mix_sources

SCHEMA = "doc_id long, source string, text string, taken string"


def shares(sizes, most=3):
    """Targets by sharing again and again until no source exceeds its limit."""
    names = sorted((n for n in sizes if n is not None)) + [None] * (None in sizes)
    weights = {n: i % 3 + 1 for i, n in enumerate(names)}
    targets, open_names, left = {}, set(names), sum(sizes.values())
    while open_names:
        level = left / sum(weights[n] for n in open_names)
        over = {n for n in open_names if level * weights[n] > most * sizes[n]}
        if not over:
            return targets | {n: level * weights[n] for n in open_names}
        targets |= {n: most * sizes[n] for n in over}
        left -= sum(most * sizes[n] for n in over)
        open_names -= over
    return targets


def made_up_documents():
    """Made-up rows: a hot source, a null source, one that is far too small, null and empty texts."""
    rows = [(i, ["hot", "hot", "b", None, "c"][i % 5], "w " * (i * 7 % 23), "own") for i in range(600)]
    rows += [(1000, "tiny", "one two three", "own"), (1001, "tiny", None, "own"), (1002, "none", "", "own"), (1003, "none", None, "own")]
    return rows + [(None, "b", "without id", "own"), (2, "b", "same id", "own")]


def test_sources_meet_their_targets_to_the_word(spark):
    rows = made_up_documents()
    found = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    sizes, texts = collections.Counter(), {(r[0], len((r[2] or "").split())): r[1] for r in rows}
    for _, source, text, _ in rows:
        sizes[source] += len((text or "").split())
    expected, taken = shares(sizes), collections.Counter()
    for r in found:
        source = texts[r.doc_id, r["size"]]
        taken[source] += r.taken
        assert 0 <= r.taken <= 3 * r["size"] and r.source_size == sizes[source]
        assert r.target == pytest.approx(expected[source])
    assert all(abs(taken[s] - expected[s]) <= 1 for s in sizes)
    assert expected["tiny"] == 9 and math.isclose(sum(expected.values()), sum(sizes.values()))


def test_whole_documents_but_one_and_the_same_in_every_run(spark):
    docs = spark.createDataFrame(made_up_documents(), SCHEMA)
    first = {(r.doc_id, r["size"]): r.taken for r in mix_sources(docs).collect()}
    assert first == {(r.doc_id, r["size"]): r.taken for r in mix_sources(docs.repartition(5)).collect()}
    assert sum(taken % max(1, size) > 0 for (_, size), taken in first.items()) <= 5


def test_copies_of_one_row_share_the_rest_of_a_budget(spark):
    rows = [(7, "a", "x y z", "own")] * 50 + [(i, "b", "u v w", "own") for i in range(100, 150)]
    found = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert 50 < sum(r.taken for r in found if r.doc_id == 7) <= 100


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []


def test_runs_without_python_workers(spark):
    plan = mix_sources(spark.createDataFrame(made_up_documents(), SCHEMA))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
