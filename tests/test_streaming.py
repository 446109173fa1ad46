"""Streaming jobs over files that arrive in several batches, with a restart in between."""

import datetime
import tempfile

import pytest

from loom.operators import history as H
from loom.operators.graph import canonical_edges, node_degrees
from loom.operators.text import word_count
from loom.sources.edges import parse_edge_lines
from loom.streaming import jobs as S
from loom.streaming import merge as M
from loom.streaming.merge import current_edges, merge_edge_files
from support import assert_same_rows


def arrive(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("errorifexists").parquet(f"{folder}/{name}")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="loom-stream-test-")


def test_word_count_survives_restart(spark, scratch):
    inbox, state = f"{scratch}/in", f"{scratch}/state"
    first = [("a", 1, "the cat the"), ("a", 2, "A  b.")]
    second = [("b", 1, ""), ("b", 2, "the end ")]
    arrive(spark, first, S.LINES_SCHEMA, inbox, "part-1")
    S.run_word_count(spark, f"{inbox}/*", state)
    arrive(spark, second, S.LINES_SCHEMA, inbox, "part-2")
    S.run_word_count(spark, f"{inbox}/*", state)  # a restart: resumes from the checkpoint
    S.run_word_count(spark, f"{inbox}/*", state)  # nothing new: nothing changes
    everything = spark.createDataFrame(first + second, S.LINES_SCHEMA)
    assert_same_rows(S.current_word_count(spark, state).collect(), word_count(everything).collect())
    counts = {r["word"]: r["n"] for r in S.current_word_count(spark, state).collect()}
    assert counts["the"] == 3 and counts[""] == 3


def test_edge_degrees_ignore_repeated_edges(spark, scratch):
    inbox, state = f"{scratch}/in", f"{scratch}/state"
    batches = [[("f1", 1, "1 2"), ("f1", 2, "2 3")], [("f2", 1, "2 1"), ("f2", 2, "3\t1")], [("f3", 1, "1 2"), ("f3", 2, "# x")]]
    for i, rows in enumerate(batches):
        arrive(spark, rows, S.LINES_SCHEMA, inbox, f"part-{i}")
        S.run_edge_degrees(spark, f"{inbox}/*", state)
    got = {r["node"]: r["degree"] for r in S.current_edge_degrees(spark, state).collect()}
    assert got == {1: 2, 2: 2, 3: 2}
    everything = spark.createDataFrame([r for b in batches for r in b], S.LINES_SCHEMA)
    expected = node_degrees(canonical_edges(parse_edge_lines(everything))).collect()
    assert_same_rows(S.current_edge_degrees(spark, state).collect(), expected)


def test_json_extract_writes_each_line_once(spark, scratch):
    inbox, state = f"{scratch}/in", f"{scratch}/state"
    # invented feed lines for the test, one truncated and one empty
    rows = [("h1", 1, None, '{"text": "hi \\u00e9", "id": 1}'), ("h1", 2, None, '{"text": 5}'), ("h1", 3, None, '{"text": "cut'),
            ("h2", 1, None, ""), ("h2", 2, None, '{"Text": "case"}'), ("h2", 3, None, '{"text": null}')]
    arrive(spark, rows[:3], S.JSON_SCHEMA, inbox, "p1")
    S.run_json_extract(spark, f"{inbox}/*", state)
    arrive(spark, rows[3:], S.JSON_SCHEMA, inbox, "p2")
    S.run_json_extract(spark, f"{inbox}/*", state)
    S.run_json_extract(spark, f"{inbox}/*", state)
    got = sorted((r["file"], r["line_no"], r["text"]) for r in S.current_json_text(spark, state).collect())
    assert got == [("h1", 1, "hi é"), ("h1", 2, "5"), ("h2", 2, None), ("h2", 3, None)]


def test_training_history_handles_restarts_out_of_order(spark, scratch):
    inbox, state = f"{scratch}/in", f"{scratch}/state"
    def t(second):
        return datetime.datetime(2026, 3, 1, 0, 0, second)

    rows = [
        ("r-1", 1, "val", 0, 4, 1.0, 2, t(5)),
        ("r-1", 1, "val", 1, 2, 3.0, 1, t(6)),
        ("r-1", 1, "val", 1, 2, 5.0, 2, t(2)),   # an earlier run of the same batch, arriving late
        ("r-1", 1, "val", 0, 4, 1.0, 2, t(5)),   # an exact copy
        ("r-1", 2, "val", 0, 4, float("nan"), 0, t(9)),
    ]
    arrive(spark, rows[:2], S.BATCH_LOG_SCHEMA, inbox, "a")
    S.run_training_history(spark, f"{inbox}/*", state)
    arrive(spark, rows[2:], S.BATCH_LOG_SCHEMA, inbox, "b")
    S.run_training_history(spark, f"{inbox}/*", state)
    got = S.current_training_history(spark, state).collect()
    expected = H.training_history(spark.createDataFrame(rows, S.BATCH_LOG_SCHEMA)).collect()
    assert_same_rows(got, expected)
    epoch1 = [r for r in got if r["epoch"] == 1][0]
    assert (epoch1["batches"], epoch1["rows"], epoch1["loss"], epoch1["accuracy"]) == (2, 6, 2.0, 0.5)


def test_incremental_merge_is_idempotent(spark, scratch):
    table = f"{scratch}/table"
    schema = S.LINES_SCHEMA
    a = spark.createDataFrame([("b.txt", 1, "1 2"), ("b.txt", 2, "junk")], schema)
    b = spark.createDataFrame([("a.txt", 1, "2 1"), ("a.txt", 2, "3 4")], schema)
    assert merge_edge_files(a, table) == 1
    assert merge_edge_files(a, table) == 0
    assert merge_edge_files(a.unionByName(b), table) == 1
    got = sorted(tuple(r) for r in current_edges(spark, table).collect())
    assert got == [(1, 2, "a.txt"), (3, 4, "a.txt")]
    assert [tuple(r) for r in M.quarantined_lines(spark, table).collect()] == [("b.txt", 2, "junk")]


def test_a_stopped_merge_leaves_no_trace(spark, scratch, monkeypatch):
    table = f"{scratch}/table"
    lines = spark.createDataFrame([("a.txt", 1, "1 2"), ("a.txt", 2, "junk")], S.LINES_SCHEMA)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:
        stopped.setattr(M, "_commit", stop)
        with pytest.raises(KeyboardInterrupt):
            merge_edge_files(lines, table)
    assert current_edges(spark, table).count() == 0
    assert merge_edge_files(lines, table) == 1
    assert [tuple(r) for r in current_edges(spark, table).collect()] == [(1, 2, "a.txt")]
    assert M.quarantined_lines(spark, table).count() == 1


def test_compacted_edges_hold_one_row_each(spark, scratch):
    table = f"{scratch}/table"
    for name, line in [("b.txt", "1 2"), ("a.txt", "2 1")]:
        merge_edge_files(spark.createDataFrame([(name, 1, line)], S.LINES_SCHEMA), table)
    M.compact_edges(spark, table)
    merge_edge_files(spark.createDataFrame([("c.txt", 1, "2 1"), ("c.txt", 2, "5 4")], S.LINES_SCHEMA), table)
    assert merge_edge_files(spark.createDataFrame([("a.txt", 1, "7 8")], S.LINES_SCHEMA), table) == 0
    assert sorted(tuple(r) for r in current_edges(spark, table).collect()) == [(1, 2, "a.txt"), (4, 5, "c.txt")]
    rows = spark.read.parquet(f"{table}/edges").groupBy("run").count().collect()
    assert sorted(r["count"] for r in rows) == [1, 1, 1, 2]


def test_a_replayed_batch_counts_once(spark, scratch):
    from loom.streaming import change_log as C

    log = f"{scratch}/log"
    first = spark.createDataFrame([("a", 1), ("b", 2)], "word string, n long")
    C.write_changes(first, 0, log)
    C.write_changes(first, 0, log)  # the same micro-batch written again after a restart
    C.write_changes(spark.createDataFrame([("a", 5)], "word string, n long"), 1, log)
    got = sorted(tuple(r) for r in C.read_current(spark, log, ["word"], ["n"], "word string, n long").collect())
    assert got == [("a", 5), ("b", 2)]
    assert C.one_attempt_per_batch(spark.read.parquet(log), spark.read.parquet(f"{log}/{C.COMPLETE}")).count() == 3


def test_running_word_count_picks_up_new_files(spark, scratch):
    inbox, state = f"{scratch}/in", f"{scratch}/state"
    arrive(spark, [("a", 1, "x y")], S.LINES_SCHEMA, inbox, "p1")
    query = S.run_word_count(spark, f"{inbox}/*", state, trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        assert {r["word"]: r["n"] for r in S.current_word_count(spark, state).collect()} == {"x": 1, "y": 1}
        arrive(spark, [("b", 1, "y z")], S.LINES_SCHEMA, inbox, "p2")
        query.processAllAvailable()
        assert {r["word"]: r["n"] for r in S.current_word_count(spark, state).collect()} == {"x": 1, "y": 2, "z": 1}
    finally:
        query.stop()


def test_merges_compact_themselves(spark, scratch, monkeypatch):
    monkeypatch.setattr(M, "MOST_RUNS", 3)
    table = f"{scratch}/table"
    for i in range(5):
        lines = spark.createDataFrame([(f"{i}.txt", 1, f"1 {i + 2}"), (f"{i}.txt", 2, "7 8")], S.LINES_SCHEMA)
        assert merge_edge_files(lines, table) == 1 and merge_edge_files(lines, table) == 0
    last = M._commits(spark, table).orderBy("number").collect()[-1]
    assert last.number - last.oldest < 3
    assert sorted(map(tuple, current_edges(spark, table).collect())) == [(1, i + 2, f"{i}.txt") for i in range(5)] + [(7, 8, "0.txt")]
