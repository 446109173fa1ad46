"""The table of feed records against a plain merge of all lines, whatever the order of arrival."""

import datetime
import json
import random

import pytest

from loom.sources.json_lines import extract_fields, parse_record, to_json
from loom.streaming import feed
from loom.streaming.jobs import JSON_SCHEMA

T0 = datetime.datetime(2026, 3, 1)


def lines():
    """Made-up feed lines: re-deliveries, newer versions, ties, odd ids and broken lines."""
    rng, rows = random.Random(3), []
    for n in range(120):
        record = {"id": rng.choice([n % 9, str(n % 9), f"00{n % 9}"]), "text": f"v{n}", "user": {"handle": f"h{n % 4}"}, "lang": "en"}
        rows.append((f"f{rng.randrange(5)}", n, T0 + datetime.timedelta(minutes=rng.randrange(40)), json.dumps(record)))
    odd = ['{"id": 50, "created_at": "2026-02-30T00:00:00Z", "user": 3, "lang": 5, "text": 1.50}',
           '{"id": -51, "created_at": "2026-02-28T23:59:59Z", "user": {"handle": null}, "text": {"a": [1, "b"]}}',
           '{"id": 9223372036854775807}']
    bad = ['{"id": 9223372036854775808}', '{"id": "9223372036854775808"}', '{"id": 1.0}', '{"id": "-1"}', '{"id": " 1"}', '{"id": null}',
           '{"id": true}', "{}", "[1]", '{"id": 1, "text": "cu', "", None]
    rows += [("odd", i, T0, line) for i, line in enumerate(odd)] + [("bad", i, T0, line) for i, line in enumerate(bad)]
    return rows, len(bad)


def merged(rows):
    found = {}
    for file, line_no, at, line in rows:
        if file.startswith("f"):
            record = json.loads(line)
            found.setdefault(int(record["id"]), []).append((at, file, line_no, record))
    return {key: (max(v, key=lambda r: r[:3])[3]["text"], min(r[0] for r in v), max(r[0] for r in v), len(v)) for key, v in found.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_and_restarts(spark, tmp_path, monkeypatch, seed):
    monkeypatch.setattr(feed, "MERGE_EVERY", 2)
    rows, bad = lines()
    expected = merged(rows)
    random.Random(seed).shuffle(rows)
    inbox, state = str(tmp_path / "in"), str(tmp_path / "state")
    assert feed.current_feed_records(spark, state).count() == 0
    for i in range(3):
        spark.createDataFrame(rows[i::3], JSON_SCHEMA).repartition(2).write.parquet(f"{inbox}/part-{i}")
        feed.run_feed_records(spark, f"{inbox}/*", state, files_per_batch=1)
    feed.run_feed_records(spark, f"{inbox}/*", state)  # nothing new: nothing changes
    got = {r.record_id: r for r in feed.current_feed_records(spark, state).collect()}
    assert {k: (r.text, r.first_received, r.last_received, r.deliveries) for k, r in got.items() if k in expected} == expected
    assert set(got) - set(expected) == {50, -51, 2**63 - 1}
    assert tuple(got[50])[1:5] == (None, None, None, "1.50")
    assert tuple(got[-51])[1:5] == (datetime.datetime(2026, 2, 28, 23, 59, 59), None, None, '{"a":[1,"b"]}')
    rejected = feed.rejected_feed_lines(spark, state).collect()
    assert sorted((r.file, r.line_no) for r in rejected) == [("bad", i) for i in range(bad)]
    assert sum(r.deliveries for r in got.values()) == len(rows) - bad


def test_a_batch_written_again_counts_once(spark, tmp_path, monkeypatch):
    """A stop after the changes were stored, but before the batch was done, replays it."""
    row = [("a", 1, T0, '{"id": 1}'), ("a", 2, T0, "cut")]
    spark.createDataFrame(row, JSON_SCHEMA).write.parquet(str(tmp_path / "in" / "a"))
    state, write = str(tmp_path / "state"), feed.C.write_changes

    def stop(changes, batch_id, path, *rest):
        if path.endswith("rejected"):
            raise RuntimeError("stopped")
        return write(changes, batch_id, path, *rest)

    with monkeypatch.context() as stopped:
        stopped.setattr(feed.C, "write_changes", stop)
        with pytest.raises(Exception, match="stopped"):
            feed.run_feed_records(spark, str(tmp_path / "in" / "*"), state)
    feed.run_feed_records(spark, str(tmp_path / "in" / "*"), state)
    assert [r.deliveries for r in feed.current_feed_records(spark, state).collect()] == [1]
    assert feed.rejected_feed_lines(spark, state).count() == 1


def test_deep_values_are_written(spark):
    line = '{"text":' + "[" * 3000 + '{"é":[1.0,null,true,"\\""],"b":{}}' + "]" * 3000 + "}"
    assert to_json(parse_record(line)) == line
    row = extract_fields(spark.createDataFrame([(line,)], "line string"), ["text", ("text", "a")], []).first()
    assert len(row[0].text) == len(line) - 9 and row[1].text is None
