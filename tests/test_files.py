"""Readers and writers of files, and what they do with earlier output and unreadable lines."""

import os

import numpy as np
import pytest

from loom.operators.augment import overlay_heatmaps
from loom.operators.graph import quantile_stats
from loom.plans import text_jobs
from loom.sources.json_lines import read_json, rejected_records
from loom.sources.sinks import read_csv, write_csv, write_template


def test_csv_replaces_earlier_output(spark, tmp_path):
    path, kind = str(tmp_path / "out"), "a long, b string"
    with pytest.raises(FileNotFoundError):
        read_csv(spark, path, kind)
    for rows in ([(1, "x"), (2, "y")], [(3, "z")], []):
        write_csv(spark.createDataFrame(rows, kind), path)
        assert sorted(map(tuple, read_csv(spark, path, kind).collect())) == rows


def test_a_stopped_run_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "out")
    write_csv(spark.range(3), path)
    with pytest.raises(Exception, match="stopped"):
        write_csv(spark.range(4).selectExpr("IF(id = 3, raise_error('stopped'), id) AS id"), path)
    assert read_csv(spark, path, "id long").count() == 3


def test_template_lines(spark, tmp_path):
    path = str(tmp_path / "lines")
    write_template(spark.createDataFrame([(1, "x", 0.5), (20, "ä", 2.0)], "a int, b string, c double"), path, "%03d:%s %.2f", ["a", "b", "c"])
    assert sorted(r.value for r in spark.read.text(path).collect()) == ["001:x 0.50", "020:ä 2.00"]


def test_read_json_merges_types_over_all_lines(spark, tmp_path):
    lines = ['{"a": 1, "b": {"c": "x"}}'] * 500 + ['{"a": 1.5, "d": [1, 2]}']
    (tmp_path / "feed.json").write_text("\n".join(lines))
    found = read_json(spark, str(tmp_path / "feed.json"))
    assert dict(found.dtypes) == {"a": "double", "b": "struct<c:string>", "d": "array<bigint>"}
    assert found.count() == 501 and found.where("a = 1.5").first().d == [1, 2]


def test_lines_without_a_record_are_told(spark, small_dir):
    deep = '{"a":' * 100_000 + "1" + "}" * 100_000
    lines = {"{}": None, '{"a": 1}': None, "": "empty", " \t": "empty", None: "empty", '{"a": ': "not JSON", "[1]": "not an object", deep: "nested too deeply"}
    found = rejected_records(spark.createDataFrame([(line, "own") for line in lines], "line string, reason string")).collect()
    assert {r.line: r.reason for r in found} == {line: reason for line, reason in lines.items() if reason}
    feed = text_jobs.json_records(spark, small_dir)
    assert text_jobs.json_line_quarantine(spark, small_dir).count() + text_jobs.json_text_extract(spark, small_dir).count() == feed.count()


@pytest.mark.parametrize("q", [0.0, 0.1, 0.5, 0.9, 0.99, 1.0])
def test_exact_degree_quantile(spark, q):
    degrees = [i * i % 97 for i in range(333)]
    rows = spark.createDataFrame([(i, d) for i, d in enumerate(degrees)], "node long, degree long")
    expected = sorted(degrees)[max(1, int(np.ceil(q * len(degrees)))) - 1]
    assert tuple(quantile_stats(rows, q, rel_error=0).first()) == (333, expected)
    assert tuple(quantile_stats(rows.limit(0), q, rel_error=0).first()) == (0, None)


def test_overlay_values(spark):
    """Heat maps as large as the picture are not resized, so each pixel follows from its heat."""
    heat, grey = np.arange(0, 256, 17)[:16], np.arange(16) * 10
    rows = [(1, 2, 3, heat.tolist(), grey.tolist())]
    df = spark.createDataFrame(rows, "map_id long, row_id long, target_class int, heat array<int>, pixels array<int>")
    found = np.array(overlay_heatmaps(df, "heat", 4, 4, "pixels", 4, 4).first().overlay).reshape(16, 3)
    for pixel, h, g in zip(found, heat / 255, grey):
        colour = [min(max(1.5 - abs(4 * h - centre), 0), 1) * 255 for centre in (3, 2, 1)]
        assert np.abs(pixel - [(g + c) / 2 for c in colour]).max() <= 0.5 + 1e-9
