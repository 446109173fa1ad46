"""The command-line runner finds every job and writes a result."""

import os
import tempfile

import pyarrow.parquet as pq

from loom.__main__ import jobs, main


def test_lists_the_plan_jobs():
    names = jobs()
    assert "graph_jobs.heavy_hitter_triangles" in names and "streaming_jobs.incremental_edge_merge" in names
    assert all(name.count(".") == 1 for name in names)


def test_runs_a_job_into_a_new_folder(spark, tiny_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="loom-cli-"), "degrees")
    assert main(["graph_jobs.node_degrees", tiny_dir, out]) == 0
    assert pq.read_table(out).num_rows > 0


def test_lists_triangles_of_edge_list_files(spark):
    base = tempfile.mkdtemp(prefix="loom-cli-")
    os.mkdir(os.path.join(base, "edges"))
    with open(os.path.join(base, "edges", "part-0.txt"), "w") as f:
        f.write("1 2\n2\t3\n3 1\n# a comment\n3 4\n")
    out = os.path.join(base, "out")
    assert main(["--edge-files", os.path.join(base, "edges"), out]) == 0
    assert [r["value"] for r in spark.read.text(os.path.join(out, "triangles")).collect()] == ["1 2 3"]
    assert [r["line"] for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()] == ["# a comment"]
