"""Physical-plan checks: the jobs stay inside the JVM except where NumPy batches are the point."""

import contextlib
import io

import pytest

from loom.plans import face_jobs, graph_jobs, sign_jobs, text_jobs
BATCHED = [
    face_jobs.score_emotion_linear, face_jobs.input_gradients, sign_jobs.resize_sign_images, face_jobs.affine_augment,
    text_jobs.json_schema_inventory,
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def build(job, spark, data_dir):
    if job is graph_jobs.directed_triangles_of:
        return job(graph_jobs.edge_lines(spark, data_dir))
    with contextlib.redirect_stdout(io.StringIO()):
        return job(spark, data_dir)


@pytest.mark.parametrize("job", BATCHED, ids=[j.__name__ for j in BATCHED])
def test_python_runs_only_in_arrow_batches(spark, tiny_dir, job):
    plan = physical_plan(build(job, spark, tiny_dir))
    assert not [k for k in FORBIDDEN if k in plan]


def test_heavy_nodes_are_broadcast_and_pushdown_reaches_the_scan(spark, tiny_dir):
    plan = physical_plan(graph_jobs.heavy_hitter_triangles(spark, tiny_dir))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("ReadSchema: struct<line:string>" in line for line in scans)
