"""Run one job from the command line and write its result as Parquet.

    python -m loom graph_jobs.heavy_hitter_triangles /data/tables /data/out/triangles
    python -m loom --edge-files /data/edges /data/out/triangle-job
    python -m loom --list

``--edge-files`` lists the heavy triangles of a graph given as edge-list text files; it
writes the triangles, a summary and the lines that hold no edge.

The job is ``<module>.<function>`` from ``loom.plans``; it reads the tables of
``data_dir`` and its result is written to ``output`` (which must not exist yet).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

import loom.plans
from loom.plans.graph_jobs import run_triangle_job
from loom.session import build_session
from loom.sources.edges import read_edge_files


def jobs() -> dict[str, object]:
    """Every public ``(spark, data_dir)`` function of the plan modules, by ``module.name``."""
    found = {}
    for info in pkgutil.iter_modules(loom.plans.__path__):
        module = importlib.import_module(f"loom.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[f"{info.name}.{name}"] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m loom", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="module.function of loom.plans")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("output", nargs="?", help="Parquet folder for the result")
    parser.add_argument("--edge-files", nargs=2, metavar=("INPUT", "OUTPUT"), help="run the triangle job on edge-list text files")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master (default: the one spark-submit or the environment gives)")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list:
        print("\n".join(sorted(table)))
        return 0
    if args.edge_files:
        run_triangle_job(read_edge_files(build_session(args.master), args.edge_files[0]), args.edge_files[1])
        return 0
    if not (args.job and args.data_dir and args.output) or args.job not in table:
        parser.error("give a known job, a data folder and an output folder (see --list)")
    spark = build_session(args.master)
    table[args.job](spark, args.data_dir).write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
