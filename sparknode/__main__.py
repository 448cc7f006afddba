"""Command line: ``python -m sparknode JOB DATA_DIR [--out DIR] [--master URL]``.

Runs one job of :mod:`sparknode.plans` over the tables in DATA_DIR, writes
what the job writes under ``--out`` (when the job takes an output folder) and
prints the first rows of its result.  ``python -m sparknode --list`` names
the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from sparknode.plans import (ensemble_jobs, feature_jobs, graph_jobs, label_jobs, layer_jobs, metric_jobs,
                             sampling_jobs, stream_jobs, submission_jobs, train_jobs, walk_jobs)
from sparknode.session import build_session

MODULES = (graph_jobs, feature_jobs, label_jobs, sampling_jobs, layer_jobs, metric_jobs,
           submission_jobs, walk_jobs, stream_jobs, train_jobs, ensemble_jobs)


def jobs() -> dict:
    """Public functions of the job modules whose first two parameters are
    ``(spark, data_dir)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sparknode")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", default=None, help="output folder for jobs that write tables")
    parser.add_argument("--master", default=None, help="Spark master; default from the environment")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    catalogue = jobs()
    if args.list or not args.job:
        for name in sorted(catalogue):
            doc = (inspect.getdoc(catalogue[name]) or "").split("\n")[0]
            print(f"{name:36s} {doc}")
        return 0
    if args.job not in catalogue or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR")
    spark = build_session(args.master)
    fn = catalogue[args.job]
    kwargs = {"out_dir": args.out} if args.out and "out_dir" in inspect.signature(fn).parameters else {}
    fn(spark, args.data_dir, **kwargs).show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
