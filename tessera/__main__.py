"""Run one job from the command line.

    python -m tessera JOB DATA_DIR [--output DIR] [--master URL] [--show N]

``JOB`` is a function name from :mod:`tessera.plans` or :mod:`tessera.streaming.jobs`
(``python -m tessera --list`` prints them). The job reads its tables from
``DATA_DIR``; jobs that write take ``--output``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tessera.plans import (
    document_jobs,
    edit_jobs,
    graph_jobs,
    kv_jobs,
    matrix_jobs,
    number_jobs,
    phrase_jobs,
    sensor_jobs,
    stats_jobs,
    text_jobs,
)
from tessera.session import build_session
from tessera.streaming import jobs as stream_jobs
from tessera.streaming import follow, live

MODULES = (text_jobs, number_jobs, stats_jobs, sensor_jobs, matrix_jobs, graph_jobs, kv_jobs, document_jobs, edit_jobs, phrase_jobs, stream_jobs, live, follow)


def available_jobs() -> dict[str, object]:
    """Public functions taking ``(spark, data_dir, ...)`` in the job modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tessera", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--output", help="output folder for jobs that write")
    parser.add_argument("--master", help="Spark master URL, e.g. local[8]")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 prints only the count)")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job or missing data folder: {args.job}")
    fn = jobs[args.job]
    spark = build_session(args.master, app_name=f"tessera {args.job}")
    kwargs = {"output_dir": args.output} if args.output and "output_dir" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.data_dir, **kwargs)
    if args.show:
        result.show(args.show, truncate=False)
    print(f"{result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
