"""Run a named job from the command line.

    python -m linetally JOB DATA_DIR [--out FOLDER] [--param NAME=JSON ...] [--show N]

JOB is any job of ``linetally.plans`` or ``linetally.streaming`` (for
example ``record_keep_job``), DATA_DIR the folder holding the tables.
``--param conditions='{"status": "fail"}'`` passes a job parameter as JSON.
The session is whatever ``spark-submit`` or the environment configures.
"""

from __future__ import annotations

import argparse
import inspect
import json

from pyspark.sql import SparkSession

from linetally.plans import feed_jobs, line_jobs, record_jobs, rule_jobs, sketch_jobs, store_jobs, table_jobs, table_writes, text_jobs
from linetally.streaming import feed, files

JOB_MODULES = (record_jobs, text_jobs, table_jobs, rule_jobs, store_jobs, sketch_jobs, table_writes, feed_jobs, line_jobs, feed, files)


def _is_job(fn) -> bool:
    params = list(inspect.signature(fn).parameters.values())
    named = [p.name for p in params[:2]] == ["spark", "data_dir"]
    return named and all(p.default is not inspect.Parameter.empty for p in params[2:])


def find_job(name: str):
    """The job called ``name``: a public function of (spark, data_dir) whose other parameters have defaults."""
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and _is_job(fn):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m linetally", description="Run a linetally job over a folder of tables.")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="output folder for jobs that save files")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=JSON")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print (0 for none)")
    args = parser.parse_args(argv)

    job = find_job(args.job)
    params = {}
    for item in args.param:
        name, _, value = item.partition("=")
        params[name] = json.loads(value)
    if args.out is not None:
        key = "out_dir" if "out_dir" in inspect.signature(job).parameters else "table_dir"
        params[key] = args.out
    spark = SparkSession.builder.appName(f"linetally {args.job}").getOrCreate()
    result = job(spark, args.data_dir, **params)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
