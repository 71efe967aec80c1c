"""Run one job from the command line and write its result as Parquet.

    python -m eventflow JOB DATA_DIR OUTPUT_DIR [--master local[*]] [--checkpoint-dir DIR] [--param NAME=VALUE ...]
    python -m eventflow --list

JOB is any job function of :mod:`eventflow.plans` or :mod:`eventflow.streaming`
(``late_data_windows``, ``stream_union_keyed_sum`` ...).  Parameters are passed as
keyword arguments; integer values are converted.  OUTPUT_DIR must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from eventflow.plans import behavior, callbacks, lateness, log_ops, text, tuples
from eventflow.streaming import feeds, jobs as stream_jobs, keyed_scans, late_data

MODULES = [behavior, lateness, log_ops, tuples, text, callbacks, stream_jobs, feeds, keyed_scans, late_data]


def available_jobs() -> dict:
    """Public functions taking (spark, data_dir, ...) of the job modules."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def _value(text_value: str):
    try:
        return int(text_value)
    except ValueError:
        return text_value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m eventflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--checkpoint-dir")
    parser.add_argument("--param", action="append", default=[], help="NAME=VALUE, repeatable")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        print("\n".join(sorted(jobs)))
        return 0
    if not (args.job and args.data_dir and args.output_dir) or args.job not in jobs:
        parser.error("give a known JOB, DATA_DIR and OUTPUT_DIR (see --list)")
    from pyspark.sql import SparkSession

    from eventflow.session import build_session
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    existing = SparkSession.getActiveSession()
    spark = existing or build_session(args.master, f"eventflow-{args.job}", conf)
    params = dict(p.split("=", 1) for p in args.param)
    result = jobs[args.job](spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    result.write.parquet(args.output_dir)
    if existing is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
