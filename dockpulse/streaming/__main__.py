"""Run one streaming job from the command line.

    python -m dockpulse.streaming JOB LANDING WORK [--window N] [--slide N] [--show N] [--text] [--watch]
                                  [--station NAME] [--gap MINUTES] [--length TIME] [--delay TIME]
                                  [--files-per-batch N]

LANDING is the folder in which files land and WORK the job's own folder, which
keeps its outputs and checkpoints: the same command resumes where it stopped.
A job works through what has landed and ends, or with ``--watch`` goes on until
it is stopped.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from dockpulse.streaming import jobs
from dockpulse.streaming.source import WATCH_TRIGGER

OPTIONS = ("window", "slide", "show", "text", "station", "gap", "length", "delay", "files_per_batch")


def job_names() -> list[str]:
    """Functions of ``dockpulse.streaming.jobs`` that run on a landing and a work folder."""
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and list(inspect.signature(fn).parameters)[:3] == ["spark", "landing_dir", "work_dir"]
    )


def _number_or_time(text: str) -> int | str:
    return int(text) if text.isdigit() else text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="dockpulse.streaming", description="Run a dockpulse streaming job.")
    names = job_names()
    parser.add_argument("job", choices=names, metavar="JOB", help="one of: " + ", ".join(names))
    parser.add_argument("landing", help="folder in which files land")
    parser.add_argument("work", help="folder for outputs and checkpoints")
    parser.add_argument("--window", type=int, help="batches in a window")
    parser.add_argument("--slide", type=_number_or_time, help="batches from one window to the next, or a time such as '1 day'")
    parser.add_argument("--show", type=int, help="rows to print after every batch")
    parser.add_argument("--text", action="store_const", const=True, help="files hold text lines, not Parquet rows")
    parser.add_argument("--station", help="station of a one-station job")
    parser.add_argument("--gap", type=int, help="longest pause within a run-out episode, in minutes")
    parser.add_argument("--length", help="length of a window in time, such as '2 days'")
    parser.add_argument("--delay", help="how late readings may come, such as '2 days'")
    parser.add_argument("--files-per-batch", type=int, help="files in which each delivery comes, 1 by default")
    parser.add_argument("--watch", action="store_true", help="go on as further files land")
    args = parser.parse_args(argv)

    job = getattr(jobs, args.job)
    known = inspect.signature(job).parameters
    options = {name: getattr(args, name) for name in OPTIONS if getattr(args, name) is not None}
    for name in options.keys() - known.keys():
        parser.error(f"{args.job} takes no --{name.replace('_', '-')}")
    for name, parameter in known.items():
        if name not in ("spark", "landing_dir", "work_dir") and parameter.default is parameter.empty and name not in options:
            parser.error(f"{args.job} needs --{name}")
    if "slide" in options and isinstance(options["slide"], int) != isinstance(known["slide"].default, int):
        parser.error(f"{args.job} takes --slide like {known['slide'].default!r}")

    spark = SparkSession.builder.appName(f"dockpulse-{args.job}").getOrCreate()
    run = job(spark, args.landing, args.work, **options, trigger=WATCH_TRIGGER if args.watch else None)
    if args.watch:
        try:
            spark.streams.awaitAnyTermination()
        finally:
            run.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
