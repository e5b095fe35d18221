"""Run one report from the command line.

    python -m dockpulse REPORT ROOT [--station NAME] [--gap MINUTES] [--on-malformed POLICY]
                        [--text] [--show N] [--output PATH [--format parquet|csv|json]]

ROOT is a folder of landed tables (``{ROOT}/{table}.parquet``) or, with
``--text``, of raw text files.  With
``--output`` the result is written to a new folder; otherwise its first rows
are shown.  Under ``spark-submit`` the session comes from the submit options.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from dockpulse import reports
from dockpulse.sources.lines import ON_MALFORMED


def report_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(reports, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == reports.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="dockpulse", description="Run a dockpulse report.")
    names = report_names()
    parser.add_argument("report", choices=names, metavar="REPORT", help="one of: " + ", ".join(names))
    parser.add_argument("root", help="folder holding the landed tables")
    parser.add_argument("--station", help="station of a one-station report")
    parser.add_argument("--gap", type=int, help="longest pause within a run-out episode, in minutes")
    parser.add_argument("--on-malformed", choices=ON_MALFORMED, help="what to do with lines or times that don't parse")
    parser.add_argument("--text", action="store_const", const=True, help="root holds text files of raw lines")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--output", help="new folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)

    report = getattr(reports, args.report)
    options = {k: getattr(args, k) for k in ("station", "gap", "on_malformed", "text") if getattr(args, k) is not None}
    for name in options.keys() - inspect.signature(report).parameters.keys():
        parser.error(f"{args.report} takes no --{name.replace('_', '-')}")

    spark = SparkSession.builder.appName(f"dockpulse-{args.report}").getOrCreate()
    result = report(spark, args.root, **options)
    if args.output:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
