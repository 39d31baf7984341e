"""Run one job from the command line and store its result.

    python -m logvane <module.job> <data_dir> <output_dir> [--master local[8]] [--format parquet]

Example: ``python -m logvane access.visits_by_region /data/landed /data/reports/visits``.
The output folder must not exist yet; it is never overwritten.
"""

from __future__ import annotations

import argparse
import importlib

from logvane.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="logvane", description="Run one logvane job and store its result.")
    parser.add_argument("job", help="module.function under logvane.plans, e.g. access.visits_by_region")
    parser.add_argument("data_dir", help="folder holding <table>.parquet datasets")
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    parser.add_argument("--format", default="parquet", help="output format (parquet, json, csv, ...)")
    args = parser.parse_args(argv)
    module, func = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"logvane.plans.{module}"), func)
    spark = build_session(master=args.master)
    job(spark, args.data_dir).write.format(args.format).mode("errorifexists").save(args.output)


if __name__ == "__main__":
    main()
