"""Run a cabflow job by name and write its result as Parquet.

    spark-submit --py-files cabflow.zip cabflow/__main__.py dm_monthly_zone_revenue \\
        --source /data/landing --output /data/marts/dm_monthly_zone_revenue

or locally ``python -m cabflow <job> --source DIR --output DIR``. ``--list`` prints
the job names.
"""

from __future__ import annotations

import argparse
import inspect
import logging

from pyspark.sql import SparkSession

from cabflow.plans import audits, core, incremental, ingest, models, reports, staging, steps, warehouse

MODULES = [staging, core, reports, ingest, audits, warehouse, incremental, models, steps]


def available_jobs() -> dict:
    """Every ``<name>_job`` function of the plan modules, by name."""
    jobs = {}
    for module in MODULES:
        for attr, fn in vars(module).items():
            if attr.endswith("_job") and callable(fn):
                jobs[attr[: -len("_job")]] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cabflow", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. dm_monthly_zone_revenue")
    parser.add_argument("--source", help="folder holding the landing tables")
    parser.add_argument("--output", help="folder to write the result to (Parquet)")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(jobs.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name}: {doc}")
        return
    if args.job not in jobs or not args.source or not args.output:
        parser.error("give a known job, --source and --output")
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"cabflow {args.job}").getOrCreate()
    jobs[args.job](spark, args.source).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
