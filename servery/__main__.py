"""Command line: run one job over a folder of input tables and store its result.

    python -m servery --list
    python -m servery <job> <tables_dir> <output_path>

Under spark-submit the cluster's session settings apply. The result is
written as Parquet to <output_path>, replacing what is there.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from servery.plans import billing, invoices, loyalty, menu_analysis, models, subscriptions
from servery.plans.delivery import audit, cleaning, couriers, ingredients, metrics, pricing, ratings, reports
from servery.streaming import jobs as streams

JOB_MODULES = [audit, invoices, menu_analysis, loyalty, cleaning, metrics, couriers, ingredients, pricing, ratings, reports, subscriptions,
               billing, models, streams]


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every `run_<job>` function of the job modules, by job name."""
    jobs = {}
    for module in JOB_MODULES:
        for attr in dir(module):
            if attr.startswith("run_"):
                jobs[attr[len("run_"):]] = getattr(module, attr)
    return jobs


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m servery", description=__doc__.splitlines()[0])
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        print("\n".join(sorted(jobs)))
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("give a job, a tables folder and an output path (or --list)")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = spark or SparkSession.builder.appName(f"servery {args.job}").getOrCreate()
    jobs[args.job](spark, args.tables_dir).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
