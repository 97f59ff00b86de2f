"""Run one job from the command line.

    python -m checkpost JOB TABLES_DIR [--option NAME=VALUE]... [--output PATH] [--show N] [--master URL]

TABLES_DIR holds traffic_stops.parquet, stop_log_csv.parquet and
stop_submissions.parquet. With --output the result is written there as
Parquet (the folder must not exist); otherwise the first rows are printed.
Tables that jobs store go under spark.checkpoint.dir. Options are the job's own
parameters: country for stops_in_country, plate for stops_of_vehicle, sql for
run_ad_hoc_sql, output_path for streams, or ledger_path for import_stop_files, whose
TABLES_DIR is the CSV file or folder to import.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from checkpost.plans import dashboard, jobs
from checkpost.session import build_session
from checkpost.streaming import submissions as streams


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job taking (spark, tables_dir), by name."""
    found = {
        name: func
        for name, func in inspect.getmembers(jobs, inspect.isfunction)
        if func.__module__ == jobs.__name__ and not name.startswith("_")
    }
    for name, func in inspect.getmembers(streams, inspect.isfunction):
        if name.endswith("_job"):
            found[name.removesuffix("_job")] = func
    found["refresh_dashboard"] = dashboard.refresh_dashboard_job
    found["update_dashboard"] = dashboard.update_dashboard_job
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> DataFrame:
    parser = argparse.ArgumentParser(prog="python -m checkpost", description=__doc__.split("\n")[1])
    parser.add_argument("job", choices=sorted(available_jobs()))
    parser.add_argument("tables_dir")
    parser.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master URL, for example local[8]")
    args = parser.parse_args(argv)
    spark = spark or build_session(master=args.master)
    job, options = available_jobs()[args.job], dict(option.split("=", 1) for option in args.option)
    unknown = set(options) - set(inspect.signature(job).parameters)
    if unknown:
        parser.error(f"{args.job} has no option {', '.join(sorted(unknown))}")
    result = job(spark, args.tables_dir, **options)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return result


if __name__ == "__main__":
    main()
