"""Command-line interface for listing jobs or running one by name."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from haulwatch.catalog import Job, all_jobs
from haulwatch.session import build_session
from haulwatch.settings import Settings
from haulwatch.sinks.scratch import temporary_scratch


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """List the jobs, describe one, or run one and show or write its result."""
    jobs, args = all_jobs(), _parse(argv)
    if args.job is None:
        for name, job_fn in jobs.items():
            print(f"{name:32}{inspect.getdoc(job_fn).splitlines()[0]}")
    elif args.describe:
        print(inspect.getdoc(jobs[args.job]))
    else:
        _run(jobs[args.job], args, spark)


def _run(job: Job, args: argparse.Namespace, spark: SparkSession | None) -> None:
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("haulwatch").setLevel(logging.INFO)
    settings = Settings.from_file(args.settings) if args.settings else Settings()
    settings = dataclasses.replace(
        settings,
        data_dir=args.data_dir or settings.data_dir,
        output_dir=args.output_dir or settings.output_dir,
    )
    with temporary_scratch():
        result_df = job(spark or build_session(), settings)
        if args.result:
            result_df.write.parquet(args.result)
        else:
            result_df.show(truncate=40)


def _parse(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="haulwatch", description="Run a fleet telemetry job."
    )
    parser.add_argument(
        "job", nargs="?", help="the job's name; omit it to list the jobs"
    )
    parser.add_argument(
        "--describe", action="store_true", help="only tell what the job does"
    )
    parser.add_argument("--settings", help="TOML file with sources, sinks and limits")
    parser.add_argument("--data-dir", help="folder with the input tables")
    parser.add_argument(
        "--output-dir", help="folder for the job's tables; else they are not kept"
    )
    parser.add_argument(
        "--result", help="new folder for the result as Parquet; else it is shown"
    )
    args = parser.parse_args(argv)
    if args.job is not None and args.job not in all_jobs():
        parser.error(
            f"there is no job {args.job!r}; run without arguments to list the jobs"
        )
    if args.job is not None and not (args.describe or args.settings or args.data_dir):
        parser.error("name the inputs with --data-dir or --settings")
    return args
