"""Command-line interface for listing and running jobs."""

import argparse
import calendar
import inspect
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from turnout import streaming
from turnout.audits.repairs import RepairedSource
from turnout.jobs import JOBS
from turnout.session import session_builder
from turnout.sources import catalog_source
from turnout.sources.sinks import overwrite_catalog_table, overwrite_table
from turnout.study import Study

_WEEK_STARTS = {"sunday": calendar.SUNDAY, "monday": calendar.MONDAY}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command. Arguments are validated before Spark starts."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return

    try:
        options = _get_job_options(args)
        repair_study = _build_study(args, "--repair") if args.repair else None
    except ValueError as error:
        parser.error(str(error))
    spark = SparkSession.getActiveSession() or session_builder(args.job).getOrCreate()
    source = args.source or catalog_source(spark, args.database)
    if repair_study:
        source = RepairedSource(spark, source, repair_study)
    result_df = JOBS[args.job](spark, source, **options)
    if args.output:
        overwrite_table(result_df, args.output)
    elif args.output_table:
        overwrite_catalog_table(result_df, args.output_table)
    else:
        result_df.show(truncate=False)


def _get_job_options(args: argparse.Namespace) -> dict[str, object]:
    job_params = inspect.signature(JOBS[args.job]).parameters
    options: dict[str, object] = {}
    if "study" in job_params:
        options["study"] = _build_study(args, args.job)
    if args.repair and JOBS[args.job].__module__.startswith(streaming.__name__):
        raise ValueError(f"{args.job} reads a stream, which --repair cannot mend")
    if args.target:
        if "target" not in job_params:
            raise ValueError(f"{args.job} keeps nothing in a --target; use --output")
        options["target"] = args.target
    if args.exclude:
        if "exclude" not in job_params:
            raise ValueError(f"{args.job} cannot --exclude patients")
        options["exclude"] = args.exclude
    return options


def _build_study(args: argparse.Namespace, required_by: str) -> Study:
    if args.start is None:
        raise ValueError(f"{required_by} needs --start")
    return Study(
        args.start,
        args.now or datetime.now(),
        args.site,
        _WEEK_STARTS[args.week_starts],
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="turnout", description="Appointment attendance jobs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe every job")

    run_parser = subparsers.add_parser(
        "run", help="run a job and show or store its result"
    )
    run_parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the names from 'list'"
    )
    source_group = run_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source", help="folder with a <table>.parquet per source table"
    )
    source_group.add_argument(
        "--database", help="catalog database that holds the source tables"
    )
    run_parser.add_argument(
        "--start", type=datetime.fromisoformat, help="start of the study window"
    )
    run_parser.add_argument(
        "--now", type=datetime.fromisoformat, help="default: the local clock"
    )
    run_parser.add_argument(
        "--site", default=Study.site, help="whose clinic positions to use"
    )
    run_parser.add_argument("--week-starts", choices=_WEEK_STARTS, default="sunday")
    run_parser.add_argument(
        "--repair", action="store_true", help="mend spellings, codes and positions"
    )
    run_parser.add_argument(
        "--target", help="folder for the table or model that the job maintains"
    )
    run_parser.add_argument(
        "--exclude", type=int, nargs="+", metavar="PAT_ID", help="never to be called"
    )
    output_group = run_parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--output", help="Parquet folder to replace with the result"
    )
    output_group.add_argument(
        "--output-table", help="catalog table to replace with the result"
    )
    return parser
