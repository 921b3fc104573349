"""Command-line interface. Each job is a subcommand whose options are derived from the job function's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import textwrap
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import SparkSession

from waybill.jobs import JOBS, JOBS_BY_TOPIC
from waybill.quality.rules import DataQualityError
from waybill.session import build_session, scratch_scope

_FOLDER_HELP = {
    "source": "the folder to read: a warehouse, or plain tables named <table>.parquet",
    "target": "the warehouse folder to write to; where it is optional, leaving it out makes a trial run",
}


def _add_job_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    required = parameter.default is inspect.Parameter.empty
    if parameter.name in _FOLDER_HELP:
        parser.add_argument(
            parameter.name,
            nargs=None if required else "?",
            help=_FOLDER_HELP[parameter.name],
        )
        return
    option = f"--{parameter.name.replace('_', '-')}"
    arg_type, *_ = get_args(parameter.annotation) or (parameter.annotation,)
    if arg_type is bool:
        parser.add_argument(option, action="store_true")
    elif required:
        parser.add_argument(option, type=arg_type, required=True)
    else:
        parser.add_argument(
            option,
            type=arg_type,
            default=parameter.default,
            help="default: %(default)s",
        )


def _add_job_subcommand(subparsers: argparse._SubParsersAction, job: Callable) -> None:
    description = inspect.getdoc(job).replace("``", "")
    parser = subparsers.add_parser(job.__name__, description=description)
    _spark_parameter, *parameters = inspect.signature(
        job, eval_str=True
    ).parameters.values()
    for parameter in parameters:
        _add_job_argument(parser, parameter)
    output_group = parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="result rows to print (default: 50)",
    )
    output_group.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder instead",
    )
    output_group.add_argument(
        "--explain",
        action="store_true",
        help="print the result's plan instead; the job still writes",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    job_listing = (
        textwrap.fill(
            f"{topic}: {', '.join(job.__name__ for job in jobs)}",
            100,
            subsequent_indent="    ",
        )
        for topic, jobs in JOBS_BY_TOPIC.items()
    )
    parser = argparse.ArgumentParser(
        prog="waybill",
        description="A parcel-logistics warehouse on Apache Spark.",
        epilog="\n".join(job_listing),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(
        dest="job", metavar="JOB", required=True, help="one of the jobs below"
    )
    for job in JOBS.values():
        _add_job_subcommand(subparsers, job)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and print or save its result. Return exit code 1 if an enforced data quality check fails."""
    args = vars(build_parser().parse_args(argv))
    job_name, num_rows, output_path, explain = (
        args.pop(option) for option in ("job", "show", "save", "explain")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("waybill").setLevel(logging.INFO)
    spark = spark or build_session(f"waybill {job_name}")
    try:
        with scratch_scope(spark):
            result = JOBS[job_name](spark, **args)
            if output_path:
                result.write.parquet(output_path)
            elif explain:
                result.explain("formatted")
            else:
                result.show(num_rows, truncate=False)
    except DataQualityError as error:
        print(error, file=sys.stderr)
        return 1
    return 0
