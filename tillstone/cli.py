"""Run any job from the command line. A job's keyword-only parameters become its options."""

import argparse
import inspect
import logging
import sys
from collections.abc import Mapping, Sequence
from datetime import date
from types import NoneType, UnionType
from typing import get_args, get_origin

from tillstone.errors import TillstoneError
from tillstone.registry import COMMANDS, Job
from tillstone.session import build_session
from tillstone.sources.csv_files import write_csv


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return [
        option
        for option in inspect.signature(job).parameters.values()
        if option.kind is option.KEYWORD_ONLY
    ]


def _get_argparse_kwargs(annotation) -> dict:
    """Return the ``add_argument`` keyword arguments for parsing a value of the annotated type."""
    if get_origin(annotation) is UnionType:
        annotation = next(
            member for member in get_args(annotation) if member is not NoneType
        )
    if get_origin(annotation):
        return {"nargs": "+", **_get_argparse_kwargs(get_args(annotation)[0])}
    if annotation is bool:
        return {"action": "store_true"}
    return {"type": date.fromisoformat if annotation is date else annotation}


def build_parser(jobs: Mapping[str, Job] = COMMANDS) -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tillstone", description="Retail analytics jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "location",
            help="the input folder, or catalog:NAMESPACE for loaded raw tables",
        )
        for option in _get_job_options(job):
            flag = "--" + option.name.replace("_", "-")
            kwargs = _get_argparse_kwargs(option.annotation)
            subparser.add_argument(
                flag, default=option.default, help="default: %(default)s", **kwargs
            )
        subparser.add_argument(
            "--order-by", nargs="+", metavar="COLUMN[:desc]", help="sort the result"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to a new *.csv or Parquet folder",
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = COMMANDS) -> int:
    """Run one job and return the exit code: 0 on success, or 1 if its input is invalid."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillstone").setLevel(logging.INFO)
    job = jobs[args.job]
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    try:
        result_df = job(build_session(), args.location, **options)
    except TillstoneError as error:
        print(f"{args.job}: {error}", file=sys.stderr)
        return 1
    if args.order_by:
        sort_columns = [key.removesuffix(":desc") for key in args.order_by]
        result_df = result_df.orderBy(
            sort_columns, ascending=[not key.endswith(":desc") for key in args.order_by]
        )
    if not args.save:
        result_df.show(args.show, truncate=60)
    elif args.save.endswith(".csv"):
        write_csv(result_df, args.save)
    else:
        result_df.write.parquet(args.save)
    return 0
