"""CLI: ``python -m shelfrank JOB DATA_DIR [options]``. A job's keyword-only parameters become its options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import NoneType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from shelfrank.catalog import JOBS
from shelfrank.errors import ShelfrankError
from shelfrank.plans.defaults import SAMPLE_BRAND
from shelfrank.runtime import remove_intermediate_tables
from shelfrank.session import build_session
from shelfrank.sources.csv_files import write_csv
from shelfrank.sources.feeds import FeedPaths
from shelfrank.sources.schemas import CSV_RECORDS, EVENT_FEEDS, IMPORTANCE_PROFILES

Jobs = Mapping[str, Callable[..., DataFrame]]

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="shelfrank", description="Run a job on the tables of a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(function=job)
        command.add_argument(
            "data_dir",
            help="folder that holds each table as NAME.parquet, or a feed as NAME.csv",
        )
        command.add_argument(
            "--feed",
            type=_parse_feed_path,
            action="append",
            default=[],
            metavar="NAME=PATH",
            help="a feed's own path",
        )
        command.add_argument(
            "--master", help="Spark master; by default the one given to spark-submit"
        )
        command.add_argument(
            "--save-to",
            metavar="FOLDER",
            help="write the result to a new folder, not the screen",
        )
        command.add_argument(
            "--format",
            choices=["parquet", "csv"],
            default="parquet",
            help="format for --save-to",
        )
        for option in _get_job_options(job):
            command.add_argument(
                f"--{option.name.replace('_', '-')}", **_get_argument_kwargs(option)
            )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job and save or show its result."""
    job = args.function
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    result_df = job(spark, FeedPaths(args.data_dir, dict(args.feed)), **options)
    if args.save_to is None:
        result_df.show()
    elif args.format == "csv":
        write_csv(result_df, args.save_to)
    else:
        result_df.write.parquet(args.save_to)


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run a job in its own Spark session. On a ``ShelfrankError``, exit with the error message and status 1."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfrank").setLevel(logging.INFO)
    with build_session(args.master) as spark:
        try:
            run(spark, args)
        except ShelfrankError as error:
            raise SystemExit(f"{args.job}: {error}") from error
        finally:
            remove_intermediate_tables(spark)


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    return [
        option
        for option in inspect.signature(job).parameters.values()
        if option.kind is option.KEYWORD_ONLY
    ]


def _get_argument_kwargs(option: inspect.Parameter) -> dict:
    if option.annotation is bool:
        return {"action": "store_true"}
    arg_type = next(
        (inner for inner in get_args(option.annotation) if inner is not NoneType),
        option.annotation,
    )
    kwargs = {
        "type": _PARSERS.get(arg_type, arg_type),
        "nargs": "+" if get_origin(option.annotation) is Sequence else None,
    }
    # The default dates and brand match the sample feeds. Require them so that production runs never use those defaults.
    if option.default in (option.empty, SAMPLE_BRAND) or isinstance(
        option.default, date
    ):
        return {**kwargs, "required": True}
    return {**kwargs, "default": option.default, "help": "default: %(default)s"}


def _parse_feed_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    feed_names = [
        feed.name for feed in (*EVENT_FEEDS, CSV_RECORDS, IMPORTANCE_PROFILES)
    ]
    if name not in feed_names or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH, where NAME is one of {', '.join(feed_names)}"
        )
    return name, path
