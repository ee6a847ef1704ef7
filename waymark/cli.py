"""Command-line interface: one subcommand per job, plus ``report`` to run any analysis by name."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from waymark.catalogue import QUERIES, REPORTS
from waymark.plans import (
    csv_etl,
    etl,
    export,
    publish,
    quarantine,
    refresh,
    scoped,
    sql_pack,
)
from waymark.plans.incremental import IncrementalTables
from waymark.plans.user_merge import CanonicalUsers
from waymark.reports.inputs import Scope
from waymark.session import get_session
from waymark.sources import files, tables
from waymark.streaming.live import run_stream


def merge_events(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Merge a batch of raw events and new or updated users into the incremental tables."""
    store = IncrementalTables(spark, output_dir)
    store.merge(tables.USERS.read(spark, data_dir), tables.EVENTS.read(spark, data_dir))
    return store.user_features()


def merge_users(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Merge a batch of user revisions into the canonical users table."""
    users = CanonicalUsers(spark, output_dir)
    users.start_from(tables.USERS.read(spark, data_dir))
    users.merge(tables.USER_REVISIONS.read(spark, data_dir))
    return users.read()


JOBS = {
    "etl": etl.etl_processed_tables,
    "etl-csv": csv_etl.etl_from_csv_files,
    "quarantine": quarantine.rejected_events,
    "refresh": refresh.refresh,
    "scope": scoped.scoped_reports,
    "export": export.report_json_export,
    "publish": publish.sql_tables_load,
    "sql-pack": sql_pack.sql_pack_run,
    "merge-events": merge_events,
    "merge-users": merge_users,
    "stream": run_stream,
}
_SCALAR_TYPES = (str, int, float)


def _add_command(
    subparsers: argparse._SubParsersAction,
    name: str,
    function: Callable,
    needs_output: bool,
) -> argparse.ArgumentParser:
    """Add a subcommand for a function: required parameters become positionals, others flags."""
    description = inspect.getdoc(function)
    summary = description.splitlines()[0].replace("%", "%%")
    parser = subparsers.add_parser(name, help=summary, description=description)
    parser.set_defaults(function=function)
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        flag = f"--{parameter.name.replace('_', '-')}"
        annotation = parameter.annotation
        value_type = next(iter(get_args(annotation)), annotation)
        options = {"default": parameter.default, "help": "default: %(default)s"}
        if parameter.default is parameter.empty or (
            needs_output and parameter.name == "output_dir"
        ):
            parser.add_argument(parameter.name)
        elif annotation is bool:
            parser.add_argument(flag, action="store_true")
        elif value_type in _SCALAR_TYPES:
            nargs = "+" if get_origin(annotation) is Sequence else None
            parser.add_argument(flag, type=value_type, nargs=nargs, **options)
    parser.add_argument(
        "--rows", type=int, default=50, help="how many result rows to print"
    )
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the top-level argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="waymark", description="Product analytics on Spark."
    )
    parser.set_defaults(save=None, scope=None)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in JOBS.items():
        _add_command(subparsers, name, function, needs_output=True)
    report_parser = subparsers.add_parser(
        "report", help="Run one analysis on a raw or processed folder."
    )
    report_subparsers = report_parser.add_subparsers(required=True, metavar="NAME")
    for name, function in QUERIES.items():
        command = _add_command(report_subparsers, name, function, needs_output=False)
        command.add_argument(
            "--save", metavar="PATH", help="write the result to this new folder"
        )
        command.add_argument(
            "--format", choices=("parquet", "json", "csv"), default="parquet"
        )
        if name in REPORTS and "devices" not in inspect.signature(function).parameters:
            help_text = "count only the users of these devices"
            command.add_argument(
                "--devices", dest="scope", metavar="DEVICE", nargs="+", help=help_text
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 2 for a missing input or an invalid argument."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    parameters = inspect.signature(args.function).parameters
    kwargs = {name: value for name, value in vars(args).items() if name in parameters}
    if args.scope:
        kwargs["data_dir"] = Scope(args.data_dir, args.scope)
    spark = SparkSession.getActiveSession() or get_session()
    try:
        if args.save and files.exists(spark, args.save):
            raise FileExistsError(f"{args.save} exists already")
        result = args.function(spark, **kwargs)
    except (tables.MissingInputError, FileExistsError, ValueError) as error:
        print(f"waymark: {error}", file=sys.stderr)
        return 2
    if args.save:
        result.write.save(args.save, args.format, header=True, escape='"')
    else:
        result.show(args.rows, truncate=False)
    return 0
