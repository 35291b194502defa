"""Load, maintain and analyse the access logs of a cloud object store."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from storetrail.ingest.compaction import compact
from storetrail.ingest.load import load_all_shares, load_share
from storetrail.ingest.lookups import earliest_rows
from storetrail.ingest.merge import merge_share
from storetrail.ingest.parse import parse_log_rows
from storetrail.ingest.quarantine import load_validated
from storetrail.ingest.reconcile import reconcile
from storetrail.ingest.records import save_access_records
from storetrail.ingest.refresh import refresh_share
from storetrail.plans import all_plans
from storetrail.session import get_session
from storetrail.sources.archive import archive_tree, restore_tree
from storetrail.sources.layout import CATEGORIES
from storetrail.sources.log_table import HOUR_COLUMNS, LogTable
from storetrail.sources.raw_tree import RawTree
from storetrail.streaming.feed import read_feed
from storetrail.streaming.hourly_traffic import HourlyTraffic
from storetrail.streaming.log_files import first_open_hour, stream_closed_hours
from storetrail.streaming.object_state import ObjectState
from storetrail.streaming.read_budget import ReadBudget
from storetrail.streaming.retry_recovery import RetryRecovery
from storetrail.streaming.throttle_alerts import ThrottleAlerts
from storetrail.streaming.unique_requests import UniqueRequests

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

FEED_JOBS = {
    "hourly-traffic": HourlyTraffic,
    "object-state": ObjectState,
    "read-budget": ReadBudget,
    "retry-recovery": RetryRecovery,
    "throttle-alerts": ThrottleAlerts,
    "unique-requests": UniqueRequests,
}

_ARGUMENTS = {
    "raw_root": "the folder that holds one folder of logs per share, or a container's URI with {share} in it",
    "share": "the share's folder name",
    "processed_root": "the folder that holds the log tables",
    "table": "the table's name",
    "data_dir": "the folder that holds the input tables as <name>.parquet",
    "statement": "the SQL to run",
    "inbox": "the folder in which files of access records appear",
    "folder": "where the job keeps its tables and checkpoints",
}
_SHARE_TO_TABLE = ("raw_root", "share", "processed_root", "table")

log = logging.getLogger("storetrail")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and print its result, or write it to the ``--save`` directory if given."""
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command is None:
        for name, plan in all_plans().items():
            print(f"{name:30} {_get_docstring_summary(plan)}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = args.command(get_session(args.master, dict(args.conf)), args)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(args.show, truncate=60)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load one share into a log table, overwriting existing data."""
    load_share(
        spark,
        *_get_share_table_args(args),
        categories=args.categories,
        hours=args.hours,
        file_format=args.format,
    )


def _load_all(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load every share into its own log table."""
    load_all_shares(
        spark,
        args.raw_root,
        args.processed_root,
        shares=args.shares,
        file_format=args.format,
    )


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load every share, quarantine invalid lines, and count each file's lines by validation result."""
    return load_validated(spark, args.raw_root, args.processed_root).verdicts


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally refresh a log table, overwriting only the hourly partitions that changed."""
    written_partitions = refresh_share(
        spark, *_get_share_table_args(args), hours=args.hours
    )
    log.info("Wrote %d partitions of %s.", len(written_partitions), args.table)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a share's new lines into a table, keeping only the latest version of each request."""
    merge_share(spark, *_get_share_table_args(args), hours=args.hours)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the log files for hours that have closed since the last run."""
    closed_before = first_open_hour(timedelta(hours=args.grace_hours))
    stream_closed_hours(spark, *_get_share_table_args(args), closed_before)


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact the small files in a log table."""
    return compact(spark, args.processed_root, args.table, file_format=args.format)


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the hours in which a log table differs from the raw files."""
    table = LogTable.open(spark, args.processed_root, args.table, args.format)
    hourly_diff_df = reconcile(
        table.read(), RawTree(spark, args.raw_root).lines(args.share)
    )
    return hourly_diff_df.filter("missing_rows + surplus_rows > 0").orderBy(
        *HOUR_COLUMNS
    )


def _preview(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show a share's schema and first rows without loading it."""
    logs_df = parse_log_rows(RawTree(spark, args.raw_root).lines(args.share))
    logs_df.printSchema()
    return earliest_rows(logs_df)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run SQL over a log table."""
    LogTable.open(spark, args.processed_root, args.table, args.format)
    return spark.sql(args.statement)


def _decode(spark: SparkSession, args: argparse.Namespace) -> None:
    """Parse the raw files of all shares into the access records used by the reports."""
    save_access_records(RawTree(spark, args.raw_root).all_lines(), args.data_dir)


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the raw files of all shares to the line archive used by the delivery reports."""
    archive_tree(RawTree(spark, args.raw_root), args.data_dir)


def _restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restore raw log files from a line archive into a new directory tree."""
    log.info("Restored %d files.", restore_tree(spark, args.data_dir, args.raw_root))


def _follow(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job on the access records that have arrived since its last run."""
    job = FEED_JOBS[args.job](spark, args.folder)
    job.catch_up(read_feed(spark, args.inbox))
    return job.result()


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a plan against a data directory."""
    plan = all_plans()[args.plan]
    _, _, *parameters = inspect.signature(plan).parameters.values()
    defaults = {parameter.name: parameter.default for parameter in parameters}
    for name, _ in args.set:
        if name not in defaults:
            raise ValueError(
                f"{args.plan} has no parameter {name!r}. It takes: {', '.join(defaults) or 'none'}."
            )
    return plan(
        spark,
        args.data_dir,
        **{name: _coerce_parameter(value, defaults[name]) for name, value in args.set},
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="storetrail", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    key_value_options = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    hours_options = {
        "nargs": 2,
        "metavar": ("FROM", "BEFORE"),
        "help": "look only into these hour folders",
    }

    def add_command(
        name: str, command: Command, *positional: str, with_format: bool = False
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name,
            help=_get_docstring_summary(command),
            description=_get_docstring_summary(command),
        )
        sub.set_defaults(command=command)
        for argument in positional:
            choices = {"plan": all_plans(), "job": FEED_JOBS}.get(argument)
            help_text = (
                f"one of {', '.join(choices)}" if choices else _ARGUMENTS[argument]
            )
            sub.add_argument(
                argument, choices=choices, metavar=argument, help=help_text
            )
        sub.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        sub.add_argument("--conf", help="a Spark setting", **key_value_options)
        if with_format:
            sub.add_argument(
                "--format", default="parquet", help="the file format of the tables"
            )
        if inspect.signature(command).return_annotation is DataFrame:
            sub.add_argument(
                "--show",
                type=int,
                default=20,
                metavar="ROWS",
                help="how much of the result to print",
            )
            sub.add_argument(
                "--save",
                metavar="FOLDER",
                help="write the whole result to a new Parquet folder instead",
            )
        return sub

    load = add_command("load", _load, *_SHARE_TO_TABLE, with_format=True)
    load.add_argument(
        "--categories",
        nargs="+",
        choices=CATEGORIES,
        default=CATEGORIES,
        help="read only these",
    )
    load.add_argument("--hours", **hours_options)
    load_all = add_command(
        "load-all", _load_all, "raw_root", "processed_root", with_format=True
    )
    load_all.add_argument(
        "--shares", nargs="+", metavar="SHARE", help="load only these"
    )
    add_command("validate", _validate, "raw_root", "processed_root")
    add_command("refresh", _refresh, *_SHARE_TO_TABLE).add_argument(
        "--hours", **hours_options
    )
    add_command("merge", _merge, *_SHARE_TO_TABLE).add_argument(
        "--hours", **hours_options
    )
    stream = add_command("stream", _stream, *_SHARE_TO_TABLE)
    stream.add_argument(
        "--grace-hours",
        type=float,
        default=2,
        help="how long after its hour a file may grow",
    )
    add_command("compact", _compact, "processed_root", "table", with_format=True)
    add_command("reconcile", _reconcile, *_SHARE_TO_TABLE, with_format=True)
    add_command("preview", _preview, "raw_root", "share")
    add_command("sql", _sql, "processed_root", "table", "statement", with_format=True)
    add_command("decode", _decode, "raw_root", "data_dir")
    add_command("archive", _archive, "raw_root", "data_dir")
    add_command("restore", _restore, "data_dir", "raw_root")
    add_command("follow", _follow, "job", "inbox", "folder")
    add_command("run", _run, "plan", "data_dir").add_argument(
        "--set", help="a parameter of the plan", **key_value_options
    )
    subparsers.add_parser("plans", help="List the plans.").set_defaults(command=None)
    return parser


def _get_share_table_args(args: argparse.Namespace) -> list[str]:
    return [getattr(args, name) for name in _SHARE_TO_TABLE]


def _get_docstring_summary(function: Callable[..., Any]) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _coerce_parameter(value: str, default: object) -> object:
    """Convert a parameter value based on the type of its default. Lists are comma-separated."""
    if isinstance(default, tuple):
        return [_coerce_parameter(part, default[0]) for part in value.split(",")]
    return type(default)(value) if isinstance(default, int | float) else value
