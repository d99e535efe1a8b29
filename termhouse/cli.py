"""CLI: ``python -m termhouse <command> --store <folder> --run-date <date> ...``."""

import csv
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from termhouse.delivery.files import feed_folders, read_lines
from termhouse.delivery.intake import (
    FILE_VERDICTS,
    compute_staging_totals,
    ingest_delivery,
)
from termhouse.model.feeds import ACTION_FEED, FEEDS
from termhouse.model.operational import USER_ACTIONS
from termhouse.operational.appending import append_exports
from termhouse.operational.deleting import apply_delete_requests
from termhouse.operational.loading import (
    summarise_load,
    refresh_operational,
    count_rejections_by_reason,
)
from termhouse.operational.records import CleanFeeds
from termhouse.plans.erasure import erase, list_stored_tables
from termhouse.plans.full_load import bootstrap
from termhouse.plans.inventory import build_inventory, smoke_check
from termhouse.plans.views import run_sql
from termhouse.reports.publishing import summarise_publication, publish
from termhouse.session import session_builder
from termhouse.settings import DEFAULT_RUN, RunSettings
from termhouse.sources.inputs import CsvInputs, ParquetInputs, export_paths
from termhouse.sources.store import TableStore
from termhouse.sources.upkeep import compact, find_unused_folders
from termhouse.streaming import counters, loads, replies, visits
from termhouse.streaming.runner import StreamJob, start_stream
from termhouse.warehouse.history import transfer_and_restate
from termhouse.warehouse.star import build_star, build_reconciliation_report

# A command handler may return a summary to print. Its docstring is used as the CLI help text.
Command = Callable[[TableStore, Namespace], DataFrame | None]


def _settings(args: Namespace) -> RunSettings:
    return RunSettings(args.run_date, args.calendar_start, args.calendar_end)


def _resolve_feed_paths(
    args: Namespace, get_default_paths: Callable[[str], dict[str, str]]
) -> dict[str, str]:
    """Resolve each feed's path, preferring an explicit path over the input directory default."""
    overrides = {
        feed.name: path for feed in FEEDS if (path := getattr(args, feed.name))
    }
    if not overrides and not args.input:
        raise SystemExit(
            "name a folder with --input, or the feeds with --users, --rooms and so on"
        )
    return (get_default_paths(args.input) if args.input else {}) | overrides


def _build_stream_jobs(settings: RunSettings) -> dict[str, StreamJob]:
    jobs = (
        loads.LOG_EVENTS,
        loads.TRANSFER_USERS,
        loads.upsert_activity_facts(settings),
        counters.COUNT_DAILY_USERS,
        counters.COUNT_COMMAND_WINDOWS,
        visits.TRACK_VISITS,
        replies.PAIR_REPLIES,
    )
    return {job.name: job for job in jobs}


def _bootstrap(store: TableStore, args: Namespace) -> DataFrame:
    """Run or resume a full load of CSV feeds into operational tables, star schema and reports."""
    inputs = CsvInputs(store.spark, _resolve_feed_paths(args, export_paths))
    return build_inventory(bootstrap(store, inputs, _settings(args)))


def _refresh(store: TableStore, args: Namespace) -> DataFrame:
    """Replace the operational tables from a full export."""
    if args.csv or not args.input:
        inputs = CsvInputs(store.spark, _resolve_feed_paths(args, export_paths))
    else:
        inputs = ParquetInputs(store.spark, args.input, inspect=True)
    feeds = CleanFeeds(inputs, _settings(args))
    if args.dry_run:
        return count_rejections_by_reason(feeds)
    return summarise_load(refresh_operational(store, feeds, args.strict), feeds)


def _deliver(store: TableStore, args: Namespace) -> DataFrame:
    """Stage a CSV delivery's valid files and insert new rows into the tables and star schema."""
    lines = read_lines(
        store.spark, _resolve_feed_paths(args, partial(feed_folders, store.spark))
    )
    snapshot = ingest_delivery(store, lines, _settings(args))
    print(
        f"Every file is listed in the table {FILE_VERDICTS.name} of {args.store}. Refused:"
    )
    _print_rows(
        snapshot.read(FILE_VERDICTS).filter("NOT accepted").orderBy(*FILE_VERDICTS.key)
    )
    return compute_staging_totals(snapshot)


def _append(store: TableStore, args: Namespace) -> DataFrame:
    """Append the daily exports in raw_actions, up to the run date."""
    exports = ParquetInputs(store.spark, args.input)[ACTION_FEED.table]
    return append_exports(store, exports, args.since, args.run_date)


def _delete(store: TableStore, args: Namespace) -> DataFrame:
    """Apply the deletions in delete_requests."""
    requests = ParquetInputs(store.spark, args.input)["delete_requests"]
    return smoke_check(apply_delete_requests(store, requests))


def _erase(store: TableStore, args: Namespace) -> None:
    """Erase the users in delete_requests from all tables and list directories left to remove."""
    requests = ParquetInputs(store.spark, args.input)["delete_requests"]
    for folder in erase(store, requests, _settings(args)):
        print(folder)


def _transfer(store: TableStore, args: Namespace) -> DataFrame:
    """Apply the group_changes to the user dimension, and restate activity."""
    changes = ParquetInputs(store.spark, args.input)["group_changes"]
    return build_reconciliation_report(
        transfer_and_restate(store, changes, _settings(args))
    )


def _stream(store: TableStore, args: Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in the input folder."""
    job = _build_stream_jobs(_settings(args))[args.job]
    start_stream(store, job, args.input, args.interval).awaitTermination()


def _star(store: TableStore, args: Namespace) -> DataFrame:
    """Rebuild the star schema from the operational tables."""
    return build_reconciliation_report(build_star(store, _settings(args)))


def _publish(store: TableStore, args: Namespace) -> DataFrame:
    """Publish the ten reports for the run date."""
    return summarise_publication(publish(store, args.run_date), args.run_date)


def _check(store: TableStore, _: Namespace) -> DataFrame:
    """Count rows in each operational table, failing if a table is missing."""
    return smoke_check(store.snapshot())


def _sql(store: TableStore, args: Namespace) -> None:
    """Run a SQL query against the stored tables and print the result."""
    _print_rows(run_sql(store.snapshot(), args.query))


def _compact(store: TableStore, _: Namespace) -> None:
    """Compact the files from repeated appends and list unreferenced directories."""
    compacted = compact(
        store, list_stored_tables(store.snapshot()), by_day=[USER_ACTIONS]
    )
    for folder in find_unused_folders(compacted):
        print(folder)


def _print_rows(df: DataFrame) -> None:
    """Print all rows as tab-separated text, fetching one partition at a time."""
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.toLocalIterator())


def _build_parser() -> ArgumentParser:
    parse_date = date.fromisoformat
    store_parser, date_parser, input_parser, feed_parser = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    store_parser.add_argument(
        "--store", required=True, help="folder of the stored tables"
    )
    date_parser.add_argument(
        "--run-date", type=parse_date, required=True, help="the day the run stands for"
    )
    date_parser.add_argument(
        "--calendar-start", type=parse_date, default=DEFAULT_RUN.calendar_start
    )
    date_parser.add_argument(
        "--calendar-end", type=parse_date, default=DEFAULT_RUN.calendar_end
    )
    input_parser.add_argument(
        "--input", required=True, help="folder of the input files"
    )
    feed_parser.add_argument(
        "--input", help="folder of the feeds that have no path of their own"
    )
    for feed in FEEDS:
        feed_parser.add_argument(
            f"--{feed.name}", help=f"CSV file or folder of the {feed.name}"
        )

    parser = ArgumentParser(prog="termhouse")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, parents=[store_parser, *parents]
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("bootstrap", _bootstrap, date_parser, feed_parser)
    refresh_parser = add_command("refresh", _refresh, date_parser, feed_parser)
    refresh_parser.add_argument(
        "--csv", action="store_true", help="read CSV instead of Parquet"
    )
    refresh_parser.add_argument(
        "--strict", action="store_true", help="fail if any row is rejected"
    )
    refresh_parser.add_argument(
        "--dry-run", action="store_true", help="only count what would be rejected"
    )
    add_command("deliver", _deliver, date_parser, feed_parser)
    append_parser = add_command("append", _append, date_parser, input_parser)
    append_parser.add_argument(
        "--since", type=parse_date, help="first export date to load"
    )
    add_command("delete", _delete, input_parser)
    add_command("erase", _erase, date_parser, input_parser)
    add_command("transfer", _transfer, date_parser, input_parser)
    stream_parser = add_command("stream", _stream, date_parser, input_parser)
    stream_parser.add_argument(
        "--job", required=True, choices=_build_stream_jobs(DEFAULT_RUN)
    )
    stream_parser.add_argument(
        "--interval", help="keep polling this often, such as '1 minute'"
    )
    add_command("star", _star, date_parser)
    add_command("publish", _publish, date_parser)
    add_command("check", _check)
    add_command("sql", _sql).add_argument("query")
    add_command("compact", _compact)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its summary."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    summary = args.command(TableStore(spark, args.store), args)
    if summary is not None:
        _print_rows(summary.orderBy(*summary.columns))
