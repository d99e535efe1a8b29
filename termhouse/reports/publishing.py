"""Publish all standard reports for a run date atomically."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from termhouse.functions.dates import start_of_day
from termhouse.model.table import Table
from termhouse.operational.records import Records, StoredRecords
from termhouse.operators.grouping import union_all
from termhouse.reports import standard
from termhouse.session import run_concurrently
from termhouse.sources.scratch import materialise, release
from termhouse.sources.store import Snapshot, TableStore, Transaction

_LOOKBACK_DAYS = 30


@dataclass(frozen=True)
class Report:
    """A report definition. The ``measure`` column is summed as the output's control total."""

    name: str
    measure: str
    build: Callable[[Records, date], DataFrame]

    @property
    def table(self) -> Table:
        """The output table, with one partition directory per run date."""
        return Table(f"reports/{self.name}")


REPORTS = (
    Report("daily_active_users", "dau", standard.active_users_by_day),
    Report(
        "weekly_active_users", "wau", partial(standard.active_users, days=7, name="wau")
    ),
    Report(
        "monthly_active_users",
        "mau",
        partial(standard.active_users, days=30, name="mau"),
    ),
    Report("top_users", "action_count", standard.busiest_users),
    Report("command_usage", "usage_count", standard.usage_by_command),
    Report("commands_by_hour", "count", standard.usage_by_hour),
    Report("group_week_load", "total_lessons", standard.lessons_this_week),
    Report("free_rooms", "capacity", standard.rooms_without_lesson),
    Report("daily_registrations", "new_users", standard.new_users_by_day),
    Report(
        "group_sizes", "user_count", lambda records, _: standard.users_by_group(records)
    ),
)


class _RecentRecords(StoredRecords):
    """Stored records that materialise recent events once, without payloads, for all reports."""

    def __init__(self, snapshot: Snapshot, first_day: date) -> None:
        super().__init__(snapshot)
        self._first_day = first_day
        self.recent = materialise(super().action_rows(first_day).drop("metadata"))

    def action_rows(self, since: date | None = None) -> DataFrame:
        if since is None or since < self._first_day:
            return super().action_rows(since)
        return self.recent.filter(col("action_ts") >= start_of_day(since))


def publish(store: TableStore, run_date: date) -> Snapshot:
    """Build all reports from the operational tables and overwrite the run date's partitions."""
    with store.transaction() as tx:
        write_reports(tx, run_date)
    return store.snapshot()


def write_reports(tx: Transaction, run_date: date) -> None:
    """Write all reports for the run date within an existing transaction. See ``publish``."""
    records = _RecentRecords(tx.frozen(), run_date - timedelta(_LOOKBACK_DAYS))

    def write_report(report: Report) -> None:
        tx.replace_part(
            report.table, report.build(records, run_date), run_date.isoformat()
        )

    run_concurrently(tx.spark, [partial(write_report, report) for report in REPORTS])
    release(records.recent)


def is_published(snapshot: Snapshot, run_date: date) -> bool:
    """Return whether all ten reports have a partition for the run date."""
    return all(
        run_date.isoformat() in snapshot.parts(report.table) for report in REPORTS
    )


def summarise_publication(snapshot: Snapshot, run_date: date) -> DataFrame:
    """Return the row count and control total of each report published for the run date."""
    return union_all(
        snapshot.read(report.table, [run_date.isoformat()]).agg(
            lit(report.name).alias("report_name"),
            count("*").alias("row_count"),
            zeroifnull(F.sum(report.measure)).alias("measure_total"),
        )
        for report in REPORTS
    )
