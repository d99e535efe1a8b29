"""Build the star schema from the stored operational tables."""

import logging
from collections.abc import Callable, Collection
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from termhouse.model.table import Table
from termhouse.model.warehouse import (
    AGG_MONTHLY_SUBJECT_METRICS,
    AGG_WEEKLY_GROUP_METRICS,
    BRIDGE_GROUP_LESSON,
    DIMENSIONS,
    FACT_LESSONS,
    FACT_USER_ACTIONS,
    FACTS,
    ROLLUPS,
    WAREHOUSE_TABLES,
)
from termhouse.operational.records import StoredRecords
from termhouse.operators.grouping import row_count_subquery, union_all
from termhouse.operators.integrity import verify_keys
from termhouse.session import run_concurrently
from termhouse.settings import RunSettings
from termhouse.sources.store import Snapshot, TableStore, Transaction
from termhouse.warehouse.dimensions import build_dimensions
from termhouse.warehouse.facts import (
    ACTIONS_OUTSIDE_CALENDAR,
    LESSONS_OUTSIDE_CALENDAR,
    build_activity_facts,
    build_bridge,
    build_lesson_facts,
    stored_timetable,
)
from termhouse.warehouse.refresh import catch_up_with_log
from termhouse.warehouse.rollups import build_monthly_rollup, build_weekly_rollup

log = logging.getLogger(__name__)

_CONTROL_MEASURES = {
    FACT_LESSONS: "total_students",
    FACT_USER_ACTIONS: "total_actions",
    AGG_WEEKLY_GROUP_METRICS: "total_lessons",
    AGG_MONTHLY_SUBJECT_METRICS: "total_lessons",
}
_QUARANTINE_TABLES = {
    FACT_LESSONS: LESSONS_OUTSIDE_CALENDAR,
    FACT_USER_ACTIONS: ACTIONS_OUTSIDE_CALENDAR,
}


def build_star(store: TableStore, settings: RunSettings) -> Snapshot:
    """Build all eleven tables, verify their keys and publish them in one transaction."""
    with store.transaction() as tx:
        build_dimensions(tx, settings)
        build_facts_and_rollups(tx, settings)
        verify_keys(tx.read, WAREHOUSE_TABLES)
    return store.snapshot()


def update_star(tx: Transaction, settings: RunSettings) -> None:
    """Refresh the star schema with new operational data and verify its keys.

    The event log is too large to re-aggregate, so it is processed incrementally.
    """
    build_dimensions(tx, settings)
    build_lessons = partial(
        build_facts_and_rollups, tx, settings, (FACT_LESSONS, BRIDGE_GROUP_LESSON)
    )
    run_concurrently(
        tx.spark, [build_lessons, partial(catch_up_with_log, tx, settings)]
    )
    build_facts_and_rollups(tx, settings, ROLLUPS)
    verify_keys(tx.read, WAREHOUSE_TABLES)


def finish_star(store: TableStore, tx: Transaction, settings: RunSettings) -> None:
    """Build the star schema tables that are missing from the store.

    Dimensions are verified and published together, then the remaining tables individually.
    """

    def verify_and_publish(*tables: Table) -> None:
        verify_keys(tx.read, tables)
        quarantine_tables = [
            _QUARANTINE_TABLES[table] for table in tables if table in _QUARANTINE_TABLES
        ]
        store.publish_early(tx, [*tables, *quarantine_tables])
        log.info("built %s", ", ".join(table.name for table in tables))

    if not all(map(tx.has, DIMENSIONS)):
        build_dimensions(tx, settings)
        verify_and_publish(*DIMENSIONS)
    missing_tables = [table for table in FACTS + ROLLUPS if not tx.has(table)]
    build_facts_and_rollups(tx, settings, missing_tables, verify_and_publish)


def build_facts_and_rollups(
    tx: Transaction,
    settings: RunSettings,
    tables: Collection[Table] = FACTS + ROLLUPS,
    on_built: Callable[[Table], None] = lambda table: None,
) -> None:
    """Rebuild the selected fact, bridge and rollup tables using the stored dimensions."""
    records = StoredRecords(tx.frozen())
    get_timetable = cache(partial(stored_timetable, tx, settings))
    builders = {
        FACT_LESSONS: lambda: build_lesson_facts(
            tx, records, get_timetable(), settings
        ),
        BRIDGE_GROUP_LESSON: lambda: build_bridge(tx, get_timetable()),
        FACT_USER_ACTIONS: lambda: build_activity_facts(tx, records, settings),
        AGG_WEEKLY_GROUP_METRICS: lambda: build_weekly_rollup(tx, settings),
        AGG_MONTHLY_SUBJECT_METRICS: lambda: build_monthly_rollup(tx, settings),
    }

    def build_tables(*ordered_tables: Table) -> None:
        for table in ordered_tables:
            if table in tables:
                builders[table]()
                on_built(table)

    build_lessons = partial(build_tables, FACT_LESSONS, BRIDGE_GROUP_LESSON)
    run_concurrently(
        tx.spark, [build_lessons, partial(build_tables, FACT_USER_ACTIONS)]
    )
    run_concurrently(tx.spark, [partial(build_tables, rollup) for rollup in ROLLUPS])


def control_total(table: Table) -> Column:
    """Return an expression that sums the table's control measure, or null if it has none."""
    measure = _CONTROL_MEASURES.get(table)
    return (zeroifnull(F.sum(measure)) if measure else lit(None)).alias("control_total")


def build_reconciliation_report(snapshot: Snapshot) -> DataFrame:
    """Per table: its rows, the sum of its main measure, and what fell outside the calendar.

    In a sound star the weekly total equals the bridge's rows, and the monthly total the lessons'.
    """

    def summarize_table(table: Table) -> DataFrame:
        quarantined_count = (
            row_count_subquery(snapshot.read(_QUARANTINE_TABLES[table]))
            if table in _QUARANTINE_TABLES
            else lit(0)
        )
        totals_df = snapshot.read(table).agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            control_total(table),
        )
        return totals_df.withColumn("outside_calendar", quarantined_count)

    return union_all(map(summarize_table, WAREHOUSE_TABLES))
