"""End-to-end pipelines exposed as queries over a folder of input tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from termhouse.delivery.files import through_files
from termhouse.delivery.intake import ingest_delivery
from termhouse.model.feeds import FEEDS
from termhouse.model.operational import OPERATIONAL_TABLES
from termhouse.model.warehouse import DIM_DATE, FACT_LESSONS, FACT_USER_ACTIONS
from termhouse.operational.queries import create_loaded_store
from termhouse.plans.erasure import erase
from termhouse.plans.full_load import bootstrap, complete_load
from termhouse.plans.inventory import control_totals, build_inventory, smoke_check
from termhouse.plans.views import LOAD_BY_YEAR_AND_WEEKDAY, run_sql
from termhouse.reports.publishing import summarise_publication
from termhouse.session import run_concurrently
from termhouse.settings import DEFAULT_RUN
from termhouse.sources.inputs import CsvInputs, ParquetInputs, export_csv
from termhouse.sources.scratch import materialise, new_folder
from termhouse.sources.store import Snapshot, create_scratch_store
from termhouse.warehouse.star import build_star, build_reconciliation_report


def bootstrap_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a store from an unmodified CSV export of the raw tables and return its row counts.

    This runs a full initial load: operational tables, star schema, rollups and reports.
    """
    inputs = ParquetInputs(spark, data_dir)
    export_dir = new_folder(spark, "export")
    export_jobs = [
        partial(export_csv, inputs[feed.table], feed, export_dir, gzip=True)
        for feed in FEEDS
    ]
    run_concurrently(spark, export_jobs)
    snapshot = bootstrap(
        create_scratch_store(spark), CsvInputs(spark, export_dir), DEFAULT_RUN
    )
    return build_inventory(snapshot).select("table_name", "layer", "row_count")


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from a loaded operational store and reconcile its eleven tables.

    Control totals validate the build: the weekly rollup must sum to the bridge's row count, and the
    monthly rollup to the number of lesson facts.
    """
    store = create_loaded_store(spark, data_dir, *OPERATIONAL_TABLES)
    return build_reconciliation_report(build_star(store, DEFAULT_RUN))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke-check a loaded operational store.

    Row counts for the eight tables are computed from their files, so a missing table or an empty
    load is immediately visible.
    """
    return smoke_check(
        create_loaded_store(spark, data_dir, *OPERATIONAL_TABLES).snapshot()
    )


def load_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the CSV delivery into a loaded warehouse and return row counts before and after.

    Only valid files are ingested, and only rows with a new natural key are inserted. The star schema
    is then refreshed, so new users are also included in the student counts of existing lessons.
    """
    inputs = ParquetInputs(spark, data_dir)
    store = create_scratch_store(spark)
    delivery_job = partial(
        through_files, inputs["feed_lines"], new_folder(spark, "delivery")
    )
    load_job = partial(complete_load, store, inputs, DEFAULT_RUN)
    lines, initial_snapshot = run_concurrently(spark, [delivery_job, load_job])
    before = build_inventory(initial_snapshot).selectExpr(
        "table_name", "row_count AS rows_before"
    )
    after = control_totals(ingest_delivery(store, lines, DEFAULT_RUN))
    return before.join(after.withColumnRenamed("row_count", "rows_after"), "table_name")


def erase_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the requested accounts from a loaded warehouse and report the impact.

    Returns the row count and control total of every table and report, before and after erasure.
    """

    def compute_totals(snapshot: Snapshot, suffix: str) -> DataFrame:
        reports = summarise_publication(snapshot, DEFAULT_RUN.run_date)
        totals = control_totals(snapshot).union(reports)
        return totals.toDF("object_name", f"rows_{suffix}", f"total_{suffix}")

    inputs = ParquetInputs(spark, data_dir)
    store = create_scratch_store(spark)
    before = materialise(
        compute_totals(bootstrap(store, inputs, DEFAULT_RUN), "before")
    )
    erase(store, inputs["delete_requests"], DEFAULT_RUN)
    return before.join(compute_totals(store.snapshot(), "after"), "object_name").select(
        "object_name", "rows_before", "rows_after", "total_before", "total_after"
    )


def sql_on_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query a loaded store with SQL for teaching load and activity by enrolment year and weekday.

    Groups without a year and users without a group are both reported under a null year.
    """
    snapshot = complete_load(
        create_scratch_store(spark), ParquetInputs(spark, data_dir), DEFAULT_RUN
    )
    return run_sql(snapshot, LOAD_BY_YEAR_AND_WEEKDAY)


def stored_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored date dimension with daily lesson and action counts from the fact tables."""
    snapshot = complete_load(
        create_scratch_store(spark), ParquetInputs(spark, data_dir), DEFAULT_RUN
    )
    lessons = (
        snapshot.read(FACT_LESSONS).groupBy("date_key").agg(count("*").alias("lessons"))
    )
    actions_by_date = snapshot.read(FACT_USER_ACTIONS).groupBy("date_key")
    actions = actions_by_date.agg(F.sum("total_actions").alias("actions"))
    days = (
        snapshot.read(DIM_DATE)
        .join(lessons, "date_key", "left")
        .join(actions, "date_key", "left")
    )
    return days.fillna(0, ["lessons", "actions"])
