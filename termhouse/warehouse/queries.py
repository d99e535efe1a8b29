"""Warehouse jobs exposed as queries over a directory of input tables.

Each query builds the part of the star schema it needs in its own scratch store and reads the
result back, with dimension keys replaced by names.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence, to_date

from termhouse.model.feeds import ACTION_FEED
from termhouse.model.table import Table
from termhouse.model.warehouse import (
    ACTIVITY_MEASURES,
    AGG_MONTHLY_SUBJECT_METRICS,
    AGG_WEEKLY_GROUP_METRICS,
    BRIDGE_GROUP_LESSON,
    DIM_AUDITORIUM,
    DIM_GROUP,
    DIM_LESSON_TIME,
    DIM_SUBJECT,
    DIM_USER,
    FACT_USER_ACTIONS,
)
from termhouse.operational.loading import get_new_entities
from termhouse.operational.records import CleanFeeds
from termhouse.operators.joins import lookup
from termhouse.session import run_concurrently
from termhouse.settings import DEFAULT_RUN
from termhouse.sources.inputs import ParquetInputs
from termhouse.sources.scratch import checkpoint
from termhouse.sources.store import TableStore, create_scratch_store
from termhouse.warehouse import facts, history, rollups
from termhouse.warehouse.dimensions import (
    SOURCE_BY_DIMENSION,
    build_dimensions,
    with_date_attributes,
    with_group_names,
)
from termhouse.warehouse.refresh import refresh_activity

_LESSON_DIMENSIONS = (DIM_GROUP, DIM_SUBJECT, DIM_AUDITORIUM, DIM_LESSON_TIME)


def build_dimension_store(
    spark: SparkSession, data_dir: str, *dimensions: Table
) -> TableStore:
    """Create a scratch store with only the given dimensions, built directly from cleaned feeds."""
    feeds = CleanFeeds.in_folder(spark, data_dir)
    store = create_scratch_store(spark)
    with store.transaction() as tx:
        entities = get_new_entities(
            tx, feeds, [SOURCE_BY_DIMENSION[dimension] for dimension in dimensions]
        )
        build_dimensions(tx, DEFAULT_RUN, dimensions, read=entities.__getitem__)
    return store


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a date dimension covering every day from the earliest fact to the latest.

    Use it to choose a run's calendar range so that no rows are quarantined as out of range.
    """
    feeds = CleanFeeds.in_folder(spark, data_dir)
    min_max_exprs = (F.min("day").alias("first"), F.max("day").alias("last"))
    lesson_dates = feeds.lesson_rows.filter("lesson_number IS NOT NULL").selectExpr(
        "lesson_date AS day"
    )
    action_dates = feeds.action_rows().select(
        "tg_id", to_date("action_ts").alias("day")
    )
    date_bounds = (
        feeds.of_users(action_dates.groupBy("tg_id").agg(*min_max_exprs))
        .drop("tg_id")
        .union(lesson_dates.agg(*min_max_exprs))
    )
    date_range = date_bounds.agg(sequence(F.min("first"), F.max("last")).alias("span"))
    return with_date_attributes(date_range.select(explode("span").alias("full_date")))


def dim_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the group dimension, with enrollment year and semester derived from the group name.

    Groups whose name has no two-digit prefix are kept, with null in both columns.
    """
    return build_dimension_store(spark, data_dir, DIM_GROUP).read(DIM_GROUP)


def dim_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subject dimension.

    Facts reference its surrogate keys, which stay stable when a refresh reassigns subject IDs.
    """
    return build_dimension_store(spark, data_dir, DIM_SUBJECT).read(DIM_SUBJECT)


def dim_auditorium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the auditorium dimension.

    Includes every loaded room, even those without a number or capacity.
    """
    return build_dimension_store(spark, data_dir, DIM_AUDITORIUM).read(DIM_AUDITORIUM)


def dim_lesson_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lesson time slot dimension.

    Provides the time-of-day attributes for lesson facts.
    """
    return build_dimension_store(spark, data_dir, DIM_LESSON_TIME).read(DIM_LESSON_TIME)


def dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial version of each user, valid from the account creation date.

    A later group transfer expires this version and inserts a new one.
    """
    snapshot = build_dimension_store(spark, data_dir, DIM_GROUP, DIM_USER).snapshot()
    return with_group_names(snapshot, snapshot.read(DIM_USER).drop("version_no"))


def fact_lessons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lessons within the calendar range, with their group and student counts.

    Student counts use current group membership. Lessons without a time slot are excluded.
    """
    feeds = CleanFeeds.in_folder(spark, data_dir)
    store = build_dimension_store(spark, data_dir, *_LESSON_DIMENSIONS)
    with store.transaction() as tx:
        timetable = facts.build_keyed_timetable(tx, feeds, DEFAULT_RUN)
        facts.build_lesson_facts(tx, feeds, timetable, DEFAULT_RUN)
    return facts.named_lesson_facts(store.snapshot())


def bridge_group_lesson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the many-to-many bridge between groups and lesson facts.

    A shared lecture is stored once and attributed to each attending group through the bridge.
    """
    feeds = CleanFeeds.in_folder(spark, data_dir)
    store = build_dimension_store(spark, data_dir, *_LESSON_DIMENSIONS)
    with store.transaction() as tx:
        timetable = checkpoint(facts.build_keyed_timetable(tx, feeds, DEFAULT_RUN))
        facts.build_lesson_facts(tx, feeds, timetable, DEFAULT_RUN)
        facts.build_bridge(tx, timetable)
    snapshot = store.snapshot()
    bridge = with_group_names(snapshot, snapshot.read(BRIDGE_GROUP_LESSON))
    lessons = facts.named_lesson_facts(snapshot).select(
        "lesson_key", *facts.LESSON_NATURAL_KEY
    )
    return lookup(bridge, lessons, ["lesson_key"], "left")


def fact_user_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity per day, user and action type within the calendar range.

    ``session_duration_minutes`` is the time between the row's first and last action, including
    any idle time.
    """
    store = build_dimension_store(spark, data_dir, DIM_GROUP, DIM_USER)
    with store.transaction() as tx:
        facts.build_activity_facts(
            tx, CleanFeeds.in_folder(spark, data_dir), DEFAULT_RUN
        )
    return facts.named_activity_facts(store.snapshot())


def weekly_group_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lesson counts, class sizes and user activity per week and study group.

    ``total_user_actions`` counts each action once per lesson, as existing dashboards expect;
    ``total_user_actions_corrected`` counts each action only once.
    """
    feeds = CleanFeeds.in_folder(spark, data_dir)
    store = build_dimension_store(spark, data_dir, *_LESSON_DIMENSIONS, DIM_USER)
    with store.transaction() as tx:
        jobs = [
            lambda: checkpoint(
                rollups.aggregate_weekly_lessons_from_records(tx, feeds, DEFAULT_RUN)
            ),
            lambda: checkpoint(
                rollups.aggregate_weekly_activity_from_records(tx, feeds, DEFAULT_RUN)
            ),
        ]
        rollups.write_weekly_rollup(tx, *run_concurrently(spark, jobs), DEFAULT_RUN)
    metrics = store.read(AGG_WEEKLY_GROUP_METRICS).drop("load_date")
    return with_group_names(store.snapshot(), metrics)


def monthly_subject_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lesson, group, student and room counts per month and subject.

    ``total_students`` counts a lesson's students once per attending group, as existing dashboards
    expect; ``total_students_corrected`` counts them only once per lesson.
    """
    feeds = CleanFeeds.in_folder(spark, data_dir)
    store = build_dimension_store(spark, data_dir, *_LESSON_DIMENSIONS)
    with store.transaction() as tx:
        timetable = checkpoint(facts.build_keyed_timetable(tx, feeds, DEFAULT_RUN))
        rollups.write_monthly_rollup(
            tx, facts.lesson_measures(timetable), timetable, DEFAULT_RUN
        )
    metrics = store.read(AGG_MONTHLY_SUBJECT_METRICS).drop("load_date")
    joined = lookup(metrics, store.read(DIM_SUBJECT), ["subject_key"])
    return joined.select(
        *["subject_name" if c == "subject_key" else c for c in metrics.columns]
    )


def apply_group_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all user versions after merging registrar transfers into the user dimension.

    Transfers are applied in ``seq`` order regardless of date. Unknown groups resolve to null.
    """
    store = build_dimension_store(spark, data_dir, DIM_GROUP, DIM_USER)
    changes = ParquetInputs(spark, data_dir)["group_changes"]
    return history.read_user_versions(history.transfer_users(store, changes))


def user_history_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all user versions after merging group changes from the activity log.

    Applies user-initiated transfers in event-time order, instead of registrar transfers.
    """
    store = build_dimension_store(spark, data_dir, DIM_GROUP, DIM_USER)
    changes = history.extract_group_changes(CleanFeeds.in_folder(spark, data_dir))
    snapshot = history.transfer_users(store, changes, history.EVENT_SEQ_BUCKET_SIZE)
    return history.read_user_versions(snapshot)


def weekly_metrics_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly activity per group after applying transfers, with the change in action count.

    All of a user's activity, including past weeks, is attributed to their current group.
    """
    inputs = ParquetInputs(spark, data_dir)
    feeds = CleanFeeds(inputs)
    store = build_dimension_store(spark, data_dir, *_LESSON_DIMENSIONS, DIM_USER)
    with store.transaction() as tx:
        jobs = [
            lambda: checkpoint(
                rollups.aggregate_weekly_lessons_from_records(tx, feeds, DEFAULT_RUN)
            ),
            partial(facts.build_activity_facts, tx, feeds, DEFAULT_RUN),
        ]
        lesson_metrics, _ = run_concurrently(spark, jobs)
        activity_metrics = rollups.aggregate_weekly_activity(tx.read(FACT_USER_ACTIONS))
        rollups.write_weekly_rollup(tx, lesson_metrics, activity_metrics, DEFAULT_RUN)
    baseline = store.read(AGG_WEEKLY_GROUP_METRICS).selectExpr(
        "week_key", "group_key", "total_user_actions_corrected AS actions_before"
    )

    snapshot = history.transfer_and_restate(store, inputs["group_changes"], DEFAULT_RUN)
    joined = snapshot.read(AGG_WEEKLY_GROUP_METRICS).join(
        baseline, ["week_key", "group_key"]
    )
    restated = joined.select(
        "week_key",
        "group_key",
        "total_lessons",
        "active_users",
        "total_user_actions",
        "total_user_actions_corrected",
        (col("total_user_actions_corrected") - col("actions_before")).alias(
            "actions_delta"
        ),
    )
    return with_group_names(snapshot, restated)


def refresh_activity_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity facts inserted or updated by the last week of exports.

    The fact table is first backfilled from earlier exports. Late-arriving and duplicate events
    can then update days that were already loaded.
    """
    store = build_dimension_store(spark, data_dir, DIM_GROUP, DIM_USER)
    exports = ParquetInputs(spark, data_dir)[ACTION_FEED.table]
    is_backfill = col("export_date") <= DEFAULT_RUN.days_ago(7)
    with store.transaction() as tx:
        refresh_activity(tx, exports.filter(is_backfill), DEFAULT_RUN)
    with store.transaction() as tx:
        changes = refresh_activity(tx, exports.filter(~is_backfill), DEFAULT_RUN)
    key_columns = ("date_key", "tg_id", "group_key", "action_type")
    changes = changes.select(
        *key_columns, *ACTIVITY_MEASURES, "change_type", "previous_total_actions"
    )
    return with_group_names(store.snapshot(), changes)
