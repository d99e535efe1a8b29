"""Operational jobs exposed as queries over a directory of input tables.

Each job loads the tables it needs into its own scratch store and reads its result from that store.
"""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    zeroifnull,
)

from termhouse.model.feeds import (
    ACTION_FEED,
    LESSON_KEY,
    LESSON_FEED,
    ROOM_FEED,
    SLOT_FEED,
)
from termhouse.model.operational import (
    AUDITORIUMS,
    GROUP_LESSON,
    GROUPS,
    LESSON_TIME,
    LESSONS,
    OPERATIONAL_TABLES,
    SUBJECTS,
    USER_ACTIONS,
    USERS,
)
from termhouse.model.table import Table
from termhouse.operational.appending import append_exports, append_users
from termhouse.operational.deleting import apply_delete_requests
from termhouse.operational.loading import (
    summarise_load,
    merge_delivery,
    refresh_operational,
)
from termhouse.operational.records import CleanFeeds, StoredRecords
from termhouse.operators.grouping import row_count_subquery, union_all
from termhouse.settings import DEFAULT_RUN
from termhouse.sources.inputs import ParquetInputs
from termhouse.sources.store import TableStore, create_scratch_store

_TIMETABLE_TABLES = (LESSON_TIME, AUDITORIUMS, LESSONS)


def create_loaded_store(
    spark: SparkSession, data_dir: str, *tables: Table
) -> TableStore:
    """Create a scratch store and load the given operational tables into it."""
    store = create_scratch_store(spark)
    merge_delivery(store, CleanFeeds.in_folder(spark, data_dir), tables)
    return store


def load_operational_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all eight tables and count the rows read, rejected and stored for each.

    Rows merged as duplicates or dropped for an unknown account do not count as rejected.
    """
    feeds = CleanFeeds(ParquetInputs(spark, data_dir, inspect=True))
    return summarise_load(
        refresh_operational(create_scratch_store(spark), feeds), feeds
    )


def load_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bell schedule, keeping the earliest valid times for each slot from 1 to 7.

    Slots must be unique, so all other rows are quarantined, including exact duplicates.
    """
    return create_loaded_store(spark, data_dir, LESSON_TIME).read(LESSON_TIME)


def load_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid, deduplicated rooms, assigning ids in building and room number order.

    If a room has conflicting rows, the one that sorts first is kept, regardless of input order.
    """
    return create_loaded_store(spark, data_dir, AUDITORIUMS).read(AUDITORIUMS)


def extract_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the study groups from the user feed, assigning ids in name order.

    Only this feed creates groups, so a misspelt name in the timetable does not create one.
    """
    return create_loaded_store(spark, data_dir, GROUPS).read(GROUPS)


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one user per account with their group id, assigning ids in account order.

    Admin rows take precedence in deduplication. A missing creation time defaults to the load time.
    """
    return create_loaded_store(spark, data_dir, GROUPS, USERS).read(USERS)


def extract_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the subjects from the timetable, assigning ids in name order.

    A name is kept even if its row is rejected as a lesson. Null and empty names are quarantined.
    """
    return create_loaded_store(spark, data_dir, SUBJECTS).read(SUBJECTS)


def load_lessons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lessons, deduplicated across groups, assigning ids in date and slot order.

    Unknown rooms are set to null, so such a lesson merges with an otherwise identical online one.
    """
    return create_loaded_store(spark, data_dir, *_TIMETABLE_TABLES).read(LESSONS)


def link_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the group-to-lesson links and return them with both ids and natural keys.

    A timetable row creates no link if its group is unknown or its lesson has no type or slot.
    """
    store = create_loaded_store(
        spark, data_dir, *_TIMETABLE_TABLES, GROUPS, GROUP_LESSON
    )
    return StoredRecords(store.snapshot()).links


def load_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated events of known users, assigning ids in user, type and time order.

    Deduplication keeps the command name that sorts first. Invalid JSON payloads are set to null.
    """
    return create_loaded_store(spark, data_dir, GROUPS, USERS, USER_ACTIONS).read(
        USER_ACTIONS
    )


def append_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the next day's sign-ups and return all users with an ``is_new`` flag.

    Existing users are never updated. New users continue the id sequence and get defaults for
    omitted columns.
    """
    store = create_loaded_store(spark, data_dir, GROUPS, USERS)
    first_new_id = store.snapshot().next_id(USERS)
    next_day_settings = replace(
        DEFAULT_RUN, run_date=DEFAULT_RUN.run_date + timedelta(days=1)
    )
    after = append_users(
        store, ParquetInputs(spark, data_dir)["user_signups"], next_day_settings
    )
    return after.read(USERS).withColumn("is_new", col("id") >= first_new_id)


def append_daily_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the backlog, then the run date's export, and return row counts for each export.

    Each input row is counted as unusable, inserted, or skipped as a duplicate. ``late`` counts
    late-arriving events: inserted events dated before their export date.
    """
    store = create_loaded_store(spark, data_dir, GROUPS, USERS)
    exports = ParquetInputs(spark, data_dir)[ACTION_FEED.table]
    backlog_summary = append_exports(store, exports, last=DEFAULT_RUN.days_ago(1))
    latest_summary = append_exports(store, exports, first=DEFAULT_RUN.run_date)
    return backlog_summary.union(latest_summary)


def append_next_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a redelivered timetable and count the existing and added lessons per subject.

    The new term starts on the first day of the run date's month.
    """
    inputs = ParquetInputs(spark, data_dir)
    term_start = DEFAULT_RUN.run_date.replace(day=1)
    previous_inputs = {
        feed.table: inputs[feed.table] for feed in (SLOT_FEED, ROOM_FEED)
    }
    previous_inputs[LESSON_FEED.table] = inputs[LESSON_FEED.table].filter(
        col("lesson_date") < term_start
    )

    store = create_scratch_store(spark)
    before = merge_delivery(
        store, CleanFeeds(previous_inputs), (*_TIMETABLE_TABLES, SUBJECTS)
    )
    after = merge_delivery(store, CleanFeeds(inputs), (SUBJECTS, LESSONS))

    is_added = col("id") >= before.next_id(LESSONS)
    lesson_counts = (
        after.read(LESSONS)
        .groupBy(col("subject_name").alias("name"))
        .agg(count_if(~is_added).alias("before"), count_if(is_added).alias("added"))
    )
    subjects = after.read(SUBJECTS).join(lesson_counts, "name", "left")
    return subjects.select(
        "id",
        "name",
        (col("id") >= before.next_id(SUBJECTS)).alias("is_new"),
        zeroifnull("before").alias("lessons_before"),
        zeroifnull("added").alias("lessons_added"),
    )


def delete_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested users, subjects and groups, and count the deleted rows per table.

    Deletes cascade from users to actions, subjects to lessons and links, and groups to links.
    """
    store = create_loaded_store(spark, data_dir, *OPERATIONAL_TABLES)
    before = store.snapshot()
    requests = ParquetInputs(spark, data_dir)["delete_requests"]
    after = apply_delete_requests(store, requests, ("user", "subject", "group"))

    def count_deleted_rows(table: Table) -> DataFrame:
        rows_before = row_count_subquery(before.read(table))
        remaining_count_df = after.read(table).agg(count("*").alias("rows_after"))
        return remaining_count_df.select(
            lit(table.name).alias("table_name"),
            rows_before.alias("rows_before"),
            (rows_before - col("rows_after")).alias("rows_deleted"),
            "rows_after",
        )

    return union_all(
        map(
            count_deleted_rows,
            (USERS, USER_ACTIONS, SUBJECTS, LESSONS, GROUPS, GROUP_LESSON),
        )
    )


def delete_set_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested rooms and slots, and return each lesson's values before and after.

    Lessons are kept with the deleted room or slot set to null, even if this produces duplicate
    natural keys.
    """
    store = create_loaded_store(spark, data_dir, *_TIMETABLE_TABLES)
    before_df = store.read(LESSONS).select("id", *LESSON_KEY)
    requests = ParquetInputs(spark, data_dir)["delete_requests"]
    lessons = apply_delete_requests(store, requests, ("room", "slot")).read(LESSONS)
    after_df = lessons.selectExpr(
        "id", "auditorium_id AS new_auditorium_id", "lesson_number AS new_lesson_number"
    )
    return before_df.join(after_df, "id").drop("id")


def dissolve_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested groups, and return each user's group before and after.

    Members are kept with their group set to null, and other groups keep their ids.
    """
    store = create_loaded_store(spark, data_dir, GROUPS, USERS)
    before_df = store.read(USERS).selectExpr("tg_id", "group_name AS old_group_name")
    requests = ParquetInputs(spark, data_dir)["delete_requests"]
    after_df = apply_delete_requests(store, requests, ("group",)).read(USERS)
    return before_df.join(after_df.select("tg_id", "group_id"), "tg_id").withColumn(
        "cleared", isnotnull("old_group_name") & isnull("group_id")
    )
