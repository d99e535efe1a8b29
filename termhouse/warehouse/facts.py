"""Build the lesson fact table, its group bridge table and the daily activity fact table.

A rebuild recomputes the measures but preserves the surrogate keys of existing rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when, zeroifnull

from termhouse.functions.dates import date_key, rounded_minutes
from termhouse.model.feeds import EVENT_KEY, ROOM_KEY
from termhouse.model.operational import GROUP_LESSON, GROUPS, LESSONS, USER_ACTIONS
from termhouse.model.table import Table
from termhouse.model.warehouse import (
    ACTIVITY_JOURNAL,
    ACTIVITY_MEASURES,
    BRIDGE_GROUP_LESSON,
    DIM_AUDITORIUM,
    DIM_LESSON_TIME,
    DIM_SUBJECT,
    FACT_LESSONS,
    FACT_USER_ACTIONS,
)
from termhouse.operational.records import Records, StoredRecords
from termhouse.operators.grouping import count_distinct_low_cardinality
from termhouse.operators.joins import lookup
from termhouse.operators.keys import with_sparse_keys
from termhouse.session import run_concurrently
from termhouse.settings import RunSettings
from termhouse.sources.merges import filter_new_rows, with_stable_keys
from termhouse.sources.scratch import checkpoint, materialise, release
from termhouse.sources.store import Snapshot, Transaction
from termhouse.warehouse.dimensions import (
    get_current_users,
    get_group_keys,
    with_account_ids,
    with_group_names,
)

LESSONS_OUTSIDE_CALENDAR = Table("quarantine_fact_lessons")
ACTIONS_OUTSIDE_CALENDAR = Table("quarantine_fact_user_actions", key=EVENT_KEY)

# Human-readable columns that identify a lesson fact, as opposed to its dimension keys.
LESSON_NATURAL_KEY = (
    "date_key",
    "subject_name",
    *ROOM_KEY,
    "lesson_number",
    "lesson_type",
)

_LESSON_DIMENSIONS = (DIM_LESSON_TIME, DIM_SUBJECT, DIM_AUDITORIUM)


def with_load_date(df: DataFrame, settings: RunSettings) -> DataFrame:
    """Set ``load_date`` to the run's load time."""
    return df.withColumn("load_date", settings.load_time)


def outside_calendar(
    df: DataFrame, date_column: str, settings: RunSettings
) -> DataFrame:
    """Return rows dated outside the ``dim_date`` range, with a quarantine ``reason``."""
    out_of_range = df.filter(~settings.in_calendar(date_column))
    return out_of_range.withColumn("reason", lit("dated outside the calendar"))


def build_keyed_timetable(
    snapshot: Snapshot, records: Records, settings: RunSettings
) -> DataFrame:
    """Return one row per lesson and attending group, with dimension keys and a ``students`` count.

    A null ``group_key`` means no group. Excludes lessons outside the calendar or without a slot.
    """
    timetable = lookup(
        records.timetable_rows,
        _get_group_headcounts(snapshot, records),
        ["group_name"],
        "left",
    )
    keyed = _with_dimension_keys(snapshot, timetable, settings)
    return keyed.select(*FACT_LESSONS.key, "group_key", "students").distinct()


def stored_timetable(snapshot: Snapshot, settings: RunSettings) -> DataFrame:
    """Build and checkpoint the equivalent of ``build_keyed_timetable`` from the stored tables.

    Dimension keys are resolved before the group join to avoid shuffling names once per group.
    """
    lessons = _with_dimension_keys(snapshot, snapshot.read(LESSONS), settings)
    group_ids = snapshot.read(GROUPS).toDF("group_id", "group_name")
    headcounts = _get_group_headcounts(snapshot, StoredRecords(snapshot))
    groups = materialise(group_ids.join(headcounts, "group_name").drop("group_name"))
    group_lessons = lookup(snapshot.read(GROUP_LESSON), groups, ["group_id"], "left")
    joined = lessons.withColumnRenamed("id", "lesson_id").join(
        group_lessons, "lesson_id", "left"
    )
    # Repartition by lesson so downstream partial aggregation emits only one row per lesson.
    projected = joined.select(*FACT_LESSONS.key, "group_key", "students")
    timetable = checkpoint(projected.repartition(*FACT_LESSONS.key).distinct())
    release(groups)
    return timetable


def _get_group_headcounts(snapshot: Snapshot, records: Records) -> DataFrame:
    return get_group_keys(snapshot).join(records.headcounts, "group_name", "left")


def _with_dimension_keys(
    snapshot: Snapshot, df: DataFrame, settings: RunSettings
) -> DataFrame:
    """Filter to lessons that have a time slot and fall in the calendar, and add dimension keys."""
    df = df.filter("lesson_number IS NOT NULL").filter(
        settings.in_calendar("lesson_date")
    )
    # Left join so a missing dimension member fails validation instead of silently dropping rows.
    for dimension in _LESSON_DIMENSIONS:
        dimension_keys = snapshot.read(dimension).select(
            *dimension.key, dimension.serial
        )
        df = lookup(df, dimension_keys, dimension.key, "left")
    return df.withColumn("date_key", date_key("lesson_date"))


def lesson_measures(timetable: DataFrame) -> DataFrame:
    """Aggregate the keyed timetable to one row of fact measures per lesson."""
    return timetable.groupBy(*FACT_LESSONS.key).agg(
        count("group_key").alias("total_groups"),
        zeroifnull(F.sum("students")).alias("total_students"),
        isnull("auditorium_key").alias("is_online"),
    )


def attended_lessons(timetable: DataFrame, lessons: DataFrame) -> DataFrame:
    """Join ``lessons`` to the keyed timetable, returning one row per lesson and attending group."""
    attendance = timetable.filter("group_key IS NOT NULL")
    return lookup(attendance, lessons, FACT_LESSONS.key, "left", nulls_match=True)


def build_lesson_facts(
    tx: Transaction, records: Records, timetable: DataFrame, settings: RunSettings
) -> None:
    """One fact per lesson of the ``keyed_timetable``; any outside the calendar is quarantined."""

    def write_facts() -> None:
        facts = with_load_date(lesson_measures(timetable), settings)
        tx.replace(FACT_LESSONS, with_stable_keys(tx, FACT_LESSONS, facts))

    def write_quarantine() -> None:
        lessons = records.lessons.filter("lesson_number IS NOT NULL")
        tx.replace(
            LESSONS_OUTSIDE_CALENDAR, outside_calendar(lessons, "lesson_date", settings)
        )

    run_concurrently(tx.spark, [write_facts, write_quarantine])


def build_bridge(tx: Transaction, timetable: DataFrame) -> None:
    """Sync the bridge table linking stored lesson facts to their groups in the keyed timetable.

    New pairs are inserted and existing pairs are left unchanged. Pairs removed from the source
    are deleted, so each fact always has ``total_groups`` bridge rows.
    """
    bridge = BRIDGE_GROUP_LESSON
    pairs = attended_lessons(timetable, tx.read(FACT_LESSONS)).select(*bridge.key)
    if tx.parts(bridge):
        pairs = checkpoint(pairs)
        existing_pairs = tx.read(bridge)
        if not existing_pairs.join(pairs, list(bridge.key), "anti").isEmpty():
            tx.replace(bridge, existing_pairs.join(pairs, list(bridge.key), "semi"))
    new_pairs = filter_new_rows(tx, bridge, pairs)
    tx.append(
        bridge,
        with_sparse_keys(new_pairs, bridge.key, bridge.serial, tx.next_id(bridge)),
    )


def daily_activity(events: DataFrame) -> DataFrame:
    """Aggregate already deduplicated events by ``date_key``, ``tg_id`` and ``action_type``."""
    action_type = col("action_type")
    action_count = count("*")
    command_name = when(action_type == "COMMAND", col("command_name"))
    duration_minutes = rounded_minutes(F.min("action_ts"), F.max("action_ts"))
    return events.groupBy(
        "tg_id", date_key("action_ts").alias("date_key"), action_type
    ).agg(
        action_count.alias("total_actions"),
        when(action_type == "COMMAND", action_count)
        .otherwise(0)
        .alias("total_commands"),
        when(action_type == "API_CALL", action_count)
        .otherwise(0)
        .alias("total_api_calls"),
        count_distinct_low_cardinality(command_name).alias("unique_commands_used"),
        duration_minutes.alias("session_duration_minutes"),
    )


def build_activity_facts(
    tx: Transaction, records: Records, settings: RunSettings
) -> None:
    """Write one fact per day, current user version and action type.

    Actions outside the calendar are quarantined. Events are aggregated before the user dimension
    join to limit skew: even a high-volume account contributes only a few rows per day.
    """

    def write_facts() -> None:
        events = records.events().filter(settings.in_calendar("action_ts"))
        facts = with_load_date(
            lookup(daily_activity(events), get_current_users(tx), ["tg_id"]), settings
        )
        tx.replace(
            FACT_USER_ACTIONS,
            with_stable_keys(tx, FACT_USER_ACTIONS, facts),
            in_bulk=True,
        )

    def write_quarantine() -> None:
        actions = records.actions().select(*EVENT_KEY, "command_name")
        tx.replace(
            ACTIONS_OUTSIDE_CALENDAR, outside_calendar(actions, "action_ts", settings)
        )

    run_concurrently(tx.spark, [write_facts, write_quarantine])
    tx.drop(ACTIVITY_JOURNAL)
    tx.set_bookmark(USER_ACTIONS, FACT_USER_ACTIONS)


def named_lesson_facts(snapshot: Snapshot) -> DataFrame:
    """Read the lesson facts with dimension keys replaced by their natural keys."""
    facts = snapshot.read(FACT_LESSONS)
    for dimension in _LESSON_DIMENSIONS:
        dimension_keys = snapshot.read(dimension).select(
            dimension.serial, *dimension.key
        )
        facts = lookup(facts, dimension_keys, [dimension.serial], "left")
    return facts.select(
        "lesson_key", *LESSON_NATURAL_KEY, "total_groups", "total_students", "is_online"
    )


def named_activity_facts(snapshot: Snapshot) -> DataFrame:
    """Read the activity facts with ``tg_id`` and ``group_name`` instead of surrogate keys."""
    facts = with_account_ids(snapshot, snapshot.read(FACT_USER_ACTIONS))
    columns = ("date_key", "tg_id", "group_key", "action_type", *ACTIVITY_MEASURES)
    return with_group_names(snapshot, facts.select(*columns))
