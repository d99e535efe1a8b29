"""Build the weekly and monthly rollups.

Each has one legacy measure that existing dashboards expect, inflated by the fan-out of joining
lessons to activity or groups before summing. It is reproduced by multiplication, without that
join, and the uninflated value is stored alongside it as ``..._corrected``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, zeroifnull

from termhouse.functions.dates import date_key, date_from_key, week_start
from termhouse.model.warehouse import (
    AGG_MONTHLY_SUBJECT_METRICS,
    AGG_WEEKLY_GROUP_METRICS,
    BRIDGE_GROUP_LESSON,
    FACT_LESSONS,
    FACT_USER_ACTIONS,
)
from termhouse.operational.records import Records
from termhouse.operators.grouping import count_distinct_low_cardinality
from termhouse.operators.joins import lookup
from termhouse.settings import RunSettings
from termhouse.sources.scratch import checkpoint
from termhouse.sources.store import Snapshot, Transaction
from termhouse.warehouse.dimensions import get_current_users
from termhouse.warehouse.facts import (
    attended_lessons,
    build_keyed_timetable,
    lesson_measures,
    with_load_date,
)


def build_weekly_rollup(tx: Transaction, settings: RunSettings) -> None:
    """Rebuild the weekly rollup from the stored facts."""
    activity_metrics = aggregate_weekly_activity(tx.read(FACT_USER_ACTIONS))
    write_weekly_rollup(
        tx, aggregate_weekly_lessons(_read_attendance(tx)), activity_metrics, settings
    )


def build_monthly_rollup(tx: Transaction, settings: RunSettings) -> None:
    """Rebuild the monthly rollup from the stored facts."""
    write_monthly_rollup(tx, tx.read(FACT_LESSONS), _read_attendance(tx), settings)


def _read_attendance(snapshot: Snapshot) -> DataFrame:
    bridge = snapshot.read(BRIDGE_GROUP_LESSON)
    lessons = snapshot.read(FACT_LESSONS)
    return lookup(bridge, lessons, ["lesson_key"], "left")


def _week_key() -> Column:
    return date_key(week_start(date_from_key("date_key"))).alias("week_key")


def aggregate_weekly_lessons(attendance: DataFrame) -> DataFrame:
    """Aggregate lesson measures by week and group, given one row per lesson and attending group."""
    lesson_type = col("lesson_type")
    mean_students = F.sum("total_students").cast("decimal(20,0)") / count("*")
    return attendance.groupBy(_week_key(), "group_key").agg(
        count("*").alias("total_lessons"),
        count_if(lesson_type == "LECTURE").alias("total_lectures"),
        count_if(lesson_type == "PRACTICE").alias("total_practices"),
        count_if(lesson_type == "LAB").alias("total_labs"),
        count_if(lesson_type == "SEMINAR").alias("total_seminars"),
        count_distinct_low_cardinality("subject_key").alias("unique_subjects"),
        count_distinct_low_cardinality("auditorium_key").alias("unique_auditoriums"),
        F.round(mean_students, 2).alias("avg_students_per_lesson"),
    )


def aggregate_weekly_activity(facts: DataFrame) -> DataFrame:
    """Aggregate activity facts into distinct ``users`` and total ``actions`` per week and group."""
    return (
        facts.filter("group_key IS NOT NULL")
        .groupBy(_week_key(), "group_key")
        .agg(
            count_distinct("user_key").alias("users"),
            F.sum("total_actions").alias("actions"),
        )
    )


def aggregate_weekly_lessons_from_records(
    snapshot: Snapshot, records: Records, settings: RunSettings
) -> DataFrame:
    """Like ``aggregate_weekly_lessons``, for a store with dimensions but no lesson facts."""
    timetable = checkpoint(build_keyed_timetable(snapshot, records, settings))
    return aggregate_weekly_lessons(
        attended_lessons(timetable, lesson_measures(timetable))
    )


def aggregate_weekly_activity_from_records(
    snapshot: Snapshot, records: Records, settings: RunSettings
) -> DataFrame:
    """Like ``aggregate_weekly_activity``, for a store with dimensions but no activity facts."""
    return (
        records.events()
        .filter(settings.in_calendar("action_ts"))
        .groupBy("tg_id", week_start("action_ts").alias("week"))
        .count()
        .join(get_current_users(snapshot).filter("group_key IS NOT NULL"), "tg_id")
        .groupBy(date_key("week").alias("week_key"), "group_key")
        .agg(count("*").alias("users"), F.sum("count").alias("actions"))
    )


def write_weekly_rollup(
    tx: Transaction,
    lesson_metrics: DataFrame,
    activity_metrics: DataFrame,
    settings: RunSettings,
) -> None:
    """Join and write weekly lesson and activity metrics, omitting weeks without lessons."""
    action_count = zeroifnull("actions")
    metrics = lesson_metrics.join(
        activity_metrics, ["week_key", "group_key"], "left"
    ).withColumns(
        {
            "active_users": zeroifnull("users"),
            "total_user_actions": action_count * col("total_lessons"),
            "total_user_actions_corrected": action_count,
        }
    )
    tx.replace(AGG_WEEKLY_GROUP_METRICS, with_load_date(metrics, settings))


def write_monthly_rollup(
    tx: Transaction, lessons: DataFrame, attendance: DataFrame, settings: RunSettings
) -> None:
    """Write lesson metrics per month and subject, including lessons with no attending group.

    ``attendance`` contains the same lessons, with one row per attending ``group_key``.
    """
    month_key = (col("date_key") - col("date_key") % 100 + 1).alias("month_key")
    lesson_metrics = lessons.groupBy(month_key, "subject_key").agg(
        count("*").alias("total_lessons"),
        F.sum(col("total_students") * col("total_groups")).alias("total_students"),
        F.sum("total_students").alias("total_students_corrected"),
        count_distinct("auditorium_key").alias("unique_auditoriums"),
    )
    group_counts = attendance.groupBy(month_key, "subject_key").agg(
        count_distinct("group_key").alias("total_groups")
    )
    metrics = lesson_metrics.join(
        group_counts, ["month_key", "subject_key"], "left"
    ).fillna(0, ["total_groups"])
    tx.replace(AGG_MONTHLY_SUBJECT_METRICS, with_load_date(metrics, settings))
