"""The ten standard reports.

A lookback window starts at midnight ``days`` days before the run date. It has no upper bound, so it
includes the run date and any future-dated rows.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    hour,
    to_date,
)

from termhouse.functions.dates import is_same_week, start_of_day
from termhouse.model.feeds import ROOM_KEY, ROOM_FEED
from termhouse.operational.records import Records


def active_users_by_day(records: Records, run_date: date, days: int = 30) -> DataFrame:
    """Count distinct users per day, newest first. Days with no activity are omitted."""
    return (
        records.active_days(run_date - timedelta(days))
        .groupBy(col("day").alias("date"))
        .agg(count("*").alias("dau"))
        .orderBy(desc("date"))
    )


def active_users(records: Records, run_date: date, days: int, name: str) -> DataFrame:
    """Return one row with the lookback window's distinct user count, aliased as ``name``."""
    user_ids = (
        records.action_rows(run_date - timedelta(days)).select("tg_id").distinct()
    )
    return records.of_users(user_ids).agg(count("*").alias(name))


def busiest_users(
    records: Records, run_date: date, days: int = 30, top: int = 10
) -> DataFrame:
    """Return the lookback window's top users by action count, breaking ties by lowest ``tg_id``."""
    return (
        records.events(run_date - timedelta(days))
        .groupBy("tg_id")
        .agg(
            count("*").alias("action_count"),
            count_distinct(to_date("action_ts")).alias("active_days"),
        )
        .join(records.users, "tg_id")
        .select("tg_id", "group_name", "action_count", "active_days")
        .orderBy(desc("action_count"), "tg_id")
        .limit(top)
    )


def _get_recent_commands(records: Records, run_date: date, days: int) -> DataFrame:
    return records.actions(run_date - timedelta(days)).filter("action_type = 'COMMAND'")


def usage_by_command(records: Records, run_date: date, days: int = 7) -> DataFrame:
    """Count invocations and distinct users per command, sorted by usage descending."""
    return (
        _get_recent_commands(records, run_date, days)
        .groupBy("command_name")
        .agg(
            count("*").alias("usage_count"),
            count_distinct("tg_id").alias("unique_users"),
        )
        .orderBy(desc("usage_count"), "command_name")
    )


def usage_by_hour(records: Records, run_date: date, days: int = 7) -> DataFrame:
    """Count invocations per hour of day and command, sorted by hour, then count descending."""
    return (
        _get_recent_commands(records, run_date, days)
        .groupBy(hour("action_ts").alias("hour"), "command_name")
        .count()
        .orderBy("hour", desc("count"), "command_name")
    )


def lessons_this_week(records: Records, run_date: date) -> DataFrame:
    """Count each group's lessons in the week of the run date, sorted by total descending."""
    lesson_type = col("lesson_type")
    return (
        records.attendance.filter(is_same_week("lesson_date", run_date))
        .groupBy("group_name")
        .agg(
            count("*").alias("total_lessons"),
            count_if(lesson_type == "LECTURE").alias("lectures"),
            count_if(lesson_type == "PRACTICE").alias("practices"),
            count_if(lesson_type == "LAB").alias("labs"),
        )
        .orderBy(desc("total_lessons"), "group_name")
    )


def rooms_without_lesson(records: Records, run_date: date, slot: int = 3) -> DataFrame:
    """Return the rooms that are free in ``slot`` on the run date, sorted by building and floor."""
    is_in_slot = (col("lesson_date") == run_date) & (col("lesson_number") == slot)
    occupied_rooms = records.lessons.filter(is_in_slot).select(*ROOM_KEY).distinct()
    return (
        records.rooms.join(occupied_rooms, list(ROOM_KEY), "anti")
        .select(*[field.name for field in ROOM_FEED.fields])
        .orderBy("building", "floor_no", "auditorium_number")
    )


def new_users_by_day(records: Records, run_date: date, days: int = 30) -> DataFrame:
    """Count users by account creation date, newest first."""
    return (
        records.users.filter(
            col("created_at") >= start_of_day(run_date - timedelta(days))
        )
        .groupBy(to_date("created_at").alias("registration_date"))
        .agg(count("*").alias("new_users"))
        .orderBy(desc("registration_date"))
    )


def users_by_group(records: Records) -> DataFrame:
    """Count users per group, sorted by count descending.

    Null group names are filled after aggregation, so a group actually named ``No Group`` stays in
    a separate row.
    """
    return (
        records.users.groupBy("group_name")
        .agg(count("*").alias("user_count"))
        .fillna("No Group", ["group_name"])
        .orderBy(desc("user_count"), "group_name")
    )
