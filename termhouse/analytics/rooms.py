"""Room analytics: utilisation, teaching load, double bookings and over-capacity lessons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    day,
    explode,
    grouping,
    isnull,
    last_day,
    struct,
    try_divide,
    zeroifnull,
)

from termhouse.functions.dates import date_key, date_series, month_start
from termhouse.model.feeds import ROOM_KEY
from termhouse.operational.records import Records
from termhouse.operators.grouping import find_conflicting_rows, row_count_subquery
from termhouse.operators.joins import lookup
from termhouse.settings import RunSettings


def _get_calendar_lessons(records: Records, settings: RunSettings) -> DataFrame:
    return records.lesson_sizes.filter(settings.in_calendar("lesson_date"))


def compute_monthly_room_utilisation(
    records: Records, settings: RunSettings
) -> DataFrame:
    """Compute monthly time and seat utilisation for each room, including unused rooms."""
    room_usage = (
        _get_calendar_lessons(records, settings)
        .filter("building IS NOT NULL")
        .groupBy(month_start("lesson_date").alias("month"), *ROOM_KEY)
        .agg(
            count("*").alias("lessons"),
            count_distinct("lesson_date", "lesson_number").alias("used_slots"),
            F.sum("total_students").alias("students"),
        )
    )
    months = date_series(
        settings.calendar_start.replace(day=1), settings.calendar_end, "MONTH"
    )
    room_months = records.rooms.select(
        *ROOM_KEY, "capacity", explode(months).alias("month")
    )
    available_slots = day(last_day("month")) * row_count_subquery(records.slots)
    return room_months.join(room_usage, ["month", *ROOM_KEY], "left").select(
        date_key("month").alias("month_key"),
        *ROOM_KEY,
        zeroifnull("lessons").alias("lessons"),
        zeroifnull("used_slots").alias("used_slots"),
        zeroifnull(try_divide("used_slots", available_slots)).alias("time_share"),
        (col("students") / col("lessons") / col("capacity")).alias("seat_share"),
    )


def compute_teaching_totals(records: Records, settings: RunSettings) -> DataFrame:
    """Aggregate teaching load by month, building and lesson type, with subtotals and a grand total.

    Lessons are pre-aggregated by these dimensions and subject, as the cube expands rows eightfold.
    """
    dimension_flags = {
        "month_key": "all_months",
        "building": "all_buildings",
        "lesson_type": "all_types",
    }
    subject_totals = (
        _get_calendar_lessons(records, settings)
        .withColumn("month_key", date_key(month_start("lesson_date")))
        .groupBy(*dimension_flags, "subject_name")
        .agg(
            count("*").alias("lessons"),
            count_if(isnull("auditorium_number")).alias("online_lessons"),
            F.sum("total_students").alias("student_visits"),
        )
    )
    return subject_totals.cube(*dimension_flags).agg(
        *[
            (grouping(column) == 1).alias(flag)
            for column, flag in dimension_flags.items()
        ],
        F.sum("lessons").alias("lessons"),
        F.sum("online_lessons").alias("online_lessons"),
        count_distinct("subject_name").alias("subjects"),
        F.sum("student_visits").alias("student_visits"),
    )


def double_bookings(records: Records) -> DataFrame:
    """Find room slots booked for more than one lesson, and count the affected groups."""
    booking_key = (*ROOM_KEY, "lesson_date", "lesson_number")
    lesson_cols = ("subject_name", "lesson_type")
    bookings = records.timetable_rows.filter(
        "building IS NOT NULL AND lesson_number IS NOT NULL"
    )
    return (
        find_conflicting_rows(bookings, booking_key, lesson_cols)
        .groupBy(*booking_key)
        .agg(
            count_distinct(struct(*lesson_cols)).alias("lessons"),
            count_distinct("subject_name").alias("subjects"),
            count_distinct("group_name").alias("affected_groups"),
        )
    )


def find_lessons_over_capacity(records: Records, settings: RunSettings) -> DataFrame:
    """Return over-capacity lessons in the calendar range, with their room's ``capacity``."""
    room_capacities = records.rooms.select(*ROOM_KEY, "capacity")
    return (
        lookup(_get_calendar_lessons(records, settings), room_capacities, ROOM_KEY)
        .filter("building IS NOT NULL AND total_students > capacity")
        .withColumn("date_key", date_key("lesson_date"))
    )
