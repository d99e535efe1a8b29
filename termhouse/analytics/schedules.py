"""Group and student timetables, and analysis of user activity against them."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_distinct,
    datediff,
    length,
    lit,
    map_filter,
    map_from_entries,
    map_values,
    rtrim,
    split,
    struct,
    to_date,
    when,
    zeroifnull,
)

from termhouse.functions.bits import bitmap_agg
from termhouse.functions.dates import (
    at_time,
    is_same_week,
    get_week_start,
    parse_date_strict,
)
from termhouse.functions.json_text import extract_string_member
from termhouse.model.feeds import ROOM_KEY
from termhouse.model.table import Table
from termhouse.operational.records import Records
from termhouse.operators.grouping import first_row
from termhouse.operators.joins import lookup
from termhouse.sources.store import TableStore

STUDENT_TIMETABLES = Table("student_timetables")

_GROUP_DAY_KEY = ("group_name", "lesson_date")
_GROUP_SLOT_KEY = (*_GROUP_DAY_KEY, "lesson_number")


def _broadcast_slots(records: Records) -> DataFrame:
    # Safe to broadcast: slot numbers are limited to 1 through 7.
    return broadcast(records.slots)


def group_clashes(records: Records) -> DataFrame:
    """Find slots in which a group is scheduled for more than one lesson."""
    clashing_slots = (
        records.attendance.groupBy(*_GROUP_SLOT_KEY).count().filter("count > 1")
    )
    clashes = (
        lookup(
            records.attendance,
            clashing_slots,
            _GROUP_SLOT_KEY,
            "semi",
            nulls_match=True,
        )
        .groupBy(*_GROUP_SLOT_KEY)
        .agg(
            F.count("*").alias("lessons"),
            count_distinct("subject_name").alias("subjects"),
            count_distinct(*ROOM_KEY).alias("rooms"),
        )
    )
    return clashes.join(records.headcounts, "group_name", "left").select(
        *clashes.columns, zeroifnull("students").alias("affected_students")
    )


def summarise_teaching_days(records: Records) -> DataFrame:
    """Summarise start and end times, idle slots and building counts per group and teaching day."""
    group_days = records.attendance_rows.groupBy(*_GROUP_DAY_KEY).agg(
        F.min("lesson_number").alias("first_slot"),
        F.max("lesson_number").alias("last_slot"),
        bitmap_agg("lesson_number").alias("busy"),
        count_distinct("building").alias("buildings"),
    )
    start_times = _broadcast_slots(records).selectExpr(
        "lesson_number AS first_slot", "start_time AS first_start"
    )
    end_times = _broadcast_slots(records).selectExpr(
        "lesson_number AS last_slot", "end_time AS last_end"
    )
    busy_slots = bit_count("busy")
    # After trimming trailing zeros, each run of zeros in the ``busy`` bitmap is a gap.
    gaps = split(rtrim(F.bin("busy"), lit("0")), "1")
    return (
        group_days.join(start_times, "first_slot")
        .join(end_times, "last_slot")
        .select(
            *_GROUP_DAY_KEY,
            "first_start",
            "last_end",
            busy_slots.alias("busy_slots"),
            (col("last_slot") - col("first_slot") + 1 - busy_slots).alias("idle_slots"),
            length(array_max(gaps)).alias("longest_gap"),
            "buildings",
        )
    )


def build_student_timetables(records: Records, day: date) -> DataFrame:
    """Build student timetables for the week of ``day``, keeping the first lesson by name per slot.

    Each group's timetable (at most 49 rows) is computed once and then joined to its members.
    """
    display_cols = ("subject_name", "lesson_type", *ROOM_KEY)
    group_timetables = (
        records.attendance.filter(is_same_week("lesson_date", day))
        .groupBy(*_GROUP_SLOT_KEY)
        .agg(first_row(display_cols).alias("shown"), F.count("*").alias("lessons"))
        .join(_broadcast_slots(records), "lesson_number")
        .select(
            *_GROUP_SLOT_KEY,
            at_time("lesson_date", "start_time").alias("starts_at"),
            at_time("lesson_date", "end_time").alias("ends_at"),
            *[f"shown.{column}" for column in display_cols],
            "lessons",
        )
    )
    return lookup(records.members, group_timetables, ["group_name"]).drop("group_name")


def publish_timetables(store: TableStore, records: Records, day: date) -> DataFrame:
    """Overwrite the student timetable partition for the week of ``day`` and read it back."""
    week = get_week_start(day).isoformat()
    with store.transaction() as tx:
        tx.replace_part(
            STUDENT_TIMETABLES, build_student_timetables(records, day), week
        )
    return store.read(STUDENT_TIMETABLES, [week])


def _get_requested_date_ranges(records: Records) -> DataFrame:
    """Return known users' API calls for a valid date or range, with its bounds and their group."""
    date_fields = ("search_date", "start_date", "end_date")
    date_ranges = (
        records.payloads("API_CALL")
        .withColumns(
            {field: extract_string_member("metadata", field) for field in date_fields}
        )
        .select(
            "tg_id",
            "action_ts",
            *[parse_date_strict(field).alias(field) for field in date_fields],
        )
        .withColumn("first_date", coalesce("search_date", "start_date"))
        .withColumn("last_date", coalesce("search_date", "end_date"))
    )
    # Spark underestimates the size of the parsed rows. Only an outer join prevents their broadcast.
    users = records.users.select("tg_id", "group_name", lit(True).alias("is_user"))
    api_calls = lookup(date_ranges, users, ["tg_id"], "left")
    return api_calls.dropna(subset=["is_user", "first_date", "last_date"])


def replayed_lookups(records: Records) -> DataFrame:
    """Replay each timetable lookup to compute its lead time and number of matching lessons.

    Each group's timetable is aggregated into one row holding a map of date to lesson count, whose
    size is bounded by the calendar. Each lookup then joins to one row regardless of its date range.
    """
    map_entries = collect_list(struct("lesson_date", "count"))
    lesson_count_maps = (
        records.attendance.groupBy(*_GROUP_DAY_KEY)
        .count()
        .groupBy("group_name")
        .agg(map_from_entries(map_entries).alias("diary"))
    )
    first_date = col("first_date")
    last_date = col("last_date")
    counts_in_range = map_values(
        map_filter("diary", lambda day, _: (day >= first_date) & (day <= last_date))
    )
    lessons_found = when(first_date == last_date, col("diary")[first_date]).otherwise(
        aggregate(
            counts_in_range, lit(0).cast("bigint"), lambda acc, count: acc + count
        )
    )
    return lookup(
        _get_requested_date_ranges(records), lesson_count_maps, ["group_name"], "left"
    ).select(
        "tg_id",
        "action_ts",
        first_date,
        last_date,
        datediff(first_date, "action_ts").alias("lead_days"),
        zeroifnull(lessons_found).alias("lessons_found"),
    )


def commands_in_class(records: Records) -> DataFrame:
    """Count the commands sent by each group's members during the group's lessons.

    The slots active at a command's timestamp and the group's scheduled slots for that day are both
    encoded as bitmaps. A non-zero bitwise AND marks the command as in class, avoiding a range join.
    """
    sent_at = col("action_ts")
    day = to_date("action_ts")
    active_slot_mask = lit(0)
    # Safe to collect: the slots table has at most seven rows.
    for slot in records.slots.collect():
        start, end = (
            at_time(day, lit(time)) for time in (slot.start_time, slot.end_time)
        )
        is_in_slot = (start <= sent_at) & (sent_at < end)
        active_slot_mask += when(is_in_slot, 1 << slot.lesson_number).otherwise(0)

    schedule_bitmaps = records.attendance_rows.groupBy(*_GROUP_DAY_KEY).agg(
        bitmap_agg("lesson_number").alias("busy")
    )
    commands = records.events().filter("action_type = 'COMMAND'")
    is_in_class = col("running").bitwiseAND(col("busy")) != 0
    return (
        lookup(commands, records.members, ["tg_id"])
        .groupBy(
            "group_name", day.alias("lesson_date"), active_slot_mask.alias("running")
        )
        .count()
        .join(schedule_bitmaps, list(_GROUP_DAY_KEY), "left")
        .groupBy("group_name")
        .agg(
            F.sum("count").alias("commands"),
            F.sum(when(is_in_class, col("count")).otherwise(0)).alias("in_class"),
        )
        .withColumn("in_class_share", col("in_class") / col("commands"))
    )
