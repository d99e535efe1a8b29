"""The cleaning rules of each feed: which rows are rejected, and which repeat survives.

Every ``rejected_...`` function returns feed rows as they were delivered, with a ``reason``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    equal_null,
    isnotnull,
    isnull,
    lit,
    row_number,
    when,
)

from termhouse.functions.columns import matches_fully
from termhouse.functions.dates import TIME_PATTERN
from termhouse.functions.json_text import is_json, json_or_null
from termhouse.model.feeds import (
    EVENT_KEY,
    EVENT_KEY_BY_TIME,
    LESSON_FEED,
    LESSON_TYPES,
    ROOM_KEY,
    ROOM_FEED,
    ROOM_TYPES,
    SLOT_FEED,
    USER_FEED,
)
from termhouse.operators.grouping import first_row, deduplicate_by_key, union_all
from termhouse.operators.joins import lookup
from termhouse.operators.screening import (
    ValidationRules,
    accepted,
    first_failure_reason,
    require_not_null,
    rejected,
)
from termhouse.settings import RunSettings

# The one reason under which a row is quarantined and yet loaded, without its payload.
MALFORMED_PAYLOAD = "malformed metadata"
# Only such a timetable row says that its group attends its lesson.
LINKABLE_CONDITION = "lesson_type IS NOT NULL AND lesson_number IS NOT NULL"

_VERSION_ORDER = ("command_name", "metadata", "reason")
# Marks the key of a stored event, which wins against every delivered version of that event.
_ALREADY_STORED_REASON = "already stored"


def _slot_validation_rules() -> ValidationRules:
    return require_not_null(SLOT_FEED.required) | {
        "lesson_number is not 1 to 7": col("lesson_number").between(1, 7),
        "malformed start_time": matches_fully("start_time", TIME_PATTERN),
        "malformed end_time": matches_fully("end_time", TIME_PATTERN),
        "start is not before end": col("start_time") < col("end_time"),
    }


def clean_slots(raw_slots: DataFrame) -> DataFrame:
    """The bell schedule: for each slot from 1 to 7, its earliest valid times."""
    valid = accepted(raw_slots, _slot_validation_rules())
    return deduplicate_by_key(valid, ["lesson_number"], ["start_time", "end_time"])


def rejected_slots(raw_slots: DataFrame) -> DataFrame:
    """Every row but the survivors: the bell schedule may not repeat a slot."""
    reason = coalesce(
        first_failure_reason(_slot_validation_rules()), lit("repeated lesson_number")
    )
    return raw_slots.exceptAll(clean_slots(raw_slots)).withColumn("reason", reason)


def _room_validation_rules() -> ValidationRules:
    return require_not_null(ROOM_FEED.required) | {
        "floor_no is below 1": col("floor_no") > 0,
        "capacity is below 1": isnull("capacity") | (col("capacity") > 0),
        "unlisted auditorium_type": col("auditorium_type").isin(*ROOM_TYPES),
    }


def clean_rooms(raw_rooms: DataFrame) -> DataFrame:
    """One valid row per building and number. A building's rooms without a number count as one."""
    valid = accepted(raw_rooms, _room_validation_rules())
    return deduplicate_by_key(
        valid, ROOM_KEY, ["auditorium_name", "floor_no", "capacity"]
    )


def rejected_rooms(raw_rooms: DataFrame) -> DataFrame:
    """The rows that lack a required value or have an impossible floor, capacity or type."""
    return rejected(raw_rooms, _room_validation_rules())


def clean_groups(raw_users: DataFrame) -> DataFrame:
    """Every ``name`` in the user feed makes a group, even one on a rejected row."""
    return (
        raw_users.filter("group_name != ''").selectExpr("group_name AS name").distinct()
    )


def clean_users(raw_users: DataFrame, settings: RunSettings) -> DataFrame:
    """Of an account's rows, the admin row wins, then the smallest group, then the earliest."""
    valid = accepted(raw_users, require_not_null(USER_FEED.required)).selectExpr(
        "tg_id", "nullif(group_name, '') AS group_name", "is_admin", "created_at"
    )
    users = deduplicate_by_key(
        valid, ["tg_id"], [~col("is_admin"), "group_name", "created_at"]
    )
    return users.withColumn("created_at", coalesce("created_at", settings.load_time))


def rejected_users(raw_users: DataFrame) -> DataFrame:
    """The rows without an account or an admin flag."""
    return rejected(raw_users, require_not_null(USER_FEED.required))


def _subject_validation_rules() -> ValidationRules:
    return require_not_null(["subject_name"]) | {
        "empty subject_name": col("subject_name") != ""
    }


def clean_subjects(raw_lessons: DataFrame) -> DataFrame:
    """Every ``name`` in the timetable makes a subject, whatever else its row holds."""
    named = accepted(raw_lessons, _subject_validation_rules())
    return named.selectExpr("subject_name AS name").distinct()


def rejected_subjects(raw_lessons: DataFrame) -> DataFrame:
    """The timetable rows whose subject is null or empty."""
    return rejected(raw_lessons, _subject_validation_rules())


def _lesson_validation_rules() -> ValidationRules:
    return {
        **_subject_validation_rules(),
        **require_not_null(LESSON_FEED.required),
        "unlisted lesson_type": isnull("lesson_type")
        | col("lesson_type").isin(*LESSON_TYPES),
        "unknown lesson_number": isnull("lesson_number") | isnotnull("known_slot"),
    }


def _with_known_slot(raw_lessons: DataFrame, slots: DataFrame) -> DataFrame:
    # Slots are numbered 1 to 7, which bounds the broadcast.
    known = broadcast(slots.selectExpr("lesson_number", "true AS known_slot"))
    return lookup(raw_lessons, known, ["lesson_number"], "left")


def lesson_rows(
    raw_lessons: DataFrame, slots: DataFrame, rooms: DataFrame
) -> DataFrame:
    """The accepted timetable rows, with any further columns that ``rooms`` has. They may repeat.

    A room that is not among ``rooms`` becomes no room, so its lesson counts as online.
    """
    valid = accepted(_with_known_slot(raw_lessons, slots), _lesson_validation_rules())
    located = lookup(valid, rooms.withColumn("known_room", lit(True)), ROOM_KEY, "left")
    room = {column: when(col("known_room"), col(column)) for column in ROOM_KEY}
    return located.withColumns(room).drop("known_slot", "known_room")


def get_rejected_lessons(raw_lessons: DataFrame, slots: DataFrame) -> DataFrame:
    """The rows without a subject or date, or with an unlisted type or a slot not in ``slots``."""
    return rejected(
        _with_known_slot(raw_lessons, slots), _lesson_validation_rules()
    ).drop("known_slot")


def action_rows(raw_actions: DataFrame) -> DataFrame:
    """The rows of the log with account, type and time. They may repeat or belong to no user."""
    return accepted(raw_actions, require_not_null(EVENT_KEY))


def deduplicate_events(rows: DataFrame) -> DataFrame:
    """One of the ``action_rows`` per account, type and time: the first by command and payload."""
    # Two aggregates rather than one, so that a job without use for payloads never reads them.
    return rows.groupBy(*EVENT_KEY_BY_TIME).agg(
        F.min("command_name").alias("command_name"),
        first_row(["command_name", "metadata"])["metadata"].alias("metadata"),
    )


def nullify_malformed_payloads(events: DataFrame) -> DataFrame:
    """The events, with null for any ``metadata`` that is not well-formed JSON."""
    return events.withColumn("metadata", json_or_null("metadata"))


def filter_known_users(rows: DataFrame, users: DataFrame) -> DataFrame:
    """The rows whose ``tg_id`` is among ``users``."""
    return lookup(rows, users.select("tg_id"), ["tg_id"], "semi")


def get_rejected_actions(raw_actions: DataFrame) -> DataFrame:
    """The rows without an account, type or time, and those whose payload is lost as malformed."""
    sound_payload = {MALFORMED_PAYLOAD: isnull("metadata") | is_json("metadata")}
    return rejected(raw_actions, require_not_null(EVENT_KEY) | sound_payload)


def get_clean_events(
    rows: DataFrame,
    rejects: DataFrame,
    first_by: Sequence[str] = (),
    stored: DataFrame | None = None,
) -> DataFrame:
    """One of the ``action_rows`` per event: the first by ``first_by``, command and payload.

    Its payload is null if ``rejects``, the feed's ``rejected_actions``, call it malformed.
    Those rows enter the aggregation again and win against their unmarked twins, so no payload is
    judged a second time and nothing is joined. The ``stored`` events are left out in the same way.
    """
    order = [_is_incoming(), *first_by, *_VERSION_ORDER]
    versions = build_event_versions(rows, rejects, first_by, stored)
    return _clean_new_events(deduplicate_by_key(versions, EVENT_KEY_BY_TIME, order))


def build_event_versions(
    rows: DataFrame,
    rejects: DataFrame,
    also: Sequence[str] = (),
    stored: DataFrame | None = None,
) -> DataFrame:
    """The ``action_rows``, and again with a ``reason`` those that ``rejects`` call malformed.

    The keys of any ``stored`` events are versions too. They meet their repeats in the shuffle that
    merges versions, where an anti join would shuffle every row and its payload once more.
    """
    marked = [rows, rejects.filter(col("reason") == MALFORMED_PAYLOAD)]
    if stored is not None:
        marked.append(
            stored.select(*EVENT_KEY, lit(_ALREADY_STORED_REASON).alias("reason"))
        )
    return union_all(marked).select(*EVENT_KEY_BY_TIME, *also, *_VERSION_ORDER)


def first_versions(versions: DataFrame, key: Sequence[str]) -> DataFrame:
    """The ``sound_events`` of ``event_versions`` that are partitioned by the event's ``key``.

    With nothing to combine ahead of a shuffle, one sort is cheaper than an aggregate.
    """
    order = [_is_incoming(), *map(asc_nulls_last, _VERSION_ORDER)]
    in_order = Window.partitionBy(*key).orderBy(*order)
    firsts = versions.withColumn("_place", row_number().over(in_order)).filter(
        "_place = 1"
    )
    return _clean_new_events(firsts.drop("_place"))


def _is_incoming() -> Column:
    return ~equal_null("reason", lit(_ALREADY_STORED_REASON))


def _clean_new_events(events: DataFrame) -> DataFrame:
    payload = when(isnull("reason"), col("metadata"))
    return events.filter(_is_incoming()).withColumn("metadata", payload).drop("reason")
