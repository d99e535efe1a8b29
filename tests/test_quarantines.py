"""Quarantined rows can be read back with their rejection reason. The invalid rows are synthetic."""

from datetime import datetime

from pyspark.sql.functions import col

from termhouse.model.operational import (
    AUDITORIUMS,
    LESSON_TIME,
    LESSONS,
    SUBJECTS,
    USER_ACTIONS,
)
from termhouse.operational.cleaning import (
    action_rows,
    get_rejected_actions,
    get_clean_events,
)
from termhouse.operational.loading import QUARANTINE_TABLES, refresh_operational
from termhouse.operational.records import CleanFeeds
from termhouse.quality.audits import RULE_FAILURES, audit_rules
from termhouse.sources.scratch import materialise
from termhouse.streaming.backfill import replay
from termhouse.streaming.loads import LOG_EVENTS, upsert_activity_facts
from termhouse.warehouse.facts import ACTIONS_OUTSIDE_CALENDAR
from tests.campus import MONDAY, SETTINGS, campus
from tests.support import to_multiset, get_final_plan, frame, collect_row_counts

BAD_SLOTS = {
    (8, "08:00:00", "09:00:00"): "lesson_number is not 1 to 7",
    (1, "09:00:00", "09:00:00"): "start is not before end",
    (1, "8 am", "9 am"): "malformed start_time",
    (1, "08:00:00", None): "missing end_time",
    (1, "20:00:00", "21:00:00"): "repeated lesson_number",
}
BAD_ROOMS = {
    ("Cellar", "3", "Main", 0, 5, "GYM"): "floor_no is below 1",
    ("Closet", "4", "Main", 1, 0, "GYM"): "capacity is below 1",
    ("Pool", "5", "Main", 1, 5, "POOL"): "unlisted auditorium_type",
    ("Lawn", "6", None, 1, 5, "GYM"): "missing building",
}
BAD_SUBJECTS = {
    ("23-A", "", "LAB", None, None, 1, MONDAY): "empty subject_name",
    ("23-A", None, "LAB", None, None, 1, MONDAY): "missing subject_name",
}
BAD_LESSONS = BAD_SUBJECTS | {
    ("23-A", "Art", "lab", None, None, 1, MONDAY): "unlisted lesson_type",
    ("23-A", "Art", "LAB", None, None, 8, MONDAY): "unknown lesson_number",
    ("23-A", "Art", "LAB", None, None, 1, None): "missing lesson_date",
}


def dirty_feeds(spark):
    rows = {
        "raw_slots": [*BAD_SLOTS],
        "raw_rooms": [*BAD_ROOMS],
        "raw_lessons": [*BAD_LESSONS],
    }
    return CleanFeeds(campus(spark, **rows), SETTINGS)


def test_rejected_rows_are_quarantined_with_reason(spark, store):
    loaded = refresh_operational(store, dirty_feeds(spark))
    tables = (LESSON_TIME, AUDITORIUMS, SUBJECTS, LESSONS)
    for table, reasons in zip(
        tables, (BAD_SLOTS, BAD_ROOMS, BAD_SUBJECTS, BAD_LESSONS)
    ):
        expected = to_multiset((*row, reason) for row, reason in reasons.items())
        assert collect_row_counts(loaded.read(QUARANTINE_TABLES[table])) == expected


def test_rule_failures_are_stored_with_rule_name(spark, store):
    audit_rules(store, dirty_feeds(spark))
    assert collect_row_counts(
        store.read(RULE_FAILURES), "rule_name", "auditorium_name", "start_time"
    ) == to_multiset(
        [
            ("lesson_number_check", None, "08:00:00"),
            ("time_order_check", None, "09:00:00"),
            ("auditoriums_floor_positive", "Cellar", None),
            ("auditoriums_capacity_positive", "Closet", None),
            ("subjects_name_not_empty", None, None),
        ]
    )


def test_deduplication_nulls_payload_only_if_retained_row_has_invalid_payload(spark):
    noon = datetime(2025, 3, 3, 12)
    commands = [
        (1, "/a", "{"),
        (1, "/b", "{}"),
        (2, "/a", "{}"),
        (2, "/b", "{"),
        *[(3, None, "[")] * 2,
    ]
    rows = [
        (account, "COMMAND", name, noon, payload, MONDAY)
        for account, name, payload in commands
    ]
    raw_df = frame(spark, "raw_actions", rows)
    events_df = get_clean_events(
        action_rows(raw_df), materialise(get_rejected_actions(raw_df))
    )
    assert collect_row_counts(events_df, "tg_id", "metadata") == to_multiset(
        [(1, None), (2, "{}"), (3, None)]
    )
    assert "RLIKE" not in get_final_plan(events_df)


def test_both_activity_streams_quarantine_invalid_rows(spark, loaded):
    outside_calendar_ts = datetime(2025, 7, 1)
    rows = [
        (2, "COMMAND", "/a", ts, None, MONDAY)
        for ts in (None, outside_calendar_ts, outside_calendar_ts)
    ]
    rows += [
        (99, "COMMAND", "/a", ts, None, MONDAY) for ts in (None, outside_calendar_ts)
    ]
    for job in (LOG_EVENTS, upsert_activity_facts(SETTINGS)):
        replay(
            loaded,
            job,
            frame(spark, "raw_actions", rows),
            col("export_date"),
            deliveries=1,
        )

    def collect_quarantined_rows(table):
        return collect_row_counts(
            loaded.read(table).filter("tg_id IN (2, 99)"), "tg_id", "reason"
        )

    assert collect_quarantined_rows(QUARANTINE_TABLES[USER_ACTIONS]) == to_multiset(
        [(2, "missing action_ts")]
    )
    assert collect_quarantined_rows(ACTIONS_OUTSIDE_CALENDAR) == to_multiset(
        [(2, "dated outside the calendar")]
    )
