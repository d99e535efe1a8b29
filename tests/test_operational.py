"""Test loading, appending to and deleting from the operational tables."""

from datetime import date, datetime

import pytest

from termhouse.model.feeds import FEEDS
from termhouse.model.operational import (
    AUDITORIUMS,
    GROUP_LESSON,
    GROUPS,
    LESSON_TIME,
    LESSONS,
    OPERATIONAL_TABLES,
    USER_ACTIONS,
    USERS,
)
from termhouse.operational.appending import append_exports, append_users
from termhouse.operational.deleting import apply_delete_requests
from termhouse.operational.loading import (
    QUARANTINE_TABLES,
    RejectedRowsError,
    merge_delivery,
    refresh_operational,
)
from termhouse.operational.records import CleanFeeds
from termhouse.sources.inputs import SchemaMismatchError
from tests.campus import MONDAY, SETTINGS, campus
from tests.support import to_multiset, frame, collect_row_counts


def collect_tables(store, tables=OPERATIONAL_TABLES):
    return {table: collect_row_counts(store.read(table)) for table in tables}


def test_rejected_rows_are_quarantined_with_their_reason(loaded):
    assert collect_row_counts(
        loaded.read(QUARANTINE_TABLES[USERS]), "group_name", "reason"
    ) == to_multiset([("staff", "missing tg_id")])
    assert collect_row_counts(
        loaded.read(QUARANTINE_TABLES[USER_ACTIONS]), "metadata", "reason"
    ) == to_multiset(
        [("{cut off", "malformed metadata"), (None, "missing action_type")]
    )


def test_refresh_overwrites_existing_data(spark, loaded):
    first_load = collect_tables(loaded)
    append_users(loaded, frame(spark, "user_signups", [(0, "new")]), SETTINGS)
    refresh_operational(loaded, CleanFeeds(campus(spark), SETTINGS))
    assert collect_tables(loaded) == first_load
    assert loaded.snapshot().next_id(USERS) == 5


def test_strict_load_with_rejected_rows_writes_nothing(spark, store, tmp_path):
    with pytest.raises(RejectedRowsError, match="'user_actions': 1, 'users': 1"):
        refresh_operational(store, CleanFeeds(campus(spark)), strict=True)
    assert not any(tmp_path.iterdir())


def test_feed_with_schema_mismatch_is_rejected(spark, store):
    feeds = campus(spark)
    feeds["raw_users"] = feeds["raw_users"].selectExpr("string(tg_id)", "group_name")
    with pytest.raises(
        SchemaMismatchError, match="raw_users.tg_id must be bigint but is string"
    ):
        refresh_operational(store, CleanFeeds(feeds))


def test_append_users_applies_defaults_and_is_idempotent(spark, loaded):
    signups = frame(
        spark, "user_signups", [(1, "other"), (0, "b"), (0, "a"), (0, ""), (None, "c")]
    )
    append_users(loaded, signups, SETTINGS)
    new_users = loaded.read(USERS).filter("id > 4")
    assert collect_row_counts(new_users) == to_multiset(
        [(5, 0, 4, "a", False, datetime(2025, 3, 3))]
    )
    tables = (GROUPS, USERS, QUARANTINE_TABLES[USERS])
    first_run = collect_tables(loaded, tables)
    append_users(loaded, signups, SETTINGS)
    assert collect_tables(loaded, tables) == first_run


def test_redelivery_inserts_only_new_rows_and_preserves_ids(spark, loaded):
    before = collect_tables(loaded)
    earliest_lesson = ("23-A", "Art", "LAB", "Main", "2", 1, date(2025, 3, 1))
    feeds = CleanFeeds(campus(spark, raw_lessons=[earliest_lesson]), SETTINGS)
    merge_delivery(loaded, feeds, OPERATIONAL_TABLES)
    after = collect_tables(loaded)
    inserted = {table.name: after[table] - before[table] for table in after}
    assert all(before[table] <= after[table] for table in after)
    assert {name: list(rows) for name, rows in inserted.items() if rows} == {
        "subjects": [(3, "Art")],
        "lessons": [(7, 2, *earliest_lesson[1:])],
        "group_lesson": [(1, 7)],
    }


def test_append_exports_keeps_existing_events_and_is_idempotent(spark, loaded):
    day = date(2025, 3, 11)
    action_ts = datetime(2025, 3, 3, 9)
    export = frame(
        spark,
        "raw_actions",
        [
            (1, "COMMAND", "/0", action_ts, None, day),
            (2, "COMMAND", "/late", action_ts, None, day),
            (2, "COMMAND", "/undated", None, None, day),
            (2, "FEEDBACK", None, action_ts, None, date(2025, 3, 12)),
        ],
    )
    assert collect_row_counts(append_exports(loaded, export, day, day)) == to_multiset(
        [(day, 3, 1, 1, 1, 1, 6)]
    )
    matching_actions = loaded.read(USER_ACTIONS).filter(f"action_ts = '{action_ts}'")
    assert collect_row_counts(matching_actions, "id", "command_name") == to_multiset(
        [(1, "/a"), (6, "/late")]
    )
    tables = (USER_ACTIONS, QUARANTINE_TABLES[USER_ACTIONS])
    first_run = collect_tables(loaded, tables)
    assert collect_row_counts(append_exports(loaded, export, day, day)) == to_multiset(
        [(day, 3, 1, 0, 2, 0, 6)]
    )
    assert collect_tables(loaded, tables) == first_run


def test_deletes_cascade_or_set_null_and_are_idempotent(spark, loaded):
    requests = frame(
        spark,
        "delete_requests",
        [
            (1, "subject", None, "Botany", None, None, None),
            (2, "group", None, "23-A", None, None, None),
            (3, "user", 3, None, None, None, None),
            (4, "room", None, None, "Main", "1", None),
            (5, "slot", None, None, None, None, 1),
            (6, "room", None, None, "Main", None, None),
        ],
    )
    apply_delete_requests(loaded, requests)
    first_run = collect_tables(loaded)
    assert first_run[LESSONS] == to_multiset(
        [
            (1, None, "Algebra", "LECTURE", None, None, 3, MONDAY),
            (2, None, "Algebra", "LAB", None, None, None, date(2025, 3, 4)),
        ]
    )
    assert first_run[GROUP_LESSON] == to_multiset([(2, 1)])
    assert to_multiset(row[:4] for row in first_run[USERS]) == to_multiset(
        (n, n, None, None) for n in (1, 2, 4)
    )
    assert (
        len(first_run[USER_ACTIONS]),
        len(first_run[AUDITORIUMS]),
        len(first_run[LESSON_TIME]),
    ) == (3, 1, 6)
    assert loaded.snapshot().next_id(LESSONS) == 7
    apply_delete_requests(loaded, requests)
    assert collect_tables(loaded) == first_run


def test_incremental_delivery_can_reference_existing_rows(spark, loaded):
    day = date(2025, 3, 20)
    action_ts = datetime(2025, 3, 20, 9)
    rows = {
        "raw_lessons": [("23-A", "Algebra", "LAB", "Main", "2", 1, day)],
        "raw_actions": [
            (1, "COMMAND", "/a", action_ts, None, day),
            (1, None, "/b", action_ts, None, day),
        ],
    }
    delivery = {
        feed.table: frame(spark, feed.table, rows.get(feed.table, [])) for feed in FEEDS
    }
    before = collect_tables(loaded)
    merge_delivery(loaded, CleanFeeds(delivery, SETTINGS), OPERATIONAL_TABLES, "later")
    inserted = {
        table.name: list(rows - before[table])
        for table, rows in collect_tables(loaded).items()
    }
    assert {name: rows for name, rows in inserted.items() if rows} == {
        "lessons": [(7, 2, "Algebra", "LAB", "Main", "2", 1, day)],
        "group_lesson": [(1, 7)],
        "user_actions": [(6, 1, 1, "COMMAND", "/a", action_ts, None)],
    }
    quarantined = loaded.read(QUARANTINE_TABLES[USER_ACTIONS], ["later"])
    assert collect_row_counts(quarantined, "command_name", "reason") == to_multiset(
        [("/b", "missing action_type")]
    )
