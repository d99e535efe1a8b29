"""Test the star schema against hand-calculated values and check stability across rebuilds."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from termhouse.model.operational import AUDITORIUMS, GROUPS, USERS
from termhouse.model.warehouse import (
    AGG_MONTHLY_SUBJECT_METRICS,
    AGG_WEEKLY_GROUP_METRICS,
    BRIDGE_GROUP_LESSON,
    DIM_AUDITORIUM,
    DIM_GROUP,
    DIM_USER,
    DIMENSIONS,
    FACT_LESSONS,
    FACT_USER_ACTIONS,
    WAREHOUSE_TABLES,
)
from termhouse.operational.appending import append_exports
from termhouse.operational.deleting import delete_rows
from termhouse.operational.loading import refresh_operational
from termhouse.operational.records import CleanFeeds
from termhouse.settings import RunSettings
from termhouse.warehouse.dimensions import GROUPS_WITHOUT_YEAR
from termhouse.warehouse.facts import ACTIONS_OUTSIDE_CALENDAR, LESSONS_OUTSIDE_CALENDAR
from termhouse.warehouse.history import transfer_and_restate, transfer_users
from termhouse.warehouse.refresh import refresh_activity
from termhouse.warehouse.star import build_star
from tests.campus import MONDAY, SETTINGS, campus
from tests.support import to_multiset, frame, collect_row_counts


def collect_tables(store):
    return {table: collect_row_counts(store.read(table)) for table in WAREHOUSE_TABLES}


def members(store):
    id_columns = ("group_id", "subject_id", "auditorium_id", "user_id")
    return {
        table: collect_row_counts(store.read(table).drop(*id_columns))
        for table in DIMENSIONS
    }


def test_rollups_include_legacy_and_corrected_measures(loaded):
    assert collect_row_counts(
        loaded.read(AGG_WEEKLY_GROUP_METRICS).drop("load_date")
    ) == to_multiset(
        [
            (20250303, 1, 2, 1, 0, 1, 0, 1, 1, Decimal("2.50"), 2, 6, 3),
            (20250303, 2, 1, 1, 0, 0, 0, 1, 1, Decimal("3.00"), 0, 0, 0),
        ]
    )
    assert collect_row_counts(
        loaded.read(AGG_MONTHLY_SUBJECT_METRICS).drop("load_date")
    ) == to_multiset([(20250301, 1, 2, 2, 8, 5, 1), (20250301, 2, 2, 0, 0, 0, 1)])


def test_derives_semester_from_enrolment_year_and_reports_groups_without_year(loaded):
    assert collect_row_counts(
        loaded.read(DIM_GROUP), "group_name", "current_semester"
    ) == to_multiset([("23-A", 4), ("24-B", 2), ("staff", None)])
    assert collect_row_counts(loaded.read(GROUPS_WITHOUT_YEAR)) == to_multiset(
        [(3, "staff")]
    )


def test_facts_outside_the_calendar_are_quarantined(loaded):
    lessons = loaded.read(LESSONS_OUTSIDE_CALENDAR)
    actions = loaded.read(ACTIONS_OUTSIDE_CALENDAR)
    assert collect_row_counts(lessons, "lesson_date") == to_multiset(
        [(date(2025, 4, 1),)]
    )
    assert collect_row_counts(actions, "action_ts") == to_multiset(
        [(datetime(2025, 2, 1),)]
    )


def test_build_star_is_idempotent(loaded):
    first_build = collect_tables(loaded)
    build_star(loaded, SETTINGS)
    assert collect_tables(loaded) == first_build


def test_rebuild_preserves_surrogate_keys_when_ids_change_and_merges_duplicate_lessons(
    spark, loaded
):
    before = members(loaded)
    labs_before = collect_row_counts(
        loaded.read(FACT_LESSONS).filter("lesson_type = 'LAB'")
    )
    bridge_before = collect_row_counts(loaded.read(BRIDGE_GROUP_LESSON))
    other_auditorium_lecture = ("23-A", "Algebra", "LECTURE", "Main", "2", 3, MONDAY)
    feeds = campus(
        spark,
        raw_users=[(0, "00-first", False, None)],
        raw_lessons=[other_auditorium_lecture],
    )
    refresh_operational(loaded, CleanFeeds(feeds, SETTINGS))
    delete_rows(
        loaded, {AUDITORIUMS: loaded.read(AUDITORIUMS).select(*AUDITORIUMS.key)}
    )
    build_star(loaded, SETTINGS)

    after = members(loaded)
    assert all(before[table] <= after[table] for table in DIMENSIONS)
    assert len(after[DIM_USER]) == 5
    users = collect_row_counts(loaded.read(USERS), "id", "tg_id")
    assert collect_row_counts(loaded.read(DIM_USER), "user_id", "tg_id") == users
    assert collect_row_counts(
        loaded.read(DIM_GROUP), "group_id", "group_name"
    ) == collect_row_counts(loaded.read(GROUPS))
    assert collect_row_counts(
        loaded.read(DIM_AUDITORIUM), "auditorium_id"
    ) == to_multiset([(None,)] * 2)
    facts = loaded.read(FACT_LESSONS)
    assert collect_row_counts(facts.filter("lesson_type = 'LAB'")) == labs_before
    lectures = facts.filter("lesson_type = 'LECTURE'")
    assert collect_row_counts(
        lectures, "total_groups", "total_students", "is_online"
    ) == to_multiset([(2, 3, True)])
    bridge_after = collect_row_counts(loaded.read(BRIDGE_GROUP_LESSON))
    assert (len(bridge_after), len(bridge_after & bridge_before)) == (3, 1)


def test_transfer_preserves_existing_keys_and_restates_activity(spark, loaded):
    before = loaded.snapshot()
    transfers = frame(spark, "group_changes", [(1, 1, "24-B", date(2025, 3, 5))])
    after = transfer_and_restate(loaded, transfers, SETTINGS)

    closed, current = (
        after.read(DIM_USER).filter("tg_id = 1").orderBy("version_no").collect()
    )
    assert (closed.user_key, closed.valid_to, closed.is_current) == (
        1,
        date(2025, 3, 4),
        False,
    )
    assert current.user_key > 4 and current.group_key == 2 and current.is_current
    first_day_actions = after.read(FACT_USER_ACTIONS).filter("date_key = 20250303")
    assert collect_row_counts(
        first_day_actions, "user_key", "group_key"
    ) == to_multiset([(current.user_key, 2)])
    weekly_metrics = after.read(AGG_WEEKLY_GROUP_METRICS)
    assert collect_row_counts(
        weekly_metrics, "group_key", "total_user_actions_corrected"
    ) == to_multiset([(1, 1), (2, 2)])
    assert after.tables["users"] == before.tables["users"]


def test_transfer_and_restate_is_idempotent(spark, loaded):
    round_trip_rows = [
        (1, 1, "24-B", date(2025, 3, 5)),
        (2, 1, "23-A", date(2025, 3, 9)),
    ]
    transfers = frame(spark, "group_changes", round_trip_rows)
    first_snapshot = transfer_and_restate(loaded, transfers, SETTINGS)
    assert first_snapshot.read(DIM_USER).filter("tg_id = 1").count() == 3
    assert (
        transfer_and_restate(loaded, transfers, SETTINGS).version
        == first_snapshot.version
    )


@pytest.mark.parametrize(
    "order", ["append refresh", "refresh append refresh", "reload refresh"]
)
def test_refresh_counts_each_event_once_regardless_of_ingestion_order(
    spark, loaded, order
):
    late_actions = [(1, "API_CALL", "find", datetime(2025, 3, 3), None, MONDAY)]
    late_actions.append((1, "COMMAND", "/c", datetime(2025, 3, 3), None, MONDAY))
    for step in order.split():
        if step == "append":
            append_exports(loaded, frame(spark, "raw_actions", late_actions))
        elif step == "reload":
            refresh_operational(
                loaded, CleanFeeds(campus(spark, raw_actions=late_actions), SETTINGS)
            )
        else:
            with loaded.transaction() as tx:
                refresh_activity(
                    tx, frame(spark, "raw_actions", late_actions), SETTINGS
                )
    assert collect_row_counts(
        loaded.read(FACT_USER_ACTIONS), "user_key", "action_type", "total_actions"
    ) == (
        to_multiset(
            [
                (1, "API_CALL", 1),
                (1, "COMMAND", 3),
                (2, "API_CALL", 1),
                (3, "COMMAND", 1),
            ]
        )
    )


def test_refresh_updates_only_affected_rows_and_is_idempotent(spark, loaded):
    later_settings = RunSettings(
        date(2025, 3, 20), SETTINGS.calendar_start, SETTINGS.calendar_end
    )
    resent_actions = frame(
        spark,
        "raw_actions",
        [
            (
                1,
                "COMMAND",
                "/a",
                datetime(2025, 3, 3, 9, 2, 30),
                None,
                later_settings.run_date,
            ),
            (3, "COMMAND", "/z", datetime(2025, 3, 10), None, later_settings.run_date),
        ],
    )
    before = collect_row_counts(loaded.read(FACT_USER_ACTIONS))
    with loaded.transaction() as tx:
        changes = refresh_activity(tx, resent_actions, later_settings)
    columns = ("tg_id", "total_actions", "unique_commands_used", "change_type")
    assert collect_row_counts(changes, *columns) == to_multiset([(1, 2, 1, "updated")])
    after = collect_row_counts(loaded.read(FACT_USER_ACTIONS))
    [old_row], [new_row] = before - after, after - before
    assert old_row[0] == new_row[0] and new_row[-1] == datetime(2025, 3, 20)

    with loaded.transaction() as tx:
        assert refresh_activity(tx, resent_actions, later_settings).isEmpty()
    assert collect_row_counts(loaded.read(FACT_USER_ACTIONS)) == after


def test_refresh_updates_fact_referencing_closed_user_version(spark, loaded):
    transfer_users(
        loaded, frame(spark, "group_changes", [(1, 1, "24-B", date(2025, 3, 5))])
    )
    late_actions = frame(
        spark, "raw_actions", [(1, "COMMAND", "/a", datetime(2025, 3, 3), None, MONDAY)]
    )
    with loaded.transaction() as tx:
        changes = refresh_activity(tx, late_actions, SETTINGS)
    assert collect_row_counts(
        changes, "change_type", "previous_total_actions"
    ) == to_multiset([("updated", 2)])
    daily_actions = loaded.read(FACT_USER_ACTIONS).filter("date_key = 20250303")
    assert collect_row_counts(
        daily_actions, "group_key", "total_actions"
    ) == to_multiset([(2, 3)])
