"""Tests that every query with a reference SQL statement returns exactly the same rows."""

from collections import Counter
from importlib import import_module
from inspect import getmembers, isfunction
from pathlib import Path

import pytest

import termhouse
from termhouse.plain_sql import exists, get_statement
from termhouse.quality.queries import rejection_reasons
from termhouse.streaming.queries import stream_load_actions
from termhouse.warehouse.queries import bridge_group_lesson, fact_lessons
from tests.support import to_multiset, collect_row_counts

MODULES = [
    import_module(f"termhouse.{file.parent.name}.queries")
    for file in sorted(Path(termhouse.__file__).parent.glob("*/queries.py"))
]
QUERIES_WITH_SQL = {
    name: query
    for module in MODULES
    for name, query in getmembers(module, isfunction)
    if query.__module__ == module.__name__ and exists(name)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, tables, name):
    query = QUERIES_WITH_SQL[name]
    is_report = "reports" in query.__module__ and name != "publish_reports"
    tables.assert_matches(
        query(spark, tables.folder), get_statement(name), in_order=is_report
    )


@pytest.mark.parametrize(
    "name",
    [
        "bootstrap_warehouse",
        "append_daily_actions",
        "check_not_null",
        "read_feed",
        "rolling_active_users",
        "stream_user_sessions",
        "teaching_load_totals",
    ],
)
def test_query_matches_reference_sql_on_empty_tables(spark, no_rows, name):
    no_rows.assert_matches(
        QUERIES_WITH_SQL[name](spark, no_rows.folder), get_statement(name)
    )


def test_lesson_facts_have_unique_positive_keys(spark, tables):
    facts = fact_lessons(spark, tables.folder)
    tables.assert_matches(
        facts.drop("lesson_key"), get_statement("lesson_facts_without_keys")
    )
    key_counts = collect_row_counts(facts, "lesson_key")
    assert max(key_counts.values()) == 1 and min(key_counts) > (0,)


def test_bridge_rows_for_same_lesson_share_lesson_key(spark, tables):
    bridge = bridge_group_lesson(spark, tables.folder)
    tables.assert_matches(
        bridge.drop("bridge_key", "lesson_key"), get_statement("bridge_without_keys")
    )
    assert max(collect_row_counts(bridge, "bridge_key").values()) == 1
    lessons = collect_row_counts(bridge.drop("bridge_key", "group_name"))
    assert (
        len(lessons)
        == len({row[0] for row in lessons})
        == len({row[1:] for row in lessons})
    )


def test_streaming_load_deduplicates_events_and_keeps_values_from_one_source_row(
    spark, tables
):
    actions = stream_load_actions(spark, tables.folder).collect()
    events_sql = "SELECT user_id, tg_id, action_type, action_ts FROM load_actions"
    assert to_multiset(row[:4] for row in actions) == to_multiset(
        tables.ask(events_sql, "load_actions")
    )
    source_rows = tables.ask(
        "SELECT tg_id, action_type, action_ts, command_name, unnest([metadata, NULL])"
        " FROM raw_actions"
    )
    assert {row[1:] for row in actions} <= set(source_rows)


def test_rejection_reason_counts_sum_to_rejected_row_totals(spark, tables):
    totals = Counter()
    for table, reason, row_count in rejection_reasons(spark, tables.folder).collect():
        totals[table] += 0 if reason == "malformed metadata" else row_count
    assert totals == dict(tables.ask("FROM rejected_row_totals", "rejected_row_totals"))
