"""Incremental loads, account erasure and SQL on a populated warehouse. All CSV lines are synthetic."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq

from termhouse.delivery.files import read_lines
from termhouse.delivery.intake import REFUSED_FILES, stage_files, ingest_delivery
from termhouse.model.feeds import EVENT_KEY, FEEDS, ROOM_KEY
from termhouse.model.operational import OPERATIONAL_TABLES
from termhouse.model.warehouse import DIM_USER, DIMENSIONS, FACT_LESSONS, ROLLUPS
from termhouse.plain_sql import get_statement
from termhouse.plans import queries
from termhouse.plans.erasure import erase
from termhouse.plans.full_load import bootstrap, complete_load
from termhouse.plans.inventory import LAYER_BY_TABLE, control_totals
from termhouse.plans.views import register_views, run_sql
from termhouse.sources.store import create_scratch_store
from termhouse.warehouse.facts import named_activity_facts, named_lesson_facts
from tests.campus import MONDAY, SETTINGS, campus
from tests.support import to_multiset, frame, collect_row_counts, write_tables


def requests(spark, *accounts):
    rows = [
        (n, "user", account, None, None, None, None)
        for n, account in enumerate(accounts)
    ]
    return frame(
        spark, "delete_requests", [*rows, (99, "group", 2, "23-A", None, None, None)]
    )


def collect_tables(store, tables):
    return {table: collect_row_counts(store.read(table)) for table in tables}


def test_incremental_load_matches_full_load_and_is_idempotent(spark, loaded, tmp_path):
    files = {
        "people/new one.txt": "5,23-A,no\n1,24-B,yes\n6,00-C,no",
        "people/more/bad.csv": "7,23-A,no\n8,23-A,perhaps",
        "plan.csv": "00-C,Algebra,LECTURE,Main,1,3,2025-03-03\n00-C,Art,LAB,,,2,2025-03-11",
        "log": "1,COMMAND,/0,2025-03-03 09:00:00,\n1,COMMAND,/c,2025-03-03 10:00:00,\n"
        "6,COMMAND,/a,2025-03-11 10:00:00,\n6,COMMAND,/a,2025-05-01 10:00:00,",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(f"header\n{text}\n")
    paths = {"users": "people", "lessons": "plan.csv", "actions": "log"}
    lines_df = read_lines(
        spark, {feed: str(tmp_path / name) for feed, name in paths.items()}
    )
    before = collect_tables(loaded, OPERATIONAL_TABLES + DIMENSIONS)
    merged = ingest_delivery(loaded, lines_df, SETTINGS)

    later_date = date(2025, 3, 11)
    timestamps = [
        datetime(2025, 3, 3, 10),
        datetime(2025, 3, 11, 10),
        datetime(2025, 5, 1, 10),
    ]
    feeds = campus(
        spark,
        raw_users=[(5, "23-A", False, None), (6, "00-C", False, None)],
        raw_lessons=[
            ("00-C", "Algebra", "LECTURE", "Main", "1", 3, MONDAY),
            ("00-C", "Art", "LAB", None, None, 2, later_date),
        ],
        raw_actions=[
            (account, "COMMAND", name, ts, None, later_date)
            for account, name, ts in zip([1, 6, 6], ["/c", "/a", "/a"], timestamps)
        ],
    )
    rebuilt = complete_load(create_scratch_store(spark), feeds, SETTINGS)
    for view in (control_totals, named_activity_facts, named_lesson_facts):
        assert collect_row_counts(
            view(merged).drop("lesson_key")
        ) == collect_row_counts(view(rebuilt).drop("lesson_key"))
    assert set(collect_row_counts(merged.read(REFUSED_FILES), "file_name")) == {
        ("more/bad.csv",)
    }

    after = collect_tables(loaded, LAYER_BY_TABLE)
    assert all(before[table] <= after[table] for table in before)
    ingest_delivery(loaded, lines_df, SETTINGS)
    assert collect_tables(loaded, LAYER_BY_TABLE) == after


def test_erasure_removes_account_from_all_files_and_aggregates(spark, store):
    before = bootstrap(
        store, campus(spark, raw_users=[(8, "23-A", None, None)]), SETTINGS
    )
    expected_users = collect_row_counts(before.read(DIM_USER).filter("tg_id != 1"))
    expected_lessons = collect_row_counts(
        before.read(FACT_LESSONS).drop("total_students")
    )
    lines = [
        (n, "a", "users", n, text)
        for n, text in enumerate(["h", "1,,t", "x", "2,,t"], 1)
    ]
    stage_files(store, frame(spark, "feed_lines", lines))
    assert erase(store, requests(spark, 1, 1, 8, 77, None), SETTINGS) == []

    for file in Path(store.folder.location).rglob("*.parquet"):
        for row in pq.ParquetFile(file).read().to_pylist():
            assert row.get("tg_id") not in (1, 8) and row.get("user_key") != 1
            assert row.get("line_text") != "1,,t"
    after = store.snapshot()
    assert collect_row_counts(after.read(DIM_USER)) == expected_users
    assert (
        collect_row_counts(after.read(FACT_LESSONS).drop("total_students"))
        == expected_lessons
    )
    assert collect_row_counts(
        after.read(ROLLUPS[0]), "active_users", "avg_students_per_lesson"
    ) == to_multiset([(1, 1.5), (0, 2)])
    group_sizes_df = run_sql(
        after, "SELECT user_count FROM reports_group_sizes WHERE group_name = '23-A'"
    )
    assert group_sizes_df.first() == (1,)

    erase(store, requests(spark, 1, 8), SETTINGS)
    assert store.snapshot().version == after.version


def test_erasure_lists_but_does_not_delete_folders_from_previous_runs(spark, loaded):
    [old_users_path] = map(
        loaded.folder.path, loaded.snapshot().tables["users"].parts["all"]
    )
    remaining_folders = erase(loaded, requests(spark, 1), SETTINGS)
    assert old_users_path in remaining_folders and all(
        Path(folder).exists() for folder in remaining_folders
    )


def get_expected_control_totals(tables):
    """Return the expected row count and control total per table and report after an initial load."""
    operational_totals = {
        name: (row_count, None)
        for name, row_count, _ in tables.ask(get_statement("row_counts"))
    }
    downstream_totals = tables.ask(get_statement("build_star_schema")) + tables.ask(
        get_statement("publish_reports")
    )
    return operational_totals | {
        name: (row_count, total) for name, row_count, total, *_ in downstream_totals
    }


def test_sample_delivery_matches_full_load_of_existing_and_new_rows(
    spark, tables, tmp_path
):
    accepted_files_sql = "(FROM gate_feed_files WHERE accepted) USING (feed, file_name)"
    lines = tables.ask(
        f"FROM feed_lines SEMI JOIN {accepted_files_sql}", "gate_feed_files"
    )
    raw_rows = {feed.table: tables.ask(f"FROM {feed.table}") for feed in FEEDS}
    accepted_tables = write_tables(tmp_path, raw_rows | {"feed_lines": lines})

    def build_merge_queries(feed, target_table, *key_columns):
        join_condition = " AND ".join(
            f"sent.{name} IS NOT DISTINCT FROM held.{name}" for name in key_columns
        )
        new_rows_sql = f"FROM read_feed sent ANTI JOIN {target_table} held ON {join_condition} WHERE feed = '{feed}'"
        return [f"FROM {target_table}", new_rows_sql]

    queries_by_feed = {
        "slots": build_merge_queries("slots", "load_slots", "lesson_number"),
        "rooms": build_merge_queries("rooms", "load_rooms", *ROOM_KEY),
        "users": build_merge_queries("users", "load_users", "tg_id")
        + ["SELECT name AS group_name FROM extract_groups"]
        + ["SELECT group_name FROM read_feed WHERE feed = 'users'"],
        "lessons": ["FROM load_lessons", "FROM link_groups"]
        + ["FROM read_feed WHERE feed = 'lessons'"]
        + ["SELECT name AS subject_name FROM extract_subjects"],
        "actions": build_merge_queries("actions", "load_actions", *EVENT_KEY)
        + ["FROM raw_actions WHERE false"],
    }
    dependencies = "read_feed load_slots load_rooms load_users load_lessons load_actions link_groups"
    merged_rows = {
        feed.table: accepted_tables.ask(
            f"SELECT {', '.join(field.name for field in feed.all_fields)}"
            f" FROM ({' UNION ALL BY NAME '.join(queries_by_feed[feed.name])})",
            *dependencies.split(),
            "extract_subjects",
        )
        for feed in FEEDS
    }
    before = get_expected_control_totals(tables)
    after = get_expected_control_totals(write_tables(tmp_path, merged_rows))
    assert collect_row_counts(
        queries.load_delivery(spark, tables.folder)
    ) == to_multiset(
        (table.name, before[table.name][0], *after[table.name])
        for table in LAYER_BY_TABLE
    )


def test_sample_erasure_matches_full_load_without_erased_accounts(
    spark, tables, tmp_path
):
    raw_rows = {feed.table: tables.ask(f"FROM {feed.table}") for feed in FEEDS}
    raw_rows["raw_users"] = tables.ask("""
        SELECT * REPLACE (if(tg_id IN (SELECT tg_id FROM delete_requests WHERE entity = 'user'),
                             NULL, tg_id) AS tg_id)
        FROM raw_users
    """)
    before = get_expected_control_totals(tables)
    after = get_expected_control_totals(write_tables(tmp_path, raw_rows))
    assert collect_row_counts(
        queries.erase_accounts(spark, tables.folder)
    ) == to_multiset(
        (name, row_count, after[name][0], total, after[name][1])
        for name, (row_count, total) in before.items()
    )


def test_all_tables_are_registered_as_sql_views(loaded):
    assert {table.name for table in LAYER_BY_TABLE} <= set(
        register_views(loaded.snapshot())
    )
    count_subqueries = [
        f"(SELECT count(*) FROM {table.name})" for table in OPERATIONAL_TABLES
    ]
    result = run_sql(loaded.snapshot(), f"SELECT {', '.join(count_subqueries)}")
    assert result.first() == (7, 2, 3, 4, 2, 6, 4, 5)
