"""Tests that jobs avoid unnecessary shuffles, sorts and writes of large tables."""

import re
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from termhouse.analytics import queries as analytics
from termhouse.learning import queries as learning
from termhouse.model.operational import USER_ACTIONS
from termhouse.model.warehouse import FACT_LESSONS, FACT_USER_ACTIONS
from termhouse.operational import queries as operational
from termhouse.operational.appending import append_exports
from termhouse.operational.deleting import apply_delete_requests
from termhouse.planning.queries import repair_timetable
from termhouse.plans.erasure import erase
from termhouse.plans.queries import bootstrap_warehouse
from termhouse.quality import queries as quality
from termhouse.streaming.loads import LOG_EVENTS
from termhouse.warehouse import queries as warehouse
from termhouse.warehouse.rollups import build_weekly_rollup
from termhouse.warehouse.star import build_facts_and_rollups
from tests import campus
from tests.support import (
    FORCE_SHUFFLE_CONF,
    frame,
    collect_row_counts,
    session_settings,
    write_tables,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("feeds"), campus.ROWS).folder


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the plan of each write or checkpoint, prefixed with its path or ``checkpoint``."""
    captured_plans = []
    df_class = type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_checkpoint = df_class.checkpoint

    def capture_write(writer, path):
        captured_plans.append(f"{path}\n{get_executed_plan(writer._df)}")
        original_write(writer, path)

    def capture_checkpoint(rows):
        captured_plans.append(f"checkpoint\n{get_executed_plan(rows)}")
        return original_checkpoint(rows)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    monkeypatch.setattr(df_class, "checkpoint", capture_checkpoint)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield captured_plans


def get_executed_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def get_first_operators_after_log_scans(*plans):
    """Return the operator types (Aggregate or Join) that first consume each raw log scan."""
    nodes = re.findall(r"Aggregate|Join|raw_actions\.parquet", "".join(plans))
    return {
        node
        for node, source in zip(nodes, nodes[1:])
        if source == "raw_actions.parquet"
    }


def find_matching_plan(plans, *substrings):
    [plan] = [
        plan for plan in plans if all(substring in plan for substring in substrings)
    ]
    return plan


def test_segmentation_aggregates_actions_before_joining_users(spark, folder, plans):
    result = learning.segment_users(spark, folder)
    assert get_first_operators_after_log_scans(get_executed_plan(result), *plans) == {
        "Aggregate"
    }


def test_stored_ids_use_delta_encoding_and_zstd(loaded):
    file = next(Path(loaded.folder.path("user_actions")).rglob("*.parquet"))
    id_metadata = pq.read_metadata(file).row_group(0).column(0)
    assert (
        id_metadata.compression == "ZSTD"
        and "DELTA_BINARY_PACKED" in id_metadata.encodings
    )


def test_erasure_rewrites_activity_fact_without_shuffle(spark, loaded, plans):
    requests = frame(spark, "delete_requests", [(1, "user", 1, None, None, None, None)])
    erase(loaded, requests, campus.SETTINGS)
    [plan] = [plan for plan in plans if "/fact_user_actions/" in plan.splitlines()[0]]
    assert "Exchange hashpartitioning" not in plan


def test_bootstrap_exports_compressed_feeds(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr("termhouse.plans.queries.new_folder", lambda *_: str(tmp_path))
    counts = dict(
        bootstrap_warehouse(spark, folder).select("table_name", "row_count").collect()
    )
    assert (counts["users"], counts["lessons"], counts["user_actions"]) == (4, 6, 5)
    assert {file.suffix for file in tmp_path.rglob("part-*")} == {".gz"}


def test_reference_check_aggregates_actions_before_joining_users(spark, folder, plans):
    result = quality.check_references(spark, folder)
    assert get_first_operators_after_log_scans(get_executed_plan(result), *plans) == {
        "Aggregate"
    }


def test_activity_fact_is_built_in_one_shuffle(loaded, plans):
    with loaded.transaction() as tx:
        build_facts_and_rollups(tx, campus.SETTINGS, [FACT_USER_ACTIONS])
    assert (
        find_matching_plan(plans, "unique_commands_used").count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_inactivity_prediction_aggregates_actions_before_joining_users(
    spark, folder, plans
):
    result = learning.predict_inactive_users(spark, folder)
    assert get_first_operators_after_log_scans(get_executed_plan(result), *plans) == {
        "Aggregate"
    }


def test_user_histories_are_built_in_bounded_partitions(
    spark, folder, plans, monkeypatch
):
    monkeypatch.setattr("termhouse.operators.sizing._MOST_ROWS_PER_TASK", 1)
    result = learning.predict_inactive_users(spark, folder)
    assert sorted(row.tg_id for row in result.collect()) == [1, 2, 3]
    assert ", 7), REPARTITION_BY_NUM" in find_matching_plan(plans, "periods_ago")


def test_weekly_rollup_computes_distinct_counts_without_expand(loaded, plans):
    with loaded.transaction() as tx:
        build_weekly_rollup(tx, campus.SETTINGS)
    assert "Expand" not in find_matching_plan(plans, "unique_subjects")


def test_lesson_keys_are_assigned_before_fan_out_to_groups(loaded, plans):
    with loaded.transaction() as tx:
        original_rows = collect_row_counts(tx.read(FACT_LESSONS))
        build_facts_and_rollups(tx, campus.SETTINGS, [FACT_LESSONS])
    assert collect_row_counts(loaded.read(FACT_LESSONS)) == original_rows
    assert find_matching_plan(plans, "checkpoint\n").count("/lessons/") == 1


def test_retention_aggregates_actions_before_joining_users(spark, folder, plans):
    result = analytics.cohort_retention(spark, folder)
    assert get_first_operators_after_log_scans(get_executed_plan(result), *plans) == {
        "Aggregate"
    }


def test_rolling_counts_aggregate_actions_before_joining_users(spark, folder, plans):
    result = analytics.rolling_active_users(spark, folder)
    assert get_first_operators_after_log_scans(get_executed_plan(result), *plans) == {
        "Aggregate"
    }


def test_sketches_aggregate_actions_before_joining_users(spark, folder, plans):
    result = analytics.approx_active_users(spark, folder)
    assert get_first_operators_after_log_scans(get_executed_plan(result), *plans) == {
        "Aggregate"
    }


def test_daily_sketches_are_built_in_bounded_partitions(
    spark, folder, plans, monkeypatch
):
    monkeypatch.setattr("termhouse.operators.sizing._MOST_ROWS_PER_TASK", 1)
    result = analytics.approx_active_users(spark, folder)
    assert result.filter("period_type = 'all'").first().active_users == 3
    assert ", 7), REPARTITION_BY_NUM" in find_matching_plan(plans, "hll_sketch_agg")


def test_dim_date_aggregates_actions_before_joining_users(spark, folder, plans):
    result = warehouse.dim_date(spark, folder)
    assert get_first_operators_after_log_scans(get_executed_plan(result), *plans) == {
        "Aggregate"
    }


def test_actions_are_shuffled_twice_and_sorted_only_in_bounded_partitions(
    spark, folder, plans, monkeypatch
):
    monkeypatch.setattr("termhouse.operators.sizing._MOST_ROWS_PER_TASK", 1)
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        actions = operational.load_actions(spark, folder).orderBy(
            "tg_id", "action_type", "action_ts"
        )
    assert [row.id for row in actions.collect()] == [1, 2, 3, 4, 5]
    downstream, upstream = find_matching_plan(plans, "checkpoint\n", "metadata").split(
        "Exchange rangepartitioning"
    )
    assert f", {len(campus.ROWS['raw_actions'])}), REPARTITION_BY_NUM" in upstream
    assert "Exchange" not in downstream and "Sort" not in upstream


def test_lessons_are_merged_numbered_and_linked_in_one_shuffle(
    spark, folder, plans, monkeypatch
):
    monkeypatch.setattr("termhouse.operators.sizing._MOST_ROWS_PER_TASK", 1)
    assert operational.link_groups(spark, folder).count() == 4
    assert (
        len(re.findall(r"Exchange \w+partitioning.*lesson_date", "".join(plans))) == 1
    )


def test_deleting_actions_avoids_users_scan_and_shuffle(spark, loaded, plans):
    requests = frame(spark, "delete_requests", [(1, "user", 1, None, None, None, None)])
    assert apply_delete_requests(loaded, requests).read(USER_ACTIONS).count() == 3
    plan = find_matching_plan(plans, "/user_actions/")
    assert "/users/" not in plan and "Exchange hashpartitioning" not in plan


def test_duplicate_keys_are_counted_in_bounded_partitions(spark, folder, monkeypatch):
    monkeypatch.setattr("termhouse.operators.sizing._MOST_ROWS_PER_TASK", 1)
    plan = get_executed_plan(quality.check_unique(spark, folder))
    partition_counts = re.findall(
        r"Exchange hashpartitioning.*action_ts#\d+, (\d+)", plan
    )
    assert partition_counts == [str(len(campus.ROWS["raw_actions"]))]


def test_micro_batch_deduplication_and_id_assignment_share_one_shuffle(
    spark, loaded, plans
):
    # Synthetic batch: a replay of every stored event, plus a new event delivered twice.
    new_rows = [
        (4, "COMMAND", name, campus.NEW_YEAR, None, campus.MONDAY)
        for name in ("/z", "/a")
    ]
    with loaded.transaction() as tx:
        LOG_EVENTS.apply(tx, campus.campus(spark, raw_actions=new_rows)["raw_actions"])
    inserted_df = (
        loaded.read(USER_ACTIONS).filter("id > 5").select("id", "command_name")
    )
    assert inserted_df.collect() == [(6, "/a")]
    assert "SortAggregate" not in find_matching_plan(plans, "checkpoint\n", "metadata")


def stream_batch(store, rows):
    with store.transaction() as tx:
        LOG_EVENTS.apply(tx, rows)


@pytest.mark.parametrize(
    ("deliver", "shuffles"), [(stream_batch, 2), (append_exports, 3)]
)
def test_deduplication_against_stored_events_adds_no_shuffle(
    spark, loaded, plans, deliver, shuffles
):
    # Synthetic rows: duplicates of stored events, with a command that sorts earlier or a
    # truncated payload, plus two new events.
    nine_am = datetime(2025, 3, 3, 9)
    rows = [
        (1, "COMMAND", "/0", nine_am, "{}", campus.MONDAY),
        (3, "COMMAND", None, datetime(2025, 2, 1), "{cut off", campus.MONDAY),
        (1, "FEEDBACK", None, nine_am, None, campus.MONDAY),
        (2, "COMMAND", "/a", nine_am, "{cut off", campus.MONDAY),
    ]
    original_rows = loaded.read(USER_ACTIONS).orderBy("id").collect()
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        deliver(loaded, frame(spark, "raw_actions", rows))
    new_rows = [
        (6, 1, 1, "FEEDBACK", None, nine_am, None),
        (7, 2, 2, "COMMAND", "/a", nine_am, None),
    ]
    assert loaded.read(USER_ACTIONS).orderBy("id").collect() == original_rows + new_rows
    # The users table accounts for one additional exchange.
    assert (
        find_matching_plan(plans, "checkpoint\n", "metadata").count("Exchange")
        == shuffles + 1
    )


def test_small_batch_partition_count_accounts_for_overlapping_stored_events(
    spark, loaded, plans, monkeypatch
):
    monkeypatch.setattr("termhouse.operators.sizing._MOST_ROWS_PER_TASK", 1)
    # A synthetic row whose account already has two stored events on the same day.
    row = (1, "COMMAND", "/a", datetime(2025, 3, 3, 12), None, campus.MONDAY)
    stream_batch(loaded, frame(spark, "raw_actions", [row]))
    assert ", 3), REPARTITION_BY_NUM" in find_matching_plan(
        plans, "checkpoint\n", "metadata"
    )


def test_repair_scans_and_groups_timetable_only_once(spark, folder, plans):
    assert not repair_timetable(spark, folder).isEmpty()
    plan = find_matching_plan(plans, "raw_lessons.parquet")
    assert len(re.findall(r"Exchange \w+partitioning.*subject_name", plan)) == 1
