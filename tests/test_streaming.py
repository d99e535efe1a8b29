"""Streaming jobs produce the same results regardless of arrival order, batching or restarts."""

from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from termhouse.model.operational import USER_ACTIONS
from termhouse.model.warehouse import DIM_GROUP, DIM_USER, FACT_USER_ACTIONS
from termhouse.plain_sql import get_statement
from termhouse.sources.folders import HadoopFolder
from termhouse.sources.inputs import ParquetInputs
from termhouse.sources.periods import read_touched
from termhouse.streaming.backfill import replay
from termhouse.streaming.counters import COUNT_DAILY_USERS, DAILY_ACTIVITY
from termhouse.streaming.loads import LOG_EVENTS, TRANSFER_USERS, upsert_activity_facts
from termhouse.streaming.replies import COMMAND_REPLIES, PAIR_REPLIES
from termhouse.streaming.runner import start_stream
from termhouse.streaming.visits import TRACK_VISITS, USER_VISITS
from termhouse.warehouse.history import read_user_versions, transfer_users
from termhouse.warehouse.queries import build_dimension_store
from tests.campus import MONDAY, SETTINGS
from tests.support import to_multiset, frame, collect_row_counts, session_settings

NEW_WEEK = datetime(2025, 3, 10)


@pytest.fixture
def deliver(spark, loaded, tmp_path):
    """Return a helper that appends rows to the landing folder and runs a job on all available data."""
    landing_dir = str(tmp_path / "landing")

    def write_and_run(job, rows):
        if rows:
            frame(spark, job.source, rows).write.mode("append").parquet(landing_dir)
        start_stream(loaded, job, landing_dir).awaitTermination()

    return write_and_run


def make_action(account, offset_seconds, action_type="COMMAND"):
    return (
        account,
        action_type,
        None,
        NEW_WEEK + timedelta(seconds=offset_seconds),
        None,
        MONDAY,
    )


def test_processing_is_exactly_once_with_crash_before_or_after_commit(
    loaded, deliver, monkeypatch
):
    def crash_before_commit(tx, batch_df):
        COUNT_DAILY_USERS.apply(tx, batch_df)
        raise OSError("power cut")

    def crash_after_commit(folder, name, text, commit=HadoopFolder.create_text):
        commit(folder, name, text)
        raise OSError("power cut")

    with pytest.raises(StreamingQueryException):
        deliver(
            replace(COUNT_DAILY_USERS, apply=crash_before_commit),
            [make_action(1, 0), make_action(1, 1)],
        )
    assert not loaded.snapshot().has(DAILY_ACTIVITY)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(HadoopFolder, "create_text", crash_after_commit)
        deliver(COUNT_DAILY_USERS, [])
    deliver(
        COUNT_DAILY_USERS, [make_action(1, 1), make_action(2, 1), make_action(99, 1)]
    )
    assert collect_row_counts(loaded.read(DAILY_ACTIVITY)) == to_multiset(
        [(NEW_WEEK.date(), 2, 3)]
    )


def test_small_backfill_limits_state_partitions_and_preserves_session_conf(
    spark, loaded
):
    actions_df = frame(
        spark, "raw_actions", [make_action(1, second) for second in range(9)]
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        conf_before = spark.conf.getAll
        replay(loaded, COUNT_DAILY_USERS, actions_df, arrival=F.second("action_ts"))
        assert spark.conf.getAll == conf_before
    assert collect_row_counts(loaded.read(DAILY_ACTIVITY)) == to_multiset(
        [(NEW_WEEK.date(), 1, 9)]
    )
    state_entries = loaded.folder.names_in(f"_streams/{COUNT_DAILY_USERS.name}/state/0")
    assert sum(map(str.isdigit, state_entries)) == spark.sparkContext.defaultParallelism


def test_late_event_merges_two_sessions_across_week_boundary(loaded, deliver):
    deliver(
        TRACK_VISITS,
        [
            make_action(1, -1800),
            make_action(1, 1800),
            make_action(1, -500_000),
            make_action(2, 0),
        ],
    )
    assert loaded.read(USER_VISITS).count() == 4
    deliver(TRACK_VISITS, [make_action(1, 0), make_action(1, 1800)])
    half_hour = timedelta(minutes=30)
    earlier_ts = NEW_WEEK - timedelta(seconds=500_000)
    assert collect_row_counts(loaded.read(USER_VISITS)) == to_multiset(
        [
            (1, earlier_ts, earlier_ts, 1),
            (1, NEW_WEEK - half_hour, NEW_WEEK + half_hour, 3),
            (2, NEW_WEEK, NEW_WEEK, 1),
        ]
    )


def test_commands_are_matched_to_api_calls_across_batches_and_midnight(loaded, deliver):
    deliver(
        PAIR_REPLIES,
        [
            make_action(1, -2),
            make_action(1, 3, "API_CALL"),
            make_action(2, 1, "API_CALL"),
        ],
    )
    assert collect_row_counts(
        loaded.read(COMMAND_REPLIES), "latency_micros"
    ) == to_multiset([(5_000_000,)])
    deliver(
        PAIR_REPLIES,
        [make_action(1, 0, "API_CALL"), make_action(2, -4), make_action(2, -5)],
    )
    assert collect_row_counts(
        loaded.read(COMMAND_REPLIES), "tg_id", "latency_micros"
    ) == to_multiset([(1, 2_000_000), (2, 5_000_000), (2, None)])


def test_out_of_order_transfers_are_applied_in_sequence_order(spark, tables):
    store = build_dimension_store(spark, tables.folder, DIM_GROUP, DIM_USER)
    changes_df = ParquetInputs(spark, tables.folder)["group_changes"]
    versions_df = read_user_versions(
        replay(store, TRANSFER_USERS, changes_df, arrival=F.hash("seq"))
    )
    tables.assert_matches(versions_df, get_statement("apply_group_changes"))
    assert max(collect_row_counts(store.read(DIM_USER), "user_key").values()) == 1


def test_streamed_transfers_preserve_existing_history(spark, loaded, deliver):
    transfer_users(
        loaded, frame(spark, "group_changes", [(1, 1, "24-B", date(2025, 2, 1))])
    )
    deliver(TRANSFER_USERS, [(9, 1, None, date(2025, 3, 9))])
    deliver(
        TRANSFER_USERS,
        [(5, 1, "23-A", date(2025, 3, 5)), (9, 1, None, date(2025, 3, 9))],
    )
    versions_df = read_user_versions(loaded.snapshot()).filter("tg_id = 1")
    assert collect_row_counts(
        versions_df, "version_no", "group_name", "is_current"
    ) == to_multiset(
        [(1, "23-A", False), (2, "24-B", False), (3, "23-A", False), (4, None, True)]
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (upsert_activity_facts(SETTINGS), FACT_USER_ACTIONS),
        (TRACK_VISITS, USER_VISITS),
        (PAIR_REPLIES, COMMAND_REPLIES),
    ],
    ids=lambda param: param.name,
)
def test_one_late_event_writes_one_row(spark, loaded, deliver, job, table):
    account_offsets = [
        (account, 86_400 * day) for account in (1, 2, 4) for day in range(5)
    ]
    deliver(
        job,
        [make_action(*args) for args in account_offsets]
        + [make_action(1, 4, "API_CALL")],
    )
    before_df = loaded.read(table)
    deliver(job, [make_action(1, 1, "API_CALL")])
    after_df = loaded.read(table)
    assert (
        after_df.count() == before_df.count()
        and len(collect_row_counts(after_df) - collect_row_counts(before_df)) == 1
    )
    assert count_rows_written(spark, before_df, after_df, table) == 1


def test_one_transfer_writes_two_versions(spark, loaded, deliver):
    before_df = loaded.read(DIM_USER)
    deliver(TRANSFER_USERS, [(1, 1, "24-B", MONDAY)])
    after_df = loaded.read(DIM_USER)
    assert (
        after_df.count(),
        count_rows_written(spark, before_df, after_df, DIM_USER),
    ) == (5, 2)


def count_rows_written(spark, before_df, after_df, table):
    new_files = set(after_df.inputFiles()) - set(before_df.inputFiles())
    return spark.read.parquet(
        *[file for file in new_files if f"/{table.name}/" in file]
    ).count()


def test_log_stream_prunes_daily_partitions_and_fact_stream_can_run_afterwards(
    spark, loaded, deliver
):
    deliver(LOG_EVENTS, [make_action(1, 86_400 * day) for day in range(5)])
    affected_keys_df = frame(spark, "tg_id bigint, day date", [(1, date(2025, 3, 12))])
    actions_df = read_touched(loaded.snapshot(), USER_ACTIONS, affected_keys_df)
    [scanned_file] = [file for file in actions_df.inputFiles() if "filed_day" in file]
    assert "2025-03-12" in scanned_file and actions_df.count() == 1

    deliver(upsert_activity_facts(SETTINGS), [])
    assert loaded.read(FACT_USER_ACTIONS).agg(F.sum("total_actions")).first() == (
        4 + 5,
    )
