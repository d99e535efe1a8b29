"""Test that streams deduplicate events against a journal, so state does not grow per event."""

from datetime import timedelta

from termhouse.plans.erasure import erase
from termhouse.streaming import counters
from termhouse.streaming.runner import start_stream
from termhouse.streaming.visits import TRACK_VISITS, USER_VISITS
from tests.campus import MONDAY, NEW_YEAR, SETTINGS
from tests.support import to_multiset, frame, collect_row_counts


def timestamp_at(seconds):
    return NEW_YEAR + timedelta(seconds=seconds)


def command(tg_id, seconds):
    """Build a synthetic COMMAND row for the action log."""
    return tg_id, "COMMAND", None, timestamp_at(seconds), None, MONDAY


def stream(store, job, base_dir, rows):
    """Run a streaming job on the rows and return the number of state rows it updated."""
    landing_path = str(base_dir / "landing")
    frame(store.spark, job.source, rows).write.mode("append").parquet(landing_path)
    query = start_stream(store, job, landing_path)
    query.awaitTermination()
    state_operators = [
        op for progress in query.recentProgress for op in progress.stateOperators
    ]
    return sum(op.numRowsUpdated for op in state_operators)


def test_visits_ignore_duplicates_and_unknown_users_without_state(loaded, tmp_path):
    first_batch = [command(1, 0), command(1, 0), command(1, 9000), command(99, 0)]
    assert stream(loaded, TRACK_VISITS, tmp_path, first_batch) == 0
    stream(loaded, TRACK_VISITS, tmp_path, first_batch)
    stream(
        loaded,
        TRACK_VISITS,
        tmp_path,
        [*first_batch, command(1, 10_800), command(99, 1)],
    )
    assert collect_row_counts(loaded.read(USER_VISITS)) == to_multiset(
        [
            (1, timestamp_at(0), timestamp_at(0), 1),
            (1, timestamp_at(9000), timestamp_at(10_800), 2),
        ]
    )


def test_erasure_removes_only_requested_account_from_journal(spark, loaded, tmp_path):
    rows = [command(1, 0), command(2, 0)]
    stream(loaded, TRACK_VISITS, tmp_path, rows)
    requests = frame(spark, "delete_requests", [(1, "user", 1, None, None, None, None)])
    erase(loaded, requests, SETTINGS)
    journal = spark.read.parquet(
        loaded.folder.path("visit_events"), recursiveFileLookup=True
    )
    assert collect_row_counts(journal, "tg_id") == to_multiset([(2,)])
    stream(loaded, TRACK_VISITS, tmp_path, rows)
    assert collect_row_counts(loaded.read(USER_VISITS)) == to_multiset(
        [(2, timestamp_at(0), timestamp_at(0), 1)]
    )


def test_daily_counts_keep_state_per_account_and_day_rather_than_per_event(
    loaded, tmp_path
):
    rows = [command(tg_id, i / 100) for tg_id in (1, 2) for i in range(20)]
    assert stream(loaded, counters.COUNT_DAILY_USERS, tmp_path, rows * 2) == 2
    stream(
        loaded,
        counters.COUNT_DAILY_USERS,
        tmp_path,
        [*rows, command(1, 0.5), command(4, 0)],
    )
    assert collect_row_counts(loaded.read(counters.DAILY_ACTIVITY)) == to_multiset(
        [(NEW_YEAR.date(), 3, 42)]
    )


def test_commands_with_null_name_are_deduplicated(loaded, tmp_path):
    for _ in range(2):
        assert (
            stream(
                loaded, counters.COUNT_COMMAND_WINDOWS, tmp_path, [command(1, 0)] * 2
            )
            == 0
        )
    assert collect_row_counts(
        loaded.read(counters.COMMAND_WINDOWS), "usage_count"
    ) == to_multiset([(1,), (1,)])
