"""Multi-table transactions are atomic, and constraints reject invalid rows."""

from contextlib import nullcontext
from datetime import date
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import udf

from termhouse.model.operational import (
    AUDITORIUMS,
    GROUP_LESSON,
    GROUPS,
    SUBJECTS,
    USERS,
)
from termhouse.model.table import IntegrityError, Table
from termhouse.operators.integrity import verify_foreign_keys, verify_keys
from termhouse.operators.keys import with_sparse_keys
from termhouse.sources.merges import insert_missing, upsert
from termhouse.sources.periods import read_since
from termhouse.sources.scratch import advance_iteration, materialise, materialise_result
from termhouse.sources.store import WHOLE_TABLE_PARTITION, MissingTableError, TableStore
from termhouse.sources.upkeep import (
    compact,
    remove_own_unused_folders,
    find_unused_folders,
)
from tests.support import to_multiset, frame, collect_row_counts

DIARY = Table(
    "diary",
    {"day": "date", "note": "string"},
    key=("day",),
    dated_by="day",
    period="week",
)


def make_names_df(spark, *names):
    return frame(spark, "name string", zip(names))


def test_failed_transaction_commits_nothing(spark, store):
    with pytest.raises(
        IntegrityError, match="subjects_name_not_empty"
    ), store.transaction() as tx:
        insert_missing(tx, GROUPS, make_names_df(spark, "sound"))
        insert_missing(tx, SUBJECTS, make_names_df(spark, ""))
    with pytest.raises(MissingTableError):
        store.read(GROUPS)


def test_snapshot_is_isolated_from_later_commits_and_ids_continue_across_runs(
    spark, store
):
    with store.transaction() as tx:
        insert_missing(tx, GROUPS, make_names_df(spark, "m"))
    old_snapshot = store.snapshot()
    reopened_store = TableStore(spark, store.folder.location)
    with reopened_store.transaction() as tx:
        insert_missing(tx, GROUPS, make_names_df(spark, "z", "m", "a"))
    assert collect_row_counts(old_snapshot.read(GROUPS)) == to_multiset([(1, "m")])
    assert collect_row_counts(store.read(GROUPS)) == to_multiset(
        [(1, "m"), (2, "a"), (3, "z")]
    )
    assert store.snapshot().state(GROUPS).run == 2


def test_stale_transaction_fails_after_concurrent_commit(store):
    with pytest.raises(FileExistsError), store.transaction() as stale_tx:
        stale_tx.recreate(GROUPS)
        with store.transaction() as concurrent_tx:
            concurrent_tx.recreate(SUBJECTS)
    assert list(store.snapshot().tables) == [SUBJECTS.name]


def test_snapshot_reads_latest_of_many_commits(spark, store):
    for commit_index in range(13):
        with store.transaction() as tx:
            tx.progress["counter"] = commit_index
    assert TableStore(spark, store.folder.location).snapshot().progress == {
        "counter": 12
    }


def test_upsert_does_not_rewrite_other_weekly_partitions(spark, store):
    sunday, monday, tuesday = (date(2026, 9, day) for day in (20, 21, 22))
    notes = [(sunday, "a"), (monday, "b"), (tuesday, "c")]
    with store.transaction() as tx:
        upsert(tx, DIARY, frame(spark, DIARY.schema, notes))
    files_before = store.read(DIARY, ["2026-09-14"]).inputFiles()
    with store.transaction() as tx:
        upsert(tx, DIARY, frame(spark, DIARY.schema, [(monday, "new")]))
    assert collect_row_counts(store.read(DIARY)) == to_multiset(
        [(sunday, "a"), (monday, "new"), (tuesday, "c")]
    )
    assert store.read(DIARY, ["2026-09-14"]).inputFiles() == files_before
    recent_df = read_since(store.snapshot(), DIARY, tuesday)
    assert collect_row_counts(recent_df) == to_multiset([(tuesday, "c")])
    assert not set(files_before) & set(recent_df.inputFiles())


def test_integrity_error_reports_unique_and_foreign_key_violations(spark, loaded):
    with pytest.raises(IntegrityError) as exc_info, loaded.transaction() as tx:
        tx.append(GROUP_LESSON, frame(spark, GROUP_LESSON.schema, [(1, 1), (1, 77)]))
        verify_keys(tx.read, [GROUP_LESSON])
    assert "unique group_lesson(group_id, lesson_id)" in str(exc_info.value)
    assert "lesson_id refers to lessons (1 values, such as 77)" in str(exc_info.value)


@pytest.mark.parametrize(
    ("group_ids", "referred_to", "complaint"),
    [
        ([-1, 63, 64, 2**40], [None, -1, 63, 63, 2**40], None),
        ([1, 1, 2], [2], "unique groups.id. .1 values, such as 1"),
        (
            [1, 1],
            [2],
            "unique groups.id.*group_id refers to groups .1 values, such as 2",
        ),
        ([63], [-1], "group_id refers to groups .1 values, such as -1"),
        ([1], [65], "group_id refers to groups .1 values, such as 65"),
    ],
)
def test_key_check_distinguishes_ids_sharing_bitmap_word_or_bit_position(
    spark, group_ids, referred_to, complaint
):
    df_by_table = {
        GROUPS: frame(spark, "id bigint", zip(group_ids)),
        USERS: frame(spark, "group_id bigint", zip(referred_to)),
    }
    with pytest.raises(IntegrityError, match=complaint) if complaint else nullcontext():
        verify_foreign_keys(df_by_table.__getitem__, df_by_table)


def test_unique_constraint_ignores_keys_containing_null(spark, store):
    rooms = [(room_id, "Hall", None, "Main", 1, None, "GYM") for room_id in (1, 2)]
    with store.transaction() as tx:
        tx.append(AUDITORIUMS, frame(spark, AUDITORIUMS.schema, rooms))
        verify_keys(tx.read, [AUDITORIUMS])


def test_materialise_writes_to_configured_checkpoint_dir(spark):
    files = materialise(spark.range(3)).inputFiles()
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_advance_iteration_deletes_only_previous_iteration_checkpoints(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    input_df = spark.read.parquet(str(tmp_path / "given"))
    first_df, _ = advance_iteration(input_df, input_df.filter("id > 0"))
    second_df, count = advance_iteration(first_df, first_df.filter("id > 1"))
    files = [
        Path(urlsplit(df.inputFiles()[0]).path)
        for df in (input_df, first_df, second_df)
    ]
    assert count == 1 and [file.exists() for file in files] == [True, False, True]


def test_materialise_result_cleans_up_intermediate_checkpoints(spark):
    def job(df):
        return materialise(materialise(df.filter("id > 0")).filter("id > 1"))

    input_df = materialise(spark.range(3))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    entries_before = set(checkpoint_dir.iterdir())
    result = materialise_result(job, input_df)
    assert (
        input_df.count(),
        result.count(),
        len(set(checkpoint_dir.iterdir()) ^ entries_before),
    ) == (3, 1, 1)


def test_superseded_rows_stay_hidden_after_store_move_and_are_purged_by_compaction(
    spark, store, tmp_path
):
    for note in ("draft", "better", "final"):
        with store.transaction() as tx:
            upsert(tx, DIARY, frame(spark, DIARY.schema, [(date(2026, 9, 21), note)]))
    moved_store = TableStore(
        spark, str(Path(store.folder.location).rename(tmp_path / "moved"))
    )
    assert collect_row_counts(moved_store.read(DIARY), "note") == to_multiset(
        [("final",)]
    )
    compacted = compact(moved_store, [DIARY], most_writes=1)
    assert collect_row_counts(compacted.read(DIARY), "note") == to_multiset(
        [("final",)]
    )
    assert not compacted.parts(DIARY.retired)


def test_cleanup_skips_referenced_daily_partitions(spark, store):
    rows = [(date(2026, 9, day), "note") for day in (20, 21, 22)]
    Path(store.folder.location, "someone", "else", "files").mkdir(parents=True)
    with store.transaction() as tx:
        tx.append(DIARY, frame(spark, DIARY.schema, rows), by_day=True)
    assert find_unused_folders(store.snapshot()) == []

    assert (
        len(find_unused_folders(compact(store, [DIARY], most_writes=0, by_day=[DIARY])))
        == 2
    )
    assert (
        remove_own_unused_folders(store) == find_unused_folders(store.snapshot()) == []
    )
    assert collect_row_counts(store.read(DIARY)) == to_multiset(rows)


def test_compaction_preserves_rows_and_leaves_old_folders_unreferenced(spark, store):
    days = [date(2026, 9, day) for day in (20, 21, 22, 23)]
    for day in days:
        with store.transaction() as tx:
            tx.append(DIARY, frame(spark, DIARY.schema, [(day, "note")]))
            insert_missing(tx, GROUPS, make_names_df(spark, str(day)))
    before = store.snapshot()
    assert find_unused_folders(before) == []

    after = compact(store, [DIARY, GROUPS, SUBJECTS], most_writes=2)
    for table in (DIARY, GROUPS):
        assert collect_row_counts(after.read(table)) == collect_row_counts(
            before.read(table)
        )
        assert all(len(writes) == 1 for writes in after.state(table).parts.values())
    assert after.next_id(GROUPS) == 5
    replaced_folders = (
        before.state(DIARY).parts["2026-09-21"]
        + before.state(GROUPS).parts[WHOLE_TABLE_PARTITION]
    )
    assert sorted(find_unused_folders(after)) == sorted(
        map(store.folder.path, replaced_folders)
    )


def test_surrogate_keys_and_next_id_are_correct_after_write_task_retries(spark, store):
    @udf("boolean", useArrow=False)
    def fail_on_first_attempt(name):
        if TaskContext.get().attemptNumber() == 0 and name > "5":
            raise OSError("executor lost")
        return True

    names_df = spark.range(2000).selectExpr("string(id) AS name").repartition(3, "name")
    keyed_df = with_sparse_keys(names_df, ["name"], "id")
    with store.transaction() as tx:
        tx.append(
            GROUPS, keyed_df.filter(fail_on_first_attempt.asNondeterministic()("name"))
        )
    stored_rows = collect_row_counts(store.read(GROUPS))
    assert stored_rows == collect_row_counts(keyed_df, "id", "name")
    assert store.snapshot().next_id(GROUPS) == max(stored_rows)[0] + 1
