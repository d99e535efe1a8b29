"""Tests for full CSV exports and per-line validation of deliveries. Invalid lines are synthetic."""

import csv
from datetime import datetime
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException

from termhouse.delivery.files import read_lines, through_files, write_files
from termhouse.delivery.intake import (
    QUARANTINE_LINES,
    REFUSED_FILES,
    read_valid_lines,
    stage_files,
    build_staging_report,
)
from termhouse.model.feeds import FEEDS
from termhouse.operational.records import CleanFeeds
from termhouse.sources.inputs import (
    CsvInputs,
    ParquetInputs,
    SchemaMismatchError,
    export_csv,
)
from tests.campus import SETTINGS
from tests.support import to_multiset, frame, collect_row_counts, session_settings


def make_user_feed_lines(spark, **lines_by_file):
    rows = [
        (0, file_name, "users", line_no, text)
        for file_name, lines in lines_by_file.items()
        for line_no, text in enumerate(["header", *lines], start=1)
    ]
    return frame(spark, "feed_lines", rows)


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_export_round_trips_exactly(spark, tables, tmp_path, feed):
    source_df = ParquetInputs(spark, tables.folder)[feed.table]
    export_csv(source_df, feed, str(tmp_path))
    assert collect_row_counts(
        CsvInputs(spark, str(tmp_path))[feed.table]
    ) == collect_row_counts(source_df)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_file_with_quoted_newlines_is_split_across_tasks(spark, tmp_path, line_end):
    rng = Random(1)
    fragments = ["a", "\n", "\r\n", "\r", '"', ",", "\n\n", "\n7,inside,t\n"]
    names = ["".join(rng.choices(fragments, k=rng.randrange(4))) for _ in range(3000)]
    users = [
        (n, name, True)
        for n, name in enumerate([*names, "\n8,inside,t" * 3000, "last"])
    ]
    with open(tmp_path / "people.txt", "w", newline="") as file:
        writer = csv.writer(file, quoting=csv.QUOTE_NONNUMERIC, lineterminator=line_end)
        writer.writerows([("a\nheader", "y", "z"), (), *users])
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        actual_df = CsvInputs(spark, {"users": str(tmp_path / "people.txt")})[
            "raw_users"
        ]
    assert collect_row_counts(actual_df) == to_multiset(users)
    assert len(actual_df.inputFiles()) > 9


def test_missing_creation_time_defaults_to_load_time(spark, tmp_path):
    (tmp_path / "users.csv").write_bytes(b"x,y,z\r\n1,23-A,ON\r\n")
    users = CleanFeeds(CsvInputs(spark, str(tmp_path)), SETTINGS).users
    assert collect_row_counts(users) == to_multiset(
        [(1, "23-A", True, datetime(2025, 3, 3))]
    )


@pytest.mark.parametrize(
    ("text", "failure"),
    [
        ("x,y,z\n1,a,perhaps\n", SparkRuntimeException),
        ("x,y,z\n1,a\n", SparkRuntimeException),
        ('x,y,z\n1,"open,t\n2,b,t\n', SparkRuntimeException),
        ("x,y\n1,a\n", SchemaMismatchError),
    ],
)
def test_malformed_export_raises(spark, tmp_path, text, failure):
    (tmp_path / "users.csv").write_text(text)
    with pytest.raises(failure):
        CsvInputs(spark, str(tmp_path))["raw_users"].collect()


def test_line_numbers_are_preserved_when_files_are_split_across_tasks(spark, tmp_path):
    (tmp_path / "feed=users").mkdir()
    lines_by_file = {
        "a.csv": ["", *[f"line {n}" for n in range(400)]],
        "b.csv": ["only a header"],
    }
    for file_name, lines in lines_by_file.items():
        (tmp_path / "feed=users" / file_name).write_bytes("\r\n".join(lines).encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        actual_df = read_lines(spark, str(tmp_path))
    assert collect_row_counts(actual_df) == to_multiset(
        ("users", file_name, line_no, text)
        for file_name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=1)
    )


def test_files_with_arbitrary_names_are_written_without_collisions(spark, tmp_path):
    names = ["", "..", "_hidden", "a/b", "a_b", "\xe9" * 300]
    lines = make_user_feed_lines(
        spark, **{name: [f"{tg_id},,t"] for tg_id, name in enumerate(names)}
    )
    delivery_dir = str(tmp_path / "delivery")
    actual_df = read_lines(
        spark, delivery_dir, write_files(lines, delivery_dir)
    ).filter("line_no = 2")
    assert collect_row_counts(actual_df, "line_text") == collect_row_counts(
        lines.filter("line_no = 2"), "line_text"
    )
    assert len(collect_row_counts(actual_df, "file_name")) == len(names)


def test_quarantined_line_keeps_source_file_name_and_line_number(
    spark, store, tmp_path
):
    name = "\xe9/" * 100
    lines = [
        (name, 1, "header"),
        (name, 2, "1,,t"),
        (name, 7, "x"),
        (name, 3_000_001, "y"),
    ]
    lines_df = frame(
        spark, "feed_lines", [(0, file, "users", *line) for file, *line in lines]
    )
    read_valid_lines(store, through_files(lines_df, str(tmp_path / "delivery")))
    assert collect_row_counts(
        store.read(QUARANTINE_LINES), "file_name", "line_no", "line_text"
    ) == to_multiset(lines[2:])


def test_unclosed_quote_invalidates_only_its_own_line(spark, store):
    valid_df = read_valid_lines(
        store, make_user_feed_lines(spark, a=['1,"open,t', '2,"",f', "3,,"])
    )
    users = collect_row_counts(valid_df, "tg_id", "group_name", "is_admin")
    assert users == to_multiset([(2, "", False), (3, None, None)])
    assert collect_row_counts(store.read(QUARANTINE_LINES)) == to_multiset(
        [("users", "a", 2, '1,"open,t', "shape")]
    )


def test_staging_is_idempotent_and_rejected_file_can_be_corrected(spark, store):
    delivery = make_user_feed_lines(
        spark, good=["1,a,t", "1,a,t"], bad=["2,a,t", "x,a,t"]
    )
    for _ in range(2):
        report = build_staging_report(stage_files(store, delivery))
        assert collect_row_counts(report.drop("feed")) == to_multiset(
            [("good", 2, 0, None, True, 2), ("bad", 2, 1, 3, False, 0)]
        )
        rejected_lines = collect_row_counts(
            store.read(REFUSED_FILES), "line_no", "first_bad_line"
        )
        assert rejected_lines == to_multiset([(1, 3), (2, 3), (3, 3)])

    report = build_staging_report(
        stage_files(store, make_user_feed_lines(spark, bad=["2,a,t"]))
    )
    assert collect_row_counts(report, "file_name", "staged_rows") == to_multiset(
        [("good", 2), ("bad", 1)]
    )
    assert store.read(REFUSED_FILES).isEmpty()
