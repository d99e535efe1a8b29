"""End-to-end tests for restart recovery, report publishing and the CLI."""

from datetime import date

import pytest

from termhouse.analytics.schedules import STUDENT_TIMETABLES, publish_timetables
from termhouse.cli import main
from termhouse.model.feeds import FEEDS
from termhouse.model.operational import USERS
from termhouse.model.warehouse import BRIDGE_GROUP_LESSON, ROLLUPS
from termhouse.operational.appending import append_users
from termhouse.operational.records import StoredRecords
from termhouse.plans.inventory import LAYER_BY_TABLE, build_inventory, smoke_check
from termhouse.reports.publishing import summarise_publication, publish
from termhouse.sources.inputs import export_csv
from termhouse.sources.store import MissingTableError
from termhouse.streaming.counters import DAILY_ACTIVITY
from termhouse.warehouse import star
from tests.campus import MONDAY, ROWS, SETTINGS, campus
from tests.support import to_multiset, frame, collect_row_counts, write_tables

DATE_ARGS = [
    "--run-date=2025-03-03",
    "--calendar-start=2025-03-01",
    "--calendar-end=2025-03-31",
]


def run(command, store, *options):
    date_args = [] if command in ("check", "compact", "delete", "sql") else DATE_ARGS
    main([command, f"--store={store.folder.location}", *date_args, *options])


@pytest.mark.parametrize(
    ("step", "unfinished"),
    [
        ("build_bridge", (BRIDGE_GROUP_LESSON, *ROLLUPS)),
        ("build_weekly_rollup", ROLLUPS[:1]),
    ],
)
def test_bootstrap_resumes_from_failed_step(
    spark, store, loaded, tmp_path, monkeypatch, step, unfinished
):
    feeds = campus(spark)
    for feed in FEEDS:
        export_csv(feeds[feed.table], feed, str(tmp_path / "export"))
    input_arg = f"--input={tmp_path / 'export'}"

    def build_then_fail(*args, build=getattr(star, step)):
        build(*args)
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(star, step, build_then_fail)
        run("bootstrap", store, input_arg)
    partial = store.snapshot()
    assert (tmp_path / "store" / unfinished[0].name).exists() and not partial.has(
        unfinished[0]
    )

    run("bootstrap", store, input_arg)
    finished = store.snapshot()
    assert partial.tables.items() <= finished.tables.items()
    run_by_table = dict(
        build_inventory(finished).select("table_name", "written_by_run").collect()
    )
    assert run_by_table == {
        table.name: 2 if table in unfinished else 1 for table in LAYER_BY_TABLE
    }
    inventories = [
        build_inventory(s).drop("written_by_run") for s in (finished, loaded.snapshot())
    ]
    assert collect_row_counts(inventories[0]) == collect_row_counts(inventories[1])

    run("bootstrap", store, input_arg)
    assert store.snapshot().version == finished.version


def test_smoke_check_fails_on_missing_operational_table(store):
    with pytest.raises(MissingTableError, match="lesson_time"):
        smoke_check(store.snapshot())


def test_republishing_overwrites_only_target_date(spark, loaded):
    def get_reported_user_count(day):
        summary = summarise_publication(loaded.snapshot(), day)
        return summary.filter("report_name = 'group_sizes'").first().measure_total

    next_day = date(2025, 3, 4)
    publish(loaded, MONDAY)
    publish(loaded, next_day)
    append_users(loaded, frame(spark, "user_signups", [(5, "23-A")]), SETTINGS)
    publish(loaded, next_day)
    assert (get_reported_user_count(MONDAY), get_reported_user_count(next_day)) == (
        4,
        5,
    )


def test_republishing_overwrites_weekly_timetables(loaded):
    for _ in range(2):
        publish_timetables(loaded, StoredRecords(loaded.snapshot()), MONDAY)
    assert collect_row_counts(
        loaded.read(STUDENT_TIMETABLES), "tg_id", "lesson_type"
    ) == to_multiset(
        [(1, "LECTURE"), (1, "LAB"), (2, "LECTURE"), (2, "LAB"), (3, "LECTURE")]
    )


def test_cli_daily_maintenance(loaded, tmp_path, capsys):
    delivery_dir = tmp_path / "delivery" / "feed=users"
    delivery_dir.mkdir(parents=True)
    (delivery_dir / "good.csv").write_text("id,group,admin\n5,25-C,no\n")
    (delivery_dir / "bad.csv").write_text("id,group,admin\n6,25-C,no\n7,25-C,perhaps\n")
    inputs = write_tables(
        tmp_path,
        {
            "delete_requests": [(1, "user", 2, None, None, None, None)],
            "group_changes": [(1, 1, "25-C", MONDAY)],
        },
    )
    run("deliver", loaded, f"--input={delivery_dir.parent}")
    run("append", loaded, f"--input={inputs.folder}")
    run("delete", loaded, f"--input={inputs.folder}")
    run("star", loaded)
    run("transfer", loaded, f"--input={inputs.folder}")
    run("compact", loaded)
    assert "/users/all/" in capsys.readouterr().out
    run("check", loaded)
    assert "groups: 4" in capsys.readouterr().out
    assert collect_row_counts(loaded.read(USERS), "tg_id") == to_multiset(
        zip([1, 3, 4, 5])
    )


def test_cli_reports_rejected_file_in_large_delivery(spark, store, monkeypatch, capsys):
    lines = [
        (n, f"{n:04}.csv", "users", 2, f"{n},,t" if n < 1999 else "?")
        for n in range(2000)
    ]
    monkeypatch.setattr(
        "termhouse.cli.read_lines", lambda *_: frame(spark, "feed_lines", lines)
    )
    run("deliver", store, "--users=anywhere")
    output = capsys.readouterr().out
    assert "users\t1999.csv\t" in output and "users\t2000\t1\t2000\t1\t1999\n" in output
    run("sql", store, "SELECT file_name FROM file_verdicts")
    assert capsys.readouterr().out.count(".csv") == 2000


def test_dry_run_counts_rejections_without_writing(store, tmp_path, capsys):
    run("refresh", store, f"--input={write_tables(tmp_path, ROWS).folder}", "--dry-run")
    assert "missing tg_id" in capsys.readouterr().out
    assert store.snapshot().version == 0


def test_cli_stream_stops_after_processing_available_data(spark, loaded, tmp_path):
    campus(spark)["raw_actions"].write.parquet(str(tmp_path / "landing"))
    run("stream", loaded, f"--input={tmp_path / 'landing'}", "--job=count_daily_users")
    assert (MONDAY, 1, 2) in collect_row_counts(loaded.read(DAILY_ACTIVITY))
