"""Evaluate the models against their baselines on held-out days and check for data leakage."""

from collections import Counter
from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pytest

from termhouse.learning import queries
from termhouse.learning.automation import compute_automation_scores
from termhouse.learning.inactivity import predict_inactivity_risk
from termhouse.learning.load_forecast import forecast_week
from termhouse.learning.suggestions import predict_next_commands
from termhouse.operational.records import CleanFeeds
from termhouse.sources.inputs import ParquetInputs
from tests.support import (
    InputTables,
    to_multiset,
    frame,
    collect_row_counts,
    get_sample_dir,
)


@pytest.fixture(scope="module")
def sample():
    """Return sample tables large enough to give meaningful accuracy metrics."""
    return InputTables(get_sample_dir("sf0.01"))


def make_feeds_before(spark, sample, cutoff):
    inputs = ParquetInputs(spark, sample.folder)
    prior_actions = inputs["raw_actions"].filter(
        f"action_ts < TIMESTAMP_NTZ '{cutoff}'"
    )
    return CleanFeeds({"raw_users": inputs["raw_users"], "raw_actions": prior_actions})


def make_command_feeds(spark, commands):
    users = [
        (tg_id, None, False, None) for tg_id in {command[0] for command in commands}
    ]
    actions = [
        (tg_id, "API_CALL" if name == "call" else "COMMAND", name, ts, None, ts.date())
        for tg_id, name, ts in commands
    ]
    rows = {"raw_users": users, "raw_actions": actions}
    return CleanFeeds({name: frame(spark, name, table) for name, table in rows.items()})


def area_under_curve(rows, score_col):
    idle_scores = np.array([row[score_col] for row in rows if row.went_idle])
    active_scores = np.array([row[score_col] for row in rows if not row.went_idle])
    return (np.sign(idle_scores[:, None] - active_scores[None, :]).mean() + 1) / 2


def test_inactivity_risk_matches_recency_baseline_without_leakage(spark, sample):
    rows = queries.predict_inactive_users(spark, sample.folder).collect()
    sql = """
        SELECT tg_id, DATE '2026-09-10' - max(day) FILTER (day < DATE '2026-09-10') AS idle_days,
               count(*) FILTER (day BETWEEN DATE '2026-09-10' AND DATE '2026-09-23') = 0
        FROM (SELECT tg_id, action_ts::DATE AS day FROM load_actions)
        GROUP BY tg_id HAVING idle_days IS NOT NULL"""
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        sample.ask(sql, "load_actions")
    )
    assert all(0 <= row.risk <= 1 for row in rows)
    assert area_under_curve(rows, "risk") >= area_under_curve(rows, "idle_days") - 0.03

    cutoff = date(2026, 9, 10)
    without_holdout = predict_inactivity_risk(
        make_feeds_before(spark, sample, cutoff), cutoff
    ).select("tg_id", "risk")
    assert dict(without_holdout.collect()) == pytest.approx(
        {row.tg_id: row.risk for row in rows}, abs=1e-5
    )


def test_forecast_beats_last_week_baseline_without_leakage(spark, sample):
    rows = queries.forecast_hourly_load(spark, sample.folder).collect()
    sql = "SELECT date_trunc('hour', action_ts), action_type FROM load_actions"
    counts = Counter(sample.ask(sql, "load_actions"))
    assert len({row[:2] for row in rows}) == len(rows) == 336
    for hour, action_type, actual, last_week, forecast in rows:
        assert (actual, last_week) == (
            counts[hour, action_type],
            counts[hour - timedelta(7), action_type],
        )
        assert forecast >= 0
    absolute_error = sum(abs(row.forecast - row.actual) for row in rows)
    assert absolute_error <= 0.95 * sum(abs(row.last_week - row.actual) for row in rows)

    first_day = date(2026, 9, 17)
    without_holdout = forecast_week(
        make_feeds_before(spark, sample, first_day), first_day
    ).collect()
    assert {r[:2]: r.forecast for r in without_holdout} == pytest.approx(
        {r[:2]: r.forecast for r in rows}
    )


def test_segment_inertia_is_no_worse_than_largest_share_baseline(spark, sample):
    rows = queries.segment_users(spark, sample.folder).collect()
    share_exprs = ", ".join(
        f"avg((hour(action_ts) // 6 = {bucket})::INT)" for bucket in range(4)
    )
    sql = f"SELECT tg_id, {share_exprs} FROM load_actions WHERE action_type = 'COMMAND' GROUP BY 1"
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        sample.ask(sql, "load_actions")
    )
    shares = np.array([row[1:5] for row in rows])
    segments = np.array([row.segment for row in rows])

    def compute_inertia(labels):
        clusters = [shares[labels == label] for label in set(labels)]
        return sum(((cluster - cluster.mean(0)) ** 2).sum() for cluster in clusters)

    assert set(segments) == {1, 2, 3, 4}
    assert len({row[1:] for row in rows}) == len({row[1:5] for row in rows})
    assert compute_inertia(segments) <= compute_inertia(shares.argmax(1))


def test_lesson_type_prediction_beats_majority_class_baseline(spark, sample):
    rows = queries.predict_lesson_type(spark, sample.folder).collect()
    lessons = sample.ask(
        "SELECT * EXCLUDE (id, auditorium_id) FROM load_lessons", "load_lessons"
    )
    labelled = [row for row in lessons if row[1] not in (None, "UNKNOWN")]
    train_rows = [row for row in labelled if row[5] < date(2026, 9, 1)]
    assert to_multiset(row[:6] for row in rows) == to_multiset(lessons) - to_multiset(
        train_rows
    )
    [(majority_class, _)] = Counter(row[1] for row in train_rows).most_common(1)
    eval_rows = [row for row in rows if row.lesson_type not in (None, "UNKNOWN")]
    baseline = np.mean([row.lesson_type == majority_class for row in eval_rows])
    assert (
        np.mean([row.lesson_type == row.predicted_type for row in eval_rows])
        >= baseline + 0.15
    )


def test_next_command_prediction_beats_majority_class_baseline(spark, sample):
    rows = queries.predict_next_command(spark, sample.folder).collect()
    sql = """
        SELECT tg_id, action_ts, command_name,
               if(lead(action_ts) OVER own <= action_ts + INTERVAL 30 MINUTE,
                  lead(command_name) OVER own, NULL)
        FROM load_actions WHERE action_type = 'COMMAND' AND command_name IS NOT NULL
        WINDOW own AS (PARTITION BY tg_id ORDER BY action_ts)"""
    events = sample.ask(sql, "load_actions")
    cutoff = datetime(2026, 9, 10)
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        event for event in events if event[1] >= cutoff
    )
    [(majority_class, _)] = Counter(
        event[2] for event in events if event[1] < cutoff
    ).most_common(1)
    eval_rows = [row for row in rows if row.next_command is not None]
    baseline = np.mean([row.next_command == majority_class for row in eval_rows])
    assert (
        np.mean([r.next_command == r.predicted_command for r in eval_rows])
        >= baseline + 0.08
    )


def test_next_command_model_does_not_train_on_data_after_cutoff(spark):
    cutoff = datetime(2026, 9, 10)
    before = [
        (1, "ab"[step % 2], cutoff - timedelta(minutes=20 - step)) for step in range(20)
    ]
    after = [
        (1, "ac"[step % 2], cutoff + timedelta(minutes=step)) for step in range(200)
    ]
    predictions = predict_next_commands(
        make_command_feeds(spark, before + after), cutoff.date()
    )
    assert set(
        collect_row_counts(
            predictions.filter("command_name = 'a'"), "predicted_command"
        )
    ) == {("b",)}


def test_flags_scripts_and_shared_screens_but_not_power_users(spark):
    # Synthetic accounts: periodic scripts, an API burst, a shared screen, power and casual users.
    rng, start = Random(1), datetime(2026, 5, 1)
    script_id = -1
    screen_id = -2
    power_user_id = -3
    api_burst_id = -4

    def random_timestamp(hours):
        day = rng.randrange(20)
        hour = rng.choice(hours)
        second = rng.randrange(3600)
        return start + timedelta(days=day, hours=hour, seconds=second)

    commands = [
        (script_id, "/now", start + timedelta(minutes=15 * tick)) for tick in range(900)
    ]
    commands += [
        (screen_id, rng.choice("aaab"), random_timestamp(range(7, 21)))
        for _ in range(3000)
    ]
    commands += [
        (power_user_id, rng.choice("abcdef"), random_timestamp([8, 20]))
        for _ in range(900)
    ]
    for _ in range(2000):
        commands.append(
            (rng.randrange(200), rng.choice("abcdef"), random_timestamp(range(24)))
        )
    period_by_id = {-period - 10: period for period in (1, 60, 97, 420)}
    for tg_id, period in period_by_id.items():
        offsets = [period * (tick + rng.uniform(-0.03, 0.03)) for tick in range(200)]
        commands += [
            (tg_id, rng.choice("abc"), start + timedelta(seconds=t)) for t in offsets
        ]
    commands += [(api_burst_id, "call", random_timestamp([9])) for _ in range(500)]
    scores = compute_automation_scores(make_command_feeds(spark, commands))
    flagged = scores.filter("is_automated").select("tg_id", "verdict")
    expected_scripts = dict.fromkeys([script_id, api_burst_id, *period_by_id], "script")
    assert dict(flagged.collect()) == expected_scripts | {screen_id: "shared screen"}


def test_web_script_detection_precision_and_recall_against_moderator_labels(
    spark, sample
):
    reviewed = queries.review_web_accounts(spark, sample.folder).dropna(
        subset="reviewed_as"
    )
    rows = reviewed.collect()
    is_true_positive = [
        row.reviewed_as == "script" for row in rows if row.verdict == "script"
    ]
    assert np.mean(is_true_positive) > 0.85
    assert sum(is_true_positive) > 0.7 * sum(
        row.reviewed_as == "script" for row in rows
    )


def test_regression_raises_when_not_converged(spark, sample, monkeypatch):
    monkeypatch.setattr("termhouse.learning.inactivity._MOST_STEPS", 1)
    with pytest.raises(ArithmeticError, match="converge"):
        queries.predict_inactive_users(spark, sample.folder)


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (queries.predict_inactive_users, 0),
        (queries.forecast_hourly_load, 336),
        (queries.segment_users, 0),
        (queries.predict_lesson_type, 0),
        (queries.detect_automated_accounts, 0),
    ],
)
def test_models_handle_empty_input(spark, no_rows, query, rows):
    assert len(query(spark, no_rows.folder).collect()) == rows
