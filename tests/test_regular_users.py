"""A user who is active every day adds only a few rows to joins and sorts, and counts stay exact."""

from datetime import date, datetime, timedelta

import pytest

from termhouse import plain_sql
from termhouse.analytics import queries as analytics
from termhouse.operational.records import CleanFeeds
from termhouse.warehouse import queries as warehouse
from tests.support import (
    FORCE_SHUFFLE_CONF,
    to_multiset,
    collect_row_counts,
    session_settings,
    write_tables,
)

# Synthetic activity, in epoch days. Day 20,608 (2026-06-04) starts a 64-day bitmap word, and day
# 20,612 starts a 64-week bitmap word. Account 8 has a rejected user row; account 9 has no user row.
DAYS = {
    1: range(20_544, 20_736),
    2: [20_607],
    3: [20_607, 20_608, 20_611, 20_612],
    4: [20_544, 20_575, 20_607, 20_700, 20_730],
    5: [-445, -444, -65, -64, -1, 0, 3, 4],
    8: [-900, 20_608],
    9: [20_608, 21_000],
    None: [22_000],
}


@pytest.fixture(scope="module")
def regulars(tmp_path_factory):
    epoch_day_end = datetime(1970, 1, 1, 23, 59, 59)
    actions = [
        (
            account,
            action_type,
            None,
            epoch_day_end + timedelta(day),
            None,
            date(2026, 9, 30),
        )
        for account, days in DAYS.items()
        for day in days
        for action_type in ("COMMAND", "COMMAND", "API_CALL")
    ]
    users = [(account, None, False, None) for account in (1, 1, 2, 3, 4, 5, 6)]
    rows = {"raw_actions": actions, "raw_users": [*users, (8, None, None, None)]}
    return write_tables(tmp_path_factory.mktemp("regulars"), rows)


@pytest.fixture
def joined_rows(spark, monkeypatch):
    """Record the input row count of account 1 (active daily) for each join with the users table."""
    counts = []
    original_of_users = CleanFeeds.of_users

    def of_users_spy(feeds, summaries):
        counts.append(summaries.filter("tg_id = 1").count())
        return original_of_users(feeds, summaries)

    monkeypatch.setattr(CleanFeeds, "of_users", of_users_spy)
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        yield counts


def test_cohort_retention_joins_one_row_per_64_weeks(spark, regulars, joined_rows):
    result = analytics.cohort_retention(spark, regulars.folder)
    regulars.assert_matches(result, plain_sql.get_statement("cohort_retention"))
    assert joined_rows == [2]


def test_rolling_active_users_joins_one_row_per_64_days(spark, regulars, joined_rows):
    result = analytics.rolling_active_users(spark, regulars.folder)
    regulars.assert_matches(result, plain_sql.get_statement("rolling_active_users"))
    assert joined_rows == [3]


def test_active_days_are_unpacked_after_join(spark, regulars, joined_rows):
    active_days_df = CleanFeeds.in_folder(spark, regulars.folder).active_days()
    sql = "SELECT DISTINCT tg_id, action_ts::DATE FROM load_actions"
    assert collect_row_counts(active_days_df) == to_multiset(
        regulars.ask(sql, "load_actions")
    )
    assert joined_rows == [3]


def test_dim_date_joins_one_row_per_account(spark, regulars, joined_rows):
    result = warehouse.dim_date(spark, regulars.folder)
    regulars.assert_matches(result, plain_sql.get_statement("dim_date"))
    assert joined_rows == [1]
