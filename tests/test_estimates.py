"""Tests that sketch estimates stay within their documented error bounds."""

from collections import defaultdict

from termhouse.analytics import queries
from termhouse.analytics.estimates import find_heavy_hitters

EXACT_USER_COUNTS_SQL = """
SELECT kind, min(start)::DATE, count(DISTINCT tg_id)
FROM (
    SELECT tg_id, kind, date_trunc(replace(kind, 'all', 'day'), action_ts) AS start
    FROM (SELECT *, unnest(['day', 'week', 'month', 'all']) AS kind FROM load_actions)
)
GROUP BY kind, if(kind = 'all', NULL, start)
"""


def test_active_user_estimates_are_within_five_percent(spark, tables):
    exact = {
        row[:2]: row[2] for row in tables.ask(EXACT_USER_COUNTS_SQL, "load_actions")
    }
    rows = queries.approx_active_users(spark, tables.folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact)
    for row in rows:
        assert abs(row.active_users - exact[row[:2]]) <= max(2, 0.05 * exact[row[:2]])


def test_session_percentile_rank_error_is_within_half_a_percent(spark, tables):
    durations = defaultdict(list)
    for start, end in tables.ask(
        "SELECT started_at, ended_at FROM user_sessions", "user_sessions"
    ):
        durations[start.date().replace(day=1)].append(
            int((end - start).total_seconds())
        )
    rows = queries.approx_session_quantiles(spark, tables.folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (m, p) for m in durations for p in (50, 90, 99)
    )
    for month, percentile, session_count, duration in rows:
        assert session_count == len(durations[month]) and duration in durations[month]
        upper_rank = (
            100 * sum(other <= duration for other in durations[month]) / session_count
        )
        lower_rank = (
            100 * sum(other < duration for other in durations[month]) / session_count
        )
        assert lower_rank - 0.5 <= percentile <= upper_rank + 0.5


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    total = 300_000
    account_sql = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 300 = 1 THEN -2 WHEN id % 1200 = 2 THEN -3"
    actions = spark.range(total).selectExpr(f"{account_sql} ELSE id END AS tg_id")
    estimates = dict(find_heavy_hitters(actions).collect())
    assert set(estimates) == {-1, -2}
    assert abs(estimates[-1] - total / 3) <= total / 1000
    assert abs(estimates[-2] - total / 300) <= total / 1000


def test_heavy_hitters_on_sample_and_empty_tables(spark, tables, no_rows):
    sql = (
        "SELECT tg_id, count(*) FROM raw_actions WHERE tg_id IS NOT NULL GROUP BY tg_id"
    )
    exact = dict(tables.ask(sql))
    max_error = sum(exact.values()) / 1000
    estimates = dict(queries.approx_heavy_users(spark, tables.folder).collect())
    assert {
        account for account, count in exact.items() if count >= 2 * max_error
    } <= set(estimates)
    assert all(
        exact[key] >= max_error >= abs(count - exact[key])
        for key, count in estimates.items()
    )
    assert queries.approx_heavy_users(spark, no_rows.folder).isEmpty()
