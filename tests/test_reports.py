"""Boundary tests for each report, with expected results computed by hand for Wednesday 2025-04-02."""

from datetime import date, datetime, timedelta

import pytest

from termhouse.operational.records import CleanFeeds
from termhouse.reports.publishing import REPORTS
from termhouse.settings import RunSettings
from tests.campus import ROWS
from tests.support import frame

RUN_DATE = date(2025, 4, 2)
MONTH_AGO = datetime(2025, 3, 3)
WEEK_AGO = datetime(2025, 3, 26)
TOMORROW = datetime(2025, 4, 3, 9)
INSTANT = timedelta(microseconds=1)

USERS = [
    (1, "A", False, MONTH_AGO - INSTANT),
    (2, "A", False, MONTH_AGO),
    (3, "No Group", False, None),
    *[(account, None, False, TOMORROW) for account in range(4, 14)],
]
ACTIONS = [
    (1, "COMMAND", "/a", MONTH_AGO - INSTANT),
    (2, "COMMAND", "/a", WEEK_AGO - INSTANT),
    (3, "COMMAND", "/a", WEEK_AGO),
    (3, "COMMAND", "/b", WEEK_AGO),
    (3, "COMMAND", "/a", TOMORROW),
    (4, "COMMAND", None, TOMORROW),
    (99, "COMMAND", "/a", TOMORROW),
    *[(account, "API_CALL", "find", MONTH_AGO) for account in range(5, 14)],
]
LESSONS = [
    ("A", "Art", "LECTURE", None, None, 1, date(2025, 3, 30)),
    ("A", "Art", "LECTURE", None, None, 1, date(2025, 3, 31)),
    ("A", "Art", "EXAM", "Main", "2", 2, RUN_DATE),
    ("unknown", "Art", "LAB", "Main", "1", 3, RUN_DATE),
    ("A", "Art", "LAB", "Main", "2", 3, date(2025, 4, 6)),
    ("A", "Art", "PRACTICE", None, None, 1, date(2025, 4, 7)),
]
EXPECTED = {
    "daily_active_users": [
        (date(2025, 4, 3), 2),
        (date(2025, 3, 26), 1),
        (date(2025, 3, 25), 1),
        (date(2025, 3, 3), 9),
    ],
    "weekly_active_users": [(2,)],
    "monthly_active_users": [(12,)],
    "top_users": [
        (3, "No Group", 2, 2),
        (2, "A", 1, 1),
        *[(n, None, 1, 1) for n in range(4, 12)],
    ],
    "command_usage": [("/a", 2, 1), (None, 1, 1)],
    "commands_by_hour": [(0, "/a", 1), (9, None, 1), (9, "/a", 1)],
    "group_week_load": [("A", 3, 1, 0, 1)],
    "free_rooms": [("Two", "2", "Main", 1, None, "GYM")],
    "daily_registrations": [
        (date(2025, 4, 3), 10),
        (RUN_DATE, 1),
        (date(2025, 3, 3), 1),
    ],
    "group_sizes": [("No Group", 10), ("A", 2), ("No Group", 1)],
}


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.name)
def test_report_handles_boundary_values(spark, report):
    actions = [(*action, None, RUN_DATE) for action in ACTIONS]
    rows_by_table = ROWS | {
        "raw_users": USERS,
        "raw_lessons": LESSONS,
        "raw_actions": actions,
    }
    inputs = {name: frame(spark, name, rows) for name, rows in rows_by_table.items()}
    feeds = CleanFeeds(inputs, RunSettings(RUN_DATE))
    assert report.build(feeds, RUN_DATE).collect() == EXPECTED[report.name]
