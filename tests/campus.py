"""A campus dataset small enough to verify by hand. All accounts and payloads are synthetic."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from termhouse.settings import RunSettings
from tests.support import frame

MONDAY = date(2025, 3, 3)
SETTINGS = RunSettings(MONDAY, date(2025, 3, 1), date(2025, 3, 31))
NEW_YEAR = datetime(2025, 1, 1)

ROWS = {
    "raw_slots": [(slot, f"1{slot}:00:00", f"1{slot}:45:00") for slot in range(1, 8)],
    "raw_rooms": [
        ("One", "1", "Main", 1, 30, "CLASSROOM"),
        ("Two", "2", "Main", 1, None, "GYM"),
    ],
    "raw_users": [
        (1, "23-A", False, NEW_YEAR),
        (2, "23-A", True, NEW_YEAR),
        (3, "24-B", False, NEW_YEAR),
        (4, None, False, None),
        (None, "staff", False, None),
    ],
    "raw_lessons": [
        ("23-A", "Algebra", "LECTURE", "Main", "1", 3, MONDAY),
        ("24-B", "Algebra", "LECTURE", "Main", "1", 3, MONDAY),
        ("23-A", "Algebra", "LAB", None, None, 1, date(2025, 3, 4)),
        ("23-A", "Algebra", "LAB", "Main", "99", 1, date(2025, 3, 4)),
        ("23-A", "Botany", None, "Main", "2", 2, date(2025, 3, 5)),
        ("24-B", "Botany", "SEMINAR", "Main", "2", None, date(2025, 3, 5)),
        ("22-Z", "Botany", "EXAM", "Main", "2", 4, date(2025, 3, 6)),
        ("24-B", "Botany", "EXAM", "Main", "2", 4, date(2025, 4, 1)),
    ],
    "raw_actions": [
        (1, "COMMAND", "/a", datetime(2025, 3, 3, 9), None, MONDAY),
        (1, "COMMAND", "/z", datetime(2025, 3, 3, 9), None, MONDAY),
        (1, "COMMAND", "/b", datetime(2025, 3, 3, 9, 2, 30), "{cut off", MONDAY),
        (
            2,
            "API_CALL",
            "find",
            datetime(2025, 3, 9, 23, 59, 59),
            '{"n": 1}',
            date(2025, 3, 10),
        ),
        (3, "COMMAND", "/a", datetime(2025, 3, 10), None, date(2025, 3, 10)),
        (3, "COMMAND", "/a", datetime(2025, 2, 1), None, date(2025, 3, 10)),
        (3, None, "/a", datetime(2025, 3, 10), None, date(2025, 3, 10)),
        (9, "COMMAND", "/a", datetime(2025, 3, 3, 10), None, MONDAY),
    ],
}


def campus(spark: SparkSession, **extra_rows: list[tuple]) -> dict[str, DataFrame]:
    """Build the five raw feeds, appending any ``extra_rows`` keyed by table name."""
    return {
        name: frame(spark, name, rows + extra_rows.get(name, []))
        for name, rows in ROWS.items()
    }
