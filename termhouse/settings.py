"""Date settings for a run. Results never depend on the system clock, so runs are reproducible."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column

from termhouse.functions.columns import ColumnOrName, as_column
from termhouse.functions.dates import start_of_day


@dataclass(frozen=True)
class RunSettings:
    """The logical run date and the date range of the warehouse calendar."""

    run_date: date = date(2026, 9, 23)
    calendar_start: date = date(2026, 5, 1)
    calendar_end: date = date(2026, 9, 30)

    def __post_init__(self) -> None:
        if self.calendar_end < self.calendar_start:
            raise ValueError("the calendar ends before it starts")

    @property
    def load_time(self) -> Column:
        """The timestamp assigned to loaded rows: midnight at the start of the run date."""
        return start_of_day(self.run_date)

    def days_ago(self, days: int) -> date:
        """Return the date ``days`` days before the run date."""
        return self.run_date - timedelta(days=days)

    def in_calendar(self, date_column: ColumnOrName) -> Column:
        """Check whether a date or timestamp column is within the calendar's date range."""
        return (
            as_column(date_column)
            .cast("date")
            .between(self.calendar_start, self.calendar_end)
        )


DEFAULT_RUN = RunSettings()
