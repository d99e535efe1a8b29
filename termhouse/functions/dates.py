"""Date and ``timestamp_ntz`` helpers, all independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    datediff,
    expr,
    floor,
    lit,
    make_date,
    make_dt_interval,
    month,
    sequence,
    trunc,
    when,
    year,
)

from termhouse.functions.columns import (
    ColumnOrName,
    as_column,
    matches_fully,
    integer_divide,
)

DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
TIMESTAMP_PATTERN = rf"{DATE_PATTERN} {TIME_PATTERN}(?:\.[0-9]{{1,6}})?"

_EPOCH_MONDAY = date(1970, 1, 5)


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day`` as a ``timestamp_ntz``."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def seconds_interval(seconds: int) -> Column:
    """Return a day-time interval of the given number of seconds."""
    return make_dt_interval(secs=lit(seconds))


def parse_date_strict(text: ColumnOrName) -> Column:
    """Parse ``text`` strictly as ``yyyy-MM-dd``, returning null if it is invalid."""
    return when(matches_fully(text, DATE_PATTERN), as_column(text).try_cast("date"))


def date_key(day: ColumnOrName) -> Column:
    """Convert a date to an integer ``yyyymmdd`` key."""
    return year(day) * 10000 + month(day) * 100 + F.day(day)


def date_from_key(key: ColumnOrName) -> Column:
    """Convert an integer ``yyyymmdd`` key to a date."""
    key = as_column(key)
    return make_date(
        integer_divide(key, 10000), integer_divide(key, 100) % 100, key % 100
    )


def week_start(day: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return trunc(day, "week")


def week_number(day: ColumnOrName) -> Column:
    """Return the week index of a date or timestamp, counted from Monday 1970-01-05."""
    return floor(datediff(day, lit(_EPOCH_MONDAY)) / 7).cast("int")


def monday_of_week(week_index: ColumnOrName) -> Column:
    """Return the Monday of the week with the given ``week_number``."""
    return date_add(lit(_EPOCH_MONDAY), as_column(week_index) * 7)


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(day, "month")


def date_series(start: date, end: date, unit: str = "DAY") -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, one DAY, WEEK or MONTH apart."""
    return sequence(lit(start), lit(end), expr(f"INTERVAL 1 {unit}"))


def at_time(day: ColumnOrName, time_of_day: ColumnOrName) -> Column:
    """Combine a date and an ``HH:mm:ss`` time into a ``timestamp_ntz``."""
    since_midnight = as_column(time_of_day).cast("interval hour to second")
    return as_column(day).cast("timestamp_ntz") + since_midnight


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of microseconds from ``start`` to ``end``.

    Uses subtraction because ``timestampdiff`` shifts times in a DST gap of the session time zone.
    """
    return integer_divide(
        as_column(end) - as_column(start), expr("INTERVAL 1 MICROSECOND")
    )


def rounded_minutes(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of minutes between two timestamps, rounded half up."""
    return integer_divide(micros_between(start, end) + 30_000_000, 60_000_000).cast(
        "int"
    )


def time_bucket(timestamp: ColumnOrName, window_seconds: int) -> Column:
    """Return the index of the tumbling window of ``window_seconds`` that contains ``timestamp``."""
    return integer_divide(
        as_column(timestamp) - start_of_day(date.min), seconds_interval(window_seconds)
    )


def get_week_start(day: date) -> date:
    """Return the Monday of the week containing a Python date."""
    return day - timedelta(days=day.weekday())


def is_same_week(day: ColumnOrName, reference_date: date) -> Column:
    """Check whether ``day`` is in the same Monday-to-Sunday week as ``reference_date``."""
    monday = get_week_start(reference_date)
    return as_column(day).between(monday, monday + timedelta(days=6))
