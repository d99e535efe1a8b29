"""General-purpose column helpers that ``pyspark.sql.functions`` does not provide."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, col, lit, rlike, transform, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. At least one condition is required."""
    return reduce(and_, conditions)


def first_match(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN expression from ordered (condition, value) pairs, defaulting to null."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, when(*first))


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once despite repeated or nested references."""
    return transform(array(value), lambda bound: body(bound))[0]


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division of integers or intervals, truncating towards zero."""
    return call_function("div", dividend, lit(divisor))


def matches_fully(text: ColumnOrName, pattern: str) -> Column:
    """Check whether all of ``text`` matches. Unlike ``$``, the anchor allows no trailing newline."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))
