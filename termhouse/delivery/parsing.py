"""Validate and cast CSV lines. Lines are parsed independently, so a bad one never affects another."""

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    get,
    lit,
    nullif,
    posexplode_outer,
    size,
    when,
)

from termhouse.functions.columns import first_match
from termhouse.functions.csv_text import (
    fault,
    is_fully_parsed,
    split_record,
    try_cast_field,
    unquote,
)
from termhouse.model.feeds import FEEDS, Feed

_TEXT_COLUMNS = [
    f"text_{field_no}"
    for field_no in range(1, 1 + max(len(feed.fields) for feed in FEEDS))
]


def by_feed(value_fn: Callable[[Feed], object]) -> Column:
    """Build a CASE expression mapping each ``feed`` to ``value_fn(feed)``, or null if unknown."""
    return first_match((col("feed") == feed.name, value_fn(feed)) for feed in FEEDS)


def _validate_fields(feed: Feed) -> Column:
    return array(lit(None), *map(fault, map(col, _TEXT_COLUMNS), feed.fields))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the data lines of all feeds in one pass, adding text columns and validation errors.

    ``faults`` holds an error reason or null for the line's structure, followed by one per field.
    """
    line, fields = col("line_text"), col("fields")
    expected_field_count = by_feed(lambda feed: len(feed.fields))
    is_well_formed = (size(fields) == expected_field_count) & is_fully_parsed(
        fields, line
    )
    text_columns = {
        name: unquote(get(fields, index)) for index, name in enumerate(_TEXT_COLUMNS)
    }
    errors = when(is_well_formed, by_feed(_validate_fields)).otherwise(lit(["shape"]))
    return (
        lines.filter("line_no > 1")
        .withColumn("fields", split_record(line))
        .withColumns(text_columns)
        .withColumn("faults", errors)
        .drop("fields")
    )


def explode_errors(parsed_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per error, with ``field_no`` (0 for a malformed line) and ``reason``."""
    # posexplode_outer keeps Spark from parsing each line a second time to test for an empty array.
    exploded_df = parsed_df.select(
        *columns, posexplode_outer("faults").alias("field_no", "reason")
    )
    return exploded_df.filter("reason IS NOT NULL")


def with_rejection_reasons(parsed_df: DataFrame) -> DataFrame:
    """Replace ``faults`` with ``reasons``, a comma-separated string that is null for valid lines."""
    reasons = nullif(concat_ws(", ", "faults"), lit(""))
    return parsed_df.withColumn("reasons", reasons).drop("faults")


def cast_feed_fields(feed: Feed) -> dict[str, Column]:
    """Return the cast expressions for a feed's valid parsed lines, keyed by field name."""
    return {
        field.name: try_cast_field(col(column), field)
        for column, field in zip(_TEXT_COLUMNS, feed.fields)
    }


def to_typed_rows(valid_df: DataFrame) -> DataFrame:
    """Cast valid parsed lines to the combined schema of all feeds, with nulls for absent fields."""
    cases = defaultdict(list)
    for feed in FEEDS:
        matches_feed = col("feed") == feed.name
        for name, value in cast_feed_fields(feed).items():
            cases[name].append((matches_feed, value))
    return valid_df.select(
        "feed", *[first_match(cases[name]).alias(name) for name in cases]
    )
