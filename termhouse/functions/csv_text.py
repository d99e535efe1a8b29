"""Column expressions to split, validate and cast the fields of an RFC 4180 CSV record."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    substring,
    when,
)

from termhouse.functions.columns import matches_fully
from termhouse.functions.dates import TIME_PATTERN, TIMESTAMP_PATTERN, parse_date_strict
from termhouse.functions.json_text import is_json
from termhouse.model.feeds import Field

# Accepted boolean literals, matched case-insensitively.
TRUE_WORDS = ("true", "t", "yes", "y", "on", "1")
FALSE_WORDS = ("false", "f", "no", "n", "off", "0")

# A comma followed by a quoted or unquoted field, anchored to the end of the previous match.
_NEXT_FIELD_PATTERN = r'\G,("(?:[^"]++|"")*+"|[^",\r\n]*+)'


def split_record(line: Column) -> Column:
    """Split a record into fields, preserving quotes and stopping at the first quoting error."""
    return regexp_extract_all(concat(lit(","), line), lit(_NEXT_FIELD_PATTERN), 1)


def is_fully_parsed(fields: Column, line: Column) -> Column:
    """Check whether ``split_record`` consumed the entire line."""
    return array_join(fields, ",") == line


def unquote(field: Column) -> Column:
    """Unquote and unescape a field, returning null if it is empty and unquoted."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).when(field != "", field)


def try_cast_field(text: Column, field: Field) -> Column:
    """Cast ``text`` to the field's Spark type, returning null if the cast fails."""
    if field.kind == "boolean":
        lowercased = lower(text)
        return when(lowercased.isin(*TRUE_WORDS), True).when(
            lowercased.isin(*FALSE_WORDS), False
        )
    return text if field.spark_type == "string" else text.try_cast(field.spark_type)


def fault(text: Column, field: Field) -> Column:
    """Return the reason ``text`` fails the field's validation, or null if it is valid or null."""

    def is_castable() -> Column:
        return try_cast_field(text, field).isNotNull()

    match field.kind:
        case "text":
            reason = "length"
            is_valid = length(text) <= field.limit
        case "label":
            reason = "label"
            is_valid = text.isin(*field.labels)
        case "int" | "bigint":
            reason = "integer"
            is_valid = matches_fully(text, "[+-]?[0-9]++") & is_castable()
        case "boolean":
            reason, is_valid = "boolean", is_castable()
        case "date":
            reason = "date"
            is_valid = parse_date_strict(text).isNotNull()
        case "time":
            reason = "time"
            is_valid = matches_fully(text, TIME_PATTERN)
        case "timestamp":
            reason = "timestamp"
            is_valid = matches_fully(text, TIMESTAMP_PATTERN) & is_castable()
        case "json":
            reason, is_valid = "json", is_json(text)
        case _:
            raise ValueError(f"unknown kind of field: {field.kind}")
    return when(text.isNotNull() & ~is_valid, reason)
