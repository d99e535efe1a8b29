"""Read input tables from Parquet or full CSV exports and validate their schemas."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

from termhouse.functions.csv_text import try_cast_field
from termhouse.model.feeds import FEEDS, LOAD_TIME, Feed, Field
from termhouse.settings import RunSettings
from termhouse.sources.csv_files import read_csv

INPUT_SCHEMAS = {feed.table: feed.schema for feed in FEEDS} | {
    "group_changes": "seq bigint, tg_id bigint, new_group_name string, change_date date",
    "user_signups": "tg_id bigint, group_name string",
    "delete_requests": (
        "request_id bigint, entity string, tg_id bigint, entity_name string,"
        " building string, auditorium_number string, lesson_number int"
    ),
    "feed_lines": "line_id bigint, file_name string, feed string, line_no int, line_text string",
    "web_actions": "tg_id bigint, action_type string, command_name string, action_ts timestamp_ntz",
    "account_reviews": "review_id bigint, tg_id bigint, verdict string, review_date date",
}

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_GZIP_WRITE_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 500_000}


class SchemaMismatchError(ValueError):
    """Raised when input data does not match its feed's declared schema."""


class Inputs(Protocol):
    """Input tables keyed by name. A plain dict of DataFrames satisfies this protocol."""

    def __getitem__(self, name: str) -> DataFrame: ...


class ParquetInputs:
    """A directory with one ``<name>.parquet`` per input table.

    Tables are read with their declared schemas. With ``inspect``, schemas are inferred from the
    files instead, at the cost of one small job each, so that ``conform_to_feed`` can validate them.
    """

    def __init__(self, spark: SparkSession, folder: str, inspect: bool = False) -> None:
        self._spark = spark
        self._folder = folder
        self._inspect = inspect

    def __getitem__(self, name: str) -> DataFrame:
        reader = (
            self._spark.read
            if self._inspect
            else self._spark.read.schema(INPUT_SCHEMAS[name])
        )
        return reader.parquet(f"{self._folder}/{name}.parquet")


class CsvInputs:
    """Full CSV exports, with one file or directory per feed.

    ``location`` is either a mapping of feed names to paths or a directory containing ``slots.csv``,
    ``rooms.csv`` and so on. Fields are mapped by position, multiline values are supported, and
    large files are split across tasks. A malformed record or value fails the job that reads it;
    use :mod:`termhouse.delivery` for untrusted input.
    """

    def __init__(self, spark: SparkSession, location: str | Mapping[str, str]) -> None:
        self._spark = spark
        self._paths = export_paths(location) if isinstance(location, str) else location
        self._read: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._read:
            self._read[name] = self._typed_rows(
                {feed.table: feed for feed in FEEDS}[name]
            )
        return self._read[name]

    def _typed_rows(self, feed: Feed) -> DataFrame:
        path = self._paths[feed.name]
        num_columns = len(
            self._spark.read.options(**_CSV_DIALECT, multiLine=True).csv(path).columns
        )
        if not len(feed.fields) <= num_columns <= len(feed.all_fields):
            raise SchemaMismatchError(
                f"{path} has {num_columns} fields; expected {feed.schema}"
            )
        fields = feed.all_fields[:num_columns]
        df = read_csv(self._spark, path, [field.name for field in fields])
        fields_to_cast = [field for field in fields if field.spark_type != "string"]
        return df.withColumns(
            {field.name: _cast_or_raise(feed, field) for field in fields_to_cast}
        )


def export_paths(folder: str) -> dict[str, str]:
    """Return the default CSV path of each feed in an export directory."""
    return {feed.name: f"{folder}/{feed.name}.csv" for feed in FEEDS}


def _cast_or_raise(feed: Feed, field: Field) -> Column:
    text = col(field.name)
    error_message = concat(lit(f"{feed.name}.{field.name} is no {field.kind}: "), text)
    return when(
        text.isNotNull(),
        coalesce(try_cast_field(text, field), raise_error(error_message)),
    )


def export_csv(rows: DataFrame, feed: Feed, folder: str, gzip: bool = False) -> None:
    """Write a raw table as CSV that round-trips losslessly through ``CsvInputs``.

    Gzip files are not splittable, so with ``gzip`` a large table is written as many smaller files.
    """
    columns = [field.name for field in feed.all_fields if field.name in rows.columns]
    string_df = rows.select(*[col(name).cast("string") for name in columns])
    options = _CSV_DIALECT | _GZIP_WRITE_OPTIONS if gzip else _CSV_DIALECT
    string_df.write.options(**options).csv(export_paths(folder)[feed.name])


def conform_to_feed(rows: DataFrame, feed: Feed, settings: RunSettings) -> DataFrame:
    """Validate ``rows`` against the feed's schema and add missing columns that have defaults."""
    actual_types = dict(rows.dtypes)
    defaults = {}
    for field in feed.all_fields:
        actual_type = actual_types.get(field.name)
        if actual_type is None and field.default is not None:
            value = (
                settings.load_time if field.default is LOAD_TIME else lit(field.default)
            )
            defaults[field.name] = value.cast(field.spark_type)
        elif actual_type != field.spark_type:
            raise SchemaMismatchError(
                f"{feed.table}.{field.name} must be {field.spark_type} but is {actual_type or 'missing'}"
            )
    return rows.withColumns(defaults) if defaults else rows
