"""Build the six dimension tables. Only new members are inserted, so surrogate keys stay stable."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_format,
    dayofmonth,
    dayofyear,
    equal_null,
    lit,
    month,
    quarter,
    regexp_substr,
    rpad,
    to_date,
    weekday,
    weekofyear,
    year,
)

from termhouse.functions.dates import date_key, date_series
from termhouse.model.operational import (
    AUDITORIUMS,
    GROUPS,
    LESSON_TIME,
    SUBJECTS,
    USERS,
)
from termhouse.model.table import Table
from termhouse.model.warehouse import (
    DIM_AUDITORIUM,
    DIM_DATE,
    DIM_GROUP,
    DIM_LESSON_TIME,
    DIM_SUBJECT,
    DIM_USER,
    DIMENSIONS,
)
from termhouse.operators.integrity import TableReader
from termhouse.operators.joins import lookup
from termhouse.session import run_concurrently
from termhouse.settings import RunSettings
from termhouse.sources.merges import filter_new_rows, upsert, union_with_stored
from termhouse.sources.store import Snapshot, Transaction

SOURCE_BY_DIMENSION = {
    DIM_GROUP: GROUPS,
    DIM_SUBJECT: SUBJECTS,
    DIM_AUDITORIUM: AUDITORIUMS,
    DIM_LESSON_TIME: LESSON_TIME,
    DIM_USER: USERS,
}
GROUPS_WITHOUT_YEAR = Table(
    "groups_without_year", {"group_id": "bigint", "group_name": "string"}
)

_OPERATIONAL_ID_COLUMNS = {
    DIM_GROUP: "group_id",
    DIM_SUBJECT: "subject_id",
    DIM_AUDITORIUM: "auditorium_id",
    DIM_USER: "user_id",
}
_FIRST_AUTUMN_MONTH = 9
# Day and month names are right-padded with spaces to the length of the longest name.
_NAME_WIDTH = 9


def build_dimensions(
    tx: Transaction,
    settings: RunSettings,
    dimensions: Collection[Table] = DIMENSIONS,
    read: TableReader | None = None,
) -> None:
    """Insert new dimension members from the stored operational tables, or from ``read`` if given.

    Members are matched on natural key, so surrogate keys stay stable when a refresh reassigns
    operational IDs. Those IDs are updated, or set to null for members no longer in the source.
    Groups without a year prefix are still loaded and are reported in ``groups_without_year``.
    """
    snapshot = tx.frozen()
    read = read or snapshot.read

    def build_dimension(dimension: Table) -> None:
        if dimension in _OPERATIONAL_ID_COLUMNS and snapshot.parts(dimension):
            upsert(tx, dimension, _get_renumbered_members(snapshot, dimension, read))
        tx.append(dimension, _get_new_members(snapshot, dimension, read, settings))

    def write_groups_without_year() -> None:
        groups = read(GROUPS).filter(_parse_enrollment_year("name").isNull())
        tx.replace(GROUPS_WITHOUT_YEAR, groups.toDF(*GROUPS_WITHOUT_YEAR.columns))

    jobs = [
        partial(build_dimension, dimension)
        for dimension in DIMENSIONS
        if dimension in dimensions
    ]
    run_concurrently(
        tx.spark,
        [*jobs, write_groups_without_year] if DIM_GROUP in dimensions else jobs,
    )


def _get_renumbered_members(
    snapshot: Snapshot, dimension: Table, read: TableReader
) -> DataFrame:
    """Return existing members whose operational ID has changed, updated with the current ID."""
    source = SOURCE_BY_DIMENSION[dimension]
    id_column = _OPERATIONAL_ID_COLUMNS[dimension]
    natural_key = dimension.key[: len(source.key)]
    source_ids = read(source).select(*source.key, "id").toDF(*natural_key, "id")
    members = lookup(
        snapshot.read(dimension), source_ids, natural_key, "left", nulls_match=True
    )
    return members.filter(~equal_null(id_column, "id")).withColumn(id_column, col("id"))


def _get_new_members(
    snapshot: Snapshot, dimension: Table, read: TableReader, settings: RunSettings
) -> DataFrame:
    if dimension is DIM_DATE:
        series = date_series(settings.calendar_start, settings.calendar_end)
        days = snapshot.spark.tvf.explode(series).toDF("full_date")
        return filter_new_rows(snapshot, DIM_DATE, with_date_attributes(days))

    members = read(SOURCE_BY_DIMENSION[dimension])
    if dimension is DIM_GROUP:
        members = _build_initial_group_versions(members, settings.run_date)
    elif dimension is DIM_USER:
        groups = union_with_stored(
            snapshot, DIM_GROUP, _get_new_members(snapshot, DIM_GROUP, read, settings)
        )
        members = _build_initial_user_versions(members, groups)
    else:
        members = members.toDF(
            *[name for name in dimension.columns if name != dimension.serial]
        )
    # Operational IDs are unique and positive, so offsetting past existing keys avoids collisions.
    surrogate_key = col(members.columns[0]) + (snapshot.next_id(dimension) - 1)
    return filter_new_rows(snapshot, dimension, members).withColumn(
        dimension.serial, surrogate_key
    )


def with_date_attributes(days: DataFrame) -> DataFrame:
    """Derive date attributes from ``full_date``: ISO weeks and weekdays, but calendar ``year``."""
    day = col("full_date")
    return days.select(
        date_key(day).alias("date_key"),
        day,
        (weekday(day) + 1).alias("day_of_week"),
        rpad(date_format(day, "EEEE"), _NAME_WIDTH, " ").alias("day_name"),
        dayofmonth(day).alias("day_of_month"),
        dayofyear(day).alias("day_of_year"),
        weekofyear(day).alias("week_of_year"),
        month(day).alias("month"),
        rpad(date_format(day, "MMMM"), _NAME_WIDTH, " ").alias("month_name"),
        quarter(day).alias("quarter"),
        year(day).alias("year"),
        (weekday(day) >= 5).alias("is_weekend"),
    )


def current_version_columns(valid_from: Column) -> list[Column]:
    """Return the SCD Type 2 validity columns for a current version."""
    return [
        valid_from.alias("valid_from"),
        lit(None).cast("date").alias("valid_to"),
        lit(True).alias("is_current"),
    ]


def _parse_enrollment_year(name: str) -> Column:
    """Parse the enrollment year from a group name's two-digit prefix, or null if it has none."""
    return 2000 + regexp_substr(name, lit("^[0-9]{2}")).cast("int")


def _build_initial_group_versions(groups: DataFrame, run_date: date) -> DataFrame:
    enrollment_year = _parse_enrollment_year("name")
    autumn_offset = int(run_date.month >= _FIRST_AUTUMN_MONTH)
    return groups.select(
        col("id").alias("group_id"),
        col("name").alias("group_name"),
        enrollment_year.alias("enrollment_year"),
        (2 * (run_date.year - enrollment_year) + autumn_offset).alias(
            "current_semester"
        ),
        *current_version_columns(lit(run_date)),
    )


def _build_initial_user_versions(users: DataFrame, groups: DataFrame) -> DataFrame:
    group_keys = groups.filter("is_current").select("group_name", "group_key")
    return lookup(users, group_keys, ["group_name"], "left").select(
        col("id").alias("user_id"),
        "tg_id",
        lit(1).alias("version_no"),
        "group_key",
        "is_admin",
        *current_version_columns(to_date("created_at")),
    )


def get_group_keys(snapshot: Snapshot) -> DataFrame:
    """Return the current ``group_key`` for each ``group_name``."""
    return (
        snapshot.read(DIM_GROUP).filter("is_current").select("group_key", "group_name")
    )


def with_group_names(snapshot: Snapshot, df: DataFrame) -> DataFrame:
    """Replace ``group_key`` with ``group_name``, preserving column order."""
    joined = lookup(df, get_group_keys(snapshot), ["group_key"], "left")
    return joined.select(*["group_name" if c == "group_key" else c for c in df.columns])


def with_account_ids(snapshot: Snapshot, df: DataFrame) -> DataFrame:
    """Add ``tg_id`` by joining on ``user_key``, matching both current and expired versions."""
    return lookup(
        df, snapshot.read(DIM_USER).select("user_key", "tg_id"), ["user_key"], "left"
    )


def get_current_users(snapshot: Snapshot) -> DataFrame:
    """Return the current ``user_key`` and ``group_key`` for each ``tg_id``."""
    return (
        snapshot.read(DIM_USER)
        .filter("is_current")
        .select("tg_id", "user_key", "group_key")
    )
