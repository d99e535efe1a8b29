"""SCD Type 2 history tables with ``version_no``, ``valid_from``, ``valid_to`` and ``is_current``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    desc,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from termhouse.functions.columns import integer_divide
from termhouse.operators.joins import lookup

# Sentinel end date for open-ended versions, later than any date in the data.
_MAX_END_DATE = "+999999-12-31"


def apply_changes(
    history: DataFrame, changes: DataFrame, key: str, value: str, bucket_size: int
) -> DataFrame:
    """Apply (key, ``seq``, value, ``valid_from``) changes to the history in ``seq`` order.

    Changes to unknown keys and changes that leave the value unchanged are ignored. Any other change
    closes the current version on the previous day and opens a copy of it with the new value. Dates
    are not validated. ``seq`` must be unique within a key.

    To limit skew, each key is split into buckets of ``bucket_size`` consecutive ``seq`` values. A
    window partition holds at most one bucket, or one summary row for each of a key's buckets.
    """
    current = history.filter("is_current")
    # The current version has a null seq, so it sorts first and gets step_no 1.
    events = changes.select(key, "seq", value, "valid_from").unionByName(
        current.select(key, value, "valid_from"), allowMissingColumns=True
    )
    deduplicated = _merge_across_buckets(
        _deduplicate_within_buckets(events, key, value, bucket_size), key, value
    )
    current_attributes = current.drop(value, "valid_from", "valid_to", "is_current")
    versions = lookup(deduplicated, current_attributes, [key]).withColumns(
        {
            "version_no": (col("version_no") + col("step_no") - 1).cast("int"),
            "valid_to": date_sub("next_from", 1),
            "is_current": isnull("next_from"),
        }
    )
    return history.filter("NOT is_current").union(versions.select(*history.columns))


def _deduplicate_within_buckets(
    events: DataFrame, key: str, value: str, bucket_size: int
) -> DataFrame:
    """Drop consecutive duplicate values within each bucket (the ``stretch`` column).

    Adds each remaining event's row number in the bucket as ``place``, and the next event's start
    date as ``next_from``.
    """
    bucket_window = Window.partitionBy(key, "stretch").orderBy("seq")
    # Wrap the value in a struct to distinguish a null value from a missing previous row.
    value_struct = struct(value)
    return (
        events.withColumn("stretch", integer_divide("seq", bucket_size))
        .withColumn(
            "repeats", lag(value_struct).over(bucket_window).eqNullSafe(value_struct)
        )
        .filter("NOT repeats")
        .withColumn("place", row_number().over(bucket_window))
        .withColumn("next_from", lead("valid_from").over(bucket_window))
    )


def _merge_across_buckets(events: DataFrame, key: str, value: str) -> DataFrame:
    """Merge each key's buckets and number its events consecutively as ``step_no``.

    A bucket's first event is dropped if it duplicates the previous bucket's last value. One summary
    row per bucket is used to detect this and to propagate row offsets and dates across buckets.
    """
    summaries = events.groupBy(key, "stretch").agg(
        F.count("*").alias("steps"),
        min_by(struct(value), "place").alias("head"),
        max_by(struct(value), "place").alias("tail"),
        min_by("valid_from", "place").alias("first_from"),
        min_by("next_from", "place").alias("second_from"),
    )
    key_window = Window.partitionBy(key).orderBy("stretch")
    is_duplicate = lag("tail").over(key_window).eqNullSafe(col("head"))
    count, dropped = col("steps"), col("dropped")
    bucket_start = when(dropped == 1, col("second_from")).otherwise(col("first_from"))
    # Sort descending so the frame grows incrementally instead of being rescanned for each row.
    reverse_window = Window.partitionBy(key).orderBy(desc("stretch"))
    later_buckets = reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    bucket_offsets = summaries.withColumn("dropped", is_duplicate.cast("int")).select(
        key,
        "stretch",
        dropped,
        (F.sum(count - dropped).over(key_window) - count).alias("shift"),
        last(bucket_start, ignorenulls=True).over(later_buckets).alias("later_from"),
    )
    return (
        lookup(events, bucket_offsets, [key, "stretch"], nulls_match=True)
        .filter("place > dropped")
        .select(
            key,
            value,
            "valid_from",
            (col("shift") + col("place")).alias("step_no"),
            coalesce("next_from", "later_from").alias("next_from"),
        )
    )


def get_effective_values(history: DataFrame, key: str, value: str) -> DataFrame:
    """Return (key, value, ``valid_from``) rows, each effective until the key's next row.

    Where versions overlap, the highest takes precedence. Since a version ends the day before its
    successor starts, this is the running maximum of ``version_no`` by start date. The result has at
    most one row per key and day.
    """
    running_window = Window.partitionBy(key).orderBy("valid_from")
    return (
        history.groupBy(key, "valid_from")
        .agg(
            F.max("version_no").alias("version_no"),
            max_by(value, "version_no").alias(value),
        )
        .withColumn("highest", F.max("version_no").over(running_window))
        .filter("version_no = highest")
        .select(key, value, "valid_from")
    )


def find_invalid_versions(history: DataFrame, key: str) -> DataFrame:
    """Return versions with inverted or overlapping date ranges, labelled in ``problem``.

    Versions are first aggregated to one row per key and start date to avoid pairwise comparisons.
    """
    start_date = col("valid_from")
    end_date = coalesce("valid_to", lit(_MAX_END_DATE).cast("date"))
    starts = (
        history.filter(end_date >= start_date)
        .groupBy(key, start_date)
        .agg(F.count("*").alias("starting"), F.max(end_date).alias("reach"))
    )
    key_window = Window.partitionBy(key).orderBy(start_date)
    max_previous_end = F.max("reach").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlap_checks = starts.select(
        key,
        start_date,
        ((col("starting") > 1) | (max_previous_end >= start_date)).alias(
            "start_is_shared"
        ),
        lead(start_date).over(key_window).alias("next_start"),
    )
    overlaps = col("start_is_shared") | (col("next_start") <= end_date)
    problem = when(end_date < start_date, "inverted").when(overlaps, "overlap")
    return (
        lookup(history, overlap_checks, [key, "valid_from"], "left")
        .select(*history.columns, problem.alias("problem"))
        .filter("problem IS NOT NULL")
    )
