"""Skew-resistant operations on each key's time-ordered events.

A window partitioned only by key would sort all of a hot key's events in one task. Here windows run
within short time buckets, and only one or two rows per bucket reach the window over the whole key.
Both stages are bounded by the time range rather than by the key's event count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    lead,
    row_number,
    struct,
    when,
)

from termhouse.functions.dates import seconds_interval, time_bucket
from termhouse.operators.grouping import union_all


def with_next_event(
    events: DataFrame,
    key: str,
    time_col: str,
    columns: Sequence[str],
    stretch_seconds: int = 600,
) -> DataFrame:
    """Add a ``next`` struct with the timestamp and ``columns`` of the key's next event.

    ``next`` is null for the last event. Timestamps must be unique within a key.
    """
    next_event = lead(struct(time_col, *columns))
    bucket_window = Window.partitionBy("_stretch", key).orderBy(time_col)
    bucketed_df = events.withColumn(
        "_stretch", time_bucket(time_col, stretch_seconds)
    ).withColumns(
        {
            "next": next_event.over(bucket_window),
            "_opens": row_number().over(bucket_window) == 1,
        }
    )
    within_bucket_df = bucketed_df.filter("next IS NOT NULL").select(
        *events.columns, "next"
    )
    last_in_bucket_df = (
        bucketed_df.filter("_opens OR next IS NULL")
        .withColumn(
            "_beyond", next_event.over(Window.partitionBy(key).orderBy(time_col))
        )
        .filter("next IS NULL")
        .select(*events.columns, col("_beyond").alias("next"))
    )
    return within_bucket_df.union(last_in_bucket_df)


def join_earliest_response(
    questions: DataFrame, answers: DataFrame, key: str, within_seconds: int
) -> DataFrame:
    """Forward as-of join each (key, ``asked_at``) to the first ``answered_at`` in ``within_seconds``.

    Both bounds are inclusive, one answer can match several questions, and unmatched questions get
    null. Answers near the start of a time bucket are replicated to the previous bucket, which
    avoids a pairwise range join.
    """
    stretch_seconds = max(6 * within_seconds, 1)
    tolerance = seconds_interval(within_seconds)
    asked_at = col("asked_at")
    answered_at = col("answered_at")
    answer_buckets = [
        time_bucket(ts, stretch_seconds)
        for ts in (answered_at, answered_at - tolerance)
    ]
    bucketed_questions = questions.withColumn(
        "_stretch", time_bucket(asked_at, stretch_seconds)
    )
    bucketed_answers = answers.select(
        key,
        answered_at,
        explode(array_distinct(array(*answer_buckets))).alias("_stretch"),
    )
    latest_first = coalesce(asked_at, answered_at).desc()
    lookahead_window = Window.partitionBy("_stretch", key).orderBy(latest_first)
    return (
        union_all([bucketed_questions, bucketed_answers])
        .withColumn("answered_at", F.min(answered_at).over(lookahead_window))
        .filter(asked_at.isNotNull())
        .withColumn(
            "answered_at", when(answered_at <= asked_at + tolerance, answered_at)
        )
        .select(*questions.columns, "answered_at")
    )


def merge_intervals(
    intervals: DataFrame, key: str, gap_seconds: int, count_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's (``started_at``, ``ended_at``) intervals at most ``gap_seconds`` apart.

    ``count_cols`` are summed, and ``span_no`` numbers each key's merged intervals from 1. An event
    is a zero-length interval, and the output can be merged incrementally with later data.

    Intervals that start in the same ``gap_seconds`` bucket always merge. They are pre-aggregated,
    so the window processes at most one row per bucket.
    """
    agg_exprs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *[F.sum(column).alias(column) for column in count_cols],
    ]
    key_window = Window.partitionBy(key).orderBy("stretch")
    previous_max_end = F.max("ended_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = col("started_at") <= previous_max_end + seconds_interval(
        gap_seconds
    )
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        intervals.groupBy(key, time_bucket("started_at", gap_seconds).alias("stretch"))
        .agg(*agg_exprs)
        .withColumn("opens", when(is_within_gap, 0).otherwise(1))
        .withColumn("span_no", F.sum("opens").over(running_window))
        .groupBy(key, "span_no")
        .agg(*agg_exprs)
    )
