"""Point-in-time group membership metrics based on the versioned user history."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_distinct,
    date_add,
    datediff,
    equal_null,
    explode,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    to_date,
    when,
)

from termhouse.functions.dates import get_week_start, week_start
from termhouse.operators.grouping import union_all
from termhouse.operators.versions import get_effective_values


def compute_point_in_time_group_activity(
    events: DataFrame, versions: DataFrame
) -> DataFrame:
    """Count weekly actions and active users by each user's group as of the event date.

    ``moved_actions`` counts actions by users whose current group is different. Events are
    pre-aggregated by account and day before the union with group changes, so the window has at
    most two rows per account and day.
    """
    daily_counts = events.groupBy("tg_id", to_date("action_ts").alias("day")).count()
    # Wrap in a struct to distinguish a change to a null group from a row with no change.
    group_changes = get_effective_values(versions, "tg_id", "group_name").select(
        "tg_id", col("valid_from").alias("day"), struct("group_name").alias("joined")
    )
    running_window = Window.partitionBy("tg_id").orderBy("day")
    full_window = running_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_group = last("joined", ignorenulls=True)
    has_changed_group = ~equal_null("at_the_time.group_name", "latest.group_name")
    return (
        union_all([daily_counts, group_changes])
        .withColumns(
            {
                "at_the_time": last_group.over(running_window),
                "latest": last_group.over(full_window),
            }
        )
        .dropna(subset=["count", "latest"])
        .groupBy(week_start("day").alias("week_start"), "at_the_time.group_name")
        .agg(
            F.sum("count").alias("actions"),
            count_distinct("tg_id").alias("active_users"),
            F.sum(when(has_changed_group, col("count")).otherwise(0)).alias(
                "moved_actions"
            ),
        )
    )


def compute_weekly_headcounts(
    versions: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count each group's members, arrivals and departures for every Monday in the date range.

    Memberships are represented as intervals of week indexes. Identical intervals are aggregated
    before being exploded into weeks, which avoids producing one row per user and week.
    """
    first_monday = get_week_start(start_date + timedelta(days=6))
    last_week_index = (end_date - first_monday).days // 7
    week = col("week")
    arrival_week = col("since")
    departure_week = col("gone")

    def count_users_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        _get_membership_intervals(versions, first_monday, last_week_index)
        .groupBy("group_name", arrival_week, departure_week)
        .count()
        .withColumn("week", explode(sequence(arrival_week, departure_week)))
        .filter(week.between(0, last_week_index))
        .groupBy(
            date_add(lit(first_monday), 7 * week).alias("snapshot_date"), "group_name"
        )
        .agg(
            count_users_if(week < departure_week).alias("members"),
            count_users_if(week == arrival_week).alias("arrivals"),
            count_users_if(week == departure_week).alias("departures"),
        )
    )


def _get_membership_intervals(
    versions: DataFrame, first_monday: date, last_week_index: int
) -> DataFrame:
    """Return each group membership as a half-open interval of week indexes, ``[since, gone)``.

    Mondays are indexed from 0 to ``last_week_index``. Week -1 is the baseline for week 0 arrivals.
    """
    weeks_until_start = ceil(datediff("valid_from", lit(first_monday)) / 7).cast("int")
    user_window = Window.partitionBy("tg_id").orderBy("since")
    return (
        get_effective_values(versions, "tg_id", "group_name")
        .groupBy("tg_id", greatest(weeks_until_start, lit(-1)).alias("since"))
        .agg(max_by("group_name", "valid_from").alias("group_name"))
        .filter(col("since") <= last_week_index)
        .withColumn("before", lag("group_name").over(user_window))
        .filter(~equal_null("group_name", "before"))
        .withColumn(
            "gone", lead("since", default=last_week_index + 1).over(user_window)
        )
        .filter("group_name IS NOT NULL")
    )
