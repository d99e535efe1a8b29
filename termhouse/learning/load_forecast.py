"""Forecast a week of hourly load as the weekly volume times each hour's seasonal share."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    make_dt_interval,
    pmod,
    try_divide,
    when,
    zeroifnull,
)

from termhouse.functions.columns import integer_divide
from termhouse.functions.dates import start_of_day
from termhouse.operational.records import Records

LOAD_TYPES = ("COMMAND", "API_CALL")

_WEEK_HOURS = 168
# Weekly exponential decay factors: volume changes quickly, while seasonality changes slowly.
_VOLUME_DECAY = 0.3
_SEASONALITY_DECAY = 0.9
# Shrinkage of each hour's share towards (day-of-week share) * (hour-of-day share).
_SMOOTHING = 0.7


def forecast_week(records: Records, start_date: date) -> DataFrame:
    """Forecast the load per hour and action type for the seven days from ``start_date``.

    Only earlier actions are used for training. ``actual`` and ``last_week`` are included for
    evaluating ``forecast``. Seasonality is weighted towards past weeks of similar volume, so that
    holidays do not distort the term-time pattern.
    """
    # The first aggregation leaves one row per hour and action type, regardless of input size.
    seasonality_df = _compute_weekly_seasonality(
        _with_volume(_count_hourly_actions(records, start_date))
    )
    hour, share = col("hour"), col("share")
    day_of_week_share = F.sum(share).over(
        Window.partitionBy("action_type", integer_divide(hour, 24))
    )
    hour_of_day_share = F.sum(share).over(Window.partitionBy("action_type", hour % 24))
    smoothed_share = share + _SMOOTHING * (
        day_of_week_share * hour_of_day_share - share
    )
    return seasonality_df.select(
        (start_of_day(start_date) + make_dt_interval(hours=hour)).alias("hour_start"),
        "action_type",
        "actual",
        "last_week",
        zeroifnull(col("volume") * smoothed_share).alias("forecast"),
    )


def _count_hourly_actions(records: Records, start_date: date) -> DataFrame:
    """Count actions by type, ``weeks_ago`` and ``hour`` of the week, zero-filling week 0."""
    day_offset = datediff("action_ts", lit(start_date)).cast("bigint")
    actions_df = (
        records.actions()
        .filter(col("action_type").isin(*LOAD_TYPES))
        .filter(col("action_ts") < start_of_day(start_date + timedelta(days=7)))
        .select("action_type", (24 * day_offset + F.hour("action_ts")).alias("offset"))
        .withColumn("actions", lit(1))
    )
    hour_spine_df = actions_df.sparkSession.range(_WEEK_HOURS, numPartitions=1).select(
        explode(lit(list(LOAD_TYPES))), "id", lit(0)
    )
    weeks_ago = -floor(col("offset") / _WEEK_HOURS)
    hour = pmod("offset", _WEEK_HOURS).cast("int")
    return (
        actions_df.union(hour_spine_df)
        .groupBy("action_type", weeks_ago.alias("weeks_ago"), hour.alias("hour"))
        .agg(F.sum("actions").alias("actions"))
    )


def _with_volume(counts_df: DataFrame) -> DataFrame:
    """Add the counts before week 0 (``seen``), their weekly ``total`` and the forecast ``volume``."""
    type_window = Window.partitionBy("action_type")
    weight = F.pow(_VOLUME_DECAY, "weeks_ago") * col("seen")
    weighted_total = F.sum(weight * col("total")).over(type_window)
    return (
        counts_df.withColumn(
            "seen", when(col("weeks_ago") > 0, col("actions")).otherwise(0)
        )
        .withColumn(
            "total", F.sum("seen").over(Window.partitionBy("action_type", "weeks_ago"))
        )
        .withColumn(
            "volume", try_divide(weighted_total, F.sum(weight).over(type_window))
        )
    )


def _compute_weekly_seasonality(history_df: DataFrame) -> DataFrame:
    """Compute the ``share`` of weekly volume for each action type and ``hour`` of the week."""
    weeks_ago = col("weeks_ago")
    actions = col("actions")
    volume_similarity = (
        try_divide(least("total", "volume"), greatest("total", "volume")) ** 2
    )
    weighted_count = (
        F.pow(_SEASONALITY_DECAY, weeks_ago) * volume_similarity * col("seen")
    )
    weighted_total = F.sum("mass").over(Window.partitionBy("action_type"))
    return (
        history_df.groupBy("action_type", "hour")
        .agg(
            F.sum(when(weeks_ago == 0, actions).otherwise(0)).alias("actual"),
            F.sum(when(weeks_ago == 1, actions).otherwise(0)).alias("last_week"),
            F.max("volume").alias("volume"),
            zeroifnull(F.sum(weighted_count)).alias("mass"),
        )
        .withColumn("share", try_divide("mass", weighted_total))
    )
