"""Approximate metrics from fixed-size sketches that are built per task and then merged."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
)

from termhouse.analytics.activity import visits
from termhouse.functions.columns import integer_divide
from termhouse.functions.dates import micros_between, month_start, week_start
from termhouse.model.table import Table
from termhouse.operational.records import Records
from termhouse.operators.sizing import estimate_num_tasks
from termhouse.sources.merges import upsert
from termhouse.sources.store import Snapshot, TableStore

DAILY_USER_SKETCHES = Table(
    "daily_user_sketches", {"day": "date", "users": "binary"}, key=("day",)
)

# A sketch has 2 ** 14 registers: at most 16 KiB, for a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def store_daily_sketches(
    store: TableStore, records: Records, since: date | None = None
) -> Snapshot:
    """Upsert daily HyperLogLog sketches of active users, recomputing only from ``since`` onward."""
    sketch = hll_sketch_agg("tg_id", _HLL_PRECISION)
    # Above 128 days a task falls back to sort-based aggregation, so scale task count with log size.
    active_days = records.active_days(
        since, estimate_num_tasks(records.action_rows(since))
    )
    sketches = active_days.groupBy("day").agg(sketch.alias("users"))
    with store.transaction() as tx:
        upsert(tx, DAILY_USER_SKETCHES, sketches)
    return store.snapshot()


def estimate_users_by_period(snapshot: Snapshot) -> DataFrame:
    """Estimate daily, weekly, monthly and all-time active users using only the stored sketches."""
    periods = snapshot.read(DAILY_USER_SKETCHES).select(
        "users",
        col("day").alias("date"),
        "day",
        week_start("day").alias("week"),
        month_start("day").alias("month"),
        lit(None).cast("date").alias("all"),
    )
    return (
        periods.unpivot(
            ["users", "date"], ["day", "week", "month", "all"], "period_type", "period"
        )
        .groupBy("period_type", "period")
        .agg(
            coalesce("period", F.min("date")).alias("period_start"),
            hll_sketch_estimate(hll_union_agg("users")).alias("active_users"),
        )
        .drop("period")
    )


def estimate_session_length_percentiles(
    records: Records, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of session length in seconds, grouped by session start month."""
    length_seconds = integer_divide(micros_between("started_at", "ended_at"), 1_000_000)
    length_percentiles = approx_percentile(
        length_seconds, [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
    )
    length_by_percentile = map_from_arrays(lit(list(percentiles)), "lengths")
    return (
        visits(records)
        .groupBy(month_start("started_at").alias("month_start"))
        .agg(count("*").alias("sessions"), length_percentiles.alias("lengths"))
        .select("month_start", explode(length_by_percentile), "sessions")
        .selectExpr(
            "month_start", "key AS percentile", "sessions", "value AS length_seconds"
        )
    )


def find_heavy_hitters(raw_actions: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return accounts with at least ``min_share`` of the log's rows, along with their row counts.

    Map-side aggregation means that even a hot key shuffles only one row per task. Unlike per-task
    sketches, this needs no final merge in a single task.
    """
    counts = raw_actions.filter("tg_id IS NOT NULL").groupBy("tg_id").count()
    total = counts.agg(F.sum("count")).scalar()
    return counts.filter(col("count") / total >= min_share).toDF(
        "tg_id", "estimated_rows"
    )
