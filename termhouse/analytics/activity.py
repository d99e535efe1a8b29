"""User activity metrics: sessions, active users, retention, onboarding and command transitions."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    explode,
    lead,
    least,
    lit,
    sequence,
    to_date,
    try_divide,
    unix_date,
    when,
)

from termhouse.functions.bits import bits_above, lowest_set_bit, explode_bitmap
from termhouse.functions.dates import (
    date_series,
    monday_of_week,
    seconds_interval,
    week_number,
    week_start,
)
from termhouse.model.feeds import EVENT_KEY_BY_TIME
from termhouse.operational.records import Records
from termhouse.operators.grouping import union_all
from termhouse.operators.joins import lookup
from termhouse.operators.sequences import merge_intervals, with_next_event
from termhouse.sources.scratch import checkpoint, materialise

# Inactivity timeout. Only a gap strictly longer than this ends a session.
SESSION_GAP_SECONDS = 30 * 60

# Ordered onboarding steps, mapping each output column to the action type that completes the step.
FUNNEL_STEPS = {
    "registered": "REGISTRATION",
    "chose_group": "GROUP_CHANGE",
    "sent_command": "COMMAND",
    "called_api": "API_CALL",
}


def visits(records: Records) -> DataFrame:
    """Sessionise each user's events by inactivity gap, numbering sessions chronologically."""
    intervals = records.events().select(
        "tg_id",
        col("action_ts").alias("started_at"),
        col("action_ts").alias("ended_at"),
        lit(1).alias("actions"),
        (col("action_type") == "COMMAND").cast("int").alias("commands"),
        (col("action_type") == "API_CALL").cast("int").alias("api_calls"),
    )
    sessions = merge_intervals(
        intervals, "tg_id", SESSION_GAP_SECONDS, ["actions", "commands", "api_calls"]
    )
    return records.of_users(sessions).withColumnRenamed("span_no", "session_no")


def count_rolling_active_users(
    records: Records, start_date: date, end_date: date
) -> DataFrame:
    """Compute exact DAU, WAU and MAU. Windows cover the report date plus the prior 7 or 30 days.

    For each report date, a user is counted only under their most recent active day. Active days
    can then be pre-aggregated by how long they remain the most recent, which avoids exploding each
    user into every overlapping window.
    """
    week_days, month_days = 7, 30
    day = col("day")
    age = col("age")
    users = col("users")
    counts_by_age = (
        _get_active_days_with_gaps(records, start_date - timedelta(month_days))
        .filter(day <= end_date)
        .withColumn("lasts", least(col("gap") - 1, lit(month_days)))
        .groupBy(day, "lasts")
        .agg(count("*").alias("users"))
        .select(day, users, explode(sequence(lit(0), "lasts")).alias("age"))
    )
    calendar = counts_by_age.sparkSession.tvf.explode(date_series(start_date, end_date))
    return (
        counts_by_age.union(calendar.selectExpr("col AS day", "0 AS users", "0 AS age"))
        .groupBy(date_add(day, age).alias("report_date"))
        .agg(
            F.sum(when(age == 0, users)).alias("dau"),
            F.sum(when(age <= week_days, users)).alias("wau"),
            F.sum(users).alias("mau"),
        )
        .filter(col("report_date").between(start_date, end_date))
        .withColumn("stickiness", try_divide("dau", "mau"))
    )


def _get_active_days_with_gaps(records: Records, since: date) -> DataFrame:
    """Return one row per user and active ``day``, with the ``gap`` in days to the next, if any.

    Only the bitmap rows are sorted: the next active day is either a higher bit in the same word or
    the lowest set bit of the next word.
    """
    user_window = Window.partitionBy("tg_id").orderBy("word")
    bitmaps = records.active_periods(unix_date(to_date("action_ts")), since)
    bitmaps_with_next = bitmaps.withColumn(
        "after_word", lead(lowest_set_bit("word", "bits")).over(user_window)
    )
    next_active_day = coalesce(
        lowest_set_bit("word", bits_above("bits", "number")), "after_word"
    )
    return explode_bitmap(bitmaps_with_next, "number").select(
        date_from_unix_date("number").alias("day"),
        (next_active_day - col("number")).alias("gap"),
    )


def compute_weekly_retention(records: Records) -> DataFrame:
    """Compute weekly retention, with cohorts defined by each user's first active week."""
    first_week = F.min(lowest_set_bit("word", "bits")).over(Window.partitionBy("tg_id"))
    bitmaps = records.active_periods(week_number("action_ts")).withColumn(
        "cohort", first_week
    )
    week_offset = col("week") - col("cohort")
    return (
        explode_bitmap(bitmaps, "week")
        .groupBy(
            monday_of_week("cohort").alias("cohort_week"),
            week_offset.alias("week_offset"),
        )
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def compute_weekly_funnel(records: Records, window_hours: int = 168) -> DataFrame:
    """Count users reaching each step in order within ``window_hours``, by first registration week.

    Scans the log twice: once for registrations and once for distinct events in the window.
    """
    first_type, *later_types = FUNNEL_STEPS.values()
    action_type = col("action_type")
    action_ts = col("action_ts")
    started = col("started")
    actions = records.action_rows().select(*EVENT_KEY_BY_TIME)
    registrations_by_user = actions.filter(action_type == first_type).groupBy("tg_id")
    funnel_starts = materialise(
        records.of_users(registrations_by_user.agg(F.min(action_ts).alias("started")))
    )
    events = lookup(
        actions.filter(action_type.isin(later_types)).distinct(),
        funnel_starts,
        ["tg_id"],
    )
    window_events = materialise(
        events.filter(
            action_ts.between(started, started + seconds_interval(3600 * window_hours))
        )
    )

    steps = [funnel_starts.withColumn("reached", started)]
    for step_type in later_types:
        step_events = window_events.filter(action_type == step_type).drop("started")
        candidates = lookup(step_events, steps[-1], ["tg_id"]).filter(
            action_ts >= col("reached")
        )
        steps.append(
            candidates.groupBy("tg_id", "started").agg(
                F.min(action_ts).alias("reached")
            )
        )

    completions = union_all(
        step.withColumn("step", lit(name)) for name, step in zip(FUNNEL_STEPS, steps)
    )
    step_counts = [count_if(col("step") == name).alias(name) for name in FUNNEL_STEPS]
    return completions.groupBy(week_start("started").alias("week_start")).agg(
        *step_counts
    )


def with_next_command(commands: DataFrame) -> DataFrame:
    """Add ``next``: the timestamp and name of the next command in the same session, or null."""
    commands = commands.select("tg_id", "action_ts", "command_name")
    is_same_session = col("next.action_ts") <= col("action_ts") + seconds_interval(
        SESSION_GAP_SECONDS
    )
    commands_with_next = with_next_event(
        commands, "tg_id", "action_ts", ["command_name"]
    )
    return commands_with_next.withColumn("next", when(is_same_session, col("next")))


def count_command_transitions(records: Records) -> DataFrame:
    """Count transitions and distinct users for each pair of consecutive commands in a session."""
    account_counts = (
        with_next_command(records.events().filter("action_type = 'COMMAND'"))
        .filter("next IS NOT NULL")
        .selectExpr(
            "tg_id", "command_name AS from_command", "next.command_name AS to_command"
        )
        .groupBy("tg_id", "from_command", "to_command")
        .count()
    )
    counts = checkpoint(
        records.of_users(account_counts)
        .groupBy("from_command", "to_command")
        .agg(F.sum("count").alias("transitions"), count("*").alias("users"))
    )
    totals = counts.groupBy("from_command").agg(F.sum("transitions").alias("total"))
    share = (col("transitions") / col("total")).alias("share")
    return lookup(counts, totals, ["from_command"], nulls_match=True).select(
        *counts.columns, share
    )
