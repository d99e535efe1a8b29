"""Running counts over the activity log.

Events are deduplicated against a journal table, and (account, day) pairs against streaming state.
The remaining rows are counted and added to the stored totals.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, to_date

from termhouse.model.feeds import ACTION_FEED, EVENT_KEY
from termhouse.model.operational import USERS
from termhouse.model.table import Table
from termhouse.operational.cleaning import action_rows, filter_known_users
from termhouse.operators.grouping import union_all
from termhouse.sources.merges import upsert_counts, append_new_distinct_rows
from termhouse.sources.store import Transaction
from termhouse.streaming.runner import StreamJob

DAILY_ACTIVITY = Table(
    "daily_activity",
    {"activity_date": "date", "dau": "bigint", "actions": "bigint"},
    key=("activity_date",),
)
COMMAND_WINDOWS = Table(
    "command_windows",
    {
        "window_start": "timestamp_ntz",
        "command_name": "string",
        "usage_count": "bigint",
    },
    nullable=("command_name",),
    key=("window_start", "command_name"),
    dated_by="window_start",
    period="week",
)
COUNTED_EVENTS = Table(
    "counted_events",
    {"tg_id": "bigint", "action_type": "string", "action_ts": "timestamp_ntz"},
    dated_by="action_ts",
)
COUNTED_COMMANDS = Table(
    "counted_commands",
    {"tg_id": "bigint", "action_ts": "timestamp_ntz", "command_name": "string"},
    nullable=("command_name",),
    dated_by="action_ts",
)


def _get_daily_visitors(arrivals: DataFrame) -> DataFrame:
    """Return the account id and activity date of each action."""
    return action_rows(arrivals).select("tg_id", to_date("action_ts").alias("day"))


def _update_daily_activity(tx: Transaction, batch: DataFrame) -> None:
    """Count new events and new visitors. Visitor rows have a ``day`` but no type or timestamp."""
    events_df = append_new_distinct_rows(
        tx, COUNTED_EVENTS, action_rows(batch), "tg_id"
    )
    visitors_df = batch.filter("day IS NOT NULL")
    combined_df = union_all(
        [events_df.withColumn("day", COUNTED_EVENTS.day), visitors_df]
    )
    account_counts_df = combined_df.groupBy(
        col("day").alias("activity_date"), "tg_id"
    ).agg(
        count_if(isnull("action_ts")).alias("dau"), count("action_ts").alias("actions")
    )
    upsert_counts(
        tx, DAILY_ACTIVITY, filter_known_users(account_counts_df, tx.read(USERS))
    )


def _update_command_windows(tx: Transaction, batch: DataFrame) -> None:
    """Count new commands per sliding window. One resent under a different name counts again."""
    commands_df = action_rows(batch).filter("action_type = 'COMMAND'")
    new_commands_df = append_new_distinct_rows(
        tx, COUNTED_COMMANDS, commands_df, "tg_id"
    )
    window = F.window("action_ts", "1 hour", slideDuration="30 minutes")
    counts_df = (
        filter_known_users(new_commands_df, tx.read(USERS))
        .select(window, "command_name")
        .selectExpr("window.start AS window_start", "command_name", "1 AS usage_count")
    )
    upsert_counts(tx, COMMAND_WINDOWS, counts_df)


COUNT_DAILY_USERS = StreamJob(
    name="count_daily_users",
    source=ACTION_FEED.table,
    columns=EVENT_KEY,
    sightings=_get_daily_visitors,
    apply=_update_daily_activity,
)
COUNT_COMMAND_WINDOWS = StreamJob(
    name="count_command_windows",
    source=ACTION_FEED.table,
    columns=(*EVENT_KEY, "command_name"),
    apply=_update_command_windows,
)
