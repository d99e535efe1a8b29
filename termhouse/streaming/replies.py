"""Match each command to the API call that answers it.

Commands are written immediately, even without a reply, and updated when a first or earlier reply
arrives. Output never waits for a watermark, and late calls are never dropped.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, equal_null, explode, least, to_date

from termhouse.functions.dates import micros_between, seconds_interval
from termhouse.model.feeds import ACTION_FEED, EVENT_KEY
from termhouse.model.operational import USERS
from termhouse.model.table import Table
from termhouse.operational.cleaning import action_rows, filter_known_users
from termhouse.operators.grouping import union_all
from termhouse.operators.sequences import join_earliest_response
from termhouse.session import run_concurrently
from termhouse.sources.merges import upsert
from termhouse.sources.periods import read_touched
from termhouse.sources.store import Transaction
from termhouse.streaming.runner import StreamJob

REPLY_TIMEOUT_SECONDS = 5

COMMAND_REPLIES = Table(
    "command_replies",
    {
        "tg_id": "bigint",
        "command_ts": "timestamp_ntz",
        "reply_ts": "timestamp_ntz",
        "latency_micros": "bigint",
    },
    nullable=("reply_ts", "latency_micros"),
    key=("command_ts", "tg_id"),
    dated_by="command_ts",
    period="week",
)
API_CALLS = Table(
    "api_calls",
    {"tg_id": "bigint", "answered_at": "timestamp_ntz"},
    dated_by="answered_at",
)


def _pair_replies(tx: Transaction, batch: DataFrame) -> None:
    """Match commands to API calls across the batch and the stored rows for the affected days."""
    events = action_rows(batch).filter("action_type IN ('COMMAND', 'API_CALL')")
    action_ts = col("action_ts")
    timeout = seconds_interval(REPLY_TIMEOUT_SECONDS)
    affected_days = array(to_date(action_ts - timeout), to_date(action_ts + timeout))
    keys = events.select("tg_id", explode(affected_days).alias("day"))
    reads = [
        partial(read_touched, tx, table, keys) for table in (COMMAND_REPLIES, API_CALLS)
    ]
    stored_pairs, stored_calls = run_concurrently(tx.spark, reads)

    commands = events.filter("action_type = 'COMMAND'")
    calls = events.filter("action_type = 'API_CALL'").select(
        "tg_id", action_ts.alias("answered_at")
    )
    calls = calls.distinct()
    updates = _get_changed_pairs(commands, stored_pairs, calls.union(stored_calls))
    updates = filter_known_users(updates, tx.read(USERS))
    writes = [
        partial(upsert, tx, COMMAND_REPLIES, updates),
        partial(tx.append, API_CALLS, calls),
    ]
    run_concurrently(tx.spark, writes)


def _get_changed_pairs(
    commands: DataFrame, stored_pairs: DataFrame, calls: DataFrame
) -> DataFrame:
    """Return pairs for new commands, and for stored commands with a first or earlier reply."""
    incoming = commands.selectExpr("tg_id", "action_ts AS asked_at")
    existing = stored_pairs.selectExpr(
        "tg_id", "command_ts AS asked_at", "reply_ts", "true AS is_stored"
    )
    requests = (
        union_all([incoming, existing])
        .groupBy("tg_id", "asked_at")
        .agg(
            F.min("reply_ts").alias("before"), (count("is_stored") == 0).alias("is_new")
        )
    )
    return (
        join_earliest_response(requests, calls, "tg_id", REPLY_TIMEOUT_SECONDS)
        .withColumnRenamed("asked_at", "command_ts")
        .withColumn("reply_ts", least("before", "answered_at"))
        .filter(col("is_new") | ~equal_null("reply_ts", "before"))
        .withColumn("latency_micros", micros_between("command_ts", "reply_ts"))
        .select(*COMMAND_REPLIES.columns)
    )


PAIR_REPLIES = StreamJob(
    name="pair_replies",
    source=ACTION_FEED.table,
    columns=EVENT_KEY,
    apply=_pair_replies,
)
