"""Query entry points that run the streaming jobs over a folder of input tables.

Each query replays its input table as a stream into a dedicated store, restarting once from the
checkpoint, and returns the resulting table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termhouse.model.feeds import EVENT_KEY
from termhouse.model.operational import GROUPS, USER_ACTIONS, USERS
from termhouse.model.warehouse import DIM_GROUP, DIM_USER
from termhouse.operational.queries import create_loaded_store
from termhouse.settings import DEFAULT_RUN
from termhouse.sources.inputs import ParquetInputs
from termhouse.sources.store import Snapshot, TableStore
from termhouse.streaming.backfill import replay
from termhouse.streaming.counters import (
    COMMAND_WINDOWS,
    COUNT_COMMAND_WINDOWS,
    COUNT_DAILY_USERS,
    DAILY_ACTIVITY,
)
from termhouse.streaming.loads import LOG_EVENTS, TRANSFER_USERS, upsert_activity_facts
from termhouse.streaming.replies import COMMAND_REPLIES, PAIR_REPLIES
from termhouse.streaming.runner import StreamJob
from termhouse.streaming.visits import TRACK_VISITS, USER_VISITS
from termhouse.warehouse.facts import named_activity_facts
from termhouse.warehouse.history import read_user_versions
from termhouse.warehouse.queries import build_dimension_store

_ARRIVAL_ORDER = {"raw_actions": "export_date", "group_changes": "seq"}


def _replay_job(store: TableStore, data_dir: str, job: StreamJob) -> Snapshot:
    source_df = ParquetInputs(store.spark, data_dir)[job.source]
    return replay(store, job, source_df, col(_ARRIVAL_ORDER[job.source]))


def _replay_with_users(spark: SparkSession, data_dir: str, job: StreamJob) -> Snapshot:
    return _replay_job(
        create_loaded_store(spark, data_dir, GROUPS, USERS), data_dir, job
    )


def _replay_with_dimensions(
    spark: SparkSession, data_dir: str, job: StreamJob
) -> Snapshot:
    return _replay_job(
        build_dimension_store(spark, data_dir, DIM_GROUP, DIM_USER), data_dir, job
    )


def stream_load_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity log produced by streaming ingestion, with one row per user event.

    Duplicates are detected however late they arrive, and the existing row is kept.
    """
    actions_df = _replay_with_users(spark, data_dir, LOG_EVENTS).read(USER_ACTIONS)
    return actions_df.select("user_id", *EVENT_KEY, "command_name", "metadata")


def stream_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily active user and action counts, updated incrementally.

    Late rows update the counts for their event date, and duplicates are ignored.
    """
    return _replay_with_users(spark, data_dir, COUNT_DAILY_USERS).read(DAILY_ACTIVITY)


def stream_command_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage counts per command in one-hour windows that slide every 30 minutes.

    Each use falls in two windows, so a burst across an hour boundary is still captured by one.
    """
    return _replay_with_users(spark, data_dir, COUNT_COMMAND_WINDOWS).read(
        COMMAND_WINDOWS
    )


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user sessions, including open ones, merging sessions bridged by a late event."""
    return _replay_with_users(spark, data_dir, TRACK_VISITS).read(USER_VISITS)


def stream_command_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each command with the API call that answered it within five seconds, if any.

    Used to monitor response latency and unanswered commands in real time.
    """
    return _replay_with_users(spark, data_dir, PAIR_REPLIES).read(COMMAND_REPLIES)


def stream_activity_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily activity fact table, upserted after every micro-batch.

    Once the stream has caught up, the result matches a full rebuild.
    """
    job = upsert_activity_facts(DEFAULT_RUN)
    return named_activity_facts(_replay_with_dimensions(spark, data_dir, job))


def stream_group_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all user versions, with group transfers applied as they arrive.

    Out-of-order transfers take effect in the correct sequence, and each user has exactly one
    current version after every micro-batch.
    """
    return read_user_versions(_replay_with_dimensions(spark, data_dir, TRANSFER_USERS))
