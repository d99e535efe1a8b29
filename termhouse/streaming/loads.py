"""Streaming loads for the activity log, the daily activity fact table and the user dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from termhouse.model.feeds import ACTION_FEED
from termhouse.model.operational import USER_ACTIONS
from termhouse.model.warehouse import ACTIVITY_JOURNAL, DIM_USER, TRANSFER_JOURNAL
from termhouse.operational.loading import load_tables
from termhouse.operational.records import CleanFeeds
from termhouse.operators.joins import lookup
from termhouse.operators.versions import apply_changes
from termhouse.settings import RunSettings
from termhouse.sources.merges import upsert, with_stable_keys
from termhouse.sources.scratch import release
from termhouse.sources.store import Transaction
from termhouse.streaming.runner import StreamJob
from termhouse.warehouse.history import (
    REGISTRAR_SEQ_BUCKET_SIZE,
    find_unapplied_transfers,
)
from termhouse.warehouse.refresh import refresh_activity


def _append_new_events(tx: Transaction, batch: DataFrame) -> None:
    """Append events not already in the log, scanning only the days present in the batch."""
    feeds = CleanFeeds({ACTION_FEED.table: batch})
    load_tables(tx, feeds, [USER_ACTIONS], delivery=f"commit-{tx.version + 1}")


def _apply_user_transfers(tx: Transaction, batch: DataFrame) -> None:
    """Rebuild the SCD Type 2 history of the batch's users from all their transfers so far.

    Transfers can arrive out of order, so each user is rolled back to the version preceding their
    first transfer and all their transfers are reapplied. Only new or changed versions are
    upserted.
    """
    dim_user_df = tx.read(DIM_USER)
    tx.append(TRANSFER_JOURNAL, find_unapplied_transfers(tx, batch.distinct()))

    transfers = lookup(
        tx.read(TRANSFER_JOURNAL), batch.select("tg_id").distinct(), ["tg_id"], "semi"
    )
    base_versions_df = transfers.groupBy("tg_id").agg(
        F.min("met_version").alias("origin")
    )
    existing_df = lookup(dim_user_df, base_versions_df, ["tg_id"])
    base_df = (
        existing_df.filter("version_no <= origin")
        .withColumn("is_current", col("version_no") == col("origin"))
        .withColumn("valid_to", when(~col("is_current"), col("valid_to")))
        .drop("origin", "user_key")
    )
    versions_df = apply_changes(
        base_df, transfers, "tg_id", "group_key", REGISTRAR_SEQ_BUCKET_SIZE
    )
    changed_df = versions_df.subtract(existing_df.select(*versions_df.columns))
    upsert(tx, DIM_USER, with_stable_keys(tx, DIM_USER, changed_df))


LOG_EVENTS = StreamJob(
    name="log_events",
    source=ACTION_FEED.table,
    columns=tuple(field.name for field in ACTION_FEED.all_fields),
    apply=_append_new_events,
)
TRANSFER_USERS = StreamJob(
    name="transfer_users",
    source="group_changes",
    columns=("seq", "tg_id", "new_group_name", "change_date"),
    apply=_apply_user_transfers,
)


def upsert_activity_facts(settings: RunSettings) -> StreamJob:
    """Build the job that refreshes the daily activity fact table on each micro-batch."""
    return StreamJob(
        name="upsert_activity_facts",
        source=ACTION_FEED.table,
        columns=tuple(ACTIVITY_JOURNAL.columns),
        apply=lambda tx, batch: release(refresh_activity(tx, batch, settings)),
    )
