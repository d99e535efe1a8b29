"""Track group transfers as SCD Type 2 versions in ``dim_user`` and restate dependent tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, to_date

from termhouse.functions.dates import micros_between, start_of_day
from termhouse.functions.json_text import extract_string_member
from termhouse.model.warehouse import (
    AGG_WEEKLY_GROUP_METRICS,
    DIM_USER,
    FACT_USER_ACTIONS,
    TRANSFER_JOURNAL,
)
from termhouse.operational.records import Records
from termhouse.operators.joins import lookup
from termhouse.operators.versions import apply_changes
from termhouse.session import run_concurrently
from termhouse.settings import RunSettings
from termhouse.sources.merges import filter_new_rows, with_stable_keys
from termhouse.sources.scratch import materialise, persist_and_aggregate, release
from termhouse.sources.store import Snapshot, TableStore, Transaction
from termhouse.warehouse.dimensions import (
    get_current_users,
    get_group_keys,
    current_version_columns,
    with_group_names,
)
from termhouse.warehouse.facts import with_load_date
from termhouse.warehouse.rollups import aggregate_weekly_activity, write_weekly_rollup

# Maximum range of seq values that one task processes per user: a million registrar records, or
# one minute when seq is in microseconds.
REGISTRAR_SEQ_BUCKET_SIZE = 1_000_000
EVENT_SEQ_BUCKET_SIZE = 60_000_000


def resolve_group_changes(
    changes: DataFrame, groups: DataFrame, value_column: str
) -> DataFrame:
    """Look up ``value_column`` in ``groups`` by each transfer's new group name.

    Unknown names resolve to null (no group). Transfers without a user or date are dropped.
    """
    valid_changes = changes.filter("tg_id IS NOT NULL AND change_date IS NOT NULL")
    group_lookup = groups.select(
        col("group_name").alias("new_group_name"), value_column
    )
    resolved = lookup(valid_changes, group_lookup, ["new_group_name"], "left")
    return resolved.select(
        "tg_id", "seq", value_column, col("change_date").alias("valid_from")
    )


def extract_group_changes(records: Records) -> DataFrame:
    """Extract user-initiated transfers, using the same schema as registrar transfers.

    Reads GROUP_CHANGE events whose payload has a group name. ``seq`` is in epoch microseconds.
    """
    changes = records.payloads("GROUP_CHANGE").select(
        micros_between(start_of_day(date(1970, 1, 1)), "action_ts").alias("seq"),
        "tg_id",
        extract_string_member("metadata", "group_name").alias("new_group_name"),
        to_date("action_ts").alias("change_date"),
    )
    return changes.filter("new_group_name IS NOT NULL")


def build_user_versions(records: Records, changes: DataFrame) -> DataFrame:
    """Build user version history from transfers, using group names, without writing any tables."""
    initial_versions = records.users.select(
        "tg_id",
        lit(1).alias("version_no"),
        "group_name",
        "is_admin",
        *current_version_columns(to_date("created_at")),
    )
    transfers = resolve_group_changes(
        changes, records.groups.toDF("group_name"), "group_name"
    )
    return apply_changes(
        initial_versions, transfers, "tg_id", "group_name", REGISTRAR_SEQ_BUCKET_SIZE
    )


def read_user_versions(snapshot: Snapshot) -> DataFrame:
    """Read ``dim_user`` with the same columns that ``build_user_versions`` returns."""
    return with_group_names(
        snapshot, snapshot.read(DIM_USER).drop("user_key", "user_id")
    )


def find_unapplied_transfers(snapshot: Snapshot, changes: DataFrame) -> DataFrame:
    """Return unapplied transfers for known users as transfer journal rows."""
    current_versions = (
        snapshot.read(DIM_USER).filter("is_current").select("tg_id", "version_no")
    )
    transfers = resolve_group_changes(changes, get_group_keys(snapshot), "group_key")
    unapplied = filter_new_rows(snapshot, TRANSFER_JOURNAL, transfers)
    return lookup(unapplied, current_versions.toDF("tg_id", "met_version"), ["tg_id"])


def _update_users(tx: Transaction, changes: DataFrame, bucket_size: int) -> bool:
    """Merge unapplied transfers into ``dim_user`` and return whether there were any."""
    transfers, transfer_count = persist_and_aggregate(
        materialise, find_unapplied_transfers(tx, changes)
    )
    if transfer_count:
        history = tx.read(DIM_USER).drop("user_key")
        versions = apply_changes(history, transfers, "tg_id", "group_key", bucket_size)
        overwrite_users = partial(
            tx.replace, DIM_USER, with_stable_keys(tx, DIM_USER, versions)
        )
        run_concurrently(
            tx.spark, [overwrite_users, partial(tx.append, TRANSFER_JOURNAL, transfers)]
        )
    release(transfers)
    return transfer_count > 0


def transfer_users(
    store: TableStore, changes: DataFrame, bucket_size: int = REGISTRAR_SEQ_BUCKET_SIZE
) -> Snapshot:
    """Merge a batch of transfers into ``dim_user`` as if they were applied sequentially.

    Existing versions keep their surrogate keys and new versions get new ones. Transfers already
    applied by an earlier batch or stream are skipped. The operational ``users`` table is unchanged.
    """
    with store.transaction() as tx:
        _update_users(tx, changes, bucket_size)
    return store.snapshot()


def transfer_and_restate(
    store: TableStore, changes: DataFrame, settings: RunSettings
) -> Snapshot:
    """Like ``transfer_users``, but also reassign all activity to current versions in one commit.

    The weekly rollup keeps its lesson measures and recomputes activity from the restated facts,
    so no activity remains attributed to expired versions.
    """
    with store.transaction() as tx:
        old_keys = tx.read(DIM_USER).selectExpr("user_key AS old_key", "tg_id")
        if not _update_users(tx, changes, REGISTRAR_SEQ_BUCKET_SIZE):
            return store.snapshot()
        key_mapping = lookup(old_keys, get_current_users(tx), ["tg_id"])
        facts = tx.read(FACT_USER_ACTIONS).withColumnRenamed("user_key", "old_key")
        restated = lookup(facts.drop("group_key"), key_mapping, ["old_key"], "left")
        tx.replace(FACT_USER_ACTIONS, with_load_date(restated, settings))
        activity = aggregate_weekly_activity(tx.read(FACT_USER_ACTIONS))
        write_weekly_rollup(tx, tx.read(AGG_WEEKLY_GROUP_METRICS), activity, settings)
    return store.snapshot()
