"""Erase accounts from every table in a store and recompute the affected aggregates."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_extract, when

from termhouse.model.feeds import ACTION_FEED, USER_FEED
from termhouse.model.operational import OPERATIONAL_TABLES
from termhouse.model.table import Table
from termhouse.model.warehouse import (
    ACTIVITY_JOURNAL,
    DIM_USER,
    FACT_LESSONS,
    FACT_USER_ACTIONS,
    ROLLUPS,
    TRANSFER_JOURNAL,
    WAREHOUSE_TABLES,
)
from termhouse.operators.joins import lookup
from termhouse.reports.publishing import is_published, write_reports
from termhouse.session import run_concurrently
from termhouse.settings import RunSettings
from termhouse.sources.scratch import materialise, release
from termhouse.sources.store import Snapshot, TableStore, Transaction
from termhouse.sources.upkeep import remove_own_unused_folders
from termhouse.streaming.counters import (
    COMMAND_WINDOWS,
    COUNTED_COMMANDS,
    COUNTED_EVENTS,
)
from termhouse.streaming.replies import API_CALLS, COMMAND_REPLIES
from termhouse.streaming.runner import CHECKPOINT_DIR
from termhouse.streaming.visits import USER_VISITS, VISIT_EVENTS
from termhouse.warehouse.star import build_facts_and_rollups

_DECLARED_TABLES = (
    *OPERATIONAL_TABLES,
    *WAREHOUSE_TABLES,
    ACTIVITY_JOURNAL,
    TRANSFER_JOURNAL,
    API_CALLS,
    COMMAND_REPLIES,
    COMMAND_WINDOWS,
    COUNTED_COMMANDS,
    COUNTED_EVENTS,
    USER_VISITS,
    VISIT_EVENTS,
)


def list_stored_tables(snapshot: Snapshot) -> list[Table]:
    """List all tables in a snapshot, using their declared definitions where available."""
    declared = {table.name: table for table in _DECLARED_TABLES}
    return [declared.get(name, Table(name)) for name in snapshot.table_names()]


def erase(store: TableStore, requests: DataFrame, settings: RunSettings) -> list[str]:
    """Apply user delete requests to all layers in a single commit.

    Deletes the accounts' rows from every table that references accounts, including quarantine
    tables and rejected CSV lines. The lesson fact, the rollups and the run date's reports are
    recomputed. Remaining rows keep their ids and keys, and the operation is idempotent.

    Superseded files are deleted only if this run wrote them. Returns the folders that may still
    contain the accounts' data, for the store's owner to remove: superseded writes from earlier
    runs, and streaming checkpoints.
    """
    requested_ids = requests.filter("entity = 'user' AND tg_id IS NOT NULL").selectExpr(
        "tg_id AS erased"
    )
    accounts = materialise(requested_ids.distinct())
    with store.transaction() as tx:
        before = tx.frozen()
        jobs = [
            partial(_erase_account_rows, tx, before, table, accounts)
            for table in list_stored_tables(tx)
        ]
        if any(run_concurrently(tx.spark, jobs)):
            build_facts_and_rollups(
                tx, settings, list(filter(tx.has, (FACT_LESSONS, *ROLLUPS)))
            )
            if is_published(tx, settings.run_date):
                write_reports(tx, settings.run_date)
    release(accounts)
    checkpoint_dirs = (
        [store.folder.path(CHECKPOINT_DIR)]
        if store.folder.exists(CHECKPOINT_DIR)
        else []
    )
    return remove_own_unused_folders(store) + checkpoint_dirs


def _erase_account_rows(
    tx: Transaction, before: Snapshot, table: Table, accounts: DataFrame
) -> bool:
    """Rewrite a table without the accounts' rows. Return whether a rewrite was needed."""
    columns = before.read(table, []).columns
    if table is FACT_USER_ACTIONS:
        versions = lookup(
            before.read(DIM_USER), accounts.toDF("tg_id"), ["tg_id"], "semi"
        )
        account_key, keys_to_erase = col("user_key"), versions.selectExpr(
            "user_key AS erased"
        )
    elif "tg_id" in columns or "line_text" in columns:
        account_key, keys_to_erase = (
            col("tg_id") if "tg_id" in columns else _parse_account_id()
        ), accounts
    else:
        return False

    def filter_rows(parts: list[str] | None, how: str) -> DataFrame:
        keyed_rows = before.read(table, parts).withColumn("erased", account_key)
        return lookup(keyed_rows, keys_to_erase, ["erased"], how).drop("erased")

    # Retired rows are excluded from reads but still exist in the table's files.
    if filter_rows(None, "semi").isEmpty() and not before.parts(table.retired):
        return False
    if table.dated_by:
        tx.replace(table, filter_rows(None, "anti"), in_bulk=True)
    else:
        for part in before.parts(table):
            tx.replace_part(table, filter_rows([part], "anti"), part)
    return True


def _parse_account_id() -> Column:
    """Parse the account id from the first field of a user or action feed line; null otherwise."""
    account_id = regexp_extract("line_text", r'\A[\s"]*([+-]?[0-9]+)', 1).try_cast(
        "bigint"
    )
    return when(col("feed").isin(USER_FEED.name, ACTION_FEED.name), account_id)
