"""Incrementally refresh the daily activity facts, handling late-arriving and duplicate events.

A fact row cannot be updated from its measures alone: duplicates must be detected, and they can
lower an event's minimum command name. A narrow event journal is therefore stored with the facts.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, to_date, when

from termhouse.model.feeds import EVENT_KEY_BY_TIME
from termhouse.model.operational import USER_ACTIONS
from termhouse.model.warehouse import (
    ACTIVITY_JOURNAL,
    ACTIVITY_MEASURES,
    FACT_USER_ACTIONS,
)
from termhouse.operational.cleaning import action_rows, filter_known_users
from termhouse.operational.records import StoredRecords
from termhouse.operators.grouping import deduplicate_by_key
from termhouse.operators.joins import lookup
from termhouse.operators.keys import with_sparse_keys
from termhouse.session import run_concurrently
from termhouse.settings import RunSettings
from termhouse.sources.merges import insert_missing
from termhouse.sources.periods import read_touched
from termhouse.sources.scratch import (
    checkpoint,
    materialise,
    persist_and_aggregate,
    release,
)
from termhouse.sources.store import Snapshot, Transaction
from termhouse.warehouse.dimensions import get_current_users, with_account_ids
from termhouse.warehouse.facts import (
    ACTIONS_OUTSIDE_CALENDAR,
    build_activity_facts,
    daily_activity,
    outside_calendar,
    with_load_date,
)

# Match facts on tg_id because a stored row's user_key may reference an expired user version.
_FACT_GRAIN = ("tg_id", "date_key", "action_type")


def refresh_activity(
    tx: Transaction, raw_actions: DataFrame, settings: RunSettings
) -> DataFrame:
    """Upsert activity facts from a batch of raw actions and return the inserted or updated rows.

    Each returned row includes ``change_type`` and ``previous_total_actions``. Only rows affected
    by the batch are recomputed, and only changed rows are written; the others keep their load
    time. Actions dated outside the calendar are quarantined.
    """
    _initialize_journal(tx, settings)
    actions = action_rows(raw_actions).select(*ACTIVITY_JOURNAL.columns)

    def write_quarantine() -> None:
        events = deduplicate_by_key(actions, EVENT_KEY_BY_TIME, ["command_name"])
        out_of_range = outside_calendar(events, "action_ts", settings)
        insert_missing(
            tx,
            ACTIONS_OUTSIDE_CALENDAR,
            filter_known_users(out_of_range, get_current_users(tx)),
        )

    upsert = partial(
        _upsert_facts, tx, actions.filter(settings.in_calendar("action_ts")), settings
    )
    changes, _ = run_concurrently(tx.spark, [upsert, write_quarantine])
    return changes


def catch_up_with_log(tx: Transaction, settings: RunSettings) -> None:
    """Refresh the activity facts with events appended to the action log since the last bookmark."""
    _initialize_journal(tx, settings)
    is_unprocessed = col("id") >= tx.bookmark(USER_ACTIONS, FACT_USER_ACTIONS)
    release(
        refresh_activity(tx, tx.read(USER_ACTIONS).filter(is_unprocessed), settings)
    )
    tx.set_bookmark(USER_ACTIONS, FACT_USER_ACTIONS)


def _initialize_journal(tx: Transaction, settings: RunSettings) -> None:
    """Seed a missing journal with only the events used by the last full build of the fact table.

    If the log has since been replaced, those events cannot be identified, so the table is rebuilt.
    """
    if not tx.has(USER_ACTIONS) and not tx.has(FACT_USER_ACTIONS):
        tx.recreate(FACT_USER_ACTIONS)
        tx.recreate(ACTIVITY_JOURNAL)
        tx.set_bookmark(USER_ACTIONS, FACT_USER_ACTIONS)
    if tx.bookmark(USER_ACTIONS, FACT_USER_ACTIONS) is None:
        build_activity_facts(tx, StoredRecords(tx.frozen()), settings)
    if not tx.has(ACTIVITY_JOURNAL):
        is_processed = col("id") < tx.bookmark(USER_ACTIONS, FACT_USER_ACTIONS)
        tx.append(ACTIVITY_JOURNAL, tx.read(USER_ACTIONS).filter(is_processed))


def _upsert_facts(
    tx: Transaction, arrivals: DataFrame, settings: RunSettings
) -> DataFrame:
    fact = FACT_USER_ACTIONS
    events, affected_partitions = persist_and_aggregate(
        checkpoint, _merge_events(tx, arrivals), fact.parts_of("action_ts")
    )
    recomputed = with_load_date(daily_activity(events), settings)
    changes = _find_changed_facts(tx, tx.read(fact, affected_partitions), recomputed)
    upserts = with_sparse_keys(changes, _FACT_GRAIN, fact.serial, tx.next_id(fact))
    is_update = col("change_type") == "updated"
    upserts, updated_partitions = persist_and_aggregate(
        materialise, upserts, fact.parts_of(when(is_update, fact.day))
    )

    def write_facts() -> None:
        if updated_partitions:
            tx.retire(
                fact, upserts.filter(is_update).select(fact.serial), updated_partitions
            )
        tx.append(fact, upserts)

    append_to_journal = partial(tx.append, ACTIVITY_JOURNAL, events.filter("is_news"))
    if affected_partitions:
        run_concurrently(tx.spark, [write_facts, append_to_journal])
    return upserts


def _merge_events(snapshot: Snapshot, arrivals: DataFrame) -> DataFrame:
    """Return deduplicated events for affected users and days; ``is_news`` if not yet journaled."""
    affected_keys = arrivals.select("tg_id", to_date("action_ts").alias("day"))
    journaled = read_touched(snapshot, ACTIVITY_JOURNAL, affected_keys).withColumn(
        "is_news", lit(False)
    )
    combined = journaled.union(arrivals.withColumn("is_news", lit(True)))
    events = deduplicate_by_key(
        combined, EVENT_KEY_BY_TIME, ["command_name", "is_news"]
    )
    return filter_known_users(events, get_current_users(snapshot))


def _find_changed_facts(
    snapshot: Snapshot, existing: DataFrame, recomputed: DataFrame
) -> DataFrame:
    """Return recomputed facts that are new or differ from the existing row in any measure."""

    def build_measures_struct(prefix: str) -> Column:
        return struct(*[f"{prefix}.{name}" for name in ACTIVITY_MEASURES])

    values = struct("user_key", "group_key", *ACTIVITY_MEASURES, "load_date")
    old = with_account_ids(snapshot, existing).select(
        *_FACT_GRAIN, "action_key", values.alias("old")
    )
    enriched = lookup(recomputed, get_current_users(snapshot), ["tg_id"], "left")
    new = enriched.select(*_FACT_GRAIN, values.alias("new"))

    return (
        new.join(old, list(_FACT_GRAIN), "left")
        .filter(~build_measures_struct("old").eqNullSafe(build_measures_struct("new")))
        .select(
            *_FACT_GRAIN,
            "action_key",
            "new.*",
            when(isnull("old"), "inserted").otherwise("updated").alias("change_type"),
            col("old.total_actions").alias("previous_total_actions"),
        )
    )
