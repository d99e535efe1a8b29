"""Insert-only incremental loads that never modify existing rows or IDs."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, to_date, when

from termhouse.functions.columns import all_of
from termhouse.model.feeds import EVENT_KEY, USER_FEED
from termhouse.model.operational import GROUPS, USER_ACTIONS, USERS
from termhouse.operational.cleaning import (
    action_rows,
    filter_known_users,
    get_rejected_actions,
    get_clean_events,
)
from termhouse.operational.loading import (
    QUARANTINE_TABLES,
    merge_delivery,
    get_stored_event_keys,
    with_user_ids,
)
from termhouse.operational.records import CleanFeeds
from termhouse.operators.grouping import row_count_subquery
from termhouse.operators.keys import number_rows
from termhouse.session import run_concurrently
from termhouse.settings import RunSettings
from termhouse.sources.scratch import materialise, release
from termhouse.sources.store import Snapshot, TableStore


def append_users(
    store: TableStore, raw_users: DataFrame, settings: RunSettings
) -> Snapshot:
    """Insert new groups, then new users, from a batch of the user feed.

    If the columns are missing, ``is_admin`` defaults to false and ``created_at`` to the load time.
    """
    feeds = CleanFeeds({USER_FEED.table: raw_users}, settings)
    return merge_delivery(store, feeds, (GROUPS, USERS), f"users-{settings.run_date}")


def append_exports(
    store: TableStore,
    raw_actions: DataFrame,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Append the daily activity exports from ``first`` to ``last`` and return per-export metrics.

    Runs in a single pass but is equivalent to loading the exports sequentially by date: each
    event is attributed to the earliest export containing it, and IDs are assigned in export order.
    """
    in_range = lit(True)
    if first:
        in_range &= col("export_date") >= first
    if last:
        in_range &= col("export_date") <= last
    raw_actions = raw_actions.filter(in_range)
    actions = action_rows(raw_actions)
    rejected_actions = materialise(get_rejected_actions(raw_actions))

    with store.transaction() as tx:
        snapshot = tx.frozen()

        def insert_new_events() -> DataFrame:
            stored_keys = get_stored_event_keys(snapshot, actions)
            events = get_clean_events(
                actions, rejected_actions, first_by=["export_date"], stored=stored_keys
            )
            new_events = with_user_ids(events, snapshot.read(USERS))
            order_by = ["export_date", *USER_ACTIONS.key]
            events_with_ids = number_rows(
                new_events, order_by, "id", snapshot.next_id(USER_ACTIONS)
            )
            release(stored_keys)
            tx.append(USER_ACTIONS, events_with_ids, by_day=True)
            return events_with_ids

        def quarantine_rejects() -> None:
            table = QUARANTINE_TABLES[USER_ACTIONS]
            quarantine_rows = filter_known_users(rejected_actions, snapshot.read(USERS))
            if tx.parts(table):
                quarantine_rows = quarantine_rows.exceptAll(
                    tx.read(table).filter(in_range)
                )
            tx.append(table, quarantine_rows)

        inserted, _ = run_concurrently(
            store.spark, [insert_new_events, quarantine_rejects]
        )
    release(rejected_actions)
    return _summarise_exports(snapshot, raw_actions, inserted)


def _summarise_exports(
    snapshot: Snapshot, raw_actions: DataFrame, inserted: DataFrame
) -> DataFrame:
    """Return each export's row counts by outcome and the running total of stored events.

    ``snapshot`` is the state of the store before the load.
    """
    has_complete_key = all_of(map(isnotnull, EVENT_KEY))
    input_counts = (
        raw_actions.groupBy("export_date", "tg_id")
        .agg(count("*").alias("rows"), count_if(has_complete_key).alias("complete"))
        .join(
            snapshot.read(USERS).selectExpr("tg_id", "true AS is_user"), "tg_id", "left"
        )
        .groupBy("export_date")
        .agg(
            F.sum("rows").alias("delivered"),
            F.sum(when(col("is_user"), col("complete"))).alias("usable"),
        )
    )
    insert_counts = inserted.groupBy("export_date").agg(
        count("*").alias("inserted"),
        count_if(to_date("action_ts") < col("export_date")).alias("late"),
    )
    prior_count = (
        row_count_subquery(snapshot.read(USER_ACTIONS))
        if snapshot.parts(USER_ACTIONS)
        else 0
    )
    # An unpartitioned window is safe here because there is only one row per export date.
    stored_total = prior_count + F.sum("inserted").over(Window.orderBy("export_date"))
    return (
        input_counts.join(insert_counts, "export_date", "left")
        .fillna(0)
        .select(
            "export_date",
            "delivered",
            (col("delivered") - col("usable")).alias("unusable"),
            "inserted",
            (col("usable") - col("inserted")).alias("skipped"),
            "late",
            stored_total.alias("stored_total"),
        )
    )
