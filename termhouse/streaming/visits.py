"""Incrementally sessionise events into user visits, merging visits bridged by a late event."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, lit

from termhouse.analytics.activity import SESSION_GAP_SECONDS
from termhouse.functions.dates import seconds_interval, week_start
from termhouse.model.feeds import ACTION_FEED, EVENT_KEY
from termhouse.model.operational import USERS
from termhouse.model.table import Table
from termhouse.operational.cleaning import action_rows, filter_known_users
from termhouse.operators.joins import lookup, null_safe_anti_join
from termhouse.operators.sequences import merge_intervals
from termhouse.sources.merges import append_new_distinct_rows
from termhouse.sources.scratch import materialise, persist_and_aggregate, release
from termhouse.sources.store import Transaction
from termhouse.streaming.runner import StreamJob

USER_VISITS = Table(
    "user_visits",
    {
        "tg_id": "bigint",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "actions": "bigint",
    },
    key=("tg_id", "ended_at"),
    dated_by="ended_at",
    period="week",
)
VISIT_EVENTS = Table(
    "visit_events",
    {"tg_id": "bigint", "action_type": "string", "action_ts": "timestamp_ntz"},
    dated_by="action_ts",
)


def _merge_visits(tx: Transaction, batch: DataFrame) -> None:
    """Merge new events into each account's stored visits, writing only the visits that change.

    Visits are partitioned by end time. An event cannot affect a visit that ended more than a day
    earlier, so older partitions are pruned.
    """
    users = tx.read(USERS)
    events = append_new_distinct_rows(tx, VISIT_EVENTS, action_rows(batch), "tg_id")
    new_spans = events.selectExpr(
        "tg_id",
        "action_ts AS started_at",
        "action_ts AS ended_at",
        "1 AS actions",
        "1 AS added",
    )
    if not tx.parts(USER_VISITS):
        visits = merge_intervals(new_spans, "tg_id", SESSION_GAP_SECONDS, ["actions"])
        tx.append(USER_VISITS, filter_known_users(visits, users))
        return
    [first_week] = events.agg(
        week_start(date_sub(F.min("action_ts"), 1)).cast("string")
    ).first()
    if first_week is None:
        return
    cutoff_ts = (F.min("action_ts") - seconds_interval(SESSION_GAP_SECONDS)).alias(
        "reach"
    )
    account_cutoffs = filter_known_users(events.groupBy("tg_id").agg(cutoff_ts), users)
    weeks_to_scan = [week for week in tx.parts(USER_VISITS) if week >= first_week]
    stored_visits = lookup(
        tx.read(USER_VISITS, weeks_to_scan), account_cutoffs, ["tg_id"]
    )
    candidates = materialise(stored_visits.filter("ended_at >= reach").drop("reach"))
    spans = new_spans.union(candidates.withColumn("added", lit(0)))
    merged = materialise(
        merge_intervals(spans, "tg_id", SESSION_GAP_SECONDS, ["actions", "added"])
    )

    unchanged = merged.filter("added = 0")
    stale_keys = null_safe_anti_join(candidates, unchanged, USER_VISITS.key).select(
        *USER_VISITS.key
    )
    stale_keys, weeks = persist_and_aggregate(
        materialise, stale_keys, USER_VISITS.parts_of("ended_at")
    )
    if weeks:
        tx.retire(USER_VISITS, stale_keys, weeks)
    tx.append(USER_VISITS, filter_known_users(merged.filter("added > 0"), users))
    release(candidates, merged, stale_keys)


TRACK_VISITS = StreamJob(
    name="track_visits",
    source=ACTION_FEED.table,
    columns=EVENT_KEY,
    apply=_merge_visits,
)
