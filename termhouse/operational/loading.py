"""Load the feeds into the operational tables.

A load inserts only rows with new keys and continues each table's id sequence. A full refresh
truncates the tables and then runs the same load.
"""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, expr, lit, to_date, when

from termhouse.model.feeds import (
    ACTION_FEED,
    EVENT_KEY_BY_TIME,
    FEEDS,
    LESSON_KEY,
    LESSON_FEED,
    ROOM_KEY,
    ROOM_FEED,
    SLOT_FEED,
    USER_FEED,
)
from termhouse.model.operational import (
    AUDITORIUMS,
    GROUP_LESSON,
    GROUPS,
    LESSON_TIME,
    LESSONS,
    OPERATIONAL_TABLES,
    SUBJECTS,
    USER_ACTIONS,
    USERS,
)
from termhouse.model.table import Table
from termhouse.operational import cleaning
from termhouse.operational.records import CleanFeeds
from termhouse.operators.grouping import row_count_subquery, union_all
from termhouse.operators.integrity import TableReader, verify_keys
from termhouse.operators.joins import lookup
from termhouse.operators.keys import number_rows
from termhouse.operators.sizing import estimate_num_tasks
from termhouse.session import run_concurrently
from termhouse.sources.merges import (
    insert_missing,
    get_new_rows_with_ids,
    filter_new_rows,
    union_with_stored,
)
from termhouse.sources.periods import read_touched
from termhouse.sources.scratch import COMPACT_WRITE_OPTIONS, materialise, release
from termhouse.sources.store import (
    WHOLE_TABLE_PARTITION,
    Snapshot,
    TableStore,
    Transaction,
)

FEED_BY_TABLE = {
    LESSON_TIME: SLOT_FEED,
    AUDITORIUMS: ROOM_FEED,
    GROUPS: USER_FEED,
    USERS: USER_FEED,
    SUBJECTS: LESSON_FEED,
    LESSONS: LESSON_FEED,
    GROUP_LESSON: LESSON_FEED,
    USER_ACTIONS: ACTION_FEED,
}
# Quarantine tables hold raw feed rows and a rejection reason. Groups and links have no rejections.
QUARANTINE_TABLES = {
    table: Table(f"quarantine_{table.name}")
    for table in OPERATIONAL_TABLES
    if table not in (GROUPS, GROUP_LESSON)
}

# Maps each table built from a single feed to its ``CleanFeeds`` attribute.
_ENTITY_ATTR_BY_TABLE = {
    LESSON_TIME: "slots",
    AUDITORIUMS: "rooms",
    GROUPS: "groups",
    USERS: "users",
    SUBJECTS: "subjects",
}
_LESSON_KEY_WITH_ROOM_ID = (
    "auditorium_id",
    *[column for column in LESSON_KEY if column not in ROOM_KEY],
)


class RejectedRowsError(ValueError):
    """Raised when a strict load finds rows that would be rejected."""


def refresh_operational(
    store: TableStore, feeds: CleanFeeds, strict: bool = False
) -> Snapshot:
    """Atomically replace all eight operational tables.

    Feed schemas are validated first. Required columns, value constraints, unique keys and foreign
    keys are verified on the new files before the commit. With ``strict``, any rejected row aborts
    the load before anything is written.
    """
    run_concurrently(store.spark, [partial(feeds.raw, feed) for feed in FEEDS])
    if strict:
        rejections = _exclude_malformed_payloads(count_rejections_by_reason(feeds))
        if counts := sorted(
            rejections.groupBy("table_name").sum("row_count").collect()
        ):
            raise RejectedRowsError(f"rejected rows by table: {dict(counts)}")
    with store.transaction() as tx:
        for table in (*OPERATIONAL_TABLES, *QUARANTINE_TABLES.values()):
            tx.recreate(table)
        load_tables(tx, feeds, OPERATIONAL_TABLES)
        verify_keys(tx.read, OPERATIONAL_TABLES)
    return store.snapshot()


def merge_delivery(
    store: TableStore,
    feeds: CleanFeeds,
    tables: Collection[Table],
    delivery: str = WHOLE_TABLE_PARTITION,
) -> Snapshot:
    """Run ``load_tables`` in one transaction. The merge is insert-only and idempotent."""
    with store.transaction() as tx:
        load_tables(tx, feeds, tables, delivery)
    return store.snapshot()


def load_tables(
    tx: Transaction,
    feeds: CleanFeeds,
    tables: Collection[Table],
    delivery: str = WHOLE_TABLE_PARTITION,
) -> None:
    """Insert new feed rows into ``tables``, whose parent tables must be included or already stored.

    A row may reference a slot, room, group or user from this load or an earlier one. Rejected rows
    are written to the quarantine partition named ``delivery``, overwriting any from an earlier load
    with the same name.
    """
    _TableLoader(tx, feeds, tables, delivery).run()


class _TableLoader:
    """Runs a single load: assigns ids to new entities, then writes all tables concurrently."""

    def __init__(
        self,
        tx: Transaction,
        feeds: CleanFeeds,
        tables: Collection[Table],
        delivery: str,
    ) -> None:
        self._tx = tx
        self._before = tx.frozen()
        self._feeds = feeds
        self._tables = tables
        self._delivery = delivery
        self._new: dict[Table, DataFrame] = {}
        self._action_rejects: DataFrame | None = None

    def run(self) -> None:
        run_concurrently(self._tx.spark, [self._number_entities, self._screen_actions])
        loaders = {USER_ACTIONS: self._load_actions, LESSONS: self._load_timetable}
        jobs = [loader for table, loader in loaders.items() if table in self._tables]
        jobs += [partial(self._append, table) for table in self._new]
        jobs += [
            partial(self._quarantine, table)
            for table in self._tables
            if table in QUARANTINE_TABLES
        ]
        run_concurrently(self._tx.spark, jobs)
        if self._action_rejects is not None:
            release(self._action_rejects)

    def _number_entities(self) -> None:
        self._new = get_new_entities(self._before, self._feeds, self._tables)

    def _screen_actions(self) -> None:
        """Validate each payload once, for both the activity log and its quarantine table."""
        if USER_ACTIONS in self._tables:
            raw_actions = self._feeds.raw(ACTION_FEED)
            self._action_rejects = materialise(
                cleaning.get_rejected_actions(raw_actions)
            )

    def _after(self, table: Table) -> DataFrame:
        """Return the table including this load's new rows, even if they are not yet written."""
        if table in self._new:
            return union_with_stored(self._before, table, self._new[table])
        return self._before.read(table)

    def _group_ids(self) -> DataFrame:
        return self._after(GROUPS).toDF("group_id", "group_name")

    def _append(self, table: Table) -> None:
        new_rows = self._new[table]
        if table is USERS:
            new_rows = lookup(new_rows, self._group_ids(), ["group_name"], "left")
        self._tx.append(table, new_rows)

    def _quarantine(self, table: Table) -> None:
        if table is USER_ACTIONS:
            rejected_df = cleaning.filter_known_users(
                self._action_rejects, self._after(USERS)
            )
        else:
            rejected_df = _get_rejected_rows(self._feeds, table, self._after)
        self._tx.replace_part(QUARANTINE_TABLES[table], rejected_df, self._delivery)

    def _load_timetable(self) -> None:
        room_ids = self._after(AUDITORIUMS).selectExpr(*ROOM_KEY, "id AS auditorium_id")
        slots = self._after(LESSON_TIME)
        timetable = cleaning.lesson_rows(self._feeds.raw(LESSON_FEED), slots, room_ids)
        attending_group = when(expr(cleaning.LINKABLE_CONDITION), col("group_name"))
        timetable = timetable.select(
            *LESSON_KEY, "auditorium_id", attending_group.alias("group_name")
        )
        new_rows = filter_new_rows(self._before, LESSONS, timetable)
        self._new[LESSONS] = self._numbered(LESSONS, new_rows, _with_attending_groups)
        link_jobs = (
            [partial(self._load_links, timetable)]
            if GROUP_LESSON in self._tables
            else []
        )
        run_concurrently(self._tx.spark, [*link_jobs, partial(self._append, LESSONS)])

    def _load_links(self, rows: DataFrame) -> None:
        """Link groups to lessons. New lessons carry their groups; only stored ones need a lookup."""
        lesson_groups = self._new[LESSONS].selectExpr(
            "id AS lesson_id", "explode(groups) AS group_name"
        )
        if self._before.parts(LESSONS):
            stored_lessons = self._before.read(LESSONS).selectExpr(
                *_LESSON_KEY_WITH_ROOM_ID, "id AS lesson_id"
            )
            matched_df = lookup(
                rows, stored_lessons, _LESSON_KEY_WITH_ROOM_ID, nulls_match=True
            )
            lesson_groups = lesson_groups.union(
                matched_df.select(*lesson_groups.columns).distinct()
            )
        links = lookup(lesson_groups, self._group_ids(), ["group_name"])
        insert_missing(self._tx, GROUP_LESSON, links.select(*GROUP_LESSON.key))

    def _load_actions(self) -> None:
        actions = self._feeds.action_rows()
        stored_keys = get_stored_event_keys(self._before, actions)
        versions = cleaning.build_event_versions(
            actions, self._action_rejects, stored=stored_keys
        )
        user_versions = with_user_ids(versions, self._after(USERS))
        deduplicate = partial(
            cleaning.first_versions, key=("action_ts", "user_id", "action_type")
        )
        new_events = self._numbered(
            USER_ACTIONS, user_versions, deduplicate, stored_keys
        )
        release(stored_keys)
        # Partition incremental deliveries by day, as the next load only needs to scan a few days.
        self._tx.append(
            USER_ACTIONS, new_events, by_day=self._delivery != WHOLE_TABLE_PARTITION
        )

    def _numbered(
        self,
        table: Table,
        rows: DataFrame,
        deduplicate: Callable[[DataFrame], DataFrame],
        *extra_inputs: DataFrame,
    ) -> DataFrame:
        """Deduplicate a table's new rows and assign sequential ids in a single shuffle.

        The task count is estimated from the table's feed and any ``extra_inputs`` unioned with it.
        """
        num_tasks = estimate_num_tasks(
            union_all([self._feeds.raw(FEED_BY_TABLE[table]), *extra_inputs])
        )
        return number_rows(
            rows,
            table.key,
            table.serial,
            self._before.next_id(table),
            num_tasks,
            deduplicate,
        )


def _with_attending_groups(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*LESSON_KEY, "auditorium_id").agg(
        collect_set("group_name").alias("groups")
    )


def _get_entities(feeds: CleanFeeds, table: Table) -> DataFrame:
    return getattr(feeds, _ENTITY_ATTR_BY_TABLE[table])


def get_new_entities(
    snapshot: Snapshot, feeds: CleanFeeds, tables: Collection[Table]
) -> dict[Table, DataFrame]:
    """Return the new slots, rooms, groups, users and subjects with ids, limited to ``tables``."""

    def assign_ids(table: Table) -> tuple[Table, DataFrame]:
        return table, get_new_rows_with_ids(
            snapshot, table, _get_entities(feeds, table)
        )

    jobs = [
        partial(assign_ids, table) for table in _ENTITY_ATTR_BY_TABLE if table in tables
    ]
    return dict(run_concurrently(snapshot.spark, jobs))


def get_stored_event_keys(snapshot: Snapshot, rows: DataFrame) -> DataFrame:
    """Return the stored event keys that ``rows`` may duplicate. ``release`` the result after use."""
    account_days = rows.select("tg_id", to_date("action_ts").alias("day"))
    stored_keys = read_touched(snapshot, USER_ACTIONS, account_days).select(
        *EVENT_KEY_BY_TIME
    )
    return (
        materialise(stored_keys, **COMPACT_WRITE_OPTIONS)
        if snapshot.parts(USER_ACTIONS)
        else stored_keys
    )


def with_user_ids(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``user_id`` by joining to ``users`` on ``tg_id``, dropping unmatched rows."""
    # A hash join holds only users in memory. A sort-merge join would sort all rows of a skewed account.
    return lookup(
        rows, users.selectExpr("tg_id", "id AS user_id").hint("shuffle_hash"), ["tg_id"]
    )


def _get_rejected_rows(
    feeds: CleanFeeds, table: Table, read_parent: TableReader
) -> DataFrame:
    raw_df = feeds.raw(FEED_BY_TABLE[table])
    if table is LESSONS:
        return cleaning.get_rejected_lessons(raw_df, read_parent(LESSON_TIME))
    if table is USER_ACTIONS:
        return cleaning.filter_known_users(
            cleaning.get_rejected_actions(raw_df), read_parent(USERS)
        )
    rejection_fns = {
        LESSON_TIME: cleaning.rejected_slots,
        AUDITORIUMS: cleaning.rejected_rooms,
        USERS: cleaning.rejected_users,
        SUBJECTS: cleaning.rejected_subjects,
    }
    return rejection_fns[table](raw_df)


def _exclude_malformed_payloads(quarantined_df: DataFrame) -> DataFrame:
    return quarantined_df.filter(col("reason") != cleaning.MALFORMED_PAYLOAD)


def count_rejections_by_reason(feeds: CleanFeeds) -> DataFrame:
    """Count the rows a full load would quarantine, per table and reason, as a dry run."""

    def get_rejection_reasons(table: Table) -> DataFrame:
        rejected_df = _get_rejected_rows(feeds, table, partial(_get_entities, feeds))
        return rejected_df.select(lit(table.name).alias("table_name"), "reason")

    by_reason = union_all(map(get_rejection_reasons, QUARANTINE_TABLES)).groupBy(
        "table_name", "reason"
    )
    return by_reason.agg(count("*").alias("row_count"))


def summarise_load(snapshot: Snapshot, feeds: CleanFeeds) -> DataFrame:
    """Return the feed, rejected and stored row counts and the next id for each table."""

    def summarise_table(table: Table) -> DataFrame:
        rejected_count = lit(0)
        if table in QUARANTINE_TABLES:
            rejected_count = row_count_subquery(
                _exclude_malformed_payloads(snapshot.read(QUARANTINE_TABLES[table]))
            )
        next_id = snapshot.next_id(table) if table.serial else None
        stored_count_df = snapshot.read(table).agg(count("*").alias("stored_rows"))
        return stored_count_df.select(
            lit(table.name).alias("table_name"),
            row_count_subquery(feeds.raw(FEED_BY_TABLE[table])).alias("feed_rows"),
            rejected_count.alias("rejected_rows"),
            "stored_rows",
            lit(next_id).cast("bigint").alias("next_id"),
        )

    return union_all(map(summarise_table, OPERATIONAL_TABLES))
