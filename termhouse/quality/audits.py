"""Data quality audits of the raw feeds. Counts include duplicate and invalid rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    sha2,
    to_date,
    unhex,
)

from termhouse.model.feeds import (
    ACTION_FEED,
    EVENT_KEY,
    FEEDS,
    LESSON_FEED,
    ROOM_KEY,
    ROOM_FEED,
    SLOT_FEED,
    USER_FEED,
    Feed,
)
from termhouse.model.operational import AUDITORIUMS, LESSON_TIME
from termhouse.model.table import Table
from termhouse.operational.records import CleanFeeds
from termhouse.operators.grouping import union_all
from termhouse.operators.screening import accepted, require_not_null
from termhouse.operators.sizing import estimate_num_tasks
from termhouse.operators.spelling import fuzzy_match_names
from termhouse.settings import RunSettings
from termhouse.sources.store import TableStore

# The tables' check constraints as SQL predicates on the feeds.
# A row fails only when a predicate is false; a null result passes.
FEED_RULES = {
    USER_FEED: {"groups_name_not_empty": "group_name != ''"},
    LESSON_FEED: {"subjects_name_not_empty": "subject_name != ''"},
    ROOM_FEED: AUDITORIUMS.rules,
    SLOT_FEED: LESSON_TIME.rules,
}
FEED_KEYS = {
    SLOT_FEED: ("lesson_number",),
    ROOM_FEED: ROOM_KEY,
    USER_FEED: ("tg_id",),
    ACTION_FEED: EVENT_KEY,
}
RULE_FAILURES = Table("rule_failures")


def count_nulls(feeds: CleanFeeds) -> DataFrame:
    """Count the nulls in each required column, scanning each feed once."""

    def count_feed_nulls(feed: Feed) -> DataFrame:
        counts = feeds.raw(feed).agg(
            lit(feed.table).alias("table_name"),
            count("*").alias("total_rows"),
            *[count_if(isnull(name)).alias(name) for name in feed.required],
        )
        return counts.unpivot(
            ["table_name", "total_rows"], None, "column_name", "null_rows"
        )

    passed = (col("null_rows") == 0).alias("passed")
    counts = union_all(map(count_feed_nulls, FEEDS))
    return counts.select("table_name", "column_name", "total_rows", "null_rows", passed)


def _count_by_key(df: DataFrame, *key: str) -> DataFrame:
    """Return the ``row_count`` per key, excluding rows with a null in any key column."""
    return (
        accepted(df, require_not_null(key))
        .groupBy(*key)
        .agg(count("*").alias("row_count"))
    )


def find_duplicate_keys(feeds: CleanFeeds) -> DataFrame:
    """Find duplicate non-null keys; ``variants`` is 1 when the rows are exact duplicates.

    Payloads are compared by SHA-256 hash to avoid shuffling them. Most keys are unique, so map-side
    aggregation would hold a whole input split in memory without reducing the shuffle.
    """

    def find_feed_duplicates(feed: Feed, key: tuple[str, ...]) -> DataFrame:
        df = accepted(feeds.raw(feed), require_not_null(key)).drop("export_date")
        json_columns = [field.name for field in feed.fields if field.kind == "json"]
        return (
            df.withColumns({name: unhex(sha2(name, 256)) for name in json_columns})
            .repartition(estimate_num_tasks(feeds.raw(feed)), *key)
            .withColumn("copies", count("*").over(Window.partitionBy(*reversed(key))))
            .filter("copies > 1")
            .groupBy(*df.columns)
            .count()
            .groupBy(*key)
            .agg(F.sum("count").alias("row_count"), count("*").alias("variants"))
            .withColumn("table_name", lit(feed.table))
        )

    duplicates = union_all(
        find_feed_duplicates(feed, key) for feed, key in FEED_KEYS.items()
    )
    return duplicates.select(
        "table_name", "lesson_number", *ROOM_KEY, *EVENT_KEY, "row_count", "variants"
    )


def audit_rules(store: TableStore, feeds: CleanFeeds) -> DataFrame:
    """Write the rows that fail validation, tagged by rule name, and return counts per rule."""
    failures, counts = [], []
    for feed, rules in FEED_RULES.items():
        df = feeds.raw(feed)
        for name, condition in rules.items():
            rule_name = lit(name).alias("rule_name")
            is_invalid = ~expr(condition)
            failures.append(df.filter(is_invalid).select(rule_name, "*"))
            counts.append(
                df.agg(rule_name, count("*"), count_if(is_invalid).alias("failed"))
            )
    with store.transaction() as tx:
        tx.replace(RULE_FAILURES, union_all(failures))
    return union_all(counts).toDF("rule_name", "checked_rows", "failed_rows")


def find_dangling_references(feeds: CleanFeeds, settings: RunSettings) -> DataFrame:
    """Count rows per foreign key value with no loaded user, group, room, slot or calendar day.

    Rows are aggregated by key first, so each value is joined to its parent table only once.
    """
    actions = feeds.raw(ACTION_FEED)
    lessons = feeds.raw(LESSON_FEED)

    def count_orphans(
        child_df: DataFrame, parent_df: DataFrame, *key: str
    ) -> DataFrame:
        # Avoid an anti join: Spark would push it below the aggregate and shuffle every row by key.
        parent_keys = parent_df.select(*key, lit(True).alias("known"))
        counts = _count_by_key(child_df, *key).join(parent_keys, list(key), "left")
        return counts.filter("known IS NULL").drop("known")

    def count_outside_calendar(df: DataFrame, date_column: str) -> DataFrame:
        out_of_range = df.filter(~settings.in_calendar(date_column))
        return _count_by_key(
            out_of_range.select(to_date(date_column).alias("day")), "day"
        )

    orphans_by_reference = {
        "action_user": count_orphans(actions, feeds.users, "tg_id"),
        "lesson_group": count_orphans(
            lessons, feeds.groups.toDF("group_name"), "group_name"
        ),
        "lesson_room": count_orphans(lessons, feeds.rooms, *ROOM_KEY),
        "lesson_slot": count_orphans(lessons, feeds.slots, "lesson_number"),
        "lesson_date": count_outside_calendar(lessons, "lesson_date"),
        "action_date": count_outside_calendar(actions, "action_ts"),
    }
    return union_all(
        orphans.withColumns(
            {"link_name": lit(name), "missing_value": orphans[0].cast("string")}
        )
        for name, orphans in orphans_by_reference.items()
    ).selectExpr(
        "link_name", "missing_value", "auditorium_number AS missing_number", "row_count"
    )


def suggest_group_names(feeds: CleanFeeds) -> DataFrame:
    """Fuzzy-match the timetable's unknown group names to known groups."""
    group_names = (
        feeds.raw(LESSON_FEED)
        .filter("group_name != ''")
        .selectExpr("group_name AS name")
    )
    unmatched = _count_by_key(group_names, "name").join(feeds.groups, "name", "anti")
    return fuzzy_match_names(unmatched, feeds.groups).withColumnsRenamed(
        {
            "name": "group_name",
            "row_count": "feed_rows",
            "suggestion": "suggested_group",
        }
    )
