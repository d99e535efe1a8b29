"""Natural-key views of the operational data, used by reports and analyses.

Two implementations return the same rows: one cleans the feeds on the fly, and the other reads the
stored tables. Any job written against ``Records`` runs on either.
"""

from abc import ABC, abstractmethod
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    expr,
    to_date,
    unix_date,
    when,
    zeroifnull,
)

from termhouse.functions.bits import bitmap_agg, explode_bitmap, word_index
from termhouse.functions.dates import start_of_day
from termhouse.model.feeds import (
    ACTION_FEED,
    LESSON_KEY,
    LESSON_FEED,
    ROOM_KEY,
    ROOM_FEED,
    SLOT_FEED,
    USER_FEED,
    Feed,
)
from termhouse.model.operational import (
    AUDITORIUMS,
    GROUP_LESSON,
    GROUPS,
    LESSON_TIME,
    LESSONS,
    USER_ACTIONS,
    USERS,
)
from termhouse.operational import cleaning
from termhouse.operators.joins import lookup
from termhouse.settings import DEFAULT_RUN, RunSettings
from termhouse.sources.inputs import Inputs, ParquetInputs, conform_to_feed
from termhouse.sources.periods import read_since
from termhouse.sources.store import Snapshot


class Records(ABC):
    """Interface that exposes the operational data as lazy DataFrames.

    DataFrames named ``*_rows`` may contain duplicates. Jobs that tolerate duplicates can use them
    to avoid a shuffle.

    Attributes:
        slots: The bell schedule; at most seven rows.
        rooms: One row per building and room number.
        groups: The ``name`` of each study group.
        users: One row per ``tg_id``, with ``group_name``, ``is_admin`` and ``created_at``.
        lessons: One row per lesson; both room columns are null for online lessons.
        attendance_rows: Lessons with the ``group_name`` of each attending group.
        timetable_rows: The attendance rows, plus rows with a null ``group_name`` so that lessons
            without a group are included.
    """

    slots: DataFrame
    rooms: DataFrame
    groups: DataFrame
    users: DataFrame
    lessons: DataFrame
    attendance_rows: DataFrame
    timetable_rows: DataFrame

    @abstractmethod
    def action_rows(self, since: date | None = None) -> DataFrame:
        """Return log rows with a non-null account, type and time. May include unknown users."""

    @abstractmethod
    def events(self, since: date | None = None) -> DataFrame:
        """Return ``action_rows`` deduplicated by account, type and time, without payloads."""

    @abstractmethod
    def payloads(self, action_type: str) -> DataFrame:
        """Return the ``events`` of one type with their ``metadata`` (well-formed JSON or null)."""

    @abstractmethod
    def actions(self, since: date | None = None) -> DataFrame:
        """Return the ``events`` of known users."""

    @abstractmethod
    def of_users(self, aggregated_df: DataFrame) -> DataFrame:
        """Filter rows already aggregated by ``tg_id`` to those of known users.

        Aggregating ``events`` and then calling this is cheaper than aggregating ``actions``.
        """

    def active_periods(self, period: Column, since: date | None = None) -> DataFrame:
        """Return each user's active periods as a bitmap: ``bits`` per ``tg_id`` and ``word``.

        ``period`` maps each of the ``action_rows`` to an index, such as a day or week number. Each
        output row encodes up to 64 periods, so frequent users add no extra rows to shuffles, joins
        and windows.
        """
        by_word = self.action_rows(since).groupBy(
            "tg_id", word_index(period).alias("word")
        )
        return self.of_users(by_word.agg(bitmap_agg(period).alias("bits")))

    def active_days(
        self, since: date | None = None, num_partitions: int | None = None
    ) -> DataFrame:
        """Return one row per user (``tg_id``) and ``day`` with at least one action.

        If ``num_partitions`` is given, repartition by user before exploding the bitmaps.
        """
        bitmaps = self.active_periods(unix_date(to_date("action_ts")), since)
        days = explode_bitmap(
            bitmaps.repartition(num_partitions, "tg_id") if num_partitions else bitmaps,
            "day",
        )
        return days.select("tg_id", date_from_unix_date("day").alias("day"))

    @cached_property
    def attendance(self) -> DataFrame:
        """One row per lesson and attending ``group_name``."""
        return self.attendance_rows.distinct()

    @cached_property
    def members(self) -> DataFrame:
        """The ``tg_id`` and ``group_name`` of users who belong to a group."""
        return self.users.filter("group_name IS NOT NULL").select("tg_id", "group_name")

    @cached_property
    def headcounts(self) -> DataFrame:
        """The number of ``students`` in each non-empty group, including admins."""
        return self.members.groupBy("group_name").agg(count("*").alias("students"))

    @cached_property
    def lesson_sizes(self) -> DataFrame:
        """The lessons that have a slot, with ``total_groups`` and ``total_students``.

        A user belongs to at most one group, so summing headcounts gives the distinct student count
        without joining lessons to users.
        """
        timetable = self.timetable_rows.filter("lesson_number IS NOT NULL").distinct()
        return (
            lookup(timetable, self.headcounts, ["group_name"], "left")
            .groupBy(*LESSON_KEY)
            .agg(
                count("group_name").alias("total_groups"),
                zeroifnull(F.sum("students")).alias("total_students"),
            )
        )


class CleanFeeds(Records):
    """Records derived by cleaning the raw feeds. Each feed is read only when a job needs it."""

    def __init__(self, inputs: Inputs, settings: RunSettings = DEFAULT_RUN) -> None:
        self._inputs = inputs
        self._settings = settings
        self._conformed: dict[str, DataFrame] = {}

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "CleanFeeds":
        """Create an instance from a directory of Parquet tables, using the default run settings."""
        return cls(ParquetInputs(spark, data_dir))

    def raw(self, feed: Feed) -> DataFrame:
        """Return a feed's raw rows after schema validation."""
        if feed.name not in self._conformed:
            self._conformed[feed.name] = conform_to_feed(
                self._inputs[feed.table], feed, self._settings
            )
        return self._conformed[feed.name]

    @cached_property
    def slots(self) -> DataFrame:
        return cleaning.clean_slots(self.raw(SLOT_FEED))

    @cached_property
    def rooms(self) -> DataFrame:
        return cleaning.clean_rooms(self.raw(ROOM_FEED))

    @cached_property
    def groups(self) -> DataFrame:
        return cleaning.clean_groups(self.raw(USER_FEED))

    @cached_property
    def users(self) -> DataFrame:
        return cleaning.clean_users(self.raw(USER_FEED), self._settings)

    @cached_property
    def subjects(self) -> DataFrame:
        """The ``name`` of each subject."""
        return cleaning.clean_subjects(self.raw(LESSON_FEED))

    @cached_property
    def lesson_rows(self) -> DataFrame:
        """The valid timetable rows, which may reference unknown groups."""
        return cleaning.lesson_rows(
            self.raw(LESSON_FEED), self.slots, self.rooms.select(*ROOM_KEY)
        )

    @cached_property
    def lessons(self) -> DataFrame:
        return self.lesson_rows.select(*LESSON_KEY).distinct()

    @cached_property
    def attendance_rows(self) -> DataFrame:
        linkable_df = self.lesson_rows.filter(cleaning.LINKABLE_CONDITION).select(
            "group_name", *LESSON_KEY
        )
        return lookup(
            linkable_df, self.groups.toDF("group_name"), ["group_name"], "semi"
        )

    @cached_property
    def timetable_rows(self) -> DataFrame:
        known_groups = self.groups.selectExpr(
            "name AS group_name", "name AS known_group"
        )
        attending_group = when(expr(cleaning.LINKABLE_CONDITION), col("known_group"))
        joined_df = lookup(self.lesson_rows, known_groups, ["group_name"], "left")
        return joined_df.select(attending_group.alias("group_name"), *LESSON_KEY)

    def action_rows(self, since: date | None = None) -> DataFrame:
        valid_df = cleaning.action_rows(self.raw(ACTION_FEED))
        return (
            valid_df
            if since is None
            else valid_df.filter(col("action_ts") >= start_of_day(since))
        )

    def events(self, since: date | None = None) -> DataFrame:
        return cleaning.deduplicate_events(self.action_rows(since)).drop("metadata")

    def payloads(self, action_type: str) -> DataFrame:
        filtered_df = self.action_rows().filter(col("action_type") == action_type)
        return cleaning.nullify_malformed_payloads(
            cleaning.deduplicate_events(filtered_df)
        )

    def actions(self, since: date | None = None) -> DataFrame:
        return cleaning.filter_known_users(self.events(since), self.users)

    def of_users(self, aggregated_df: DataFrame) -> DataFrame:
        # Avoid a semi join: Spark would push it below the aggregate and shuffle every row by account.
        return aggregated_df.join(self.users.select("tg_id"), "tg_id")


class StoredRecords(Records):
    """Records read from a store snapshot, already cleaned at load time."""

    def __init__(self, snapshot: Snapshot) -> None:
        self._snapshot = snapshot

    @cached_property
    def slots(self) -> DataFrame:
        return self._snapshot.read(LESSON_TIME)

    @cached_property
    def rooms(self) -> DataFrame:
        return self._snapshot.read(AUDITORIUMS).drop("id")

    @cached_property
    def groups(self) -> DataFrame:
        return self._snapshot.read(GROUPS).drop("id")

    @cached_property
    def users(self) -> DataFrame:
        return self._snapshot.read(USERS).drop("id", "group_id")

    @cached_property
    def lessons(self) -> DataFrame:
        return self._snapshot.read(LESSONS).select(*LESSON_KEY)

    @cached_property
    def links(self) -> DataFrame:
        """``attendance`` with the ``group_id`` and ``lesson_id`` of each row."""
        groups = self._snapshot.read(GROUPS).toDF("group_id", "group_name")
        lessons = self._snapshot.read(LESSONS).withColumnRenamed("id", "lesson_id")
        lesson_groups = lookup(self._snapshot.read(GROUP_LESSON), groups, ["group_id"])
        joined_df = lookup(lesson_groups, lessons, ["lesson_id"])
        return joined_df.select("group_id", "lesson_id", "group_name", *LESSON_KEY)

    @cached_property
    def attendance(self) -> DataFrame:
        return self.links.drop("group_id", "lesson_id")

    @cached_property
    def attendance_rows(self) -> DataFrame:
        return self.attendance

    @cached_property
    def timetable_rows(self) -> DataFrame:
        return self.attendance.unionByName(self.lessons, allowMissingColumns=True)

    def action_rows(self, since: date | None = None) -> DataFrame:
        if since is None:
            return self._snapshot.read(USER_ACTIONS).drop("id", "user_id")
        return read_since(self._snapshot, USER_ACTIONS, since).drop("id", "user_id")

    def events(self, since: date | None = None) -> DataFrame:
        return self.action_rows(since).drop("metadata")

    def payloads(self, action_type: str) -> DataFrame:
        return self.action_rows().filter(col("action_type") == action_type)

    def actions(self, since: date | None = None) -> DataFrame:
        return self.events(since)

    def of_users(self, aggregated_df: DataFrame) -> DataFrame:
        return aggregated_df
