"""Planning jobs exposed as queries over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from termhouse.operational.records import CleanFeeds
from termhouse.planning.exams import assign_exam_periods
from termhouse.planning.networks import (
    find_group_components,
    compute_group_centrality,
    find_similar_curricula,
)
from termhouse.planning.repair import repaired_timetable
from termhouse.planning.rooms import move_overfull_lessons
from termhouse.settings import DEFAULT_RUN
from termhouse.sources.scratch import materialise_result
from termhouse.warehouse.facts import LESSON_NATURAL_KEY


def group_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of study groups linked by shared lessons in a room.

    Each component can be timetabled independently.
    """
    return find_group_components(CleanFeeds.in_folder(spark, data_dir))


def group_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each study group's centrality in the graph of shared lessons.

    Timetable changes for high-scoring groups have the widest impact. The scores sum to 1.
    """
    return compute_group_centrality(CleanFeeds.in_folder(spark, data_dir))


def approx_similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of groups that take nearly the same subjects and could be taught together.

    Returns every pair whose subject sets have a Jaccard similarity of at least 0.7, with no false
    negatives.
    """
    return find_similar_curricula(CleanFeeds.in_folder(spark, data_dir))


def exam_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a period to each examined subject so that no group has two exams in one period.

    Periods are numbered from 1, and each subject gets its earliest conflict-free period.
    """
    return assign_exam_periods(CleanFeeds.in_folder(spark, data_dir))


def reassign_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each over-capacity lesson a large enough free room in its building, if there is one.

    Rooms are never double-booked, and rooms vacated by a move are not reused.
    """
    moved = move_overfull_lessons(CleanFeeds.in_folder(spark, data_dir), DEFAULT_RUN)
    return moved.select(
        *LESSON_NATURAL_KEY, "total_students", "new_auditorium_number", "new_capacity"
    )


def repair_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve all timetable conflicts by moving lessons between rooms, slots and days.

    Returns every lesson that has a slot, with its old and new room and time. ``change`` is ``none``,
    ``room``, ``slot``, ``day`` or, if the calendar has no free slot for the lesson, ``unplaced``.
    """
    feeds = CleanFeeds.in_folder(spark, data_dir)
    return materialise_result(repaired_timetable, feeds, DEFAULT_RUN)
