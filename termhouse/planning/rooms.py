"""Reassign lessons to other rooms in the same building at the same time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from termhouse.analytics.rooms import find_lessons_over_capacity
from termhouse.model.feeds import ROOM_KEY
from termhouse.operational.records import Records
from termhouse.operators.fitting import assign_best_fit
from termhouse.operators.joins import lookup
from termhouse.settings import RunSettings
from termhouse.sources.scratch import materialise

_TIME_KEY = ("lesson_date", "lesson_number")
# Target salt bucket size for joining rooms to time slots, so a large building spans many tasks.
_ROOMS_PER_BUCKET = 64


def find_rooms(
    lessons: DataFrame, rooms: DataFrame, bookings: DataFrame, alike: Sequence[str] = ()
) -> DataFrame:
    """Assign ``new_auditorium_number`` and ``new_capacity`` to as many ``lessons`` as possible.

    A room must seat the lesson's ``total_students``, have no ``bookings`` at that time, and match
    the lesson on the ``alike`` columns. Lessons compete only within one building, day and slot, and
    candidate rooms are generated once per such pool, regardless of how many lessons it has.
    """
    match_key = ["building", *alike]
    pool_key = [*match_key, *_TIME_KEY]
    numbered_rooms = rooms.filter("auditorium_number IS NOT NULL").select(
        *ROOM_KEY, *alike, "capacity"
    )
    bucket_counts = numbered_rooms.groupBy(*match_key).agg(
        ceil(count("*") / _ROOMS_PER_BUCKET).alias("shares")
    )
    num_partitions = int(rooms.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_rooms = (
        lookup(numbered_rooms, bucket_counts, match_key)
        .withColumn("share", pmod(xxhash64("auditorium_number"), "shares"))
        .repartition(num_partitions, *match_key, "share")
    )
    pools = lessons.groupBy(*pool_key).agg(
        F.min("total_students").alias("fewest_seats")
    )
    salts = explode(sequence(lit(0), col("shares") - 1))
    salted_pools = (
        lookup(pools, bucket_counts, match_key)
        .withColumn("share", salts)
        .drop("shares")
    )
    candidates = salted_rooms.join(
        salted_pools.hint("merge"), [*match_key, "share"]
    ).filter("capacity >= fewest_seats")

    booking_key = [*ROOM_KEY, *_TIME_KEY]
    free_rooms = lookup(
        candidates, bookings.select(*booking_key).distinct(), booking_key, "anti"
    ).selectExpr(
        *pool_key,
        "auditorium_number AS new_auditorium_number",
        "capacity AS new_capacity"
    )
    return assign_best_fit(
        lessons, free_rooms, pool_key, need="total_students", size="new_capacity"
    )


def move_overfull_lessons(records: Records, settings: RunSettings) -> DataFrame:
    """Move over-capacity lessons to larger free rooms where possible. Vacated rooms stay booked."""
    over_capacity = materialise(find_lessons_over_capacity(records, settings))
    return find_rooms(over_capacity, records.rooms, records.lessons)
