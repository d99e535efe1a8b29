"""Resolve all group and room conflicts in the timetable while keeping changes small.

A lesson's resources are its groups and its room. A claim is a lesson's request for one resource in
one slot of one day. The repair has three stages, from least to most disruptive:

1. Keep a maximal conflict-free set of lessons in place: none is displaced that could have stayed.
2. Move displaced lessons whose groups are free to another room in the same building at the same
   time. Prefer the same room type, and never swap a sports room for a classroom or vice versa.
3. Reschedule the rest in their original rooms, at a nearby time when all their resources are free.

Minimising the number of moves is NP-hard, so each stage is greedy.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    getbit,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    weekday,
    when,
    xxhash64,
    zeroifnull,
)

from termhouse.functions.bits import single_bit
from termhouse.functions.dates import week_start
from termhouse.model.feeds import LESSON_KEY, ROOM_KEY
from termhouse.operational.records import Records
from termhouse.operators.grouping import union_all
from termhouse.operators.joins import lookup, null_safe_anti_join
from termhouse.operators.keys import with_sparse_keys
from termhouse.planning.rooms import find_rooms
from termhouse.settings import RunSettings
from termhouse.sources.scratch import (
    advance_iteration,
    materialise,
    persist_and_aggregate,
    release,
)

_LESSON_ID_KEY = ("lesson_id",)
_TIME_KEY = ("lesson_date", "lesson_number")
_BOOKING_KEY = ("resource", *_TIME_KEY)
_CLAIM_KEY = (*_LESSON_ID_KEY, *_BOOKING_KEY)

_SPORTS_ROOM_TYPES = ("SPORTS_HALL", "GYM")
# Columns on which a new room should match the original, in order of preference.
_ROOM_TYPE_COLUMNS = ("auditorium_type", "is_for_sport")

_SUNDAY = 6
# Exclusive upper bound on slot numbers, so a one-day move costs more than any same-day move.
_SLOTS_PER_DAY = 8


def repaired_timetable(records: Records, settings: RunSettings) -> DataFrame:
    """Return every lesson that has a slot, with its new date, slot, room and ``change`` type.

    Lessons are never moved to a Sunday or out of the calendar. A lesson whose groups and room have
    no common free slot in the calendar is ``unplaced``, with a null new date and slot.
    """
    groups, rooms = _assign_resource_ids(records)
    lessons = materialise(_prepare_lessons(records, groups, rooms))
    claims = lessons.select(
        *_LESSON_ID_KEY, explode("resources").alias("resource"), *_TIME_KEY
    )

    displaced, retained_claims = _find_displaced_lessons(claims, lessons)
    bookings = null_safe_anti_join(claims, displaced, _LESSON_ID_KEY)
    displaced_claims = materialise(lookup(claims, displaced, _LESSON_ID_KEY, "semi"))

    reassigned = _reassign_rooms(
        displaced_claims, retained_claims, lessons.drop("resources"), displaced, rooms
    )
    new_rooms = reassigned.select(
        *_LESSON_ID_KEY, *_TIME_KEY, "building", "new_auditorium_number"
    )
    new_rooms = lookup(
        new_rooms.toDF(*_LESSON_ID_KEY, *_TIME_KEY, *ROOM_KEY), rooms, ROOM_KEY
    ).select(*_CLAIM_KEY)
    reassigned_claims = lookup(
        displaced_claims, reassigned.select(*_LESSON_ID_KEY), _LESSON_ID_KEY, "semi"
    )
    bookings = union_all([bookings, reassigned_claims, new_rooms])

    slots = materialise(records.slots)
    rescheduled = _reschedule_lessons(
        null_safe_anti_join(displaced_claims, reassigned, _LESSON_ID_KEY),
        bookings,
        slots,
        settings,
    )
    moves = union_all(
        [
            reassigned.select(*_LESSON_ID_KEY, *_TIME_KEY, "new_auditorium_number"),
            *rescheduled,
        ]
    )
    return _build_repair_results(
        lessons,
        displaced,
        moves.toDF(*_LESSON_ID_KEY, "new_date", "new_slot", "new_room"),
    )


def _build_repair_results(
    lessons: DataFrame, displaced: DataFrame, moves: DataFrame
) -> DataFrame:
    """Return each lesson's old and new room and time, and its most disruptive ``change`` type."""
    is_unchanged = isnull("displaced")
    new_date = col("new_date")
    new_slot = col("new_slot")
    change = (
        when(is_unchanged, "none")
        .when(new_date.isNull(), "unplaced")
        .when(new_date != col("lesson_date"), "day")
        .when(new_slot != col("lesson_number"), "slot")
        .otherwise("room")
    )
    outcomes = displaced.withColumn("displaced", lit(True)).join(
        moves, list(_LESSON_ID_KEY), "left"
    )
    return lessons.join(materialise(outcomes), list(_LESSON_ID_KEY), "left").select(
        *LESSON_KEY,
        "total_groups",
        "total_students",
        coalesce("new_room", "auditorium_number").alias("new_auditorium_number"),
        when(is_unchanged, col("lesson_number"))
        .otherwise(new_slot)
        .alias("new_lesson_number"),
        when(is_unchanged, col("lesson_date"))
        .otherwise(new_date)
        .alias("new_lesson_date"),
        change.alias("change"),
    )


def _assign_resource_ids(records: Records) -> tuple[DataFrame, DataFrame]:
    """Return groups and rooms with a ``resource`` id: positive for groups, negative for rooms."""
    groups = records.groups.toDF("group_name").join(
        records.headcounts, "group_name", "left"
    )
    rooms = with_sparse_keys(records.rooms, ROOM_KEY, "resource").withColumns(
        {
            "resource": -col("resource"),
            "is_for_sport": col("auditorium_type").isin(*_SPORTS_ROOM_TYPES),
        }
    )
    return materialise(
        with_sparse_keys(groups, ["group_name"], "resource")
    ), materialise(rooms)


def _prepare_lessons(
    records: Records, groups: DataFrame, rooms: DataFrame
) -> DataFrame:
    """Return lessons that have a slot, with an id, group and student counts, and ``resources``."""
    timetable = records.timetable_rows.filter("lesson_number IS NOT NULL")
    group = when(isnotnull("resource"), struct("resource", "students"))
    students = aggregate("groups.students", lit(0).cast("bigint"), _add_null_as_zero)
    # Put the hash first in the grouping key: Spark sorts fastest on a high-cardinality first column.
    aggregated = (
        lookup(timetable, groups, ["group_name"], "left")
        .repartition(*LESSON_KEY)
        .groupBy(xxhash64(*LESSON_KEY), *LESSON_KEY)
        .agg(collect_set(group).alias("groups"))
        .select(
            *LESSON_KEY,
            col("groups.resource").alias("groups"),
            students.alias("total_students"),
        )
    )
    lessons = with_sparse_keys(aggregated, LESSON_KEY, "lesson_id")
    room = when(isnotnull("resource"), array("resource")).otherwise(array())
    return lookup(
        lessons, rooms.select(*ROOM_KEY, "resource"), ROOM_KEY, "left", nulls_match=True
    ).select(
        *LESSON_KEY,
        size("groups").cast("bigint").alias("total_groups"),
        "total_students",
        *_LESSON_ID_KEY,
        concat("groups", room).alias("resources"),
    )


def _add_null_as_zero(total: Column, number: Column) -> Column:
    return total + coalesce(number, lit(0))


def _resolve_claims_by_priority(claims: DataFrame, *priority: Column) -> DataFrame:
    """Return the claims of lessons that rank first for every resource they claim.

    The lowest ``priority`` value ranks first. Ties are broken by hash to avoid long dependency
    chains between conflicting lessons.
    """
    winner_id = F.min(struct(*priority, xxhash64("lesson_id"), "lesson_id"))[
        "lesson_id"
    ]
    winners = claims.groupBy(*_BOOKING_KEY).agg(winner_id.alias("first"))
    rejected_ids = (
        lookup(claims, winners, _BOOKING_KEY)
        .filter("lesson_id != first")
        .select(*_LESSON_ID_KEY)
        .distinct()
    )
    return null_safe_anti_join(claims, rejected_ids, _LESSON_ID_KEY)


def _filter_conflict_free_claims(claims: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return the claims of lessons that do not conflict with any existing booking."""
    blocked_ids = (
        lookup(claims, bookings.select(*_BOOKING_KEY), _BOOKING_KEY, "semi")
        .select(*_LESSON_ID_KEY)
        .distinct()
    )
    return null_safe_anti_join(claims, blocked_ids, _LESSON_ID_KEY)


def _find_displaced_lessons(
    claims: DataFrame, lessons: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the ids of lessons that must move, and the contested claims of those that stay.

    Lessons with the fewest conflicts have priority to stay, then those with the most students.
    """
    conflicts = (
        claims.groupBy(*_BOOKING_KEY)
        .agg((F.count("*") - 1).alias("rivals"))
        .filter("rivals > 0")
    )
    conflicts = materialise(conflicts)
    contested = materialise(lookup(claims, conflicts, _BOOKING_KEY))
    conflict_counts = materialise(
        contested.groupBy(*_LESSON_ID_KEY).agg(F.sum("rivals").alias("rivals"))
    )
    priorities = lessons.select(*_LESSON_ID_KEY, "total_students").join(
        conflict_counts, list(_LESSON_ID_KEY)
    )
    pending, pending_count = persist_and_aggregate(
        materialise, lookup(contested.drop("rivals"), priorities, _LESSON_ID_KEY)
    )

    accepted = [contested.filter("false")]
    while pending_count:
        accepted.append(
            materialise(
                _resolve_claims_by_priority(
                    pending, col("rivals"), -col("total_students")
                )
            )
        )
        pending, pending_count = advance_iteration(
            pending, _filter_conflict_free_claims(pending, accepted[-1])
        )
    retained_claims = materialise(union_all(accepted).select(*_CLAIM_KEY))
    displaced = materialise(
        null_safe_anti_join(
            conflict_counts.select(*_LESSON_ID_KEY), retained_claims, _LESSON_ID_KEY
        )
    )
    release(conflicts, contested, conflict_counts, pending, *accepted)
    return displaced, retained_claims


def _reassign_rooms(
    displaced_claims: DataFrame,
    retained_claims: DataFrame,
    lessons: DataFrame,
    displaced: DataFrame,
    rooms: DataFrame,
) -> DataFrame:
    """Find rooms for displaced lessons that only need a room change, and return those assigned one.

    At its original time, a lesson can only be blocked by ``retained_claims``. Its candidate rooms
    can only be occupied by lessons that stay in the same building at that time.
    """
    group_claims = displaced_claims.filter("resource > 0")
    accepted_claims = _resolve_claims_by_priority(
        materialise(_filter_conflict_free_claims(group_claims, retained_claims))
    )
    blocked_ids = (
        null_safe_anti_join(group_claims, accepted_claims, _CLAIM_KEY)
        .select(*_LESSON_ID_KEY)
        .distinct()
    )
    room_only_claims = null_safe_anti_join(
        displaced_claims.filter("resource < 0"), blocked_ids, _LESSON_ID_KEY
    )
    lessons_to_move = lookup(
        lessons, room_only_claims.select(*_LESSON_ID_KEY), _LESSON_ID_KEY, "semi"
    )
    lessons_to_move = materialise(
        lookup(lessons_to_move, rooms.select(*ROOM_KEY, *_ROOM_TYPE_COLUMNS), ROOM_KEY)
    )
    pool_key = ["building", *_TIME_KEY]
    concurrent_lessons = lookup(
        lessons, lessons_to_move.select(*pool_key), pool_key, "semi"
    )
    bookings = materialise(
        null_safe_anti_join(concurrent_lessons, displaced, _LESSON_ID_KEY).select(
            *ROOM_KEY, *_TIME_KEY
        )
    )

    moves = []
    for type_column in _ROOM_TYPE_COLUMNS:
        assignments = find_rooms(lessons_to_move, rooms, bookings, alike=[type_column])
        moves.append(
            materialise(assignments.filter("new_auditorium_number IS NOT NULL"))
        )
        lessons_to_move = null_safe_anti_join(
            lessons_to_move, moves[-1], _LESSON_ID_KEY
        )
        new_bookings = moves[-1].withColumn(
            "auditorium_number", col("new_auditorium_number")
        )
        bookings = bookings.unionByName(new_bookings.select(*bookings.columns))
    return union_all(moves)


def _reschedule_lessons(
    displaced_claims: DataFrame,
    bookings: DataFrame,
    slots: DataFrame,
    settings: RunSettings,
) -> list[DataFrame]:
    """Assign new times to displaced lessons, returning one DataFrame per iteration.

    Each iteration proposes a free slot for every pending lesson and books the proposals that do not
    conflict with a higher-ranked one. The search radius grows fourfold each time, until it spans
    the calendar. Bookings are never removed, so a lesson with no free slot by then is unplaceable.
    """
    pending, pending_count = persist_and_aggregate(materialise, displaced_claims)
    busy_bitmaps = materialise(
        _aggregate_busy_bitmaps(_to_weekly_bitmaps(bookings), pending)
    )
    accepted = []
    calendar_days = (settings.calendar_end - settings.calendar_start).days
    for attempt in count():
        if not pending_count:
            break
        radius_days = min(2 * 4**attempt, calendar_days)
        free_slots = _find_free_slots(
            pending, busy_bitmaps, slots, radius_days, settings
        )
        proposed = materialise(_propose_moves(pending, free_slots, attempt))
        accepted.append(materialise(_resolve_claims_by_priority(proposed)))
        join_key = [*_LESSON_ID_KEY, "resource"]
        unplaced = null_safe_anti_join(pending, accepted[-1], join_key)
        if radius_days == calendar_days:
            unplaced = lookup(unplaced, proposed.select(*join_key), join_key, "semi")
        pending, pending_count = advance_iteration(pending, unplaced)
        busy_bitmaps, _ = advance_iteration(
            busy_bitmaps,
            _aggregate_busy_bitmaps(
                busy_bitmaps.union(_to_weekly_bitmaps(accepted[-1])), pending
            ),
        )
        release(proposed)
    release(pending, busy_bitmaps)
    return [
        claims.select(*_LESSON_ID_KEY, *_TIME_KEY).distinct() for claims in accepted
    ]


def _slot_bit_position(date: Column, slot_column: str) -> Column:
    """Return the bit index of a date and slot in the weekly bitmap."""
    return _SLOTS_PER_DAY * weekday(date) + col(slot_column)


def _to_weekly_bitmaps(bookings: DataFrame) -> DataFrame:
    """Convert each booking to its resource, ``week`` and a ``busy`` bitmap with one bit set."""
    day = col("lesson_date")
    busy_bit = single_bit(_slot_bit_position(day, "lesson_number"))
    return bookings.select(
        "resource", week_start(day).alias("week"), busy_bit.alias("busy")
    )


def _aggregate_busy_bitmaps(bitmaps: DataFrame, pending: DataFrame) -> DataFrame:
    """Merge bitmaps by resource and week, keeping only the resources that pending lessons need."""
    relevant_bitmaps = lookup(
        bitmaps, pending.select("resource").distinct(), ["resource"], "semi"
    )
    return relevant_bitmaps.groupBy("resource", "week").agg(
        bit_or("busy").alias("busy")
    )


def _find_free_slots(
    pending: DataFrame,
    busy_bitmaps: DataFrame,
    slots: DataFrame,
    radius_days: int,
    settings: RunSettings,
) -> DataFrame:
    """Return each ``day`` and ``slot`` within ``radius_days`` when a lesson's resources are free.

    A resource's bookings are stored as one bitmap per week, so claims are joined by week before
    being exploded into days and slots.
    """
    original_date = col("lesson_date")
    day = col("day")
    first_day, last_day = _reschedule_date_bounds(radius_days, settings)
    weeks = sequence(week_start(first_day), last_day, expr("INTERVAL 7 DAYS"))
    # The bell schedule has at most seven slots, so the collected array is small.
    slot_numbers = slots.select(collect_list("lesson_number")).scalar()
    return (
        lookup(
            pending.withColumn("week", explode(weeks)),
            busy_bitmaps,
            ["resource", "week"],
            "left",
        )
        .groupBy(*_LESSON_ID_KEY, *_TIME_KEY, "week")
        .agg(zeroifnull(bit_or("busy")).alias("busy"))
        .withColumn("day", explode(sequence("week", date_add("week", 6))))
        .filter(
            day.between(first_day, last_day)
            & ((weekday(day) != _SUNDAY) | (day == original_date))
        )
        .withColumn("bells", slot_numbers)
        .withColumn("slot", explode("bells"))
        .filter(getbit("busy", _slot_bit_position(day, "slot")) == 0)
    )


def _reschedule_date_bounds(
    radius_days: int, settings: RunSettings
) -> tuple[Column, Column]:
    """Return the earliest and latest dates a lesson may move to.

    The bounds are clamped to the calendar if the original date is inside it.
    """
    in_calendar = settings.in_calendar("lesson_date")
    return (
        greatest(
            date_sub("lesson_date", radius_days),
            when(in_calendar, settings.calendar_start),
        ),
        least(
            date_add("lesson_date", radius_days),
            when(in_calendar, settings.calendar_end),
        ),
    )


def _propose_moves(
    pending: DataFrame, free_slots: DataFrame, attempt: int
) -> DataFrame:
    """Return the pending claims, moved to each lesson's nearest free slot.

    Distances get more jitter with every attempt, so competing lessons spread across the free slots
    instead of repeatedly proposing the same one.
    """
    days_moved = F.abs(datediff("day", "lesson_date"))
    distance = _SLOTS_PER_DAY * days_moved + F.abs(col("slot") - col("lesson_number"))
    jitter = pmod(
        xxhash64("lesson_id", "day", "slot", lit(attempt)), 4 ** min(attempt, 15)
    )
    best_slots = free_slots.groupBy(*_LESSON_ID_KEY).agg(
        F.min(struct(distance + jitter, "day", "slot")).alias("best")
    )
    return lookup(pending, best_slots, _LESSON_ID_KEY).selectExpr(
        *_LESSON_ID_KEY,
        "resource",
        "best.day AS lesson_date",
        "best.slot AS lesson_number",
    )
