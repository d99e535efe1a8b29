"""Verify the invariants of the planning jobs with brute-force checks."""

from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import pytest

from termhouse.operational.records import CleanFeeds
from termhouse.planning import queries
from termhouse.planning.repair import repaired_timetable
from termhouse.settings import RunSettings
from tests.graphs import (
    assert_first_fit,
    solve_exact_pagerank,
    smallest_reachable,
    build_weighted_adjacency,
)
from tests.support import to_multiset, frame, collect_row_counts

LESSON_COLUMNS = (
    "subject_name, lesson_type, building, auditorium_number, lesson_number, lesson_date"
)


@pytest.fixture(scope="module")
def groups(tables):
    return [
        name
        for (name,) in tables.ask("SELECT name FROM extract_groups", "extract_groups")
    ]


@pytest.fixture(scope="module")
def meetings(tables):
    sql = "SELECT list(group_name) FROM link_groups WHERE building IS NOT NULL GROUP BY lesson_id"
    return build_weighted_adjacency(
        names for (names,) in tables.ask(sql, "link_groups")
    )


def test_group_components_match_connected_components(spark, tables, groups, meetings):
    roots = {name: name for name in groups} | smallest_reachable(meetings)
    sizes = Counter(roots.values())
    expected = to_multiset((name, root, sizes[root]) for name, root in roots.items())
    assert (
        collect_row_counts(queries.group_components(spark, tables.folder)) == expected
    )


def test_group_centrality_matches_exact_pagerank(spark, tables, groups, meetings):
    ranks = dict.fromkeys(groups, 1.0) | solve_exact_pagerank(meetings)
    scores = {name: rank / sum(ranks.values()) for name, rank in ranks.items()}
    rows = queries.group_centrality(spark, tables.folder).collect()
    assert {row.group_name: row.score for row in rows} == pytest.approx(
        scores, rel=1e-3
    )
    assert sum(row.score for row in rows) == pytest.approx(1, abs=1e-9)
    assert all(row.partners == len(meetings.get(row.group_name, ())) for row in rows)


def test_approx_similar_groups_finds_all_pairs_meeting_jaccard_threshold(spark, tables):
    sql = "SELECT group_name, list(subject_name) FROM link_groups GROUP BY ALL"
    subjects = {group: set(names) for group, names in tables.ask(sql, "link_groups")}
    all_pairs = [
        (
            a,
            b,
            len(subjects[a] & subjects[b]),
            len(subjects[a] & subjects[b]) / len(subjects[a] | subjects[b]),
        )
        for a, b in combinations(sorted(subjects), 2)
    ]
    actual = collect_row_counts(queries.approx_similar_groups(spark, tables.folder))
    assert actual and actual == to_multiset(
        pair for pair in all_pairs if pair[3] >= 0.7
    )


def test_exam_periods_are_first_fit_colouring_of_conflict_graph(spark, tables):
    sql = (
        "SELECT list(DISTINCT subject_name) FROM link_groups WHERE lesson_type = 'EXAM'"
    )
    exams_per_group = [
        names for (names,) in tables.ask(f"{sql} GROUP BY group_id", "link_groups")
    ]
    conflicts = build_weighted_adjacency(exams_per_group)
    rows = queries.exam_periods(spark, tables.folder).collect()
    subjects = {name for names in exams_per_group for name in names}
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (s, len(conflicts.get(s, ()))) for s in subjects
    )
    assert_first_fit(
        {row.subject_name: row.exam_period for row in rows}, conflicts, first=1
    )


def test_reassign_rooms_assigns_suitable_room_whenever_available(spark, tables):
    rows = queries.reassign_rooms(spark, tables.folder).collect()
    over_capacity = tables.ask("FROM overfull_lessons", "overfull_lessons")
    assert to_multiset(row[:7] for row in rows) == to_multiset(
        row[:7] for row in over_capacity
    )
    rooms = tables.ask(
        "SELECT building, auditorium_number, capacity FROM load_rooms", "load_rooms"
    )
    sql = "SELECT date_key, lesson_number, building, auditorium_number FROM calendar_lessons"
    booked = set(tables.ask(sql, "calendar_lessons"))
    moved = [row for row in rows if row.new_auditorium_number is not None]
    assigned = to_multiset(
        (r.date_key, r.lesson_number, r.building, r.new_auditorium_number)
        for r in moved
    )
    assert max(assigned.values()) == 1

    for row in rows:
        pool_key = (row.date_key, row.lesson_number, row.building)
        suitable = {
            (room_no, capacity)
            for building, room_no, capacity in rooms
            if building == row.building and room_no is not None
            if (capacity or 0) >= row.total_students
            and (*pool_key, room_no) not in booked
        }
        if row.new_auditorium_number is None:
            assert all((*pool_key, room_no) in assigned for room_no, _ in suitable)
        else:
            assert (row.new_auditorium_number, row.new_capacity) in suitable


def test_repair_resolves_all_conflicts_without_unnecessary_moves(spark, tables):
    rows = queries.repair_timetable(spark, tables.folder).collect()
    sql = f"SELECT {LESSON_COLUMNS} FROM load_lessons WHERE lesson_number IS NOT NULL"
    assert to_multiset(row[:6] for row in rows) == to_multiset(
        tables.ask(sql, "load_lessons")
    )
    groups_by_lesson = defaultdict(list)
    for _, _, group, *lesson in tables.ask("FROM link_groups", "link_groups"):
        groups_by_lesson[tuple(lesson)].append(group)

    def get_bookings(row, room_no, day, slot):
        room = [] if row.building is None else [(row.building, room_no)]
        return [(resource, day, slot) for resource in groups_by_lesson[row[:6]] + room]

    def get_old_bookings(row):
        return get_bookings(
            row, row.auditorium_number, row.lesson_date, row.lesson_number
        )

    def get_new_bookings(row):
        return get_bookings(
            row, row.new_auditorium_number, row.new_lesson_date, row.new_lesson_number
        )

    assert {row.change for row in rows} == {"none", "room", "slot", "day"}
    assert (
        max(
            Counter(
                booking for row in rows for booking in get_new_bookings(row)
            ).values()
        )
        == 1
    )
    unchanged = {
        booking
        for row in rows
        if row.change == "none"
        for booking in get_old_bookings(row)
    }
    for row in rows:
        if row.change == "none":
            assert get_new_bookings(row) == get_old_bookings(row)
        else:
            assert unchanged.intersection(get_old_bookings(row))
            assert row.change != "day" or row.new_lesson_date.isoweekday() != 7


def test_repair_marks_lessons_unplaced_when_no_slot_is_available(spark):
    friday = date(2026, 5, 1)
    sunday = date(2026, 5, 3)
    rows = {
        "raw_slots": [(1, "08:00:00", "09:00:00")],
        "raw_rooms": [],
        "raw_users": [(1, "A", False, None)],
        "raw_lessons": [
            ("A", subject, "LAB", None, None, 1, friday) for subject in "wxyz"
        ],
    }
    feeds = CleanFeeds(
        {name: frame(spark, name, table) for name, table in rows.items()}
    )
    repaired = repaired_timetable(feeds, RunSettings(friday, friday, sunday))
    assert collect_row_counts(repaired, "change", "new_lesson_date") == to_multiset(
        [
            ("none", friday),
            ("day", date(2026, 5, 2)),
            ("unplaced", None),
            ("unplaced", None),
        ]
    )


def test_repair_prefers_same_room_type_and_excludes_gym(spark):
    friday = date(2026, 5, 1)
    rooms = {"1": "LABORATORY", "2": "GYM", "3": "CLASSROOM", "4": "LABORATORY"}
    conflicts = [(subject, 1) for subject in "ab"] + [
        (subject, 2) for subject in "wxyz"
    ]
    rows = {
        "raw_slots": [(1, "08:00:00", "09:00:00"), (2, "10:00:00", "11:00:00")],
        "raw_rooms": [
            ("Room", room_no, "Main", 1, int(room_no), room_type)
            for room_no, room_type in rooms.items()
        ],
        "raw_users": [],
        "raw_lessons": [
            (None, name, "LAB", "Main", "1", slot, friday) for name, slot in conflicts
        ],
    }
    feeds = CleanFeeds(
        {name: frame(spark, name, table) for name, table in rows.items()}
    )
    moved = repaired_timetable(feeds, RunSettings(friday, friday, friday)).filter(
        "change = 'room'"
    )
    assignments = collect_row_counts(moved, "lesson_number", "new_auditorium_number")
    assert assignments == to_multiset([(1, "4"), (2, "4"), (2, "3")])
