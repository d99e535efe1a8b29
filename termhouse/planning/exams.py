"""Exam scheduling that gives each group at most one exam per period."""

from pyspark.sql import DataFrame

from termhouse.operational.records import Records
from termhouse.operators.colouring import assign_greedy_colours
from termhouse.operators.joins import lookup
from termhouse.operators.keys import number_rows
from termhouse.operators.sets import count_partners, build_shared_sets
from termhouse.sources.scratch import materialise


def assign_exam_periods(records: Records) -> DataFrame:
    """Assign each examined subject a 1-based period and count its ``conflicts``.

    Two subjects conflict if a group is examined in both. Each subject gets the earliest period not
    used by a conflicting subject.
    """
    exams = records.attendance_rows.filter("lesson_type = 'EXAM'")
    group_subjects = materialise(
        exams.selectExpr("group_name AS set_id", "subject_name").distinct()
    )
    subjects = number_rows(
        group_subjects.select("subject_name").distinct(), ["subject_name"], "member"
    )
    sets = build_shared_sets(
        lookup(group_subjects, subjects, ["subject_name"]).drop("subject_name")
    )
    conflict_counts = subjects.join(count_partners(sets), "member", "left")
    return conflict_counts.join(
        assign_greedy_colours(sets), "member", "left"
    ).selectExpr(
        "subject_name",
        "coalesce(partners, 0) AS conflicts",
        "1 + coalesce(colour, 0) AS exam_period",
    )
