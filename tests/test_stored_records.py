"""Jobs return the same results on stored tables as on their source feeds."""

import pytest

from termhouse.analytics import activity, rooms, schedules
from termhouse.model.warehouse import (
    AGG_MONTHLY_SUBJECT_METRICS,
    AGG_WEEKLY_GROUP_METRICS,
    DIM_SUBJECT,
)
from termhouse.operational.records import StoredRecords
from termhouse.plain_sql import get_statement
from termhouse.plans.full_load import complete_load
from termhouse.reports.publishing import REPORTS
from termhouse.settings import DEFAULT_RUN
from termhouse.sources.inputs import ParquetInputs
from termhouse.sources.store import create_scratch_store
from termhouse.warehouse.dimensions import with_group_names
from termhouse.warehouse.facts import named_activity_facts, named_lesson_facts

ANALYSES = {
    "activity_during_lessons": schedules.commands_in_class,
    "group_timetable_clashes": schedules.group_clashes,
    "lookup_results": schedules.replayed_lookups,
    "room_double_bookings": rooms.double_bookings,
    "user_sessions": activity.visits,
}


@pytest.fixture(scope="module")
def stored(spark, tables):
    return complete_load(
        create_scratch_store(spark), ParquetInputs(spark, tables.folder), DEFAULT_RUN
    )


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.name)
def test_report_on_stored_tables_matches_reference_sql(stored, tables, report):
    result = report.build(StoredRecords(stored), DEFAULT_RUN.run_date)
    tables.assert_matches(result, get_statement(report.name), in_order=True)


@pytest.mark.parametrize("name", ANALYSES)
def test_analysis_on_stored_tables_matches_reference_sql(stored, tables, name):
    tables.assert_matches(ANALYSES[name](StoredRecords(stored)), get_statement(name))


def test_full_load_facts_match_reference_sql(stored, tables):
    lessons_df = named_lesson_facts(stored).drop("lesson_key")
    tables.assert_matches(lessons_df, get_statement("lesson_facts_without_keys"))
    tables.assert_matches(
        named_activity_facts(stored), get_statement("fact_user_actions")
    )


def test_full_load_rollups_match_reference_sql(stored, tables):
    weekly_df = with_group_names(
        stored, stored.read(AGG_WEEKLY_GROUP_METRICS).drop("load_date")
    )
    tables.assert_matches(weekly_df, get_statement("weekly_group_metrics"))

    monthly_df = stored.read(AGG_MONTHLY_SUBJECT_METRICS).drop("load_date")
    joined_df = monthly_df.join(stored.read(DIM_SUBJECT), "subject_key")
    columns = ["month_key", "subject_name", *monthly_df.columns[2:]]
    tables.assert_matches(
        joined_df.select(*columns), get_statement("monthly_subject_metrics")
    )
