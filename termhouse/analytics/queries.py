"""Analytics queries over a directory of input tables, using the default run settings."""

from pyspark.sql import DataFrame, SparkSession

from termhouse.analytics import activity, estimates, membership, rooms, schedules
from termhouse.model.feeds import ACTION_FEED
from termhouse.operational.records import CleanFeeds
from termhouse.settings import DEFAULT_RUN
from termhouse.sources.inputs import ParquetInputs
from termhouse.sources.store import create_scratch_store
from termhouse.warehouse.facts import LESSON_NATURAL_KEY
from termhouse.warehouse.history import build_user_versions

_CALENDAR_RANGE = (DEFAULT_RUN.calendar_start, DEFAULT_RUN.calendar_end)


def activity_by_group_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly activity by each user's group as of the event date.

    Unlike in the weekly rollup, a later transfer does not restate historical activity.
    """
    inputs = ParquetInputs(spark, data_dir)
    feeds = CleanFeeds(inputs)
    versions = build_user_versions(feeds, inputs["group_changes"])
    return membership.compute_point_in_time_group_activity(feeds.events(), versions)


def group_headcount_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each group's members, arrivals and departures for every Monday in the calendar range.

    Transfers reverted between two consecutive Monday snapshots are not reported.
    """
    inputs = ParquetInputs(spark, data_dir)
    versions = build_user_versions(CleanFeeds(inputs), inputs["group_changes"])
    return membership.compute_weekly_headcounts(versions, *_CALENDAR_RANGE)


def room_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly time and seat utilisation for each room.

    Unused rooms are included, and a double-booked slot counts only once.
    """
    return rooms.compute_monthly_room_utilisation(
        CleanFeeds.in_folder(spark, data_dir), DEFAULT_RUN
    )


def teaching_load_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate teaching load by month, building and lesson type, with all subtotals.

    The ``all_...`` flags distinguish subtotal nulls from the nulls of online or untyped lessons.
    """
    return rooms.compute_teaching_totals(
        CleanFeeds.in_folder(spark, data_dir), DEFAULT_RUN
    )


def room_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rooms booked for more than one lesson in the same slot.

    The lessons must differ in subject or type; groups sharing a lesson are not a double booking.
    """
    return rooms.double_bookings(CleanFeeds.in_folder(spark, data_dir))


def overfull_lessons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lessons that exceed room capacity and report the seat shortfall.

    Online lessons and rooms with unknown capacity are excluded.
    """
    over_capacity = rooms.find_lessons_over_capacity(
        CleanFeeds.in_folder(spark, data_dir), DEFAULT_RUN
    )
    return over_capacity.selectExpr(
        *LESSON_NATURAL_KEY,
        "total_students",
        "capacity",
        "total_students - capacity AS missing_seats"
    )


def group_timetable_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups scheduled for more than one lesson in the same slot.

    Online lessons are included. The number of affected students is the group's headcount.
    """
    return schedules.group_clashes(CleanFeeds.in_folder(spark, data_dir))


def group_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise start and end times, idle slots and building counts per group and teaching day.

    Identifies groups that have gaps between lessons or need to change buildings.
    """
    return schedules.summarise_teaching_days(CleanFeeds.in_folder(spark, data_dir))


def student_week_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each student's timetable for the week of the run date.

    If several lessons share a slot, the first by name is shown.
    """
    feeds = CleanFeeds.in_folder(spark, data_dir)
    return schedules.publish_timetables(
        create_scratch_store(spark), feeds, DEFAULT_RUN.run_date
    )


def lookup_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lead time and number of matching lessons for each timetable lookup.

    Lookups are replayed against the timetable of the user's group to identify empty results.
    """
    return schedules.replayed_lookups(CleanFeeds.in_folder(spark, data_dir))


def activity_during_lessons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each group's commands sent during its lessons.

    Slots are start-inclusive and end-exclusive. A command counts once even if lessons overlap.
    """
    return schedules.commands_in_class(CleanFeeds.in_folder(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and monthly active users for every date in the calendar range.

    This backfills the recurring reports, but excludes actions after each report date.
    """
    return activity.count_rolling_active_users(
        CleanFeeds.in_folder(spark, data_dir), *_CALENDAR_RANGE
    )


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each user's actions with a 30-minute inactivity timeout.

    Sessions can span midnight, and every action belongs to exactly one session.
    """
    return activity.visits(CleanFeeds.in_folder(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for each user cohort.

    A user's cohort is the week of their earliest action.
    """
    return activity.compute_weekly_retention(CleanFeeds.in_folder(spark, data_dir))


def onboarding_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new users who choose a group, send a command and call the API in their first week.

    Steps must be completed in that order, so the counts show where users drop off.
    """
    return activity.compute_weekly_funnel(CleanFeeds.in_folder(spark, data_dir))


def command_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between consecutive commands.

    Transitions never cross session boundaries. Shares sum to 1 for each ``from_command``.
    """
    return activity.count_command_transitions(CleanFeeds.in_folder(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly, monthly and all-time active users from stored daily sketches.

    Sketches are mergeable, so longer periods do not require rescanning the log.
    """
    feeds = CleanFeeds.in_folder(spark, data_dir)
    return estimates.estimate_users_by_period(
        estimates.store_daily_sketches(create_scratch_store(spark), feeds)
    )


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of session length per month.

    Sessions are exact; percentiles are approximate to avoid sorting a whole month in one task.
    """
    return estimates.estimate_session_length_percentiles(
        CleanFeeds.in_folder(spark, data_dir)
    )


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with at least 0.2% of the raw log's rows, and their estimated row counts.

    Duplicates and unknown accounts are included because they also add load to the service.
    """
    return estimates.find_heavy_hitters(
        ParquetInputs(spark, data_dir)[ACTION_FEED.table]
    )
