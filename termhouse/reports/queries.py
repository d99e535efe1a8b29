"""Run the standard reports on a directory of input tables, using the default run date."""

from pyspark.sql import DataFrame, SparkSession

from termhouse.model.operational import OPERATIONAL_TABLES
from termhouse.operational.queries import create_loaded_store
from termhouse.operational.records import CleanFeeds
from termhouse.reports import standard
from termhouse.reports.publishing import summarise_publication, publish
from termhouse.settings import DEFAULT_RUN

_RUN_DATE = DEFAULT_RUN.run_date


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all ten reports from a loaded store and return a summary of the output.

    Publishing is atomic and overwrites any existing reports for the same run date.
    """
    store = create_loaded_store(spark, data_dir, *OPERATIONAL_TABLES)
    return summarise_publication(publish(store, _RUN_DATE), _RUN_DATE)


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct active users per day over the last 30 days.

    Sorted by date descending. Days with no actions are omitted.
    """
    return standard.active_users_by_day(
        CleanFeeds.in_folder(spark, data_dir), _RUN_DATE
    )


def weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users active in the last 7 days."""
    return standard.active_users(
        CleanFeeds.in_folder(spark, data_dir), _RUN_DATE, 7, "wau"
    )


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users active in the last 30 days."""
    return standard.active_users(
        CleanFeeds.in_folder(spark, data_dir), _RUN_DATE, 30, "mau"
    )


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by action count over the last 30 days.

    Includes each user's group and number of active days. Ties are broken by lowest ``tg_id``.
    """
    return standard.busiest_users(CleanFeeds.in_folder(spark, data_dir), _RUN_DATE)


def command_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invocations and distinct users per command over the last 7 days.

    Sorted by usage descending. Unnamed commands are grouped into a separate row.
    """
    return standard.usage_by_command(CleanFeeds.in_folder(spark, data_dir), _RUN_DATE)


def commands_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count command invocations by hour of day over the last 7 days.

    Shows the service's peak hours and the commands that drive them.
    """
    return standard.usage_by_hour(CleanFeeds.in_folder(spark, data_dir), _RUN_DATE)


def group_week_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each study group's lessons by type for the week of the run date.

    Sorted by total descending. Seminars, exams and unknown types count only toward the total.
    """
    return standard.lessons_this_week(CleanFeeds.in_folder(spark, data_dir), _RUN_DATE)


def free_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rooms that are free in slot 3 on the run date.

    Any loaded lesson occupies its room, even if no known group attends it.
    """
    return standard.rooms_without_lesson(
        CleanFeeds.in_folder(spark, data_dir), _RUN_DATE
    )


def daily_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new users per day over the last 30 days.

    Based on account creation time, not on REGISTRATION actions.
    """
    return standard.new_users_by_day(CleanFeeds.in_folder(spark, data_dir), _RUN_DATE)


def group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per study group, including users with no group.

    Sorted by count descending. The counts sum to the total number of users.
    """
    return standard.users_by_group(CleanFeeds.in_folder(spark, data_dir))
