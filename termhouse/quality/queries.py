"""Query entry points that run the data quality audits on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from termhouse.operational.loading import count_rejections_by_reason
from termhouse.operational.records import CleanFeeds
from termhouse.operators.versions import find_invalid_versions
from termhouse.quality import audits
from termhouse.settings import DEFAULT_RUN
from termhouse.sources.inputs import ParquetInputs
from termhouse.sources.scratch import materialise
from termhouse.sources.store import create_scratch_store
from termhouse.warehouse.history import build_user_versions


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each of the feeds' 13 required columns.

    The load rejects these rows, so this previews how much of each feed would be lost.
    """
    return audits.count_nulls(CleanFeeds.in_folder(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the duplicate keys in each feed and count their distinct row variants.

    One variant means harmless exact duplicates. More mean the load must resolve conflicting rows.
    """
    return audits.find_duplicate_keys(CleanFeeds.in_folder(spark, data_dir))


def check_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed rows that violate each of the six validation rules.

    Failing rows are stored with their rule name. Nulls do not count as violations.
    """
    return audits.audit_rules(
        create_scratch_store(spark), CleanFeeds.in_folder(spark, data_dir)
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values that match no loaded user, group, room, slot or calendar day.

    These values cause the load to drop the row, null out the reference or quarantine the row.
    """
    return audits.find_dangling_references(
        CleanFeeds.in_folder(spark, data_dir), DEFAULT_RUN
    )


def check_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user versions with inverted or overlapping validity intervals.

    These come from same-day or backdated transfers. Transfers are applied without date validation,
    so the registrar must correct them.
    """
    inputs = ParquetInputs(spark, data_dir)
    versions = build_user_versions(CleanFeeds(inputs), inputs["group_changes"])
    return find_invalid_versions(
        materialise(versions.drop("is_admin", "is_current")), "tg_id"
    )


def match_unknown_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for misspelled group names whose timetable rows would be dropped.

    A known group is suggested if it is within edit distance 1, ignoring case and leading or
    trailing spaces.
    """
    return audits.suggest_group_names(CleanFeeds.in_folder(spark, data_dir))


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load and count the rows it would quarantine, by table and reason."""
    return count_rejections_by_reason(CleanFeeds.in_folder(spark, data_dir))
