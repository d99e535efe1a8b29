"""Delivery jobs exposed as queries over the ``feed_lines`` table in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from termhouse.delivery.files import through_files
from termhouse.delivery.intake import (
    read_valid_lines,
    stage_files,
    build_staging_report,
)
from termhouse.delivery.parsing import explode_errors, parse_lines
from termhouse.sources.inputs import ParquetInputs
from termhouse.sources.scratch import new_folder
from termhouse.sources.store import create_scratch_store


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the delivery to CSV files and read the valid lines back as typed rows.

    Nulls and empty strings stay distinct. Invalid lines are quarantined without affecting others.
    """
    lines = ParquetInputs(spark, data_dir)["feed_lines"]
    reloaded_df = through_files(lines, new_folder(spark, "delivery"))
    return read_valid_lines(create_scratch_store(spark), reloaded_df)


def gate_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the delivery file by file, and report which files were accepted.

    A single invalid line rejects the whole file, so the sender can correct and resend it without
    creating duplicate rows.
    """
    lines = ParquetInputs(spark, data_dir)["feed_lines"]
    return build_staging_report(stage_files(create_scratch_store(spark), lines))


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each malformed line and each type, length or allowed-value violation with its reason.

    The report tells the sender what to correct. ``field_no`` is 1-based, and 0 indicates a
    malformed line.
    """
    lines = ParquetInputs(spark, data_dir)["feed_lines"]
    return explode_errors(parse_lines(lines), "line_id", "feed")
