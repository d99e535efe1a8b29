"""Ingest a delivery, accepting either every valid line or only fully valid files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, when

from termhouse.delivery.parsing import (
    parse_lines,
    cast_feed_fields,
    to_typed_rows,
    with_rejection_reasons,
)
from termhouse.model.feeds import FEEDS, Feed
from termhouse.model.operational import OPERATIONAL_TABLES
from termhouse.model.table import Table
from termhouse.model.warehouse import WAREHOUSE_TABLES
from termhouse.operational.loading import load_tables
from termhouse.operational.records import CleanFeeds
from termhouse.operators.grouping import union_all
from termhouse.operators.integrity import verify_keys
from termhouse.operators.joins import lookup, null_safe_anti_join
from termhouse.session import run_concurrently
from termhouse.settings import RunSettings
from termhouse.sources.merges import upsert
from termhouse.sources.scratch import checkpoint, materialise
from termhouse.sources.store import WHOLE_TABLE_PARTITION, Snapshot, TableStore
from termhouse.warehouse.star import update_star

FILE_KEY = ("feed", "file_name")
_QUARANTINE_COLUMNS = (*FILE_KEY, "line_no", "line_text", "reasons")

QUARANTINE_LINES = Table("quarantine_lines")
FILE_VERDICTS = Table("file_verdicts", key=FILE_KEY)
REFUSED_FILES = Table("refused_files")
STAGING_TABLES = {feed: Table(f"staged_{feed.name}") for feed in FEEDS}


def read_valid_lines(
    store: TableStore, lines: DataFrame, partition: str = WHOLE_TABLE_PARTITION
) -> DataFrame:
    """Return valid lines as typed rows and quarantine the rest with their location and raw text."""
    validated_df = checkpoint(with_rejection_reasons(parse_lines(lines)))
    with store.transaction() as tx:
        tx.replace_part(
            QUARANTINE_LINES,
            validated_df.filter("reasons IS NOT NULL").select(*_QUARANTINE_COLUMNS),
            partition,
        )
    return to_typed_rows(validated_df.filter("reasons IS NULL"))


def ingest_delivery(
    store: TableStore, lines: DataFrame, settings: RunSettings
) -> Snapshot:
    """Stage and incrementally load the run date's valid files, updating the star schema if present.

    Existing rows keep their values, IDs and keys, and readers never see unverified data.
    If the job fails after staging, rerunning it for the same date completes the load.
    """
    partition = f"files-{settings.run_date}"
    staging_snapshot = stage_files(store, lines, partition)
    inputs = {
        feed.table: staging_snapshot.read(table, [partition]).drop(*FILE_KEY, "line_no")
        for feed, table in STAGING_TABLES.items()
    }
    with store.transaction() as tx:
        load_tables(tx, CleanFeeds(inputs, settings), OPERATIONAL_TABLES, partition)
        jobs = [partial(verify_keys, tx.read, OPERATIONAL_TABLES)]
        if all(map(tx.has, WAREHOUSE_TABLES)):
            jobs.append(partial(update_star, tx, settings))
        run_concurrently(tx.spark, jobs)
    return store.snapshot()


def stage_files(
    store: TableStore, lines: DataFrame, partition: str = WHOLE_TABLE_PARTITION
) -> Snapshot:
    """Append each fully valid file to its feed's staging table and quarantine the other files.

    Previously accepted files are skipped. Previously rejected files are revalidated, since they may
    have been corrected.
    """
    with store.transaction() as tx:
        if tx.has(FILE_VERDICTS):
            lines = null_safe_anti_join(
                lines, tx.read(FILE_VERDICTS).filter("accepted"), FILE_KEY
            )
        validated_df = checkpoint(with_rejection_reasons(parse_lines(lines)))
        verdicts_df = materialise(_build_file_verdicts(lines, validated_df))

        def stage_feed(feed: Feed) -> None:
            feed_df = validated_df.filter(col("feed") == feed.name)
            fields = cast_feed_fields(feed)
            accepted_df = lookup(
                feed_df,
                verdicts_df.filter("accepted").select(*FILE_KEY),
                FILE_KEY,
                "semi",
            )
            typed_df = accepted_df.withColumns(fields).select(
                *FILE_KEY, "line_no", *fields
            )
            tx.append(STAGING_TABLES[feed], typed_df, partition)

        def quarantine_files() -> None:
            rejected_df = verdicts_df.filter("NOT accepted").select(
                *FILE_KEY, "first_bad_line"
            )
            quarantine_df = lookup(
                lines.select(*FILE_KEY, "line_no", "line_text"), rejected_df, FILE_KEY
            )
            if tx.has(REFUSED_FILES):
                quarantine_df = quarantine_df.union(
                    null_safe_anti_join(tx.read(REFUSED_FILES), verdicts_df, FILE_KEY)
                )
            tx.replace(REFUSED_FILES, quarantine_df)

        jobs = [partial(stage_feed, feed) for feed in FEEDS]
        run_concurrently(
            tx.spark,
            [*jobs, quarantine_files, partial(upsert, tx, FILE_VERDICTS, verdicts_df)],
        )
    return store.snapshot()


def _build_file_verdicts(lines: DataFrame, validated_df: DataFrame) -> DataFrame:
    """Aggregate validation results per file in ``lines``, including files with no data lines."""
    bad_line_no = when(isnotnull("reasons"), col("line_no"))
    return (
        union_all(
            [
                validated_df.select(*FILE_KEY, "line_no", "reasons"),
                lines.select(*FILE_KEY),
            ]
        )
        .groupBy(*FILE_KEY)
        .agg(
            count("line_no").alias("data_lines"),
            count("reasons").alias("bad_lines"),
            F.min(bad_line_no).alias("first_bad_line"),
            (count("reasons") == 0).alias("accepted"),
        )
    )


def build_staging_report(snapshot: Snapshot) -> DataFrame:
    """Return each file's validation result and staged row count."""
    staged_df = union_all(
        snapshot.read(table).select(*FILE_KEY) for table in STAGING_TABLES.values()
    )
    counts_df = staged_df.groupBy(*FILE_KEY).agg(count("*").alias("staged_rows"))
    return (
        snapshot.read(FILE_VERDICTS)
        .join(counts_df, list(FILE_KEY), "left")
        .fillna(0, ["staged_rows"])
    )


def compute_staging_totals(snapshot: Snapshot) -> DataFrame:
    """Aggregate the output of ``build_staging_report`` by feed."""
    sums = [
        F.sum(name).alias(name) for name in ("data_lines", "bad_lines", "staged_rows")
    ]
    rejected_count = count_if(~col("accepted")).alias("refused_files")
    return (
        build_staging_report(snapshot)
        .groupBy("feed")
        .agg(count("*").alias("files"), rejected_count, *sums)
    )
