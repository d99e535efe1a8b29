"""Insert and upsert rows into a stored table by its key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, lit

from termhouse.model.table import Table
from termhouse.operators.joins import lookup, null_safe_anti_join
from termhouse.operators.keys import number_rows, with_sparse_keys
from termhouse.sources.periods import read_touched
from termhouse.sources.scratch import materialise, persist_and_aggregate, release
from termhouse.sources.store import Snapshot, Transaction, create_empty_df


def filter_new_rows(snapshot: Snapshot, table: Table, rows: DataFrame) -> DataFrame:
    """Return the rows whose key is not already in the table."""
    return (
        null_safe_anti_join(rows, snapshot.read(table), table.key)
        if snapshot.parts(table)
        else rows
    )


def get_new_rows_with_ids(
    snapshot: Snapshot, table: Table, rows: DataFrame
) -> DataFrame:
    """Apply ``filter_new_rows`` and assign IDs in key order from the table's sequence, if any."""
    new_rows = filter_new_rows(snapshot, table, rows)
    if table.serial is None:
        return new_rows
    return number_rows(new_rows, table.key, table.serial, snapshot.next_id(table))


def insert_missing(tx: Transaction, table: Table, rows: DataFrame) -> None:
    """Insert rows with new keys, leaving existing rows unchanged. ``rows`` must be unique by key."""
    tx.append(table, get_new_rows_with_ids(tx, table, rows))


def append_new_distinct_rows(
    tx: Transaction, table: Table, rows: DataFrame, entity_key: str
) -> DataFrame:
    """Append the distinct rows not yet in a date-partitioned table and return them as written.

    Only existing rows with the same ``entity_key`` and day are compared. A single aggregation
    deduplicates both against those rows and within ``rows``, combining duplicates map-side.
    """
    existing = read_touched(tx, table, rows.select(entity_key, table.day.alias("day")))
    incoming = rows.select(*table.columns, lit(False).alias("_seen"))
    combined = incoming.union(existing.withColumn("_seen", lit(True)))
    deduplicated = combined.groupBy(*table.columns).agg(bool_or("_seen").alias("_seen"))
    prior_paths = set(tx.written)
    tx.append(table, deduplicated.filter("NOT _seen"))
    new_paths = [
        path for path in tx.written - prior_paths if path.startswith(f"{table.name}/")
    ]
    if not new_paths:
        return create_empty_df(tx.spark, table.schema)
    return tx.spark.read.schema(table.schema).parquet(*map(tx.folder.path, new_paths))


def union_with_stored(
    snapshot: Snapshot, table: Table, new_rows: DataFrame
) -> DataFrame:
    """Union ``new_rows`` with the table's existing rows, keeping only their common columns."""
    columns = [column for column in table.columns if column in new_rows.columns]
    incoming = new_rows.select(*columns)
    return (
        incoming.union(snapshot.read(table).select(*columns))
        if snapshot.parts(table)
        else incoming
    )


def with_stable_keys(snapshot: Snapshot, table: Table, rows: DataFrame) -> DataFrame:
    """Add surrogate keys, reusing those of existing rows and generating new ones for the rest."""
    if snapshot.parts(table):
        existing_keys = snapshot.read(table).select(*table.key, table.serial)
        rows = lookup(rows, existing_keys, table.key, "left", nulls_match=True)
    return with_sparse_keys(rows, table.key, table.serial, snapshot.next_id(table))


def upsert(tx: Transaction, table: Table, rows: DataFrame) -> None:
    """Upsert ``rows`` by key, replacing matching rows and inserting the rest.

    Only the incoming rows are written. For a date-partitioned table, only the affected partitions
    are read.
    """
    if not tx.parts(table):
        tx.append(table, rows)
        return
    staged, partitions = _stage_rows(table, rows)
    if partitions != []:
        tx.retire(table, staged.select(*table.key), partitions)
        tx.append(table, staged)
    release(staged)


def upsert_counts(tx: Transaction, table: Table, rows: DataFrame) -> None:
    """Merge ``rows`` into an aggregate table by summing every non-key column per key."""
    sums = [F.sum(name).alias(name) for name in table.columns if name not in table.key]
    increments = rows.groupBy(*table.key).agg(*sums)
    if not tx.parts(table):
        tx.append(table, increments)
        return
    increments, partitions = (
        _stage_rows(table, increments) if table.dated_by else (increments, None)
    )
    totals = (
        increments.unionByName(tx.read(table, partitions))
        .groupBy(*table.key)
        .agg(*sums)
    )
    tx.replace(table, totals, partitions)
    release(increments)


def _stage_rows(table: Table, rows: DataFrame) -> tuple[DataFrame, list[str] | None]:
    """Materialise ``rows`` and return them with the affected partitions (``None`` means all)."""
    if table.dated_by:
        return persist_and_aggregate(materialise, rows, table.parts_of(table.day))
    rows, row_count = persist_and_aggregate(materialise, rows)
    return rows, None if row_count else []
