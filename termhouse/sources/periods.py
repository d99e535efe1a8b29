"""Read date-partitioned tables with partition pruning."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit, sort_array

from termhouse.model.table import Table
from termhouse.operators.joins import lookup
from termhouse.sources.store import Snapshot, create_empty_df


def read_since(snapshot: Snapshot, table: Table, since: date) -> DataFrame:
    """Read the rows dated on or after ``since``, pruning earlier partitions."""
    partitions = [
        part for part in snapshot.parts(table) if part >= table.part_of(since)
    ]
    return snapshot.read(table, partitions).filter(table.day >= since)


def read_touched(
    snapshot: Snapshot, table: Table, affected_keys: DataFrame
) -> DataFrame:
    """Read the rows that match ``affected_keys`` on all of its columns, including ``day``.

    Used to find the existing rows that an incoming batch may duplicate or update. Reads are pruned
    to the affected partitions, and to the affected days where data is stored by day. For a small
    batch, the stored rows are scanned without a shuffle. Returns an empty DataFrame if the table
    does not exist yet.
    """
    if not snapshot.parts(table):
        return create_empty_df(snapshot.spark, table.schema)
    sorted_days = sort_array(collect_set("day")).cast("array<string>")
    partitions, days = affected_keys.agg(table.parts_of("day"), sorted_days).first()
    df = snapshot.read(table, partitions, days).withColumn("day", table.day)
    recent = df.filter(col("day") >= lit(next(iter(days), None)).cast("date"))
    return lookup(
        recent, affected_keys.distinct(), affected_keys.columns, "semi"
    ).select(*table.columns)
