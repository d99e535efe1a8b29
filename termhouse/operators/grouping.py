"""Per-key deduplication and aggregation helpers.

These use aggregates rather than windows so that partial aggregation runs before the shuffle.
Even a hot key then shuffles only one row per task.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, isnull, size, struct

from termhouse.functions.columns import ColumnOrName
from termhouse.operators.joins import lookup


def first_row(order_by: Sequence[ColumnOrName], columns: Sequence[str] = ()) -> Column:
    """Aggregate a group to its first row by ``order_by``, ascending with nulls last.

    The result is a struct containing the ``order_by`` columns passed by name, plus ``columns``.
    """
    sort_keys = [expr for column in order_by for expr in (isnull(column), column)]
    sort_names = {column for column in order_by if isinstance(column, str)}
    return F.min(
        struct(*sort_keys, *[column for column in columns if column not in sort_names])
    )


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key by ``order_by``, ascending with nulls last.

    Null keys form one group. Ties are broken by the remaining columns, so the result does not
    depend on input order.
    """
    value_cols = [column for column in df.columns if column not in key]
    deduplicated_df = df.groupBy(*key).agg(
        first_row(order_by, value_cols).alias("survivor")
    )
    return deduplicated_df.select(
        *[c if c in key else f"survivor.{c}" for c in df.columns]
    )


def count_distinct_low_cardinality(column: ColumnOrName) -> Column:
    """Count distinct values exactly, for groups whose distinct values fit in memory.

    Unlike ``count_distinct``, it needs one shuffle rather than two, and using several in one
    aggregation does not expand the input rows.
    """
    return size(collect_set(column)).cast("bigint")


def find_conflicting_rows(
    df: DataFrame, key: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return all rows for keys that have conflicting values in ``value_cols``.

    Conflicts are rare, so this is a useful prefilter for expensive steps such as distinct counts.
    """
    values = struct(*value_cols)
    keys_df = df.groupBy(*key).agg((F.min(values) != F.max(values)).alias("differs"))
    return lookup(
        df, keys_df.filter("differs").select(*key), key, "semi", nulls_match=True
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def row_count_subquery(df: DataFrame) -> Column:
    """Return the row count of ``df`` as a scalar subquery."""
    return df.select(count("*")).scalar()
