"""Surrogate key generation without a sequence or a shuffle to a single partition."""

import json
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from termhouse.sources.scratch import checkpoint, persist_and_aggregate

# monotonically_increasing_id() stores the row position in these low bits and the partition id above.
_POSITION_BITS = 33
# approx_top_k is exact as long as the number of distinct values does not exceed its capacity.
_MAX_PARTITIONS = 1_000_000


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    name: str,
    start: int = 1,
    num_partitions: int | None = None,
    merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add consecutive row numbers from ``start``, ascending by ``order_by`` with nulls last.

    Rows are range-partitioned on all ``order_by`` columns, so a hot value in the leading column
    spans many partitions. Each partition is numbered independently, and a checkpoint makes the
    numbers stable. Partition sizes counted during that write give the offsets that make the numbers
    globally consecutive.

    ``merge_fn`` can aggregate rows with equal ``order_by`` values before numbering. They are
    already colocated, so this needs no extra shuffle.
    """
    sort_keys = [asc_nulls_last(column) for column in order_by]
    partitioned_df = df.repartitionByRange(
        *([num_partitions] if num_partitions else []), *sort_keys
    )
    sorted_df = merge_fn(partitioned_df).sortWithinPartitions(*sort_keys)
    numbered_df = sorted_df.select(monotonically_increasing_id().alias(name), "*")

    partition_id = shiftright(name, _POSITION_BITS).cast("int")
    capacity = lit(_MAX_PARTITIONS)
    rows_per_partition = call_function("approx_top_k", partition_id, capacity, capacity)
    numbered_df, counts = persist_and_aggregate(
        checkpoint, numbered_df, rows_per_partition
    )
    partition_sizes = dict(counts)
    max_partition_id = max(partition_sizes, default=0)
    if max_partition_id >= _MAX_PARTITIONS:
        raise ValueError(f"cannot number rows in over {_MAX_PARTITIONS} partitions")

    first_ids = accumulate(
        (partition_sizes.get(i, 0) for i in range(max_partition_id)), initial=start
    )
    offsets = [first_id - (i << _POSITION_BITS) for i, first_id in enumerate(first_ids)]
    # Send the array to the JVM as JSON in one call; F.lit would make one call per partition.
    offsets_array = from_json(lit(json.dumps(offsets)), "array<bigint>")
    return numbered_df.withColumn(name, col(name) + offsets_array[partition_id])


def with_sparse_keys(
    df: DataFrame, key: Sequence[str], name: str, start: int = 1
) -> DataFrame:
    """Assign unique, possibly non-consecutive ids from ``start`` without a shuffle.

    If the column exists, only its nulls are filled. Sorting each partition by ``key`` keeps the ids
    deterministic across task retries. Materialise the result before reusing it.
    """
    generated_id = monotonically_increasing_id() + start
    surrogate_key = coalesce(name, generated_id) if name in df.columns else generated_id
    return df.sortWithinPartitions(*key).withColumn(name, surrogate_key)
