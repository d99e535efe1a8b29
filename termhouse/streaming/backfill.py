"""Backfill a streaming job by replaying a table's historical data as newly arriving files."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_percentile, lit

from termhouse.session import run_concurrently
from termhouse.sources.folders import HadoopFolder
from termhouse.sources.scratch import new_folder
from termhouse.sources.store import Snapshot, TableStore
from termhouse.streaming.runner import SHUFFLE_PARTITIONS_CONF, StreamJob, start_stream

_ROWS_PER_STATE_PARTITION = 2_000_000


def replay(
    store: TableStore,
    job: StreamJob,
    df: DataFrame,
    arrival: Column,
    deliveries: int = 3,
) -> Snapshot:
    """Replay ``df`` in similarly sized deliveries, split by the numeric or date column ``arrival``.

    The stream stops after the first delivery and resumes from its checkpoint for the rest.
    """
    folder = HadoopFolder(store.spark, new_folder(store.spark, "replay"))
    landing_path = folder.path("arrived-*")

    def stage(index: int, condition: Column) -> None:
        df.filter(condition).select(*job.columns).write.parquet(
            folder.path(f"waiting-{index}")
        )

    def deliver(index: int) -> None:
        folder.rename(f"waiting-{index}", f"arrived-{index}")

    range_filters = _build_range_filters(df, arrival, deliveries)
    run_concurrently(
        store.spark, [partial(stage, *args) for args in enumerate(range_filters)]
    )
    num_partitions = _estimate_state_partitions(df) if job.sightings else None
    deliver(0)
    start_stream(
        store, job, landing_path, state_partitions=num_partitions
    ).awaitTermination()
    resumed_query = start_stream(store, job, landing_path, interval="0 seconds")
    try:
        for index in range(1, len(range_filters)):
            deliver(index)
            resumed_query.processAllAvailable()
    finally:
        resumed_query.stop()
    return store.snapshot()


def _estimate_state_partitions(df: DataFrame) -> int:
    """Size state partitions by core and row count. Each extra one adds files to every batch."""
    spark = df.sparkSession
    required = max(
        spark.sparkContext.defaultParallelism, df.count() // _ROWS_PER_STATE_PARTITION
    )
    return min(required, int(spark.conf.get(SHUFFLE_PARTITIONS_CONF)))


def _build_range_filters(
    df: DataFrame, column: Column, max_ranges: int
) -> list[Column]:
    """Build up to ``max_ranges`` ascending range filters on ``column``; each row matches one."""
    percentiles = [i / max_ranges for i in range(1, max_ranges + 1)]
    [bounds] = df.select(approx_percentile(column, percentiles, 100)).first()
    range_filters = []
    lower_bound_filter = lit(True)
    for bound in sorted(set((bounds or [])[:-1])):
        range_filters.append(lower_bound_filter & (column <= bound))
        lower_bound_filter = column > bound
    return [*range_filters, lower_bound_filter | column.isNull()]
