"""Run streaming jobs that apply each micro-batch to a store exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from termhouse.operators.grouping import union_all
from termhouse.sources.inputs import INPUT_SCHEMAS
from termhouse.sources.scratch import materialise, release
from termhouse.sources.store import TableStore, Transaction, create_empty_df

# State is unbounded without a watermark, so default to RocksDB to keep it on disk, not the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
CHECKPOINT_DIR = "_streams"
SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"

_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamJob:
    """The definition of a streaming job.

    Attributes:
        name: Identifies the job's checkpoint and its progress entry in the store.
        source: The input table whose files are read.
        columns: The columns to select from the source table.
        apply: Writes one micro-batch.
        sightings: Optionally maps input rows to keys that are deduplicated in streaming state.
            ``apply`` receives first-seen keys as extra rows, with nulls in the missing columns.
            State is read and written one key at a time, so keys with row-level cardinality belong
            in a journal table instead: see ``append_new_distinct_rows``.
    """

    name: str
    source: str
    columns: tuple[str, ...]
    apply: Callable[[Transaction, DataFrame], object]
    sightings: Callable[[DataFrame], DataFrame] | None = None


def start_stream(
    store: TableStore,
    job: StreamJob,
    landing_path: str,
    interval: str | None = None,
    files_per_batch: int = 10_000,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a job on the Parquet files in ``landing_path``, or resume it from its checkpoint.

    The query triggers every ``interval``, such as ``"1 minute"``. Without one, it processes all
    available data and stops. Each batch id is committed atomically with the batch's writes, so a
    batch that Spark replays after a crash is skipped.

    ``state_partitions`` is fixed on the first run and defaults to the session's shuffle partitions.
    """
    spark = store.spark

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if job.sightings:
            # Evaluating the batch commits the streaming state, so do it even for a replayed batch.
            batch_df = materialise(batch_df)
        # The union rebinds the batch to our session, as the stream's session may have AQE disabled.
        df = create_empty_df(spark, batch_df.schema).union(batch_df)
        with store.transaction() as tx:
            if batch_id > tx.progress.get(job.name, -1):
                job.apply(tx, df)
                tx.progress[job.name] = batch_id
        release(batch_df)

    stream_df = (
        spark.readStream.schema(INPUT_SCHEMAS[job.source])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_path)
        .select(*job.columns)
    )
    if job.sightings:
        stream_df = union_all(
            [stream_df, _deduplicate_stream(job.sightings(stream_df))]
        )
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", store.folder.path(f"{CHECKPOINT_DIR}/{job.name}"))
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
    )
    with _override_state_settings(spark, state_partitions if job.sightings else None):
        return writer.start()


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would send every duplicate of a row to one task, while partial aggregation
    combines them before the shuffle. The timestamp only identifies the batch, and Spark reuses it
    on a retry.
    """
    tagged_df = df.withColumn("_batch", current_timestamp())
    is_new = F.min("_batch") == F.max("_batch")
    return (
        tagged_df.groupBy(*df.columns)
        .agg(is_new.alias("_new"))
        .filter("_new")
        .drop("_new")
    )


@contextmanager
def _override_state_settings(
    spark: SparkSession, num_partitions: int | None
) -> Iterator[None]:
    """Temporarily set the session's state store config, which a stream copies when it starts."""
    with _START_LOCK:
        overrides = {
            key: spark.conf.get(key, default)
            for key, default in _STATE_SETTINGS.items()
        }
        if num_partitions:
            overrides[SHUFFLE_PARTITIONS_CONF] = str(num_partitions)
        previous_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
