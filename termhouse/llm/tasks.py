"""Run vectorised code inside Spark tasks on size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from termhouse.llm.arrays import lengths_to_offsets, runs
from termhouse.sources.shipping import ship_package

Batches = Iterable[pa.RecordBatch]
MEGABYTE = 1 << 20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_arrow_partitions(
    df: DataFrame, func: Callable[..., Iterator[list]], schema: pa.Schema, *args: object
) -> DataFrame:
    """Apply ``func(batches, *args)``, which yields lists of columns, to each partition.

    A task holds several off-heap copies of each batch, so this sets a small Arrow batch size on
    the session unless one is already configured.
    """
    spark = df.sparkSession
    ship_package(spark)
    spark.conf.set(
        _MAX_BATCH_BYTES_CONF, spark.conf.get(_MAX_BATCH_BYTES_CONF, str(4 * MEGABYTE))
    )

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches, *args):
            yield pa.record_batch(columns, schema=schema)
        # Python workers are reused across tasks and would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, from_arrow_schema(schema))


def slice_batches(batches: Batches, text_bytes: int) -> Batches:
    """Slice batches so each has less than ``text_bytes`` of ``text``, excluding its last row."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        for start, length in zip(*runs(offsets // text_bytes)):
            yield batch.slice(start, length)


def int64_fields(*names: str) -> list[pa.Field]:
    """Return an Arrow int64 field for each name."""
    return [pa.field(name, pa.int64()) for name in names]
