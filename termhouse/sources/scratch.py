"""Intermediate results, persisted to shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from termhouse.sources.folders import HadoopFolder

# Parquet v2 uses delta encoding, which suits ascending ids and timestamps.
COMPACT_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_SETUP_LOCK = threading.Lock()
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Paths written by ``materialise`` in this process. ``release`` only ever deletes these.
_MATERIALISED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_INTERMEDIATE_DFS: ContextVar[list[DataFrame]] = ContextVar("steps")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then gets a temporary folder until Python exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _SETUP_LOCK:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _create_temp_dir(sc.master))
        return configured_dir or sc.getCheckpointDir()


def _create_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="termhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, preserving partitioning and ordering."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialise(rows: DataFrame, **options: str) -> DataFrame:
    """Write ``rows`` to Parquet with the given writer ``options`` and read them back.

    Unlike a checkpoint, the result has accurate size statistics, which improves join planning and
    stops size estimates from compounding across iterations.
    """
    spark = rows.sparkSession
    path = new_folder(spark, "rows")
    rows.write.options(**options).parquet(path)
    materialised_df = spark.read.schema(rows.schema).parquet(path)
    _MATERIALISED_PATHS[materialised_df] = path
    _INTERMEDIATE_DFS.get([]).append(materialised_df)
    return materialised_df


def materialise_result(job: Callable[..., DataFrame], *args: object) -> DataFrame:
    """Materialise a job's result, then release the intermediate DataFrames it materialised."""
    intermediate_dfs: list[DataFrame] = []
    token = _INTERMEDIATE_DFS.set(intermediate_dfs)
    try:
        rows = job(*args)
    finally:
        _INTERMEDIATE_DFS.reset(token)
    result_df = materialise(rows)
    release(*intermediate_dfs)
    return result_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing materialised DataFrames, which must not be read afterwards.

    DataFrames that were not returned by ``materialise`` are ignored.
    """
    for df in dfs:
        if path := _MATERIALISED_PATHS.pop(df, None):
            parent, _, name = path.rpartition("/")
            HadoopFolder(df.sparkSession, parent).remove(name)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action instead of waiting for garbage collection.

    A job that persists each step then only needs enough disk space for its largest step.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def persist_and_aggregate(
    persist_fn: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    agg_expr: Column | None = None,
) -> tuple[DataFrame, Any]:
    """Persist ``rows`` with ``checkpoint`` or ``materialise`` and aggregate them in the same pass.

    Returns the persisted DataFrame and the aggregate value, which defaults to the row count.
    """
    observation = Observation()
    metric = count("*") if agg_expr is None else agg_expr
    persisted_df = persist_fn(rows.observe(observation, metric.alias("measure")))
    return persisted_df, observation.get["measure"]


def advance_iteration(
    current_df: DataFrame, next_df: DataFrame, agg_expr: Column | None = None
) -> tuple[DataFrame, Any]:
    """Materialise and aggregate the next iteration's state, then release the current state."""
    result = persist_and_aggregate(materialise, next_df, agg_expr)
    release(current_df)
    return result
