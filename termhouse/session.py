"""Spark session configuration and concurrent job execution."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Performance tuning only; these settings do not affect results.
SESSION_SETTINGS = {
    # Split skewed join partitions. Hot-key rows compress well, so partition sizes understate skew.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Micro-batches and iterative jobs repeat their plans, so cache and reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Avoid the overhead of unused plan descriptions and call-site capture.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    # Let Spark clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def session_builder(name: str = "termhouse") -> SparkSession.Builder:
    """Return a session builder with the recommended settings.

    The master URL and resource sizing are left to ``spark-submit``.
    """
    return SparkSession.builder.appName(name).config(map=SESSION_SETTINGS)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent jobs concurrently so that small jobs use cores a large job leaves idle.

    Waits for every job, then returns the results in order or raises the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
