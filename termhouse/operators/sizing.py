"""Task count estimation based on row count.

Adaptive query execution sizes partitions by compressed bytes and never adds partitions to an
aggregate or a sort. For highly compressible data such as logs, memory use per task therefore keeps
growing with the input.
"""

from math import ceil

from pyspark.sql import DataFrame

_MOST_ROWS_PER_TASK = 1_000_000
_MIN_ROWS_PER_TASK = 20_000


def estimate_num_tasks(df: DataFrame) -> int:
    """Return a task count that caps rows per task and uses every core if there are enough rows."""
    num_rows = df.count()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        ceil(num_rows / _MOST_ROWS_PER_TASK),
        min(num_rows // _MIN_ROWS_PER_TASK, num_cores),
        1,
    )
