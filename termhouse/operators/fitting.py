"""Best-fit allocation of offers to requests by size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lag, struct, when

from termhouse.operators.grouping import union_all
from termhouse.operators.joins import lookup
from termhouse.operators.keys import number_rows


def assign_best_fit(
    requests: DataFrame,
    offers: DataFrame,
    pool_cols: Sequence[str],
    need: str,
    size: str,
) -> DataFrame:
    """Add the columns of the best-fitting offer in each request's pool, or nulls if unmatched.

    In descending order of ``need``, each request is assigned the smallest available offer that is
    large enough. This maximises the number of matched requests.

    The matching simulates a stack: offers are pushed in descending size and each request pops the
    top one, which is the offer last pushed at the request's stack height. Each height occurs at
    most twice per size, so no task has to process an entire pool.
    """

    def to_entries(df: DataFrame, size_col: str, entry_type: str) -> DataFrame:
        payload = struct(*[column for column in df.columns if column not in pool_cols])
        return df.select(
            *pool_cols, col(size_col).alias("size"), payload.alias(entry_type)
        )

    entries = union_all(
        [to_entries(offers, size, "offer"), to_entries(requests, need, "request")]
    )
    height_window = Window.partitionBy(*pool_cols, "height").orderBy(
        desc("size"), "place"
    )
    return (
        _with_stack_heights(entries, pool_cols)
        .withColumn("taken", lag("offer").over(height_window))
        .filter("request IS NOT NULL")
        .select(*pool_cols, "request.*", "taken.*")
    )


def _with_stack_heights(entries: DataFrame, pool_cols: Sequence[str]) -> DataFrame:
    """Add the stack ``height`` after each push (offer) or before each pop (request).

    Entries of the same size are ordered by ``place``, with offers before requests.
    """
    numbered_df = number_rows(
        entries, [*pool_cols, "size", "offer", "request"], "place"
    )
    size_stats = numbered_df.groupBy(*pool_cols, "size").agg(
        count("offer").alias("offers"),
        count("request").alias("requests"),
        (F.min("place") + count("offer") - 1).alias("last_offer"),
    )
    running_window = Window.partitionBy(*pool_cols).orderBy(desc("size"))
    running_surplus = F.sum(col("offers") - col("requests")).over(running_window)
    peak_heights = size_stats.withColumn("peak", running_surplus + col("requests"))

    offset = col("place") - col("last_offer")
    depth = when(offset > 0, offset - 1).otherwise(-offset)
    joined_df = lookup(
        numbered_df, peak_heights, [*pool_cols, "size"], nulls_match=True
    )
    return joined_df.select(*numbered_df.columns, (col("peak") - depth).alias("height"))
