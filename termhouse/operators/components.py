"""Connected components using the alternating large-star/small-star algorithm.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    when,
)

from termhouse.operators.joins import lookup
from termhouse.sources.scratch import (
    advance_iteration,
    checkpoint,
    materialise,
    persist_and_aggregate,
)


def find_connected_components(memberships: DataFrame) -> DataFrame:
    """Map each non-root ``member`` to its ``root``, the smallest member of its component.

    ``memberships`` holds (``set_id``, ``member``) rows and may contain duplicates. Each set starts
    as a star centred on its smallest member, and no iteration increases the edge count.
    """
    memberships = checkpoint(memberships)
    centres = (
        memberships.groupBy("set_id")
        .agg(F.min("member").alias("low"), count("*").alias("size"))
        .filter("size > 1")
    )
    stars = lookup(memberships, centres, ["set_id"]).filter("member != low")
    edges, num_changed = persist_and_aggregate(
        materialise, stars.selectExpr("member AS high", "low").distinct()
    )
    while num_changed:
        edges, num_changed = advance_iteration(
            edges, _small_star(_large_star(edges)), count_if("moved")
        )
    return edges.selectExpr("high AS member", "low AS root")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, min_neighbours, ["low"], "left").select(
        "high",
        coalesce("lowest", "low").alias("low"),
        isnotnull("lowest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    is_rewired = col("low") != col("lowest")
    return (
        lookup(edges, _get_min_neighbours(edges), ["high"])
        .select(
            when(is_rewired, col("low")).otherwise(col("high")).alias("high"),
            col("lowest").alias("low"),
            (col("moved") | is_rewired).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(bool_or("moved").alias("moved"))
    )
