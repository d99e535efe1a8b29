"""Cluster users into four segments by the time of day they send commands."""

from collections.abc import Sequence
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_max, array_position, avg, col, hour

from termhouse.functions.columns import integer_divide
from termhouse.operational.records import Records
from termhouse.sources.scratch import materialise

DAY_PARTS = ("night", "morning", "afternoon", "evening")


def segment_users_by_time_of_day(
    records: Records, tolerance: float = 0.005
) -> DataFrame:
    """Return the share of commands per day part and the ``segment`` of each user with commands.

    Runs k-means, initialised by grouping users by their largest share. No iteration increases the
    cost, so the result is at least as good as that baseline; MLlib's random initialisation has no
    such guarantee. Stops once no centroid moves by more than ``tolerance``, which must be positive.
    """
    commands = records.events().filter("action_type = 'COMMAND'")
    part_index = integer_divide(hour("action_ts"), 24 // len(DAY_PARTS))
    shares = [
        avg((part_index == i).cast("int")).alias(part)
        for i, part in enumerate(DAY_PARTS)
    ]
    users = materialise(records.of_users(commands.groupBy("tg_id").agg(*shares)))

    centroids = [
        [float(part == dominant) for part in DAY_PARTS] for dominant in DAY_PARTS
    ]
    shift = inf
    while shift > tolerance:
        shift = 0.0
        for segment, *mean in (
            users.groupBy(_nearest_centroid(centroids)).avg(*DAY_PARTS).collect()
        ):
            shift = max(
                shift,
                *(abs(new - old) for new, old in zip(mean, centroids[segment - 1]))
            )
            centroids[segment - 1] = mean
    return users.withColumn("segment", _nearest_centroid(centroids))


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return the 1-based index of the centroid nearest to a user's shares; ties go to the first."""
    shares = [col(part) for part in DAY_PARTS]

    def score_centroid(centroid: Sequence[float]) -> Column:
        """Return -0.5 * squared distance, omitting the term that is constant across centroids."""
        offset = -sum(value * value for value in centroid) / 2
        return sum((share * value for share, value in zip(shares, centroid)), offset)

    scores = array(*map(score_centroid, centroids))
    return array_position(scores, array_max(scores)).cast("int")
