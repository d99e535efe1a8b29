"""PageRank over members connected by shared sets.

Rank propagates in two hops: from a member to a set, then to the set's other members. The cost is
therefore linear in the number of memberships, regardless of set size.
"""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from termhouse.operators.joins import lookup
from termhouse.operators.sets import SharedSets
from termhouse.sources.scratch import advance_iteration, materialise, release

_ITERATIONS_PER_WRITE = 3


def compute_pagerank(
    sets: SharedSets, damping: float = 0.85, tolerance: float = 9e-4
) -> DataFrame:
    """Compute the ``rank`` of each ``member``, scaled so that an isolated node has rank 1.

    An edge's weight is the number of sets the two members share, including duplicate sets. Divide
    by the total rank of all nodes, including isolated ones, to get normalised PageRank.

    Ranks solve ``rank = 1 + damping * inflow``. Iteration stops once the largest residual is at
    most ``tolerance``, which also bounds the relative error of each rank.
    """
    transitions = materialise(_build_transition_weights(sets.rows))
    mean_rank = lit(1 / (1 - damping))
    state = transitions.filter("set_id < 0").select(
        "member", mean_rank.alias("rank"), mean_rank.alias("previous")
    )
    max_residual = zeroifnull(F.max(F.abs(col("solved") - col("previous"))))
    chebyshev_weights = _generate_chebyshev_weights(damping)
    while True:
        next_state = state
        for omega in islice(chebyshev_weights, _ITERATIONS_PER_WRITE):
            next_state = _run_iteration(transitions, next_state, damping, omega)
        state, residual = advance_iteration(state, next_state, max_residual)
        if residual <= tolerance:
            release(transitions)
            return state.selectExpr("member", "solved AS rank")


def _build_transition_weights(memberships: DataFrame) -> DataFrame:
    """Compute the member-to-set (``pays``) and set-to-member (``draws``) transition weights.

    Each member also gets a synthetic singleton set with a negative id. It cancels the member's
    self-loop contribution and carries its current and previous ranks through the iteration.
    """
    member_stats = memberships.groupBy("member").agg(
        F.sum(col("copies") * (col("size") - 1)).alias("weight"),
        F.sum("copies").alias("meetings"),
    )
    shared_weights = lookup(memberships, member_stats, ["member"]).selectExpr(
        "member", "set_id", "1 / weight AS pays", "double(copies) AS draws"
    )
    singleton_weights = member_stats.selectExpr(
        "member", "-1 - member AS set_id", "1 AS pays", "-meetings / weight AS draws"
    )
    return shared_weights.unionByName(singleton_weights)


def _run_iteration(
    transitions: DataFrame, state: DataFrame, damping: float, omega: float
) -> DataFrame:
    """Run one power iteration (``solved``) and extrapolate the new ``rank`` with weight ``omega``."""
    set_totals = (
        lookup(transitions, state, ["member"], nulls_match=True)
        .groupBy("set_id")
        .agg(
            F.sum(col("pays") * col("rank")).alias("pot"),
            F.max("previous").alias("older"),
        )
    )
    is_singleton = col("set_id") < 0
    set_total = col("pot")
    updated_rank = 1 + damping * F.sum(col("draws") * set_total)
    previous_rank = F.max(when(is_singleton, col("older")))
    return (
        lookup(transitions, set_totals, ["set_id"], nulls_match=True)
        .groupBy("member")
        .agg(
            updated_rank.alias("solved"),
            (previous_rank + omega * (updated_rank - previous_rank)).alias("rank"),
            F.max(when(is_singleton, set_total)).alias("previous"),
        )
    )


def _generate_chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield Chebyshev semi-iteration weights, which cut the iteration count to under a third.

    The method applies because the graph is undirected, so its transition matrix has real eigenvalues.
    """
    yield 1.0
    omega = 2.0
    while True:
        omega = 1 / (1 - damping**2 * omega / 4)
        yield omega
