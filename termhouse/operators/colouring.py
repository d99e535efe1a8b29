"""Greedy (first-fit) graph colouring in which members of the same set get different colours.

Only neighbours have to be coloured sequentially. Each iteration partitions the uncoloured members
into batches of bounded size and assigns every set to the lowest-numbered batch that contains one of
its members. A member is ready when its batch owns all of its sets. Ready members in different
batches are therefore never neighbours, so batches are coloured in parallel, each by one task.
"""

from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    isnull,
    lit,
    log,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from termhouse.functions.bits import WORD_BITS, bitmap_agg, word_index
from termhouse.functions.columns import integer_divide
from termhouse.operators.joins import lookup
from termhouse.operators.sets import SharedSets, fingerprint
from termhouse.sources.scratch import advance_iteration, checkpoint

# Batch priority is floor(log(sets per member)) in this base, with ties broken pseudo-randomly.
_HUB_SET_THRESHOLD = 16.0
_RANDOM_PRIORITY_BITS = 56


def assign_greedy_colours(sets: SharedSets, batch_size: int = 100_000) -> DataFrame:
    """Assign a zero-based ``colour`` to each ``member``.

    Neighbours get different colours, and each member has a neighbour of every colour below its own.
    Each task processes about ``batch_size`` memberships.
    """
    state = sets.rows.select(
        "set_id", "member", "size", lit(None).cast("int").alias("colour")
    )
    num_uncoloured, seed = sets.memberships, 0
    while num_uncoloured:
        seed += 1
        ready_df = checkpoint(
            _batch_ready_members(state.where("colour IS NULL"), batch_size, seed)
        )
        new_colours = _colour_batches(ready_df, state.where("colour IS NOT NULL"))
        next_state = (
            lookup(state, new_colours, ["member"], "left")
            .withColumn("colour", coalesce("colour", "chosen"))
            .drop("chosen")
        )
        state, num_uncoloured = advance_iteration(
            state, next_state, count_if(isnull("colour"))
        )
    return state.select("member", "colour").distinct()


def _batch_ready_members(
    uncoloured_df: DataFrame, batch_size: int, seed: int
) -> DataFrame:
    """Return the memberships of the members that are ready to colour, with their ``batch``.

    Members are batched by their largest set (``home``), so close neighbours tend to share a batch.
    A set too large for one batch is split into hash buckets. Hubs, which belong to very many sets,
    get priority because they would otherwise block all other members.
    """
    member_stats = uncoloured_df.groupBy("member").agg(
        F.max(struct("size", "set_id")).alias("home"), count("*").alias("sets")
    )
    num_buckets = 1 + integer_divide(col("home.size") * col("sets"), batch_size)
    bucket = pmod(xxhash64("member", lit(seed)), num_buckets)
    tiebreaker = shiftrightunsigned(
        xxhash64("home.set_id", bucket, lit(seed)), 64 - _RANDOM_PRIORITY_BITS
    )
    batch = tiebreaker - shiftleft(
        floor(log(_HUB_SET_THRESHOLD, "sets")), _RANDOM_PRIORITY_BITS
    )
    batched_df = checkpoint(
        lookup(
            uncoloured_df,
            member_stats.select("member", batch.alias("batch")),
            ["member"],
        )
    )
    owners = batched_df.groupBy("set_id").agg(F.min("batch").alias("owner"))
    blocked_members = (
        lookup(batched_df, owners, ["set_id"])
        .where("batch != owner")
        .select("member")
        .distinct()
    )
    return lookup(batched_df, blocked_members, ["member"], "anti").select(
        "set_id", "member", "batch"
    )


def _colour_batches(ready_df: DataFrame, coloured_df: DataFrame) -> DataFrame:
    """Return the ``chosen`` colour for each ready member.

    Sets with the same ready members are merged into one clique, and the colours they already use
    are encoded as a bitmap. This keeps task input small even for members of very many sets.
    """
    clique_id = fingerprint("member").cast("string")
    cliques = ready_df.groupBy("set_id", "batch").agg(clique_id.alias("clique"))
    members = lookup(ready_df, cliques, ["set_id", "batch"]).select(
        "batch", "member", "clique"
    )
    used_colours = (
        lookup(coloured_df, cliques.toDF("set_id", "owner", "held_by"), ["set_id"])
        .groupBy("owner", "held_by", word_index("colour").alias("word"))
        .agg(bitmap_agg("colour").alias("bits"))
    )

    def assign_first_fit(
        members_pdf: pd.DataFrame, used_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        used_masks: dict[str, int] = defaultdict(int)
        for clique, word, bits in zip(
            used_pdf["held_by"], used_pdf["word"], used_pdf["bits"]
        ):
            used_masks[clique] |= (bits % 2**WORD_BITS) << (WORD_BITS * word)
        cliques_by_member: dict[int, list[str]] = defaultdict(list)
        for member, clique in zip(members_pdf["member"], members_pdf["clique"]):
            cliques_by_member[member].append(clique)
        assignments = []
        for member in sorted(
            cliques_by_member,
            key=lambda member: (-len(cliques_by_member[member]), member),
        ):
            blocked_mask = 0
            for clique in cliques_by_member[member]:
                blocked_mask |= used_masks[clique]
            lowest_free_bit = ~blocked_mask & (blocked_mask + 1)
            for clique in cliques_by_member[member]:
                used_masks[clique] |= lowest_free_bit
            assignments.append((member, lowest_free_bit.bit_length() - 1))
        return pd.DataFrame(assignments, columns=["member", "chosen"])

    batches = members.distinct().groupBy("batch").cogroup(used_colours.groupBy("owner"))
    return batches.applyInPandas(assign_first_fit, "member bigint, chosen int")
