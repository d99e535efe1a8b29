"""Collections of sets, represented as distinct (``set_id``, ``member``) rows.

Graphs in which each set is a clique stay in this form throughout, because a set of n members would
otherwise expand to O(n^2) edges. Sets are never collected into arrays.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bit_xor,
    bitwise_not,
    col,
    count,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from termhouse.functions.bits import bitmap_agg, word_index
from termhouse.operators.joins import lookup
from termhouse.operators.keys import with_sparse_keys
from termhouse.sources.scratch import checkpoint, materialise, persist_and_aggregate


def fingerprint(column: str) -> Column:
    """Aggregate a set of distinct values into an order-independent 128-bit hash."""
    hashes = [
        bit_xor(xxhash64(lit(seed), column)).alias(f"half_{seed}") for seed in (1, 2)
    ]
    return struct(*hashes)


@dataclass(frozen=True)
class SharedSets:
    """Deduplicated sets with at least two members.

    Attributes:
        rows: Materialised (set_id, member, size, copies). Ids and members are positive numbers.
        memberships: The number of rows.
        largest: The size of the largest set.
    """

    rows: DataFrame
    memberships: int
    largest: int


def fingerprint_sets(memberships: DataFrame) -> DataFrame:
    """Return each set's ``size`` and ``content``, a fingerprint shared by identical sets."""
    return memberships.groupBy("set_id").agg(
        fingerprint("member").alias("content"), count("*").alias("size")
    )


def deduplicate_sets(fingerprints: DataFrame) -> DataFrame:
    """Deduplicate ``fingerprint_sets`` output, keeping the smallest ``set_id`` and counting ``copies``."""
    return fingerprints.groupBy("content", "size").agg(
        F.min("set_id").alias("set_id"), count("*").alias("copies")
    )


def build_shared_sets(memberships: DataFrame) -> SharedSets:
    """Drop singleton sets and merge duplicates, which eliminates most sets in a weekly timetable."""
    memberships = checkpoint(memberships)
    unique_sets = deduplicate_sets(fingerprint_sets(memberships).filter("size > 1"))
    numbered_sets = checkpoint(with_sparse_keys(unique_sets, ["set_id"], "number"))
    shared_df = lookup(memberships, numbered_sets, ["set_id"])
    shared_df = shared_df.selectExpr("number AS set_id", "member", "size", "copies")
    rows, stats = persist_and_aggregate(
        materialise, shared_df, array(count("*"), zeroifnull(F.max("size")))
    )
    return SharedSets(rows, *stats)


def count_partners(sets: SharedSets, size_threshold: int = 64) -> DataFrame:
    """Return the exact number of distinct ``partners`` that share a set with each ``member``.

    A member's partners are the union of its sets' bitmaps, excluding the member itself. For sets
    larger than ``size_threshold``, the union is computed once per ``profile``, a distinct
    combination of large sets. Each member then adds the partners found only in its small sets.
    """
    small_sets = sets.rows.filter(col("size") <= size_threshold)
    member_bitmaps = _union_member_bitmaps(small_sets, "member", small_sets)
    if sets.largest <= size_threshold:
        return member_bitmaps.groupBy("member").agg(
            (F.sum(bit_count("bits")) - 1).alias("partners")
        )

    large_sets = sets.rows.filter(col("size") > size_threshold)
    profiles = large_sets.groupBy("member").agg(fingerprint("set_id").alias("profile"))
    profile_sets = (
        lookup(large_sets, profiles, ["member"]).select("profile", "set_id").distinct()
    )
    profile_bitmaps = _union_member_bitmaps(
        profile_sets, "profile", large_sets
    ).withColumnRenamed("bits", "counted")
    profile_counts = profile_bitmaps.groupBy("profile").agg(
        F.sum(bit_count("counted")).alias("found")
    )
    large_set_counts = lookup(profiles, profile_counts, ["profile"]).select(
        "member", "found"
    )

    member_bitmaps = lookup(
        lookup(member_bitmaps, profiles, ["member"], "left"),
        profile_bitmaps,
        ["profile", "word"],
        "left",
    )
    uncounted_bits = col("bits").bitwiseAND(bitwise_not(zeroifnull("counted")))
    small_set_counts = member_bitmaps.select(
        "member", bit_count(uncounted_bits).alias("found")
    )
    counts = large_set_counts.union(small_set_counts)
    return counts.groupBy("member").agg((F.sum("found") - 1).alias("partners"))


def _union_member_bitmaps(
    group_sets: DataFrame, group_col: str, memberships: DataFrame
) -> DataFrame:
    """Union the member bitmaps of each group's sets into (``group_col``, word, bits) rows."""
    grouped = memberships.groupBy("set_id", word_index("member").alias("word"))
    bitmaps = grouped.agg(bitmap_agg("member").alias("bits"))
    group_bitmaps = lookup(group_sets, bitmaps, ["set_id"])
    return group_bitmaps.groupBy(group_col, "word").agg(bit_or("bits").alias("bits"))
