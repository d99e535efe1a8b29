"""All-pairs set similarity join with a Jaccard threshold.

Uses prefix filtering: sufficiently similar sets must share one of their rarest members (Xiao et
al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Joining only on those members
keeps very frequent members from generating candidates, without missing any matching pair.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least

from termhouse.operators.joins import lookup
from termhouse.operators.keys import number_rows
from termhouse.operators.sets import fingerprint_sets, deduplicate_sets
from termhouse.sources.scratch import materialise


def find_similar_sets(memberships: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (``set_a``, ``set_b``, ``shared``, ``similarity``) for pairs that meet ``threshold``.

    Each pair has ``set_a < set_b``. Identical sets are deduplicated before comparison, and the
    results are expanded back to the original set ids.
    """
    memberships = materialise(memberships)
    sets = materialise(fingerprint_sets(memberships))
    unique_sets = deduplicate_sets(sets)
    ranked_df = _rank_by_rarity(
        lookup(memberships, unique_sets.drop("copies"), ["set_id"]).drop("set_id")
    )

    overlaps = _overlaps(ranked_df, _find_candidate_pairs(ranked_df, threshold))
    similar_pairs = overlaps.filter(
        _meets_min_ratio(col("shared"), col("either"), threshold)
    )
    identical_pairs = unique_sets.filter("copies > 1").selectExpr(
        "content", "content AS other", "size AS shared", "size AS either"
    )
    pairs = lookup(
        sets.selectExpr("set_id AS one", "content"),
        similar_pairs.union(identical_pairs),
        ["content"],
    )
    pairs = lookup(
        pairs, sets.selectExpr("set_id AS another", "content AS other"), ["other"]
    )
    return pairs.filter("content != other OR one < another").select(
        least("one", "another").alias("set_a"),
        greatest("one", "another").alias("set_b"),
        "shared",
        (col("shared") / col("either")).alias("similarity"),
    )


def _meets_min_ratio(count: Column, total: Column, min_ratio: Fraction) -> Column:
    """Check ``count / total >= min_ratio``, cross-multiplying to avoid rounding errors."""
    return count * min_ratio.denominator >= total * min_ratio.numerator


def _rank_by_rarity(memberships: DataFrame) -> DataFrame:
    """Order each set rarest first and add ``remaining``, the suffix length starting at each member."""
    frequencies = memberships.groupBy("member").agg(F.count("*").alias("frequency"))
    joined_df = lookup(memberships, frequencies, ["member"])
    numbered_df = number_rows(joined_df, ["content", "frequency", "member"], "place")
    last_positions = numbered_df.groupBy("content").agg(
        F.max("place").alias("last_place")
    )
    ranked_df = lookup(numbered_df, last_positions, ["content"])
    return materialise(
        ranked_df.selectExpr(
            "content", "size", "member", "last_place - place + 1 AS remaining"
        )
    )


def _find_candidate_pairs(ranked_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the (``content``, ``other``) pairs that pass the prefix and positional filters.

    ``other`` is at least as large as ``content``. Their overlap is bounded by the shorter of the
    two suffixes starting at their rarest shared member.
    """
    # Minimum overlap for similar sets, as a fraction of the sum of their sizes.
    min_overlap_ratio = threshold / (1 + threshold)
    remaining = col("remaining")
    size = col("size")
    index_prefixes = ranked_df.filter(
        _meets_min_ratio(remaining, 2 * size, min_overlap_ratio)
    )
    probe_prefixes = ranked_df.filter(
        _meets_min_ratio(remaining, size, threshold)
    ).selectExpr(
        "content AS other",
        "size AS other_size",
        "member",
        "remaining AS other_remaining",
    )
    return (
        lookup(index_prefixes, probe_prefixes, ["member"])
        .filter("size < other_size OR size = other_size AND content < other")
        .withColumn("sizes", size + col("other_size"))
        .filter(
            _meets_min_ratio(
                least(remaining, "other_remaining"), col("sizes"), min_overlap_ratio
            )
        )
        .select("content", "other", "sizes")
        .distinct()
    )


def _overlaps(ranked_df: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute the intersection (``shared``) and union (``either``) sizes of each candidate pair."""
    members = ranked_df.select("content", "member")
    probes = lookup(members, candidates, ["content"])
    matches = lookup(
        probes, members.toDF("other", "member"), ["other", "member"], "semi"
    )
    return matches.groupBy("content", "other").agg(
        F.count("*").alias("shared"), (F.max("sizes") - F.count("*")).alias("either")
    )
