"""Fuzzy name matching within edit distance 1, without pairwise comparisons."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    left,
    length,
    lit,
    sequence,
    sha2,
    substr,
    substring,
    translate,
    trim,
    when,
)

from termhouse.operators.joins import lookup

# Two names match if they share a variant of the same kind. A positive kind is a substitution position.
_EQUAL = -1
_KNOWN_IS_LONGER = -2
_KNOWN_IS_SHORTER = -3
# Variants at least this long are replaced by their SHA-256 hex digest, which has this length.
_LONG_VARIANT_THRESHOLD = 64


def fuzzy_match_names(names: DataFrame, known_names: DataFrame) -> DataFrame:
    """Match each distinct ``name`` to the closest of the distinct ``known_names``.

    Matching ignores leading and trailing spaces and ASCII case. Adds the edit ``distance`` (0 or
    1), the number of ``candidates`` at that distance, and the lexicographically smallest one as
    ``suggestion``. With no match within one edit, these are null, 0 and null.

    Names one edit apart share exactly one variant, so known names are pre-aggregated by variant
    and many similar names cost no more to join than one. Each name produces about two variants per
    character, so this is unsuitable for long text.
    """
    variant_index = (
        _generate_deletion_variants(
            known_names.select("name"), _KNOWN_IS_SHORTER, _KNOWN_IS_LONGER
        )
        .groupBy("kind", "form")
        .agg(count("*").alias("offered"), F.min("name").alias("smallest"))
    )
    query_variants = _generate_deletion_variants(
        names, _KNOWN_IS_LONGER, _KNOWN_IS_SHORTER
    )
    is_exact = col("kind") == _EQUAL
    match_count = col("offered")
    min_name = col("smallest")
    suggestion = coalesce(F.min(when(is_exact, min_name)), F.min(min_name))
    distance = F.min(when(match_count > 0, (~is_exact).cast("int")))
    num_candidates = coalesce(
        F.sum(when(is_exact, match_count)), F.sum(match_count), lit(0)
    )
    return (
        lookup(query_variants, variant_index, ["kind", "form"], "left")
        .groupBy(*names.columns)
        .agg(
            suggestion.alias("suggestion"),
            distance.alias("distance"),
            num_candidates.alias("candidates"),
        )
    )


def _generate_deletion_variants(
    names: DataFrame, original_kind: int, deletion_kind: int
) -> DataFrame:
    """Emit (``kind``, ``form``) rows for each normalised name and its single-character deletions."""
    normalised = col("folded")
    position = col("place")
    # Position 0 deletes nothing. Deletions within a run of repeated characters give the same variant.
    variant = concat(left(normalised, position - 1), substr(normalised, position + 1))
    is_run_end = substring(normalised, position, 1) != substring(
        normalised, position + 1, 1
    )
    kinds = (
        when(position == 0, lit([_EQUAL, original_kind]))
        .when(is_run_end, array(position, lit(deletion_kind)))
        .otherwise(array(position))
    )
    return (
        names.withColumn(
            "folded", translate(trim("name"), ascii_lowercase, ascii_uppercase)
        )
        .withColumn("place", explode(sequence(lit(0), length(normalised))))
        .withColumn(
            "form",
            when(length(variant) < _LONG_VARIANT_THRESHOLD, variant).otherwise(
                sha2(variant, 256)
            ),
        )
        .select(*names.columns, explode(kinds).alias("kind"), "form")
    )
