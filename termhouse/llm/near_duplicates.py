"""Near-duplicate detection using an exact Jaccard join on word shingles and connected components.

Text is split on ASCII whitespace, and A to Z are lowercased. A document's shingle set contains its
distinct n-grams of ``width`` words, or a single shingle of all its words if it has fewer. Null or
blank text has an empty set and matches nothing. Duplicate rows and rows with a null id are treated
as ordinary documents. Shingles are compared by hashes of at least 56 bits, and whole sets by
128-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    min_by,
    struct,
    zeroifnull,
)

from termhouse.llm.documents import document_key
from termhouse.llm.prefix_join import (
    build_candidate_cells,
    find_similar_pairs,
    find_star_edges,
)
from termhouse.llm.shingles import BUCKET_BYTES, build_frequency_ordered_sets
from termhouse.operators.components import find_connected_components
from termhouse.operators.joins import lookup
from termhouse.sources.scratch import materialise, release, short_lived_shuffles


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose ``width``-word shingles reach a Jaccard ``similarity``.

    The other two fields control task size and do not affect results: a counting task processes
    ``bucket_bytes`` of text, and a comparison task processes two blocks of ``block_shingles``
    shingles. For terabyte-scale corpora, raise them as far as executor memory allows.
    """

    width: int = 5
    similarity: float = 0.8
    bucket_bytes: int = BUCKET_BYTES
    block_shingles: int = 200_000

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "the width must be positive, and the similarity above 0 and at most 1"
            )

    @property
    def threshold(self) -> Fraction:
        """The similarity as a fraction, so that pairs exactly at the threshold match."""
        return Fraction(self.similarity).limit_denominator(1_000_000)


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, including its own.
    ``n_links`` is the number of other rows it matches directly, including exact duplicates.
    """
    members, sets = _cluster_sets(docs, config)
    component_ids = sets.groupBy("group").agg(F.min("first.doc_id").alias("leader"))
    labelled_sets = lookup(sets, component_ids, ["group"]).select(
        "fingerprint", "leader", "n_links"
    )
    return lookup(members, labelled_sets, ["fingerprint"], "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("leader", "doc_id").alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
    )


def find_near_duplicate_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Find all near-duplicate pairs, using one representative for each distinct shingle set.

    Returns the matching pairs of representatives (``doc_id``, a larger ``other_id``,
    ``similarity``), and a mapping from each row's ``doc_id`` to its ``representative``: the
    smallest id with the same shingle set.
    """
    members, sets, ordered_sets = _build_shingle_tables(docs, config)
    cells = build_candidate_cells(ordered_sets, config.threshold, config.block_shingles)
    pairs = find_similar_pairs(cells, config.threshold)
    for join_key, id_column in (("set_id", "one"), ("other_id", "another")):
        doc_ids = sets.select(
            col("set_id").alias(join_key), col("first.doc_id").alias(id_column)
        )
        pairs = lookup(pairs, doc_ids, [join_key])
    sorted_ids = array_sort(array("one", "another"))

    representatives = sets.filter("size > 0").select("fingerprint", "first")
    representative_id = coalesce("first.doc_id", "doc_id").alias("representative")
    return (
        pairs.select(
            sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id"), "similarity"
        ),
        lookup(members, representatives, ["fingerprint"], "left").select(
            "doc_id", representative_id
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, with all its columns.

    Null ids sort last. Rows with the same id and text are deduplicated even if the text is blank.
    """
    members, sets = _cluster_sets(docs, config)
    representatives = (
        sets.groupBy("group").agg(F.min("first").alias("first")).select("first.*")
    )
    join_key = struct("doc_id", "text_hash").alias("key")
    retained_keys = representatives.select(join_key).union(
        members.filter("size = 0").select(join_key).distinct()
    )

    keyed_docs = docs.select(document_key(), struct("*").alias("document"))
    canonical_row = min_by(
        "document", col("document").dropFields("text").cast("string")
    )
    distinct_docs = keyed_docs.groupBy("key").agg(canonical_row.alias("document"))
    return distinct_docs.join(retained_keys, "key").select("document.*")


def _build_shingle_tables(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return build_frequency_ordered_sets(
        docs, config.width, config.threshold, config.bucket_bytes
    )


def _cluster_sets(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the document-to-set mapping, and the non-empty sets with ``group`` and ``n_links``."""
    with short_lived_shuffles(docs.sparkSession):
        members, sets, ordered_sets = _build_shingle_tables(docs, config)
        cells = build_candidate_cells(
            ordered_sets, config.threshold, config.block_shingles
        )
        star_edges = materialise(find_star_edges(cells, config.threshold))
    release(ordered_sets)

    components = find_connected_components(
        star_edges.selectExpr("centre AS set_id", "set_id AS member")
    )
    degrees = star_edges.groupBy("set_id").agg(F.sum("linked_copies").alias("linked"))
    clustered_sets = materialise(
        sets.filter("size > 0")
        .join(components.withColumnRenamed("member", "set_id"), "set_id", "left")
        .join(degrees, "set_id", "left")
        .select(
            "fingerprint",
            "first",
            coalesce("root", "set_id").alias("group"),
            (col("copies") - 1 + zeroifnull("linked")).alias("n_links"),
        )
    )
    release(sets, star_edges)
    return members, clustered_sets
