"""All-pairs Jaccard similarity join using prefix filtering on each set's rarest elements.

Based on Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). Two sets can
only reach the threshold if their prefixes, under a global ordering, share an element.

A group of n near duplicates has O(n^2) candidate pairs, so these are never materialised as rows.
Instead, similar sets are grouped into blocks of bounded size, and prefixes are joined to blocks.
Each candidate pair of blocks forms a cell, whose sets are filtered and verified by a single task.
Each pair of sets is compared in only one cell.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    xxhash64,
)

from termhouse.functions.columns import integer_divide
from termhouse.llm.arrays import lengths_to_offsets, concat_ranges
from termhouse.llm.tasks import Batches, map_arrow_partitions, int64_fields
from termhouse.operators.joins import lookup
from termhouse.sources.scratch import materialise

# Each set counts as at least this many shingles, which also bounds the number of sets per block.
_MIN_WEIGHT = 256
_SUFFIX_PARTS = 8
_PAIRS_SCHEMA = pa.schema(
    [*int64_fields("set_id", "other_id"), ("similarity", pa.float64())]
)
_STAR_EDGES_SCHEMA = pa.schema(int64_fields("set_id", "centre", "linked_copies"))


def build_candidate_cells(
    ordered_sets: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Return one row per cell, with the candidate ``sets`` from its one or two blocks."""
    keyed_sets = materialise(
        _assign_blocking_keys(_extract_prefixes(ordered_sets, threshold))
    )
    weight = F.sum(greatest("size", lit(_MIN_WEIGHT)))
    salt_counts = keyed_sets.groupBy("home").agg(
        ceil(weight / block_shingles).alias("parts")
    )
    salt = pmod(xxhash64("set_id"), coalesce("parts", lit(1)))
    postings = lookup(
        keyed_sets, salt_counts.filter("parts > 1"), ["home"], "left"
    ).select("set_id", "size", xxhash64("home", salt).alias("block"), inline("prefix"))

    block_index = postings.groupBy("shingle", col("block").alias("other")).agg(
        F.min("size").alias("least_size"), F.max("reach").alias("most_reach")
    )
    candidate_blocks = (
        lookup(postings, block_index, ["shingle"])
        .filter("least_size <= reach AND size <= most_reach")
        .groupBy("set_id", "block")
        .agg(collect_set("other").alias("others"))
    )
    return (
        ordered_sets.join(candidate_blocks, "set_id")
        .withColumn("other", explode("others"))
        .groupBy(least("block", "other"), greatest("block", "other"))
        .agg(
            bool_or(col("block") == col("other")).alias("is_one_block"),
            collect_list(struct("set_id", "size", "copies", "block", "shingles")).alias(
                "sets"
            ),
        )
        .filter(size("sets") > 1)
        .select("is_one_block", "sets")
    )


def find_similar_pairs(cells: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each matching pair once, as ``set_id``, ``other_id`` and ``similarity``."""
    return map_arrow_partitions(cells, _iter_similar_pairs, _PAIRS_SCHEMA, threshold)


def find_star_edges(cells: DataFrame, threshold: Fraction) -> DataFrame:
    """Return, per cell, an edge from each matched set to the ``centre`` of its local component.

    ``linked_copies`` is the total number of documents represented by the sets it matches directly.
    """
    return map_arrow_partitions(cells, _iter_star_edges, _STAR_EDGES_SCHEMA, threshold)


def _extract_prefixes(ordered_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per shared shingle in each set's prefix, with its ``reach``.

    ``reach`` is the size of the largest set that can match if this is the first common shingle. It
    combines the length filter and the positional filter into a single bound.
    """
    numerator, denominator = threshold.as_integer_ratio()
    min_overlap = integer_divide(numerator * col("size") + denominator - 1, denominator)
    prefix_length = greatest(size("shingles") - min_overlap + 1, lit(0)).cast("int")
    postings = ordered_sets.select(
        "*", size("shingles").cast("long").alias("shared")
    ).select(
        "set_id",
        "size",
        "shared",
        posexplode(F.slice("shingles", 1, prefix_length)).alias("position", "shingle"),
    )
    max_match_size = integer_divide(
        (numerator + denominator) * (col("shared") - col("position")), numerator
    ) - col("size")
    return postings.select("set_id", "size", "shingle", max_match_size.alias("reach"))


def _assign_blocking_keys(prefixes: DataFrame) -> DataFrame:
    """Assign each set a blocking key (``home``) that its near duplicates are likely to share.

    The key is the shingle in the set's prefix that occurs in the most prefixes.
    """
    shared_shingles = (
        prefixes.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    return (
        lookup(prefixes, shared_shingles, ["shingle"])
        .groupBy("set_id", "size")
        .agg(
            F.max(struct("holders", "shingle")).shingle.alias("home"),
            collect_list(struct("shingle", "reach")).alias("prefix"),
        )
    )


class _Cell:
    """The sets in one cell, with an inverted index from shingles to the prefixes containing them."""

    def __init__(
        self, sets: pa.StructArray, is_one_block: bool, threshold: Fraction
    ) -> None:
        self.set_ids, self.sizes, self.copies, blocks = (
            sets.field(name).to_numpy()
            for name in ("set_id", "size", "copies", "block")
        )
        self._sides = np.arange(len(sets)) if is_one_block else blocks
        self._top, self._bottom = threshold.as_integer_ratio()

        shingles = sets.field("shingles")
        lengths = shingles.value_lengths().to_numpy()
        distinct_shingles, self._codes = np.unique(
            shingles.flatten().to_numpy(), return_inverse=True
        )
        offsets = lengths_to_offsets(lengths)
        self._starts = offsets[:-1]
        self._ends = offsets[1:]
        self._holders = np.repeat(np.arange(len(sets)), lengths)
        self._is_held = np.zeros(len(distinct_shingles), bool)

        min_overlaps = -(-self._top * self.sizes // self._bottom)
        self._prefix_lengths = np.maximum(lengths - min_overlaps + 1, 0)
        positions = concat_ranges(self._starts, self._prefix_lengths)
        self._postings = positions[np.argsort(self._codes[positions], kind="stable")]
        self._posting_bounds = lengths_to_offsets(
            np.bincount(self._codes[positions], minlength=len(distinct_shingles))
        )

    def links(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (probe, matches, overlaps) for each set that matches sets with a lower side id."""
        for probe in np.flatnonzero(self._sides > self._sides.min()):
            candidates, probe_pos, candidate_pos = self._first_common(probe)
            probe_size = self.sizes[probe]
            candidate_sizes = self.sizes[candidates]
            min_overlaps = -(
                -self._top
                * (probe_size + candidate_sizes)
                // (self._top + self._bottom)
            )

            length_mask = np.minimum(probe_size, candidate_sizes) >= min_overlaps
            position_mask = (
                np.minimum(
                    self._ends[probe] - probe_pos,
                    self._ends[candidates] - candidate_pos,
                )
                >= min_overlaps
            )
            remaining = np.flatnonzero(length_mask & position_mask)
            if len(remaining):
                upper_bounds = self._suffix_bound(
                    probe, candidates[remaining], candidate_pos[remaining]
                )
                remaining = remaining[upper_bounds >= min_overlaps[remaining]]
            if len(remaining):
                overlaps = self._overlaps(
                    probe, candidates[remaining], candidate_pos[remaining]
                )
                if (is_match := overlaps >= min_overlaps[remaining]).any():
                    yield probe, candidates[remaining[is_match]], overlaps[is_match]

    def _first_common(self, probe: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the sets whose prefix overlaps the probe's.

        Returns those sets and the positions of the first common shingle in the probe and each set.
        """
        prefix = self._starts[probe] + np.arange(self._prefix_lengths[probe])
        starts, ends = (
            self._posting_bounds[self._codes[prefix] + offset] for offset in (0, 1)
        )
        probe_pos = np.repeat(prefix, ends - starts)
        candidate_pos = self._postings[concat_ranges(starts, ends - starts)]
        first_hits = np.full(len(self.sizes), len(candidate_pos))
        np.minimum.at(
            first_hits, self._holders[candidate_pos], np.arange(len(candidate_pos))
        )
        candidates = np.flatnonzero(
            (first_hits < len(candidate_pos)) & (self._sides < self._sides[probe])
        )
        return (
            candidates,
            probe_pos[first_hits[candidates]],
            candidate_pos[first_hits[candidates]],
        )

    def _suffix_bound(
        self, probe: int, candidates: np.ndarray, candidate_pos: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on each candidate's overlap with the probe.

        Both suffixes are split at the same shingles, so each pair of segments overlaps by at most
        the length of the shorter one.
        """
        probe_codes = self._codes[self._starts[probe] : self._ends[probe]]
        lengths = self._ends[candidates] - candidate_pos
        splits = (
            candidate_pos[:, None]
            + lengths[:, None] * np.arange(_SUFFIX_PARTS + 1) // _SUFFIX_PARTS
        )
        probe_segment_lengths = np.diff(
            np.searchsorted(probe_codes, self._codes[splits[:, :-1]]),
            append=len(probe_codes),
        )
        return np.minimum(np.diff(splits), probe_segment_lengths).sum(axis=1)

    def _overlaps(
        self, probe: int, candidates: np.ndarray, candidate_pos: np.ndarray
    ) -> np.ndarray:
        probe_codes = self._codes[self._starts[probe] : self._ends[probe]]
        lengths = self._ends[candidates] - candidate_pos
        self._is_held[probe_codes] = True
        is_common = self._is_held[self._codes[concat_ranges(candidate_pos, lengths)]]
        self._is_held[probe_codes] = False
        return np.add.reduceat(
            is_common, lengths_to_offsets(lengths)[:-1], dtype=np.int64
        )


def _iter_cells(batch: pa.RecordBatch, threshold: Fraction) -> Iterator[_Cell]:
    for is_one_block, sets in zip(batch["is_one_block"].to_pylist(), batch["sets"]):
        yield _Cell(sets.values, is_one_block, threshold)


def _iter_similar_pairs(batches: Batches, threshold: Fraction) -> Iterator[list]:
    for batch in batches:
        for cell in _iter_cells(batch, threshold):
            pairs = [
                (
                    np.full(len(matches), cell.set_ids[probe]),
                    cell.set_ids[matches],
                    overlaps / (cell.sizes[probe] + cell.sizes[matches] - overlaps),
                )
                for probe, matches, overlaps in cell.links()
            ]
            if pairs:
                yield list(map(np.concatenate, zip(*pairs)))


def _iter_star_edges(batches: Batches, threshold: Fraction) -> Iterator[list]:
    for batch in batches:
        if star_edges := [
            _compute_cell_star_edges(cell) for cell in _iter_cells(batch, threshold)
        ]:
            yield list(map(np.concatenate, zip(*star_edges)))


def _compute_cell_star_edges(cell: _Cell) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    centres = cell.set_ids.copy()
    linked_copies = np.zeros_like(cell.copies)
    for probe, matches, _ in cell.links():
        linked_copies[probe] += cell.copies[matches].sum()
        linked_copies[matches] += cell.copies[probe]
        centres_to_merge = np.unique(np.append(centres[matches], centres[probe]))
        centres[np.isin(centres, centres_to_merge)] = centres_to_merge[0]
    has_match = linked_copies > 0
    return cell.set_ids[has_match], centres[has_match], linked_copies[has_match]
