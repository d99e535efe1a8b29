"""Tests that the prefix-filtered similarity join matches a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from termhouse.llm import queries
from termhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_pairs,
)
from termhouse.llm.prefix_join import build_candidate_cells, find_star_edges
from termhouse.llm.shingles import build_frequency_ordered_sets
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    assert_matches_on_sample,
    documents,
    prose,
)
from tests.support import (
    FORCE_SHUFFLE_CONF,
    to_multiset,
    collect_row_counts,
    session_settings,
)


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def test_components_match_reference_sql(spark):
    assert_matches_on_sample(
        spark, queries.near_duplicate_components, "shingle_components"
    )


def test_finds_each_pair_exactly_once_across_small_blocks(spark):
    rng = Random(1)
    texts = [rng.choices("abcdefgh", k=rng.randint(1, 30)) for _ in range(20)]
    while len(texts) < 300:
        words = list(rng.choice(texts))
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(3)] = rng.choices("abcdefghijklmnop")
        texts.append(words)
    shingle_sets = [frozenset(zip(words, words[1:] or [None])) for words in texts]
    representative_ids = [shingle_sets.index(shingles) for shingles in shingle_sets]
    similarities = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(sorted(set(representative_ids)), 2)
    ]

    docs_df = documents(spark, [(n, " ".join(words)) for n, words in enumerate(texts)])
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        pairs_df, members_df = find_near_duplicate_pairs(
            docs_df, SimilarityConfig(2, 0.6, block_shingles=1500)
        )
        assert collect_row_counts(pairs_df) == to_multiset(
            pair for pair in similarities if pair[2] >= 0.6
        )
    assert collect_row_counts(members_df) == to_multiset(enumerate(representative_ids))


def test_grouping_handles_threshold_ties_transitive_matches_and_edge_cases(spark):
    long_text = prose(1, 40_000)
    expected = {
        (1, make_numbered_words(0, 12)): (8, 1, 1),
        (2, make_numbered_words(0, 14)): (10, 1, 2),
        (3, make_numbered_words(2, 14)): (8, 1, 1),
        (4, make_numbered_words(5, 14)): (5, 4, 0),
        (5, "Two Words"): (1, 5, 1),
        (6, "\ttwo\x0bwords "): (1, 5, 1),
        (7, "words two"): (1, 7, 0),
        (8, "É"): (1, 8, 0),
        (9, "é"): (1, 9, 0),
        (10, long_text): (39_996, 10, 1),
        (None, long_text + " more"): (39_997, 10, 1),
    }
    expected_edge_cases = [
        (n, int(bool((text or "").strip())), n, int(n == 9004))
        for n, text in EDGE_CASE_ROWS
    ]
    groups_df = find_near_duplicate_groups(
        documents(spark, [*expected, *EDGE_CASE_ROWS])
    )
    assert collect_row_counts(groups_df) == to_multiset(
        [(row[0], *values) for row, values in expected.items()] + expected_edge_cases
    )


def test_keeps_one_complete_row_per_group(spark):
    duplicates = [
        (None, prose(1)),
        (3, prose(1)),
        (2, prose(1) + " more"),
        (2, prose(1) + " more"),
    ]
    docs_df = documents(spark, duplicates + EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_row_counts(deduplicated_df) == to_multiset(
        (*row, *CONFLICTING_COLUMNS) for row in {duplicates[2], *EDGE_CASE_ROWS}
    )


def test_large_near_duplicate_group_is_split_into_bounded_cells(spark):
    docs_df = documents(spark, [(n, f"{prose(1)} {n}") for n in range(600)])
    threshold = SimilarityConfig().threshold
    cells_df = build_candidate_cells(
        build_frequency_ordered_sets(docs_df, 5, threshold)[2], threshold, 256 * 60
    )
    assert cells_df.agg(F.max(size("sets"))).first()[0] < 180
    degrees = Counter()
    for set_id, _, match_count in (
        star_edges := find_star_edges(cells_df, threshold).collect()
    ):
        degrees[set_id] += match_count
    assert list(degrees.values()) == [599] * 600 and len(star_edges) <= 600 * 10


def test_rejects_zero_similarity_threshold():
    with pytest.raises(ValueError, match="similarity"):
        SimilarityConfig(similarity=0)
