"""Compare the set-family operators with brute-force pairwise reference implementations."""

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from termhouse.operators.colouring import assign_greedy_colours
from termhouse.operators.components import find_connected_components
from termhouse.operators.pagerank import compute_pagerank
from termhouse.operators.sets import count_partners, build_shared_sets
from termhouse.operators.similarity import find_similar_sets
from tests.graphs import (
    assert_first_fit,
    solve_exact_pagerank,
    smallest_reachable,
    build_weighted_adjacency,
)
from tests.support import to_multiset, frame, collect_row_counts


def memberships(spark, sets):
    rows = [
        (set_id, member) for set_id, members in enumerate(sets) for member in members
    ]
    return frame(spark, "set_id int, member bigint", rows)


@pytest.fixture(scope="module")
def family():
    """Return small sets (some duplicated), pairs sharing a hub, and two large overlapping sets."""
    rng = Random(1)
    small_sets = [rng.sample(range(1, 260), rng.randint(1, 4)) for _ in range(90)]
    hub_pairs = [[1, member] for member in range(200, 240)]
    return [*small_sets, *small_sets[:20], *hub_pairs, range(2, 100), range(70, 150)]


def test_neighbours_are_counted_once_across_small_and_large_sets(spark, family):
    degrees_df = count_partners(build_shared_sets(memberships(spark, family)))
    assert collect_row_counts(degrees_df) == to_multiset(
        (member, len(neighbours))
        for member, neighbours in build_weighted_adjacency(family).items()
    )


def test_connected_components_converge_on_long_chain(spark):
    chain = Random(2).sample(range(1, 301), 300)
    sets = [*zip(chain, chain[1:]), range(400, 450), [449, 500], [600]]
    expected_roots = smallest_reachable(build_weighted_adjacency(sets))
    actual_roots = dict(find_connected_components(memberships(spark, sets)).collect())
    assert actual_roots == {
        member: root for member, root in expected_roots.items() if member != root
    }


def test_pagerank_matches_exact_solution_within_tolerance(spark, family):
    ranks = dict(
        compute_pagerank(build_shared_sets(memberships(spark, family))).collect()
    )
    assert ranks == pytest.approx(
        solve_exact_pagerank(build_weighted_adjacency(family)), rel=1e-3
    )


@pytest.mark.parametrize("batch_rows", [150, 100_000])
def test_greedy_colouring_is_first_fit_regardless_of_batch_size(
    spark, family, batch_rows
):
    colours = dict(
        assign_greedy_colours(
            build_shared_sets(memberships(spark, family)), batch_rows
        ).collect()
    )
    assert_first_fit(colours, build_weighted_adjacency(family), first=0)


@pytest.mark.parametrize("threshold", [Fraction(7, 10), Fraction(1, 2)])
def test_finds_all_pairs_meeting_jaccard_threshold(spark, threshold):
    rng = Random(3)
    sets = [{0, *rng.sample(range(1, 13), rng.randint(0, 11))} for _ in range(120)]
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    assert collect_row_counts(
        find_similar_sets(memberships(spark, sets), threshold)
    ) == to_multiset(expected)
