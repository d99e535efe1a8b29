"""Brute-force reference graph algorithms for small collections of sets."""

from collections import Counter, defaultdict
from itertools import permutations

import numpy as np


def build_weighted_adjacency(sets):
    """Map each non-isolated node to its neighbours, weighted by the number of shared sets."""
    adjacency = defaultdict(Counter)
    for members in sets:
        for src, dst in permutations(members, 2):
            adjacency[src][dst] += 1
    return dict(adjacency)


def smallest_reachable(adjacency):
    roots = {}
    for start in sorted(adjacency):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in roots:
                roots[node] = start
                stack += adjacency[node]
    return roots


def solve_exact_pagerank(adjacency, damping=0.85):
    """Compute PageRank by solving the linear system rank = 1 + damping * inflow."""
    transition_matrix = np.array(
        [
            [adjacency[src][dst] / adjacency[src].total() for src in adjacency]
            for dst in adjacency
        ]
    )
    ranks = np.linalg.solve(
        np.eye(len(adjacency)) - damping * transition_matrix, np.ones(len(adjacency))
    )
    return dict(zip(adjacency, ranks))


def assert_first_fit(colours, adjacency, first):
    assert set(adjacency) <= set(colours)
    for node, colour in colours.items():
        neighbour_colours = {
            colours[neighbour] for neighbour in adjacency.get(node, ())
        }
        assert colour >= first and colour not in neighbour_colours
        assert neighbour_colours >= set(range(first, colour))
