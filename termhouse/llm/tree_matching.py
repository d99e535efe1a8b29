"""Simple tree matching: the maximum top-down alignment of two ordered, labelled trees.

Based on Yang, "Identifying Syntactic Differences Between Two Programs" (1991). Two nodes match only
if their labels are equal and their parents match. Matches preserve sibling order.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from math import isqrt
from typing import NamedTuple

import numpy as np

from termhouse.llm.page_tree import Shape


class Matching(NamedTuple):
    """The matched node count, and (left index, right index, matching) per matched child pair."""

    size: int
    children: tuple[tuple[int, int, "Matching"], ...] = ()


_MatchingCache = dict[Shape, dict[Shape, Matching]]


@lru_cache(maxsize=4096)
def match_trees(tree_a: Shape, tree_b: Shape) -> Matching:
    """Return the maximum matching of two trees. Cached because a site's pages share shapes."""
    if tree_a[0] != tree_b[0]:
        return Matching(0)
    # Use an explicit stack because page nesting can exceed Python's recursion limit.
    memo: _MatchingCache = defaultdict(dict)
    stack = [_match_trees(tree_a, tree_b, memo)]
    while stack:
        if (pair := next(stack[-1], None)) is None:
            stack.pop()
        elif pair[1] not in memo[pair[0]]:
            stack.append(_match_trees(*pair, memo))
    return memo[tree_a][tree_b]


def tree_size(shape: Shape) -> int:
    """Return the number of nodes in the tree."""
    nodes = [shape]
    for _, children in nodes:
        nodes += children
    return len(nodes)


def _match_trees(
    tree_a: Shape, tree_b: Shape, memo: _MatchingCache
) -> Iterator[tuple[Shape, Shape]]:
    """Memoize the matching of trees with equal root labels, yielding the subtree pairs it needs."""
    (_, left_nodes), (_, right_nodes) = tree_a, tree_b
    pairs = []
    # Pairing a common prefix of identical children is always optimal.
    for left, right in zip(left_nodes, right_nodes):
        if left is not right:
            break
        yield left, right
        pairs.append((len(pairs), len(pairs), memo[left][right]))

    prefix_len = len(pairs)
    if (left_nodes := left_nodes[prefix_len:]) and (
        right_nodes := right_nodes[prefix_len:]
    ):
        by_label = defaultdict(set)
        for right in right_nodes:
            by_label[right[0]].add(right)
        yield from (
            (left, right) for left in set(left_nodes) for right in by_label[left[0]]
        )
        aligned = _align(left_nodes, right_nodes, memo)
        pairs += [
            (prefix_len + i, prefix_len + j, submatch) for i, j, submatch in aligned
        ]
    memo[tree_a][tree_b] = Matching(1 + sum(m.size for _, _, m in pairs), tuple(pairs))


def _align(
    left_nodes: Sequence[Shape], right_nodes: Sequence[Shape], memo: _MatchingCache
) -> Iterator[tuple[int, int, Matching]]:
    j = 0
    for i, (row, next_row) in enumerate(
        _iter_match_size_rows(left_nodes, right_nodes, memo)
    ):
        while row[j]:
            matching = memo[left_nodes[i]].get(right_nodes[j])
            if matching and row[j] == matching.size + next_row[j + 1]:
                yield i, j, matching
                j += 1
                break
            if row[j] == next_row[j]:
                break
            j += 1


def _iter_match_size_rows(
    left_nodes: Sequence[Shape], right_nodes: Sequence[Shape], memo: _MatchingCache
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield rows ``i`` and ``i + 1`` of the dynamic programming table for each left node ``i``.

    Cell ``(i, j)`` is the maximum matching size of ``left_nodes[i:]`` and ``right_nodes[j:]``.
    The table is filled backwards and read forwards. To save memory, only periodic checkpoint rows
    are stored, and the rows between them are recomputed.
    """
    shape_ids: dict[Shape, int] = {}
    right_ids = np.array(
        [shape_ids.setdefault(right, len(shape_ids)) for right in right_nodes]
    )
    block_size = isqrt(len(left_nodes)) + 1

    def compute_block(start: int, last_row: np.ndarray) -> list[np.ndarray]:
        table = [last_row]
        for left in reversed(left_nodes[start : start + block_size]):
            sizes = np.zeros(len(shape_ids), np.int32)
            row = table[-1].copy()
            for right in memo[left].keys() & shape_ids.keys():
                sizes[shape_ids[right]] = memo[left][right].size
            np.maximum(row[:-1], sizes[right_ids] + row[1:], out=row[:-1])
            table.append(np.maximum.accumulate(row[::-1])[::-1])
        return table[::-1]

    block_starts = range(0, len(left_nodes), block_size)
    checkpoints = [np.zeros(len(right_nodes) + 1, np.int32)]
    for start in reversed(block_starts[1:]):
        checkpoints.append(compute_block(start, checkpoints[-1])[0])
    for start in block_starts:
        table = compute_block(start, checkpoints.pop())
        yield from zip(table, table[1:])
