"""Plan sequence packing from a histogram of chunk lengths.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). Planning
cost and plan size are bounded by the window size, regardless of the number of chunks.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from termhouse.llm.arrays import lengths_to_offsets

_TOLERANCE = 1e-10


class PackingRun(NamedTuple):
    """Consecutive equal-length chunks, assigned to consecutive sequences ``per_sequence`` at a time.

    Chunks are numbered from 0 in order of length.
    """

    length: int
    first_piece: int
    pieces: int
    first_sequence: int
    per_sequence: int


def plan_packing(
    histogram: np.ndarray, depth: int, max_buckets: int
) -> list[PackingRun]:
    """Pack ``histogram[n]`` chunks of each length n into windows of ``len(histogram) - 1`` tokens.

    Lengths are rounded up into at most ``max_buckets`` size buckets. Least squares determines how
    often to repeat each combination of up to ``depth`` sizes that fills the window. Chunks left
    over after rounding the repeat counts are packed by exact length using best-fit decreasing.
    """
    window = len(histogram) - 1
    bucket_width = -(-window // max_buckets)
    plan = _PackingPlan(histogram)

    def get_bucket_lengths(size: int) -> range:
        return range(size * bucket_width, (size - 1) * bucket_width, -1)

    def count_remaining(size: int) -> int:
        return sum(plan.waiting[length] for length in get_bucket_lengths(size))

    demand = np.array(
        [count_remaining(size) for size in range(1, window // bucket_width + 1)]
    )
    for sizes, target_repeats in solve_repeats(demand, depth):
        repeats = min(
            target_repeats,
            *[count_remaining(size) // count for size, count in Counter(sizes).items()],
        )
        first_sequence = plan.open(repeats)
        for size in sizes:
            n_assigned = 0
            for length in get_bucket_lengths(size):
                n_sequences = min(repeats - n_assigned, plan.waiting[length])
                plan.place(length, first_sequence + n_assigned, n_sequences, 1)
                n_assigned += n_sequences
    _pack_greedily(plan, window)
    return plan.runs


def solve_repeats(demand: np.ndarray, depth: int) -> list[tuple[tuple[int, ...], int]]:
    """Return size combinations that fill a window, with the repeat counts that best fit ``demand``.

    ``demand[n - 1]`` is the number of chunks of size n, and the largest size is the window.
    Residuals are weighted by size because short chunks are easy to pack afterwards.
    """
    capacity = len(demand)
    combinations = list(_iter_size_combinations(capacity, depth, capacity))
    packing_matrix = np.zeros((capacity, len(combinations)))
    for column, sizes in enumerate(combinations):
        np.add.at(packing_matrix[:, column], np.array(sizes) - 1, 1)
    weights = np.sqrt(np.arange(1, capacity + 1) / capacity)
    scale = max(demand.max(), 1)
    repeats = scale * non_negative_least_squares(
        packing_matrix * weights[:, None], demand * weights / scale
    )
    rounded = np.rint(repeats).astype(np.int64)
    return [
        (combinations[i], int(rounded[i])) for i in np.argsort(-repeats) if rounded[i]
    ]


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimize ``||matrix @ x - target||`` subject to x >= 0, using the Lawson-Hanson algorithm."""
    solution = np.zeros(matrix.shape[1])
    residual = target
    while (
        neg_gradient := np.where(solution > 0, 0, residual @ matrix)
    ).max() > _TOLERANCE:
        passive_set = np.append(np.flatnonzero(solution), neg_gradient.argmax())
        while True:
            columns = matrix[:, passive_set]
            current = solution[passive_set]
            unconstrained = np.linalg.solve(columns.T @ columns, target @ columns)
            if (unconstrained >= 0).all():
                break
            # Step towards the unconstrained optimum until a coefficient reaches zero, then drop it.
            step_sizes = np.divide(
                current,
                current - unconstrained,
                np.full(len(passive_set), np.inf),
                where=unconstrained < 0,
            )
            solution[passive_set] = np.maximum(
                current + step_sizes.min() * (unconstrained - current), 0
            )
            solution[passive_set[step_sizes.argmin()]] = 0
            passive_set = np.delete(passive_set, step_sizes.argmin())
        solution[passive_set] = unconstrained
        prev_residual = residual
        residual = target - columns @ unconstrained
        if residual @ residual >= prev_residual @ prev_residual:
            break
    return solution


def _iter_size_combinations(
    total: int, depth: int, max_size: int
) -> Iterator[tuple[int, ...]]:
    """Yield descending tuples of up to ``depth`` sizes, each <= ``max_size``, that sum to ``total``."""
    if total == 0:
        yield ()
        return
    for size in range(min(total, max_size), (total - 1) // depth, -1):
        for rest in _iter_size_combinations(total - size, depth - 1, size):
            yield (size, *rest)


class _PackingPlan:
    """The runs planned so far and the number of unassigned chunks of each length."""

    def __init__(self, histogram: np.ndarray) -> None:
        self.runs: list[PackingRun] = []
        self.waiting: list[int] = histogram.tolist()
        self._ends: list[int] = lengths_to_offsets(histogram)[1:].tolist()
        self._sequences = 0

    def open(self, n_sequences: int) -> int:
        self._sequences += n_sequences
        return self._sequences - n_sequences

    def place(
        self, length: int, first_sequence: int, n_sequences: int, per_sequence: int
    ) -> None:
        if n_chunks := n_sequences * per_sequence:
            first_chunk = self._ends[length] - self.waiting[length]
            self.runs.append(
                PackingRun(length, first_chunk, n_chunks, first_sequence, per_sequence)
            )
            self.waiting[length] -= n_chunks


def _pack_greedily(plan: _PackingPlan, window: int) -> None:
    """Pack remaining chunks by best-fit decreasing, over ranges of identically filled sequences."""
    bins: list[tuple[int, int, int]] = []
    for length in range(window, 0, -1):
        while n_remaining := plan.waiting[length]:
            best_fit = bisect_left(bins, (length,))
            if best_fit == len(bins):
                n_required = -(-n_remaining // (window // length))
                bins.append((window, plan.open(n_required), n_required))
            free_space, first_sequence, n_sequences = bins.pop(best_fit)
            per_sequence = min(free_space // length, n_remaining)
            n_filled = min(n_sequences, n_remaining // per_sequence)
            plan.place(length, first_sequence, n_filled, per_sequence)
            insort(bins, (free_space - per_sequence * length, first_sequence, n_filled))
            if n_filled < n_sequences:
                insort(
                    bins,
                    (free_space, first_sequence + n_filled, n_sequences - n_filled),
                )
