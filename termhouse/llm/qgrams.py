"""Approximate passage matching using a q-gram count filter followed by banded alignment.

Based on Rasmussen et al., "Efficient q-Gram Filters for Finding All Epsilon-Matches over a Given
Length" (2006). If a window of n characters matches with k edits, at least n + 1 - q(k + 1) of its
q-grams are preserved, all on k + 1 adjacent diagonals. Bands overlap by half, so a single band
contains them all. The bound is applied to every sliding window of n characters in a passage.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from termhouse.llm.arrays import (
    SPACE,
    NormalizedTexts,
    lengths_to_offsets,
    normalize_texts,
    concat_ranges,
    runs,
)

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HITS_AT_ONCE = 500_000
_BANDS_PER_BATCH = 4096
# A key packs a position in the passages into these low bits, and a band into the high bits.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


@dataclass(frozen=True)
class MatchConfig:
    """Passage matching thresholds, measured in characters of normalized text.

    A window is any ``window`` consecutive characters of a passage, about thirteen words by default.
    It matches text that is within ``edit_rate`` edits per character. A shorter passage is treated
    as a single window. Passages under ``least_length`` are skipped as too short to be meaningful.
    """

    window: int = 78
    edit_rate: float = 0.1
    least_length: int = 24
    q: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.q <= self.least_length <= self.window:
            raise ValueError(
                "q, least_length and window must be positive and in that order"
            )
        if not 0 <= self.edit_rate < 1 / self.q:
            raise ValueError(
                "the edit rate must be below 1 / q, or no q-gram need survive"
            )

    def budget(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edits for each window length, capped to leave one q-gram intact."""
        edits_by_rate = np.floor(lengths * self.edit_rate + 1e-9).astype(np.int64)
        return np.minimum(edits_by_rate, lengths // self.q - 1)

    def surviving_grams(self, lengths: np.ndarray) -> np.ndarray:
        """Return the q-gram lemma's lower bound on shared q-grams for each window length."""
        return lengths + 1 - self.q * (self.budget(lengths) + 1)


class Occurrences(NamedTuple):
    """Text and passage row indices, matched span in the original text, and minimum edit distance."""

    text: np.ndarray
    passage: np.ndarray
    start: np.ndarray
    end: np.ndarray
    edits: np.ndarray


class PassageIndex:
    """A hash index over passages, with one entry per q-gram position."""

    def __init__(self, passages: pa.Array, config: MatchConfig) -> None:
        self._closeness = config
        self._half_band = int(config.budget(np.array(config.window))) + 1
        self._reach = config.window + 2 * self._half_band
        self._codes, bounds, _ = normalize_texts(passages, digits=True)
        self._starts, sizes = bounds[:-1], np.diff(bounds)
        sizes[sizes > 0] -= self._codes[bounds[1:][sizes > 0] - 1] == SPACE
        self._lengths = np.minimum(sizes, config.window)
        self._last_windows = self._starts + sizes - self._lengths
        self._needed = config.surviving_grams(self._lengths)
        self._passage_at = np.repeat(np.arange(len(sizes)), np.diff(bounds))

        qgram_counts = np.where(sizes < config.least_length, 0, sizes - config.q + 1)
        positions = concat_ranges(self._starts, qgram_counts)
        hashes = _hash_qgrams(self._codes, config.q)[positions]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._places = positions[order]
        self._offsets = self._places - self._starts[self._passage_at[self._places]]
        slot_bits = min(len(hashes).bit_length() + 3, 23)
        self._shift = 32 - slot_bits
        slot_counts = np.bincount(self._hashes >> self._shift, minlength=2**slot_bits)
        self._slot_bounds = lengths_to_offsets(slot_counts).astype(np.int32)
        self._is_used = slot_counts > 0

    def search(self, texts: pa.Array) -> Occurrences:
        """Return every (text, passage) pair where the text matches a window of the passage."""
        normalized = normalize_texts(texts, digits=True)
        # Start each text in its own band, padded away from the previous text, so that no window
        # counts hits from two texts and results do not depend on how texts are batched.
        band_counts = (np.diff(normalized.bounds) + self._reach) // self._half_band + 1
        base_offsets = (
            lengths_to_offsets(band_counts)[:-1]
            + len(self._codes) // self._half_band
            + 2
        ) * self._half_band

        matches = np.empty((len(Occurrences._fields), 0), np.int64)
        for hits in self._hits(normalized, base_offsets):
            candidates = self._promising_windows(hits)
            aligned = [
                self._align(
                    normalized,
                    *self._locate(
                        candidates[start : start + _BANDS_PER_BATCH], base_offsets
                    ),
                )
                for start in range(0, len(candidates), _BANDS_PER_BATCH)
            ]
            matches = _merge_occurrences(np.hstack([matches, *aligned]))
        return Occurrences(*matches)

    def _hits(
        self, normalized: NormalizedTexts, base_offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield sorted keys of shared q-grams per text segment, with each hit in both its bands."""
        hashes = _hash_qgrams(normalized.codes, self._closeness.q)
        positions = np.flatnonzero(self._is_used.take(hashes >> self._shift))
        hashes = hashes[positions]
        slot_starts = self._slot_bounds.take(hashes >> self._shift)
        slot_counts = self._slot_bounds.take((hashes >> self._shift) + 1) - slot_starts
        counts_per_text = np.diff(np.searchsorted(positions, normalized.bounds))
        positions += np.repeat(base_offsets - normalized.bounds[:-1], counts_per_text)

        # Process segments with a bounded number of hits, overlapping by the length of a full match.
        for start, length in zip(*runs(np.cumsum(slot_counts) // _HITS_AT_ONCE)):
            segment = slice(
                start,
                np.searchsorted(positions, positions[start + length - 1] + self._reach),
            )
            qgram_indices = concat_ranges(slot_starts[segment], slot_counts[segment])
            is_hit = self._hashes[qgram_indices] == np.repeat(
                hashes[segment], slot_counts[segment]
            )
            qgram_indices = qgram_indices[is_hit]
            diagonals = (
                np.repeat(positions[segment], slot_counts[segment])[is_hit]
                - self._offsets[qgram_indices]
            )
            keys = (diagonals // self._half_band << _POSITION_BITS) + self._places[
                qgram_indices
            ]
            yield np.sort(np.concatenate([keys, keys - (1 << _POSITION_BITS)]))

    def _promising_windows(self, hits: np.ndarray) -> np.ndarray:
        """Return the (band, start) keys of all candidate windows that pass the q-gram count filter.

        A window has n hits if it starts at or before some hit and covers the nth hit from there.
        """
        passage_indices = self._passage_at[hits & _POSITION_MASK]
        nth_hit = np.arange(len(hits)) + self._needed[passage_indices] - 1
        min_starts = (
            hits.take(nth_hit, mode="clip")
            + self._closeness.q
            - self._lengths[passage_indices]
        )
        has_enough_hits = (nth_hit < len(hits)) & (min_starts <= hits)
        hits = hits[has_enough_hits]
        passage_indices = passage_indices[has_enough_hits]
        min_starts = min_starts[has_enough_hits]

        bands = hits & ~_POSITION_MASK
        min_starts = np.maximum(min_starts, bands + self._starts[passage_indices])
        max_starts = np.minimum(hits, bands + self._last_windows[passage_indices])
        min_starts[1:] = np.maximum(min_starts[1:], max_starts[:-1] + 1)
        return concat_ranges(min_starts, np.maximum(max_starts - min_starts + 1, 0))

    def _locate(
        self, keys: np.ndarray, base_offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Decode keys into the text index, window start and band's first diagonal in that text."""
        window_starts = keys & _POSITION_MASK
        offsets = window_starts - self._starts[self._passage_at[window_starts]]
        diagonals = (keys >> _POSITION_BITS) * self._half_band + offsets
        text_indices = np.searchsorted(base_offsets, diagonals + self._reach) - 1
        return text_indices, window_starts, diagonals - base_offsets[text_indices]

    def _align(
        self,
        normalized: NormalizedTexts,
        text_indices: np.ndarray,
        window_starts: np.ndarray,
        diagonals: np.ndarray,
    ) -> np.ndarray:
        """Compute banded edit distances and return the matches within the edit budget.

        The dynamic program is vectorized across bands and advances one window character at a time.
        Each cell stores its edit count times the band width, plus its starting diagonal.
        """
        band_width = 2 * self._half_band
        cell_type = np.min_scalar_type((self._reach + 1) * band_width).type
        text_starts = normalized.bounds[text_indices]
        text_ends = normalized.bounds[text_indices + 1]
        diagonals = text_starts + diagonals
        positions = diagonals + np.arange(self._closeness.window + band_width)[:, None]
        in_bounds = (text_starts <= positions) & (positions < text_ends)
        text_codes = np.where(
            in_bounds, normalized.codes.take(positions, mode="clip"), -1
        )

        passage_indices = self._passage_at[window_starts]
        lengths = self._lengths[passage_indices]
        cells = np.repeat(
            np.arange(band_width, dtype=cell_type)[:, None], len(text_indices), axis=1
        )
        # Power-of-two steps combine to cover any run of insertions within the edit budget.
        steps = [1 << bit for bit in range((self._half_band - 1).bit_length())]
        min_length = lengths.min()
        for row in range(lengths.max()):
            passage_codes = self._codes.take(window_starts + row, mode="clip")
            next_cells = (text_codes[row : row + band_width] != passage_codes).astype(
                cell_type
            )
            next_cells *= band_width
            next_cells += cells
            np.minimum(next_cells[:-1], cells[1:] + band_width, out=next_cells[:-1])
            for step in steps:
                np.minimum(
                    next_cells[step:],
                    next_cells[:-step] + step * band_width,
                    out=next_cells[step:],
                )
            cells = (
                next_cells
                if row < min_length
                else np.where(row < lengths, next_cells, cells)
            )

        edits, start_diagonals = np.divmod(cells.min(axis=0), band_width)
        span = [
            diagonals + start_diagonals,
            diagonals + cells.argmin(axis=0) + lengths - 1,
        ]
        start, last = normalized.origins.take(
            np.clip(span, text_starts, text_ends - 1), mode="clip"
        )
        alignments = np.array([text_indices, passage_indices, start, last + 1, edits])
        return alignments[:, edits <= self._closeness.budget(lengths)]


def _merge_occurrences(matches: np.ndarray) -> np.ndarray:
    """Merge the matches for each (text, passage) pair into one occurrence spanning them all."""
    pair_keys = (matches[0] << _POSITION_BITS) + matches[1]
    order = np.argsort(pair_keys)
    group_starts, _ = runs(pair_keys[order])
    merged = np.minimum.reduceat(matches[:, order], group_starts, axis=1)
    Occurrences(*merged).end[:] = np.maximum.reduceat(
        Occurrences(*matches).end[order], group_starts
    )
    return merged


def _hash_qgrams(codes: np.ndarray, q: int) -> np.ndarray:
    """Hash every q-gram. Collisions only inflate hit counts, so they cause no false negatives."""
    hashes = np.zeros(max(len(codes) - q + 1, 0), np.uint32)
    for offset in range(q):
        hashes += codes[offset : offset + len(hashes)].view(np.uint32)
        hashes *= _HASH_MULTIPLIER
    return hashes
