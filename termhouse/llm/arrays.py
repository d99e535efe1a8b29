"""Helpers for ragged arrays: many short sequences concatenated into one flat array.

Their offsets (or ``bounds``) are the start index of each sequence, followed by the end of the last.
"""

import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
# Unicode has no letters or digits beyond its first four planes.
_LETTER_PLANES_END = 0x40000


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    offsets = np.flatnonzero(is_boundary)
    return offsets[:-1], np.diff(offsets)


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of an array of non-null strings."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class NormalizedTexts(NamedTuple):
    """Normalized code points, per-text offsets, and each code point's index in its source text."""

    codes: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray


def normalize_texts(texts: pa.Array, digits: bool) -> NormalizedTexts:
    """Lowercase letters and collapse each run of non-word characters after a word to one space."""
    utf32_bytes = str(get_utf8_buffers(texts)[0], "utf-8").encode("utf-32-le")
    codes = _build_normalization_table(digits).take(
        np.frombuffer(utf32_bytes, "<i4"), mode="clip"
    )
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())

    in_word = codes != SPACE
    follows_word = np.concatenate([[False], in_word])
    follows_word[offsets] = False
    keep_indices = np.flatnonzero(in_word | follows_word[:-1])
    new_offsets = np.searchsorted(keep_indices, offsets)
    source_positions = keep_indices - np.repeat(offsets[:-1], np.diff(new_offsets))
    return NormalizedTexts(codes[keep_indices], new_offsets, source_positions)


@cache
def _build_normalization_table(digits: bool) -> np.ndarray:
    categories = "LMN" if digits else "LM"
    normalized_codes = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in categories else SPACE
        for char in map(chr, range(_LETTER_PLANES_END))
    )
    return np.fromiter(normalized_codes, np.int32)
