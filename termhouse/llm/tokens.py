"""Batch tokenization with a word-level cache to avoid tokenizing the same word repeatedly."""

import json
import os
import string
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from termhouse.llm.arrays import get_utf8_buffers
from termhouse.llm.tasks import MEGABYTE

SLICE_BYTES = 4 * MEGABYTE

_REMEMBERED_WORDS = 1_000_000
_MAX_CACHE_BYTES = 32 * MEGABYTE
_WORDS_PER_CALL = 2000
# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_BLANKS, _STOPS = b" \n", b".,"
# Tokenizer steps that never cross a split point (a word start, or a period/comma after a letter).
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_SPLIT = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and its end-of-document token ID."""

    definition: Broadcast
    end_id: int
    id_type: str

    @classmethod
    def load(cls, spark: SparkSession, path: str | Path, end_id: int) -> "Vocabulary":
        """Load and broadcast a ``tokenizers`` JSON file, so executors need no local copy."""
        definition = Path(path).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        id_type = "<u2" if max_id < 2**16 else "<u4"
        return cls(spark.sparkContext.broadcast(definition), end_id, id_type)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's token IDs followed by ``end_id``, adding no other special tokens."""
        ids, offsets = _get_encoder(self.definition.value).encode(texts)
        terminated_ids = np.insert(ids.astype(self.id_type), offsets[1:], self.end_id)
        return np.split(terminated_ids, (offsets + np.arange(len(offsets)))[1:-1])


class _WordEncoder:
    """Splits texts at guaranteed token boundaries and caches the token IDs of each segment.

    Falls back to encoding whole texts if any tokenizer step is not known to be safe to split.
    """

    def __init__(self, definition: str) -> None:
        # Each task gets one core; Spark already runs tasks in parallel.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._by_words = _supports_wordwise_encoding(config)
        lead_bytes = b"".join(
            token["content"].encode()[:1] for token in config["added_tokens"]
        )
        self._starts_word = ~_build_byte_mask(_WHITESPACE_LEAD_BYTES + lead_bytes)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, offsets = get_utf8_buffers(texts)
        split_points = self._cuts(content, offsets)
        buffers = pa.py_buffer(split_points), pa.py_buffer(content)
        ids = self._ids_of(pa.StringArray.from_buffers(len(split_points) - 1, *buffers))
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(split_points, offsets)],
        )

    def _cuts(self, content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find split points before a word's leading space and between a letter and period/comma."""
        is_split = np.zeros(len(content) + 1, bool)
        if self._by_words:
            curr_bytes, next_bytes = content[:-1], content[1:]
            is_letter = _build_byte_mask(string.ascii_letters.encode())
            is_split[:-2] = (
                _build_byte_mask(_BLANKS)[curr_bytes] & self._starts_word[next_bytes]
            )
            is_split[1:-1] |= (
                is_letter[curr_bytes] & _build_byte_mask(_STOPS)[next_bytes]
            )
            is_split[offsets - 1] = False
        is_split[offsets] = True
        return np.flatnonzero(is_split).astype(np.int32)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        while (
            len(self._words) > _REMEMBERED_WORDS
            or self._words.nbytes > _MAX_CACHE_BYTES
        ):
            # Frequent words tend to be cached early, so evict the newest entries.
            new_size = len(self._words) * 7 // 8
            self._words, self._ids = self._words[:new_size], self._ids[:new_size]

        # Look up cached words in the batch, rather than the reverse, for a smaller hash table.
        encoded = words.dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1, np.int32)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._learn(encoded.dictionary.take(cache_misses))
        return self._ids.take(cache_indices).take(encoded.indices)

    def _learn(self, words: pa.Array) -> None:
        chunks = [self._ids]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        self._words, self._ids = pa.concat_arrays(
            [self._words, words]
        ), pa.concat_arrays(chunks)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _WordEncoder:
    return _WordEncoder(definition)


def _supports_wordwise_encoding(config: dict) -> bool:
    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        return config[stage].get(sequence_key, [config[stage]]) if config[stage] else []

    for token in config["added_tokens"]:
        is_plain = not any(
            token[key] for key in ("lstrip", "rstrip", "single_word", "normalized")
        )
        if not is_plain or set(token["content"].encode()) & set(_BLANKS + _STOPS):
            return False
    normalizers = get_steps("normalizer", "normalizers")
    split_step, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    if any(step["type"] != "ByteLevel" for step in remaining_steps):
        return False
    if split_step == _WORD_SPLIT:
        return all(step in _WORDWISE_NORMALIZERS for step in normalizers)
    return not normalizers and _BYTE_SPLIT.items() <= split_step.items()


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))
