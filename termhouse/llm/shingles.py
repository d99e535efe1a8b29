"""Build word shingle sets and order their shingles by ascending frequency.

Most shingles occur only once in a corpus, so they cannot produce a match. They are shuffled once,
packed in arrays, to be counted. Only sets with enough shared shingles to reach the similarity
threshold are exploded into one row per shingle.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    floor,
    inline,
    log2,
    octet_length,
    shiftleft,
    shiftrightunsigned,
    sort_array,
)

from termhouse.llm.arrays import runs
from termhouse.llm.documents import text_hash, select_texts
from termhouse.llm.tasks import (
    MEGABYTE,
    Batches,
    map_arrow_partitions,
    int64_fields,
    slice_batches,
)
from termhouse.operators.grouping import first_row
from termhouse.operators.joins import lookup
from termhouse.operators.keys import with_sparse_keys
from termhouse.sources.scratch import materialise, release

BUCKET_BYTES = 8 * MEGABYTE

_SLICE_BYTES = 4 * MEGABYTE
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_BITS = 56

# A set's ``tag`` is half of its fingerprint. Tag collisions only overestimate shared shingles.
_MEMBER_TYPE = pa.struct(
    [*int64_fields("doc_id", "text_hash", "size", "tag"), ("fingerprint", pa.binary())]
)
_PARTIAL_COUNTS_SCHEMA = pa.schema(
    [
        ("bucket", pa.int32()),
        ("members", pa.list_(_MEMBER_TYPE)),
        ("shingles", pa.list_(pa.int64())),
        ("counts", pa.list_(pa.int32())),
        ("tags", pa.list_(pa.int64())),
        ("sharers", pa.list_(pa.int64())),
        ("shares", pa.list_(pa.int64())),
    ]
)
_SHARED_COUNTS_TYPE = pa.struct(
    [
        ("bucket", pa.int32()),
        ("tags", pa.list_(pa.int64())),
        ("counts", pa.list_(pa.int64())),
    ]
)
_BUCKET_TOTALS_SCHEMA = pa.schema(
    [
        ("members", pa.list_(_MEMBER_TYPE)),
        ("shared", pa.list_(pa.struct(int64_fields("shingle", "frequency")))),
        ("found_elsewhere", pa.list_(_SHARED_COUNTS_TYPE)),
    ]
)
_SHARED_TOTALS_SCHEMA = pa.schema(int64_fields("tag", "found"))
_SHINGLES_SCHEMA = pa.schema(int64_fields("set_id", "shingle"))


def build_frequency_ordered_sets(
    docs: DataFrame, width: int, threshold: Fraction, bucket_bytes: int = BUCKET_BYTES
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build the documents' shingle sets and return three materialised DataFrames:

    - members: each row's ``doc_id`` and the ``fingerprint`` of its shingle set
    - sets: each fingerprint's ``set_id``, ``size``, member count (``copies``) and ``first`` member
    - ordered: each candidate set's shared ``shingles``, least frequent first
    """
    num_buckets = _choose_bucket_count(docs, bucket_bytes)
    partial_counts = map_arrow_partitions(
        select_texts(docs, text_hash()),
        _compute_partial_counts,
        _PARTIAL_COUNTS_SCHEMA,
        width,
        num_buckets,
    )
    by_bucket = partial_counts.repartitionById(num_buckets, "bucket")
    totals = materialise(
        map_arrow_partitions(
            by_bucket, _merge_partial_counts, _BUCKET_TOTALS_SCHEMA, num_buckets
        )
    )
    members = materialise(totals.select(inline("members")))
    shared_counts = totals.select(inline("found_elsewhere")).repartitionById(
        num_buckets, "bucket"
    )
    sets = materialise(
        _build_distinct_sets(
            members,
            map_arrow_partitions(
                shared_counts, _sum_shared_counts, _SHARED_TOTALS_SCHEMA
            ),
        )
    )

    can_reach_threshold = threshold.denominator * col(
        "shared"
    ) >= threshold.numerator * col("size")
    candidates = sets.filter(can_reach_threshold & (col("size") > 0))
    candidate_keys = candidates.select("set_id", "first.doc_id", "first.text_hash")
    candidate_docs = lookup(
        select_texts(docs, text_hash()),
        candidate_keys,
        ["doc_id", "text_hash"],
        nulls_match=True,
    )
    shingles = map_arrow_partitions(
        candidate_docs.select("set_id", "text"),
        _iter_shingle_rows,
        _SHINGLES_SCHEMA,
        width,
    )

    # One integer is both sort key and shingle id: log frequency in the high bits, hash in the rest.
    frequency_bits = shiftleft(floor(3 * log2("frequency")), _HASH_BITS)
    sort_key = frequency_bits + shiftrightunsigned("shingle", 64 - _HASH_BITS)
    sorted_shingles = (
        lookup(shingles, totals.select(inline("shared")), ["shingle"])
        .groupBy("set_id")
        .agg(sort_array(collect_set(sort_key)).alias("shingles"))
    )
    ordered = materialise(
        sorted_shingles.join(candidates.select("set_id", "size", "copies"), "set_id")
    )
    release(totals)
    return members, sets, ordered


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(pc.ascii_trim_whitespace(texts))
    )
    words = word_lists.values.dictionary_encode()
    distinct_words = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
        words.indices
    ]
    is_word = pc.binary_length(word_lists.values).to_numpy() > 0
    bounds = pairwise(word_lists.offsets.to_pylist())
    return [
        _hash_shingles(hashes[start:end][is_word[start:end]], width)
        for start, end in bounds
    ]


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    count = max(len(word_hashes) - width + 1, 1)
    hashes = word_hashes[:count]
    for offset in range(1, min(width, len(word_hashes))):
        hashes = (hashes ^ (hashes >> 29)) * _HASH_MULTIPLIER + word_hashes[
            offset : offset + count
        ]
    hashes = np.sort(hashes.view(np.int64))
    return hashes[runs(hashes)[0]]


def _choose_bucket_count(docs: DataFrame, bucket_bytes: int) -> int:
    """Choose enough buckets to use every core and keep each bucket small enough for one task."""
    text_bytes = docs.select(F.sum(octet_length("text"))).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, text_bytes // bucket_bytes + 1)


def _compute_partial_counts(
    batches: Batches, width: int, num_buckets: int
) -> Iterator[list]:
    """Pre-aggregate shingle counts per batch slice and bucket.

    Yields each distinct shingle with its count and the tag of one set containing it, plus the
    number of shingles each set shares within the slice. Bucket totals do not depend on how rows
    are sliced, so a retried task can safely receive them in a different order.
    """
    for batch in slice_batches(batches, _SLICE_BYTES):
        sets = compute_shingle_sets(batch["text"], width)
        sizes = np.array(list(map(len, sets)))
        fingerprints = [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
        tags = np.frombuffer(b"".join(fingerprints), np.int64)[::2]
        columns = [batch["doc_id"], batch["text_hash"], sizes, tags, fingerprints]
        members = pa.StructArray.from_arrays(columns, fields=list(_MEMBER_TYPE))
        member_bucket_ids = (
            batch["doc_id"].fill_null(0).to_numpy() ^ tags
        ) % num_buckets

        shingles, set_indices = np.concatenate(sets), np.repeat(
            np.arange(len(sets)), sizes
        )
        bucket_ids = shingles % num_buckets
        order = np.argsort(shingles)
        starts, lengths = runs(shingles[order])
        counts = np.zeros(len(shingles), np.int32)
        counts[order[starts]] = lengths
        distinct_indices = np.flatnonzero(counts)
        shared_indices = order[np.repeat(lengths > 1, lengths)]
        set_bucket_keys, shared_counts = np.unique_counts(
            set_indices[shared_indices] * num_buckets + bucket_ids[shared_indices]
        )

        used_buckets = np.union1d(
            member_bucket_ids, np.flatnonzero(np.bincount(bucket_ids))
        )
        yield [
            used_buckets,
            *_split_by_bucket([members], member_bucket_ids, used_buckets),
            *_split_by_bucket(
                [
                    shingles[distinct_indices],
                    counts[distinct_indices],
                    tags[set_indices[distinct_indices]],
                ],
                bucket_ids[distinct_indices],
                used_buckets,
            ),
            *_split_by_bucket(
                [tags[set_bucket_keys // num_buckets], shared_counts],
                set_bucket_keys % num_buckets,
                used_buckets,
            ),
        ]


def _split_by_bucket(
    columns: list, bucket_ids: np.ndarray, used_buckets: np.ndarray
) -> list[pa.ListArray]:
    """Split each column into one list per used bucket, preserving order so tags compress well."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(used_buckets.max(initial=0))),
        kind="stable",
    )
    offsets = np.append(
        np.searchsorted(bucket_ids[order], used_buckets), len(order)
    ).astype(np.int32)
    return [pa.ListArray.from_arrays(offsets, column.take(order)) for column in columns]


def _flatten_list_columns(
    batches: list[pa.RecordBatch], *names: str
) -> list[np.ndarray]:
    """Flatten each named list column into a single array across all batches."""
    return [
        np.concatenate([batch[name].flatten() for batch in batches]) for name in names
    ]


def _merge_partial_counts(batches: Batches, num_buckets: int) -> Iterator[list]:
    """Merge a bucket's partial counts into shared shingle frequencies and per-set shared counts."""
    if not (buffered_batches := list(batches)):
        return
    members = pa.concat_arrays(
        [batch["members"].flatten() for batch in buffered_batches]
    )
    shingles, counts, tags = _flatten_list_columns(
        buffered_batches, "shingles", "counts", "tags"
    )
    within_slice_tags, within_slice_counts = _flatten_list_columns(
        buffered_batches, "sharers", "shares"
    )
    buffered_batches.clear()

    order = np.argsort(shingles)
    equals_next = np.diff(shingles[order]) == 0
    is_shared = counts[order] > 1
    is_shared[1:] |= equals_next
    is_shared[:-1] |= equals_next
    order = order[is_shared]
    starts, _ = runs(shingles[order])
    frequency_columns = shingles[order[starts]], np.add.reduceat(
        counts[order], starts, dtype=np.int64
    )
    cross_slice_tags = tags[order[counts[order] == 1]]
    tags, shared_counts = _sum_by_tag(
        np.append(within_slice_tags, cross_slice_tags),
        np.append(within_slice_counts, np.ones_like(cross_slice_tags)),
    )
    used_buckets = np.unique(tags % num_buckets).astype(np.int32)
    shared_count_columns = [
        used_buckets,
        *_split_by_bucket([tags, shared_counts], tags % num_buckets, used_buckets),
    ]
    output_arrays = [
        members,
        pa.StructArray.from_arrays(frequency_columns, ["shingle", "frequency"]),
        pa.StructArray.from_arrays(
            shared_count_columns, fields=list(_SHARED_COUNTS_TYPE)
        ),
    ]
    yield [
        pa.ListArray.from_arrays([0, len(values)], values) for values in output_arrays
    ]


def _sum_shared_counts(batches: Batches) -> Iterator[list]:
    if buffered_batches := list(batches):
        yield _sum_by_tag(*_flatten_list_columns(buffered_batches, "tags", "counts"))


def _sum_by_tag(tags: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Return the distinct tags and the total count for each."""
    distinct_tags, inverse_indices = np.unique_inverse(tags)
    return [distinct_tags, np.bincount(inverse_indices, counts).astype(np.int64)]


def _build_distinct_sets(members: DataFrame, shared_counts: DataFrame) -> DataFrame:
    sets = members.groupBy("tag", "fingerprint", "size").agg(
        F.count("*").alias("copies"), first_row(["doc_id", "text_hash"]).alias("first")
    )
    shared_totals = shared_counts.groupBy("tag").agg(F.sum("found").alias("shared"))
    return with_sparse_keys(
        sets.join(shared_totals, "tag", "left").drop("tag"), ["fingerprint"], "set_id"
    )


def _iter_shingle_rows(batches: Batches, width: int) -> Iterator[list]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        set_ids, first_indices = np.unique(
            batch["set_id"].to_numpy(), return_index=True
        )
        sets = compute_shingle_sets(batch["text"].take(first_indices), width)
        yield [np.repeat(set_ids, list(map(len, sets))), np.concatenate(sets)]
