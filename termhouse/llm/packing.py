"""Pack documents into fixed-length training sequences with little padding."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    inline,
    monotonically_increasing_id,
    sort_array,
    struct,
    substring,
    transform,
)

from termhouse.functions.columns import let, integer_divide
from termhouse.llm.documents import text_hash, select_texts
from termhouse.llm.packing_plan import PackingRun, plan_packing
from termhouse.llm.tasks import (
    MEGABYTE,
    Batches,
    map_arrow_partitions,
    int64_fields,
    slice_batches,
)
from termhouse.llm.tokens import SLICE_BYTES, Vocabulary
from termhouse.operators.keys import number_rows
from termhouse.sources.scratch import materialise

_SOURCE_COLUMNS = ("doc_id", "start", "length", "doc_tokens")
_CHUNKS_SCHEMA = pa.schema(
    [*int64_fields(*_SOURCE_COLUMNS, "text_hash"), ("compressed", pa.binary())]
)
_SEQUENCES_SCHEMA = pa.schema(
    [
        *int64_fields("sequence_id", "n_tokens"),
        ("pieces", pa.list_(pa.struct(int64_fields(*_SOURCE_COLUMNS, "offset")))),
        ("ids", pa.binary()),
    ]
)
_ID_BYTES = 4


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    window: int = 4096,
    pad_id: int = 0,
    depth: int = 3,
    max_buckets: int = 256,
) -> DataFrame:
    """Return one row per sequence: zero-based ``sequence_id``, ``n_tokens``, ``pieces``, ``ids``.

    ``ids`` holds ``window`` little-endian uint32 token ids, right-padded. Each entry in ``pieces``
    describes a chunk: its ``doc_id``, its ``start`` and ``length`` in that document, the document's
    ``doc_tokens``, and its ``offset`` in the sequence. Only documents longer than the window are
    split, at multiples of ``window``. See ``plan_packing`` for ``depth`` and ``max_buckets``.

    Null or empty text yields only the end-of-text token. Duplicate rows and rows with null ids are
    all packed, and empty input yields no sequences. Chunks of equal length are assigned in
    ``doc_id`` order, so the result does not depend on partitioning.
    """
    tokenized = map_arrow_partitions(
        select_texts(docs, text_hash()),
        _tokenize_and_chunk,
        _CHUNKS_SCHEMA,
        vocabulary,
        window,
    )
    chunks = materialise(tokenized.withColumn("piece", monotonically_increasing_id()))
    assigned = chunks.join(_places(chunks, window, depth, max_buckets), "piece")
    sorted_chunks = sort_array(
        collect_list(struct("rank", *_SOURCE_COLUMNS, "compressed")), asc=False
    )
    grouped = assigned.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return map_arrow_partitions(
        grouped,
        _assemble_sequences,
        _SEQUENCES_SCHEMA,
        vocabulary.id_type,
        window,
        pad_id,
    )


def unpack_sequences(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per chunk, with its ``sequence_id`` and ``ids``."""

    def slice_chunks(token_ids: Column) -> Column:
        def with_token_ids(chunk: Column) -> Column:
            chunk_tokens = substring(
                token_ids, _ID_BYTES * chunk.offset + 1, _ID_BYTES * chunk.length
            )
            return chunk.withField("ids", chunk_tokens)

        return transform("pieces", with_token_ids)

    return sequences.select("sequence_id", inline(let("ids", slice_chunks)))


def _places(chunks: DataFrame, window: int, depth: int, max_buckets: int) -> DataFrame:
    """Assign each chunk to a sequence.

    The driver only holds the length histogram and the plan, both of which are bounded in size.
    """
    histogram = np.zeros(window + 1, np.int64)
    for length, count in chunks.groupBy("length").count().collect():
        histogram[length] = count
    runs = np.array(plan_packing(histogram, depth, max_buckets), np.int64).reshape(
        -1, len(PackingRun._fields)
    )
    plan = chunks.sparkSession.createDataFrame(
        pa.table(list(runs.T), names=PackingRun._fields)
    )

    sort_columns = ["length", "doc_id", "text_hash", "start", "piece"]
    ranked = number_rows(chunks.select(*sort_columns), sort_columns, "rank", start=0)
    index_in_run = col("rank") - col("first_piece")
    sequence_id = col("first_sequence") + integer_divide(
        index_in_run, col("per_sequence")
    )
    return (
        ranked.join(broadcast(plan), "length")
        .filter(index_in_run.between(0, col("pieces") - 1))
        .select("piece", "rank", sequence_id.alias("sequence_id"))
    )


def _tokenize_and_chunk(
    batches: Batches, vocabulary: Vocabulary, window: int
) -> Iterator[list]:
    """Tokenize documents and split them into chunks of at most ``window`` tokens.

    Token ids are compressed because they are stored and shuffled twice before they are used.
    """
    compress = zstandard.ZstdCompressor().compress
    for batch_slice in slice_batches(batches, SLICE_BYTES):
        doc_keys = zip(
            batch_slice["doc_id"].to_pylist(), batch_slice["text_hash"].to_pylist()
        )
        chunks = []
        for (doc_id, content_hash), token_ids in zip(
            doc_keys, vocabulary.encode(batch_slice["text"])
        ):
            for start in range(0, len(token_ids), window):
                chunk = token_ids[start : start + window]
                chunks.append(
                    (
                        doc_id,
                        start,
                        len(chunk),
                        len(token_ids),
                        content_hash,
                        compress(chunk),
                    )
                )
        yield list(zip(*chunks))


def _assemble_sequences(
    batches: Batches, id_type: str, window: int, pad_id: int
) -> Iterator[list]:
    decompress = zstandard.ZstdDecompressor().decompress
    rows_per_slice = max(MEGABYTE // window, 1)
    for batch in batches:
        for start in range(0, len(batch), rows_per_slice):
            batch_slice = batch.slice(start, rows_per_slice)
            chunks_by_row = batch_slice["pieces"].to_pylist()
            token_ids = np.full((len(batch_slice), window), pad_id, "<u4")
            token_counts = [0] * len(batch_slice)
            for row, chunks in enumerate(chunks_by_row):
                for chunk in chunks:
                    chunk["offset"] = token_counts[row]
                    token_counts[row] += chunk["length"]
                    chunk_tokens = np.frombuffer(
                        decompress(chunk.pop("compressed")), id_type
                    )
                    token_ids[row, chunk["offset"] : token_counts[row]] = chunk_tokens
            yield [
                batch_slice["sequence_id"],
                token_counts,
                chunks_by_row,
                [row.tobytes() for row in token_ids],
            ]
