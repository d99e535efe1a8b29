"""Store token ids in random-access shards, so readers decompress only the requested documents.

A token directory contains:

- ``shards/``: seekable zstd files with one frame per document, sorted by document id
- ``index/``: a Parquet table mapping each document to its shard and frame
- ``manifest/``: a Parquet table listing each shard and its starting token offset

Each task attempt writes to a unique file name, and readers rely on the manifest, which is written
last. Orphaned files from a lost executor are therefore never read.
"""

from collections.abc import Iterator
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    sort_array,
    xxhash64,
)

from termhouse.llm.arrays import runs
from termhouse.llm.documents import select_texts
from termhouse.llm.seekable import FrameReader, FrameWriter
from termhouse.llm.tasks import (
    MEGABYTE,
    Batches,
    map_arrow_partitions,
    int64_fields,
    slice_batches,
)
from termhouse.llm.tokens import SLICE_BYTES, Vocabulary
from termhouse.operators.joins import lookup
from termhouse.sources.folders import HadoopFolder

_INDEX_SCHEMA = pa.schema(
    [("shard", pa.string()), *int64_fields("doc_id", "frame", "n_tokens")]
)
_DOCUMENTS_SCHEMA = pa.schema(
    [*int64_fields("doc_id", "start", "n_tokens"), ("ids", pa.binary())]
)


def write_token_shards(docs: DataFrame, location: str, vocabulary: Vocabulary) -> None:
    """Tokenize every row and write a new token directory, with one shard per ``doc_id`` range.

    Null or empty text is encoded as just the end-of-document token. Duplicate rows are preserved.
    Ties on ``doc_id`` are broken by text hash, and null ids sort last. Empty input produces a
    directory with no shards.
    """
    spark = docs.sparkSession
    folder = HadoopFolder(spark, location)
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    index = map_arrow_partitions(
        sorted_docs, _write_shard, _INDEX_SCHEMA, folder.uri("shards"), vocabulary
    )
    index.write.parquet(folder.path("index"))

    written_index = spark.read.parquet(folder.path("index"))
    shards = written_index.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    shard_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shards.withColumn("start", shard_offset).write.parquet(folder.path("manifest"))


def read_token_shards(
    spark: SparkSession, location: str, requested_docs: DataFrame | None = None
) -> DataFrame:
    """Read all stored documents, or only those whose ``doc_id`` is in ``requested_docs``.

    Returns ``doc_id``, ``start`` (global token offset), ``n_tokens``, and ``ids`` as little-endian
    unsigned 32-bit integers. Unknown ids are ignored. Reading a corrupt frame fails the job.
    """
    folder = HadoopFolder(spark, location)
    shards = spark.read.parquet(folder.path("manifest"))
    num_partitions = max(shards.count(), 1)
    if requested_docs is not None:
        index = spark.read.parquet(folder.path("index"))
        matched_entries = lookup(
            index, requested_docs.select("doc_id").distinct(), ["doc_id"], "semi"
        )
        frames = sort_array(collect_list("frame")).alias("frames")
        shards = shards.join(matched_entries.groupBy("shard").agg(frames), "shard")
    return map_arrow_partitions(
        shards.repartition(num_partitions),
        _read_shards,
        _DOCUMENTS_SCHEMA,
        folder.uri("shards"),
    )


def _write_shard(
    batches: Batches, address: str, vocabulary: Vocabulary
) -> Iterator[list]:
    sliced_batches = slice_batches(batches, SLICE_BYTES)
    if (first_batch := next(sliced_batches, None)) is None:
        return
    fs, folder = FileSystem.from_uri(address)
    fs.create_dir(folder)
    shard = f"{TaskContext.get().partitionId():010d}-{uuid4().hex}.zst"

    with fs.open_output_stream(
        f"{folder}/{shard}", None, buffer_size=MEGABYTE
    ) as stream:
        writer, doc_ids = FrameWriter(stream), []
        for batch in chain([first_batch], sliced_batches):
            encoded = vocabulary.encode(batch["text"])
            for token_ids in encoded:
                writer.add(token_ids.tobytes())
            frames = len(doc_ids) + np.arange(len(encoded))
            doc_ids += batch["doc_id"].to_pylist()
            yield [
                [shard] * len(encoded),
                batch["doc_id"],
                frames,
                list(map(len, encoded)),
            ]
        writer.finish({"id_type": vocabulary.id_type, "doc_ids": doc_ids})


def _read_shards(batches: Batches, address: str) -> Iterator[list]:
    fs, folder = FileSystem.from_uri(address)
    for request in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{folder}/{request['shard']}") as file:
            yield from _read_frames(
                FrameReader(file), request["start"], request.get("frames")
            )


def _read_frames(
    reader: FrameReader, shard_offset: int, requested_frames: list[int] | None
) -> Iterator[list]:
    doc_ids = reader.note["doc_ids"]
    id_type = np.dtype(reader.note["id_type"])
    frames = (
        np.arange(len(doc_ids))
        if requested_frames is None
        else np.array(requested_frames)
    )
    token_offsets = reader.content_bounds // id_type.itemsize
    cumulative_tokens = np.cumsum(np.diff(token_offsets)[frames])
    for frame_batch in np.split(frames, runs(cumulative_tokens // MEGABYTE)[0][1:]):
        token_arrays = [
            np.frombuffer(reader.read(frame), id_type) for frame in frame_batch
        ]
        yield [
            [doc_ids[frame] for frame in frame_batch],
            shard_offset + token_offsets[frame_batch],
            list(map(len, token_arrays)),
            [token_ids.astype("<u4").tobytes() for token_ids in token_arrays],
        ]
