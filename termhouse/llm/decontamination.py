"""Detect and remove documents that contain exact or fuzzy matches of benchmark passages.

Case, punctuation and whitespace are ignored; ``MatchConfig`` defines what counts as a match. Null
and empty texts never match on either side. Duplicate rows each get the same result. Benchmark rows
with the same ``item_id``, including null, are searched separately and reported as one item.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    floor,
    isnotnull,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from termhouse.llm.documents import (
    document_key,
    text_hash,
    select_texts,
    sanitize_text,
    join_findings,
)
from termhouse.llm.qgrams import MatchConfig, PassageIndex
from termhouse.llm.tasks import (
    MEGABYTE,
    Batches,
    map_arrow_partitions,
    int64_fields,
    slice_batches,
)
from termhouse.operators.joins import lookup
from termhouse.sources.folders import HadoopFolder
from termhouse.sources.scratch import materialise, new_folder

BLOCK_CHARS = 1_000_000

_NUM_BUCKETS = 256
_OCCURRENCES_SCHEMA = pa.schema(
    int64_fields("doc_id", "text_hash", "item_id", "start", "end", "edits")
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, matched item count and ``leaks``.

    Each leak has an ``item_id``, a code point range from the ``start`` of the first matching window
    to the ``end`` of the last, and the minimum ``edits`` of any window. The benchmark is searched
    in blocks of ``block_chars`` plus at most one item, with one scan of the documents per block.
    """
    leaks = sort_array(collect_list(struct("item_id", "start", "end", "edits")))
    doc_leaks = (
        _find_leaks(docs, benchmark, config, block_chars)
        .groupBy("key")
        .agg(leaks.alias("leaks"))
    )
    leaks_or_empty = coalesce("leaks", array())
    return lookup(
        docs.select("doc_id", document_key()), doc_leaks, ["key"], "left"
    ).select(
        "doc_id",
        isnotnull("leaks").alias("contaminated"),
        size(leaks_or_empty).alias("n_items"),
        leaks_or_empty.alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all columns."""
    leaks = _find_leaks(docs, benchmark, config, block_chars)
    return join_findings(docs, leaks.select("key"), "anti").select("document.*")


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig, block_chars: int
) -> DataFrame:
    """Return one row per matching document and benchmark item.

    Tasks read each block from shared storage, and its hits are written before the next block runs.
    """
    spark = docs.sparkSession
    corpus = select_texts(docs, text_hash())
    folder = HadoopFolder(spark, new_folder(spark, "benchmark"))
    _assign_blocks(benchmark, block_chars).write.partitionBy("block").parquet(
        folder.path("blocks")
    )
    for block in folder.subfolders("blocks"):
        hits = map_arrow_partitions(
            corpus, _search_block, _OCCURRENCES_SCHEMA, folder.uri(block), config
        )
        hits.write.mode("append").parquet(folder.path("hits"))

    hit_paths = [folder.path("hits")] if folder.exists("hits") else []
    occurrences = spark.read.schema(from_arrow_schema(_OCCURRENCES_SCHEMA)).parquet(
        *hit_paths
    )
    leaks = materialise(
        occurrences.groupBy(struct("doc_id", "text_hash").alias("key"), "item_id").agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("edits").alias("edits"),
        )
    )
    parent, _, name = folder.location.rpartition("/")
    HadoopFolder(spark, parent).remove(name)
    return leaks


def _assign_blocks(benchmark: DataFrame, block_chars: int) -> DataFrame:
    """Assign each item a ``block`` based on its start offset in the concatenated benchmark.

    Items are hash-bucketed so that only the running sum of bucket totals needs a single partition.
    """
    items = benchmark.select(col("item_id").cast("long"), sanitize_text()).where(
        "text != ''"
    )
    item_hash = xxhash64("item_id", "text")
    num_chars = length("text")
    items = items.withColumn("share", pmod(item_hash, lit(_NUM_BUCKETS)))
    bucket_totals = items.groupBy("share").agg(F.sum(num_chars).alias("chars"))
    bucket_start = F.sum("chars").over(Window.orderBy("share")) - col("chars")
    bucket_offsets = bucket_totals.select("share", bucket_start.alias("before"))

    window = (
        Window.partitionBy("share")
        .orderBy(item_hash)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = col("before") + F.sum(num_chars).over(window) - num_chars
    block = floor(start / block_chars).alias("block")
    return (
        items.join(bucket_offsets, "share")
        .select("item_id", "text", block)
        .repartition("block")
    )


def _search_block(
    batches: Batches, address: str, config: MatchConfig
) -> Iterator[list]:
    fs, path = FileSystem.from_uri(address)
    block = pq.read_table(path, filesystem=fs, partitioning=None, use_threads=False)
    item_ids = block["item_id"].combine_chunks()
    index = PassageIndex(block["text"].combine_chunks(), config)
    for batch in slice_batches(batches, MEGABYTE):
        rows, passages, *match_cols = map(
            np.ascontiguousarray, index.search(batch["text"])
        )
        key_cols = batch.select(["doc_id", "text_hash"]).take(rows).columns
        yield [*key_cols, item_ids.take(passages), *match_cols]
