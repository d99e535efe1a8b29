"""Convert a delivery between folders of CSV files and a DataFrame with one row per line.

The DataFrame has the columns ``feed``, ``file_name``, ``line_no`` and ``line_text``. Line 1 of each
file is its header.
"""

from collections.abc import Mapping
from urllib.parse import urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    element_at,
    lit,
    md5,
    monotonically_increasing_id,
    parse_url,
    regexp_extract,
    replace,
    row_number,
    split,
    to_json,
    url_decode,
)

from termhouse.delivery.parsing import by_feed
from termhouse.functions.columns import integer_divide
from termhouse.operators.grouping import union_all
from termhouse.operators.joins import lookup
from termhouse.sources.folders import HadoopFolder
from termhouse.sources.scratch import checkpoint
from termhouse.sources.store import create_empty_df

LINES_PER_FILE = 1_000_000

_LINES_SCHEMA = "feed string, file_name string, line_no int, line_text string"


def feed_folders(spark: SparkSession, location: str) -> dict[str, str]:
    """Map each feed name to its ``feed=<name>`` partition folder under ``location``."""
    folder = HadoopFolder(spark, location)
    entries = [entry for entry in folder.names_in(".") if entry.startswith("feed=")]
    return {entry.removeprefix("feed="): folder.path(entry) for entry in entries}


def read_lines(
    spark: SparkSession, location: str | Mapping[str, str], line_sep: str | None = None
) -> DataFrame:
    """Read numbered lines from a feed-to-path mapping or from a root folder's ``feed_folders``.

    ``file_name`` is the path relative to the feed's folder. If ``line_sep`` is omitted, any standard
    line ending is accepted. Spark splits large files into blocks, so lines are numbered within each
    block and then offset by the line counts of the preceding blocks.
    """

    def read_feed_lines(feed: str, path: str) -> DataFrame:
        root = urlsplit(HadoopFolder(spark, path).uri(".")).path
        parts = split(
            parse_url("_metadata.file_path", lit("PATH")), "/", root.count("/") + 2
        )
        file_name = url_decode(replace(element_at(parts, -1), lit("+"), lit("%2B")))
        return spark.read.text(path, lineSep=line_sep, recursiveFileLookup=True).select(
            lit(feed).alias("feed"),
            file_name.alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("place"),
            col("value").alias("line_text"),
        )

    paths = feed_folders(spark, location) if isinstance(location, str) else location
    if not paths:
        return create_empty_df(spark, _LINES_SCHEMA)
    lines = checkpoint(
        union_all(read_feed_lines(feed, path) for feed, path in paths.items())
    )
    block_key = ["feed", "file_name", "block"]
    cumulative_lines = F.sum("size").over(
        Window.partitionBy("feed", "file_name").orderBy("block")
    )
    offsets_df = (
        lines.groupBy(*block_key)
        .agg(count("*").alias("size"), F.max("place").alias("last_place"))
        .withColumn("shift", cumulative_lines - col("last_place"))
    )
    line_no = (col("place") + col("shift")).cast("int")
    joined_df = lookup(lines, offsets_df, block_key, "left")
    return joined_df.select("feed", "file_name", line_no.alias("line_no"), "line_text")


def through_files(lines: DataFrame, folder: str) -> DataFrame:
    """Round-trip data lines through files, preserving their file names and line numbers."""
    reloaded_df = read_lines(lines.sparkSession, folder, write_files(lines, folder))
    chunk_id = regexp_extract("file_name", "^piece=([^/]*)", 1)
    text_df = reloaded_df.select(
        chunk_id.alias("piece"), col("line_no").alias("place"), "line_text"
    )
    chunk_line_no = 1 + row_number().over(
        Window.partitionBy("piece").orderBy("line_no")
    )
    source_df = _assign_file_chunks(lines).select(
        "piece", "feed", "file_name", "line_no"
    )
    return (
        source_df.withColumn("place", chunk_line_no)
        .join(text_df, ["piece", "place"])
        .drop("piece", "place")
    )


def write_files(lines: DataFrame, folder: str) -> str:
    """Write lines in the folder layout that ``read_lines`` expects and return the line separator.

    Large files are split into chunks that are written in parallel, each with the feed's header. If
    any line contains a line feed, a unique separator is used instead.
    """
    feed_folder = coalesce(by_feed(lambda feed: feed.name), lit("unknown"))
    data_df = _assign_file_chunks(lines).select(
        feed_folder.alias("feed"), "piece", "line_no", "line_text"
    )
    header = by_feed(lambda feed: ",".join(field.name for field in feed.fields))
    headers_df = data_df.select("feed", "piece").distinct().select("*", lit(1), header)
    has_no_newlines = data_df.filter(col("line_text").contains("\n")).isEmpty()
    line_sep = "\n" if has_no_newlines else f"\x1e{uuid4().hex}\n"
    (
        data_df.union(headers_df)
        .repartition("feed", "piece")
        .sortWithinPartitions("feed", "piece", "line_no")
        .drop("line_no")
        .write.partitionBy("feed", "piece")
        .text(folder, lineSep=line_sep)
    )
    return line_sep


def _assign_file_chunks(lines: DataFrame) -> DataFrame:
    """Drop headers and add ``piece``, a chunk ID that is path-safe regardless of the file name."""
    file_hash = md5(to_json(array("feed", "file_name")))
    chunk_id = concat_ws(".", file_hash, integer_divide("line_no", LINES_PER_FILE))
    return lines.filter("line_no > 1").withColumn("piece", chunk_id)
