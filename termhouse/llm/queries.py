"""Entry points for the corpus jobs, each taking a Spark session and a directory of Parquet tables.

The directory contains ``documents``, ``pages``, ``labels`` and ``benchmark``. Tokenizer files are
read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrays_overlap, col, crc32, length, lit

from termhouse.llm.articles import extract_main_text
from termhouse.llm.boilerplate import strip_boilerplate
from termhouse.llm.decontamination import find_contamination
from termhouse.llm.documents import is_held_out
from termhouse.llm.languages import identify_languages, fit_language_models
from termhouse.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from termhouse.llm.packing import pack_documents, unpack_sequences
from termhouse.llm.quality_model import (
    extract_document_features,
    fit_quality_model,
    score_quality,
)
from termhouse.llm.quality_rules import BASE_THRESHOLDS, check_quality
from termhouse.llm.statistics import COUNTS
from termhouse.llm.token_shards import read_token_shards, write_token_shards
from termhouse.llm.tokens import Vocabulary
from termhouse.sources.scratch import materialise, new_folder

END_ID = 2
SHARD_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
MIN_QUALITY_SCORE = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_vocabulary(
    spark: SparkSession, name: str, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load the named tokenizer file, using ``END_ID`` as the end-of-document token."""
    return Vocabulary.load(
        spark, Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), END_ID
    )


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, excluding site boilerplate."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains benchmark passages."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model, excluding held-out labels, and score every document."""
    features = materialise(
        extract_document_features(read_table(spark, data_dir, "documents"))
    )
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return score_quality(features, fit_quality_model(features, labels)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards, then read back each document's offset, token count and checksum."""
    output_dir = new_folder(spark, "tokens")
    vocabulary = load_vocabulary(spark, SHARD_TOKENIZER, tokenizer_dir)
    write_token_shards(read_table(spark, data_dir, "documents"), output_dir, vocabulary)
    return read_token_shards(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the location of each chunk."""
    return pack_and_list(read_table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "ids"
    )


def pack_and_list(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents and return one row per chunk, with its unpacked token ids and checksum."""
    vocabulary = load_vocabulary(docs.sparkSession, PACKING_TOKENIZER, tokenizer_dir)
    checksum = crc32("ids").alias("ids_crc32")
    return unpack_sequences(pack_documents(docs, vocabulary)).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a near-duplicate group (similarity >= 0.85 on 4-word shingles)."""
    config = SimilarityConfig(width=4, similarity=0.85)
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"), config)


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines that appear in five or more sources."""
    return strip_boilerplate(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, whether it passes the quality rules, and any failed rules."""
    base_rule_names = lit([rule.statistic for rule in BASE_THRESHOLDS])
    return check_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *COUNTS,
        arrays_overlap("failed", base_rule_names).alias("base_failed"),
        "kept",
        array_join("failed", ",").alias("failed_rules"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit language models, excluding held-out documents, and predict every document's language."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_models(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "bits_per_char"
    )
