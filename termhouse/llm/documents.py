"""Helpers for the document schema, which requires only ``doc_id`` and ``text`` columns.

Both are nullable, and duplicate rows are allowed. Other columns are never read, regardless of
name, and operators that return documents pass them through.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    equal_null,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from termhouse.operators.joins import lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(name: str = "text") -> Column:
    """Return the named column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return coalesce(make_valid_utf8(name), lit("")).alias(name)


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select each document's id and sanitized text, plus any extra columns."""
    return docs.select(col("doc_id").cast("long"), sanitize_text(), *extra_cols)


def text_hash() -> Column:
    """Hash the text to distinguish documents with duplicate or null ids."""
    return xxhash64("text").alias("text_hash")


def document_key() -> Column:
    """Return the document join key: a non-null struct of the id and text hash."""
    return struct(col("doc_id").cast("long").alias("doc_id"), text_hash()).alias("key")


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Wrap each row in a ``document`` struct and join it to ``findings`` on ``key``."""
    keyed_docs = docs.select(document_key(), struct("*").alias("document"))
    return lookup(keyed_docs, findings, ["key"], how)


def is_held_out(folds: int = 5) -> Column:
    """Return whether a document is in the holdout set: one in ``folds``, by CRC32 of its id."""
    return equal_null(crc32(col("doc_id").cast("string")) % folds, lit(0))
