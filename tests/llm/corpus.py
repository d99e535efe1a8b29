"""Helpers for building small synthetic test corpora."""

import os
from pathlib import Path
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from termhouse.plain_sql import get_statement
from tests.support import to_multiset, frame, collect_row_counts, get_sample_dir

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "document",
    "count",
    "line",
    "size",
    "verdict",
    "kept",
    "text_hash",
    "a.b",
)
# Null, empty and blank texts, a duplicate row, an ID with two texts, and null IDs.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r"),
    (9004, "said twice \U0001f600"),
    (9004, "said twice \U0001f600"),
    (9005, "one id"),
    (9005, "with another text"),
    (None, "no id at all"),
    (None, None),
]


def prose(seed: int, num_words: int = 80) -> str:
    """Generate deterministic text of random words interspersed with stop words."""
    rng = Random(seed)

    def generate_word(position: int) -> str:
        if position % 4 == 0:
            return rng.choice(["the", "of", "and"])
        return "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(3, 8)))

    return " ".join(map(generate_word, range(num_words))) + "."


def documents(spark: SparkSession, rows: list[tuple], *extra_fields: str) -> DataFrame:
    """Build a DataFrame of ID, text and ``extra_fields``, plus columns to test name collisions."""
    docs_df = frame(
        spark, ", ".join(["doc_id bigint", "text string", *extra_fields]), rows
    )
    return add_conflicting_columns(docs_df).repartition(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def get_reference_token_ids(name: str, texts: list[str | None]) -> list[list[int]]:
    """Tokenize each text in full and append the EOS token ID (2)."""
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def assert_matches_on_sample(spark: SparkSession, query, name: str) -> None:
    """Assert that a query matches the named reference SQL on the smallest sample.

    Only the columns returned by the reference SQL are compared.
    """
    sample_dir = get_sample_dir("sf0.001")
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
    )
    expected = connection.sql(get_statement(name))
    assert collect_row_counts(
        query(spark, str(sample_dir)), *expected.columns
    ) == to_multiset(expected.fetchall())
