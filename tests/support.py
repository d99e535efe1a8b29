"""Helpers for building small test inputs and comparing results with reference SQL."""

import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from termhouse import plain_sql
from termhouse.sources.inputs import INPUT_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def get_sample_dir(scale: str) -> Path:
    """Return the sample data directory for a scale factor, such as ``sf0.001``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"]) / scale


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    records = [dict(zip(dict(fields), row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(fields))


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows; ``schema`` is a DDL string or an input table name."""
    schema = INPUT_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame as a multiset of rows, optionally selecting only ``columns``."""
    return to_multiset((df.select(*columns) if columns else df).collect())


def to_multiset(rows: Iterable[Sequence]) -> Counter:
    def round_if_float(value: object) -> object:
        return round(value + 1e-12, 9) if isinstance(value, float) else value

    return Counter(tuple(map(round_if_float, row)) for row in rows)


class InputTables:
    """A directory of input tables, each registered as a DuckDB view of the same name."""

    def __init__(self, input_dir: Path) -> None:
        self.folder = str(input_dir)
        self._database = duckdb.connect()
        for name in INPUT_SCHEMAS:
            self._database.execute(
                f"CREATE VIEW {name} AS FROM '{input_dir}/{name}.parquet'"
            )

    def ask(self, sql: str, *cte_names: str) -> list[tuple]:
        """Run SQL with the named reference statements available as CTEs."""
        header = "".join(f"-- uses: {name}\n" for name in cte_names)
        return self._database.sql(plain_sql.prepend_ctes(header + sql)).fetchall()

    def assert_matches(self, df: DataFrame, sql: str, in_order: bool = False) -> None:
        """Assert that ``df`` has the same columns and rows as a self-contained SQL query."""
        expected = self._database.sql(sql)
        assert df.columns == expected.columns
        actual_rows = df.collect()
        expected_rows = expected.fetchall()
        assert to_multiset(actual_rows) == to_multiset(expected_rows)
        if in_order:
            assert [tuple(row) for row in actual_rows] == expected_rows


def write_tables(
    output_dir: Path,
    rows_by_table: Mapping[str, Sequence[Sequence]],
    on_top_of: Path | None = None,
) -> InputTables:
    """Write every input table as Parquet, combining the given rows with any in ``on_top_of``."""
    for name, schema in INPUT_SCHEMAS.items():
        table = make_arrow_table(schema, rows_by_table.get(name, []))
        if on_top_of:
            base_table = pq.read_table(on_top_of / f"{name}.parquet").cast(table.schema)
            table = pa.concat_tables([table, base_table])
        pq.write_table(table, output_dir / f"{name}.parquet")
    return InputTables(output_dir)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


# Mimic cluster-scale execution: disable automatic broadcasts and shuffle partition coalescing.
FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
