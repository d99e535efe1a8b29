"""Equi-joins that handle skewed join keys.

Prefer a plain ``DataFrame.join`` when both sides have only a few rows per key, as it can reuse
their partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import equal_null, explode, lit, pmod, sequence


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a lookup ``table`` with few rows per key.

    Spark broadcasts ``table`` only if it is under the session's broadcast threshold. Otherwise both
    sides are shuffled, and adaptive query execution (AQE) splits skewed partitions of ``rows``
    across tasks. AQE skips this when the join shares its partitioning with an upstream aggregate
    or a downstream window, leaving a hot key in a single task. Null-safe equality gives the join
    its own partitioning, so the skew join optimisation always applies.
    """
    if not nulls_match:
        table = table.dropna(subset=list(on))
    key_aliases = {key: f"_found_{key}" for key in on}
    join_conditions = [equal_null(key, alias) for key, alias in key_aliases.items()]
    joined_df = rows.join(table.withColumnsRenamed(key_aliases), join_conditions, how)
    return (
        joined_df if how in ("semi", "anti") else joined_df.drop(*key_aliases.values())
    )


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    num_salts: int = 32,
) -> DataFrame:
    """Run ``lookup`` with a salted join key, replicating ``table`` once per salt.

    AQE detects skew by compressed size, so it can miss a hot key when rows are narrow.
    The salt is a hash of the row's values, which keeps it deterministic across task retries.
    """
    salted_rows = rows.withColumn("_salt", pmod(F.hash("*"), lit(num_salts)))
    replicated_table = table.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return lookup(salted_rows, replicated_table, [*on, "_salt"], how).drop("_salt")


def null_safe_anti_join(
    rows: DataFrame, other: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose key has no match in ``other``, treating nulls as equal."""
    return lookup(rows, other.select(*key), key, "anti", nulls_match=True)
