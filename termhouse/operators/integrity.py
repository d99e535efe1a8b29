"""Validation of the unique and foreign key constraints declared on tables.

Every foreign key references a unique key, so one aggregation per key value checks both: multiple
parent rows indicate a duplicate, and none an orphaned reference. Keys with the same data types
share a shuffle, and hot foreign key values are partially aggregated before it.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, concat_ws, count_if, lit, when

from termhouse.functions.bits import bitmap_agg, word_index
from termhouse.model.table import ForeignKey, IntegrityError, Table
from termhouse.session import run_concurrently

TableReader = Callable[[Table], DataFrame]
UniqueKey = tuple[Table, tuple[str, ...]]


@dataclass(frozen=True)
class _KeyUsage:
    """Table columns that either define a unique key (``holds``) or reference one."""

    constraint: str
    table: Table
    columns: tuple[str, ...]
    key_no: int
    holds: bool

    @property
    def types(self) -> tuple[str, ...]:
        declared_types = (self.table.columns[column] for column in self.columns)
        return tuple("bigint" if dtype == "int" else dtype for dtype in declared_types)


def verify_keys(read: TableReader, tables: Collection[Table]) -> None:
    """Raise ``IntegrityError`` if ``tables`` violate any unique or foreign key constraint."""
    unique_keys = [(table, key) for table in tables for key in table.unique_keys]
    foreign_keys = [(table, key) for table in tables for key in table.foreign_keys]
    _verify_key_constraints(read, _get_key_usages(unique_keys, foreign_keys))


def verify_foreign_keys(read: TableReader, tables: Collection[Table]) -> None:
    """Raise ``IntegrityError`` if a foreign key between the given tables is violated."""
    foreign_keys = [
        (table, key)
        for table in tables
        for key in table.foreign_keys
        if key.parent in tables
    ]
    _verify_key_constraints(read, _get_key_usages([], foreign_keys))


def _get_key_usages(
    unique_keys: Sequence[UniqueKey], foreign_keys: Sequence[tuple[Table, ForeignKey]]
) -> list[_KeyUsage]:
    parent_keys = [(key.parent, (key.parent_column,)) for _, key in foreign_keys]
    keys = list(dict.fromkeys([*unique_keys, *parent_keys]))
    usages = [
        _KeyUsage(
            f"unique {table.name}({', '.join(columns)})",
            table,
            columns,
            key_no,
            holds=True,
        )
        for key_no, (table, columns) in enumerate(keys)
    ]
    for (table, key), parent_key in zip(foreign_keys, parent_keys):
        constraint = f"{table.name}.{key.column} refers to {key.parent.name}"
        usages.append(
            _KeyUsage(
                constraint, table, (key.column,), keys.index(parent_key), holds=False
            )
        )
    return usages


def _verify_key_constraints(read: TableReader, usages: Sequence[_KeyUsage]) -> None:
    if not usages:
        return
    read = cache(read)
    usages_by_types = defaultdict(list)
    for usage in usages:
        usages_by_types[usage.types].append(usage)
    checks = [
        partial(_find_violations, read, group) for group in usages_by_types.values()
    ]
    results = run_concurrently(read(usages[0].table).sparkSession, checks)
    if violations := sorted(chain.from_iterable(results)):
        raise IntegrityError("broken constraints: " + "; ".join(violations))


def _find_violations(read: TableReader, usages: Sequence[_KeyUsage]) -> list[str]:
    """Return one message per violated constraint, for keys with the same column types."""

    def read_tagged_keys(usage_no: int, usage: _KeyUsage) -> DataFrame:
        tags = map(lit, (usage_no, usage.key_no, usage.holds))
        return read(usage.table).select(*tags, *usage.columns)

    value_cols = [f"value_{i}" for i in range(len(usages[0].columns))]
    occurrences = (
        reduce(
            DataFrame.union,
            (read_tagged_keys(*indexed_usage) for indexed_usage in enumerate(usages)),
        )
        .toDF("use_no", "key_no", "holds", *value_cols)
        .dropna(subset=value_cols)
    )
    if usages[0].types == ("bigint",) and _are_ids_valid(occurrences, *value_cols):
        return []
    violations = (
        occurrences.groupBy("key_no", *value_cols)
        .agg(count_if("holds").alias("holders"), F.min("use_no").alias("use_no"))
        .filter("holders != 1")
        .groupBy("use_no")
        .agg(F.count("*"), F.min(concat_ws(", ", *value_cols)))
    )
    return [
        f"{usages[usage_no].constraint} ({count} values, such as {example})"
        for usage_no, count, example in violations.collect()
    ]


def _are_ids_valid(occurrences: DataFrame, id_col: str) -> bool:
    """Return whether every id has exactly one parent row.

    Generated ids come in consecutive runs, so bitmaps pack up to 64 into each shuffled row.
    """
    num_parent_ids = bit_count(bitmap_agg(when(col("holds"), col(id_col))))
    num_distinct_ids = bit_count(bitmap_agg(id_col))
    is_valid = (count_if("holds") == num_distinct_ids) & num_parent_ids.eqNullSafe(
        num_distinct_ids
    )
    word_checks = occurrences.groupBy("key_no", word_index(id_col)).agg(
        is_valid.alias("is_sound")
    )
    return word_checks.filter("NOT is_sound").count() == 0
