"""Classes for defining table schemas and constraints."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from enum import Enum, auto
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import collect_set, to_date, trunc

from termhouse.functions.columns import ColumnOrName
from termhouse.functions.dates import date_from_key, get_week_start

RETIRED_SUFFIX = ".retired"


class OnDelete(Enum):
    """The referential action to apply when a parent row is deleted."""

    RESTRICT = auto()
    CASCADE = auto()
    SET_NULL = auto()


@dataclass(frozen=True)
class ForeignKey:
    """``column`` references ``parent_column``; ``copies`` are denormalized from the same parent."""

    column: str
    parent: Table
    parent_column: str
    on_delete: OnDelete = OnDelete.RESTRICT
    copies: tuple[str, ...] = ()


@dataclass(frozen=True, eq=False, repr=False)
class Table:
    """A stored table definition. A table declared with only a name accepts any schema.

    Attributes:
        columns: Spark type by column name.
        nullable: The columns that may be null; all others are required.
        serial: The auto-increment surrogate key, whose counter is tracked by the store.
        key: The merge key, compared with null-safe equality.
        unique: Unique constraints in addition to ``serial``. Keys containing a null never conflict.
        rules: SQL check constraints by name. A row violates one if it evaluates to false.
        dated_by: The date, timestamp or ``yyyymmdd`` column used to partition the table by
            ``period``.
        period: Partition granularity: ``month``, or ``week`` if new data updates existing rows.
    """

    name: str
    columns: Mapping[str, str] = field(default_factory=dict)
    nullable: tuple[str, ...] = ()
    serial: str | None = None
    key: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    rules: Mapping[str, str] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()
    dated_by: str | None = None
    period: Literal["week", "month"] = "month"

    def __repr__(self) -> str:
        return f"Table({self.name!r})"

    @property
    def day(self) -> Column:
        """The ``dated_by`` column converted to a date."""
        is_date_key = self.columns[self.dated_by] == "int"
        return date_from_key(self.dated_by) if is_date_key else to_date(self.dated_by)

    @property
    def retired(self) -> Table:
        """The tombstone table, listing logically deleted rows that are still in the data files."""
        name = self.name + RETIRED_SUFFIX
        if not self.dated_by:
            return Table(name, {"address": "string"})
        return Table(
            name,
            {"address": "string", "day": "date"},
            dated_by="day",
            period=self.period,
        )

    def parts_of(self, date_col: ColumnOrName) -> Column:
        """Return an aggregate expression collecting the distinct partition values of the dates."""
        return collect_set(trunc(date_col, self.period)).cast("array<string>")

    def part_of(self, day: date) -> str:
        """Return the partition value for a date: the first day of its period."""
        return (
            get_week_start(day) if self.period == "week" else day.replace(day=1)
        ).isoformat()

    @property
    def unique_keys(self) -> tuple[tuple[str, ...], ...]:
        """All unique keys, starting with the surrogate key if there is one."""
        return ((self.serial,), *self.unique) if self.serial else self.unique

    @property
    def row_checks(self) -> dict[str, str]:
        """All row-level constraints (NOT NULL and CHECK) as SQL conditions, keyed by name."""
        required = [name for name in self.columns if name not in self.nullable]
        return {f"{name}_not_null": f"{name} IS NOT NULL" for name in required} | dict(
            self.rules
        )

    @property
    def schema(self) -> str:
        """The table schema as a DDL string."""
        return ", ".join(
            f"{name} {spark_type}" for name, spark_type in self.columns.items()
        )


class IntegrityError(ValueError):
    """Raised when rows violate a constraint of the target table."""
