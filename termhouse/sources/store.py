"""A Parquet table store with atomic multi-table commits.

Every write goes to a new folder, and nothing is overwritten. A versioned JSON manifest under
``_commits`` lists each table's folders, and readers use the latest version. Writes that fail or
violate a row check are therefore never visible. A store supports one writer at a time.
"""

import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import concat_ws, expr, lit, substring_index, trunc
from pyspark.sql.types import StructType

from termhouse.model.table import RETIRED_SUFFIX, IntegrityError, Table
from termhouse.operators.joins import lookup
from termhouse.sources.folders import HadoopFolder
from termhouse.sources.scratch import COMPACT_WRITE_OPTIONS, new_folder

WHOLE_TABLE_PARTITION = "all"

_DAY_PARTITION_COLUMN = "filed_day"


class MissingTableError(LookupError):
    """Raised when a required table does not exist in the store."""


@dataclass(frozen=True)
class TableState:
    """A table's commit metadata. A partition is a period, run date, delivery or the whole table."""

    schema: str
    run: int
    next_id: int = 1
    parts: dict[str, list[str]] = field(default_factory=dict)


@dataclass
class Snapshot:
    """A view of the tables as of one commit.

    ``progress`` holds the last batch id applied by each stream, and the tables' read bookmarks.
    """

    spark: SparkSession
    folder: HadoopFolder
    version: int = 0
    tables: dict[str, TableState] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table.name in self.tables

    def table_names(self) -> list[str]:
        """Return all table names, excluding tombstone tables."""
        return [name for name in self.tables if not name.endswith(RETIRED_SUFFIX)]

    def state(self, table: Table) -> TableState:
        """Return the table's metadata, or raise ``MissingTableError`` if it does not exist."""
        if not self.has(table):
            raise MissingTableError(
                f"{self.folder.location} holds no table {table.name}"
            )
        return self.tables[table.name]

    def parts(self, table: Table) -> list[str]:
        """Return partition names, or an empty list if the table is missing or was never written."""
        return list(self.state(table).parts) if self.has(table) else []

    def next_id(self, table: Table) -> int:
        """Return the next available id, one above the highest that the table has ever held."""
        return self.state(table).next_id if self.has(table) else 1

    def bookmark(self, table: Table, consumer: Table) -> int | None:
        """Return the first id in ``table`` not yet read by ``consumer``; None if unset or reset."""
        return self.progress.get(f"{table.name}/{consumer.name}")

    def read(
        self,
        table: Table,
        parts: Collection[str] | None = None,
        days: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the whole table, or only the partitions in ``parts``.

        If ``days`` is given, daily folders for other days are pruned. Other folders are still read.
        """
        return self._rows(table, parts, days, addressed=False)

    def _rows(
        self,
        table: Table,
        parts: Collection[str] | None,
        days: Collection[str] | None,
        addressed: bool,
    ) -> DataFrame:
        state = self.state(table)
        selected_parts = [
            part for part in state.parts if parts is None or part in parts
        ]
        paths = [path for part in selected_parts for path in state.parts[part]]
        if days is not None:
            selected_days = {None, *days}
            paths = [path for path in paths if filed_day(path) in selected_days]
        if not paths:
            empty_df = create_empty_df(self.spark, state.schema)
            return empty_df.withColumn("address", lit("")) if addressed else empty_df

        df = self.spark.read.schema(state.schema).parquet(*map(self.folder.path, paths))
        if set(selected_parts).isdisjoint(self.parts(table.retired)):
            return df.select("*", _row_address()) if addressed else df
        tombstones_df = self.read(table.retired, selected_parts)
        active_df = df.select("*", _row_address()).join(
            tombstones_df, "address", "anti"
        )
        return active_df if addressed else active_df.drop("address")


@dataclass
class Transaction(Snapshot):
    """A snapshot that reads its own writes. Threads may write to different tables concurrently."""

    run: int = 1
    written: set[str] = field(default_factory=set)

    def frozen(self) -> Snapshot:
        """Return a snapshot of the current state that is isolated from later writes."""
        tables = dict(self.tables)
        progress = dict(self.progress)
        return Snapshot(self.spark, self.folder, self.version, tables, progress)

    def recreate(self, table: Table) -> None:
        """Drop the table and recreate it empty, resetting its id sequence to 1."""
        self.drop(table)
        self.tables[table.name] = TableState(table.schema, self.run)

    def drop(self, table: Table) -> None:
        """Drop the table and its bookmarks without deleting its data files."""
        self.tables.pop(table.name, None)
        self.tables.pop(table.retired.name, None)
        for key in list(self.progress):
            if key.startswith(f"{table.name}/"):
                del self.progress[key]

    def set_bookmark(self, table: Table, consumer: Table) -> None:
        """Record that ``consumer`` has processed all rows currently in ``table``."""
        self.progress[f"{table.name}/{consumer.name}"] = self.next_id(table)

    def retire(
        self, table: Table, keys: DataFrame, parts: Collection[str] | None = None
    ) -> None:
        """Soft-delete the rows in ``parts`` that match ``keys``, using null-safe equality.

        Only tombstones with their row addresses are written. The rows remain in the data files
        until the partition is replaced.
        """
        existing_df = self._rows(table, parts, None, addressed=True)
        df = lookup(existing_df, keys, keys.columns, "semi", nulls_match=True)
        self.append(
            table.retired, df.withColumn("day", table.day) if table.dated_by else df
        )

    def append(
        self,
        table: Table,
        df: DataFrame,
        part: str = WHOLE_TABLE_PARTITION,
        by_day: bool = False,
        in_bulk: bool = False,
    ) -> None:
        """Append rows by period if the table is date-partitioned, and otherwise to ``part``.

        ``by_day`` subpartitions each period of a date-partitioned table by day.
        ``in_bulk`` skips the shuffle; use it when each task has enough rows for one file per week.
        """
        if table.columns:
            df = df.selectExpr(*table.columns).to(StructType.fromDDL(table.schema))
        part_by_path, max_id = self._write(table, df, part, by_day, in_bulk)
        parts = dict(self.state(table).parts) if self.has(table) else {}
        for path, part_name in part_by_path.items():
            parts[part_name] = [*parts.get(part_name, []), path]
        schema = table.schema or ", ".join(
            f"`{name}` {dtype}" for name, dtype in df.dtypes
        )
        next_id = max(self.next_id(table), max_id + 1)
        self.tables[table.name] = TableState(schema, self.run, next_id, parts)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        parts: Collection[str] | None = None,
        in_bulk: bool = False,
    ) -> None:
        """Replace the whole table, or only the period partitions in ``parts``, with ``df``."""
        self._forget(table, self.parts(table) if parts is None else parts)
        self.append(table, df, in_bulk=in_bulk)

    def replace_part(
        self, table: Table, df: DataFrame, part: str, by_day: bool = False
    ) -> None:
        """Replace a single partition, such as the report for one date, with ``df``."""
        self._forget(table, [part])
        self.append(table, df, part, by_day)

    def _forget(self, table: Table, parts: Collection[str]) -> None:
        for target_table in filter(self.has, (table, table.retired)):
            state = self.state(target_table)
            remaining = {
                part: paths for part, paths in state.parts.items() if part not in parts
            }
            self.tables[target_table.name] = replace(state, parts=remaining)

    def _write(
        self, table: Table, df: DataFrame, part: str, by_day: bool, in_bulk: bool
    ) -> tuple[dict[str, str], int]:
        """Write new files and validate every row. Return each folder's partition and the max id."""
        if table.dated_by:
            df = _with_period_partition(table, df, by_day, in_bulk)
        agg_exprs = [f"coalesce(max({table.serial or 0}), 0) AS largest_id"]
        agg_exprs += [
            f"count_if(NOT ({sql})) AS {name}" for name, sql in table.row_checks.items()
        ]
        observation = Observation()
        writer = df.observe(observation, *map(expr, agg_exprs)).write.options(
            **COMPACT_WRITE_OPTIONS
        )

        if table.dated_by:
            output_dir = f"{table.name}/{uuid4().hex}"
            partition_cols = ["period", _DAY_PARTITION_COLUMN] if by_day else ["period"]
            writer.partitionBy(*partition_cols).parquet(self.folder.path(output_dir))
            part_by_path = {
                path: period_dir.rpartition("=")[2]
                for period_dir in self.folder.subfolders(output_dir)
                for path in (
                    self.folder.subfolders(period_dir) if by_day else [period_dir]
                )
            }
        else:
            output_dir = f"{table.name}/{part}/{uuid4().hex}"
            writer.parquet(self.folder.path(output_dir))
            part_by_path = {output_dir: part}
        self.written.update(part_by_path)

        metrics = observation.get
        if failures := {
            name: metrics[name] for name in table.row_checks if metrics[name]
        }:
            raise IntegrityError(f"rows for {table.name} fail their checks: {failures}")
        return part_by_path, metrics["largest_id"]


class TableStore:
    """A collection of tables under one root folder.

    Each instance starts a new run, whose number is recorded on the tables it writes. ``written``
    tracks the folders written during that run.
    """

    transaction_class = Transaction

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.folder = HadoopFolder(spark, location)
        self.written: set[str] = set()
        self._newest = Snapshot(spark, self.folder)
        self._committing = Lock()
        self.run = 1 + max(
            (state.run for state in self.snapshot().tables.values()), default=0
        )

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot, which remains readable after later commits."""
        version, step = self._newest.version, 1
        while step:
            if self.folder.exists(_commit_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._newest.version:
            commit = json.loads(self.folder.read_text(_commit_name(version)))
            tables = {
                name: TableState(**state) for name, state in commit["tables"].items()
            }
            self._newest = Snapshot(
                self.spark, self.folder, version, tables, commit["progress"]
            )
        return self._newest

    def read(self, table: Table, parts: Collection[str] | None = None) -> DataFrame:
        """Read the table as of the latest commit."""
        return self.snapshot().read(table, parts)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's writes atomically on exit, or discard them if it raises."""
        base = self.snapshot()
        tables = dict(base.tables)
        progress = dict(base.progress)
        tx = self.transaction_class(
            self.spark,
            self.folder,
            base.version,
            tables,
            progress,
            self.run,
            self.written,
        )
        yield tx
        committed = base if tx.version == base.version else self.snapshot()
        if (tx.tables, tx.progress) != (committed.tables, committed.progress):
            self._commit(tx, tx.tables)

    def publish_early(self, tx: Transaction, tables: Collection[Table]) -> None:
        """Commit completed tables of an open transaction so that they survive a later failure."""
        names = {name for table in tables for name in (table.name, table.retired.name)}
        completed_states = {
            name: tx.tables[name] for name in names if name in tx.tables
        }
        with self._committing:
            self._commit(tx, self.snapshot().tables | completed_states)

    def _commit(self, tx: Transaction, states: dict[str, TableState]) -> None:
        tables = {name: asdict(state) for name, state in sorted(states.items())}
        commit = json.dumps({"tables": tables, "progress": dict(tx.progress)}, indent=1)
        self.folder.create_text(_commit_name(tx.version + 1), commit)
        tx.version += 1


def create_scratch_store(spark: SparkSession) -> TableStore:
    """Create an empty store under the checkpoint directory, for jobs that are not given one."""
    return TableStore(spark, new_folder(spark, "store"))


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    return spark.createDataFrame([], schema).filter("false")


def filed_day(path: str) -> str | None:
    """Return the day partition value in a path, or None if it is not partitioned by day."""
    return path.partition(f"/{_DAY_PARTITION_COLUMN}=")[2] or None


def _with_period_partition(
    table: Table, df: DataFrame, by_day: bool, in_bulk: bool
) -> DataFrame:
    """Add the ``period`` partition column.

    Monthly partitions are few, so each task writes to them without a shuffle. That would create too
    many small files for weeks or days, so those are rebalanced first; Spark splits large ones.
    """
    result = df.withColumn("period", trunc(table.day, table.period))
    if by_day:
        return result.withColumn(_DAY_PARTITION_COLUMN, table.day).hint(
            "rebalance", _DAY_PARTITION_COLUMN
        )
    return (
        result.hint("rebalance", "period")
        if table.period == "week" and not in_bulk
        else result
    )


def _row_address() -> Column:
    """Identify a row by file and row index, omitting the root path so the store can be moved."""
    file_path = substring_index("_metadata.file_path", "/", -2)
    return concat_ws(":", file_path, "_metadata.row_index").alias("address")


def _commit_name(version: int) -> str:
    return f"_commits/{version:012d}.json"
