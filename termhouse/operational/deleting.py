"""Delete rows and apply each foreign key's ON DELETE action to the referencing rows."""

from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, isnull, lit, when

from termhouse.model.feeds import ROOM_KEY
from termhouse.model.operational import (
    AUDITORIUMS,
    GROUPS,
    LESSON_TIME,
    OPERATIONAL_TABLES,
    SUBJECTS,
    USERS,
)
from termhouse.model.table import ForeignKey, OnDelete, Table
from termhouse.operators.integrity import verify_foreign_keys
from termhouse.operators.joins import lookup, salted_lookup
from termhouse.session import run_concurrently
from termhouse.sources.scratch import materialise, release
from termhouse.sources.store import Snapshot, TableStore

# Maps each entity type to its table and the request columns that hold that table's key.
DELETE_TARGETS = {
    "user": (USERS, ("tg_id",)),
    "group": (GROUPS, ("entity_name",)),
    "subject": (SUBJECTS, ("entity_name",)),
    "room": (AUDITORIUMS, ROOM_KEY),
    "slot": (LESSON_TIME, ("lesson_number",)),
}


def apply_delete_requests(
    store: TableStore,
    requests: DataFrame,
    entities: Collection[str] = tuple(DELETE_TARGETS),
) -> Snapshot:
    """Apply the delete requests for ``entities``, ignoring null, unknown and duplicate keys.

    Tables that the requested entity types cannot affect are not rewritten.
    """
    entity_col = col("entity")
    [requested_entities] = (
        requests.filter(entity_col.isin(*entities)).agg(collect_set(entity_col)).first()
    )
    keys_by_table = {}
    for entity in requested_entities:
        table, key_columns = DELETE_TARGETS[entity]
        keys_by_table[table] = (
            requests.filter(entity_col == entity).select(*key_columns).toDF(*table.key)
        )
    return delete_rows(store, keys_by_table)


def delete_rows(
    store: TableStore, keys_by_table: Mapping[Table, DataFrame]
) -> Snapshot:
    """Delete rows by natural key, atomically across all tables.

    Referencing rows are deleted (CASCADE) or have their foreign key cleared (SET NULL), as the
    foreign key declares. Remaining rows keep their ids, and deleted ids are never reused.
    """
    with store.transaction() as tx:
        remaining_rows, materialised_keys = _get_remaining_rows(tx, keys_by_table)
        run_concurrently(
            tx.spark,
            [partial(tx.replace, *change) for change in remaining_rows.items()],
        )
        release(*materialised_keys)
        verify_foreign_keys(tx.read, remaining_rows)
    return store.snapshot()


def _get_remaining_rows(
    snapshot: Snapshot, keys_by_table: Mapping[Table, DataFrame]
) -> tuple[dict[Table, DataFrame], list[DataFrame]]:
    """Return each affected table's remaining rows and the materialised deleted keys they depend on.

    Parent tables are processed before their children. Materialising the keys lets Spark know their
    size, so it avoids shuffling a large table to join it to a small set of keys.
    """
    materialised_keys: list[DataFrame] = []
    deleted_rows: dict[Table, DataFrame] = {}
    remaining_rows: dict[Table, DataFrame] = {}
    for table in filter(snapshot.has, OPERATIONAL_TABLES):
        affected_fks = [fk for fk in table.foreign_keys if fk.parent in deleted_rows]
        if table not in keys_by_table and not affected_fks:
            continue
        df, delete_flags = snapshot.read(table), []
        if table in keys_by_table:
            df = _flag_matching_rows(df, keys_by_table[table].distinct(), "requested")
            delete_flags.append("requested")
        for fk in affected_fks:
            flag_col = f"lost_{fk.column}"
            parent_keys = materialise(
                deleted_rows[fk.parent].select(fk.parent_column).toDF(fk.column)
            )
            materialised_keys.append(parent_keys)
            # Salt for skew: one group may hold most users or links, and few groups are deleted at once.
            df = _flag_matching_rows(
                df,
                parent_keys,
                flag_col,
                salted_lookup if fk.parent is GROUPS else lookup,
            )
            if fk.on_delete is OnDelete.CASCADE:
                delete_flags.append(flag_col)
            elif fk.on_delete is OnDelete.SET_NULL:
                df = _nullify_foreign_key(df, fk, flag_col)
        if delete_flags:
            is_deleted = coalesce(*delete_flags).isNotNull()
            deleted_rows[table], df = df.filter(is_deleted), df.filter(~is_deleted)
        remaining_rows[table] = df
    return remaining_rows, materialised_keys


def _flag_matching_rows(
    df: DataFrame,
    keys_df: DataFrame,
    flag_col: str,
    join_fn: Callable[..., DataFrame] = lookup,
) -> DataFrame:
    """Add ``flag_col``: true for rows that match ``keys_df``, else null. Keys must be distinct."""
    return join_fn(df, keys_df.withColumn(flag_col, lit(True)), keys_df.columns, "left")


def _nullify_foreign_key(df: DataFrame, key: ForeignKey, flag_col: str) -> DataFrame:
    """Set a foreign key and its denormalised parent columns to null in the flagged rows."""
    columns = (key.column, *key.copies)
    return df.withColumns(
        {column: when(isnull(flag_col), col(column)) for column in columns}
    )
