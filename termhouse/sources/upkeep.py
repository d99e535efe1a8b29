"""Table store maintenance: small-file compaction and cleanup of unreferenced folders."""

import re
from collections import Counter
from collections.abc import Collection, Iterable

from termhouse.model.table import Table
from termhouse.sources.store import Snapshot, TableStore, filed_day

_WRITE_ID = re.compile("/[0-9a-f]{32}(/|$)")


def compact(
    store: TableStore,
    tables: Iterable[Table],
    most_writes: int = 8,
    by_day: Collection[Table] = (),
) -> Snapshot:
    """Rewrite partitions with more than ``most_writes`` writes for any day into evenly sized files.

    Rows and ids are preserved, and soft-deleted rows are dropped. Missing tables are skipped, and
    tables in ``by_day`` are subpartitioned by day.
    """
    with store.transaction() as tx:
        for table in filter(tx.has, tables):
            for part, paths in tx.state(table).parts.items():
                if max(Counter(map(filed_day, paths)).values()) > most_writes:
                    df = tx.read(table, [part]).hint("rebalance")
                    tx.replace_part(table, df, part, table in by_day)
    return store.snapshot()


def find_unused_folders(snapshot: Snapshot) -> list[str]:
    """Return data folders not referenced by the snapshot, left by replaced or failed writes.

    Older snapshots or an active writer may still need them, so cleanup is left to the store's
    operator. Until then, deleted rows remain on disk in these folders.
    """
    return list(map(snapshot.folder.path, _find_unused_folder_names(snapshot)))


def remove_own_unused_folders(store: TableStore) -> list[str]:
    """Delete the folders from ``find_unused_folders`` that this run wrote, and return the rest."""
    unused = _find_unused_folder_names(store.snapshot())
    owned = set(map(_get_partition_folder, store.written))
    for name in owned.intersection(unused):
        store.folder.remove(name)
    return [store.folder.path(name) for name in unused if name not in owned]


def _find_unused_folder_names(snapshot: Snapshot) -> list[str]:
    root = snapshot.folder
    states = snapshot.tables.values()
    data_paths = (
        path for state in states for paths in state.parts.values() for path in paths
    )
    referenced_dirs = set(map(_get_partition_folder, data_paths))
    active_table_dirs = {name.partition("/")[0] for name in snapshot.tables}
    top_level_dirs = (name.removeprefix("./") for name in root.subfolders("."))
    dropped_table_dirs = [
        name for name in top_level_dirs if name not in active_table_dirs
    ]
    return [
        data_dir
        for table_dir in (*snapshot.tables, *dropped_table_dirs)
        for parent_dir in root.subfolders(table_dir)
        for data_dir in root.subfolders(parent_dir)
        if data_dir not in referenced_dirs and _WRITE_ID.search(data_dir)
    ]


def _get_partition_folder(name: str) -> str:
    """Return a write's partition folder. Its daily subfolders become unreferenced together."""
    return name.rpartition("/")[0] if filed_day(name) else name
