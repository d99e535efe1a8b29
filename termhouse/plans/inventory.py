"""Row counts and control totals computed from a store's data files."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, count, lit

from termhouse.model.operational import OPERATIONAL_TABLES
from termhouse.model.table import Table
from termhouse.model.warehouse import DIMENSIONS, FACTS, ROLLUPS, WAREHOUSE_TABLES
from termhouse.operators.grouping import union_all
from termhouse.sources.store import Snapshot
from termhouse.warehouse.star import control_total

log = logging.getLogger(__name__)

LAYER_BY_TABLE = {
    **dict.fromkeys(OPERATIONAL_TABLES, "operational"),
    **dict.fromkeys(DIMENSIONS + FACTS, "star"),
    **dict.fromkeys(ROLLUPS, "rollup"),
}


def build_inventory(
    snapshot: Snapshot, tables: Iterable[Table] = tuple(LAYER_BY_TABLE)
) -> DataFrame:
    """Return each table's layer, row count and the run that last wrote it (default: all 19)."""
    return union_all(
        snapshot.read(table).agg(
            lit(table.name).alias("table_name"),
            lit(LAYER_BY_TABLE[table]).alias("layer"),
            lit(snapshot.state(table).run).alias("written_by_run"),
            count("*").alias("row_count"),
        )
        for table in tables
    )


def control_totals(snapshot: Snapshot) -> DataFrame:
    """Return the row count and the sum of the main measure, if any, for each of the 19 tables."""
    row_count = count("*").alias("row_count")
    return union_all(
        snapshot.read(table).agg(
            lit(table.name).alias("table_name"), row_count, control_total(table)
        )
        for table in LAYER_BY_TABLE
    )


def smoke_check(snapshot: Snapshot) -> DataFrame:
    """Return each operational table's row count and a summary ``line``; fail if one is missing.

    Missing warehouse tables are only logged, as the star schema may be built later.
    """
    counts = build_inventory(snapshot, OPERATIONAL_TABLES).select(
        "table_name", "row_count"
    )
    if missing_tables := [
        table.name for table in WAREHOUSE_TABLES if not snapshot.has(table)
    ]:
        log.warning("warehouse tables not built yet: %s", ", ".join(missing_tables))
    else:
        log.info("all warehouse tables exist")
    return counts.withColumn("line", concat_ws(": ", "table_name", "row_count"))
