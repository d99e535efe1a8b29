"""Initial load of a store, from feeds to operational tables, star schema, rollups and reports."""

from functools import partial

from termhouse.model.operational import OPERATIONAL_TABLES
from termhouse.operational.loading import refresh_operational
from termhouse.operational.records import CleanFeeds
from termhouse.reports.publishing import is_published, write_reports
from termhouse.session import run_concurrently
from termhouse.settings import RunSettings
from termhouse.sources.inputs import Inputs
from termhouse.sources.store import Snapshot, TableStore
from termhouse.warehouse.star import finish_star


def bootstrap(store: TableStore, inputs: Inputs, settings: RunSettings) -> Snapshot:
    """Load the five feeds (e.g. ``CsvInputs``) into 19 tables and publish the run date's reports.

    The load stops at the first failed step, and a rerun resumes from there. It is a no-op on a
    fully loaded store. Reports are written concurrently with the star schema and published once it
    is complete.
    """
    _ensure_operational_loaded(store, inputs, settings)
    with store.transaction() as tx:
        jobs = [partial(finish_star, store, tx, settings)]
        if not is_published(tx, settings.run_date):
            jobs.append(partial(write_reports, tx, settings.run_date))
        run_concurrently(store.spark, jobs)
    return store.snapshot()


def complete_load(store: TableStore, inputs: Inputs, settings: RunSettings) -> Snapshot:
    """Load any of the 19 tables that are missing from the store.

    The operational tables are validated and committed together, then the dimensions, and then each
    fact, the bridge and each rollup separately. A restart therefore needs no state outside the
    store, skips completed tables and reuses existing keys.
    """
    _ensure_operational_loaded(store, inputs, settings)
    with store.transaction() as tx:
        finish_star(store, tx, settings)
    return store.snapshot()


def _ensure_operational_loaded(
    store: TableStore, inputs: Inputs, settings: RunSettings
) -> None:
    if not all(map(store.snapshot().has, OPERATIONAL_TABLES)):
        refresh_operational(store, CleanFeeds(inputs, settings))
