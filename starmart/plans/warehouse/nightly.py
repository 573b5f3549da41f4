"""End-to-end nightly pipeline, from the landing zone to the dashboard."""

import logging
from dataclasses import dataclass

from starmart.plans.ingest.load import RawLoad, load_files, load_new_files
from starmart.plans.reports.dashboard import refresh_dashboard
from starmart.plans.warehouse.facts import WarehouseLoadResult, load_warehouse
from starmart.plans.warehouse.staging import (
    Incoming,
    StagingLoadResult,
    load_staging,
    rows_after,
)
from starmart.schema import RAW_TABLE
from starmart.sources.landing import Landing
from starmart.sources.store import Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NightlyRunResult:
    raw: list[RawLoad]
    staging: StagingLoadResult
    warehouse: WarehouseLoadResult
    report_rows: dict[str, int]
    unused_folders: list[str]


def run_nightly(
    landing: Landing,
    store: Store,
    dashboard: Store | None = None,
    new_only: bool = False,
    index_buckets: int | None = None,
) -> NightlyRunResult:
    """Append landing files to the raw table, load staging and the warehouse, and refresh ``dashboard`` if given.

    With ``new_only``, the run is incremental and skips files and raw rows that were already processed. The resulting
    tables are the same, but the cost scales with the new data rather than the full history.

    The warehouse load reads directly from the raw table to avoid joining the staging tables, and validates its new
    rows. Missing tables are created. A failed stage aborts the run; earlier stages remain committed.
    """
    raw_results = (
        load_new_files(landing, store) if new_only else [load_files(landing, store)]
    )
    snapshot = store.snapshot()
    staging_result = load_staging(store, store, new_only=new_only, bucketed=False)
    unmerged = rows_after(
        snapshot.read(RAW_TABLE),
        snapshot.marks(RAW_TABLE).get("merged_raw_id") if new_only else None,
    )
    warehouse_result = load_warehouse(
        store, Incoming.from_raw(unmerged), verify=True, index_buckets=index_buckets
    )
    with store.change() as change:
        change.mark(RAW_TABLE, merged_raw_id=snapshot.marks(RAW_TABLE)["last_raw_id"])
    report_rows = refresh_dashboard(store, dashboard) if dashboard else {}
    unused_folders = store.unused_folders()
    if unused_folders:
        log.info(
            "%d data folders are no longer used and can be deleted; the unused command lists them",
            len(unused_folders),
        )
    return NightlyRunResult(
        raw_results, staging_result, warehouse_result, report_rows, unused_folders
    )
