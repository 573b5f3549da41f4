"""The command line: one command for each job that a scheduler or an operator starts."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession

from starmart.catalog import QUERIES
from starmart.functions.convert import DATE_FORMATS, TIME_FORMATS
from starmart.plans.ingest import layout, load, transfer
from starmart.plans.reports.dashboard import refresh_dashboard
from starmart.plans.reports.export import export_flat_invoices
from starmart.plans.star import Star
from starmart.plans.warehouse import copies, corrections, summary, upkeep
from starmart.plans.warehouse.dimensions import rebuild_dimension
from starmart.plans.warehouse.facts import load_warehouse
from starmart.plans.warehouse.nightly import run_nightly
from starmart.plans.warehouse.rollback import roll_back_loads
from starmart.plans.warehouse.staging import Incoming, load_staging
from starmart.schema import DIMENSIONS, RAW_TABLE, STAGING_TABLES
from starmart.session import build_session
from starmart.sources.database import Database
from starmart.sources.landing import Dialect, Landing
from starmart.sources.scratch import scratch_scope
from starmart.sources.store import Store
from starmart.streaming import activity, lateness, loads, revenue
from starmart.streaming.feed import RawFeed


def _read_raw(store: Store) -> Incoming:
    return Incoming.from_raw(store.read(RAW_TABLE))


_FILE_LOADERS: dict[str, Callable[[Landing, Store], list[load.RawLoad]]] = {
    "all": lambda landing, store: [load.load_files(landing, store)],
    "new": load.load_new_files,
    "quarantine": lambda landing, store: [load.load_with_quarantine(landing, store)],
    "repair": lambda landing, store: [
        layout.load_repaired(landing, Star(store.snapshot().read), store)
    ],
}
_MAINTENANCE_JOBS: dict[str, Callable[[Store], object]] = {
    "apply-corrections": lambda store: corrections.apply_corrections(
        store, _read_raw(store)
    ),
    "repair-customer-keys": lambda store: corrections.repair_customer_keys(
        store, _read_raw(store)
    ),
    "adopt-orphans": upkeep.adopt_orphans,
    "merge-branches": upkeep.merge_misspelt_branches,
    "compact-raw": copies.compact_raw,
    "write-history": lambda store: copies.write_history(store.read(RAW_TABLE), store),
    "build-summary": summary.build_summary,
    "update-summary": lambda store: summary.merge_into_summary(store, _read_raw(store)),
}
_STREAMS = {
    "warehouse": loads.keep_warehouse_current,
    "branch-sales": revenue.track_branch_sales,
    "line-sales": revenue.track_line_sales,
    "city-activity": activity.track_city_activity,
    "shop-activity": activity.track_shop_activity,
    "late-rows": lateness.route_late_rows,
}
_DIMENSIONS = {dimension.table: dimension for dimension in DIMENSIONS}


def _print_rejected(raw_load: load.RawLoad) -> None:
    for refused in raw_load.refused.toLocalIterator():
        print("refused:", refused.asDict())


def ingest(store: Store, landing: str, mode: str, **dialect) -> None:
    """Append the invoice files of a landing folder to the raw table."""
    for raw_load in _FILE_LOADERS[mode](
        Landing(store.spark, landing, Dialect(**dialect)), store
    ):
        _print_rejected(raw_load)


def stage(store: Store, tables: Sequence[str]) -> None:
    """Replace the staging tables from the raw table."""
    load_staging(store, store, tables)


def warehouse(
    store: Store, from_raw: bool, verify: bool, index_buckets: int | None
) -> None:
    """Merge the staging tables into the star schema."""
    incoming = _read_raw(store) if from_raw else Incoming.from_staging(store)
    load_warehouse(store, incoming, verify, index_buckets=index_buckets)


def dashboard(store: Store, output: str | None) -> None:
    """Publish the five dashboard reports."""
    refresh_dashboard(store, Store(store.spark, output) if output else store)


def nightly(
    store: Store, landing: str, new_only: bool, index_buckets: int | None, **dialect
) -> None:
    """Run ingest, stage, warehouse and dashboard in order."""
    folder = Landing(store.spark, landing, Dialect(**dialect))
    for raw_load in run_nightly(folder, store, store, new_only, index_buckets).raw:
        _print_rejected(raw_load)


def maintain(store: Store, job: str) -> None:
    """Run a maintenance job on the stored tables."""
    _MAINTENANCE_JOBS[job](store)


def rebuild(store: Store, dimension: str) -> None:
    """Reload a dimension from the raw table and re-point the fact."""
    rebuild_dimension(store, _DIMENSIONS[dimension], _read_raw(store))


def rollback(store: Store, start: datetime, end: datetime) -> None:
    """Undo the loads from start until before end."""
    roll_back_loads(store, start, end)


def export(store: Store, folder: str) -> None:
    """Replace the wide invoice table for analysts in a plain Parquet folder."""
    export_flat_invoices(Star(store.snapshot().read), folder)


def watch(store: Store, landing: str, interval: str | None, **dialect) -> None:
    """Append each file that appears in a landing folder to the raw table, once."""
    loads.watch_landing(
        Landing(store.spark, landing, Dialect(**dialect)), store, interval
    ).awaitTermination()


def feed(store: Store, folder: str) -> None:
    """Pass the raw rows that a feed folder hasn't had yet on to it."""
    RawFeed(store.spark, folder).catch_up(store.read(RAW_TABLE))


def stream(store: Store, job: str, folder: str, interval: str | None) -> None:
    """Run a streaming job on a feed folder."""
    _STREAMS[job](
        RawFeed(store.spark, folder).stream(), store, interval
    ).awaitTermination()


def jdbc(
    store: Store,
    action: str,
    table: str,
    url: str,
    options: Path | None,
    split_by: str | None,
) -> None:
    """Append a table to a database, replace it there, or extract it from there."""
    database = Database(url, json.loads(options.read_text()) if options else {})
    if action == "extract":
        transfer.import_table(database, table, store, table, split_by)
    else:
        transfer.export_table(store, table, database, table, mode=action)


def show(store: Store, name: str, rows: int, output: str | None) -> None:
    """Print the first rows of a query or a table, or write all of them to a new Parquet folder."""
    result = (
        QUERIES[name](store.spark, store.location)
        if name in QUERIES
        else store.read(name)
    )
    if output:
        result.write.parquet(output)
    else:
        result.show(rows, truncate=False)


def unused(store: Store) -> None:
    """List the data folders that no table uses any more."""
    for folder in store.unused_folders():
        print(folder)


def _parser() -> argparse.ArgumentParser:
    queries = "\n".join(
        f"  {name:30}{query.__doc__.splitlines()[0]}" for name, query in QUERIES.items()
    )
    parser = argparse.ArgumentParser(
        prog="starmart",
        epilog=f"queries:\n{queries}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, arguments: dict[str, dict]) -> None:
        subparser = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        subparser.add_argument("store", help="the folder of the tables")
        for name, settings in arguments.items():
            subparser.add_argument(name, **settings)

    def flag(meaning: str) -> dict:
        return {"action": "store_true", "help": meaning}

    interval = {
        "help": "such as '1 minute'; by default the job handles what is waiting and stops"
    }
    index = {
        "--index-buckets": {
            "type": int,
            "help": "keep the fact's invoice ids in an index of this many buckets",
        }
    }
    load_flags = {
        "--from-raw": flag("bypass the staging tables"),
        "--verify": flag("check keys and widths"),
    }
    landing = {
        "landing": {},
        "--date-formats": {
            "nargs": "+",
            "default": DATE_FORMATS,
            "help": "by default %(default)s",
        },
        "--time-formats": {
            "nargs": "+",
            "default": TIME_FORMATS,
            "help": "by default %(default)s",
        },
        "--multi-line": flag("let quoted fields span lines"),
    }
    command(ingest, {**landing, "--mode": {"choices": _FILE_LOADERS, "default": "all"}})
    command(
        stage,
        {
            "--tables": {
                "nargs": "+",
                "choices": STAGING_TABLES,
                "default": list(STAGING_TABLES),
            }
        },
    )
    command(warehouse, {**load_flags, **index})
    command(dashboard, {"--output": {"help": "another store for the reports"}})
    command(
        nightly,
        {
            **landing,
            "--new-only": flag("skip files and raw rows that earlier runs handled"),
            **index,
        },
    )
    command(maintain, {"job": {"choices": _MAINTENANCE_JOBS}})
    command(rebuild, {"dimension": {"choices": _DIMENSIONS}})
    command(rollback, dict.fromkeys(("start", "end"), {"type": datetime.fromisoformat}))
    command(export, {"folder": {}})
    command(watch, {**landing, "--interval": interval})
    command(feed, {"folder": {}})
    command(
        stream, {"job": {"choices": _STREAMS}, "folder": {}, "--interval": interval}
    )
    command(
        jdbc,
        {
            "action": {"choices": ("append", "replace", "extract")},
            "table": {},
            "url": {},
            "--options": {
                "type": Path,
                "help": "a JSON file of connection options, such as user and password",
            },
            "--split-by": {"help": "an integer column to extract by in parallel"},
        },
    )
    command(show, {"name": {}, "--rows": {"type": int, "default": 20}, "--output": {}})
    command(unused, {})
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    arguments = vars(_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    with scratch_scope():
        arguments.pop("run")(
            Store(spark or build_session(), arguments.pop("store")), **arguments
        )
