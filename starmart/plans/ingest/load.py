"""Load files from a landing zone into the append-only raw table.

Nothing is deduplicated here: a file loaded twice appears in raw twice, and the warehouse load handles the duplicates.
Each row keeps its ``file_path`` and ``record_no`` for lineage, and each file's status is recorded in ``file_log``.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.operators.joins import lookup
from starmart.plans.ingest.records import (
    get_file_statuses,
    is_record,
    parse_lines,
    with_unread_files,
)
from starmart.schema import INVOICE_COLUMNS, RAW_TABLE, SCHEMAS
from starmart.sources.landing import LandingFile, Landing
from starmart.sources.scratch import Scratch
from starmart.sources.store import Change, Store

FILE_LOG = "file_log"
QUARANTINE = "record_quarantine"
RAW_WITH_LINEAGE_SCHEMA = (
    StructType([*SCHEMAS[RAW_TABLE]])
    .add("file_path", "string")
    .add("record_no", "long")
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RawLoad:
    """The result of one load: its id, the appended row count and the rejected files or records (``refused``)."""

    load_id: int
    rows_loaded: int
    refused: DataFrame = field(repr=False)


def get_high_water_marks(change: Change) -> tuple[int, int]:
    """Return the highest raw id and load id assigned so far. The table is scanned only if no marks are stored yet."""
    change.create(RAW_TABLE, RAW_WITH_LINEAGE_SCHEMA)
    if "last_raw_id" not in change.marks(RAW_TABLE):
        max_ids = (
            (0, 0)
            if change.is_empty(RAW_TABLE)
            else change.read(RAW_TABLE).agg(F.max("raw_id"), F.max("load_id")).first()
        )
        change.mark(
            RAW_TABLE, last_raw_id=max_ids[0] or 0, last_load_id=max_ids[1] or 0
        )
    return (
        change.marks(RAW_TABLE)["last_raw_id"],
        change.marks(RAW_TABLE)["last_load_id"],
    )


def with_next_load_id(rows: DataFrame, change: Change) -> DataFrame:
    """Add the ``load_id`` that the next append to the raw table will use."""
    return rows.withColumn(
        "load_id", F.lit(get_high_water_marks(change)[1] + 1).cast("long")
    )


def append_to_raw(change: Change, records: DataFrame, refused: DataFrame) -> RawLoad:
    """Append numbered records as the next load, assigning raw ids in arrival order."""
    last_raw_id, last_load_id = get_high_water_marks(change)
    audit_columns = {
        "raw_id": F.col("arrival") + last_raw_id,
        "loaded_at": F.localtimestamp(),
    }
    write_result = change.append(
        RAW_TABLE,
        with_next_load_id(records, change)
        .withColumns(audit_columns)
        .select(RAW_WITH_LINEAGE_SCHEMA.names),
    )
    if write_result.row_count:
        (last_raw_id,) = (
            write_result.rows.select("raw_id").orderBy(F.desc("raw_id")).first()
        )
    change.mark(RAW_TABLE, last_raw_id=last_raw_id, last_load_id=last_load_id + 1)
    log.info(
        "%s: load %d appended %d rows",
        RAW_TABLE,
        last_load_id + 1,
        write_result.row_count,
    )
    return RawLoad(last_load_id + 1, write_result.row_count, refused)


def append_valid_files(
    change: Change,
    lines: DataFrame,
    landing: Landing,
    listed_files: Sequence[LandingFile] = (),
) -> RawLoad:
    """Append files with no invalid records, and log the status of every file in ``lines`` or ``listed_files``."""
    with Scratch(change.store.spark, "files") as scratch:
        parsed = parse_lines(lines, landing.dialect, scratch)
        statuses = with_unread_files(
            get_file_statuses(parsed), landing.table(listed_files)
        )
        log_entries = change.append(FILE_LOG, with_next_load_id(statuses, change)).rows
        valid_files = log_entries.filter(F.col("status") == "loaded").select(
            "file_path"
        )
        records = lookup(
            parsed.filter(is_record()),
            (valid_files, ["file_path"]),
            spread_by="record_no",
        )
        return append_to_raw(
            change, records, refused=log_entries.filter(F.col("status") == "rejected")
        )


def load_files(landing: Landing, store: Store) -> RawLoad:
    """Append every invoice file in the landing zone to raw, all-or-nothing per file, even if it was loaded before."""
    listed_files = landing.listing()
    with store.change() as change:
        return append_valid_files(change, landing.lines(), landing, listed_files)


def load_new_files(
    landing: Landing,
    store: Store,
    files_per_load: int = 50_000,
    only: Callable[[LandingFile], bool] | None = None,
) -> list[RawLoad]:
    """Incrementally load files not yet in the file log, in path order, committing batches of ``files_per_load``.

    Rows and log entries are published atomically, so an interrupted load resumes from its last commit. Files already
    in the log are never opened. ``only`` is an optional predicate that filters the candidate files.
    """
    pending = list(filter(only, landing.listing()))
    with store.change() as change:
        get_high_water_marks(change)
        if pending and change.has(FILE_LOG):
            new_files = landing.table(pending).join(
                change.read(FILE_LOG), "file_path", "anti"
            )
            pending = [LandingFile(*row) for row in new_files.toLocalIterator()]

    pending.sort()
    results = []
    for start in range(0, len(pending), files_per_load):
        batch = pending[start : start + files_per_load]
        with store.change() as change:
            results.append(
                append_valid_files(change, landing.lines(batch), landing, batch)
            )
    return results


def append_valid_records(change: Change, records: DataFrame) -> RawLoad:
    """Append valid records to the raw table and quarantine the rest."""
    reason = F.col("fault").alias("reason")
    invalid_records = records.filter(F.isnotnull("fault")).select(
        "file_path", "record_no", reason, "record_text"
    )
    quarantined = change.append(QUARANTINE, with_next_load_id(invalid_records, change))
    log.info("%s: took %d records", QUARANTINE, quarantined.row_count)
    return append_to_raw(
        change, records.filter(F.isnull("fault")), refused=quarantined.rows
    )


def load_with_quarantine(landing: Landing, store: Store) -> RawLoad:
    """Load valid records and quarantine invalid ones with a reason, without rejecting the rest of their file."""
    with store.change() as change, Scratch(store.spark, "files") as scratch:
        return append_valid_records(
            change,
            parse_lines(landing.lines(), landing.dialect, scratch).filter(is_record()),
        )


def parse_records_permissive(landing: Landing, scratch: Scratch) -> DataFrame:
    """Parse every record in the landing zone, coercing unparseable values to null and counting them per record."""
    records = parse_lines(landing.lines(), landing.dialect, scratch).filter(is_record())
    return records.select("file_path", "record_no", *INVOICE_COLUMNS, "coerced_fields")


def file_control_totals(raw: DataFrame) -> DataFrame:
    """Compute control totals for each loaded file: row count, distinct invoice count and total sales."""
    return raw.groupBy("file_path").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("invoice_id").alias("invoices"),
        F.sum("sales_amount").alias("total_sales"),
    )
