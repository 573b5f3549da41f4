"""File ingestion queries, run on the delivered files stored in a table directory's ``csv_files`` table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.convert import DATE_FORMATS, TIME_FORMATS
from starmart.operators.dedup import keep_last
from starmart.plans.drills import stop_before_publishing
from starmart.plans.ingest import delivery, layout, load
from starmart.plans.star import Star
from starmart.schema import (
    CSV_FILES_TABLE,
    INVOICE_COLUMNS,
    PARTNER_FILES_TABLE,
    RAW_TABLE,
    RAW_COLUMNS,
)
from starmart.sources.landing import Dialect, write_landing_files, unpacked
from starmart.sources.scratch import Scratch
from starmart.sources.store import Store, read_table, create_working_copy

# The chain's own formats plus those written by partner point-of-sale systems.
PARTNER_DIALECT = Dialect(
    date_formats=(*DATE_FORMATS, "yyyy/M/d", "d-MMM-yyyy", "MMMM d, yyyy"),
    time_formats=(*TIME_FORMATS, "h:mm[:ss] a"),
    multi_line=True,
)


def source_to_raw(spark: SparkSession, location: str) -> DataFrame:
    """Load the delivered files into an empty raw table, all-or-nothing per file, and return the loaded records."""
    store = create_working_copy(spark)
    with unpacked(spark, location) as landing:
        load.load_files(landing, store)
    return store.read(RAW_TABLE).select("file_path", "record_no", *INVOICE_COLUMNS)


def partner_folder_load(spark: SparkSession, location: str) -> DataFrame:
    """Load the latest upload of each partner file using the partner dialect, and return the loaded records."""
    store = create_working_copy(spark)
    latest_uploads = keep_last(
        read_table(spark, location, PARTNER_FILES_TABLE), ["file_path"], "file_id"
    )
    with Scratch(spark, "landing") as scratch:
        load.load_files(
            write_landing_files(latest_uploads, scratch.location, PARTNER_DIALECT),
            store,
        )
    return store.read(RAW_TABLE).select("file_path", "record_no", *INVOICE_COLUMNS)


def source_to_raw_restart(spark: SparkSession, location: str) -> DataFrame:
    """Interrupt a load halfway, resume it, rerun it, and return the raw table's per-file control totals."""
    store = create_working_copy(spark)
    file_count = read_table(spark, location, CSV_FILES_TABLE).count()
    batch_size = max((file_count + 1) // 2, 1)
    with unpacked(spark, location) as landing:
        job = partial(load.load_new_files, landing, files_per_load=batch_size)
        stop_before_publishing(job, store, lambda change: load.FILE_LOG in change.base)
        job(store)
        job(store)
    return load.file_control_totals(store.read(RAW_TABLE))


def csv_quarantine_load(spark: SparkSession, location: str) -> DataFrame:
    """Load all valid records and return the quarantined ones with their rejection reasons."""
    store = create_working_copy(spark)
    with unpacked(spark, location) as landing:
        load.load_with_quarantine(landing, store)
    return store.read(load.QUARANTINE).drop("load_id")


def csv_lenient_load(spark: SparkSession, location: str) -> DataFrame:
    """Return all delivered records, with unparseable values coerced to null."""
    with unpacked(spark, location) as landing:
        return load.parse_records_permissive(landing, Scratch(spark))


def csv_layout_repair(spark: SparkSession, location: str) -> DataFrame:
    """Load each file using its inferred column order, and return the records with their file's repair details."""
    store = create_working_copy(spark)
    with unpacked(spark, location) as landing:
        layout.load_repaired(landing, Star.at(spark, location), store)
    return layout.read_repaired_records(store)


def csv_file_report(spark: SparkSession, location: str) -> DataFrame:
    """Report which files would be ignored, loaded or rejected."""
    return delivery.build_file_report(read_table(spark, location, CSV_FILES_TABLE))


def csv_header_drift(spark: SparkSession, location: str) -> DataFrame:
    """Return files whose header differs from the most common one."""
    return delivery.detect_header_drift(read_table(spark, location, CSV_FILES_TABLE))


def csv_resent_files(spark: SparkSession, location: str) -> DataFrame:
    """Return duplicate files that were redelivered under a different name."""
    return delivery.find_duplicate_files(read_table(spark, location, CSV_FILES_TABLE))


def raw_preview(spark: SparkSession, location: str, rows: int = 5) -> DataFrame:
    """Return a few arbitrary rows of the raw table as a spot check after a load."""
    return read_table(spark, location, RAW_TABLE).select(*RAW_COLUMNS).limit(rows)
