"""Strategies for invoices with multiple raw rows: deduplication, reassembly, version history and compaction."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import is_valid_time
from starmart.operators.dedup import keep_first
from starmart.operators.windows import (
    OrderedGroups,
    WindowFrame,
    RunningAggregate,
    row_number,
)
from starmart.plans.ingest.load import get_high_water_marks
from starmart.plans.warehouse.staging import clean_labels, with_staged_names
from starmart.schema import INVOICE_COLUMNS, MEASURES, RAW_TABLE, STAGING_TABLES
from starmart.sources.scratch import Scratch
from starmart.sources.store import Store

HISTORY_TABLE = "invoice_history"
# A change in any of these columns creates a new version of an invoice.
VERSIONED_COLUMNS = ("quantity", "unit_price", "sales_amount", "sale_date", "rating")

log = logging.getLogger(__name__)


def deduplicate_invoices(raw: DataFrame) -> DataFrame:
    """Return the first row per invoice id, unmodified, with a count of its copies. Null ids form a single group."""
    return keep_first(
        raw.select("raw_id", *INVOICE_COLUMNS),
        ["invoice_id"],
        "raw_id",
        copies=F.count("*"),
    )


def reassemble_invoices(raw: DataFrame) -> DataFrame:
    """Rebuild each invoice from the first valid row for each staging column group, even if no single row is complete.

    All seven groups are selected in one aggregation, because joining them on the invoice id would fan out duplicates.
    """
    column_groups = {
        "branch": (
            ("branch_name", "city"),
            F.isnotnull("branch_name") & F.isnotnull("city"),
        ),
        "customer": (
            ("customer_type", "gender", "rating"),
            F.isnotnull("customer_type"),
        ),
        "product": (("product_line", "unit_price"), F.isnotnull("product_line")),
        "date": (("full_date",), F.isnotnull("full_date")),
        "time": (("sale_time",), is_valid_time(F.col("sale_time"))),
        "payment": (("payment_method",), F.isnotnull("payment_method")),
        "sales": (STAGING_TABLES["stg_sales"], F.lit(True)),
    }
    agg_exprs = [
        F.min_by(F.struct("raw_id", *columns), F.when(is_valid, F.col("raw_id"))).alias(
            name
        )
        for name, (columns, is_valid) in column_groups.items()
    ]
    invoices = (
        with_staged_names(raw)
        .dropna(subset=["invoice_id"])
        .groupBy("invoice_id")
        .agg(*agg_exprs)
        .dropna()
    )
    field_paths = {
        column: f"{name}.{column}"
        for name, (columns, _) in column_groups.items()
        for column in columns
    }
    source_rows = F.size(
        F.array_distinct(F.array(*[f"{name}.raw_id" for name in column_groups]))
    )
    output_cols = [
        *(column for column in field_paths if column not in MEASURES),
        *MEASURES,
    ]
    return clean_labels(
        invoices.select(
            "invoice_id",
            *map(field_paths.get, output_cols),
            source_rows.alias("source_rows"),
        )
    )


def build_version_history(raw: DataFrame, scratch: Scratch) -> DataFrame:
    """Build an SCD Type 2 history with one row per invoice version, valid from its load time to the next version's."""
    rows = raw.dropna(subset=["invoice_id"]).select(
        "invoice_id", "raw_id", "loaded_at", *VERSIONED_COLUMNS
    )
    by_invoice = OrderedGroups(rows, ["invoice_id"], ["raw_id"])
    tracked_values = F.struct(*VERSIONED_COLUMNS)
    with_previous = by_invoice.scan(
        rows,
        previous=RunningAggregate(
            F.max,
            F.struct("raw_id", tracked_values.alias("values")),
            WindowFrame.EARLIER,
        ),
        position=row_number(),
        row_count=RunningAggregate(F.sum, F.lit(1), WindowFrame.ALL),
    )
    versions = by_invoice.scan(
        scratch.keep(
            with_previous.filter(
                ~tracked_values.eqNullSafe(F.col("previous.values"))
            ).drop("previous")
        ),
        version_no=row_number(),
        successor=RunningAggregate(
            F.min, F.struct("position", "loaded_at"), WindowFrame.LATER
        ),
    )
    return versions.select(
        "invoice_id",
        F.col("version_no").cast("int"),
        "raw_id",
        *VERSIONED_COLUMNS,
        F.col("loaded_at").alias("valid_from"),
        F.col("successor.loaded_at").alias("valid_to"),
        (
            F.coalesce("successor.position", F.col("row_count") + 1) - F.col("position")
        ).alias("copies"),
    )


def write_history(raw: DataFrame, store: Store) -> int:
    """Overwrite the ``invoice_history`` table and return the number of versions written."""
    with store.change() as change, Scratch(store.spark, "history") as scratch:
        return change.replace(
            HISTORY_TABLE, build_version_history(raw, scratch)
        ).row_count


def compact_raw(store: Store) -> DataFrame:
    """Deduplicate the raw table in place on all invoice columns, keeping the first row of each group.

    Returns the retained rows with each group's row count and maximum raw id.
    """
    with store.change() as change:
        raw = change.read(RAW_TABLE)
        rows_before = change.count(RAW_TABLE)
        # Record the high-water marks first so that the ids of dropped rows are never reused.
        get_high_water_marks(change)
        deduplicated = keep_first(
            raw,
            INVOICE_COLUMNS,
            "raw_id",
            copies=F.count("*"),
            last_raw_id=F.max("raw_id"),
        )
        written = change.replace(RAW_TABLE, deduplicated)
        change.keep_columns(RAW_TABLE, raw.columns)
        # Staging still contains the duplicates, so reset its high-water marks to force a full reload.
        for table in filter(change.has, STAGING_TABLES):
            change.mark(table, staged_raw_id=None)
    log.info(
        "%s: compacted from %d to %d rows", RAW_TABLE, rows_before, written.row_count
    )
    return written.rows
