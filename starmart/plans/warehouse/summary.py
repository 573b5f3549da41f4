"""A daily revenue summary table that is updated incrementally with late-arriving invoices."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.aggregates import sum_columns
from starmart.operators.dedup import keep_first
from starmart.plans.warehouse.facts import filter_new_invoices
from starmart.plans.warehouse.staging import Incoming
from starmart.schema import DATE, FACT_TABLE
from starmart.sources.scratch import Scratch
from starmart.sources.store import Store

SUMMARY_TABLE = "daily_summary"
# Invoices already counted in the summary. Tracked separately because other loads also append to the fact table.
COUNTED_INVOICES_TABLE = "daily_summary_invoices"

log = logging.getLogger(__name__)


def _month() -> Column:
    return F.date_format("full_date", "yyyy-MM")


def _aggregate_daily_totals(df: DataFrame) -> DataFrame:
    return df.groupBy("full_date").agg(
        *sum_columns("invoices", "added_invoices", "total_sales")
    )


def build_summary(store: Store) -> None:
    """Rebuild the daily summary from the fact table, partitioning its files by month."""
    with store.change() as change:
        fact_df = change.read(FACT_TABLE)
        dates_df = change.read(DATE.table).dropna(subset=["full_date"])
        totals_df = fact_df.groupBy("date_id").agg(
            F.count("*").alias("invoices"),
            F.lit(0).cast("long").alias("added_invoices"),
            F.sum("total").alias("total_sales"),
        )
        change.replace(
            SUMMARY_TABLE,
            _aggregate_daily_totals(totals_df.join(dates_df, "date_id")),
            split_by=_month(),
        )
        change.copy(change, FACT_TABLE, name=COUNTED_INVOICES_TABLE)
        change.keep_columns(COUNTED_INVOICES_TABLE, ["invoice_id"])


def merge_into_summary(store: Store, incoming: Incoming) -> int:
    """Merge uncounted invoices into the summary, however late they arrive. Only the affected months are rewritten."""
    with store.change() as change, Scratch(store.spark, "summary") as scratch:
        complete_df = incoming.complete_rows().select(
            "raw_id", "invoice_id", "full_date", "total"
        )
        new_df = filter_new_invoices(
            keep_first(complete_df, ["invoice_id"], "raw_id"),
            change.read(COUNTED_INVOICES_TABLE),
            incoming,
        )
        inserted_df, row_count = change.append(COUNTED_INVOICES_TABLE, new_df)
        if row_count:
            delta_df = inserted_df.groupBy("full_date").agg(
                F.count("*").alias("invoices"),
                F.count("*").alias("added_invoices"),
                F.sum("total").alias("total_sales"),
            )
            updates_df = _aggregate_daily_totals(
                change.read(SUMMARY_TABLE)
                .join(delta_df, "full_date", "semi")
                .unionByName(delta_df)
            )
            change.upsert(
                SUMMARY_TABLE,
                scratch.keep(updates_df),
                ["full_date"],
                split_by=_month(),
            )
    log.info("%s: folded in %d invoices", SUMMARY_TABLE, row_count)
    return row_count
