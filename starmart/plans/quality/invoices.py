"""Data quality checks on raw invoices: rejected rows, conflicting duplicates, amount mismatches and double charges."""

import logging
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.amounts import multiply_by_quantity
from starmart.functions.calendar import SECONDS_PER_DAY, is_valid_time, second_of_day
from starmart.functions.labels import clean_label
from starmart.operators.dedup import keep_first
from starmart.operators.joins import lookup, prefilter_by_batch_keys
from starmart.operators.pairs import find_pairs_within_gap
from starmart.operators.windows import OrderedGroups, WindowFrame, RunningAggregate
from starmart.plans.warehouse.staging import (
    clean_labels,
    rejection_conditions,
    is_complete,
    with_staged_names,
)
from starmart.schema import (
    AMOUNT_SUM_TYPE,
    INVOICE_COLUMNS,
    RAW_LABEL_COLUMNS,
    TAX_RATE,
)
from starmart.sources.scratch import Scratch, materialize
from starmart.sources.store import Store

REJECTED_ROWS_TABLE = "rejected_rows"

log = logging.getLogger(__name__)


def get_first_invoice_rows(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` (staging names) from the first raw row of each non-null invoice id, even if incomplete."""
    staged_df = (
        with_staged_names(raw_df)
        .filter(F.isnotnull("invoice_id"))
        .select("raw_id", "invoice_id", *columns)
    )
    return keep_first(staged_df, ["invoice_id"], "raw_id")


def quarantine_incomplete_rows(raw_df: DataFrame, store: Store) -> int:
    """Overwrite ``rejected_rows`` with the full raw rows that the fact load drops and their rejection reasons.

    ``has_complete_copy`` flags invoices that also have a complete row. Returns the number of rows written.
    """
    staged_df = with_staged_names(raw_df)
    checks = rejection_conditions()
    reason_columns = {
        "reason": F.coalesce(
            *[F.when(condition, reason) for reason, condition in checks.items()]
        ),
        "reason_count": sum(condition.cast("int") for condition in checks.values()),
    }
    with store.change() as change, Scratch(store.spark, "rejects") as scratch:
        rejected_df = scratch.keep(
            staged_df.filter(~is_complete())
            .withColumns(reason_columns)
            .toDF(*raw_df.columns, *reason_columns)
        )
        complete_ids_df = prefilter_by_batch_keys(
            staged_df.filter(is_complete()).select("invoice_id"),
            rejected_df,
            "invoice_id",
        ).distinct()
        flags_df = complete_ids_df.withColumn("has_complete_copy", F.lit(True))
        flagged_df = lookup(
            rejected_df, (flags_df, ["invoice_id"]), spread_by="raw_id", how="left"
        )
        row_count = change.replace(
            REJECTED_ROWS_TABLE, flagged_df.fillna({"has_complete_copy": False})
        ).row_count
    log.info("%s: %d rows", REJECTED_ROWS_TABLE, row_count)
    return row_count


def find_conflicting_duplicates(raw_df: DataFrame) -> DataFrame:
    """Find invoices whose duplicate rows differ, ignoring label case and padding, and list the differing columns.

    An id-only scan finds the duplicate ids first, so that only their rows are cleaned and compared.
    """
    compared_columns = [name for name in INVOICE_COLUMNS if name != "invoice_id"]
    id_counts_df = (
        raw_df.filter(F.isnotnull("invoice_id")).groupBy("invoice_id").count()
    )
    duplicate_ids_df = materialize(
        id_counts_df.filter(F.col("count") > 1).drop("count")
    )
    duplicates_df = lookup(
        raw_df, (duplicate_ids_df, ["invoice_id"]), spread_by="raw_id"
    )
    versions_df = (
        duplicates_df.withColumns(
            {label: clean_label(F.col(label)) for label in RAW_LABEL_COLUMNS}
        )
        .groupBy(*INVOICE_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.min("raw_id").alias("first_raw_id"),
            F.max("raw_id").alias("last_raw_id"),
        )
    )
    # Wrap values in a struct so that min and max compare nulls instead of skipping them.
    differing_columns = [
        F.when(F.min(F.struct(name)) != F.max(F.struct(name)), name)
        for name in compared_columns
    ]
    invoices_df = versions_df.groupBy("invoice_id").agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.concat_ws(",", *differing_columns).alias("differing_columns"),
        F.min("first_raw_id").alias("first_raw_id"),
        F.max("last_raw_id").alias("last_raw_id"),
    )
    return invoices_df.filter(F.col("versions") > 1)


def find_amount_mismatches(
    raw_df: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Find cost, tax and sales amounts that differ by more than ``tolerance`` from their recomputed values."""
    expected_amounts = {
        "cogs": multiply_by_quantity(F.col("unit_price"), F.col("quantity")),
        "tax_5_percent": F.col("cogs") * TAX_RATE,
        "sales_amount": F.col("cogs") + F.col("tax_5_percent"),
    }
    is_mismatch = {
        name: ~expected.between(F.col(name) - tolerance, F.col(name) + tolerance)
        for name, expected in expected_amounts.items()
    }
    rule_results = [
        F.struct(
            F.when(is_mismatch[name], name).alias("rule_name"),
            "invoice_id",
            F.col(name).alias("stated_amount"),
            expected.cast(AMOUNT_SUM_TYPE).alias("expected_amount"),
        )
        for name, expected in expected_amounts.items()
    ]
    mismatched_df = raw_df.filter(reduce(or_, is_mismatch.values()))
    return mismatched_df.select("raw_id", F.inline(F.array(*rule_results))).filter(
        F.isnotnull("rule_name")
    )


def _sale_epoch_seconds() -> Column:
    """Return the sale time in epoch seconds, or null if the date or time is missing or invalid."""
    sale_time = F.col("sale_time")
    return F.when(
        is_valid_time(sale_time),
        F.unix_date("full_date").cast("long") * SECONDS_PER_DAY
        + second_of_day(sale_time),
    )


def _get_timestamped_invoices(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Return the first row of each invoice, with cleaned labels and the sale's epoch time in ``second``."""
    invoices_df = get_first_invoice_rows(raw_df, *columns, "full_date", "sale_time")
    return clean_labels(
        invoices_df.select(
            "raw_id", "invoice_id", *columns, _sale_epoch_seconds().alias("second")
        )
    )


def find_double_charges(raw_df: DataFrame, max_gap_seconds: int = 60) -> DataFrame:
    """Find invoice pairs with the same branch, product line and positive total, at most ``max_gap_seconds`` apart."""
    match_keys = ["branch_name", "city", "product_line", "total"]
    sales_df = (
        _get_timestamped_invoices(raw_df, *match_keys)
        .filter(F.col("total") > 0)
        .dropna()
    )
    pairs_df = find_pairs_within_gap(
        sales_df,
        match_keys,
        "second",
        max_gap_seconds,
        "raw_id",
        Scratch(raw_df.sparkSession),
    )
    return pairs_df.select(
        F.col("earlier.invoice_id").alias("first_invoice_id"),
        F.col("later.invoice_id").alias("second_invoice_id"),
        (F.col("later.second") - F.col("earlier.second"))
        .cast("int")
        .alias("gap_seconds"),
        F.col("total").alias("sales_amount"),
    )


def match_refunds(raw_df: DataFrame, max_days: int = 30) -> DataFrame:
    """Match each refund to the latest prior sale with the same branch, product line and price, within ``max_days``.

    Registers don't link refunds to sales, so any ``status`` other than ``matched`` may indicate an error or fraud:
    ``unmatchable`` if a label, price, date or time is missing, ``no_sale`` if no sale is found, ``exceeds_sale`` if
    the refund is larger than the sale, and ``sale_reused`` if an earlier refund was matched to the same sale.

    This as-of join sorts sales and refunds together by time and forward-fills the latest sale, which avoids joining
    each refund to all of its candidates.
    """
    match_keys = ["branch_name", "city", "product_line", "unit_price"]
    order_by = ["second", "raw_id"]
    total = F.col("total")
    scratch = Scratch(raw_df.sparkSession, "refunds")
    is_unmatchable = reduce(or_, map(F.isnull, [*match_keys, "second"]))
    with Scratch(raw_df.sparkSession, "invoices") as invoice_scratch:
        invoices_df, row_count = invoice_scratch.keep_counted(
            _get_timestamped_invoices(raw_df, *match_keys, "total")
        )
        matchable_df = invoices_df.filter(~is_unmatchable)
        last_sale = RunningAggregate(
            F.max,
            F.when(total > 0, F.struct(*order_by, "invoice_id", "total")),
            WindowFrame.EARLIER,
        )
        with_last_sale_df = OrderedGroups(
            matchable_df, match_keys, order_by, row_count
        ).scan(matchable_df, sale=last_sale)
        recent_sale = F.when(
            F.col("second") - F.col("sale.second") <= max_days * SECONDS_PER_DAY,
            F.col("sale"),
        )
        combined_df = with_last_sale_df.withColumn("sale", recent_sale).unionByName(
            invoices_df.filter(is_unmatchable), allowMissingColumns=True
        )
        refunds_df, refund_count = scratch.keep_counted(combined_df.filter(total < 0))

    is_within_sale_total = -total <= F.col("sale.total")
    refunds_df = refunds_df.withColumn("claim", F.coalesce("sale.raw_id", "raw_id"))
    earlier_matches = RunningAggregate(
        F.sum, is_within_sale_total.cast("long"), WindowFrame.EARLIER
    )
    status = (
        F.when(is_unmatchable, "unmatchable")
        .when(F.isnull("sale"), "no_sale")
        .when(~is_within_sale_total, "exceeds_sale")
        .when(F.col("earlier_matches") > 0, "sale_reused")
        .otherwise("matched")
    )
    matches_df = OrderedGroups(refunds_df, ["claim"], order_by, refund_count).scan(
        refunds_df, earlier_matches=earlier_matches
    )
    return matches_df.select(
        F.col("invoice_id").alias("refund_invoice_id"),
        *match_keys,
        total.alias("refund_amount"),
        status.alias("status"),
        F.col("sale.invoice_id").alias("sale_invoice_id"),
        F.col("sale.total").alias("sale_amount"),
        (F.col("second") - F.col("sale.second")).alias("seconds_since_sale"),
    )
