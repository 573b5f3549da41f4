"""Streaming revenue aggregates, deduplicated by invoice."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.aggregates import sum_columns
from starmart.operators.dedup import keep_first, keep_last
from starmart.plans.warehouse.staging import clean_labels
from starmart.session import get_shuffle_parallelism
from starmart.sources.buckets import Buckets
from starmart.sources.scratch import Scratch
from starmart.sources.store import Change, Store
from starmart.streaming.sink import merge_into

BRANCH_SALES_TABLE = "live_branch_sales"
PRODUCT_LINE_SALES_TABLE = "live_line_sales"
# Every invoice version that was the latest on arrival. Only the most recent one contributes to the totals.
PRODUCT_LINE_INVOICES_TABLE = "live_line_invoices"


def _apply_deltas(
    change: Change, table: str, keys: Sequence[str], deltas_df: DataFrame
) -> None:
    """Add ``deltas_df`` to an aggregate table, dropping keys with no remaining invoices."""
    measure_columns = [name for name in deltas_df.columns if name not in keys]
    totals_df = (
        change.read(table)
        .unionByName(deltas_df)
        .groupBy(*keys)
        .agg(*sum_columns(*measure_columns))
    )
    change.replace(table, totals_df.filter(F.col("invoices") > 0))


def _branch_deltas(invoices_df: DataFrame) -> DataFrame:
    by_branch_day = invoices_df.groupBy(
        F.col("branch").alias("branch_name"), "sale_date"
    )
    return clean_labels(
        by_branch_day.agg(
            F.count("*").alias("invoices"), F.sum("sales_amount").alias("total_sales")
        )
    )


def track_branch_sales(
    raw: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain sales per branch and day in ``live_branch_sales``, using the first row of each invoice.

    Batches must arrive in ``raw_id`` order. Seen invoices are tracked in Spark's state store, so the cost of a batch
    does not grow with history. Unlike ``dropDuplicates``, an aggregation also picks the first row within a batch, and
    combines an invoice's duplicates before the shuffle.
    """
    # In a streaming query, current_timestamp() is the batch timestamp and stays the same when the batch is replayed.
    sales_df = raw.dropna(subset=["invoice_id", "branch", "sale_date"]).select(
        "raw_id",
        "invoice_id",
        "branch",
        "sale_date",
        "sales_amount",
        F.current_timestamp().alias("batch_time"),
    )
    invoices_df = keep_first(
        sales_df,
        ["invoice_id"],
        "raw_id",
        is_new=F.min("batch_time") == F.max("batch_time"),
    )

    def merge_batch(change: Change, batch_df: DataFrame) -> None:
        _apply_deltas(
            change,
            BRANCH_SALES_TABLE,
            ["branch_name", "sale_date"],
            _branch_deltas(batch_df.filter("is_new")),
        )

    with store.change() as change:
        change.create(BRANCH_SALES_TABLE, _branch_deltas(sales_df).schema)
    return merge_into(invoices_df, store, BRANCH_SALES_TABLE, merge_batch, interval)


def _product_line_deltas(signed_invoices_df: DataFrame) -> DataFrame:
    """Compute the net change per product line, where ``sign`` 1 adds an invoice and -1 retracts it."""
    sign = F.col("sign")
    amount = F.col("sales_amount")
    deltas_df = signed_invoices_df.groupBy("product_line").agg(
        F.sum(sign).alias("invoices"),
        F.sum(sign * F.col("quantity").cast("long")).alias("units"),
        F.sum(F.when(sign > 0, amount).otherwise(-amount)).alias("total_sales"),
        F.sum(F.when(F.isnotnull("quantity"), sign)).alias("invoices_with_units"),
        F.sum(F.when(amount.isNotNull(), sign)).alias("invoices_with_sales"),
    )
    return clean_labels(deltas_df)


def track_line_sales(
    raw: DataFrame,
    store: Store,
    interval: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Maintain sales per product line, using the latest version of each invoice. Rows may arrive out of order.

    A newer version retracts the old contribution and adds the new one. The invoice history is bucketed so that only
    the batch is shuffled. The bucket count is ``buckets``, which defaults to the shuffle parallelism at the first batch.
    """
    value_columns = ["raw_id", "product_line", "quantity", "sales_amount"]
    sales_df = raw.dropna(subset=["invoice_id"]).select("invoice_id", *value_columns)

    def merge_batch(change: Change, batch_df: DataFrame) -> None:
        bucket_spec = change.buckets(PRODUCT_LINE_INVOICES_TABLE) or Buckets(
            "invoice_id", buckets or get_shuffle_parallelism(store.spark)
        )
        with Scratch(store.spark, "batch") as scratch:
            incoming_df = bucket_spec.deal(
                scratch.keep(keep_last(batch_df, ["invoice_id"], "raw_id"))
            )
            history_df = change.read_bucketed(PRODUCT_LINE_INVOICES_TABLE).join(
                incoming_df, "invoice_id", "semi"
            )
            current_df = keep_last(history_df, ["invoice_id"], "raw_id")
            joined_df = incoming_df.join(
                current_df.select("invoice_id", F.struct(value_columns).alias("old")),
                "invoice_id",
                "left",
            )
            upserts_df = joined_df.filter(
                F.isnull("old") | (F.col("raw_id") > F.col("old.raw_id"))
            )
            appended_df = change.append(
                PRODUCT_LINE_INVOICES_TABLE, upserts_df, bucket_spec
            ).rows
            change.keep_columns(PRODUCT_LINE_INVOICES_TABLE, sales_df.columns)
        additions_df = appended_df.select(*value_columns, F.lit(1).alias("sign"))
        retractions_df = appended_df.filter(F.isnotnull("old")).select(
            "old.*", F.lit(-1).alias("sign")
        )
        _apply_deltas(
            change,
            PRODUCT_LINE_SALES_TABLE,
            ["product_line"],
            _product_line_deltas(additions_df.union(retractions_df)),
        )

    with store.change() as change:
        change.create(PRODUCT_LINE_INVOICES_TABLE, sales_df.schema)
        change.create(
            PRODUCT_LINE_SALES_TABLE,
            _product_line_deltas(sales_df.withColumn("sign", F.lit(1))).schema,
        )
    return merge_into(sales_df, store, PRODUCT_LINE_SALES_TABLE, merge_batch, interval)


def read_product_line_sales(store: Store) -> DataFrame:
    """Return current sales per product line. A sum is null, not 0, if all of its values were retracted."""
    return store.read(PRODUCT_LINE_SALES_TABLE).select(
        "product_line",
        "invoices",
        F.when(F.col("invoices_with_units") > 0, F.col("units")).alias("units"),
        F.when(F.col("invoices_with_sales") > 0, F.col("total_sales")).alias(
            "total_sales"
        ),
    )
