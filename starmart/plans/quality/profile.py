"""Profiling of the raw table and reconciliation against the warehouse."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType

from starmart.functions.aggregates import sum_columns
from starmart.functions.amounts import ratio
from starmart.functions.calendar import month_start
from starmart.functions.labels import strip
from starmart.plans.quality.invoices import get_first_invoice_rows
from starmart.plans.star import Star
from starmart.plans.warehouse.staging import clean_labels, with_staged_names
from starmart.schema import AMOUNT_TYPE, DATE, INVOICE_SCHEMA, PRODUCT


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Profile each invoice column: null and exact distinct counts, string blanks and lengths, and numeric ranges.

    Metrics are derived from value counts, so each is evaluated once per distinct value rather than once per row.
    """
    value = F.col("value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    def profile_by_type(data_type: type, **metrics: Column) -> DataFrame:
        column_names = [
            field.name
            for field in INVOICE_SCHEMA
            if isinstance(field.dataType, data_type)
        ]
        value_counts_df = (
            raw_df.unpivot([], column_names, "column_name", "value")
            .groupBy("column_name", "value")
            .count()
        )
        # Zero-count rows ensure that every column appears in the profile, even if the table is empty.
        zero_counts_df = raw_df.sparkSession.range(1).select(
            F.explode(F.lit(column_names)).alias("column_name"), F.lit(0).alias("count")
        )
        by_column = value_counts_df.unionByName(
            zero_counts_df, allowMissingColumns=True
        ).groupBy("column_name")
        metrics = {
            "null_count": count_rows_where(value.isNull()),
            "distinct_count": F.count(value),
            **metrics,
        }
        return by_column.agg(*[metric.alias(name) for name, metric in metrics.items()])

    profiles = [
        profile_by_type(
            StringType,
            blank_count=count_rows_where(strip(value) == ""),
            max_length=F.max(F.length(value)),
        ),
        profile_by_type(
            NumericType,
            min_value=F.min(value).cast(AMOUNT_TYPE),
            max_value=F.max(value).cast(AMOUNT_TYPE),
        ),
        profile_by_type(DateType),
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), profiles
    )


def arrival_delays(raw_df: DataFrame) -> DataFrame:
    """Summarize each branch's ingestion delay, in days from the sale to its arrival in the raw table.

    The exact 95th percentile is computed from a histogram of whole days, which stays small regardless of sales volume.
    """
    delay = F.col("delay")
    row_count = F.col("row_count")
    dated_df = with_staged_names(raw_df).filter(F.isnotnull("full_date"))
    raw_counts_df = dated_df.groupBy(
        "branch_name", F.datediff(F.to_date("loaded_at"), "full_date").alias("delay")
    ).count()
    histogram_df = (
        clean_labels(raw_counts_df)
        .groupBy("branch_name", "delay")
        .agg(F.sum("count").alias("row_count"))
    )
    branch_window = Window.partitionBy("branch_name")
    reaches_p95 = (
        F.sum(row_count).over(branch_window.orderBy(delay)) * 100
        >= F.sum(row_count).over(branch_window) * 95
    )
    delay_buckets = {
        "future_rows": delay < 0,
        "on_time_rows": delay.between(0, 1),
        "late_rows": delay.between(2, 7),
        "very_late_rows": delay > 7,
    }
    return (
        histogram_df.withColumn("covers_most", reaches_p95)
        .groupBy("branch_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            *[
                F.sum(F.when(condition, row_count).otherwise(0)).alias(name)
                for name, condition in delay_buckets.items()
            ],
            F.max(delay).alias("max_delay"),
            F.min(F.when(F.col("covers_most"), delay)).alias("p95_delay"),
        )
    )


def reconcile(raw_df: DataFrame, star: Star) -> DataFrame:
    """Reconcile raw invoices with the fact table by date and status: raw only, fact only, matched or total differs."""
    source_df = get_first_invoice_rows(raw_df, "full_date", "total").withColumnsRenamed(
        {"full_date": "raw_date", "total": "raw_total"}
    )
    fact_df = star.fact.selectExpr(
        "invoice_id", "date_id", "total AS fact_total", "true AS is_stored"
    )
    status = (
        F.when(F.isnull("is_stored"), "raw_only")
        .when(F.isnull("raw_id"), "fact_only")
        .when(F.col("raw_total").eqNullSafe(F.col("fact_total")), "matched")
        .otherwise("total_differs")
    )
    totals = sum_columns("raw_total", "fact_total")
    status_totals_df = (
        source_df.join(fact_df, "invoice_id", "full")
        .groupBy(
            status.alias("status"),
            "date_id",
            F.when(F.isnull("is_stored"), F.col("raw_date")).alias("raw_date"),
        )
        .agg(F.count("*").alias("invoices"), *totals)
    )
    return (
        status_totals_df.join(star.members(DATE), "date_id", "left")
        .groupBy(F.coalesce("raw_date", "full_date").alias("full_date"), "status")
        .agg(F.sum("invoices").alias("invoices"), *totals)
    )


def price_drift(raw_df: DataFrame, star: Star) -> DataFrame:
    """Compare each product line's monthly selling prices with the first-seen price stored in the product dimension."""
    invoices_df = get_first_invoice_rows(
        raw_df, "product_line", "full_date", "unit_price"
    ).dropna()
    raw_prices_df = invoices_df.groupBy(
        "product_line", month_start("full_date").alias("month_start")
    ).agg(
        F.count("*").alias("invoices"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
        F.sum("unit_price").alias("price_sum"),
    )
    monthly_prices_df = (
        clean_labels(raw_prices_df)
        .groupBy("product_line", "month_start")
        .agg(
            F.sum("invoices").alias("invoices"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            ratio(F.sum("price_sum"), F.sum("invoices")).alias("avg_price"),
        )
    )
    stored_prices_df = (
        star.members(PRODUCT)
        .groupBy("product_line")
        .agg(F.min_by("unit_price", PRODUCT.id).alias("stored_price"))
    )
    joined_df = monthly_prices_df.join(stored_prices_df, "product_line", "left")
    return joined_df.withColumn(
        "price_ratio", ratio(F.col("avg_price"), F.col("stored_price"))
    )
