"""Entry points that run the reports on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.reports import breakdowns, dashboard, distributions, export, trends
from starmart.plans.star import Star
from starmart.schema import FACT_TABLE, RAW_TABLE
from starmart.sources.scratch import Scratch
from starmart.sources.store import Store, read_table, create_working_copy


def sales_per_branch(spark: SparkSession, location: str) -> DataFrame:
    """Return revenue per branch name, highest first. Branches with the same name in different cities are combined."""
    return dashboard.SALES_PER_BRANCH.run(Star.at(spark, location))


def avg_rating_by_customer_type(spark: SparkSession, location: str) -> DataFrame:
    """Return the average rating for each customer type."""
    return dashboard.RATING_BY_CUSTOMER_TYPE.run(Star.at(spark, location))


def top_product_lines(spark: SparkSession, location: str) -> DataFrame:
    """Return the top five product lines by revenue. Null revenue sorts first."""
    return dashboard.TOP_PRODUCT_LINES.run(Star.at(spark, location))


def payment_popularity(spark: SparkSession, location: str) -> DataFrame:
    """Count invoices per payment method, most used first."""
    return dashboard.PAYMENT_POPULARITY.run(Star.at(spark, location))


def daily_sales_trend(spark: SparkSession, location: str) -> DataFrame:
    """Return revenue for each date with sales, oldest first."""
    return dashboard.DAILY_SALES_TREND.run(Star.at(spark, location))


def dashboard_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Publish the five dashboard reports and return them as ``report``, ``label`` and ``measure``."""
    output_store = create_working_copy(spark)
    dashboard.refresh_dashboard(Store(spark, location), output_store)
    return dashboard.read_published_reports(output_store)


def star_flat_export(spark: SparkSession, location: str) -> DataFrame:
    """Publish and return one denormalized row per invoice, with the labels of all six dimensions."""
    output_dir = Scratch(spark, "export")
    export.export_flat_invoices(Star.at(spark, location), output_dir.location)
    return spark.read.parquet(output_dir.path(export.FLAT_INVOICES_DIR))


def sales_rollup_by_place(spark: SparkSession, location: str) -> DataFrame:
    """Roll up revenue, income and units by city, branch and product line, with subtotals and a grand total."""
    return breakdowns.rollup_by_location(Star.at(spark, location))


def sales_cube_by_segment(spark: SparkSession, location: str) -> DataFrame:
    """Return revenue and rating for every combination of customer, payment and time-of-day filters."""
    return breakdowns.cube_by_segment(Star.at(spark, location))


def weekday_time_bucket_sales(spark: SparkSession, location: str) -> DataFrame:
    """Return revenue per branch and weekday across the four time buckets, for planning staffing and opening hours."""
    return breakdowns.pivot_weekday_sales(Star.at(spark, location))


def top_product_lines_per_branch(spark: SparkSession, location: str) -> DataFrame:
    """Return each branch's five best-selling product lines, with their share of its revenue."""
    return breakdowns.best_lines_per_branch(Star.at(spark, location))


def branch_scorecard(spark: SparkSession, location: str) -> DataFrame:
    """Return one row of KPIs per branch, ranked within its city."""
    return breakdowns.build_branch_scorecard(Star.at(spark, location))


def branch_mix_similarity(spark: SparkSession, location: str) -> DataFrame:
    """Find each branch's three closest peers by product mix, for benchmarking."""
    return breakdowns.find_similar_branches(Star.at(spark, location))


def payment_mix_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Return each payment method's share of invoices by month."""
    return trends.payment_mix(Star.at(spark, location))


def monthly_branch_growth(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly revenue per branch with month-over-month and year-over-year comparisons."""
    return trends.monthly_growth(Star.at(spark, location))


def branch_daily_moving_sales(spark: SparkSession, location: str) -> DataFrame:
    """Return gap-filled daily revenue per branch, with a seven-day moving average and year-to-date revenue."""
    return trends.daily_moving_sales(Star.at(spark, location))


def branch_trading_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Find gaps of three or more consecutive trading days in which a branch reported no sales."""
    return trends.find_trading_gaps(Star.at(spark, location))


def branch_sales_anomalies(spark: SparkSession, location: str) -> DataFrame:
    """Find days on which a branch's revenue deviates sharply from its trailing four-week baseline."""
    return trends.find_anomalous_days(Star.at(spark, location))


def branch_peak_hour(spark: SparkSession, location: str) -> DataFrame:
    """Find the busiest 60-minute sliding window for each branch and month."""
    return trends.peak_hours(Star.at(spark, location))


def invoice_total_percentiles(spark: SparkSession, location: str) -> DataFrame:
    """Return exact quartiles and upper percentiles of the invoice total for each branch."""
    return distributions.total_percentiles(Star.at(spark, location))


def invoice_revenue_ranking(spark: SparkSession, location: str) -> DataFrame:
    """Rank invoices by total, with cumulative revenue to show revenue concentration."""
    return distributions.revenue_ranking(read_table(spark, location, FACT_TABLE))


def invoice_audit_sample(
    spark: SparkSession, location: str, seed: int = 0
) -> DataFrame:
    """Return a reproducible 1% random sample of each branch's invoices for manual audit."""
    return distributions.sample_for_audit(
        read_table(spark, location, FACT_TABLE), seed=seed
    )
