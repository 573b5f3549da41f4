"""Sales by location, product, customer segment and time of day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.aggregates import sum_columns
from starmart.functions.amounts import coalesce_zero, ratio
from starmart.functions.calendar import TIME_BUCKETS
from starmart.operators.neighbours import find_cosine_neighbours
from starmart.plans.star import Star
from starmart.schema import BRANCH, CUSTOMER, DATE, PAYMENT, PRODUCT, TIME
from starmart.sources.scratch import Scratch


def aggregate_by_branch_product(star: Star) -> DataFrame:
    """Aggregate invoices, units, sales and income by branch and product id, then join the dimension labels."""
    totals_df = star.fact.groupBy(BRANCH.id, PRODUCT.id).agg(
        F.count("*").alias("invoices"),
        F.sum("quantity").alias("units"),
        F.sum("total").alias("total_sales"),
        F.sum("gross_income").alias("gross_income"),
    )
    return totals_df.join(star.members(BRANCH), BRANCH.id).join(
        star.members(PRODUCT), PRODUCT.id
    )


def rollup_by_location(star: Star) -> DataFrame:
    """Roll up sales by city, branch and product line (level 0), with subtotals up to the grand total (level 3)."""
    rollup_columns = ["city", "branch_name", "product_line"]
    measures = ["invoices", "units", "total_sales", "gross_income"]
    rollup_df = (
        aggregate_by_branch_product(star)
        .rollup(rollup_columns)
        .agg(
            F.bit_count(F.grouping_id()).alias("rollup_level"), *sum_columns(*measures)
        )
    )
    return rollup_df.select("rollup_level", *rollup_columns, *measures)


def cube_by_segment(star: Star) -> DataFrame:
    """Build a cube of sales and average rating over customer type, gender, payment method and time bucket.

    Facts are pre-aggregated per segment and branch, so the cube's 16x row expansion applies only to the aggregates.
    """
    segment_columns = ["customer_type", "gender", "payment_method", "time_bucket"]
    branch_totals_df = (
        star.facts_with(CUSTOMER, PAYMENT, TIME)
        .groupBy(*segment_columns, "branch_id")
        .agg(
            F.count("*").alias("invoices"),
            F.sum("total").alias("total_sales"),
            F.sum("rating").alias("rating_sum"),
            F.count("rating").alias("ratings"),
        )
    )
    cube_df = branch_totals_df.cube(segment_columns).agg(
        F.grouping_id().cast("int").alias("grouping_mask"),
        F.count_distinct("branch_id").alias("branches"),
        ratio(F.sum("rating_sum"), F.sum("ratings")).alias("avg_rating"),
        *sum_columns("invoices", "total_sales"),
    )
    return cube_df.select(
        "grouping_mask",
        *segment_columns,
        "invoices",
        "branches",
        "total_sales",
        "avg_rating",
    )


def pivot_weekday_sales(star: Star) -> DataFrame:
    """Return sales by branch and weekday, pivoted into one column per time bucket."""
    bucket_sales = [
        coalesce_zero(
            F.sum(F.when(F.col("time_bucket") == bucket, F.col("total")))
        ).alias(f"{bucket.lower()}_sales")
        for bucket in TIME_BUCKETS
    ]
    by_branch_weekday = star.facts_with(BRANCH, DATE, TIME).groupBy(
        "branch_name", "weekday"
    )
    return by_branch_weekday.agg(F.count("*").alias("invoices"), *bucket_sales)


def best_lines_per_branch(star: Star, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` product lines by sales for each branch name, with their share of its total sales."""
    sales_df = (
        aggregate_by_branch_product(star)
        .groupBy("branch_name", "product_line")
        .agg(*sum_columns("total_sales"))
    )
    branch_window = Window.partitionBy("branch_name")
    rank_window = branch_window.orderBy(
        F.desc_nulls_first("total_sales"), F.asc_nulls_last("product_line")
    )
    ranked_df = sales_df.select(
        "branch_name",
        F.row_number().over(rank_window).alias("sort_order"),
        "product_line",
        "total_sales",
        ratio(F.col("total_sales"), F.sum("total_sales").over(branch_window)).alias(
            "revenue_share"
        ),
    )
    return ranked_df.filter(F.col("sort_order") <= top_n)


def build_branch_scorecard(star: Star) -> DataFrame:
    """Compute KPIs for every branch, including those without sales, and rank branches by sales within each city."""
    product_totals_df = star.fact.groupBy(BRANCH.id, PRODUCT.id).agg(
        F.count("*").alias("invoices"),
        F.count_if(F.col("total") < 0).alias("refunds"),
        F.sum("total").alias("total_sales"),
        F.count("total").alias("totals"),
        F.sum("gross_income").alias("gross_income"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("ratings"),
    )
    metrics_df = product_totals_df.groupBy(BRANCH.id).agg(
        *sum_columns("invoices", "refunds"),
        F.count(PRODUCT.id).alias("product_lines"),
        *sum_columns("total_sales", "gross_income"),
        ratio(F.sum("total_sales"), F.sum("totals")).alias("avg_total"),
        ratio(F.sum("rating_sum"), F.sum("ratings")).alias("avg_rating"),
    )
    branches_df = (
        star.members(BRANCH)
        .join(metrics_df, BRANCH.id, "left")
        .fillna(0, ["invoices", "refunds", "product_lines"])
    )
    rank = F.rank().over(
        Window.partitionBy("city").orderBy(F.desc_nulls_last("total_sales"))
    )
    return branches_df.withColumn("city_rank", F.when(F.isnotnull("total_sales"), rank))


def find_similar_branches(star: Star, top_n: int = 3) -> DataFrame:
    """Find each branch's ``top_n`` closest peers by cosine similarity of invoice counts per product line."""
    features_df = (
        aggregate_by_branch_product(star)
        .select(BRANCH.id, PRODUCT.id, "invoices")
        .toDF("id", "feature", "weight")
    )
    neighbours_df = find_cosine_neighbours(
        features_df, top_n, Scratch(features_df.sparkSession)
    )
    return neighbours_df.toDF("branch_id", "sort_order", "peer_branch_id", "similarity")
