"""Exact percentiles, rankings and samples that depend on ordering all invoices, per branch or globally."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.amounts import ratio
from starmart.operators.joins import lookup
from starmart.operators.windows import (
    OrderedGroups,
    WindowFrame,
    RunningAggregate,
    row_number,
)
from starmart.plans.star import Star
from starmart.schema import BRANCH
from starmart.sources.scratch import Scratch

# Sampling hashes are grouped into 2^8 bins by their leading bits.
_BIN_BITS = 8


def total_percentiles(
    star: Star, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of the invoice total for each branch name.

    Rows are first reduced to counts per distinct total, and a large branch's cumulative counts are computed in chunks.
    """
    fact_df = star.facts_with(BRANCH).filter(F.isnotnull("total"))
    value_counts_df, row_count = Scratch(fact_df.sparkSession).keep_counted(
        fact_df.groupBy("branch_name", "total").count()
    )
    ranked_df = OrderedGroups(
        value_counts_df, ["branch_name"], ["total"], row_count
    ).scan(
        value_counts_df,
        rank=RunningAggregate(F.sum, F.col("count")),
        invoices=RunningAggregate(F.sum, F.col("count"), WindowFrame.ALL),
    )
    percentile_columns = [
        F.min(
            F.when(F.col("rank") * 100 >= F.col("invoices") * percent, F.col("total"))
        ).alias(f"p{percent}")
        for percent in percentiles
    ]
    return ranked_df.groupBy("branch_name").agg(
        F.max("invoices").alias("invoices"), *percentile_columns
    )


def revenue_ranking(fact_df: DataFrame) -> DataFrame:
    """Rank invoices with a positive total in descending order, with cumulative revenue and cumulative revenue share."""
    sales_df = fact_df.filter(F.col("total") > 0).select(
        "invoice_id", "total", (-F.col("total")).alias("largest_first")
    )
    row_count, total_revenue = sales_df.agg(F.count("*"), F.sum("total")).first()
    ranked_df = OrderedGroups(
        sales_df, [], ["largest_first", "invoice_id"], row_count
    ).scan(
        sales_df,
        sales_rank=row_number(),
        running_sales=RunningAggregate(F.sum, F.col("total")),
    )
    return ranked_df.withColumn(
        "running_share", ratio(F.col("running_sales"), F.lit(total_revenue))
    ).drop("largest_first")


def sample_for_audit(fact_df: DataFrame, percent: int = 1, seed: int = 0) -> DataFrame:
    """Take a stratified sample of exactly ``percent`` of each branch's invoices, rounded up, reproducible by ``seed``.

    The invoices with the lowest seeded id hashes are selected. A histogram of the hashes gives each branch's cutoff
    bin, so little more than the sample itself is shuffled and sorted.
    """
    scratch = Scratch(fact_df.sparkSession)
    sample_hash = F.xxhash64(F.lit(seed), "invoice_id")
    hashed_df = fact_df.select("invoice_id", "branch_id", "total").withColumns(
        {"lot": sample_hash, "bin": F.shiftright(sample_hash, 64 - _BIN_BITS)}
    )
    stratum_window = Window.partitionBy("branch_id")
    histogram_df = (
        hashed_df.groupBy("branch_id", "bin")
        .count()
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
        .withColumn("so_far", F.sum("count").over(stratum_window.orderBy("bin")))
        .withColumn("sample_size", F.ceil(F.col("stratum_size") * percent / 100))
    )
    valid_cutoffs_df = histogram_df.filter(F.col("so_far") >= F.col("sample_size"))
    cutoffs_df = scratch.keep(
        valid_cutoffs_df.groupBy("branch_id", "stratum_size", "sample_size").agg(
            F.min("bin").alias("last_bin")
        )
    )
    with_cutoff_df = lookup(
        hashed_df, (cutoffs_df, ["branch_id"]), spread_by="invoice_id", null_safe=True
    )
    candidates_df, row_count = scratch.keep_counted(
        with_cutoff_df.filter(F.col("bin") <= F.col("last_bin"))
    )
    ranked_df = OrderedGroups(
        candidates_df, ["branch_id"], ["lot", "invoice_id"], row_count
    ).scan(candidates_df, draw=row_number())
    sample_df = ranked_df.filter(F.col("draw") <= F.col("sample_size"))
    return sample_df.select(
        "invoice_id", "branch_id", "total", "stratum_size", "sample_size"
    )
