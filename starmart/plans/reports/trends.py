"""Sales trend reports. All window functions run on data aggregated by day, month or second, never on invoice rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.aggregates import collect_map, sum_columns
from starmart.functions.amounts import coalesce_zero, ratio
from starmart.functions.calendar import (
    SECONDS_PER_DAY,
    is_valid_time,
    make_local_timestamp,
    month_start,
    second_of_day,
)
from starmart.plans.star import Star
from starmart.schema import BRANCH, PAYMENT, TIME
from starmart.sources.scratch import materialize


def payment_mix(star: Star) -> DataFrame:
    """Return each payment method's share of monthly invoices, with 0 for months in which it wasn't used."""
    facts = star.dated_facts_with(PAYMENT)
    counts = materialize(
        facts.groupBy("payment_method", month_start("full_date").alias("month")).count()
    )
    month_totals = (
        counts.groupBy("month")
        .agg(*sum_columns("count"))
        .agg(collect_map("month", "count"))
        .scalar()
    )
    method_counts = counts.groupBy("payment_method").agg(
        collect_map("month", "count").alias("own")
    )
    grid = method_counts.withColumn("months", month_totals).select(
        "*", F.explode("months").alias("month_start", "all")
    )
    num_transactions = F.coalesce(
        F.try_element_at("own", F.col("month_start")), F.lit(0)
    )
    share = (num_transactions / F.col("all")).alias("invoice_share")
    return grid.select(
        "month_start",
        "payment_method",
        num_transactions.alias("num_transactions"),
        share,
    )


def monthly_growth(star: Star) -> DataFrame:
    """Return monthly sales per branch name, with month-over-month and year-over-year ratios."""
    facts = star.dated_facts_with(BRANCH).withColumn(
        "month_start", month_start("full_date")
    )
    monthly_sales = facts.groupBy("branch_name", "month_start").agg(
        F.sum("total").alias("total_sales")
    )
    by_month = Window.partitionBy("branch_name").orderBy(
        F.year("month_start") * 12 + F.month("month_start")
    )

    def lagged_sales(months_back: int) -> Column:
        return F.max("total_sales").over(
            by_month.rangeBetween(-months_back, -months_back)
        )

    def growth(prior_col: str) -> Column:
        return ratio(
            F.col("total_sales"), F.when(F.col(prior_col) > 0, F.col(prior_col))
        )

    with_prior = monthly_sales.withColumns(
        {"prior_month_sales": lagged_sales(1), "prior_year_sales": lagged_sales(12)}
    )
    return with_prior.withColumns(
        {
            "month_ratio": growth("prior_month_sales"),
            "year_ratio": growth("prior_year_sales"),
        }
    )


def daily_moving_sales(star: Star) -> DataFrame:
    """Return daily sales per branch, with a 7-day moving average and a year-to-date total.

    Missing dates between a branch's first and last sale are filled with zeros.
    """
    by_date = Window.partitionBy("branch_id").orderBy("full_date")
    date = F.col("full_date")
    date_ranges = star.branch_days().withColumn(
        "until", F.coalesce(F.date_sub(F.lead(date).over(by_date), 1), date)
    )
    has_sales = F.col("day") == date
    daily_sales = date_ranges.withColumn(
        "day", F.explode(F.sequence(date, "until"))
    ).select(
        "branch_id",
        F.col("day").alias("full_date"),
        F.when(has_sales, F.col("invoices")).otherwise(0).alias("invoices"),
        coalesce_zero(F.when(has_sales, F.col("total_sales"))).alias("total_sales"),
    )
    rolling_window = by_date.rowsBetween(-6, 0)
    ytd_window = Window.partitionBy("branch_id", F.year(date)).orderBy(date)
    return daily_sales.withColumns(
        {
            "avg_7_days": ratio(
                F.sum("total_sales").over(rolling_window),
                F.count("*").over(rolling_window),
            ),
            "year_to_date": F.sum("total_sales").over(ytd_window),
        }
    )


def find_trading_gaps(star: Star, min_days: int = 3) -> DataFrame:
    """Find runs of at least ``min_days`` days on which the chain had sales but a branch reported none.

    A gap indicates a closure or missing source data.
    """
    branch_days = materialize(star.branch_days().select("branch_id", "full_date"))
    # An unpartitioned window is safe here because the calendar has only one row per date.
    calendar_window = Window.orderBy("full_date")
    calendar = (
        branch_days.select("full_date")
        .distinct()
        .select(
            "full_date",
            F.row_number().over(Window.orderBy(F.desc("full_date"))).alias("days_left"),
            F.lag("full_date").over(calendar_window).alias("day_before"),
            F.lead("full_date").over(calendar_window).alias("day_after"),
            F.max("full_date").over(Window.partitionBy()).alias("last_day"),
        )
    )
    by_date = Window.partitionBy("branch_id").orderBy("full_date")
    next_sale = F.lead(F.struct("days_left", "day_before")).over(by_date)
    with_next_sale = branch_days.join(calendar, "full_date").withColumn(
        "next", next_sale
    )
    gaps = with_next_sale.select(
        "branch_id",
        F.col("day_after").alias("gap_start"),
        F.coalesce("next.day_before", "last_day").alias("gap_end"),
        (F.col("days_left") - F.coalesce("next.days_left", F.lit(0)) - 1).alias(
            "missed_days"
        ),
        F.isnull("next").alias("is_open"),
    )
    return gaps.filter(F.col("missed_days") >= min_days)


def find_anomalous_days(
    star: Star,
    baseline_days: int = 28,
    min_baseline_days: int = 7,
    threshold: float = 3.0,
) -> DataFrame:
    """Find days on which a branch's sales are more than ``threshold`` standard deviations from its trailing mean."""
    baseline_window = (
        Window.partitionBy("branch_id")
        .orderBy(F.unix_date("full_date"))
        .rangeBetween(-baseline_days, -1)
    )
    sales = F.col("sales")
    daily_sales = (
        star.branch_days()
        .dropna(subset=["total_sales"])
        .withColumn("sales", F.col("total_sales").cast("double"))
    )
    scored = daily_sales.withColumns(
        {
            "baseline_days": F.count("*").over(baseline_window).cast("int"),
            "baseline_mean": F.avg(sales).over(baseline_window),
            "baseline_sd": F.stddev_samp(sales).over(baseline_window),
        }
    ).withColumn("z_score", ratio(sales - F.col("baseline_mean"), F.col("baseline_sd")))
    anomalies = scored.filter(
        (F.col("baseline_days") >= min_baseline_days) & (F.abs("z_score") > threshold)
    )
    return anomalies.drop("invoices", "sales")


def peak_hours(star: Star, window_seconds: int = 3600) -> DataFrame:
    """Return the time window with the most invoices for each branch and month.

    A window can start at any sale, and ``window_seconds`` must not exceed one day. Rows are partitioned by branch and
    day, so sales at the start of a day are also copied to the previous day's partition for windows that cross midnight.
    """
    second = F.col("second")
    facts = star.dated_facts_with(BRANCH, TIME).filter(
        is_valid_time(F.col("sale_time"))
    )
    sales = facts.select(
        "branch_id",
        "full_date",
        second_of_day(F.col("sale_time")).alias("second"),
        "total",
    )
    day_offsets = F.when(second < window_seconds, F.lit([0, 1])).otherwise(F.lit([0]))
    sales_by_second = (
        sales.withColumn("back", F.explode(day_offsets))
        .groupBy(
            "branch_id",
            F.date_sub("full_date", "back").alias("day"),
            (second + F.col("back") * SECONDS_PER_DAY).alias("second"),
        )
        .agg(
            F.count("*").alias("invoices"),
            F.count("total").alias("totals"),
            coalesce_zero(F.sum("total")).alias("sales"),
        )
    )

    day_window = Window.partitionBy("branch_id", "day").orderBy(second)

    def sliding_sum(column: str, data_type: str) -> Column:
        # Subtracting two running sums costs O(1) per row, whereas a sliding frame is re-aggregated for every row.
        sum_to_end, sum_before_start = (
            F.sum(column)
            .over(day_window.rangeBetween(Window.unboundedPreceding, upper_bound))
            .cast(data_type)
            for upper_bound in (window_seconds - 1, -1)
        )
        return F.coalesce(sum_to_end - sum_before_start, sum_to_end)

    window_totals = sales_by_second.select(
        "branch_id",
        "day",
        "second",
        sliding_sum("invoices", "long").alias("invoices"),
        F.when(
            sliding_sum("totals", "long") > 0, sliding_sum("sales", "decimal(37,10)")
        ).alias("total_sales"),
    ).filter(second < SECONDS_PER_DAY)
    window_start = make_local_timestamp(F.col("day"), second).alias("window_start")
    busiest = F.min(
        F.struct(-F.col("invoices"), window_start, "invoices", "total_sales")
    )
    peaks = window_totals.groupBy(
        "branch_id", month_start("day").alias("month_start")
    ).agg(busiest.alias("peak"))
    return peaks.select(
        "branch_id",
        "month_start",
        "peak.window_start",
        "peak.invoices",
        "peak.total_sales",
    )
