"""The five reports of the sales dashboard.

The fact table is aggregated by member id before labels are joined, so joins and sorts process one row per member.
Nulls sort first in descending order and last in ascending order, as is common in SQL databases.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.amounts import ratio
from starmart.operators.sizing import fits_broadcast
from starmart.operators.windows import OrderedGroups, row_number
from starmart.plans.star import Star
from starmart.schema import BRANCH, CUSTOMER, DATE, PAYMENT, PRODUCT, Dimension
from starmart.session import run_concurrently
from starmart.sources.scratch import Scratch, materialize
from starmart.sources.store import Store

log = logging.getLogger(__name__)

_MEASURES: dict[str, Callable[[], Column]] = {
    "total_sales": lambda: F.sum("sales"),
    "num_transactions": lambda: F.sum("invoices"),
    "avg_rating": lambda: ratio(F.sum("rating_sum"), F.sum("ratings")),
}


def aggregate_by_member(fact_df: DataFrame, *dimensions: Dimension) -> DataFrame:
    """Aggregate additive measures by each dimension's id in one scan. In each row, the other dimension ids are null."""
    id_columns = [dimension.id for dimension in dimensions]
    return fact_df.groupingSets([[name] for name in id_columns], *id_columns).agg(
        F.count("*").alias("invoices"),
        F.sum("total").alias("sales"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("ratings"),
    )


@dataclass(frozen=True)
class Report:
    """A report of one ``measure`` grouped by a dimension's ``label`` column.

    ``sort_by`` names either the measure (sorted descending) or the label (sorted ascending).
    """

    name: str
    dimension: Dimension
    label: str
    measure: str
    sort_by: str | None = None
    limit: int | None = None

    def run(self, star: Star, totals_df: DataFrame | None = None) -> DataFrame:
        """Build the report from ``totals_df`` if given, otherwise from the fact table.

        ``totals_df`` must be an ``aggregate_by_member`` result that includes this report's dimension.
        """
        if totals_df is None:
            totals_df = aggregate_by_member(star.fact, self.dimension)
        members_df = star.members(self.dimension)
        labelled_df = totals_df.join(members_df, self.dimension.id)
        report_df = labelled_df.groupBy(self.label).agg(
            _MEASURES[self.measure]().alias(self.measure)
        )
        if self.sort_by is None:
            return report_df

        measure_sort_keys = (
            [-F.col(self.measure)] if self.sort_by == self.measure else []
        )
        report_df = report_df.withColumn(
            "place", F.struct(*measure_sort_keys, F.isnull(self.label), self.label)
        )
        if self.limit is not None:
            report_df = report_df.orderBy("place").limit(self.limit)
        if self.limit is not None or fits_broadcast(members_df):
            ranked_df = report_df.withColumn(
                "sort_order", F.row_number().over(Window.orderBy("place"))
            )
        else:
            report_df = materialize(report_df)
            ranked_df = OrderedGroups(report_df, [], ["place"]).scan(
                report_df, sort_order=row_number()
            )
        return ranked_df.select(
            self.label, self.measure, F.col("sort_order").cast("int")
        ).orderBy("sort_order")


SALES_PER_BRANCH = Report(
    "sales_per_branch", BRANCH, "branch_name", "total_sales", sort_by="total_sales"
)
RATING_BY_CUSTOMER_TYPE = Report(
    "avg_rating_by_customer_type", CUSTOMER, "customer_type", "avg_rating"
)
TOP_PRODUCT_LINES = Report(
    "top_product_lines",
    PRODUCT,
    "product_line",
    "total_sales",
    sort_by="total_sales",
    limit=5,
)
PAYMENT_POPULARITY = Report(
    "payment_popularity",
    PAYMENT,
    "payment_method",
    "num_transactions",
    sort_by="num_transactions",
)
DAILY_SALES_TREND = Report(
    "daily_sales_trend", DATE, "full_date", "total_sales", sort_by="full_date"
)
REPORTS = (
    SALES_PER_BRANCH,
    RATING_BY_CUSTOMER_TYPE,
    TOP_PRODUCT_LINES,
    PAYMENT_POPULARITY,
    DAILY_SALES_TREND,
)


def refresh_dashboard(warehouse: Store, output_store: Store) -> dict[str, int]:
    """Overwrite all five report tables in one commit, from a single fact table scan, and return their row counts."""
    star = Star(warehouse.snapshot().read)
    with output_store.change() as change, Scratch(
        output_store.spark, "dashboard"
    ) as scratch:
        totals_df = scratch.keep(
            aggregate_by_member(star.fact, *[report.dimension for report in REPORTS])
        )
        tables = {report.name: report.run(star, totals_df) for report in REPORTS}
        row_counts = run_concurrently(
            output_store.spark,
            lambda name: change.replace(name, tables[name]).row_count,
            tables,
        )
    log.info("published the dashboard: %s", row_counts)
    return row_counts


def read_published_reports(output_store: Store) -> DataFrame:
    """Union the five published tables into a common schema for charting: ``report``, ``label`` and ``measure``."""
    snapshot = output_store.snapshot()
    report_dfs = [
        snapshot.read(report.name).select(
            F.lit(report.name).alias("report"),
            F.col(report.label).cast("string").alias("label"),
            F.col(report.measure).cast("double").alias("measure"),
        )
        for report in REPORTS
    ]
    return reduce(DataFrame.union, report_dfs)
