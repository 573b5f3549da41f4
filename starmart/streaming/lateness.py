"""Detect late-arriving rows that affect dates that have already been reported."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.joins import lookup
from starmart.operators.windows import OrderedGroups, WindowFrame, RunningAggregate
from starmart.plans.warehouse.staging import clean_labels
from starmart.sources.scratch import Scratch
from starmart.sources.store import Change, Store
from starmart.streaming.sink import merge_into

LATE_ROWS_TABLE = "late_rows"
PROGRESS_TABLE = "branch_progress"


def route_late_rows(
    raw: DataFrame, store: Store, interval: str | None = None, grace_days: int = 7
) -> StreamingQuery:
    """Append rows to ``late_rows`` if they are over ``grace_days`` behind the latest sale date seen for their branch.

    Batches must arrive in ``raw_id`` order. Rows dated after their load date are ignored, so that one till's clock
    skew can't mark all other rows as late. Spark's watermark is unsuitable because it is global across branches and
    advances only between batches.
    """
    valid_df = raw.filter(
        F.isnotnull("branch") & (F.col("sale_date") <= F.to_date("loaded_at"))
    )
    sales_df = clean_labels(
        valid_df.select(
            "raw_id", "invoice_id", F.col("branch").alias("branch_name"), "sale_date"
        )
    )

    def filter_late(df: DataFrame) -> DataFrame:
        days_behind = F.datediff("latest_seen", "sale_date").alias("days_behind")
        return df.select(*sales_df.columns, "latest_seen", days_behind).filter(
            F.col("days_behind") > grace_days
        )

    def to_progress(df: DataFrame) -> DataFrame:
        return df.select("branch_name", F.col("sale_date").alias("reached"))

    def merge_batch(change: Change, batch: DataFrame) -> None:
        with Scratch(store.spark, "batch") as scratch:
            batch, row_count = scratch.keep_counted(batch)
            progress_df = change.read(PROGRESS_TABLE)
            joined_df = lookup(
                batch, (progress_df, ["branch_name"]), spread_by="raw_id", how="left"
            )
            running_max_df = OrderedGroups(
                batch, ["branch_name"], ["raw_id"], row_count
            ).scan(
                joined_df,
                in_batch=RunningAggregate(
                    F.max, F.col("sale_date"), WindowFrame.EARLIER
                ),
            )
            change.append(
                LATE_ROWS_TABLE,
                filter_late(
                    running_max_df.withColumn(
                        "latest_seen", F.greatest("reached", "in_batch")
                    )
                ),
            )
            updated_df = (
                progress_df.union(to_progress(batch))
                .groupBy("branch_name")
                .agg(F.max("reached").alias("reached"))
            )
            change.replace(PROGRESS_TABLE, updated_df)

    with store.change() as change:
        change.create(PROGRESS_TABLE, to_progress(sales_df).schema)
        change.create(
            LATE_ROWS_TABLE,
            filter_late(sales_df.withColumn("latest_seen", F.col("sale_date"))).schema,
        )
    return merge_into(sales_df, store, LATE_ROWS_TABLE, merge_batch, interval)
