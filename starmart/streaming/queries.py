"""Streaming queries that replay the tables in a directory.

The input is delivered in several batches. The job stops after each one and restarts from its checkpoint alone.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.sizing import estimate_size_bytes, repartition_small_scan
from starmart.schema import (
    FACT_TABLE,
    CSV_FILES_TABLE,
    INVOICE_COLUMNS,
    RAW_TABLE,
    WAREHOUSE_TABLES,
)
from starmart.session import changed_setting
from starmart.sources.landing import write_landing_files
from starmart.sources.scratch import Scratch
from starmart.sources.store import Store, read_table, create_working_copy
from starmart.streaming import activity, lateness, loads, revenue
from starmart.streaming.feed import RawFeed

Job = Callable[[DataFrame, Store], StreamingQuery]

DEFAULT_DELIVERIES = 3
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_INPUT_BYTES_PER_PARTITION = 8 << 20


def _split_ordered_batches(
    rows: DataFrame, order: Column, deliveries: int
) -> Iterator[DataFrame]:
    """Split ``rows`` into roughly equal batches covering consecutive ranges of the numeric ``order`` column."""
    probabilities = [i / deliveries for i in range(1, deliveries)]
    quantiles = (
        rows.select(order.alias("order")).approxQuantile("order", probabilities, 0.01)
        if probabilities
        else []
    )
    bounds = [None, *map(int, quantiles), None]
    for low, high in zip(bounds, bounds[1:]):
        batch_df = rows if low is None else rows.filter(order > low)
        yield batch_df if high is None else batch_df.filter(order <= high)


def _replay(
    location: str, job: Job, store: Store, deliveries: int, in_order: bool
) -> Store:
    """Replay the raw table through ``job``, in arrival order or in pseudo-random order."""
    spark = store.spark
    raw_df = read_table(spark, location, RAW_TABLE)
    batches = _split_ordered_batches(
        raw_df, F.col("raw_id") if in_order else F.hash("raw_id"), deliveries
    )
    # Streaming queries never coalesce small partitions, and each partition needs its own state store.
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(raw_df) // _INPUT_BYTES_PER_PARTITION,
    )
    num_partitions = min(
        target_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    )
    with Scratch(spark, "feed") as scratch, changed_setting(
        spark, _SHUFFLE_PARTITIONS_KEY, num_partitions
    ):
        feed = RawFeed(spark, scratch.location)
        for batch_df in batches:
            feed.deliver(repartition_small_scan(batch_df, "raw_id"))
            job(feed.stream(), store).awaitTermination()
    return store


def stream_files_to_raw(
    spark: SparkSession, location: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Ingest each landing file into the raw table exactly once, in arrival order, and return the raw rows."""
    store = create_working_copy(spark)
    arrival_seconds = F.unix_seconds(F.col("arrived_at").cast("timestamp"))
    with Scratch(spark, "landing") as landing_dir:
        for files_df in _split_ordered_batches(
            read_table(spark, location, CSV_FILES_TABLE), arrival_seconds, deliveries
        ):
            loads.watch_landing(
                write_landing_files(files_df, landing_dir.location), store
            ).awaitTermination()
    return store.read(RAW_TABLE).select("file_path", *INVOICE_COLUMNS)


def stream_warehouse_load(
    spark: SparkSession, location: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Incrementally load the warehouse from the raw stream and return the inserted fact rows."""
    store = create_working_copy(spark, location, WAREHOUSE_TABLES)
    initial_snapshot = store.snapshot()
    _replay(location, loads.keep_warehouse_current, store, deliveries, in_order=True)
    return store.snapshot().split(FACT_TABLE, initial_snapshot)[1]


def stream_daily_branch_sales(
    spark: SparkSession, location: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Return running revenue per branch and day, deduplicated by invoice."""
    store = _replay(
        location,
        revenue.track_branch_sales,
        create_working_copy(spark),
        deliveries,
        in_order=True,
    )
    return store.read(revenue.BRANCH_SALES_TABLE)


def stream_corrected_line_sales(
    spark: SparkSession, location: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Return running revenue per product line, using the latest version of each invoice."""
    store = _replay(
        location,
        revenue.track_line_sales,
        create_working_copy(spark),
        deliveries,
        in_order=False,
    )
    return revenue.read_product_line_sales(store)


def stream_city_sliding_sales(
    spark: SparkSession, location: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Return sales activity per city in one-hour windows over sale time, sliding every fifteen minutes."""
    store = _replay(
        location,
        activity.track_city_activity,
        create_working_copy(spark),
        deliveries,
        in_order=False,
    )
    return activity.city_windows(store.snapshot())


def stream_trading_sessions(
    spark: SparkSession, location: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Return each shop's sessions of continuous trading, which show opening hours and point-of-sale outages."""
    store = _replay(
        location,
        activity.track_shop_activity,
        create_working_copy(spark),
        deliveries,
        in_order=False,
    )
    return activity.trading_sessions(store.snapshot())


def stream_late_rows(
    spark: SparkSession, location: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Return rows that arrive more than a week behind their branch's event-time progress."""
    store = _replay(
        location,
        lateness.route_late_rows,
        create_working_copy(spark),
        deliveries,
        in_order=True,
    )
    return store.read(lateness.LATE_ROWS_TABLE)
