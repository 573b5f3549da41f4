"""Till activity by event time (time of sale): sliding windows per city and trading sessions per shop.

The streams aggregate rows into short tumbling windows, called slots. Slots accept out-of-order rows, allow partial
aggregation before the shuffle, and scale with time span, not row count. Windows and sessions are derived at read time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.calendar import (
    is_valid_time,
    make_local_timestamp,
    second_of_day,
)
from starmart.operators.dedup import keep_last
from starmart.plans.warehouse.staging import clean_labels, with_staged_names
from starmart.schema import BRANCH
from starmart.sources.store import Change, Snapshot, Store
from starmart.streaming.sink import merge_into

CITY_SLOTS_TABLE = "live_city_slots"
SHOP_SLOTS_TABLE = "live_shop_slots"
WINDOW_STEP = "15 minutes"
# Also the duration of shop slots, so that all rows in a slot belong to the same session.
SESSION_GAP = "30 minutes"

_BATCHES_BETWEEN_COMPACTIONS = 24


def _get_latest_slots(slots: DataFrame, keys: Sequence[str]) -> DataFrame:
    # A slot's row count only increases, so the version with the highest count is the latest.
    return keep_last(slots, [*keys, "slot"], "row_count")


def _track_slots(
    raw: DataFrame,
    store: Store,
    table: str,
    keys: Sequence[str],
    length: str,
    interval: str | None,
) -> StreamingQuery:
    time = F.col("sale_time")
    valid_df = (
        with_staged_names(raw)
        .dropna(subset=[*keys, "full_date"])
        .filter(is_valid_time(time))
    )
    sales = clean_labels(
        valid_df.select(
            *keys,
            make_local_timestamp(F.col("full_date"), second_of_day(time)).alias(
                "moment"
            ),
            "total",
        )
    )
    slots = sales.groupBy(*keys, F.window("moment", length)["start"].alias("slot")).agg(
        F.min("moment").alias("first_sale"),
        F.max("moment").alias("last_sale"),
        F.count("*").alias("row_count"),
        F.sum("total").alias("total_sales"),
    )

    def merge_batch(change: Change, updated_slots: DataFrame) -> None:
        change.append(table, updated_slots)
        if len(change.paths(table)) > _BATCHES_BETWEEN_COMPACTIONS:
            change.replace(table, _get_latest_slots(change.read(table), keys))

    with store.change() as change:
        change.create(table, slots.schema)
    return merge_into(slots, store, table, merge_batch, interval)


def track_city_activity(
    raw: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain the 15-minute aggregates per city used by ``city_windows``. Rows may arrive out of order."""
    return _track_slots(raw, store, CITY_SLOTS_TABLE, ["city"], WINDOW_STEP, interval)


def city_windows(tables: Snapshot, length: str = "60 minutes") -> DataFrame:
    """Return row counts and sales per city in windows with a 15-minute slide. ``length`` must be a multiple of it."""
    slots = _get_latest_slots(tables.read(CITY_SLOTS_TABLE), ["city"])
    windows = slots.groupBy(
        "city", F.window("slot", length, WINDOW_STEP)["start"].alias("window_start")
    )
    return windows.agg(
        F.sum("row_count").alias("row_count"), F.sum("total_sales").alias("total_sales")
    )


def track_shop_activity(
    raw: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain the 30-minute aggregates per shop used by ``trading_sessions``. Rows may arrive out of order."""
    return _track_slots(raw, store, SHOP_SLOTS_TABLE, BRANCH.key, SESSION_GAP, interval)


def trading_sessions(tables: Snapshot) -> DataFrame:
    """Sessionize each shop's sales, splitting on gaps of over 30 minutes. A late row can merge two sessions."""
    shop_window = Window.partitionBy(*BRANCH.key).orderBy("slot")
    exceeds_gap = F.col("first_sale") > F.lag("last_sale").over(shop_window) + F.expr(
        f"INTERVAL {SESSION_GAP}"
    )
    return (
        _get_latest_slots(tables.read(SHOP_SLOTS_TABLE), BRANCH.key)
        .withColumn("paused", exceeds_gap)
        .withColumn("session", F.count_if("paused").over(shop_window))
        .groupBy(*BRANCH.key, "session")
        .agg(
            F.min("first_sale").alias("first_sale"),
            F.max("last_sale").alias("last_sale"),
            F.sum("row_count").alias("row_count"),
            F.sum("total_sales").alias("total_sales"),
        )
        .drop("session")
    )
