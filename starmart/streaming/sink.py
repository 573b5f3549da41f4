"""Exactly-once streaming writes to a store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart.session import changed_setting
from starmart.sources.store import Change, Store

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def for_each_batch(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that is checkpointed in the store, alongside its output tables.

    The query triggers every ``interval``, such as ``"1 minute"``; without one it processes the available input and
    stops. State is kept off-heap in RocksDB unless the session configures another state store provider.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with changed_setting(
        store.spark,
        _STATE_STORE_PROVIDER_KEY,
        store.spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) or _ROCKSDB_PROVIDER,
    ):
        return writer.option(
            "checkpointLocation", store.folder.path(f"streams/{name}")
        ).start()


def merge_into(
    stream_df: DataFrame,
    store: Store,
    table: str,
    merge_batch: Callable[[Change, DataFrame], object],
    interval: str | None,
    afterwards: Callable[[], object] = lambda: None,
) -> StreamingQuery:
    """Start a query that applies ``merge_batch`` exactly once per batch and calls ``afterwards`` after each commit.

    The batch ID is committed to the metadata of ``table`` atomically with the writes from ``merge_batch``, so a batch
    that Spark replays after a restart is detected and skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.change() as change:
            if batch_id <= change.marks(table).get("stream_batch", -1):
                # Stateful operators commit their state only if their output is consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            merge_batch(change, batch_df)
            change.mark(table, stream_batch=batch_id)
        afterwards()

    return for_each_batch(stream_df, store, table, process_batch, interval)
