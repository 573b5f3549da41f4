"""Streaming wrappers around the batch loads."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart.plans.ingest.load import append_valid_files, load_new_files
from starmart.plans.warehouse.facts import load_warehouse
from starmart.plans.warehouse.staging import Incoming
from starmart.schema import FACT_TABLE, RAW_TABLE, WAREHOUSE_TABLES
from starmart.sources.landing import Landing
from starmart.sources.scratch import Scratch
from starmart.sources.store import Change, Store
from starmart.streaming.sink import for_each_batch, merge_into


def watch_landing(
    landing: Landing,
    store: Store,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append each new landing file to the raw table exactly once. Rejected files are recorded in the file log.

    Spark's file source can't read files with unsupported names, so those are loaded at startup and after every batch.
    """

    def load_skipped_files() -> None:
        load_new_files(
            landing, store, only=lambda file: file.holds_invoices and file.has_odd_name
        )

    def merge_batch(change: Change, lines_df: DataFrame) -> None:
        append_valid_files(change, lines_df, landing)

    load_skipped_files()
    return merge_into(
        landing.stream_lines(files_per_batch),
        store,
        RAW_TABLE,
        merge_batch,
        interval,
        afterwards=load_skipped_files,
    )


def keep_warehouse_current(
    raw: DataFrame,
    store: Store,
    interval: str | None = None,
    index_buckets: int | None = None,
) -> StreamingQuery:
    """Merge each micro-batch of raw rows into the warehouse, dimensions first. Replaying a batch is idempotent.

    The first batch builds a bucketed index of the stored invoice ids, so later batches don't shuffle or count them.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        # The load makes seven passes over a few columns each. Materialize the batch to avoid a full read on every pass.
        with Scratch(store.spark, "batch") as scratch:
            load_warehouse(
                store,
                Incoming.from_raw(scratch.keep(batch)),
                indexed=True,
                index_buckets=index_buckets,
            )

    with store.change() as change:
        change.create_tables(WAREHOUSE_TABLES)
    return for_each_batch(raw, store, FACT_TABLE, process_batch, interval)
