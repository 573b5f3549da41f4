from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from starmart.plans.ingest.load import FILE_LOG
from starmart.schema import FACT_TABLE, RAW_TABLE
from starmart.sources.landing import Landing
from starmart.sources.store import Change, Store
from starmart.streaming import activity, lateness, loads, revenue
from starmart.streaming.feed import RawFeed
from tests.rows import (
    HEADER,
    make_csv_line,
    make_dataframe,
    make_raw_row,
    values,
    write_files,
)


class CrashingStore(Store):
    """Store that fails just before or after committing rows to ``table``, forcing Spark to replay the micro-batch."""

    def __init__(self, store: Store, table: str, published: bool):
        super().__init__(store.spark, store.location)
        self.table, self.published = table, published

    def publish(self, txn: Change) -> None:
        should_crash = self.table in txn.updates and not txn.is_empty(self.table)
        if self.published or not should_crash:
            super().publish(txn)
        if should_crash:
            raise RuntimeError("crash made up for the test")


@pytest.fixture
def send(spark, tmp_path: Path):
    """Return a helper that adds any given rows to the feed and runs a job until all available input is processed."""
    feed = RawFeed(spark, str(tmp_path / "feed"))

    def run_job(job, store: Store, *rows: dict) -> None:
        if rows:
            feed.deliver(make_dataframe(spark, RAW_TABLE, list(rows)))
        job(feed.stream(), store).awaitTermination()

    return run_job


@pytest.mark.parametrize(
    "job, table, published, column, expected",
    [
        (
            revenue.track_branch_sales,
            revenue.BRANCH_SALES_TABLE,
            True,
            "invoices",
            [1, 2],
        ),
        (
            revenue.track_branch_sales,
            revenue.BRANCH_SALES_TABLE,
            False,
            "invoices",
            [1, 2],
        ),
        (
            revenue.track_line_sales,
            revenue.PRODUCT_LINE_SALES_TABLE,
            True,
            "invoices",
            [3],
        ),
        (lateness.route_late_rows, lateness.LATE_ROWS_TABLE, True, "raw_id", [2]),
        (
            loads.keep_warehouse_current,
            FACT_TABLE,
            True,
            "invoice_id",
            ["A-1", "A-2", "A-4"],
        ),
    ],
)
def test_batch_replay_after_crash_is_idempotent(
    store, send, job, table, published, column, expected
):
    with pytest.raises(StreamingQueryException, match="made up"):
        send(
            job,
            CrashingStore(store, table, published),
            make_raw_row(1),
            make_raw_row(2, sale_date=date(2024, 6, 1)),
        )
    send(job, store, make_raw_row(3, invoice_id="A-1"), make_raw_row(4))
    assert values(store.read(table), column) == expected


def test_latest_invoice_version_is_used_regardless_of_arrival_order(store, send):
    send(
        revenue.track_line_sales,
        store,
        make_raw_row(5, invoice_id="x"),
        make_raw_row(1, invoice_id="y", product_line="books"),
    )
    updates = make_raw_row(
        6, invoice_id="x", quantity=None, sales_amount=None
    ), make_raw_row(7, invoice_id="y", product_line=None)
    send(revenue.track_line_sales, store, *updates)
    send(
        revenue.track_line_sales,
        store,
        make_raw_row(2, invoice_id="x", product_line="stale"),
    )
    result_df = revenue.read_product_line_sales(store)
    assert values(result_df, *result_df.columns) == [
        (None, 1, 2, 21),
        ("Toys", 1, None, None),
    ]


def test_late_row_merges_two_sessions_after_compaction(store, send, monkeypatch):
    monkeypatch.setattr(activity, "_BATCHES_BETWEEN_COMPACTIONS", 1)
    send(
        activity.track_shop_activity,
        store,
        make_raw_row(1, sale_time="10:00:00"),
        make_raw_row(2, sale_time="11:00:00"),
    )
    assert values(activity.trading_sessions(store.snapshot()), "row_count") == [1, 1]
    late_rows = [
        make_raw_row(3, sale_time="10:30:00"),
        make_raw_row(4, sale_time="10:00:00"),
        make_raw_row(5, sale_time="11:30:01"),
    ]
    send(activity.track_shop_activity, store, *late_rows)
    assert values(activity.trading_sessions(store.snapshot()), "row_count") == [1, 4]
    assert len(store.snapshot().paths(activity.SHOP_SLOTS_TABLE)) == 1


def test_running_watcher_loads_new_files_and_logs_rejected_files(
    spark, store, tmp_path
):
    landing_dir = write_files(
        tmp_path / "landing",
        dict.fromkeys(["a.csv", "_a.csv"], [HEADER, make_csv_line()]),
    )
    query = loads.watch_landing(Landing(spark, landing_dir), store, interval="1 second")
    try:
        query.processAllAvailable()
        write_files(
            tmp_path / "landing",
            dict.fromkeys(
                ["_upload", "_next"], [HEADER, make_csv_line(quantity="two")]
            ),
        )
        Path(landing_dir, "_next").rename(Path(landing_dir, "2:30.csv"))
        Path(landing_dir, "_upload").rename(Path(landing_dir, "b.csv"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(store.read(RAW_TABLE), "file_path") == ["_a.csv", "a.csv"]
    expected_statuses = [
        ("2:30.csv", "rejected"),
        ("_a.csv", "loaded"),
        ("a.csv", "loaded"),
        ("b.csv", "rejected"),
    ]
    assert values(store.read(FILE_LOG), "file_path", "status") == expected_statuses
