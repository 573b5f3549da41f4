"""Tests that rows per task in the bucketed staging tables stay bounded as the raw table grows."""

import pytest
from pyspark.sql import functions as F

from starmart.plans.warehouse.staging import load_staging, join_staging_tables
from starmart.schema import STAGED_SALES_TABLE
from starmart.sources import buckets
from starmart.sources.store import Store
from tests.rows import make_raw_row, values, write_tables


@pytest.mark.parametrize("row_count", [300, 900])
def test_rows_per_task_stay_bounded_as_input_grows(
    spark, store, tmp_path, monkeypatch, row_count
):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 100, raising=False)
    source = write_tables(
        tmp_path / "source",
        raw_sales_data=[make_raw_row(raw_id) for raw_id in range(row_count)],
    )
    assert load_staging(Store(spark, source), store).rows_extracted == row_count

    joined_df = join_staging_tables(store.snapshot())
    write_task_id = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1)
    for rows_by_task in (
        joined_df.groupBy(F.spark_partition_id()),
        store.read(STAGED_SALES_TABLE).groupBy(write_task_id),
    ):
        assert max(values(rows_by_task.count(), "count")) < 140
    assert values(joined_df, "raw_id") == list(range(row_count))
