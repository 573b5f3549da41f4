"""Tests for physical plan properties that cannot be verified from query results."""

import random
import re
from collections import defaultdict

import pytest

from starmart.catalog import QUERIES
from starmart.operators import ranges, windows
from starmart.plans.warehouse.facts import load_warehouse
from starmart.plans.warehouse.staging import Incoming
from starmart.schema import FACT_TABLE, RAW_TABLE
from starmart.sources import scratch as scratch_module
from starmart.sources import store as store_module
from tests.rows import make_dataframe, make_raw_row, write_tables


@pytest.fixture
def plan(spark, small_tables, capsys):
    def explain_query(name: str) -> str:
        result_df = QUERIES[name](spark, small_tables)
        capsys.readouterr()
        result_df.explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    "name",
    [
        "sales_cube_by_segment",
        "payment_mix_by_month",
        "branch_trading_gaps",
        "branch_peak_hour",
        "csv_header_drift",
    ]
    + [
        "suspected_double_charges",
        "invoice_reassembly",
        "check_foreign_keys",
        "csv_file_report",
    ],
)
def test_plan_has_no_python_udfs_or_cartesian_joins(plan, name):
    assert not re.search(
        "Python|InPandas|InArrow|CartesianProduct|NestedLoop", plan(name)
    )


def test_reports_prune_unused_fact_columns(plan):
    assert "ReadSchema: struct<branch_id:bigint,total:decimal(28,10)>" in plan(
        "sales_per_branch"
    )
    assert "ReadSchema: struct<payment_id:bigint>" in plan("payment_popularity")


def test_filters_are_pushed_down_to_scan(plan):
    assert "GreaterThan(total," in plan("invoice_revenue_ranking")


@pytest.mark.parametrize("name", ["invoice_keep_first", "invoice_reassembly"])
def test_deduplication_uses_partial_aggregation_and_one_shuffle(plan, name):
    plan_text = plan(name)
    assert (
        "partial_min_by" in plan_text
        and len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE)) == 1
    )


def test_dimension_joins_respect_broadcast_threshold(plan, settings):
    assert "SortMergeJoin" not in plan("weekday_time_bucket_sales")
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert "Broadcast" not in plan("weekday_time_bucket_sales")


@pytest.fixture
def writes(monkeypatch) -> dict[str, list[str]]:
    """Capture the physical plan of every write, keyed by table name (an empty string for scratch tables)."""
    plans = defaultdict(list)
    original_write = scratch_module.write_measured

    def capture_plan_and_write(df, path, *args):
        plans[path.rpartition("/")[2].rpartition("-")[0]].append(
            df._jdf.queryExecution().executedPlan().toString()
        )
        return original_write(df, path, *args)

    for module in (scratch_module, store_module):
        monkeypatch.setattr(module, "write_measured", capture_plan_and_write)
    return plans


def shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def is_shuffled(plan: str, scan_marker: str) -> bool:
    """Return whether the first plan node containing ``scan_marker`` has an exchange among its ancestors."""
    lines = plan.splitlines()
    scan_index, *_ = (index for index, line in enumerate(lines) if scan_marker in line)
    depth = len(lines[scan_index])
    for line in lines[scan_index::-1]:
        node = line.lstrip(" :+-")
        if len(line) - len(node) < depth:
            depth = len(line) - len(node)
            if "Exchange" in node.split()[0]:
                return True
    return False


@pytest.mark.parametrize("name", ["files_to_dashboard", "new_files_to_warehouse"])
def test_nightly_fact_load_uses_one_shuffle(
    spark, small_tables, writes, monkeypatch, name
):
    monkeypatch.setattr(ranges, "MIN_RANGE_ROWS", 10)
    QUERIES[name](spark, small_tables)
    (fact_plan,) = writes[FACT_TABLE]
    assert shuffles(fact_plan) == 1 and "SortMergeJoin" not in fact_plan


def test_keep_first_range_partitions_without_lambdas_or_min_by(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(ranges, "MIN_RANGE_ROWS", 10)
    settings({"spark.sql.shuffle.partitions": 20})
    df = spark.range(900).selectExpr(
        "id AS raw_id", "nullif(concat('A-', id % 300), 'A-7') AS invoice_id"
    )
    deduplicated_df = ranges.KeyRanges(df.select("invoice_id"), 900).keep_first(
        df, "raw_id"
    )
    assert not re.search(
        "lambdafunction|min_by",
        deduplicated_df._jdf.queryExecution().executedPlan().toString(),
    )

    rows = deduplicated_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert sorted(row.raw_id for row in rows) == list(range(300))
    partition_ids = [
        row.task for row in sorted(rows, key=lambda row: row.invoice_id or "")
    ]
    assert partition_ids == sorted(partition_ids) and len(set(partition_ids)) > 15


def test_staging_tables_are_joined_without_shuffle(spark, small_tables, plan, writes):
    assert "Exchange" not in plan("raw_to_staging")
    assert (
        sum(shuffles(write_plan) for plans in writes.values() for write_plan in plans)
        == 1
    )
    QUERIES["staging_to_warehouse"](spark, small_tables)
    assert shuffles(writes[FACT_TABLE][0]) == 1


def test_dimensions_are_broadcast_despite_many_invalid_labels(
    spark, store, settings, writes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": 10_000})
    invalid_rows = [
        make_raw_row(raw_id, branch=random.Random(raw_id).randbytes(200).hex())
        for raw_id in range(1, 500)
    ]
    load_warehouse(
        store,
        Incoming.from_raw(
            make_dataframe(spark, RAW_TABLE, [make_raw_row(0), *invalid_rows])
        ),
    )
    (fact_plan,) = writes[FACT_TABLE]
    assert (fact_plan.count("BroadcastHashJoin"), shuffles(fact_plan)) == (6, 1)


@pytest.mark.parametrize(
    "name, table",
    [
        ("stream_warehouse_load", FACT_TABLE),
        ("stream_corrected_line_sales", "live_line_invoices"),
    ],
)
def test_micro_batch_does_not_shuffle_existing_data(
    spark, small_tables, no_broadcasts, writes, name, table
):
    QUERIES[name](spark, small_tables, deliveries=2)
    last_batch_plan = writes[table][-1]
    assert (
        not is_shuffled(last_batch_plan, "Bucketed: true")
        and "sales_fact.parquet" not in last_batch_plan
    )


@pytest.mark.parametrize("name", ["fact_orphan_repair", "branch_member_merge"])
def test_foreign_keys_are_repaired_without_shuffle(spark, awkward_tables, writes, name):
    QUERIES[name](spark, awkward_tables)
    assert list(map(shuffles, writes[FACT_TABLE])) == [0]


def test_skewed_invoice_history_computes_initial_windows_once(
    spark, tmp_path, writes, monkeypatch
):
    monkeypatch.setattr(windows, "MIN_PIECE_ROWS", 2)
    location = write_tables(
        tmp_path,
        raw_sales_data=[
            make_raw_row(n, invoice_id="hot", quantity=n % 3) for n in range(90)
        ],
    )
    QUERIES["invoice_version_history"](spark, location)
    (scratch_plan,), (history_plan,) = writes[""], writes["invoice_history"]
    assert (
        scratch_plan.count("FileScan") == history_plan.count("FileScan") == 2
        and "previous" not in history_plan
    )
