"""Check every deterministic query against its SQL definition."""

import os

import pytest

from starmart.catalog import QUERIES
from starmart.definitions import has_sql_definition
from starmart.operators import ranges, windows
from tests.compare import assert_matches_definition
from tests.rows import write_tables

QUERIES_WITH_SQL = [name for name in QUERIES if has_sql_definition(name)]
# These queries use a different code path when a table is too large to broadcast or a group is too large for one task.
SIZE_DEPENDENT_QUERIES = [
    "source_to_raw",
    "csv_resent_files",
    "staging_to_warehouse",
    "warehouse_incremental_load",
    "load_custom_dim",
    "fact_load_audit",
    "invoice_version_history",
    "check_foreign_keys",
    "fact_rejected_rows",
    "invoice_conflicts",
    "refund_matches",
    "branch_spelling_clusters",
    "daily_sales_trend",
    "invoice_total_percentiles",
    "invoice_revenue_ranking",
    "stream_late_rows",
]
# These queries write tables or branch on the results of an earlier step, so empty input needs its own test.
MULTI_STEP_QUERIES = [
    "files_to_dashboard",
    "partner_folder_load",
    "nightly_new_only",
    "load_rollback",
    "dimension_full_refresh",
    "daily_summary_backfill",
    "raw_column_profile",
    "branch_mix_similarity",
    "invoice_revenue_ranking",
    "stream_daily_branch_sales",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, request, awkward_tables, name):
    sample = request.config.getoption("--sample")
    location = (
        os.path.join(request.getfixturevalue("samples"), sample)
        if sample
        else awkward_tables
    )
    assert_matches_definition(QUERIES[name](spark, location), name, location)


@pytest.mark.parametrize(
    "name", ["files_to_dashboard", "warehouse_incremental_load", "dashboard_refresh"]
)
def test_main_pipelines_match_sql_definition_on_sample_tables(
    spark, medium_tables, name
):
    assert_matches_definition(QUERIES[name](spark, medium_tables), name, medium_tables)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_table_code_paths_match_sql_definition(
    spark, awkward_tables, no_broadcasts, monkeypatch, name
):
    monkeypatch.setattr(windows, "MIN_PIECE_ROWS", 2)
    monkeypatch.setattr(ranges, "MIN_RANGE_ROWS", 2)
    assert_matches_definition(
        QUERIES[name](spark, awkward_tables), name, awkward_tables
    )


@pytest.mark.parametrize("name", MULTI_STEP_QUERIES)
def test_query_matches_sql_definition_on_empty_tables(spark, tmp_path, name):
    location = write_tables(tmp_path)
    assert_matches_definition(QUERIES[name](spark, location), name, location)
