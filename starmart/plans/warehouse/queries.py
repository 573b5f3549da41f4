"""Warehouse jobs that run on working copies of the tables at a given location."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.joins import stack
from starmart.plans.drills import stop_before_publishing, stop_before_writing
from starmart.plans.quality.constraints import validate_load
from starmart.plans.reports.dashboard import read_published_reports
from starmart.plans.star import Star, per_dimension
from starmart.plans.warehouse import (
    copies,
    corrections,
    dimensions,
    facts,
    nightly,
    rollback,
    staging,
    summary,
    upkeep,
)
from starmart.plans.warehouse.staging import Incoming
from starmart.schema import (
    BRANCH,
    CUSTOMER,
    DATE,
    FACT_TABLE,
    FACT_COLUMNS,
    CSV_FILES_TABLE,
    MEASURES,
    PAYMENT,
    PRODUCT,
    RAW_TABLE,
    STAGING_TABLES,
    TIME,
    WAREHOUSE_TABLES,
    Dimension,
)
from starmart.session import run_concurrently
from starmart.sources.landing import write_landing_files, unpacked
from starmart.sources.scratch import Scratch
from starmart.sources.store import Snapshot, Store, read_table, create_working_copy


def _read_incoming(spark: SparkSession, location: str) -> Incoming:
    return Incoming.from_raw(read_table(spark, location, RAW_TABLE))


def _flag_new_rows(before: Snapshot, after: Snapshot, table: str) -> DataFrame:
    existing_df, new_df = after.split(table, before)
    return existing_df.withColumn("is_new", F.lit(False)).unionByName(
        new_df.withColumn("is_new", F.lit(True))
    )


def _row_counts(
    spark: SparkSession, tables: Sequence[str], **versions: Snapshot
) -> DataFrame:
    """Count rows from the data files, returning one row per table and one column per version (0 for missing tables)."""
    dfs_by_version = {
        name: stack(
            {
                table: snapshot.read(table).select()
                for table in tables
                if snapshot.has(table)
            }
        )
        for name, snapshot in versions.items()
    }
    dfs_by_version["listed"] = spark.range(1).select(
        F.explode(F.lit(list(tables))).alias("table_name")
    )
    count_exprs = [
        F.count_if(F.col("version") == name).alias(name) for name in versions
    ]
    return stack(dfs_by_version, "version").groupBy("table_name").agg(*count_exprs)


def raw_to_staging(spark: SparkSession, location: str) -> DataFrame:
    """Write the seven staging tables and return them joined, with one row per raw row."""
    store = create_working_copy(spark)
    staging.load_staging(Store(spark, location), store)
    return staging.join_staging_tables(store.snapshot())


def _load_staging_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    store = create_working_copy(spark)
    staging.load_staging(Store(spark, location), store, [table], bucketed=False)
    return store.read(table)


def stg_branch(spark: SparkSession, location: str) -> DataFrame:
    """Return the cleaned branch name and city for each raw row."""
    return _load_staging_table(spark, location, "stg_branch")


def stg_customer(spark: SparkSession, location: str) -> DataFrame:
    """Return the cleaned customer type and gender for each raw row, along with its rating."""
    return _load_staging_table(spark, location, "stg_customer")


def stg_date(spark: SparkSession, location: str) -> DataFrame:
    """Return the sale date and calendar attributes for each raw row. Null dates are kept."""
    return _load_staging_table(spark, location, "stg_date")


def stg_time(spark: SparkSession, location: str) -> DataFrame:
    """Return the sale time and time attributes for each raw row. Rows without a valid time are dropped."""
    return _load_staging_table(spark, location, "stg_time")


def stg_payment(spark: SparkSession, location: str) -> DataFrame:
    """Return the cleaned payment method for each raw row."""
    return _load_staging_table(spark, location, "stg_payment")


def stg_product(spark: SparkSession, location: str) -> DataFrame:
    """Return the cleaned product line for each raw row, along with its unit price."""
    return _load_staging_table(spark, location, "stg_product")


def stg_sales(spark: SparkSession, location: str) -> DataFrame:
    """Return the unmodified quantity and amounts for each raw row."""
    return _load_staging_table(spark, location, "stg_sales")


def staging_to_warehouse(spark: SparkSession, location: str) -> DataFrame:
    """Stage the raw table, run and validate a full load of the star schema, and return the fact table."""
    store = create_working_copy(spark)
    staging.load_staging(Store(spark, location), store)
    facts.load_warehouse(store, Incoming.from_staging(store), verify=True)
    return store.read(FACT_TABLE)


def warehouse_incremental_load(spark: SparkSession, location: str) -> DataFrame:
    """Merge the raw table into the existing warehouse and return all fact rows, flagging inserts with ``is_new``."""
    store = create_working_copy(spark, location, WAREHOUSE_TABLES)
    before = store.snapshot()
    facts.load_warehouse(store, _read_incoming(spark, location))
    return _flag_new_rows(before, store.snapshot(), FACT_TABLE)


def files_to_dashboard(spark: SparkSession, location: str) -> DataFrame:
    """Run the full pipeline from empty tables and return the five reports as ``report``, ``label`` and ``measure``."""
    store = create_working_copy(spark)
    with unpacked(spark, location) as landing:
        nightly.run_nightly(landing, store, dashboard=store)
    return read_published_reports(store)


def new_files_to_warehouse(spark: SparkSession, location: str) -> DataFrame:
    """Run the nightly load on existing tables and return the before and after row counts of all fifteen tables."""
    store = create_working_copy(spark, location, [RAW_TABLE, *WAREHOUSE_TABLES])
    before = store.snapshot()
    with unpacked(spark, location) as landing:
        nightly.run_nightly(landing, store)
    tables = [RAW_TABLE, *STAGING_TABLES, *WAREHOUSE_TABLES]
    return _row_counts(spark, tables, rows_before=before, rows_after=store.snapshot())


def nightly_new_only(spark: SparkSession, location: str) -> DataFrame:
    """Run two incremental nightly loads, the second on only the last day's files. Return each fact with its ``run_no``."""
    store = create_working_copy(spark, location, [RAW_TABLE, *WAREHOUSE_TABLES])
    files_df = read_table(spark, location, CSV_FILES_TABLE)
    arrival_date = F.to_date("arrived_at")
    latest_date = F.lit(files_df.agg(F.max(arrival_date)).first()[0])
    facts_by_run = [store.read(FACT_TABLE)]
    with Scratch(spark, "landing") as landing_dir:
        for batch_df in (
            files_df.filter(arrival_date < latest_date),
            files_df.filter(arrival_date == latest_date),
        ):
            before = store.snapshot()
            nightly.run_nightly(
                write_landing_files(batch_df, landing_dir.location),
                store,
                new_only=True,
            )
            facts_by_run.append(store.snapshot().split(FACT_TABLE, before)[1])
    return stack(dict(enumerate(facts_by_run)), "run_no").select(
        *FACT_COLUMNS, "run_no"
    )


def load_rollback(
    spark: SparkSession,
    location: str,
    start: datetime = datetime(2024, 8, 1),
    end: datetime = datetime(2024, 8, 8),
) -> DataFrame:
    """Load the warehouse from raw, roll back the loads in ``[start, end)``, and return the facts with ``is_replaced``."""
    store = create_working_copy(spark, location, [RAW_TABLE, *WAREHOUSE_TABLES])
    facts.load_warehouse(store, _read_incoming(spark, location))
    rollback.roll_back_loads(store, start, end)
    withdrawn_facts_df = store.read(rollback.WITHDRAWN_FACTS_TABLE).select(
        "invoice_id", "is_replaced"
    )
    return (
        store.read(FACT_TABLE)
        .join(withdrawn_facts_df, "invoice_id", "left")
        .fillna({"is_replaced": False})
    )


def warehouse_load_restart(spark: SparkSession, location: str) -> DataFrame:
    """Interrupt a warehouse load during the dimension writes and again before the fact commit, then finish and rerun it.

    Returns each table's before and after row counts, its maximum id and the number of rows added by the rerun.
    """
    store = create_working_copy(spark, location, WAREHOUSE_TABLES)
    before = store.snapshot()
    job = partial(facts.load_warehouse, incoming=_read_incoming(spark, location))
    stop_before_writing(job, store, {DATE.table, TIME.table})
    stop_before_publishing(job, store, lambda change: FACT_TABLE in change.updates)
    job(store)
    before_rerun = store.snapshot()
    job(store)
    after = store.snapshot()

    existing_facts_df, new_facts_df = after.split(FACT_TABLE, before)
    validate_load(after, new_facts_df, existing_facts_df, Star(before.read).sizes())
    max_ids = {
        dimension: size.last_id for dimension, size in Star(after.read).sizes().items()
    }
    return _row_counts(
        spark,
        WAREHOUSE_TABLES,
        rows_before=before,
        finished=before_rerun,
        rows_after=after,
    ).select(
        "table_name",
        "rows_before",
        "rows_after",
        F.when(F.col("rows_after") > 0, per_dimension(max_ids)).alias("max_id"),
        (F.col("rows_after") - F.col("finished")).alias("added_by_rerun"),
    )


def fact_load_audit(spark: SparkSession, location: str) -> DataFrame:
    """Return each nightly load's received, dropped, inserted and skipped row counts, and fact counts before and after."""
    return facts.audit_loads(
        read_table(spark, location, RAW_TABLE), read_table(spark, location, FACT_TABLE)
    )


def _run_dimension_load(
    spark: SparkSession, location: str, dimension: Dimension
) -> DataFrame:
    store = create_working_copy(spark, location, [dimension.table])
    before = store.snapshot()
    with Scratch(spark) as scratch:
        dimensions.extend_dimensions(
            store, _read_incoming(spark, location), scratch, [dimension]
        )
    return _flag_new_rows(before, store.snapshot(), dimension.table)


def load_branch_dim(spark: SparkSession, location: str) -> DataFrame:
    """Insert new branch and city pairs and return the branch dimension."""
    return _run_dimension_load(spark, location, BRANCH)


def load_customer_dim(spark: SparkSession, location: str) -> DataFrame:
    """Insert new customer type and gender pairs and return the customer dimension."""
    return _run_dimension_load(spark, location, CUSTOMER)


def load_product_dim(spark: SparkSession, location: str) -> DataFrame:
    """Insert new product lines with their first-seen unit price and return the product dimension."""
    return _run_dimension_load(spark, location, PRODUCT)


def load_date_dim(spark: SparkSession, location: str) -> DataFrame:
    """Insert new sale dates with their calendar attributes and return the date dimension."""
    return _run_dimension_load(spark, location, DATE)


def load_time_dim(spark: SparkSession, location: str) -> DataFrame:
    """Insert new times of day (at one-second grain) with their time buckets and return the time dimension."""
    return _run_dimension_load(spark, location, TIME)


def load_payment_dim(spark: SparkSession, location: str) -> DataFrame:
    """Insert new payment methods and return the payment dimension."""
    return _run_dimension_load(spark, location, PAYMENT)


def load_custom_dim(spark: SparkSession, location: str) -> DataFrame:
    """Load and return two custom dimensions: one of distinct price points and one with a member per receipt."""
    store = create_working_copy(spark)
    source_df = staging.clean_labels(
        staging.with_staged_names(read_table(spark, location, RAW_TABLE))
    )
    specs = {
        "price_point_dim": (
            ["product_line", "unit_price", "branch_name"],
            ["product_line", "unit_price"],
        ),
        "receipt_dim": (["invoice_id", "payment_method"], []),
    }
    run_concurrently(
        spark,
        lambda name: dimensions.load_custom_dimension(
            store, source_df, name, *specs[name]
        ),
        specs,
    )
    return stack({name: store.read(name) for name in specs}, "dim_name")


def dimension_full_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild the product dimension from raw, remap the fact foreign keys, and return each member with its fact count."""
    store = create_working_copy(spark, location, [PRODUCT.table, FACT_TABLE])
    dimensions.rebuild_dimension(store, PRODUCT, _read_incoming(spark, location))
    fact_counts_df = (
        store.read(FACT_TABLE).groupBy(PRODUCT.id).agg(F.count("*").alias("facts"))
    )
    return (
        store.read(PRODUCT.table)
        .join(fact_counts_df, PRODUCT.id, "left")
        .fillna({"facts": 0})
    )


def fact_upsert_corrections(spark: SparkSession, location: str) -> DataFrame:
    """Upsert the latest raw measures into the fact table and return every row marked inserted, updated or unchanged."""
    store = create_working_copy(spark, location, WAREHOUSE_TABLES)
    corrections.apply_corrections(store, _read_incoming(spark, location))
    measures_df = store.read(FACT_TABLE).select("invoice_id", *MEASURES)
    changes_df = store.read(corrections.FACT_CHANGES_TABLE)
    return measures_df.join(changes_df, "invoice_id", "left").fillna(
        {"change_kind": "unchanged"}
    )


def fact_customer_key_repair(spark: SparkSession, location: str) -> DataFrame:
    """Repair fact rows that reference the wrong customer segment and return their old and new keys."""
    store = create_working_copy(spark, location, [CUSTOMER.table, FACT_TABLE])
    corrections.repair_customer_keys(store, _read_incoming(spark, location))
    return store.read(corrections.KEY_REPAIRS_TABLE)


def fact_orphan_repair(spark: SparkSession, location: str) -> DataFrame:
    """Map null or orphaned fact foreign keys to each dimension's unknown member and return the repair log."""
    store = create_working_copy(spark, location, WAREHOUSE_TABLES)
    upkeep.adopt_orphans(store)
    return store.read(upkeep.ORPHAN_REPAIRS_TABLE)


def branch_member_merge(spark: SparkSession, location: str) -> DataFrame:
    """Reassign facts from misspelt branch members to the canonical member and return each candidate's merge status."""
    store = create_working_copy(spark, location, [BRANCH.table, FACT_TABLE])
    upkeep.merge_misspelt_branches(store)
    return store.read(upkeep.BRANCH_MERGES_TABLE)


def daily_summary_backfill(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate the existing facts by day, merge in new and late-arriving raw invoices, and return the summary."""
    store = create_working_copy(spark, location, [DATE.table, FACT_TABLE])
    summary.build_summary(store)
    summary.merge_into_summary(store, _read_incoming(spark, location))
    return store.read(summary.SUMMARY_TABLE)


def invoice_keep_first(spark: SparkSession, location: str) -> DataFrame:
    """Deduplicate invoices, returning the first raw row of each with its occurrence count."""
    return copies.deduplicate_invoices(read_table(spark, location, RAW_TABLE))


def invoice_reassembly(spark: SparkSession, location: str) -> DataFrame:
    """Reconstruct each invoice, taking each column group from the first raw row in which it is valid."""
    return copies.reassemble_invoices(read_table(spark, location, RAW_TABLE))


def invoice_version_history(spark: SparkSession, location: str) -> DataFrame:
    """Write and return each invoice's correction history as versions with validity periods."""
    store = create_working_copy(spark)
    copies.write_history(read_table(spark, location, RAW_TABLE), store)
    return store.read(copies.HISTORY_TABLE)


def raw_compaction(spark: SparkSession, location: str) -> DataFrame:
    """Rewrite the raw table without exact duplicates and return each retained row with its occurrence count."""
    compacted_df = copies.compact_raw(create_working_copy(spark, location, [RAW_TABLE]))
    return compacted_df.select(
        "raw_id", "load_id", "invoice_id", "copies", "last_raw_id"
    )
