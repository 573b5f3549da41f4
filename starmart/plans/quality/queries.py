"""Entry points that run the data quality checks on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.quality import constraints, invoices, profile, spelling
from starmart.plans.star import Star
from starmart.schema import PRIMARY_KEYS, RAW_TABLE
from starmart.sources.store import Store, read_table, create_working_copy


def check_primary_keys(spark: SparkSession, location: str) -> DataFrame:
    """Find null and duplicate keys in the warehouse tables and in the raw invoice ids that will become keys."""
    return constraints.find_key_violations(
        Store(spark, location).snapshot(), {**PRIMARY_KEYS, RAW_TABLE: "invoice_id"}
    )


def check_foreign_keys(spark: SparkSession, location: str) -> DataFrame:
    """Find foreign keys in the fact table that have no matching dimension member."""
    star = Star.at(spark, location)
    return constraints.find_orphan_keys(star.fact, star)


def check_text_widths(spark: SparkSession, location: str) -> DataFrame:
    """Find raw values that are too long for their warehouse columns."""
    return constraints.find_length_violations(read_table(spark, location, RAW_TABLE))


def unused_dimension_members(spark: SparkSession, location: str) -> DataFrame:
    """Find dimension members that no fact row references."""
    return constraints.find_unused_members(Star.at(spark, location))


def fact_rejected_rows(spark: SparkSession, location: str) -> DataFrame:
    """Quarantine the raw rows that the fact load drops, returning the reason and whether a complete copy exists."""
    store = create_working_copy(spark)
    invoices.quarantine_incomplete_rows(read_table(spark, location, RAW_TABLE), store)
    rejected_df = store.read(invoices.REJECTED_ROWS_TABLE)
    return rejected_df.select(
        "raw_id", "invoice_id", "reason", "reason_count", "has_complete_copy"
    )


def invoice_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Find invoices whose duplicate rows have conflicting values that deduplication would hide."""
    return invoices.find_conflicting_duplicates(read_table(spark, location, RAW_TABLE))


def invoice_amount_check(spark: SparkSession, location: str) -> DataFrame:
    """Find raw rows with inconsistent cost, tax or sales amounts."""
    return invoices.find_amount_mismatches(read_table(spark, location, RAW_TABLE))


def suspected_double_charges(spark: SparkSession, location: str) -> DataFrame:
    """Find sales that appear to have been charged twice under different invoice ids."""
    return invoices.find_double_charges(read_table(spark, location, RAW_TABLE))


def refund_matches(spark: SparkSession, location: str) -> DataFrame:
    """Match each refund to the latest eligible prior sale, flagging unmatched refunds for review."""
    return invoices.match_refunds(read_table(spark, location, RAW_TABLE))


def raw_column_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile the nulls, distinct values, blanks, lengths and ranges of every invoice column."""
    return profile.profile_columns(read_table(spark, location, RAW_TABLE))


def late_arrival_report(spark: SparkSession, location: str) -> DataFrame:
    """Report how long each branch's sales take to reach the raw table."""
    return profile.arrival_delays(read_table(spark, location, RAW_TABLE))


def raw_fact_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile raw invoices with the fact table by date."""
    return profile.reconcile(
        read_table(spark, location, RAW_TABLE), Star.at(spark, location)
    )


def product_price_drift(spark: SparkSession, location: str) -> DataFrame:
    """Compare monthly selling prices with the price stored in the product dimension."""
    return profile.price_drift(
        read_table(spark, location, RAW_TABLE), Star.at(spark, location)
    )


def label_spelling_variants(spark: SparkSession, location: str) -> DataFrame:
    """List the raw spellings that normalize to each label."""
    return spelling.find_spelling_variants(read_table(spark, location, RAW_TABLE))


def branch_spelling_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Cluster misspelled names that split a branch across dimension members, and pick a canonical spelling."""
    return spelling.cluster_raw_branch_names(read_table(spark, location, RAW_TABLE))
