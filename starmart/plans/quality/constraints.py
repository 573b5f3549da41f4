"""Validate primary key, foreign key and column length constraints, which Parquet doesn't enforce."""

import logging
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.labels import clean_label
from starmart.operators.joins import lookup, stack
from starmart.plans.star import DimensionStats, Star, per_dimension
from starmart.plans.warehouse.staging import has_overlong_label, with_staged_names
from starmart.schema import (
    DIMENSION_IDS,
    DIMENSIONS,
    FACT_TABLE,
    LABEL_MAX_LENGTHS,
    NATURAL_KEYS,
    PRIMARY_KEYS,
    RAW_INVOICE_ID_MAX_LENGTH,
    RAW_LABEL_COLUMNS,
    STAGED_NAMES,
    WAREHOUSE_MAX_LENGTHS,
    Dimension,
)
from starmart.sources.store import Snapshot

log = logging.getLogger(__name__)


class ConstraintViolationError(RuntimeError):
    """Raised when a load would leave a duplicate key, a null key or an orphaned foreign key in the warehouse."""


def find_key_violations(
    snapshot: Snapshot, key_columns: Mapping[str, str] = PRIMARY_KEYS
) -> DataFrame:
    """Return the null and duplicate values in each table's key column, with their row counts."""
    return _find_null_or_duplicate_keys(
        {table: snapshot.read(table).select(key) for table, key in key_columns.items()}
    )


def _find_null_or_duplicate_keys(keys_by_table: Mapping[str, DataFrame]) -> DataFrame:
    key_values = {
        table: df.select(df[0].cast("string").alias("key_value"))
        for table, df in keys_by_table.items()
    }
    key_counts = (
        stack(key_values)
        .groupBy("table_name", "key_value")
        .agg(F.count("*").alias("row_count"))
    )
    violation = F.when(F.isnull("key_value"), "null_key").when(
        F.col("row_count") > 1, "repeated_key"
    )
    invalid_keys = key_counts.withColumn("violation", violation).filter(
        F.isnotnull("violation")
    )
    return invalid_keys.select("table_name", "key_value", "violation", "row_count")


def with_known_ids(facts: DataFrame, star: Star) -> DataFrame:
    """Add ``known_<id>`` for each of the six foreign keys: the id if it exists in its dimension, otherwise null."""
    lookups = [
        (
            star.members(dimension).selectExpr(
                dimension.id, f"{dimension.id} AS known_{dimension.id}"
            ),
            [dimension.id],
        )
        for dimension in DIMENSIONS
    ]
    return lookup(facts, *lookups, spread_by="invoice_id", how="left")


def find_orphan_keys(facts: DataFrame, star: Star) -> DataFrame:
    """Return non-null foreign keys in ``facts`` with no matching dimension row. Checks all six keys in one scan."""
    orphan_ids = [
        F.when(F.isnull(f"known_{name}"), F.col(name)).alias(name)
        for name in DIMENSION_IDS
    ]
    checked = with_known_ids(facts, star).select("invoice_id", *orphan_ids)
    orphans = checked.dropna(how="all", subset=DIMENSION_IDS)
    return orphans.unpivot(
        "invoice_id", DIMENSION_IDS, "column_name", "missing_id"
    ).dropna(subset=["missing_id"])


def find_unused_members(star: Star) -> DataFrame:
    """Return dimension members that no fact references. These occur because loads also add members from dropped rows."""
    foreign_keys = star.fact.select(
        *[F.col(dimension.id).alias(dimension.table) for dimension in DIMENSIONS]
    )
    reference_counts = (
        foreign_keys.unpivot([], foreign_keys.columns, "table_name", "id")
        .groupBy("table_name", "id")
        .count()
    )
    # Avoid an anti join: Spark would push it down into all six dimensions and scan the fact table once for each.
    unused = (
        star.all_members()
        .join(reference_counts, ["table_name", "id"], "left")
        .filter(F.isnull("count"))
    )
    return unused.select("table_name", F.col("id").alias("member_id"))


def find_length_violations(raw: DataFrame) -> DataFrame:
    """Find raw values exceeding their column's maximum length. Invoice ids are checked as is, labels after cleaning."""

    def build_length_struct(column_name: str, text: Column, max_length: int) -> Column:
        length = F.length(text).alias("text_length")
        return F.struct(
            F.lit(column_name).alias("column_name"),
            length,
            F.lit(max_length).alias("max_length"),
        )

    staged_names = {
        label: STAGED_NAMES.get(label, label) for label in RAW_LABEL_COLUMNS
    }
    lengths = F.array(
        build_length_struct(
            "invoice_id", F.col("invoice_id"), RAW_INVOICE_ID_MAX_LENGTH
        ),
        *[
            build_length_struct(
                label, clean_label(F.col(name)), LABEL_MAX_LENGTHS[name]
            )
            for label, name in staged_names.items()
        ],
    )
    candidates = with_staged_names(raw).filter(
        (F.length("invoice_id") > RAW_INVOICE_ID_MAX_LENGTH) | has_overlong_label()
    )
    return candidates.select("raw_id", F.inline(lengths)).filter(
        F.col("text_length") > F.col("max_length")
    )


def validate_load(
    warehouse: Snapshot,
    new_facts: DataFrame,
    existing_ids: DataFrame,
    previous_stats: Mapping[Dimension, DimensionStats],
) -> None:
    """Raise ``ConstraintViolationError`` if a load's new dimension members or facts violate key constraints.

    ``existing_ids`` only needs the stored invoice ids that the new facts might duplicate. Orphaned foreign keys and
    duplicate natural keys from earlier loads are ignored. Length violations are only logged, since Parquet stores the
    text without truncation.
    """
    star = Star(warehouse.read)
    members = star.all_members()
    previous_max_id = per_dimension(
        {dimension: stats.last_id for dimension, stats in previous_stats.items()}
    )
    key_counts = members.groupBy("table_name", *NATURAL_KEYS).agg(
        F.count("*").alias("copies"), F.max("id").alias("id")
    )

    def find_overlong_rows(df: DataFrame) -> DataFrame:
        max_lengths = {
            name: WAREHOUSE_MAX_LENGTHS[name]
            for name in df.columns
            if name in WAREHOUSE_MAX_LENGTHS
        }
        return df.filter(
            " OR ".join(
                f"length({name}) > {max_length}"
                for name, max_length in max_lengths.items()
            )
        )

    keys_by_table = {
        dimension.table: star.members(dimension).select(dimension.id)
        for dimension in DIMENSIONS
    }
    keys_by_table[FACT_TABLE] = new_facts.select("invoice_id").union(
        existing_ids.select("invoice_id")
    )
    fatal_checks = {
        "null or repeated primary keys": _find_null_or_duplicate_keys(keys_by_table),
        "natural keys stored twice": key_counts.filter(
            (F.col("copies") > 1) & (F.col("id") > previous_max_id)
        ),
        "orphaned ids in new facts": find_orphan_keys(new_facts, star),
        "new facts with a null id": new_facts.filter(
            reduce(or_, map(F.isnull, DIMENSION_IDS))
        ),
    }
    checks = {
        **fatal_checks,
        "members with over-wide text": find_overlong_rows(members),
        "over-wide invoice ids": find_overlong_rows(new_facts),
    }
    violations = stack({name: df.select() for name, df in checks.items()}, "finding")
    counts = dict(violations.groupBy("finding").count().collect())
    summary = "; ".join(
        f"{count} {finding}" for finding, count in sorted(counts.items())
    )
    if fatal_checks.keys() & counts.keys():
        raise ConstraintViolationError(summary)
    if counts:
        log.warning(summary)
