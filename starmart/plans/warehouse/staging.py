"""Staging layer: clean labels, derive date and time attributes, and split raw rows into one narrow table per subject.

Every staging table includes both ``raw_id`` and ``invoice_id``. Invoice ids are not unique, so joining the seven tables
on them would fan out an invoice with k rows into k^7 rows. Joining on ``raw_id`` reconstructs each row exactly.
"""

import logging
from collections.abc import Collection, Iterable
from contextlib import nullcontext
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import date_attributes, is_valid_time, time_attributes
from starmart.functions.labels import clean_label, exceeds_max_length
from starmart.operators.joins import prefilter_by_batch_keys
from starmart.schema import (
    INVOICE_COLUMNS,
    LABEL_MAX_LENGTHS,
    RAW_TABLE,
    STAGED_NAMES,
    STAGED_SALES_TABLE,
    STAGING_TABLES,
    TIME,
)
from starmart.session import run_concurrently
from starmart.sources.buckets import Buckets
from starmart.sources.scratch import Scratch
from starmart.sources.store import Snapshot, Store

log = logging.getLogger(__name__)


def with_staged_names(raw_df: DataFrame) -> DataFrame:
    """Rename raw columns to their warehouse names, leaving the values unchanged."""
    return raw_df.withColumnsRenamed(STAGED_NAMES)


def clean_labels(df: DataFrame) -> DataFrame:
    """Clean any of the six label columns present in ``df``. Jobs call this late to process as few rows as possible."""
    return df.withColumns(
        {
            name: clean_label(F.col(name))
            for name in df.columns
            if name in LABEL_MAX_LENGTHS
        }
    )


def with_date_time_attributes(df: DataFrame) -> DataFrame:
    """Derive calendar attributes from ``full_date`` and time attributes from ``sale_time``, where present."""
    for name, derive_attributes in (
        ("full_date", date_attributes),
        ("sale_time", time_attributes),
    ):
        if name in df.columns:
            df = df.withColumns(derive_attributes(F.col(name)))
    return df


def has_overlong_label(
    columns: Iterable[str] = LABEL_MAX_LENGTHS, is_clean: bool = False
) -> Column:
    """Return whether any label in ``columns`` exceeds its dimension's maximum length after cleaning."""
    max_lengths = [
        (name, LABEL_MAX_LENGTHS[name]) for name in columns if name in LABEL_MAX_LENGTHS
    ]
    conditions = [
        F.length(name) > limit if is_clean else exceeds_max_length(F.col(name), limit)
        for name, limit in max_lengths
    ]
    return reduce(or_, conditions, F.lit(False)).eqNullSafe(True)


def rejection_conditions() -> dict[str, Column]:
    """Return the conditions on staged columns that exclude a row from the fact table, by reason in reporting order."""
    return {
        "null_invoice_id": F.isnull("invoice_id"),
        "null_branch": F.isnull("branch_name"),
        "null_city": F.isnull("city"),
        "null_customer_type": F.isnull("customer_type"),
        "null_product_line": F.isnull("product_line"),
        "null_sale_date": F.isnull("full_date"),
        "bad_sale_time": ~is_valid_time(F.col("sale_time")),
        "null_payment": F.isnull("payment_method"),
        "label_too_long": has_overlong_label(),
    }


def is_complete() -> Column:
    """Return whether a row with staged column names is valid as a fact. Gender, price and measures may be null."""
    return ~reduce(or_, rejection_conditions().values())


def build_staging_table(raw_df: DataFrame, table: str) -> DataFrame:
    """Build one staging table. Return ``raw_df`` unchanged if ``table`` is not one of the seven staging tables."""
    if table not in STAGING_TABLES:
        return raw_df
    columns = ["raw_id", "invoice_id", *STAGING_TABLES[table]]
    renamed_df = with_staged_names(raw_df)
    df = renamed_df.select(*[name for name in columns if name in renamed_df.columns])
    if table == TIME.staging_table:
        df = df.filter(is_valid_time(F.col("sale_time")))
    return with_date_time_attributes(clean_labels(df)).select(*columns)


@dataclass(frozen=True)
class StagingLoadResult:
    rows_extracted: int
    rows_written: dict[str, int]


def load_staging(
    source: Store,
    target: Store,
    tables: Collection[str] = STAGING_TABLES,
    new_only: bool = False,
    bucketed: bool = True,
) -> StagingLoadResult:
    """Overwrite the given staging tables in ``target`` (all by default) from the raw table in ``source``.

    With ``new_only``, if the tables share a ``raw_id`` high-water mark, the rows above it are appended instead. With
    ``bucketed``, a single shuffle gives all tables the same bucketing, so joining them needs no further shuffle.

    All loads read the same snapshot of the raw table and fail if the table or any file in the snapshot is missing.
    Missing staging tables are created, and all changes are committed atomically.
    """
    snapshot = source.snapshot()
    raw_df = snapshot.read(RAW_TABLE).select("raw_id", *INVOICE_COLUMNS)
    with target.change() as change, Scratch(source.spark, "staging") as scratch:
        change.create_tables(STAGING_TABLES)
        high_water_marks = {
            change.marks(table).get("staged_raw_id") for table in tables
        }
        last_staged_id = (
            high_water_marks.pop() if new_only and len(high_water_marks) == 1 else None
        )
        raw_df = rows_after(raw_df, last_staged_id)
        extracted_count = raw_df.count()
        buckets = (
            Buckets.fitting(raw_df, "raw_id", extracted_count) if bucketed else None
        )
        raw_df = scratch.keep(buckets.deal(raw_df)) if bucketed else raw_df
        write = change.replace if last_staged_id is None else change.append
        with buckets.scanned_apart(source.spark) if bucketed else nullcontext():
            write_results = run_concurrently(
                source.spark,
                lambda table: write(table, build_staging_table(raw_df, table), buckets),
                tables,
            )
        for table in tables:
            change.mark(
                table, staged_raw_id=snapshot.marks(RAW_TABLE).get("last_raw_id")
            )
    result = StagingLoadResult(
        extracted_count,
        {table: written.row_count for table, written in write_results.items()},
    )
    log.info("staged %d raw rows: %s", result.rows_extracted, result.rows_written)
    return result


def rows_after(raw_df: DataFrame, raw_id: int | None) -> DataFrame:
    """Return the rows with an id greater than ``raw_id``, or all rows if it is None."""
    return raw_df if raw_id is None else raw_df.filter(F.col("raw_id") > raw_id)


def join_slices(slices: Iterable[DataFrame], how: str) -> DataFrame:
    """Join column subsets of the same raw rows on ``raw_id``. Pass wide ones last, as each join copies earlier columns.

    The sort-merge hint is needed because the inputs compress so well that Spark would broadcast millions of rows.
    """
    return reduce(
        lambda left_df, right_df: left_df.join(right_df.hint("merge"), "raw_id", how),
        slices,
    )


def join_staging_tables(snapshot: Snapshot) -> DataFrame:
    """Join the seven staging tables into one row per raw row. Time columns are null for rows without a valid time."""
    base_df, *other_dfs = map(snapshot.read_bucketed, STAGING_TABLES)
    return join_slices([base_df, *(df.drop("invoice_id") for df in other_dfs)], "left")


@dataclass(frozen=True)
class Incoming:
    """Invoice rows to load into the warehouse, with staged column names, from one DataFrame or the staging tables."""

    source: DataFrame | Snapshot
    is_clean: bool = False

    @classmethod
    def from_raw(cls, raw_df: DataFrame) -> "Incoming":
        """Use raw rows directly, skipping the staging writes and joins. Label cleaning is deferred until needed."""
        return cls(with_staged_names(raw_df))

    @classmethod
    def from_staging(cls, store: Store) -> "Incoming":
        return cls(store.snapshot(), is_clean=True)

    @property
    def is_split(self) -> bool:
        return isinstance(self.source, Snapshot)

    @cached_property
    def rows(self) -> DataFrame:
        return join_staging_tables(self.source) if self.is_split else self.source

    @cached_property
    def _slices(self) -> dict[str, DataFrame]:
        return run_concurrently(
            self.source.store.spark, self.source.read_bucketed, STAGING_TABLES
        )

    def slice(self, staging_table: str) -> DataFrame:
        """Return the cheapest DataFrame to scan for the columns of ``staging_table``."""
        return self._slices[staging_table] if self.is_split else self.source

    def count(self) -> int:
        return (
            self.source.count(STAGED_SALES_TABLE)
            if self.is_split
            else self.source.count()
        )

    def clean(self, df: DataFrame) -> DataFrame:
        """Clean the labels of a DataFrame derived from this batch, unless they were already cleaned in staging."""
        return df if self.is_clean else clean_labels(df)

    def complete_rows(self) -> DataFrame:
        return self.rows.filter(is_complete())

    def narrow(self, existing_df: DataFrame) -> DataFrame:
        """Prefilter ``existing_df`` to this batch's invoice ids when doing so avoids shuffling the whole table."""
        return prefilter_by_batch_keys(
            existing_df, self.slice(STAGED_SALES_TABLE), "invoice_id"
        )
