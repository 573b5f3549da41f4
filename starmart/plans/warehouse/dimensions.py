"""Dimension loads: one member per natural key, with stable surrogate keys assigned in arrival order.

Incoming rows are first reduced to their distinct source keys (natural keys before cleaning, held in the ``spelling``
column), for all dimensions in one job. Only those are cleaned, validated and assigned surrogate keys. Rows later look
up their surrogate keys by source key, which avoids cleaning labels row by row.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import is_valid_time
from starmart.operators.dedup import keep_first
from starmart.operators.joins import lookup, null_safe_join, stack
from starmart.operators.sizing import fits_broadcast
from starmart.operators.windows import OrderedGroups, row_number
from starmart.plans.star import DimensionStats, Star, is_dimension_row, per_dimension
from starmart.plans.warehouse.staging import (
    Incoming,
    has_overlong_label,
    with_date_time_attributes,
)
from starmart.schema import DIMENSIONS, FACT_TABLE, Dimension
from starmart.session import run_concurrently
from starmart.sources.scratch import Scratch
from starmart.sources.store import Change, Store

# Natural keys rejected because a label exceeds its column width, with the raw row each one came from.
REJECTED_KEYS_TABLE = "over_wide_keys"

# Small enough for one task to number quickly, and larger than the number of seconds in a day.
_MEMBERS_PER_TASK = 100_000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DimensionLoadResult:
    before: DimensionStats
    added: int

    @property
    def rows_after(self) -> int:
        return self.before.rows + self.added


@dataclass(frozen=True)
class SurrogateKeyLookup:
    """Maps each incoming source key to its surrogate key, which is null if a label exceeds its column width."""

    table: DataFrame
    loads: Mapping[Dimension, DimensionLoadResult]
    too_wide: int
    scratch: Scratch

    def new_members(self, dimension: Dimension) -> DataFrame:
        first_occurrences = self.table.filter(
            is_dimension_row(dimension) & F.col("is_new")
        )
        members = first_occurrences.select(
            "*", *[f"member.{name}" for name in dimension.key]
        )
        return with_date_time_attributes(members).select(
            F.col("id").alias(dimension.id), *dimension.values
        )

    def ids(self, dimension: Dimension) -> tuple[DataFrame, Sequence[str]]:
        """Return the surrogate keys that facts may reference, by source key, as a (table, join keys) pair for ``lookup``.

        If the combined table is too large to broadcast, this dimension's rows are materialized separately so that the
        broadcast decision is based on their own size.
        """
        key_map = self.table.filter(is_dimension_row(dimension)).select(
            *[f"spelling.{name}" for name in dimension.key], "id"
        )
        valid_keys = key_map.dropna(
            subset=[*dimension.required_key, "id"]
        ).withColumnRenamed("id", dimension.id)
        return (
            valid_keys
            if fits_broadcast(self.table)
            else self.scratch.keep(valid_keys.hint("rebalance"))
        ), dimension.key

    def refused(self) -> DataFrame:
        return self.table.filter("too_wide").select(
            "table_name", "raw_id", F.to_json("member").alias("natural_key")
        )


def _get_first_occurrences(
    incoming: Incoming, dimensions: Sequence[Dimension], keys: list[str]
) -> DataFrame:
    """Return each source key (``spelling``) with its cleaned key (``member``) and its first row's id and attributes."""
    keys_by_table = {}
    for dimension in dimensions:
        rows = incoming.slice(dimension.staging_table).select(
            "raw_id", *dimension.key, *dimension.first_seen
        )
        rows = (
            rows.filter(is_valid_time(F.col("sale_time")))
            if "sale_time" in dimension.key
            else rows
        )
        first_seen = [
            F.min_by(name, "raw_id").alias(name) for name in dimension.first_seen
        ]
        # Aggregate before the union to keep the other dimensions' columns out of the grouping key.
        keys_by_table[dimension.table] = rows.groupBy(*dimension.key).agg(
            F.min("raw_id").alias("raw_id"), *first_seen
        )
    cleaned = incoming.clean(
        stack(keys_by_table).withColumn("spelling", F.struct(keys))
    )
    return cleaned.withColumns(
        {"member": F.struct(keys), "too_wide": has_overlong_label(keys, is_clean=True)}
    ).drop(*keys)


def assign_surrogate_keys(
    incoming: Incoming,
    dimensions: Sequence[Dimension],
    star: Star,
    scratch: Scratch,
    keep_members: bool = True,
) -> SurrogateKeyLookup:
    """Match each source key to an existing member, and assign new members sequential ids after the current maximum.

    If ``keep_members`` is false, existing members are ignored and every natural key gets a new surrogate key.
    """
    keys = [name for dimension in dimensions for name in dimension.key]
    dimension_stats = star.sizes(dimensions)
    # If an existing dimension has duplicate natural keys, use the lowest id.
    by_key = star.all_members(dimensions).groupBy(
        "table_name", F.struct(keys).alias("member")
    )
    existing_ids = by_key.agg(F.min("id").alias("id"))
    join_keys = ["table_name", "member"]
    needs_id = F.isnull("id") & ~F.col("too_wide")
    source_keys, counts = scratch.keep_measured(
        _get_first_occurrences(incoming, dimensions, keys).join(
            existing_ids.filter(F.lit(keep_members)), join_keys, "left"
        ),
        unseen=F.count_if(needs_id),
        too_wide=F.count_if("too_wide"),
    )

    added_counts = dict.fromkeys((dimension.table for dimension in dimensions), 0)
    key_map = source_keys.withColumn("is_new", F.lit(False))
    if counts["unseen"]:
        new_keys = (
            source_keys.filter(needs_id)
            .groupBy(join_keys)
            .agg(F.min("raw_id").alias("first_raw_id"))
        )
        by_arrival = OrderedGroups(
            new_keys,
            ["table_name"],
            ["first_raw_id"],
            counts["unseen"],
            _MEMBERS_PER_TASK,
        )
        max_id = per_dimension(
            {dimension: stats.last_id for dimension, stats in dimension_stats.items()}
        )
        numbered = source_keys.join(
            by_arrival.scan(new_keys, number=row_number()), join_keys, "left"
        ).withColumns(
            {
                "id": F.coalesce("id", max_id + F.col("number")),
                "is_new": F.equal_null("raw_id", "first_raw_id"),
            }
        )
        metrics = {
            dimension.table: F.count_if(is_dimension_row(dimension) & F.col("is_new"))
            for dimension in dimensions
        }
        key_map, added_counts = scratch.keep_measured(numbered, **metrics)
    load_results = {
        dim: DimensionLoadResult(dimension_stats[dim], added_counts[dim.table])
        for dim in dimensions
    }
    valid_id = F.when(~F.col("too_wide"), F.col("id"))
    return SurrogateKeyLookup(
        key_map.withColumn("id", valid_id), load_results, counts["too_wide"], scratch
    )


def _get_new_rejected_keys(key_lookup: SurrogateKeyLookup, change: Change) -> DataFrame:
    log.warning(
        "%d spellings have an over-wide label and make no member; see %s",
        key_lookup.too_wide,
        REJECTED_KEYS_TABLE,
    )
    rejects = key_lookup.refused()
    return (
        rejects.join(change.read(REJECTED_KEYS_TABLE), rejects.columns, "anti")
        if change.has(REJECTED_KEYS_TABLE)
        else rejects
    )


def extend_dimensions(
    store: Store,
    incoming: Incoming,
    scratch: Scratch,
    dimensions: Sequence[Dimension] = DIMENSIONS,
) -> SurrogateKeyLookup:
    """Append new natural keys to the dimensions in one commit. Dimensions with no new keys are left unchanged.

    Accepts any ``Dimension`` defined on staged columns, provided that dimensions loaded together share no columns.
    """
    with store.change() as change:
        for dimension in dimensions:
            change.create(dimension.table, dimension.schema)
        key_lookup = assign_surrogate_keys(
            incoming, dimensions, Star(change.read), scratch
        )
        changed_dimensions = [
            dimension for dimension in dimensions if key_lookup.loads[dimension].added
        ]
        inserts_by_table = {
            dimension.table: key_lookup.new_members(dimension)
            for dimension in changed_dimensions
        }
        if key_lookup.too_wide:
            inserts_by_table[REJECTED_KEYS_TABLE] = _get_new_rejected_keys(
                key_lookup, change
            )
        run_concurrently(
            store.spark,
            lambda table: change.append(table, inserts_by_table[table]),
            inserts_by_table,
        )
    for dimension, result in key_lookup.loads.items():
        log.info(
            "%s: added %d members, now %d",
            dimension.table,
            result.added,
            result.rows_after,
        )
    return key_lookup


def rebuild_dimension(store: Store, dimension: Dimension, incoming: Incoming) -> int:
    """Rebuild a dimension from ``incoming`` with new surrogate keys, and remap the fact table in the same commit.

    Facts whose old member has no match get a null foreign key, so none are orphaned. If the input yields no members,
    nothing changes. Returns the number of members written.
    """
    with store.change() as change, Scratch(store.spark, dimension.table) as scratch:
        old_members = change.read(dimension.table)
        fact = change.read(FACT_TABLE)
        key_lookup = assign_surrogate_keys(
            incoming, [dimension], Star(change.read), scratch, keep_members=False
        )
        member_count = key_lookup.loads[dimension].added
        if member_count:
            new_members = change.replace(
                dimension.table, key_lookup.new_members(dimension)
            ).rows
            new_ids = new_members.select(
                *dimension.key, F.col(dimension.id).alias("successor")
            )
            matched = null_safe_join(
                old_members.dropna(subset=dimension.required_key),
                new_ids,
                dimension.key,
            )
            id_mapping = scratch.keep(matched.select(dimension.id, "successor"))
            remapped = lookup(
                fact, (id_mapping, [dimension.id]), spread_by="invoice_id", how="left"
            )
            change.replace(
                FACT_TABLE,
                remapped.withColumn(dimension.id, F.col("successor")).select(
                    *fact.columns
                ),
            )
    log.info("%s: rebuilt with %d members", dimension.table, member_count)
    return member_count


def load_custom_dimension(
    store: Store,
    source: DataFrame,
    name: str,
    columns: Sequence[str],
    unique: Sequence[str] = (),
    order: str = "raw_id",
) -> int:
    """Overwrite table ``name`` with the given ``columns`` of ``source`` and a sequential ``member_id``.

    Ids start at 1 and follow the ``order`` column, which must be unique. If ``unique`` is given, rows are deduplicated
    on those columns (nulls compare equal), keeping the entire first row; otherwise every row becomes a member. An
    empty source leaves the table unchanged. Returns the number of members written.
    """
    rows = source.select(*dict.fromkeys([order, *columns, *unique]))
    with store.change() as change, Scratch(store.spark, name) as scratch:
        rows, row_count = (
            scratch.keep_counted(keep_first(rows, unique, order))
            if unique
            else (rows, rows.count())
        )
        numbered = OrderedGroups(rows, [], [order], row_count).scan(
            rows, member_id=row_number()
        )
        members = numbered.select("member_id", *columns)
        change.create(name, members.schema)
        if row_count:
            change.replace(name, members)
    log.info("%s: wrote %d members", name, row_count)
    return row_count
