"""Maintenance jobs that repair accumulated data quality issues. Each job commits its changes and audit log together."""

import logging
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup
from starmart.plans.quality.constraints import with_known_ids
from starmart.plans.quality.spelling import cluster_branch_names
from starmart.plans.star import Star
from starmart.schema import BRANCH, DIMENSIONS, FACT_TABLE, NATURAL_KEYS
from starmart.sources.scratch import Scratch
from starmart.sources.store import Change, Store

ORPHAN_REPAIRS_TABLE = "orphan_repairs"
BRANCH_MERGES_TABLE = "branch_merges"
BRANCH_MOVES_TABLE = "branch_moves"

log = logging.getLogger(__name__)


def _get_or_create_unknown_member_ids(change: Change) -> dict[str, int]:
    """Return the id of each dimension's unknown member (all-null natural key) by id column, inserting it if missing."""
    members_df = Star(change.read).all_members()
    is_unknown = ~reduce(or_, map(F.isnotnull, NATURAL_KEYS))
    id_stats = (
        members_df.groupBy("table_name")
        .agg(F.min(F.when(is_unknown, F.col("id"))), F.max("id"))
        .collect()
    )
    stats_by_table = {
        table: (unknown_id, max_id) for table, unknown_id, max_id in id_stats
    }
    unknown_ids = {}
    for dimension in DIMENSIONS:
        unknown_id, max_id = stats_by_table.get(dimension.table, (None, 0))
        if unknown_id is None:
            unknown_id = max_id + 1
            unknown_member_df = change.store.spark.range(
                unknown_id, unknown_id + 1, numPartitions=1
            ).toDF(dimension.id)
            empty_df = change.read(dimension.table).limit(0)
            change.append(
                dimension.table,
                empty_df.unionByName(unknown_member_df, allowMissingColumns=True),
            )
        unknown_ids[dimension.id] = unknown_id
    return unknown_ids


def adopt_orphans(store: Store) -> int:
    """Map null or orphaned fact foreign keys to each dimension's unknown member. Return the number of rows updated.

    Reports join on these keys, so each one silently drops a different set of orphaned facts. After the repair, those
    facts appear under a null label and all reports reconcile to the same total.
    """
    with store.change() as change:
        fact_df = with_known_ids(change.read(FACT_TABLE), Star(change.read))
        new_ids = {
            name: F.when(F.isnull(f"known_{name}"), unknown_id)
            for name, unknown_id in _get_or_create_unknown_member_ids(change).items()
        }
        row_count = _update_foreign_keys(change, fact_df, new_ids, ORPHAN_REPAIRS_TABLE)
    log.info("%s: %d rows now point to blank members", FACT_TABLE, row_count)
    return row_count


def _update_foreign_keys(
    change: Change, fact_df: DataFrame, new_ids: Mapping[str, Column], audit_table: str
) -> int:
    """Apply the non-null ``new_ids`` to the fact table in one pass without a shuffle. Return the updated row count.

    The ``invoice_id``, ``column_name``, ``old_id`` and ``new_id`` of every change are appended to ``audit_table``.
    """

    def build_audit_entry(name: str, new_id: Column) -> Column:
        fields = (
            F.lit(name).alias("column_name"),
            F.col(name).alias("old_id"),
            new_id.cast("long").alias("new_id"),
        )
        return F.when(new_id.isNotNull(), F.struct(*fields))

    columns = change.schema(FACT_TABLE).names
    is_changed = F.size("changes") > 0
    fact_df = fact_df.withColumn(
        "changes",
        F.array_compact(F.array(*map(build_audit_entry, new_ids, new_ids.values()))),
    )
    if fact_df.filter(is_changed).isEmpty():
        fact_df = fact_df.limit(0)
    else:
        updated_df = fact_df.withColumns(
            {name: F.coalesce(new_id, name) for name, new_id in new_ids.items()}
        )
        fact_df = change.replace(
            FACT_TABLE, updated_df.select(*columns, "changes")
        ).rows
        change.keep_columns(FACT_TABLE, columns)
    change.append(audit_table, fact_df.select("invoice_id", F.inline("changes")))
    return fact_df.filter(is_changed).count()


def merge_misspelt_branches(store: Store, max_share: float = 0.1) -> int:
    """Reassign facts from misspelt branch members to the canonical member. Return the number of rows updated.

    ``branch_merges`` is overwritten with the merge candidates and their ``status``. A candidate is a member that has
    facts and whose name resembles a more frequent one in the same city. It is ``merged`` unless the names differ by a
    number or standalone letter, which suggests separate branches (``other_number``), its fact count exceeds
    ``max_share`` of the canonical member's (``too_large``), or its edit distance is above 1 and it could belong to a
    ``too_large`` candidate instead (``ambiguous``). The old id of every reassigned invoice is appended to
    ``branch_moves``. Members left without facts are retained so that their ids are never reused.
    """
    with store.change() as change, Scratch(store.spark, "merges") as scratch:
        fact_df = change.read(FACT_TABLE)
        fact_counts_df = fact_df.groupBy(BRANCH.id).agg(F.count("*").alias("facts"))
        members_df = scratch.keep(
            change.read(BRANCH.table)
            .join(fact_counts_df, BRANCH.id, "left")
            .fillna({"facts": 0})
        )
        candidates_df = change.replace(
            BRANCH_MERGES_TABLE, _find_merge_candidates(members_df, max_share, scratch)
        ).rows
        id_mapping_df = candidates_df.filter(F.col("status") == "merged").select(
            BRANCH.id, "main_id"
        )
        mapped_df = lookup(
            fact_df, (id_mapping_df, [BRANCH.id]), spread_by="invoice_id", how="left"
        )
        row_count = _update_foreign_keys(
            change, mapped_df, {BRANCH.id: F.col("main_id")}, BRANCH_MOVES_TABLE
        )
    log.info("%s: moved %d rows away from misspelt branches", FACT_TABLE, row_count)
    return row_count


def _find_merge_candidates(
    members_df: DataFrame, max_share: float, scratch: Scratch
) -> DataFrame:
    branch_name = F.col("branch_name")
    natural_key = list(BRANCH.key)
    branches_df = members_df.groupBy(natural_key).agg(
        F.sum("facts").alias("row_count"), F.min(BRANCH.id).alias("shop_id")
    )
    tokens = F.regexp_extract_all(branch_name, F.lit(r"\p{N}+|[\p{L}\p{M}]+"), 0)
    numbering = F.filter(tokens, lambda token: token.rlike(r"^(?:\p{N}+|.)$"))
    clustered_df = cluster_branch_names(branches_df, scratch).select(
        *natural_key, "canonical_name", numbering.alias("numbering")
    )
    clustered_df = scratch.keep(clustered_df.join(branches_df, natural_key))

    cluster_key = ["city", "canonical_name"]
    subcluster_key = [*cluster_key, "numbering"]
    most_frequent = F.min(
        F.struct(-F.col("row_count"), branch_name, "shop_id", "row_count")
    )
    group_keys = {"of_cluster": cluster_key, "of_number": subcluster_key}
    canonical_lookups = [
        (clustered_df.groupBy(key).agg(most_frequent.alias(alias)), key)
        for alias, key in group_keys.items()
    ]
    subcluster_canonical = F.col("of_number")
    is_large = (branch_name != subcluster_canonical["branch_name"]) & (
        F.col("row_count") > max_share * subcluster_canonical["row_count"]
    )
    enriched_df = scratch.keep(
        lookup(clustered_df, *canonical_lookups, spread_by="shop_id").withColumn(
            "is_large", is_large
        )
    )
    conflict_flags_df = enriched_df.groupBy(subcluster_key).agg(
        F.bool_or("is_large").alias("is_contested")
    )
    candidates_df = lookup(
        members_df.filter(F.col("facts") > 0).join(enriched_df, natural_key),
        (conflict_flags_df, subcluster_key),
        spread_by=BRANCH.id,
    )

    is_subcluster_canonical = F.col(BRANCH.id) == subcluster_canonical["shop_id"]
    merge_target = F.when(is_subcluster_canonical, F.col("of_cluster")).otherwise(
        subcluster_canonical
    )
    status = (
        F.when(is_subcluster_canonical, "other_number")
        .when(F.col("is_large"), "too_large")
        .when(
            F.col("is_contested")
            & (F.levenshtein(branch_name, merge_target["branch_name"]) > 1),
            "ambiguous",
        )
        .otherwise("merged")
    )
    target_columns = merge_target["shop_id"].alias("main_id"), merge_target[
        "branch_name"
    ].alias("main_name")
    classified_df = candidates_df.select(
        BRANCH.id, *natural_key, *target_columns, "facts", status.alias("status")
    )
    return classified_df.filter(F.col(BRANCH.id) != F.col("main_id"))
