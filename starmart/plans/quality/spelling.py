"""Label spelling checks: variants that normalization merges, and misspellings that need fuzzy matching."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.labels import clean_label
from starmart.operators.components import connected_components
from starmart.operators.joins import lookup
from starmart.plans.warehouse.staging import clean_labels, with_staged_names
from starmart.schema import BRANCH, LABEL_MAX_LENGTHS, RAW_LABEL_COLUMNS
from starmart.sources.scratch import Scratch, materialize


def find_spelling_variants(raw_df: DataFrame) -> DataFrame:
    """Return each raw label spelling with its row count, its cleaned value and that value's number of variants."""
    values_df = raw_df.unpivot(
        [], RAW_LABEL_COLUMNS, "column_name", "raw_value"
    ).dropna()
    value_counts_df = values_df.groupBy("column_name", "raw_value").agg(
        F.count("*").alias("row_count")
    )
    variants_df = materialize(
        value_counts_df.withColumn("clean_value", clean_label(F.col("raw_value")))
    )
    label_keys = ["column_name", "clean_value"]
    variant_counts_df = variants_df.groupBy(label_keys).agg(
        F.count("*").alias("spellings")
    )
    joined_df = lookup(
        variants_df, (variant_counts_df, label_keys), spread_by="raw_value"
    )
    return joined_df.select(
        "column_name", "raw_value", "clean_value", "row_count", "spellings"
    )


def _single_edit_patterns(name: Column) -> Column:
    """Return the patterns formed by replacing one character of ``name`` with a wildcard, or by inserting one.

    Two distinct names share a pattern if and only if they differ by a single insertion, deletion or substitution.
    """

    def encode_pattern(position: Column, remaining_chars: Column) -> Column:
        return F.concat_ws(":", position, remaining_chars)

    positions = F.sequence(F.lit(0), F.length(name))
    substitutions = F.transform(
        positions,
        lambda pos: encode_pattern(pos, F.overlay(name, F.lit(""), pos + 1, 1)),
    )
    return F.array_union(
        substitutions, F.transform(positions, lambda pos: encode_pattern(pos, name))
    )


def cluster_raw_branch_names(raw_df: DataFrame) -> DataFrame:
    """Cluster the cleaned branch names in the raw table, weighted by row count."""
    scratch = Scratch(raw_df.sparkSession)
    raw_counts_df = with_staged_names(raw_df).groupBy(*BRANCH.key).count()
    branches_df = (
        clean_labels(raw_counts_df)
        .groupBy(*BRANCH.key)
        .agg(F.sum("count").alias("row_count"))
    )
    return cluster_branch_names(scratch.keep(branches_df), scratch)


def cluster_branch_names(branches_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Cluster each city's branch names linked by chains of single-character edits; the most frequent is canonical.

    ``branches_df`` is a materialized table of distinct ``branch_name`` and ``city`` pairs with a ``row_count``. Blank
    and overlong labels are excluded. To avoid pairwise comparison, each name is linked to the first name in sort order
    that shares a pattern with it.
    """
    for label in BRANCH.key:
        branches_df = branches_df.filter(
            F.length(label).between(1, LABEL_MAX_LENGTHS[label])
        )

    patterns_df = branches_df.select(
        *BRANCH.key,
        F.explode(_single_edit_patterns(F.col("branch_name"))).alias("pattern")
    )
    pattern_groups_df = patterns_df.groupBy("city", "pattern").agg(
        F.min("branch_name").alias("hub"), F.count("*").alias("names")
    )
    shared_patterns_df = scratch.keep(pattern_groups_df.filter(F.col("names") > 1))
    edges_df = lookup(
        patterns_df, (shared_patterns_df, ["city", "pattern"]), spread_by="branch_name"
    ).select("city", "branch_name", "hub")
    components_df = connected_components(
        edges_df.toDF("scope", "a", "b"), scratch
    ).toDF("city", "branch_name", "cluster")
    members_df = scratch.keep(
        branches_df.join(components_df, list(BRANCH.key), "left").withColumn(
            "cluster", F.coalesce("cluster", "branch_name")
        )
    )

    clusters_df = members_df.groupBy("city", "cluster").agg(
        F.min(F.struct(-F.col("row_count"), "branch_name"))["branch_name"].alias(
            "canonical_name"
        ),
        F.count("*").alias("cluster_size"),
        F.sum("row_count").alias("cluster_rows"),
    )
    joined_df = lookup(
        members_df, (clusters_df, ["city", "cluster"]), spread_by="branch_name"
    )
    return joined_df.select(
        *BRANCH.key, "row_count", "canonical_name", "cluster_size", "cluster_rows"
    )
