"""Segment branches into store formats using k-means on their product line shares."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.aggregates import collect_map
from starmart.functions.literals import numbers
from starmart.plans.reports.breakdowns import aggregate_by_branch_product
from starmart.plans.star import Star
from starmart.sources.scratch import Scratch
from starmart.sources.store import Store

SEGMENTS_TABLE = "branch_segments"
CENTROIDS_TABLE = "segment_centres"

_PROFILES_PER_TASK = 50_000
_MAX_ITERATIONS = 10_000
_MAX_RESTARTS = 20


def _build_branch_profiles(
    star: Star, min_invoices: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return product share vectors for branches with at least ``min_invoices``, and the sorted ids of all sold products."""
    counts = scratch.keep(
        aggregate_by_branch_product(star).select("branch_id", "product_id", "invoices")
    )
    product_ids = counts.agg(F.sort_array(F.collect_set("product_id")))
    branches = counts.groupBy("branch_id").agg(
        F.sum("invoices").alias("invoices"),
        collect_map("product_id", "invoices").alias("mix"),
    )
    product_counts = F.transform(
        "products",
        lambda product_id: F.coalesce(F.try_element_at("mix", product_id), F.lit(0)),
    )
    shares = F.transform(product_counts, lambda count: count / F.col("invoices"))
    eligible_branches = branches.filter(F.col("invoices") >= min_invoices).withColumn(
        "products", product_ids.scalar()
    )
    return (
        scratch.keep(
            eligible_branches.select("branch_id", "invoices", shares.alias("profile"))
        ),
        product_ids,
    )


def _fit_kmeans(training_data: DataFrame, num_segments: int) -> KMeansModel:
    """Run k-means to convergence, retrying with a new seed if any cluster is empty."""
    for seed in range(_MAX_RESTARTS):
        model = KMeans(
            k=num_segments,
            seed=seed,
            tol=1e-12,
            maxIter=_MAX_ITERATIONS,
            weightCol="count",
        ).fit(training_data)
        if len(model.clusterCenters()) == num_segments and all(
            model.summary.clusterSizes
        ):
            return model
    raise ArithmeticError(
        f"found no {num_segments} non-empty segments in {_MAX_RESTARTS} attempts"
    )


def _assign_segments(
    profiles: DataFrame, num_segments: int, scratch: Scratch
) -> DataFrame:
    """Add each profile's 1-based ``segment`` and its Euclidean distance to the segment's centroid."""
    distinct_profiles, num_profiles = scratch.keep_counted(
        profiles.groupBy("profile").count()
    )
    if num_profiles <= num_segments:
        centroids = numbers(
            [row.profile for row in distinct_profiles.collect()] or [[]]
        )
        assigned = profiles.withColumn("centre", F.col("profile"))
    else:
        features = {"features": array_to_vector("profile")}
        # K-means initialization samples per partition, so reproducibility needs deterministic partitioning and order.
        num_partitions = math.ceil(num_profiles / _PROFILES_PER_TASK)
        repartitioned = distinct_profiles.repartition(
            num_partitions, "profile"
        ).sortWithinPartitions("profile")
        model = _fit_kmeans(repartitioned.withColumns(features), num_segments)
        centroids = numbers(model.clusterCenters())
        assigned = model.transform(profiles.withColumns(features)).withColumn(
            "centre", F.get(centroids, "prediction")
        )

    squared_diffs = F.zip_with(
        "profile", "centre", lambda share, centroid_share: (share - centroid_share) ** 2
    )
    return assigned.select(
        *profiles.columns,
        F.array_position(F.sort_array(centroids), F.col("centre"))
        .cast("int")
        .alias("segment"),
        F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)).alias(
            "centre_distance"
        ),
    )


def segment_branches(
    star: Star, store: Store, num_segments: int = 5, min_invoices: int = 20
) -> None:
    """Cluster branches with at least ``min_invoices`` and overwrite ``branch_segments`` and ``segment_centres``."""
    with store.change() as change, Scratch(store.spark, "segments") as scratch:
        profiles, product_ids = _build_branch_profiles(star, min_invoices, scratch)
        assigned = _assign_segments(profiles, num_segments, scratch)
        change.replace(SEGMENTS_TABLE, assigned.drop("profile"))
        product_mixes = assigned.withColumn(
            "mix", F.map_from_arrays(product_ids.scalar(), "profile")
        )
        shares = product_mixes.select(
            "segment", F.explode("mix").alias("product_id", "share")
        )
        centroids = shares.groupBy("segment", "product_id").agg(
            F.avg("share").alias("share")
        )
        change.replace(CENTROIDS_TABLE, centroids)
