"""Connected components of a graph partitioned into independent scopes, such as the branch names of each city."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup
from starmart.sources.scratch import Scratch

EDGES_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, scratch: Scratch, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given edges ``(scope, a, b)``, return each ``node`` with its ``scope`` and its ``component``'s representative.

    While any scope has too many edges for one task, the whole graph is contracted with joins: every node merges into
    the minimum of itself and its neighbours under a new random ordering. Each iteration removes a constant fraction of
    the nodes, even on a long chain (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). The
    remaining graph is solved with union-find per scope.
    """
    merge_maps = []
    edges, edge_count = scratch.keep_counted(
        edges.where(F.col("a") != F.col("b")).select("scope", "a", "b").distinct()
    )
    while (
        edge_count > edges_per_task
        and _count_largest_scope_edges(edges) > edges_per_task
    ):
        merge_maps.append(
            scratch.keep(_choose_merge_targets(edges, seed=len(merge_maps)))
        )
        edges, edge_count = scratch.keep_counted(_contract_edges(edges, merge_maps[-1]))

    schema = edges.select(
        "scope", F.col("a").alias("node"), F.col("b").alias("component")
    ).schema
    labels = edges.groupBy("scope").applyInPandas(_union_find, schema)
    for merge_map in reversed(merge_maps):
        target_labels = scratch.keep(labels.withColumnRenamed("node", "target"))
        joined = lookup(
            merge_map,
            (target_labels, ["scope", "target"]),
            spread_by="node",
            how="left",
        )
        labels = joined.select(
            "scope", "node", F.coalesce("component", "target").alias("component")
        )
    return labels


def _count_largest_scope_edges(edges: DataFrame) -> int:
    return edges.groupBy("scope").count().agg(F.max("count")).first()[0]


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def rank_node(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )

    min_endpoint = F.least(rank_node("a"), rank_node("b")).alias("low")
    endpoints = edges.select(
        "scope", F.explode(F.array("a", "b")).alias("node"), min_endpoint
    )
    return endpoints.groupBy("scope", "node").agg(F.min("low")["node"].alias("target"))


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    target_lookups = [
        (merge_map.toDF("scope", endpoint, f"new_{endpoint}"), ["scope", endpoint])
        for endpoint in ("a", "b")
    ]
    remapped = lookup(edges, *target_lookups, spread_by=F.struct("a", "b")).where(
        F.col("new_a") != F.col("new_b")
    )
    endpoints = F.least("new_a", "new_b").alias("a"), F.greatest(
        "new_a", "new_b"
    ).alias("b")
    return remapped.select("scope", *endpoints).distinct()


def _union_find(edges: pd.DataFrame) -> pd.DataFrame:
    parent = {node: node for node in (*edges["a"], *edges["b"])}

    def find_root(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in zip(edges["a"], edges["b"]):
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return pd.DataFrame(
        {
            "scope": edges["scope"].iloc[0],
            "node": list(parent),
            "component": list(map(find_root, parent)),
        }
    )
