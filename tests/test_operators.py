"""Check the operators against brute-force results, with size thresholds lowered to exercise large-table code paths."""

import itertools
import math
import random
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from starmart.operators.components import connected_components
from starmart.operators.dedup import keep_first, keep_last
from starmart.operators.joins import lookup, prefilter_by_batch_keys
from starmart.operators.neighbours import find_cosine_neighbours
from starmart.operators.pairs import find_pairs_within_gap
from starmart.operators.windows import (
    OrderedGroups,
    WindowFrame,
    RunningAggregate,
    row_number,
)
from tests.compare import assert_same_rows
from tests.rows import values


def test_dedup_preserves_whole_rows_and_treats_null_keys_as_equal(spark):
    data = [("a", 2, "x"), ("a", 1, None), (None, 4, "y"), (None, 3, "z")]
    df = spark.createDataFrame(data, "k string, n int, v string")
    deduplicated_df = keep_first(df, ["k"], "n", copies=F.count("*"))
    assert_same_rows(deduplicated_df.collect(), [("a", 1, None, 2), (None, 3, "z", 2)])
    assert_same_rows(
        keep_last(df, ["k"], "n").collect(), [("a", 2, "x"), (None, 4, "y")]
    )
    assert_same_rows(keep_first(df, [], "n").collect(), data)


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("piece_rows", [3, 10_000])
def test_running_aggregates_are_exact_regardless_of_group_splits(
    spark, scratch, keys, piece_rows
):
    rng = random.Random(1)
    amounts = [None, Decimal("0.0000000001"), Decimal("-7"), Decimal("123456789.5")]
    data = [
        (rng.choice(["hot", None, f"rare {n % 40}"]), n * 7 % 301, rng.choice(amounts))
        for n in range(43)
    ]
    data += [
        (rng.choice(["hot", None, f"rare {n % 40}"]), -n, rng.choice(amounts))
        for n in range(1, 260)
    ]
    df = scratch.keep(
        spark.createDataFrame(data, "key string, at int, amount decimal(28,10)")
    )
    amount = F.col("amount")
    result_df = OrderedGroups(df, keys, ["at"], min_piece_rows=piece_rows).scan(
        df,
        number=row_number(),
        so_far=RunningAggregate(F.sum, amount),
        highest_before=RunningAggregate(F.max, amount, WindowFrame.EARLIER),
        next_at=RunningAggregate(F.min, F.col("at"), WindowFrame.LATER),
        overall=RunningAggregate(F.sum, amount, WindowFrame.ALL),
    )

    def aggregate_amounts(function, group: list[tuple]):
        non_null_amounts = [amount for _, _, amount in group if amount is not None]
        return function(non_null_amounts) if non_null_amounts else None

    expected = []
    for row in data:
        group = sorted(
            (other for other in data if not keys or other[0] == row[0]),
            key=lambda other: other[1],
        )
        row_num = group.index(row) + 1
        next_at = group[row_num][1] if row_num < len(group) else None
        running_sum = aggregate_amounts(sum, group[:row_num])
        preceding_max = aggregate_amounts(max, group[: row_num - 1])
        expected.append(
            (
                *row,
                row_num,
                running_sum,
                preceding_max,
                next_at,
                aggregate_amounts(sum, group),
            )
        )
    assert_same_rows(result_df.collect(), expected)


def largest_task_share(df) -> float:
    partition_sizes = values(
        df.groupBy(F.spark_partition_id()).agg(F.count("marker").alias("size")), "size"
    )
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed(spark, settings):
    settings({"spark.sql.shuffle.partitions": 16, "spark.sql.adaptive.enabled": False})
    return spark.range(60_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )


def test_skewed_group_is_sorted_across_multiple_tasks(skewed):
    numbered_df = OrderedGroups(skewed, ["key"], ["id"], min_piece_rows=100).scan(
        skewed, marker=row_number()
    )
    assert largest_task_share(numbered_df) < 0.15


def test_skewed_key_is_joined_across_multiple_tasks(spark, skewed, no_broadcasts):
    lookup_df = spark.range(60_000).selectExpr("id AS key", "-id AS marker")
    assert (
        largest_task_share(lookup(skewed, (lookup_df, ["key"]), spread_by="id")) < 0.15
    )


@pytest.mark.parametrize("threshold", [-1, 2**63 - 1])
def test_lookup_returns_same_rows_for_broadcast_and_salted_joins(
    spark, settings, threshold
):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    df = spark.createDataFrame(
        [(1, "a"), (2, "a"), (3, None), (4, "b")], "id int, key string"
    )
    lookup_spec = spark.createDataFrame(
        [("a", "A"), (None, "nothing"), ("c", "C")], "key string, value string"
    ), ["key"]
    assert values(lookup(df, lookup_spec, spread_by="id"), "id", "value") == [
        (1, "A"),
        (2, "A"),
    ]
    left_joined_df = lookup(df, lookup_spec, spread_by="id", how="left", null_safe=True)
    assert values(left_joined_df, "id", "value") == [
        (1, "A"),
        (2, "A"),
        (3, "nothing"),
        (4, None),
    ]


def test_large_table_is_prefiltered_only_for_small_batches(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": 1_000})
    assert values(
        prefilter_by_batch_keys(spark.range(5_000), spark.range(3), "id"), "id"
    ) == [0, 1, 2]
    assert (
        prefilter_by_batch_keys(spark.range(5_000), spark.range(4_000), "id").count()
        == 5_000
    )


@pytest.mark.parametrize("crowded_slot_rows", [2, 500])
def test_find_pairs_within_gap_returns_each_pair_once(
    spark, scratch, crowded_slot_rows
):
    rng = random.Random(2)
    data = [
        (row_id, rng.choice(["a", "b", None]), rng.randrange(-30, 30))
        for row_id in range(90)
    ]
    df = spark.createDataFrame(data, "id int, key string, at long")
    pairs_df = find_pairs_within_gap(
        df, ["key"], "at", 5, "id", scratch, crowded_slot_rows
    ).select("earlier.id", "later.id")
    ordered_rows = sorted((at, row_id, key) for row_id, key, at in data if key)
    expected = [
        (a[1], b[1])
        for a, b in itertools.combinations(ordered_rows, 2)
        if a[2] == b[2] and b[0] - a[0] <= 5
    ]
    assert_same_rows(pairs_df.collect(), expected)


@pytest.mark.parametrize("edges_per_task", [10, 1_000])
def test_connected_components_span_long_chains_and_stay_within_scope(
    spark, scratch, edges_per_task
):
    chain_edges = [("x", node, node + 1) for node in range(80)]
    star_edges = [("x", 100, leaf) for leaf in range(101, 130)]
    other_scope_edges = [("y", 0, 100), ("y", 7, 8), ("y", 8, 7)]
    edges_df = spark.createDataFrame(
        [*chain_edges, *star_edges, *other_scope_edges], "scope string, a int, b int"
    )
    by_component = connected_components(edges_df, scratch, edges_per_task).groupBy(
        "scope", "component"
    )
    components = values(
        by_component.agg(F.sort_array(F.collect_list("node")).alias("nodes")),
        "scope",
        "nodes",
    )
    assert components == [
        ("x", list(range(81))),
        ("x", list(range(100, 130))),
        ("y", [0, 100]),
        ("y", [7, 8]),
    ]


@pytest.mark.parametrize("block_vectors", [8, 1_024])
def test_cosine_neighbours_match_brute_force(spark, scratch, block_vectors):
    rng = random.Random(3)
    features = [1, 2, 3, 4, 65, 66, 130]
    vectors = {
        n: {key: rng.randint(1, 9) for key in rng.sample(features, rng.randint(1, 4))}
        for n in range(70)
    }
    vectors.update({n: {1: n, 2: 2 * n} for n in range(70, 105)})
    vectors[200] = {999: 1}

    def cosine_similarity(a: dict, b: dict) -> float:
        return (
            sum(a[feature] * b.get(feature, 0) for feature in a)
            / math.hypot(*a.values())
            / math.hypot(*b.values())
        )

    expected = []
    for vector_id, vector in vectors.items():
        scores = {
            other_id: cosine_similarity(vector, other)
            for other_id, other in vectors.items()
            if other_id != vector_id
        }
        nearest_ids = sorted(
            filter(scores.get, scores),
            key=lambda other_id: (-round(scores[other_id], 9), other_id),
        )[:3]
        expected += [
            (vector_id, rank, other_id, scores[other_id])
            for rank, other_id in enumerate(nearest_ids, 1)
        ]
    entries = [
        (vector_id, *entry)
        for vector_id, vector in vectors.items()
        for entry in vector.items()
    ]
    df = spark.createDataFrame(
        pd.DataFrame(entries, columns=["id", "feature", "weight"])
    )
    assert_same_rows(
        find_cosine_neighbours(df, 3, scratch, block_vectors).collect(), expected
    )
