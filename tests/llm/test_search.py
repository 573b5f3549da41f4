import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm.kdtree import NO_SCORE, BestLists, KDTree
from starmart.llm.search import quantize, top_k
from tests.llm.corpus import with_conflicting_columns


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>")
    )


def brute_force_top_k(rows, queries, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in rows
            if i != query_id
        ]
        yield from (
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize("shard_rows", [10_000, 60, 4])
def test_top_k_matches_brute_force(spark, scratch, shard_rows):
    points = np.random.default_rng(0).integers(-3, 4, (120, 5)).tolist()
    points += [[3, 3, 3, 3, 3]] * 60 + [
        [0] * 5,
        [],
        [9, -9],
        [1, 1, 1, 1, 1, 1, 50],
        [2**55 + 1, 0, 0, 0, 1],
    ]
    rows = [*enumerate(points), (7, points[7])]
    queries = [*rows[:-1:9], *rows[-5:-1]]
    invalid_rows = [(900, None), (901, [1, None]), (None, [9] * 5)]
    input_dfs = make_vectors_df(spark, rows + invalid_rows), make_vectors_df(
        spark, queries + queries[:1] + invalid_rows
    )
    actual_df = top_k(*input_dfs, 7, scratch, shard_rows=shard_rows, leaf_size=4)
    assert sorted(map(tuple, actual_df.collect())) == sorted(
        brute_force_top_k(rows, queries, 7)
    )


@pytest.mark.parametrize("spread", [1_000, 1], ids=["distinct", "all equal"])
def test_kdtree_prunes_most_candidates_in_low_dimensions(spread):
    points = np.random.default_rng(0).integers(0, spread, (20_000, 3)) - spread // 2
    ids = np.arange(20_000)
    top_matches = BestLists(5, np.full(50, NO_SCORE), np.full(50, NO_SCORE))
    num_scored = KDTree(ids, points, leaf_size=16).search(
        ids[:50], points[:50], top_matches
    )
    scores = points[:50] @ points.T
    np.fill_diagonal(scores, -(10**9))
    assert np.array_equal(top_matches.ids, np.argsort(-scores, kind="stable")[:, :5])
    assert num_scored < 0.05 * scores.size


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [
        [0.5, -0.01, 0.01],
        [float("nan")],
        [float("-inf")],
        [None, 1.0],
        None,
        [],
    ]
    vectors_df = spark.createDataFrame(
        [(vector,) for vector in vectors], "vector array<float>"
    )
    actual = [
        row[0] for row in vectors_df.select(quantize(F.col("vector"), 64)).collect()
    ]
    assert actual == [[32, -1, 0], None, None, None, None, []]


def test_top_k_with_fewer_than_k_vectors(spark, scratch):
    vectors_df = make_vectors_df(spark, [(1, [2]), (2, [-3])])
    empty_df = make_vectors_df(spark, [])
    assert sorted(map(tuple, top_k(vectors_df, vectors_df, 5, scratch).collect())) == [
        (1, 1, 2, -6),
        (2, 1, 1, -6),
    ]
    assert (
        top_k(empty_df, vectors_df, 5, scratch).collect()
        == top_k(vectors_df, empty_df, 5, scratch).collect()
        == []
    )
