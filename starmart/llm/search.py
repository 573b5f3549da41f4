"""Exact top-k inner product search using one KD-tree per shard of vectors."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.batches import expand_ranges
from starmart.llm.kdtree import NO_SCORE, BestLists, KDTree
from starmart.sources.scratch import Scratch

SHARD_ROWS = 16_384
LEAF_SIZE = 128
_QUERIES_PER_BATCH = 2_048
_RESULT_SCHEMA = (
    "query_id long, vector array<long>, hits array<struct<vec_id: long, score: long>>"
)


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null if any component is null or non-finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    scratch: Scratch,
    shard_rows: int = SHARD_ROWS,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector`` (see ``quantize``); other columns are ignored. A query never
    matches its own id, and ties go to the smaller id. Rows with a null id, vector or component are dropped. Short
    vectors are zero-padded, and scores are clamped to the range of a long. Duplicate vector rows match once per
    occurrence, and queries with the same id share one ranking.

    Vectors are hash-partitioned into shards of about ``shard_rows`` rows. Each query searches one shard first, then
    uses its k-th score as a lower bound to prune KD-tree nodes in the remaining shards.
    """
    if k < 1:
        raise ValueError("k must be positive")
    vectors_df = _filter_valid_vectors(vectors_df)
    queries_df = _filter_valid_vectors(queries_df).distinct()
    num_shards = vectors_df.count() // shard_rows + 1
    shard_id = F.pmod(F.xxhash64("vec_id"), F.lit(num_shards)).cast("int")
    vectors_df = vectors_df.withColumn("shard", shard_id)

    first_pass_columns = {
        "shard": shard_id,
        "floor_score": F.lit(None).cast("long"),
        "floor_id": F.lit(None).cast("long"),
    }
    hits_df = _search_shards(
        vectors_df, queries_df.withColumns(first_pass_columns), num_shards, k, leaf_size
    )
    if num_shards > 1:
        hits_df = scratch.keep(hits_df)
        kth_hit = F.get("hits", k - 1)
        bounded_queries_df = hits_df.select(
            F.col("query_id").alias("vec_id"),
            "vector",
            F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1))).alias("shard"),
            kth_hit["score"].alias("floor_score"),
            kth_hit["vec_id"].alias("floor_id"),
        )
        hits_df = hits_df.union(
            _search_shards(
                vectors_df,
                bounded_queries_df.filter(F.col("shard") != shard_id),
                num_shards,
                k,
                leaf_size,
            )
        )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked_df = hits_df.select("query_id", F.inline("hits")).select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    )
    return ranked_df.filter(F.col("rank") <= k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return df.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _search_shards(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    num_shards: int,
    k: int,
    leaf_size: int,
) -> DataFrame:
    """Return the ``hits`` in each query row's shard that outrank its lower bound.

    Each task keeps its KD-tree in memory and streams the queries.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector_batches, tree, num_dims = [], None, 1
        for batch in batches:
            query_offset = batch["is_query"].false_count
            if query_offset:
                vector_batches.append(batch[:query_offset])
                num_dims = max(
                    num_dims,
                    pc.max(vector_batches[-1]["vector"].value_lengths()).as_py(),
                )
            for start, stop in pairwise(
                [*range(query_offset, len(batch), _QUERIES_PER_BATCH), len(batch)]
            ):
                if tree is None and vector_batches:
                    shard = pa.concat_batches(vector_batches)
                    tree = KDTree(
                        shard["vec_id"].to_numpy(),
                        _to_matrix(shard["vector"], num_dims),
                        leaf_size,
                    )
                yield _search_batch(batch[start:stop], tree, num_dims, k)

    flagged_dfs = [
        df.withColumn("is_query", F.lit(is_query))
        for df, is_query in ((vectors_df, False), (queries_df, True))
    ]
    combined_df = flagged_dfs[0].unionByName(flagged_dfs[1], allowMissingColumns=True)
    return (
        combined_df.repartitionById(num_shards, "shard")
        .sortWithinPartitions("is_query")
        .mapInArrow(search_partition, _RESULT_SCHEMA)
    )


def _search_batch(
    queries: pa.RecordBatch, tree: KDTree | None, num_dims: int, k: int
) -> pa.RecordBatch:
    lower_bounds = [
        queries[name].fill_null(NO_SCORE).to_numpy()
        for name in ("floor_score", "floor_id")
    ]
    top_hits = BestLists(k, *lower_bounds)
    if tree is not None:
        tree.search(
            queries["vec_id"].to_numpy(),
            _to_matrix(queries["vector"], num_dims),
            top_hits,
        )
    is_hit = np.arange(k) < top_hits.found[:, None]
    hits = pa.StructArray.from_arrays(
        [top_hits.ids[is_hit], top_hits.scores[is_hit]], ["vec_id", "score"]
    )
    hits = pa.ListArray.from_arrays(np.append(0, np.cumsum(top_hits.found)), hits)
    return pa.record_batch(
        {"query_id": queries["vec_id"], "vector": queries["vector"], "hits": hits}
    )


def _to_matrix(vectors: pa.ListArray, num_dims: int) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded or truncated to ``num_dims``.

    Truncating a query is safe because components beyond the shard's dimensions would be multiplied by zero.
    """
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(num_dims, lengths.max())), np.int64)
    matrix[expand_ranges(np.zeros(len(vectors), np.int64), lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix[:, :num_dims]
