"""Exact nearest neighbour search by cosine similarity, without materialising all pairs.

Similar vectors are sorted into blocks. Each query vector searches its own block first, then probes only the blocks
whose bounding cone could contain a better match. A probe is one matrix product that emits a few rows per query.
Vectors with the same direction are deduplicated into a single query.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import lookup
from starmart.operators.windows import OrderedGroups, row_number
from starmart.session import get_shuffle_parallelism
from starmart.sources.scratch import Scratch

VECTORS_PER_BLOCK = 1024
# Together these limit the bounding cones sent to each task to 2 MB.
_MAX_BLOCKS = 4096
_CONE_AXES = 64

_QUERY_BLOCKS_PER_PROBE = 32
_SIMILARITIES_PER_BATCH = 4_000_000
_TIE_DECIMAL_PLACES = 9
_TOLERANCE = 1e-6
_MATCH_SCHEMA = "direction string, distance double, peer long, similarity double"


def find_cosine_neighbours(
    entries: DataFrame, k: int, scratch: Scratch, block_size: int = VECTORS_PER_BLOCK
) -> DataFrame:
    """Find each vector's ``k`` nearest neighbours, given rows of integer ``id`` and ``feature`` and ``weight`` > 0.

    Returns ``id``, ``rank``, ``peer`` and ``similarity``. Neighbours must have a positive similarity. Similarities that
    are equal to nine decimal places tie, and ties are broken by lowest id.
    """
    vectors = scratch.keep(_assemble_vectors(entries))
    # Among duplicate vectors, only the k lowest ids can be neighbours. Keep one extra, as self-matches are excluded.
    duplicate_rank = F.row_number().over(Window.partitionBy("direction").orderBy("id"))
    candidates, count = scratch.keep_counted(
        vectors.withColumn("twin_no", duplicate_rank).where(F.col("twin_no") <= k + 1)
    )
    block_size = max(block_size, math.ceil(count / _MAX_BLOCKS))
    numbered = OrderedGroups(candidates, [], ["leading", "id"], count).scan(
        candidates, number=row_number()
    )
    blocks = numbered.withColumn(
        "block", F.floor((F.col("number") - 1) / block_size)
    ).drop("leading", "number")

    def search_within_block(block: pd.DataFrame) -> pd.DataFrame:
        return _find_top_matches(block[block["twin_no"] == 1], block, k + 1)

    if count > block_size:
        blocks = scratch.keep(blocks).repartition(
            get_shuffle_parallelism(scratch.spark), "block"
        )
    matches = blocks.groupBy("block").applyInPandas(search_within_block, _MATCH_SCHEMA)
    if count > block_size:
        matches = scratch.keep(matches)
        matches = matches.union(_search_other_blocks(blocks, matches, k + 1))

    ranked = F.sort_array(F.collect_list(F.struct("distance", "peer", "similarity")))
    top_matches = scratch.keep(
        matches.groupBy("direction").agg(F.slice(ranked, 1, k + 1).alias("best"))
    )
    neighbours = F.slice(
        F.filter("best", lambda match: match["peer"] != F.col("id")), 1, k
    )
    exploded = lookup(vectors, (top_matches, ["direction"]), spread_by="id").select(
        "id", F.posexplode(neighbours)
    )
    return exploded.select(
        "id", (F.col("pos") + 1).alias("rank"), "col.peer", "col.similarity"
    )


def _assemble_vectors(entries: DataFrame) -> DataFrame:
    entries_by_weight = F.sort_array(
        F.collect_list(F.struct("weight", "feature")), asc=False
    )
    grouped = entries.groupBy("id").agg(
        entries_by_weight.alias("entries"), F.sum("weight").alias("total")
    )
    normalized_weights = F.transform(
        "entries.weight", lambda weight: weight / F.col("total")
    )
    return grouped.select(
        "id",
        F.col("entries.feature").alias("features"),
        normalized_weights.alias("shares"),
    ).withColumns(
        {
            "direction": F.sha2(F.to_json(F.struct("features", "shares")), 256),
            "leading": F.slice("features", 1, 4),
        }
    )


def _search_other_blocks(
    blocks: DataFrame, local_matches: DataFrame, k: int
) -> DataFrame:
    cones = pd.DataFrame(
        blocks.groupBy("block")
        .applyInPandas(
            _compute_bounding_cone, "block long, axis array<double>, angle double"
        )
        .collect(),
        columns=["block", "axis", "angle"],
    )
    kth_similarity = F.when(F.count("*") == k, F.min("similarity")).otherwise(0.0)
    queries = blocks.where(F.col("twin_no") == 1).join(
        local_matches.groupBy("direction").agg(kth_similarity.alias("to_beat")),
        "direction",
    )
    probe_keys = ["target", "party"]
    probes = (
        queries.mapInPandas(
            partial(_plan_block_probes, cones=cones),
            queries.withColumn("target", F.col("block")).schema,
        )
        .withColumn("party", F.floor(F.col("block") / _QUERY_BLOCKS_PER_PROBE))
        .select(*probe_keys, "direction", "features", "shares")
    )
    candidates = (
        probes.select(probe_keys)
        .distinct()
        .toDF(*probe_keys)
        .join(blocks.withColumnRenamed("block", "target"), "target")
    )
    num_partitions = get_shuffle_parallelism(blocks.sparkSession)
    query_groups, candidate_groups = (
        df.repartition(num_partitions, *probe_keys).groupBy(probe_keys)
        for df in (probes, candidates)
    )
    return query_groups.cogroup(candidate_groups).applyInPandas(
        lambda query_group, block: _find_top_matches(query_group, block, k),
        _MATCH_SCHEMA,
    )


def _normalize_entries(
    vectors: pd.DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, feature and value of every non-zero entry, with each vector L2-normalised."""
    rows = np.repeat(np.arange(len(vectors)), vectors["features"].map(len))
    weights = np.concatenate(vectors["shares"].to_list())
    return (
        rows,
        np.concatenate(vectors["features"].to_list()),
        weights / np.sqrt(np.bincount(rows, weights**2))[rows],
    )


def _to_dense_matrix(vectors: pd.DataFrame, columns: np.ndarray) -> np.ndarray:
    rows, features, values = _normalize_entries(vectors)
    in_columns = np.isin(features, columns)
    matrix = np.zeros((len(vectors), len(columns)))
    matrix[rows[in_columns], np.searchsorted(columns, features[in_columns])] = values[
        in_columns
    ]
    return matrix


def _project_vectors(vectors: pd.DataFrame) -> np.ndarray:
    """Hash the features into low-dimensional unit vectors. This never increases the angle between two vectors."""
    rows, features, values = _normalize_entries(vectors)
    squares = np.zeros((len(vectors), _CONE_AXES))
    np.add.at(squares, (rows, features % _CONE_AXES), values**2)
    return np.sqrt(squares)


def _angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, 0, 1))


def _compute_bounding_cone(block: pd.DataFrame) -> pd.DataFrame:
    projected = _project_vectors(block)
    axis = projected.sum(axis=0) / np.linalg.norm(projected.sum(axis=0))
    return pd.DataFrame(
        {
            "block": block["block"].iloc[:1],
            "axis": [axis],
            "angle": _angle(projected @ axis).max(),
        }
    )


def _plan_block_probes(
    batches: Iterator[pd.DataFrame], cones: pd.DataFrame
) -> Iterator[pd.DataFrame]:
    axes = np.array(cones["axis"].to_list())
    block_ids = cones["block"].to_numpy()
    for queries in batches:
        angle_lower_bound = (
            _angle(_project_vectors(queries) @ axes.T) - cones["angle"].to_numpy()
        )
        should_probe = (
            angle_lower_bound
            <= _angle(queries[["to_beat"]].to_numpy() - _TOLERANCE) + _TOLERANCE
        )
        query_indices, cone_indices = np.nonzero(
            should_probe & (queries[["block"]].to_numpy() != block_ids)
        )
        yield queries.iloc[query_indices].assign(target=block_ids[cone_indices])


def _find_top_matches(
    queries: pd.DataFrame, block: pd.DataFrame, k: int
) -> pd.DataFrame:
    block = block.sort_values("id")
    columns = np.unique(np.concatenate(block["features"].to_list()))
    candidate_matrix = _to_dense_matrix(block, columns).T
    batch_size = max(_SIMILARITIES_PER_BATCH // len(block), 1)
    ids, matches = block["id"].to_numpy(), []
    for start in range(0, len(queries), batch_size):
        batch = queries.iloc[start : start + batch_size]
        similarity = _to_dense_matrix(batch, columns) @ candidate_matrix
        distance = np.where(
            similarity > 0, -similarity.round(_TIE_DECIMAL_PLACES), np.inf
        )
        for _ in range(k):
            nearest = np.arange(len(batch)), distance.argmin(axis=1)
            match = {
                "distance": distance[nearest],
                "peer": ids[nearest[1]],
                "similarity": similarity[nearest],
            }
            matches.append(
                batch[["direction"]].assign(**match)[np.isfinite(distance[nearest])]
            )
            distance[nearest] = np.inf
    return pd.concat(matches) if matches else pd.DataFrame()
