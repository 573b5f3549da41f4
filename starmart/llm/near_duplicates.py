"""Cluster near-duplicates using fast similarity sketches and LSH banding, verified by exact Jaccard similarity.

Candidate pairs are never materialized. Documents with identical shingle sets are reduced to one representative. Each
LSH bucket has one of its texts as leader, and all documents with the same leader are compared in one task, which emits
at most one edge per document. Oversized groups are split into blocks. Blocks of true duplicates become connected in
the first pass; only documents outside the group's largest component are then compared with the other blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import iter_chunks, text_udf
from starmart.llm.bit_filter import with_may_match
from starmart.llm.columns import doc_id, text_or_empty
from starmart.llm.sketches import (
    hash_bands,
    compute_num_bands,
    compute_similarity_sketches,
    build_shingle_sets,
    cluster_by_jaccard,
)
from starmart.llm.workspace import join_summary, workspace
from starmart.operators.components import connected_components
from starmart.operators.joins import lookup
from starmart.sources.scratch import Scratch

# Fixed overhead added to each set's shingle count when sizing blocks, which limits the number of sets per block.
_SET_WEIGHT = 1_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    ``miss_rate`` is the LSH false negative rate for a pair exactly at the threshold; it falls steeply above it.
    ``block_shingles`` limits the work per comparison task and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_width: int = 6
    miss_rate: float = 1e-6
    block_shingles: int = 400_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def cluster_near_duplicates(
    docs: DataFrame, scratch: Scratch, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Text is split on ASCII whitespace, ASCII letters are lowercased, and shingles are compared by 64-bit hash. Documents
    are connected if the Jaccard similarity of their shingle sets is at least the threshold. ``component_id`` is the
    lowest id in the connected component, and that document is marked ``kept``. A text shorter than one shingle is
    treated as a single shingle. Rows with no words or a null id match nothing and are kept. Rows that share an id are
    treated as one document, which can match through any of their texts.
    """
    # Build tiles by text rather than by document id so they stay small even when many texts share an id.
    texts = docs.select(doc_id(), text_or_empty()).withColumn(
        "text_id", F.xxhash64("doc_id", "text")
    )
    with workspace(docs.sparkSession, "near-duplicates") as local_scratch:
        sketches = local_scratch.keep(_compute_sketches(texts, config))
        valid_sketches = sketches.filter(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        representative = F.min(
            F.struct("doc_id", "text_id", "n_shingles", "bands")
        ).alias("first")
        distinct_sets = valid_sketches.groupBy("digest").agg(
            F.count("*").alias("count"), representative
        )
        distinct_sets = local_scratch.keep(
            distinct_sets.select("digest", "count", "first.*")
        )

        duplicate_sets = distinct_sets.filter(F.col("count") > 1).select(
            "digest", "count", F.col("doc_id").alias("b")
        )
        exact_edges = join_summary(
            valid_sketches.select("digest", F.col("doc_id").alias("a")),
            duplicate_sets,
            "digest",
            local_scratch,
        )
        edges = _find_similarity_edges(
            texts, distinct_sets, local_scratch, config
        ).unionByName(exact_edges.drop("digest"))

        component_id = F.coalesce("component_id", "doc_id")
        clusters = sketches.select("doc_id", "n_shingles").join(
            _assign_component_ids(edges, local_scratch), "doc_id", "left"
        )
        return scratch.keep(
            clusters.withColumns(
                {
                    "component_id": component_id,
                    "kept": component_id.eqNullSafe(doc_id()),
                }
            )
        )


def drop_near_duplicates(
    docs: DataFrame, scratch: Scratch, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the lowest id in each cluster, preserving all columns.

    Among rows that share an id, the one whose text sorts first is kept; only those rows are aggregated to find it. All
    rows with a null id are kept.
    """
    id_counts = (
        cluster_near_duplicates(docs, scratch, config)
        .dropna(subset="doc_id")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = id_counts.filter(~F.col("kept") | (F.col("count") > 1)).drop(
        "count"
    )
    duplicate_ids, metrics = scratch.keep_measured(
        duplicate_ids, repeated=F.count_if("kept")
    )

    keyed_docs = docs.filter(F.col("doc_id").isNotNull()).select(
        doc_id(), F.struct("*").alias("row")
    )
    deduplicated = keyed_docs.join(duplicate_ids, "doc_id", "anti")
    if metrics["repeated"]:
        repeated_id_groups = keyed_docs.join(
            duplicate_ids.filter("kept"), "doc_id", "semi"
        ).groupBy("doc_id")
        deduplicated = deduplicated.union(
            repeated_id_groups.agg(F.min_by("row", F.coalesce("row.text", F.lit(""))))
        )
    return deduplicated.select("row.*").union(docs.filter(F.col("doc_id").isNull()))


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    num_bands = compute_num_bands(config.threshold, config.band_width, config.miss_rate)
    shingle_words = config.shingle_words
    sketch_size = num_bands * config.band_width

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            shingles, offsets = build_shingle_sets(chunk["text"], shingle_words)
            band_hashes = hash_bands(
                compute_similarity_sketches(shingles, offsets, sketch_size), num_bands
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "text_id": chunk["text_id"],
                    "n_shingles": np.diff(offsets),
                    "digest": [
                        xxhash.xxh3_128_digest(shingles[start:end])
                        for start, end in pairwise(offsets.tolist())
                    ],
                    "bands": pa.ListArray.from_arrays(
                        np.arange(len(chunk) + 1) * num_bands, band_hashes.ravel()
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, text_id long, n_shingles long, digest binary, bands array<long>",
    )


def _find_similarity_edges(
    texts: DataFrame,
    distinct_sets: DataFrame,
    scratch: Scratch,
    config: SimilarityConfig,
) -> DataFrame:
    """Return edges ``(a, b)`` that connect all similar shingle sets sharing an LSH bucket."""
    buckets = distinct_sets.select(
        "text_id", "n_shingles", F.explode("bands").alias("bucket")
    )
    leaders = buckets.groupBy("bucket").agg(
        F.count("*").alias("count"), F.min("text_id").alias("leader")
    )
    members = join_summary(
        buckets, leaders.filter(F.col("count") > 1), "bucket", scratch
    )
    members = scratch.keep(members.drop("bucket").distinct())
    prefiltered_texts = (
        with_may_match(texts, members, F.col("text_id"))
        .filter("may_match")
        .drop("may_match")
    )
    # Shuffle candidates as text, which is half the size of its shingles. Materialize them before any join on their ids;
    # otherwise Spark would move the join ahead of the bit filter and shuffle every text in the corpus.
    candidates = scratch.keep(prefiltered_texts).dropDuplicates(["text_id"])

    block_counts = members.groupBy("leader").agg(
        _num_blocks(F.lit(True), config).alias("blocks")
    )
    oversized_groups, num_oversized = scratch.keep_counted(
        block_counts.filter(F.col("blocks") > 1)
    )
    members = lookup(
        members, (oversized_groups, ["leader"]), spread_by="text_id", how="left"
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    all_blocks = F.sequence(F.lit(0), num_blocks - 1)
    assigned_block = F.array(_assign_block(num_blocks))
    tile = F.explode(
        F.when(F.col("text_id") == F.col("leader"), all_blocks).otherwise(
            assigned_block
        )
    )
    edges = _verify_candidates(
        members.select("text_id", "leader", tile.alias("tile")), candidates, config
    )
    if not num_oversized:
        return edges

    edges = scratch.keep(edges)
    skewed_members = members.filter(F.col("blocks").isNotNull()).drop("blocks")
    candidates = scratch.keep(
        _filter_by_shared_shingles(
            candidates.join(skewed_members.select("text_id"), "text_id", "semi"), config
        )
    )
    skewed_members = skewed_members.join(candidates.drop("text"), "text_id").join(
        _assign_component_ids(edges, scratch), "doc_id", "left"
    )
    skewed_members = scratch.keep(
        skewed_members.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    )
    return edges.unionByName(
        _verify_candidates(
            _build_unmatched_tiles(skewed_members, scratch, config), candidates, config
        )
    )


def _num_blocks(condition: Column, config: SimilarityConfig) -> Column:
    weight = F.when(condition, F.col("n_shingles") + _SET_WEIGHT).otherwise(0)
    return F.least(F.ceil(F.sum(weight) / config.block_shingles), F.count_if(condition))


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("text_id", "leader"), num_blocks)


def _filter_by_shared_shingles(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Drop texts with too many unshared shingles to reach the similarity threshold with any other text.

    A single pass prunes buckets whose documents have only a passage in common.
    """

    def extract_shingles(chunk: pa.Array) -> pa.Array:
        shingles, offsets = build_shingle_sets(chunk, config.shingle_words)
        return pa.ListArray.from_arrays(offsets, shingles.view(np.int64))

    shingle_sets = texts.select(
        "text_id", text_udf(extract_shingles, "array<long>")("text").alias("shingles")
    )
    shingle_sets = shingle_sets.withColumn("size", F.size("shingles").cast("long"))
    by_shingle = shingle_sets.select(
        "text_id", "size", F.explode_outer("shingles").alias("shingle")
    ).groupBy("shingle")
    doc_frequencies = by_shingle.agg(
        F.count("*").alias("count"),
        F.min("text_id").alias("text_id"),
        F.min("size").alias("size"),
    )
    unshared_counts = (
        doc_frequencies.filter(F.col("count") == 1).groupBy("text_id", "size").count()
    )
    num_shared = F.col("size") - F.col("count")
    threshold = config.ratio
    below_threshold = unshared_counts.filter(
        num_shared * threshold.denominator < F.col("size") * threshold.numerator
    )
    return texts.join(below_threshold, "text_id", "anti")


def _build_unmatched_tiles(
    members: DataFrame, scratch: Scratch, config: SimilarityConfig
) -> DataFrame:
    """Build tiles (block pairs) comparing each document outside its group's largest component with the whole group."""
    component_sizes = members.groupBy("leader", "component_id").count()
    main_components = component_sizes.groupBy("leader").agg(
        F.max(F.struct("count", "component_id"))["component_id"].alias("main")
    )
    members = lookup(
        members, (scratch.keep(main_components), ["leader"]), spread_by="text_id"
    )
    is_unmatched = F.col("component_id") != F.col("main")
    block_counts = members.groupBy("leader").agg(
        _num_blocks(is_unmatched, config).alias("stray_blocks"),
        _num_blocks(~is_unmatched, config).alias("main_blocks"),
    )
    members = lookup(
        members,
        (scratch.keep(block_counts.filter(F.col("stray_blocks") > 0)), ["leader"]),
        spread_by="text_id",
    )

    num_unmatched_blocks = F.col("stray_blocks")
    num_blocks = F.col("stray_blocks") + F.col("main_blocks")
    block_id = F.when(is_unmatched, _assign_block(num_unmatched_blocks)).otherwise(
        num_unmatched_blocks + _assign_block(F.col("main_blocks"))
    )
    block_pairs = members.withColumn(
        "other",
        F.explode(
            F.sequence(
                F.lit(0),
                F.when(is_unmatched, num_blocks).otherwise(num_unmatched_blocks) - 1,
            )
        ),
    )
    return block_pairs.select(
        "text_id",
        "leader",
        (F.least(block_id, "other") * num_blocks + F.greatest(block_id, "other")).alias(
            "tile"
        ),
    )


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Cluster each tile by exact Jaccard similarity and return edges from documents to their cluster representative."""
    threshold = config.ratio
    shingle_words = config.shingle_words

    def verify_tile(tile: pa.Table) -> pa.Table:
        shingles, offsets = build_shingle_sets(
            tile["text"].combine_chunks(), shingle_words
        )
        ids = tile["doc_id"].to_numpy()
        representative_ids = ids[
            cluster_by_jaccard(shingles, np.diff(offsets), threshold)
        ]
        return pa.table(
            {
                "a": ids[ids != representative_ids],
                "b": representative_ids[ids != representative_ids],
            }
        )

    return (
        tiles.join(texts, "text_id")
        .groupBy("leader", "tile")
        .applyInArrow(verify_tile, "a long, b long")
    )


def _assign_component_ids(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each ``doc_id`` in ``edges`` with the lowest id in its connected component as ``component_id``."""
    labels = scratch.keep(
        connected_components(edges.withColumn("scope", F.lit(0)), scratch)
    )
    min_ids = labels.groupBy("component").agg(
        F.count("*").alias("count"), F.min("node").alias("component_id")
    )
    return join_summary(labels, min_ids, "component", scratch).select(
        F.col("node").alias("doc_id"), "component_id"
    )
