"""Exact substring deduplication using suffix arrays over shards of the corpus.

1. Assign a content-defined anchor to each minimum-length window. A window whose anchor is selected only once in the
   corpus cannot repeat, which rules out most of the text at a cost of one narrow row per fifty bytes.
2. Route all windows that share an anchor to one shard, keyed by one of the anchor's occurrences. A near duplicate is
   thus colocated with its original as a few long segments. Identical segments are counted and deduplicated.
3. Suffix-sort each shard and run interval expansion on its Burrows-Wheeler transform to find common prefixes of at
   least the minimum length (see ``bwt``).
4. Repartition oversized shards by individual anchor. Shards that remain oversized are split using longer anchors and,
   as a last resort, by full window.

Hashes are used only to partition windows. Window equality is determined by comparing bytes.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.anchors import Segments, iter_anchored_segments
from starmart.llm.batches import iter_chunks, flatten_to_bytes, find_run_starts
from starmart.llm.bwt import find_repeated_windows
from starmart.llm.columns import let, merge_spans, row_key, text_or_empty
from starmart.llm.workspace import join_summary, workspace
from starmart.operators.joins import lookup
from starmart.sources.scratch import Scratch

MIN_LENGTH = 200
SHARD_BYTES = 1 << 18
# A long document produces one shard key per block of this many bytes.
_TARGET_SHARD_BYTES = 1 << 13
_ROW_KEY_SCHEMA = "row_key struct<doc_id: long, text_hash: long>"
_SPAN_SCHEMA = f"{_ROW_KEY_SCHEMA}, start int, end int"


def remove_repeated_substrings(
    docs_df: DataFrame,
    scratch: Scratch,
    min_length: int = MIN_LENGTH,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_length`` bytes that occurs more than once.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the removed ``spans`` (maximal, as byte offsets) and the
    ``kept`` bytes, which may not be valid UTF-8. All occurrences are removed, including overlapping ones and those
    within a single document. Matches never cross document boundaries. Nothing is removed from null, empty or short
    texts. Every row counts as an occurrence regardless of its id, so duplicate rows are treated like any other copy.
    ``shard_bytes`` limits how much text is suffix-sorted at once and does not affect the result.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    texts_df = docs_df.select(row_key(), text_or_empty().cast("binary").alias("text"))
    anchor_length = (min_length + 1) // 2
    with workspace(docs_df.sparkSession, "repeats") as temp_scratch:
        segments_df = temp_scratch.keep(
            _find_candidate_segments(texts_df, temp_scratch, min_length, anchor_length)
        )
        span_dfs = []
        for next_anchor_length in (
            anchor_length,
            min_length - min_length // 8,
            min_length,
            None,
        ):
            spans_df, oversized_df = _search_shards(
                segments_df,
                temp_scratch,
                min_length,
                shard_bytes,
                can_split=next_anchor_length is not None,
            )
            span_dfs.append(spans_df)
            if oversized_df is None:
                break
            split_df = temp_scratch.keep(
                _split_segments(oversized_df, min_length, next_anchor_length)
            )
            span_dfs.append(split_df.select(F.inline("copies")))
            segments_df = split_df.drop("copies")
        spans_by_row = reduce(DataFrame.unionByName, span_dfs).groupBy("row_key")
        spans_df = scratch.keep(
            spans_by_row.agg(
                merge_spans(F.collect_set(F.struct("start", "end"))).alias("spans")
            )
        )

    spans_or_empty = F.coalesce("spans", F.array())
    return texts_df.join(spans_df, "row_key", "left").select(
        "row_key.doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        spans_or_empty.alias("spans"),
        let(F.col("text"), lambda text: _remove_spans(text, spans_or_empty)).alias(
            "kept"
        ),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(text)))
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(text, start + 1, end - start).cast("string"),
    )
    return F.array_join(parts, "").cast("binary")


def _find_candidate_segments(
    texts_df: DataFrame, scratch: Scratch, window_size: int, anchor_length: int
) -> DataFrame:
    """Return the text segments whose anchors repeat, with their ``shard``, ``row_key``, ``start`` and ``text``."""

    def compute_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            data, offsets = flatten_to_bytes(chunk["text"])
            for segments in iter_anchored_segments(
                data, offsets, window_size, anchor_length
            ):
                yield pa.record_batch(
                    {
                        "row_key": chunk["row_key"].take(segments.text),
                        "start": (segments.start - offsets[segments.text]).astype(
                            np.int32
                        ),
                        "windows": (segments.end - segments.start).astype(np.int32),
                        "anchor": segments.anchor,
                        "uses": segments.count.astype(np.int32),
                    }
                )

    segments_df = scratch.keep(
        texts_df.mapInArrow(
            compute_anchors,
            f"{_ROW_KEY_SCHEMA}, start int, windows int, anchor long, uses int",
        )
    )
    shard_key = F.xxhash64("row_key", F.floor(F.col("start") / _TARGET_SHARD_BYTES))
    anchors_df = segments_df.groupBy("anchor").agg(
        F.sum("uses").alias("count"), F.min(shard_key).alias("shard")
    )
    routed_df = join_summary(
        segments_df, anchors_df.filter(F.col("count") > 1), "anchor", scratch
    )

    run = F.struct("start", (F.col("start") + F.col("windows")).alias("end"))
    runs_df = routed_df.groupBy("row_key", "shard").agg(
        merge_spans(F.collect_set(run)).alias("runs")
    )
    routes_df = runs_df.select("row_key", "shard", F.inline_outer("runs"))
    routes_df = scratch.keep(
        routes_df.groupBy("row_key").agg(
            F.collect_list(F.struct("shard", "start", "end")).alias("routes")
        )
    )

    def extract_segment(text: Column, route: Column) -> Column:
        segment_text = F.substring(
            text, route["start"] + 1, route["end"] - route["start"] + window_size - 1
        )
        return F.struct(
            route["shard"].alias("shard"),
            route["start"].alias("start"),
            segment_text.alias("text"),
        )

    candidates = let(
        F.col("text"),
        lambda text: F.transform("routes", lambda route: extract_segment(text, route)),
    )
    return _with_digest_and_size(
        texts_df.join(routes_df, "row_key").select(
            "row_key", F.lit(1).alias("uses"), F.inline(candidates)
        )
    )


def _with_digest_and_size(segments_df: DataFrame) -> DataFrame:
    return segments_df.withColumns(
        {"digest": F.unhex(F.sha2("text", 256)), "size": F.length("text")}
    )


def _search_shards(
    segments_df: DataFrame,
    scratch: Scratch,
    window_size: int,
    shard_bytes: int,
    can_split: bool,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the repeated spans, and the distinct segments of oversized shards (None if no shard is to be split)."""
    representative = F.min(F.struct("row_key", "start", "shard", "size", "text")).alias(
        "one"
    )
    distinct_df = (
        segments_df.groupBy("digest")
        .agg(F.sum("uses").alias("count"), representative)
        .select("digest", "count", "one.*")
    )
    distinct_df, metrics = scratch.keep_measured(distinct_df, size=F.sum("size"))

    duplicate_digests_df = distinct_df.filter(F.col("count") > 1).select(
        "digest", "count"
    )
    duplicates_df = join_summary(segments_df, duplicate_digests_df, "digest", scratch)
    duplicate_spans_df = duplicates_df.select(
        "row_key", "start", (F.col("start") + F.col("size")).alias("end")
    )

    oversized_df = None
    if can_split:
        shards_df = distinct_df.groupBy("shard").agg(
            (F.sum("size") > shard_bytes).alias("too_large")
        )
        large_shards_df, num_large_shards = scratch.keep_counted(
            shards_df.filter("too_large")
        )
        if num_large_shards:
            flagged_df = lookup(
                distinct_df,
                (large_shards_df, ["shard"]),
                spread_by="digest",
                how="left",
            )
            oversized_df = flagged_df.filter("too_large")
            distinct_df = flagged_df.filter(F.col("too_large").isNull())

    def search_bucket(segments: pa.Table) -> pa.Table:
        return _find_repeated_spans(segments, window_size)

    # Bucket small shards to sort them together. Each window is in only one segment, so cross-shard matches are valid.
    bucket_id = F.pmod(
        F.xxhash64("shard"), F.lit(2 * (metrics["size"] or 0) // shard_bytes + 1)
    ).alias("bundle")
    buckets = distinct_df.select(
        bucket_id, "shard", "count", "row_key", "start", "text"
    ).groupBy("bundle")
    return (
        duplicate_spans_df.unionByName(
            buckets.applyInArrow(search_bucket, _SPAN_SCHEMA)
        ),
        oversized_df,
    )


def _find_repeated_spans(segments: pa.Table, window_size: int) -> pa.Table:
    # Skip shards in which every segment has a duplicate, since all their text is already known to repeat.
    unresolved_shards = segments["shard"].filter(pc.equal(segments["count"], 1))
    segments = segments.filter(pc.is_in(segments["shard"], unresolved_shards))
    data, offsets = flatten_to_bytes(segments["text"].combine_chunks())
    positions = (
        find_repeated_windows(data, offsets, window_size)
        if len(data)
        else np.empty(0, np.int64)
    )
    run_starts = find_run_starts(
        positions - np.arange(len(positions)),
        np.searchsorted(offsets, positions, "right"),
    )
    segment_indices = np.searchsorted(offsets, positions[run_starts], "right") - 1
    start = (
        positions[run_starts]
        - offsets[segment_indices]
        + segments["start"].to_numpy()[segment_indices]
    )
    end = start + np.diff(run_starts, append=len(positions)) + window_size - 1
    return pa.table(
        {
            "row_key": segments["row_key"].take(segment_indices),
            "start": start.astype(np.int32),
            "end": end.astype(np.int32),
        }
    )


def _split_segments(
    segments_df: DataFrame, window_size: int, anchor_length: int
) -> DataFrame:
    """Split segments into smaller ones that cover the same windows, each sharded by its own anchor.

    Segments in oversized shards are highly similar, so each task counts and deduplicates its output batch by batch.
    Spans covered by duplicates are known repeats and are reported in ``copies`` on the first row of each batch.
    """

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            data, offsets = flatten_to_bytes(chunk["text"])
            for segments in iter_anchored_segments(
                data, offsets, window_size, anchor_length
            ):
                yield _count_distinct_segments(
                    chunk, data, offsets, segments, window_size
                )

    schema = f"{_ROW_KEY_SCHEMA}, shard long, start int, uses long, text binary, copies array<struct<{_SPAN_SCHEMA}>>"
    return _with_digest_and_size(
        segments_df.select("row_key", "start", "text").mapInArrow(
            split_partition, schema
        )
    )


def _count_distinct_segments(
    chunk: pa.RecordBatch,
    data: np.ndarray,
    offsets: np.ndarray,
    segments: Segments,
    window_size: int,
) -> pa.RecordBatch:
    ends = segments.end + window_size - 1
    texts = pa.array(
        [data[start:end].tobytes() for start, end in zip(segments.start, ends)],
        chunk["text"].type,
    )
    text_codes = texts.dictionary_encode().indices.to_numpy()
    _, first_indices, counts = np.unique(
        text_codes, return_index=True, return_counts=True
    )
    shift = (chunk["start"].to_numpy() - offsets[:-1])[segments.text]
    row_keys, starts, ends = (
        chunk["row_key"].take(segments.text),
        np.int32(segments.start + shift),
        np.int32(ends + shift),
    )

    is_duplicate = counts[text_codes] > 1
    run_starts = find_run_starts(segments.text, is_duplicate)
    run_starts, run_ends = (
        run_starts[is_duplicate[run_starts]],
        np.append(run_starts[1:], len(text_codes))[is_duplicate[run_starts]] - 1,
    )
    duplicate_spans = pa.StructArray.from_arrays(
        [row_keys.take(run_starts), starts[run_starts], ends[run_ends]],
        ["row_key", "start", "end"],
    )
    return pa.record_batch(
        {
            "row_key": row_keys.take(first_indices),
            "shard": segments.anchor[first_indices],
            "start": starts[first_indices],
            "uses": counts,
            "text": texts.take(first_indices),
            "copies": pa.ListArray.from_arrays(
                [0] + [len(duplicate_spans)] * len(first_indices), duplicate_spans
            ),
        }
    )
