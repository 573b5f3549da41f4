"""Corpus-wide counts of 64-bit keys, such as words or byte n-grams, and per-text sums of per-key values."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import iter_chunks, find_run_starts
from starmart.sources.scratch import Scratch

MAX_FREQUENT_KEYS = 1 << 18
# A task merges its buffered counts above this many rows, and flushes them if more than half this many remain.
_MAX_BUFFERED_ROWS = 600_000
_CHUNK_BYTES = 1 << 20

# Yields the keys of a batch of texts in order, as blocks of (keys, number of keys per text).
KeyExtractor = Callable[[pa.Array], Iterable[tuple[np.ndarray, np.ndarray]]]


def count_keys(texts_df: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Count occurrences of each ``key`` in ``text``, in all rows (``seen``) and in ``training`` rows (``trained``)."""
    column_names = ["key", "seen", "trained"]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for counts in _iter_block_counts(batches, extract_keys):
            buffer.append(counts)
            if sum(block.shape[1] for block in buffer) > _MAX_BUFFERED_ROWS:
                buffer = [_merge_counts(buffer)]
                if buffer[0].shape[1] > _MAX_BUFFERED_ROWS // 2:
                    yield from pa.table(list(buffer.pop()), column_names).to_batches(
                        1 << 16
                    )
        if buffer:
            yield from pa.table(list(_merge_counts(buffer)), column_names).to_batches(
                1 << 16
            )

    partial_counts_df = texts_df.select("text", "training").mapInArrow(
        count_partition, "key long, seen long, trained long"
    )
    return partial_counts_df.groupBy("key").agg(
        F.sum("seen").alias("seen"), F.sum("trained").alias("trained")
    )


def _iter_block_counts(
    batches: Iterator[pa.RecordBatch], extract_keys: KeyExtractor
) -> Iterator[np.ndarray]:
    for chunk in iter_chunks(batches, chunk_bytes=_CHUNK_BYTES):
        for is_training in pc.unique(chunk["training"]).to_pylist():
            for keys, _ in extract_keys(
                chunk["text"].filter(pc.equal(chunk["training"], is_training))
            ):
                distinct_keys, counts = np.unique(keys, return_counts=True)
                yield np.stack([distinct_keys, counts, counts * is_training])


def _merge_counts(partial_counts: list[np.ndarray]) -> np.ndarray:
    keys, *counts = np.concatenate(partial_counts, axis=1)
    order = np.argsort(keys)
    run_starts = find_run_starts(keys[order])
    return np.stack(
        [
            keys[order[run_starts]],
            *(np.add.reduceat(column[order], run_starts) for column in counts),
        ]
    )


def sum_values(
    texts_df: DataFrame,
    extract_keys: KeyExtractor,
    lookup_df: DataFrame,
    scratch: Scratch,
    max_broadcast_keys: int = MAX_FREQUENT_KEYS,
) -> DataFrame:
    """Sum the values of the keys in each text.

    Returns one row per input row: ``row_key``, ``training``, ``n_keys``, ``n_trained`` and the ``total`` value.

    ``lookup_df`` is the output of ``count_keys`` for the same texts, with an added ``value`` column. Up to
    ``max_broadcast_keys`` of the most frequent keys are broadcast and summed during the scan. The remaining rare keys
    are resolved with a join.
    """
    broadcast_table = texts_df.sparkSession.sparkContext.broadcast(
        _get_most_frequent_keys(lookup_df, max_broadcast_keys)
    )

    def sum_broadcast_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        key_index = pd.Index(broadcast_table.value["key"].to_numpy())
        # Keys missing from the broadcast table map to position -1, so append a zero for them.
        values, is_trained = (
            np.append(broadcast_table.value[name].to_numpy(), False)
            for name in ("value", "is_trained")
        )
        for chunk in iter_chunks(batches, chunk_bytes=_CHUNK_BYTES):
            sums, rare_keys = np.zeros((4, len(chunk))), []
            for keys, key_counts in extract_keys(chunk["text"]):
                positions = key_index.get_indexer(keys)
                starts = (np.cumsum(key_counts) - key_counts)[key_counts > 0]
                metrics = is_trained[positions], values[positions], positions < 0
                sums[0] += key_counts
                sums[1:, key_counts > 0] += [
                    np.add.reduceat(metric, starts) for metric in metrics
                ]
                rare_keys.append(keys[positions < 0])
            yield pa.record_batch(
                {
                    "row_key": chunk["row_key"],
                    "training": chunk["training"],
                    "n_keys": sums[0].astype(np.int64),
                    "n_trained": sums[1].astype(np.int64),
                    "total": sums[2],
                    "rare": pa.ListArray.from_arrays(
                        np.append(0, sums[3]).cumsum(dtype=int),
                        np.concatenate(rare_keys),
                    ),
                }
            )

    passthrough_schema = texts_df.select("row_key", "training").schema.toDDL()
    partial_sums_df = texts_df.mapInArrow(
        sum_broadcast_values,
        f"{passthrough_schema}, n_keys long, n_trained long, total double, rare array<long>",
    )
    # The generated row ids are nondeterministic, but stable once materialized.
    partial_sums_df = scratch.keep(
        partial_sums_df.withColumn("row", F.monotonically_increasing_id())
    )
    broadcast_table.destroy()
    rare_keys_by_row = (
        partial_sums_df.select("row", F.explode("rare").alias("key"))
        .join(lookup_df, "key")
        .groupBy("row")
    )
    rare_sums_df = rare_keys_by_row.agg(
        F.count_if(F.col("trained") > 0).alias("more_trained"),
        F.sum("value").alias("more_total"),
    )
    return (
        partial_sums_df.drop("rare")
        .join(rare_sums_df, "row", "left")
        .select(
            "row_key",
            "training",
            "n_keys",
            (F.col("n_trained") + F.coalesce("more_trained", F.lit(0))).alias(
                "n_trained"
            ),
            (F.col("total") + F.coalesce("more_total", F.lit(0.0))).alias("total"),
        )
    )


def _get_most_frequent_keys(lookup_df: DataFrame, limit: int) -> pa.Table:
    """Return at most ``limit`` of the most frequent keys, choosing the cutoff from a small log-scale histogram."""
    frequency_bucket = F.floor(F.log2("seen") * 8)
    min_bucket = float("inf")
    remaining_capacity = limit
    for bucket, num_keys in sorted(
        lookup_df.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        if num_keys > remaining_capacity:
            break
        min_bucket = bucket
        remaining_capacity = remaining_capacity - num_keys
    is_trained = (F.col("trained") > 0).alias("is_trained")
    return (
        lookup_df.where(frequency_bucket >= min_bucket)
        .select("key", "value", is_trained)
        .toArrow()
    )
