"""Pack documents into training sequences of several allowed lengths, splitting only those too long to fit."""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.columns import row_key, text_or_empty
from starmart.llm.tokenizer import Tokenizer
from starmart.operators.joins import lookup
from starmart.sources.scratch import Scratch

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
SEGMENTS_PER_SHARD = 10_000
# Duplicates of a row are distributed across shards in buckets, sized so that this many fill a shard.
_BUCKETS_PER_SHARD = 10
# A sequence id stores the shard in its high bits and the index within the shard in this many low bits.
_NUMBER_BITS = 32
_PLAN_SCHEMA = "sequence_id long, capacity int, position int, doc_id long, text_hash long, token_offset int, n_tokens int"


def compute_training_costs(
    lengths: Sequence[int] = SEQUENCE_LENGTHS,
    overhead: int = 128,
    attention: int = 32_768,
) -> dict[int, float]:
    """Return the cost of each sequence length in tokens: fixed overhead, a linear term and a quadratic attention term.

    ``attention`` is the length at which attention costs as much as the rest of the model.
    """
    return {
        length: overhead + length + length * length / attention for length in lengths
    }


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    scratch: Scratch,
    costs: Mapping[int, float] | None = None,
    pieces_per_shard: int = SEGMENTS_PER_SHARD,
) -> DataFrame:
    """Build a packing plan. ``costs`` maps allowed lengths to their cost and defaults to ``compute_training_costs()``.

    Every document ends with an end-of-text token, so a null or empty one consists of just that token. Only documents
    over the maximum length are split, into segments of that length plus a remainder. Returns one row per segment: its
    ``sequence_id``, the sequence's ``capacity``, its ``position`` in the sequence, its document (``doc_id`` and
    ``text_hash``), and its ``token_offset`` and ``n_tokens``. Duplicate and null-id rows are packed like any other.

    Documents are hash-partitioned into shards of about ``pieces_per_shard`` segments, each a representative sample of
    the sizes, and only the sizes are shuffled. Heavily duplicated rows are spread across many shards. Size ties are
    broken by id, so the plan does not depend on input partitioning.
    """
    costs = dict(compute_training_costs() if costs is None else costs)
    if min(costs, default=0) < 1:
        raise ValueError("costs must name at least one length, and only positive ones")
    token_counts = docs.select(
        row_key(), tokenizer.count(text_or_empty()).alias("total")
    ).select("row_key.*", "total")

    def pack_shard(shard: pa.Table) -> pa.Table:
        tiebreakers = [
            (name, "ascending") for name in ("doc_id", "text_hash", "token_offset")
        ]
        shard = shard.sort_by([("n_tokens", "descending"), *tiebreakers])
        shard = shard.take(np.repeat(np.arange(len(shard)), shard["copies"].to_numpy()))
        bin_ids, positions, capacities = pack_best_fit(
            shard["n_tokens"].to_pylist(), costs
        )
        placements = {
            "sequence_id": shard["shard"].to_numpy() << _NUMBER_BITS
            | np.array(bin_ids),
            "capacity": np.array(capacities, np.int32)[bin_ids],
            "position": np.array(positions, np.int32),
        }
        return pa.table(
            placements
            | {
                name: shard[name]
                for name in ("doc_id", "text_hash", "token_offset", "n_tokens")
            }
        )

    return (
        _split_and_shard_documents(token_counts, max(costs), pieces_per_shard, scratch)
        .groupBy("shard")
        .applyInArrow(pack_shard, _PLAN_SCHEMA)
    )


def _split_and_shard_documents(
    token_counts: DataFrame, max_length: int, pieces_per_shard: int, scratch: Scratch
) -> DataFrame:
    """Split documents of ``total`` tokens into segments, each with a ``shard`` and its number of ``copies`` there."""
    total_tokens = F.col("total")
    num_copies = F.col("count")
    segments_per_doc = F.ceil(total_tokens / max_length)
    distinct_docs, metrics = scratch.keep_measured(
        token_counts.groupBy(*token_counts.columns).count(),
        pieces=F.sum(num_copies * segments_per_doc),
    )
    num_shards = (metrics["pieces"] or 0) // pieces_per_shard + 1

    bucket_size = F.ceil(pieces_per_shard / (_BUCKETS_PER_SHARD * segments_per_doc))
    buckets = distinct_docs.withColumn(
        "first_copy",
        F.explode(F.sequence(F.lit(0).cast("long"), num_copies - 1, bucket_size)),
    )
    return buckets.withColumn(
        "token_offset",
        F.explode(F.sequence(F.lit(0), total_tokens - 1, F.lit(max_length))),
    ).select(
        F.pmod(
            F.xxhash64("doc_id", "text_hash", "first_copy"), F.lit(num_shards)
        ).alias("shard"),
        "doc_id",
        "text_hash",
        "token_offset",
        F.least(total_tokens - F.col("token_offset"), F.lit(max_length)).alias(
            "n_tokens"
        ),
        F.least(num_copies - F.col("first_copy"), bucket_size).alias("copies"),
    )


def materialize_sequences(
    plan: DataFrame, docs: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Build one row per planned ``sequence_id`` with its ``capacity``, unpadded ``tokens`` and segment ``starts``."""
    placement = F.struct(
        "sequence_id", "capacity", "position", "token_offset", "n_tokens"
    )
    group_keys = F.struct("doc_id", "text_hash").alias("row_key"), F.shiftright(
        "sequence_id", _NUMBER_BITS
    ).alias("shard")
    placements = plan.groupBy(*group_keys).agg(
        F.collect_list(placement).alias("places")
    )
    texts = docs.select(row_key(), text_or_empty()).dropDuplicates(["row_key"])
    placements_with_text = lookup(placements, (texts, ["row_key"]), spread_by="shard")

    tokenized = placements_with_text.select(
        "places", tokenizer.encode(F.col("text")).alias("tokens")
    )
    segment_tokens = F.slice(
        "tokens", F.col("token_offset") + 1, F.col("n_tokens")
    ).alias("own")
    sorted_segments = F.sort_array(F.collect_list(F.struct("position", segment_tokens)))
    sequences = tokenized.select("tokens", F.inline("places")).groupBy(
        "sequence_id", "capacity"
    )
    return sequences.agg(
        F.flatten(sorted_segments["own"]).alias("tokens"),
        sorted_segments["position"].alias("starts"),
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Run best-fit decreasing bin packing. Returns each item's bin, its position in the bin, and each bin's capacity.

    ``sizes`` must be in descending order. Each item goes to the open bin, of any capacity, with the tightest fit. If
    none has room, a new bin is opened at the capacity with the lowest cost per token when greedily filled from the
    remaining items. Finally, each bin is resized to the cheapest capacity that holds its contents.
    """
    remaining_sizes = list(reversed(sizes))
    bin_ids, positions, loads = [], [], []
    open_bins: list[tuple[int, int]] = []
    while remaining_sizes:
        size = remaining_sizes[-1]
        best_fit_index = bisect_left(open_bins, (size, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            _, free_space = min(
                (cost / _greedy_fill(remaining_sizes, capacity), capacity)
                for capacity, cost in costs.items()
                if capacity >= size
            )
            bin_id = len(loads)
            loads.append(0)
        bin_ids.append(bin_id)
        positions.append(loads[bin_id])
        loads[bin_id] += remaining_sizes.pop()
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    capacities = [
        min((cost, capacity) for capacity, cost in costs.items() if capacity >= load)[1]
        for load in loads
    ]
    return bin_ids, positions, capacities


def _greedy_fill(ascending_sizes: Sequence[int], capacity: int) -> int:
    """Return the load of a bin filled by repeatedly adding the largest remaining item that fits."""
    free_space, limit = capacity, len(ascending_sizes)
    while limit := bisect_right(ascending_sizes, free_space, 0, limit):
        limit -= 1
        free_space -= ascending_sizes[limit]
    return capacity - free_space
