"""Find repeated substrings in a text shard using the Burrows-Wheeler transform (BWT)."""

import numpy as np

from starmart.llm.batches import find_run_starts, expand_ranges

_SEPARATOR_SYMBOL = 256
_SYMBOL_BITS = 9
_INITIAL_DEPTH = 4


def find_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the sorted positions in ``data`` of repeated ``window_size``-byte windows. Windows never span texts."""
    symbols = np.insert(data.astype(np.uint16), offsets[1:], _SEPARATOR_SYMBOL)
    suffix_array = build_suffix_array(symbols, window_size)
    reached_limit = (
        compute_bounded_lcp(symbols[suffix_array - 1], window_size) == window_size
    )
    positions = np.sort(suffix_array[reached_limit[:-1] | reached_limit[1:]])
    # Identical windows either all contain a separator or none do, so each can be filtered independently.
    separators = offsets[1:] + np.arange(len(offsets) - 1)
    text_idx = np.searchsorted(separators, positions)
    return (positions - text_idx)[positions + window_size <= separators[text_idx]]


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of the cyclic text by prefix doubling, sorted on at least the first ``depth`` symbols.

    Backward search for strings of up to ``depth`` symbols doesn't depend on the order beyond that.
    """
    size = len(symbols)
    position_bits = size.bit_length()
    keys = np.zeros(size, np.int64)
    for shift in range(_INITIAL_DEPTH):
        keys = keys << _SYMBOL_BITS | np.roll(symbols, -shift)
    sorted_depth = _INITIAL_DEPTH
    while True:
        suffix_array = _argsort(keys, position_bits)
        if sorted_depth >= depth:
            return suffix_array
        sorted_keys = keys[suffix_array]
        ranks = np.zeros(size, np.int64)
        ranks[suffix_array[1:]] = np.cumsum(sorted_keys[1:] != sorted_keys[:-1])
        keys = ranks << position_bits | np.roll(ranks, -sorted_depth)
        sorted_depth *= 2


def _argsort(keys: np.ndarray, position_bits: int) -> np.ndarray:
    if int(keys.max()).bit_length() + position_bits > 63:
        return np.argsort(keys)
    # np.sort is several times faster than np.argsort, so pack each position into its key's low bits when it fits.
    return np.sort(keys << position_bits | np.arange(len(keys))) & (
        (1 << position_bits) - 1
    )


def compute_bounded_lcp(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Compute the longest common prefix (LCP) array, capped at ``limit``.

    Entry i is the common prefix length of sorted rotations i - 1 and i. The first and last entries have no neighbour
    and are -1. Each pass extends a set of intervals (rows sharing a prefix) backwards by every symbol that precedes
    them. An extension that ends at an unset entry sets it to the pass number and is extended in the next pass; the
    others are pruned (Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based on the
    Burrows-Wheeler transform", 2013). Intervals are scanned by BWT run, so the wide intervals of highly repetitive
    text stay cheap.
    """
    size = len(bwt)
    starts = find_run_starts(bwt)
    ends = np.append(starts[1:], size)
    row_to_run = np.repeat(np.arange(len(starts)), ends - starts)

    runs_by_symbol = np.argsort(bwt[starts], kind="stable")
    # LF mapping: adding a run's offset to one of its rows gives the row of the rotation starting one symbol earlier.
    lf_offset = np.empty_like(starts)
    lf_offset[runs_by_symbol] = (
        np.cumsum((ends - starts)[runs_by_symbol]) - ends[runs_by_symbol]
    )
    same_symbol_idx = np.flatnonzero(np.diff(bwt[starts[runs_by_symbol]]) == 0)
    prev_run = np.full(len(starts), -1)
    next_run = np.full(len(starts), len(starts))
    prev_run[runs_by_symbol[same_symbol_idx + 1]] = runs_by_symbol[same_symbol_idx]
    next_run[runs_by_symbol[same_symbol_idx]] = runs_by_symbol[same_symbol_idx + 1]

    lcp = np.full(size + 1, limit, np.int32)
    lcp[[0, size]] = -1
    low, high = np.array([0]), np.array([size])
    for length in range(limit):
        if not len(low):
            break
        first_run = row_to_run[low]
        last_run = row_to_run[high - 1]
        interval, run = expand_ranges(first_run, last_run - first_run + 1)
        start_idx = np.flatnonzero(prev_run[run] < first_run[interval])
        end_idx = np.flatnonzero(next_run[run] > last_run[interval])
        # The extended intervals are disjoint, so sorting the bounds independently pairs them correctly.
        low = np.sort(
            np.maximum(starts[run[start_idx]], low[interval[start_idx]])
            + lf_offset[run[start_idx]]
        )
        high = np.sort(
            np.minimum(ends[run[end_idx]], high[interval[end_idx]])
            + lf_offset[run[end_idx]]
        )
        is_unset = lcp[high] == limit
        low, high = low[is_unset], high[is_unset]
        lcp[high] = length
    return lcp
