"""Split texts into segments so that identical windows always fall in segments with the same anchor (minimizer)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from starmart.llm.batches import find_run_starts, mix64

# Hash windows in blocks that fit in the CPU cache.
_WINDOWS_PER_BLOCK = 1 << 16
# Periodic text has the same anchor throughout, so force a split after about this many windows.
_MAX_SEGMENT_WINDOWS = 1 << 10
_HASH_MULTIPLIERS = mix64(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


class Segments(NamedTuple):
    """Runs of windows, as offsets into the flattened bytes. ``count`` is the number of anchor selections per run."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    count: np.ndarray


def iter_anchored_segments(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_length: int
) -> Iterator[Segments]:
    """Yield the sliding windows of ``window_size`` bytes within each text, grouped into runs by anchor.

    A window's anchor is the minimum hash of its ``anchor_length``-byte substrings, so it depends only on its content.
    """
    num_windows = len(data) - window_size + 1
    boundaries = np.sort(np.concatenate([offsets, offsets - window_size + 1]))
    for block_start in range(0, num_windows, _WINDOWS_PER_BLOCK):
        block_end = min(block_start + _WINDOWS_PER_BLOCK, num_windows)
        hashes = _hash_substrings(
            data[block_start : block_end + window_size - 1], anchor_length
        )
        position_mask = np.uint64(
            (1 << (_WINDOWS_PER_BLOCK + window_size).bit_length()) - 1
        )
        minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        for step in _doubling_steps(window_size - anchor_length + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])

        block_boundaries = boundaries[
            np.searchsorted(boundaries, block_start) : np.searchsorted(
                boundaries, block_end
            )
        ]
        start = np.sort(
            np.concatenate(
                [find_run_starts(minimizers) + block_start, block_boundaries]
            )
        )
        end = np.append(start[1:], block_end)
        text_idx = np.searchsorted(offsets, start, "right") - 1
        is_valid = (start < end) & (start + window_size <= offsets[text_idx + 1])
        text_idx = text_idx[is_valid]
        start = start[is_valid]
        end = end[is_valid]
        if len(text_idx):
            anchor = mix64(
                hashes[minimizers[start - block_start] & position_mask]
            ).view(np.int64)
            run_starts = find_run_starts(
                text_idx, anchor, start // _MAX_SEGMENT_WINDOWS
            )
            count = np.diff(run_starts, append=len(text_idx))
            yield Segments(
                text_idx[run_starts],
                start[run_starts],
                end[run_starts + count - 1],
                anchor[run_starts],
                count,
            )


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    hashes = data * _HASH_MULTIPLIERS[0]
    for step, multiplier in zip(_doubling_steps(length), _HASH_MULTIPLIERS[1:]):
        combined = hashes[:-step] * multiplier
        combined += hashes[step:]
        hashes = combined
    return hashes


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts at which to combine an array with itself to grow each element's span from 1 to ``width``."""
    span = 1
    while span < width:
        yield min(span, width - span)
        span *= 2
