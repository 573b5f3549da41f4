"""Helpers for processing Arrow batches of text in small chunks to limit memory use."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 2 << 20
# Per-row overhead added to the text size, which also caps the number of rows per chunk.
_ROW_BYTES = 256


def _chunk_bounds(texts: pa.Array, chunk_bytes: int) -> Iterator[tuple[int, int]]:
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    return pairwise(
        [*find_run_starts((np.cumsum(sizes) - sizes) // chunk_bytes), len(texts)]
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``chunk_bytes`` of data in ``column``. Oversized values are never split."""
    for batch in batches:
        for start, stop in _chunk_bounds(batch[column], chunk_bytes):
            yield batch[start:stop]


def text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of texts, replacing null inputs with empty strings."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("") if texts.null_count else texts
        return pa.concat_arrays(
            [
                func(texts[start:stop])
                for start, stop in _chunk_bounds(texts, CHUNK_BYTES)
            ]
        )

    return F.arrow_udf(apply_in_chunks, return_type)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets followed by the final end offset."""
    binary_texts = texts.cast(pa.large_binary())
    _, offsets, data = binary_texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary_texts.offset : binary_texts.offset + len(binary_texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace, and return each word's 64-bit hash and each text's word count."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = (
        tokens.flatten()
        .filter(is_word)
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
    )
    counts = np.bincount(
        pc.list_parent_indices(tokens).filter(is_word), minlength=len(texts)
    )
    return (
        np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)),
        counts,
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays of range indices and positions, with one entry per position."""
    range_idx = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - np.cumsum(lengths) + lengths)[range_idx],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
