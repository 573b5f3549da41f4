"""Word shingling, fast similarity sketches, LSH banding and exact Jaccard clustering within a block of shingle sets."""

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from starmart.llm.batches import find_run_starts, mix64, expand_ranges, hash_words

_EMPTY_BIN = np.iinfo(np.uint64).max
_VALUE_BITS = 40
_MATRIX_CELLS = 1 << 21


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct word shingles as sorted 64-bit hashes, and the offsets of the sets.

    A text with fewer than ``shingle_size`` words produces a single shingle, and a text with no words produces none.
    """
    word_hashes, word_counts = hash_words(texts)
    # Zero-pad after each text so that short texts still fill one shingle.
    padded = np.insert(word_hashes, np.repeat(np.cumsum(word_counts), shingle_size), 0)
    hashes = padded[: len(padded) - shingle_size + 1]
    for shift in range(1, shingle_size):
        hashes = mix64(hashes) + padded[shift : shift + len(hashes)]

    shingle_counts = np.maximum(
        word_counts - shingle_size + 1, np.minimum(word_counts, 1)
    )
    text_indices, positions = expand_ranges(
        np.cumsum(word_counts + shingle_size) - word_counts - shingle_size,
        shingle_counts,
    )
    shingles = hashes[positions]
    for start, end in pairwise([0, *np.cumsum(shingle_counts).tolist()]):
        shingles[start:end].sort()
    distinct_indices = find_run_starts(text_indices, shingles)
    return shingles[distinct_indices], np.searchsorted(
        text_indices[distinct_indices], np.arange(len(texts) + 1)
    )


def compute_similarity_sketches(
    elements: np.ndarray, offsets: np.ndarray, num_bins: int
) -> np.ndarray:
    """Compute a sketch of ``num_bins`` bins for each set.

    Two sketches agree in a bin with probability equal to the Jaccard similarity of their sets.

    Each round hashes every element to a bin and a value, and a bin keeps the minimum value from the earliest round
    that hits it. A set is done once all its bins are filled. After ``num_bins`` rounds, each further round sends all
    elements to one bin in turn, so a non-empty set never has empty bins. The fraction of matching bins satisfies
    Chernoff bounds (Dahlgaard, Knudsen and Thorup, "Fast similarity sketching", 2017).
    """
    set_sizes = np.diff(offsets)
    sketches = np.full((len(set_sizes), num_bins), _EMPTY_BIN, np.uint64)
    active_sets = np.flatnonzero(set_sizes)
    row_offsets = np.repeat(active_sets * num_bins, set_sizes[active_sets])
    for round_index, seed in enumerate(
        mix64(np.arange(1, 2 * num_bins + 1, dtype=np.uint64))
    ):
        if not len(active_sets):
            break
        hashes = mix64(elements ^ seed)
        random_bins = (
            (hashes >> _VALUE_BITS) * np.uint64(num_bins) >> (64 - _VALUE_BITS)
        ).view(np.int64)
        values = hashes & np.uint64((1 << _VALUE_BITS) - 1) | np.uint64(
            round_index << _VALUE_BITS
        )
        np.minimum.at(
            sketches.reshape(-1),
            row_offsets
            + (random_bins if round_index < num_bins else round_index - num_bins),
            values,
        )
        has_empty_bin = sketches[active_sets].max(axis=1) == _EMPTY_BIN
        if not has_empty_bin.all():
            element_mask = np.repeat(has_empty_bin, set_sizes[active_sets])
            active_sets = active_sets[has_empty_bin]
            elements = elements[element_mask]
            row_offsets = row_offsets[element_mask]
    return sketches


def compute_num_bands(threshold: float, band_width: int, miss_rate: float) -> int:
    """Return the fewest LSH bands that give a false negative rate of at most ``miss_rate`` at ``threshold``."""
    return (
        1
        if threshold == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-(threshold**band_width)))
    )


def hash_bands(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each sketch together with its band number."""
    band_hashes = np.arange(1, num_bands + 1, dtype=np.uint64)
    for bin_values in np.hsplit(sketches, sketches.shape[1] // num_bands):
        band_hashes = mix64(mix64(band_hashes) + bin_values)
    return band_hashes.view(np.int64)


def cluster_by_jaccard(
    elements: np.ndarray, set_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Label each set with the lowest set index in its connected component.

    Two sets are linked if their exact Jaccard similarity is at least ``threshold``. Intersection sizes are computed
    by multiplying binary incidence matrices over the elements that appear in at least two sets.
    """
    num_sets = len(set_sizes)
    _, element_ids, frequencies = np.unique(
        elements, return_inverse=True, return_counts=True
    )
    is_shared = frequencies[element_ids] > 1
    rows = np.repeat(np.arange(num_sets), set_sizes)[is_shared]
    columns = (np.cumsum(frequencies > 1) - 1)[element_ids[is_shared]]
    num_columns = np.count_nonzero(frequencies > 1)
    block_width = max(_MATRIX_CELLS // num_sets, 1)
    intersection_sizes = np.zeros((num_sets, num_sets), np.int64)
    for block_start in range(0, num_columns, block_width):
        matrix = np.zeros(
            (num_sets, min(block_width, num_columns - block_start)), np.float32
        )
        in_block = (columns >= block_start) & (columns < block_start + block_width)
        matrix[rows[in_block], columns[in_block] - block_start] = 1
        intersection_sizes += (matrix @ matrix.T).astype(np.int64)

    union_sizes = set_sizes[:, None] - intersection_sizes + set_sizes
    adjacency = (intersection_sizes > 0) & (
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )
    np.fill_diagonal(adjacency, True)
    labels = np.arange(num_sets)
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, num_sets).min(axis=1), labels
    ):
        labels = min_labels[min_labels]
    return labels
