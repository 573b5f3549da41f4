import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.anchors import iter_anchored_segments
from starmart.llm.batches import flatten_to_bytes
from starmart.llm.bwt import (
    compute_bounded_lcp,
    find_repeated_windows,
    build_suffix_array,
)
from starmart.llm.repeats import remove_repeated_substrings
from tests.llm.corpus import make_documents_df, apply_random_edits, prose

TEXTS = st.lists(st.text("ab\0é", max_size=40), min_size=1, max_size=5)


def brute_force_remove_repeats(
    texts: list[str | None], window_size: int
) -> list[tuple[bytes, int]]:
    """Remove repeated byte windows and return the remaining bytes and removed span count for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[i : i + window_size]
        for text in encoded
        for i in range(len(text) - window_size + 1)
    )
    results = []
    for text in encoded:
        removal_mask = np.zeros(len(text), bool)
        for i in range(len(text) - window_size + 1):
            if window_counts[text[i : i + window_size]] > 1:
                removal_mask[i : i + window_size] = True
        span_count = np.count_nonzero(np.diff(removal_mask.astype(int), prepend=0) == 1)
        results.append(
            (np.frombuffer(text, np.uint8)[~removal_mask].tobytes(), span_count)
        )
    return results


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=60), st.integers(1, 20))
def test_bounded_lcp_matches_brute_force(text, limit):
    symbols = np.frombuffer(text.encode(), np.uint8).astype(np.uint16)
    suffix_array = build_suffix_array(symbols, limit)
    rotations = sorted((text * (limit + 1))[i : i + limit] for i in range(len(text)))
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip(rotations, rotations[1:])
    ]
    assert compute_bounded_lcp(symbols[suffix_array - 1], limit).tolist() == [
        -1,
        *expected,
        -1,
    ]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 12))
def test_repeated_windows_do_not_cross_document_boundaries(texts, window_size):
    data, offsets = flatten_to_bytes(pa.array(texts))
    starts = [
        i
        for start, end in zip(offsets, offsets[1:])
        for i in range(start, end - window_size + 1)
    ]
    window_counts = Counter(data[i : i + window_size].tobytes() for i in starts)
    expected = [
        i for i in starts if window_counts[data[i : i + window_size].tobytes()] > 1
    ]
    assert find_repeated_windows(data, offsets, window_size).tolist() == expected


@settings(deadline=None)
@given(TEXTS, st.integers(1, 6), st.integers(0, 6))
def test_every_window_is_in_one_segment_and_equal_windows_share_an_anchor(
    texts, anchor_length, extra_length
):
    data, offsets = flatten_to_bytes(pa.array(texts))
    window_size = anchor_length + extra_length
    anchors = {}
    covered_starts = []
    for segments in iter_anchored_segments(data, offsets, window_size, anchor_length):
        for start, end, anchor in zip(segments.start, segments.end, segments.anchor):
            covered_starts += range(start, end)
            assert all(
                anchors.setdefault(data[i : i + window_size].tobytes(), anchor)
                == anchor
                for i in range(start, end)
            )
    assert covered_starts == [
        i
        for start, end in zip(offsets, offsets[1:])
        for i in range(start, end - window_size + 1)
    ]


@pytest.mark.parametrize("shard_bytes", [1 << 18, 3_000], ids=["roomy", "crowded"])
def test_substring_removal_matches_brute_force(spark, scratch, shard_bytes):
    original = prose(1, 300)
    passage = prose(2, 60)
    long_text = prose(3, 40_000)
    min_length_passage = prose(4, 60).replace("é", "e")[:200]
    rows = [
        *[(i, apply_random_edits(original, i, i % 4)) for i in range(20)],
        *[
            (100 + i, f"{prose(100 + i, 20)} {passage} {prose(200 + i, 20)}")
            for i in range(30)
        ],
        (200, f"{long_text} {passage} {long_text[70_000:71_000]}"),
        (201, f"<{min_length_passage}>"),
        (202, f"[{min_length_passage}]"),
        (203, f"({min_length_passage[:199]})"),
        (204, "a" * 201),
        (205, "b" * 200),
        (206, "ha " * 3_000),
        (207, passage[:150]),
        (208, passage[150:300]),
        (209, None),
        (210, ""),
        (211, prose(5, 50)),
        (211, prose(5, 50)),
        (211, prose(6, 50)),
        (None, f"{prose(7, 50)} {passage}"),
    ]
    actual = remove_repeated_substrings(
        make_documents_df(spark, rows), scratch, shard_bytes=shard_bytes
    ).collect()
    expected = brute_force_remove_repeats([text for _, text in rows], 200)
    assert Counter(
        (row.doc_id, row.n_bytes, bytes(row.kept), len(row.spans)) for row in actual
    ) == Counter(
        (doc_id, len((text or "").encode()), *result)
        for (doc_id, text), result in zip(rows, expected)
    )


def test_empty_input_returns_no_rows(spark, scratch):
    assert (
        remove_repeated_substrings(make_documents_df(spark, []), scratch).collect()
        == []
    )
