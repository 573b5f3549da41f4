from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.packing import (
    pack_best_fit,
    materialize_sequences,
    pack_documents,
    compute_training_costs,
)
from starmart.llm.tokenizer import Tokenizer
from tests.llm.corpus import make_documents_df, prose

COSTS = compute_training_costs([32, 64, 256], overhead=8, attention=512)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer()


def test_assigns_items_to_best_fit_bin():
    assert pack_best_fit([7, 5, 4, 1], {10: 10}) == (
        [0, 1, 1, 1],
        [0, 0, 5, 9],
        [10, 10],
    )


def test_selects_capacity_with_lowest_cost_per_token():
    assert pack_best_fit([6, 6, 6], {10: 10, 20: 25})[2] == [20]
    assert pack_best_fit([6, 6, 6], {10: 10, 20: 35})[2] == [10, 10, 10]


def test_bin_shrinks_when_planned_item_is_assigned_to_another_bin():
    assert pack_best_fit([15, 10, 5], {10: 10, 20: 14}) == (
        [0, 1, 0],
        [0, 0, 15],
        [20, 10],
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 256), max_size=60))
def test_bins_have_no_gaps_and_use_smallest_sufficient_capacity(sizes):
    sizes.sort(reverse=True)
    bin_ids, positions, capacities = pack_best_fit(sizes, COSTS)
    bin_loads = Counter()
    for size, bin_id, position in zip(sizes, bin_ids, positions, strict=True):
        assert position == bin_loads[bin_id]
        bin_loads[bin_id] += size
    assert capacities == [
        min(capacity for capacity in COSTS if capacity >= bin_loads[bin_id])
        for bin_id in range(len(bin_loads))
    ]


def test_documents_round_trip_through_packed_sequences(spark, scratch, tokenizer):
    rows = [(i, prose(i, i % 70)) for i in range(300)]
    rows += [
        (300, prose(0, 5_000)),
        (301, "x" * 20_000),
        (302, None),
        (303, "<|endoftext|> 😀"),
        (None, "no id"),
    ]
    rows += [(304, "twice"), (304, "twice"), (304, "another")]
    docs_df = make_documents_df(spark, rows)
    encoding = tokenizer.encoding()
    plan_df = scratch.keep(
        pack_documents(docs_df, tokenizer, scratch, COSTS, pieces_per_shard=200)
    )
    sequences = {
        row.sequence_id: row
        for row in materialize_sequences(plan_df, docs_df, tokenizer).collect()
    }

    unpacked, tokens = [], []
    for piece in plan_df.orderBy("doc_id", "text_hash", "token_offset").collect():
        sequence = sequences[piece.sequence_id]
        assert piece.position in sequence.starts and piece.token_offset % 256 == 0
        tokens += sequence.tokens[piece.position : piece.position + piece.n_tokens]
        if tokens[-1] == encoding.n_vocab:
            unpacked.append((piece.doc_id, encoding.decode(tokens[:-1])))
            assert piece.doc_id == 301 or tokens[:-1] == encoding.encode_ordinary(
                unpacked[-1][1]
            )
            tokens = []
    assert Counter(unpacked) == Counter((doc_id, text or "") for doc_id, text in rows)

    assert all(len(row.tokens) <= row.capacity for row in sequences.values())
    assert sum(len(row.tokens) for row in sequences.values()) > 0.98 * sum(
        row.capacity for row in sequences.values()
    )
    repartitioned_plan_df = pack_documents(
        docs_df.repartition(5), tokenizer, scratch, COSTS, pieces_per_shard=200
    )
    assert Counter(repartitioned_plan_df.collect()) == Counter(plan_df.collect())


def test_empty_input_returns_no_sequences(spark, scratch, tokenizer):
    assert (
        pack_documents(make_documents_df(spark, []), tokenizer, scratch).collect() == []
    )


def test_heavily_duplicated_rows_do_not_skew_shards(
    spark, scratch, tokenizer, no_broadcasts
):
    rows = [(None, "the same notice")] * 1_005 + [
        (i, prose(i, 5)) for i in range(1_000)
    ]
    docs_df = make_documents_df(spark, rows)
    plan_df = scratch.keep(
        pack_documents(docs_df, tokenizer, scratch, COSTS, pieces_per_shard=100)
    )
    shard_sizes = Counter(piece.sequence_id >> 32 for piece in plan_df.collect())
    assert shard_sizes.total() == len(rows) and max(shard_sizes.values()) < 250
    encode = tokenizer.encoding().encode_ordinary
    total_tokens = sum(
        len(row.tokens)
        for row in materialize_sequences(plan_df, docs_df, tokenizer).collect()
    )
    assert total_tokens == sum(len(encode(text)) + 1 for _, text in rows)
