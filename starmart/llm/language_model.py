"""Score documents with language models trained on the corpus.

Both models train on the rows that match the ``is_training`` condition and score every row. They return one row per
input row regardless of id, and duplicate rows count once per occurrence in training. ASCII letters are lowercased.
Every text ends with an end-of-text marker, so a null or empty text consists of just that marker. With no training rows
the models are uniform. Words are identified by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import flatten_to_bytes, hash_words
from starmart.llm.columns import row_key, text_or_empty
from starmart.llm.context_tree import MAX_DEPTH, compute_ngram_log_probabilities
from starmart.llm.tallies import MAX_FREQUENT_KEYS, count_keys, sum_values
from starmart.llm.workspace import workspace
from starmart.sources.scratch import Scratch

DEPTH = 4
# This byte never occurs in UTF-8. It terminates each text and left-pads the initial context.
END_OF_TEXT_BYTE = 0xFF
_NGRAMS_PER_BLOCK = 1 << 19


def score_documents(
    docs: DataFrame,
    is_training: Column,
    scratch: Scratch,
    depth: int = DEPTH,
    max_broadcast_keys: int = MAX_FREQUENT_KEYS,
) -> DataFrame:
    """Score documents with context-tree weighting over the previous ``depth`` bytes and an add-one unigram baseline.

    Returns ``doc_id`` and ``held_out``; the context tree's log10 probability as ``score``, with ``n_bytes`` and the
    code length ``bits_per_byte``; and the word model's log10 probability as ``base_score``, with ``n_tokens``,
    ``n_known`` (tokens seen in training) and ``train_tokens``. End-of-text markers count as both bytes and tokens. The
    models are stored as tables; ``max_broadcast_keys`` limits how much is broadcast and does not affect the result.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from 0 to {MAX_DEPTH}")
    texts = docs.select(
        row_key(),
        text_or_empty(),
        F.coalesce(is_training, F.lit(False)).alias("training"),
    )
    byte_scores = _score_with_context_tree(texts, scratch, depth, max_broadcast_keys)
    word_scores = _score_with_word_model(
        texts, scratch, max_broadcast_keys
    ).dropDuplicates(["row_key"])
    return (
        byte_scores.join(word_scores, "row_key")
        .select("row_key.doc_id", "*")
        .drop("row_key")
    )


def _score_with_context_tree(
    texts: DataFrame, scratch: Scratch, depth: int, max_broadcast_keys: int
) -> DataFrame:
    extract_ngrams = partial(_iter_byte_ngrams, depth=depth)
    with workspace(texts.sparkSession, "context-tree") as local_scratch:
        log_probs = local_scratch.keep(
            compute_ngram_log_probabilities(
                local_scratch.keep(count_keys(texts, extract_ngrams)),
                depth,
                local_scratch,
            )
        )
        scores = sum_values(
            texts, extract_ngrams, log_probs, local_scratch, max_broadcast_keys
        ).select(
            "row_key",
            (~F.col("training")).alias("held_out"),
            F.col("total").alias("score"),
            F.col("n_keys").alias("n_bytes"),
            (-F.col("total") * math.log2(10) / F.col("n_keys")).alias("bits_per_byte"),
        )
        return scratch.keep(scores)


def _score_with_word_model(
    texts: DataFrame, scratch: Scratch, max_broadcast_keys: int
) -> DataFrame:
    with workspace(texts.sparkSession, "word-counts") as local_scratch:
        metric_exprs = {
            "total": F.sum("trained"),
            "distinct": F.count_if(F.col("trained") > 0),
        }
        word_counts, metrics = local_scratch.keep_measured(
            count_keys(texts, _iter_word_tokens), **metric_exprs
        )
        train_tokens = metrics["total"] or 0
        log_probs = word_counts.withColumn(
            "value",
            F.log10((F.col("trained") + 1) / (train_tokens + metrics["distinct"] + 1)),
        )
        scores = sum_values(
            texts, _iter_word_tokens, log_probs, local_scratch, max_broadcast_keys
        ).select(
            "row_key",
            F.col("total").alias("base_score"),
            F.col("n_keys").alias("n_tokens"),
            F.col("n_trained").alias("n_known"),
            F.lit(train_tokens).cast("long").alias("train_tokens"),
        )
        return scratch.keep(scores)


def _iter_byte_ngrams(
    texts: pa.Array, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each byte and end-of-text marker with its ``depth`` preceding bytes, in blocks to limit memory use."""
    data, offsets = flatten_to_bytes(pc.ascii_lower(texts))
    ngram_size = depth + 1
    padded_bytes = np.append(
        np.insert(data, np.repeat(offsets, ngram_size), END_OF_TEXT_BYTE),
        np.zeros(8, np.uint8),
    )
    ngrams = np.ndarray(len(padded_bytes) - 8, "<i8", padded_bytes, offset=1, strides=1)
    # A text has one n-gram per byte plus one for its marker. The next ``depth`` positions are padding between texts.
    ngram_counts = np.diff(offsets) + 1
    starts = offsets[:-1] + ngram_size * np.arange(len(texts))
    is_ngram = np.ones(len(ngrams), bool)
    is_ngram[(starts + ngram_counts)[:, None] + np.arange(depth)] = False
    for block_start in range(0, starts[-1] + ngram_counts[-1], _NGRAMS_PER_BLOCK):
        block_end = min(block_start + _NGRAMS_PER_BLOCK, starts[-1] + ngram_counts[-1])
        block = (ngrams[block_start:block_end] & ((1 << 8 * ngram_size) - 1))[
            is_ngram[block_start:block_end]
        ]
        yield block, np.clip(starts + ngram_counts, block_start, block_end) - np.clip(
            starts, block_start, block_end
        )


def _iter_word_tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's word hashes followed by an end-of-text marker (hash 0), with per-text token counts."""
    word_hashes, word_counts = hash_words(texts)
    yield np.insert(
        word_hashes.view(np.int64), np.cumsum(word_counts), 0
    ), word_counts + 1
