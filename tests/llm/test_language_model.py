import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starmart.llm.language_model import END_OF_TEXT_BYTE, score_documents
from tests.llm.corpus import make_documents_df, prose


class ReferenceContextTree:
    """Reference context-tree weighting model: a bit's probability is the ratio of two weighted probabilities."""

    def __init__(self, texts, depth):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.children = defaultdict(set)
        for (prefix, context, bit), frequency in sum(
            map(self.decisions, texts), Counter()
        ).items():
            self.count(prefix, context, bit, frequency)

    def decisions(self, text):
        padded_bytes = (
            bytes([END_OF_TEXT_BYTE] * self.depth)
            + (text or "").encode().lower()
            + bytes([END_OF_TEXT_BYTE])
        )
        ngram_counts = Counter(
            padded_bytes[i - self.depth : i + 1]
            for i in range(self.depth, len(padded_bytes))
        )
        decision_counts = Counter()
        for ngram, frequency in ngram_counts.items():
            bits = f"{ngram[-1]:08b}"
            decision_counts.update(
                {
                    (
                        bits[:n],
                        ngram[-2::-1] if self.depth else b"",
                        int(bits[n]),
                    ): frequency
                    for n in range(8)
                }
            )
        return decision_counts

    def count(self, prefix, context, bit, delta):
        for length in range(self.depth + 1):
            self.counts[prefix, context[:length]][bit] += delta
            self.children[prefix, context[:length]].add(context[: length + 1])

    def log_weighted(self, prefix, context=b""):
        zeros, ones = self.counts[prefix, context]
        kt_log_prob = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if len(context) == self.depth:
            return kt_log_prob
        children_log_prob = sum(
            self.log_weighted(prefix, child) for child in self.children[prefix, context]
        )
        return max(kt_log_prob, children_log_prob) + math.log(
            (1 + math.exp(-abs(kt_log_prob - children_log_prob))) / 2
        )

    def score(self, text):
        total_log_prob = 0
        for (prefix, context, bit), frequency in self.decisions(text).items():
            log_prob_before = self.log_weighted(prefix)
            self.count(prefix, context, bit, 1)
            total_log_prob += frequency * (self.log_weighted(prefix) - log_prob_before)
            self.count(prefix, context, bit, -1)
        return total_log_prob / math.log(10)


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


@pytest.mark.parametrize("depth, head_keys", [(4, 100_000), (2, 5), (0, 0)])
def test_scores_match_reference_implementation(spark, scratch, depth, head_keys):
    rows = [(i, prose(i, 2 * i, vocabulary=12)) for i in range(9)]
    rows += [
        (10, None),
        (11, "KA Lo\tÉ \0 😀"),
        (12, "unseen words"),
        (13, "twice"),
        (13, "twice"),
        (13, "once"),
    ]
    rows += [(None, "ka lo"), (14, "ka lo " * 400_000)]
    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id % 3]
    tree = ReferenceContextTree(train_texts, depth)
    token_counts = Counter(token for text in train_texts for token in tokens(text))
    denominator = token_counts.total() + len(token_counts) + 1

    results = score_documents(
        make_documents_df(spark, rows),
        F.col("doc_id") % 3 != 0,
        scratch,
        depth,
        head_keys,
    ).collect()
    results.sort(key=lambda row: (str(row.doc_id), row.n_bytes))
    rows.sort(key=lambda row: (str(row[0]), len(row[1] or "")))
    for row, (doc_id, text) in zip(results, rows, strict=True):
        doc_tokens = tokens(text)
        assert (row.doc_id, row.held_out) == (doc_id, doc_id is None or doc_id % 3 == 0)
        assert (row.n_tokens, row.train_tokens) == (
            len(doc_tokens),
            token_counts.total(),
        )
        assert row.n_known == sum(token in token_counts for token in doc_tokens)
        assert row.base_score == pytest.approx(
            sum(
                math.log10((token_counts[token] + 1) / denominator)
                for token in doc_tokens
            )
        )
        assert row.score == pytest.approx(
            tree.score(text), rel=1e-6, abs=2e-8 * row.n_bytes
        )
        assert row.bits_per_byte == pytest.approx(
            -row.score / math.log10(2) / (len((text or "").encode()) + 1)
        )


def test_untrained_model_scores_eight_bits_per_byte(spark, scratch):
    row = score_documents(
        make_documents_df(spark, [(1, "a b")]), F.lit(False), scratch, depth=1
    ).first()
    assert (row.bits_per_byte, row.base_score, row.n_known, row.train_tokens) == (
        pytest.approx(8),
        0,
        0,
        0,
    )


def test_empty_table_returns_no_scores(spark, scratch):
    assert (
        score_documents(
            make_documents_df(spark, []), F.lit(True), scratch, depth=1
        ).collect()
        == []
    )
