"""Validate corpus queries on the sample tables against SQL and Python references and held-out labels."""

import hashlib
import html
import math
import re
import zlib
from collections import Counter

import pytest

from starmart.llm import queries
from tests.compare import assert_matches_definition, assert_same_rows
from tests.llm.test_repeats import brute_force_remove_repeats
from tests.rows import read_rows, values


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.fixture(scope="module")
def texts(medium_tables) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in read_rows(medium_tables, "documents")
    }


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "near_duplicate_groups", "nearest_embeddings"]
)
def test_query_matches_sql_definition(spark, medium_tables, name):
    assert_matches_definition(
        getattr(queries, name)(spark, medium_tables), name, medium_tables
    )


def test_repeated_passages(spark, medium_tables, texts):
    sizes = [len(text.encode()) for text in texts.values()]
    reference_results = zip(
        texts, sizes, brute_force_remove_repeats(list(texts.values()), 200)
    )
    expected = [
        (doc_id, size, size - len(remaining), span_count, sha256(remaining))
        for doc_id, size, (remaining, span_count) in reference_results
    ]
    assert_same_rows(
        queries.repeated_passages(spark, medium_tables).collect(), expected
    )


def test_document_licenses(spark, medium_tables, texts):
    license_by_notice = {
        "Released under the MIT License.": "MIT",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    }
    license_by_notice[
        "This work is licensed under the GNU General Public License, version 3."
    ] = "GPL-3.0"
    actual = dict(
        values(queries.document_licenses(spark, medium_tables), "doc_id", "licenses")
    )
    assert actual.keys() == texts.keys()
    for notice, license_id in license_by_notice.items():
        ids_with_notice = {
            doc_id for doc_id, text in texts.items() if notice in text.split("\n")
        }
        assert ids_with_notice and ids_with_notice <= {
            doc_id for doc_id in actual if license_id in actual[doc_id].split(",")
        }
    assert all(
        re.search("(?i)licens|rights", texts[doc_id])
        for doc_id in actual
        if actual[doc_id]
    )


def test_document_secrets(spark, medium_tables, texts):
    patterns = {
        "assign": (
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        "access": (r"(AKIA[A-Z0-9]+)", 20),
        "hex": (r"([0-9a-f]+)", 24),
    }

    def compute_expected(text: str) -> tuple:
        spans = [
            (kind, *match.span())
            for kind, (pattern, min_length) in patterns.items()
            for match in re.finditer(pattern, text)
            if len(match[1]) >= min_length
        ]
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        )
        return *(sum(span[0] == kind for span in spans) for kind in patterns), sha256(
            serialized_spans.encode()
        )

    actual = queries.document_secrets(spark, medium_tables).drop("spans").collect()
    assert_same_rows(
        actual, [(doc_id, *compute_expected(text)) for doc_id, text in texts.items()]
    )


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    # These credentials are fake test values.
    cases = [
        (
            f'é😀 Token = "{"0f" * 12}"',
            "assign:3:36,hex:12:36",
            "assign:3:36,hex:12:36",
        ),
        (f"{'1' * 24}api_key=abcdef", "hex:0:25,assign:24:38", "hex:0:25,assign:24:38"),
        ("user=ann secret:abcdef", "assign:9:22", "user:5:8,assign:9:22"),
        ("password=abcde", "", ""),
        (None, "", ""),
    ]
    docs_df = spark.createDataFrame(
        [(doc_id, case[0]) for doc_id, case in enumerate(cases)],
        "doc_id long, text string",
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    actual = values(
        queries.document_secrets(spark, str(tmp_path)), "doc_id", "base_sha256", "spans"
    )
    assert actual == [
        (doc_id, sha256(base_spans.encode()), spans)
        for doc_id, (_, base_spans, spans) in enumerate(cases)
    ]


def test_page_texts(spark, medium_tables):
    def compute_expected(page: dict) -> tuple:
        article = "".join(re.findall("(?s)<article>(.*)</article>", page["html"] or ""))
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        return page["page_id"], page["url"], text, len(text)

    actual = queries.page_texts(spark, medium_tables).collect()
    assert_same_rows(actual, map(compute_expected, read_rows(medium_tables, "pages")))


def test_packed_sequences(spark, medium_tables, texts):
    plan = queries.packed_sequences(spark, medium_tables).collect()
    assert {piece.doc_id for piece in plan} == texts.keys()
    assert sum(piece.n_tokens for piece in plan) > 0.99 * sum(
        piece.capacity for piece in plan if piece.position == 0
    )


def test_toxicity_scores(spark, large_tables):
    scores = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, large_tables).collect()
    }
    assert all(
        row.held_out == (assign_fold(doc_id, 4) == 2) and 0 <= row.score <= 1
        for doc_id, row in scores.items()
    )
    labels = [
        label
        for label in read_rows(large_tables, "labels")
        if scores[label["doc_id"]].held_out
    ]
    confusion_matrix = Counter(
        (label["toxic"], scores[label["doc_id"]].predicted) for label in labels
    )
    assert (
        confusion_matrix[1, 0] + confusion_matrix[0, 1] < 0.08 * confusion_matrix[1, 1]
    )


def test_language_model_scores(spark, medium_tables, texts):
    tokens = {
        doc_id: [*text.encode().lower().split(), None] for doc_id, text in texts.items()
    }
    counts = Counter(
        token
        for doc_id in texts
        if assign_fold(doc_id, 7) != 2
        for token in tokens[doc_id]
    )
    total = counts.total()

    def compute_expected(doc_id: int, doc_tokens: list) -> tuple:
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )
        return (
            doc_id,
            assign_fold(doc_id, 7) == 2,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
            base_score,
        )

    scores = queries.language_model_scores(spark, medium_tables).collect()
    assert_same_rows(
        [row[:6] for row in scores], map(compute_expected, tokens, tokens.values())
    )
    held_out = [row for row in scores if row.held_out]
    compressed = zlib.compress(
        "".join(texts[row.doc_id] for row in held_out).encode().lower(), 9
    )
    assert sum(row.bits_per_byte * row.n_bytes for row in held_out) < 0.9 * 8 * len(
        compressed
    )
