import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starmart.llm.decontamination import find_benchmark_overlap, drop_contaminated
from tests.llm.corpus import (
    ascii_lower,
    make_documents_df,
    prose,
    with_conflicting_columns,
)

BENCHMARK_WORDS = prose("item", 30).split()


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def brute_force_overlap(rows, items, window_words):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for i in range(max(len(words) - window_words + 1, 1) if words else 0):
            item_ids_by_ngram[tuple(words[i : i + window_words])].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in ngram_lengths:
            for i in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(tuple(words[i : i + length])):
                    matched_positions.update(range(i, i + length))
                    matched_item_ids |= item_ids - {None}
        yield doc_id, len(words), len(matched_positions), tuple(
            sorted(matched_positions)
        ), tuple(sorted(matched_item_ids))


def collect_overlap(spark, scratch, rows, items, **options):
    for row in find_benchmark_overlap(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        scratch,
        **options,
    ).collect():
        matched_positions = tuple(
            i for span in row.spans for i in range(span.start, span.end)
        )
        yield row.doc_id, row.n_words, row.n_hit, matched_positions, tuple(row.item_ids)


def test_finds_all_shared_windows_and_ignores_partial_matches(spark, scratch):
    items = [
        (10, " ".join(BENCHMARK_WORDS)),
        (9, " ".join(BENCHMARK_WORDS[5:16])),
        (9, "Émile zola"),
        (3, "la " * 12),
        (4, "lonely"),
    ]
    items += [
        (5, "one two three four five six seven"),
        (6, None),
        (7, "?!"),
        (None, "has no id"),
        (10, " ".join(BENCHMARK_WORDS)),
    ]
    rows = [
        *[
            (
                i,
                f"{prose(i, 495 + i)} {' '.join(BENCHMARK_WORDS[i : i + 10])} {prose(-i, i % 3)}",
            )
            for i in range(21)
        ],
        *[
            (100 + i, " ".join(["x", *BENCHMARK_WORDS[i : i + 9], "y"]))
            for i in range(21)
        ],
        (200, ",\n".join(BENCHMARK_WORDS).replace("k", "K")),
        (201, "émile zola, Émile ZOLA"),
        (202, "la " * 2_000),
        (203, "one two three four five six; lonely one two three four five six seven"),
        (204, f"{prose(0, 50_000)} {' '.join(BENCHMARK_WORDS)}"),
        (205, None),
        (206, ""),
        (207, "it has no id"),
        (207, "it has no id"),
        (207, "clean"),
        (None, "lonely"),
    ]
    assert Counter(collect_overlap(spark, scratch, rows, items)) == Counter(
        brute_force_overlap(rows, items, 10)
    )


@pytest.mark.parametrize("window, gram", [(7, 3), (3, 6)])
def test_overlap_is_exact_with_hash_ties_saturated_filter_and_no_broadcast(
    spark, scratch, no_broadcasts, window, gram
):
    rows = [(i, prose(i, 20 * i, vocabulary=3)) for i in range(40)]
    items = [(i, prose(f"item {i}", 5 + i, vocabulary=3)) for i in range(12)]
    actual = collect_overlap(
        spark,
        scratch,
        rows,
        items,
        window_words=window,
        gram_words=gram,
        filter_slots=1,
    )
    assert Counter(actual) == Counter(brute_force_overlap(rows, items, window))


def test_drop_contaminated_preserves_clean_rows_and_schema(spark, scratch):
    docs_df = make_documents_df(
        spark, [(1, "a leak"), (1, "clean"), (1, "clean"), (None, "leak"), (None, None)]
    )
    clean_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, [(1, "Leak!")]), scratch
    )
    assert clean_df.dtypes == docs_df.dtypes
    assert Counter(row[:2] for row in clean_df.collect()) == {
        (1, "clean"): 2,
        (None, None): 1,
    }


def test_empty_tables(spark, scratch):
    assert list(collect_overlap(spark, scratch, [], [(1, "a")])) == []
    assert list(collect_overlap(spark, scratch, [(1, "a b")], [])) == [
        (1, 2, 0, (), ())
    ]


def test_distinguishes_null_id_rows_despite_32_bit_hash_collision(spark, scratch):
    texts_df = spark.range(400_000).select(
        F.md5(F.col("id").cast("string")).alias("text")
    )
    collisions_df = (
        texts_df.groupBy(F.hash("text"))
        .agg(F.collect_list("text").alias("texts"))
        .filter(F.size("texts") == 2)
    )
    leaked_text, clean_text = collisions_df.first().texts
    docs_df = make_documents_df(spark, [(None, leaked_text), (None, clean_text)])
    assert [
        row.text
        for row in drop_contaminated(
            docs_df, make_benchmark_df(spark, [(1, leaked_text)]), scratch
        ).collect()
    ] == [clean_text]
