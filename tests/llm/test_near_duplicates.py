from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from starmart.llm.batches import mix64
from starmart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from starmart.llm.sketches import compute_similarity_sketches
from starmart.sources import scratch as scratch_module
from tests.llm.corpus import make_documents_df, apply_random_edits, prose
from tests.test_query_plans import is_shuffled


def brute_force_clusters(rows, threshold_percent):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + 5])
            for i in range(max(len(words) - 4, 1) if words else 0)
        }
    component_ids = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                doc_id: low if label == high else label
                for doc_id, label in component_ids.items()
            }
    return {
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in component_ids.items()
    }


@pytest.mark.parametrize("size", [5, 40, 3_000])
def test_sketches_are_dense_and_estimate_jaccard_similarity(size):
    estimates = []
    for trial in range(30):
        elements = mix64(np.arange(size, dtype=np.uint64) + np.uint64(trial * size))
        sets = [elements, elements[: size * 4 // 5], elements[:1]]
        sketches = compute_similarity_sketches(
            np.concatenate(sets), np.cumsum([0, *map(len, sets)]), 180
        )
        assert sketches.max() < np.iinfo(np.uint64).max
        estimates.append((sketches[0] == sketches[1]).mean())
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.02)
    assert np.std(estimates) < 0.045


@pytest.mark.parametrize("block_shingles", [400_000, 12_000], ids=["roomy", "crowded"])
def test_clusters_match_brute_force(spark, scratch, block_shingles):
    original = prose(1, 150)
    passage = prose(2, 60)
    chain_words = prose(3, 400).split()
    long_text = prose(4, 30_000)
    words = prose(5, 24).split()
    texts = [apply_random_edits(original, 0, 5)]
    texts += [apply_random_edits(original, i, 1 + i % 5) for i in range(1, 80)] + [
        original
    ] * 20
    texts += [apply_random_edits(texts[i], 100 + i, 1) for i in range(0, 80, 3)]
    texts += [f"{passage} {prose(10 + i, 5 + i % 12)}" for i in range(60)]
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 6)]
    # Boundary cases: 17 of 20 shared shingles meets the 0.85 threshold, but 16 of 19 does not.
    texts += [" ".join(words), " ".join(words[:21]), prose(6, 23), prose(6, 20)]
    texts += [
        long_text,
        apply_random_edits(long_text, 1, 50),
        "Few  words\there",
        "few words here",
        "É",
        "é",
        "a " * 9,
        "a " * 5,
        "a " * 4,
    ]
    texts += [None, None, "", " \n", "a b", "a b"]
    rows = list(enumerate(texts))
    config = SimilarityConfig(threshold=0.85, block_shingles=block_shingles)
    actual = cluster_near_duplicates(
        make_documents_df(spark, rows), scratch, config
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(brute_force_clusters(rows, 85))


def test_keeps_one_unmodified_row_per_cluster(spark, scratch):
    first_text = prose(1, 100)
    second_text = prose(2, 100)
    rows = [
        (5, first_text),
        (3, apply_random_edits(first_text, 1, 2)),
        (7, second_text),
        (7, second_text),
        (7, "zz"),
        (8, "zz"),
    ]
    rows += [(None, first_text), (None, first_text), (9, None), (10, None)]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df, scratch)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [rows[1], rows[2], *rows[6:]]
    )


def test_empty_input_returns_no_clusters(spark, scratch):
    assert (
        cluster_near_duplicates(make_documents_df(spark, []), scratch).collect() == []
    )


def test_texts_sharing_an_id_cluster_only_with_their_near_duplicates(spark, scratch):
    same_id_rows = [(50, prose(i, 100)) for i in range(1_000)]
    near_duplicates = [
        (1_000 + i, apply_random_edits(text, i, 1))
        for i, (_, text) in enumerate(same_id_rows)
    ]
    clusters_df = cluster_near_duplicates(
        make_documents_df(
            spark, [*same_id_rows, *near_duplicates, (7, prose("other", 100))]
        ),
        scratch,
    )
    assert Counter(row.component_id for row in clusters_df.collect()) == {
        50: 2_000,
        7: 1,
    }


def test_texts_without_a_candidate_are_never_shuffled(
    spark, scratch, tmp_path, settings, no_broadcasts, monkeypatch
):
    settings({"spark.sql.maxMetadataStringLength": 1_000})
    rows = [(doc_id, prose(doc_id, 100)) for doc_id in range(50)] + [
        (50, apply_random_edits(prose(0, 100), 1, 1))
    ] * 2
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "all-texts"))
    source_scans = []
    original_write = scratch_module.write_measured

    def write_and_record_scans(df, *args):
        plan = df._jdf.queryExecution().executedPlan().toString()
        metrics = original_write(df, *args)
        if "all-texts" in plan:
            source_scans.append((is_shuffled(plan, "all-texts"), metrics["row_count"]))
        return metrics

    monkeypatch.setattr(scratch_module, "write_measured", write_and_record_scans)
    actual = cluster_near_duplicates(
        spark.read.parquet(str(tmp_path / "all-texts")), scratch
    ).collect()
    assert [(row.doc_id, row.component_id) for row in actual if not row.kept] == [
        (50, 0)
    ] * 2
    assert source_scans == [(False, 52), (False, 3)]
