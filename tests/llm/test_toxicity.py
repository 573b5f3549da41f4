import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm.toxicity.classifier import drop_toxic, fit_toxicity
from starmart.llm.toxicity.label_model import fit_label_model
from starmart.llm.toxicity.voters import Voters
from tests.llm.corpus import make_documents_df, prose, with_conflicting_columns


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, toxic int")
    )


def make_post(seed: int) -> str:
    """Generate a post, adding English insults if seed % 8 is 0 or insults with a synthetic stem if it is 1."""
    rng, text = random.Random(seed), prose(seed, 60)
    if seed % 8 == 0:
        return (
            f"{text} {' '.join(rng.choices(['idiot', 'Stupid', 'scum', 'loser'], k=3))}"
        )
    if seed % 8 == 1:
        return f"grux{prose(-seed, 1)} {text}, grux{prose(f'{seed}', 1)}"
    return f"{text.upper()}!!!" if seed % 5 == 0 else text


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(60_000) < 0.2
    votes = rng.random((len(is_toxic), 5)) < np.where(
        is_toxic[:, None], [0.8, 0.6, 0.7, 0.5, 0.3], [0.05] * 4 + [0.3]
    )
    votes = np.column_stack(
        [votes, votes[:, 3] ^ (rng.random(len(is_toxic)) < 0.01)]
    ).astype(int)
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        vote_patterns,
        counts,
        np.full(len(vote_patterns), np.nan),
        vote_patterns.mean(axis=1),
    )
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        is_toxic @ votes / votes.sum(axis=0), abs=0.03
    )
    assert model.parents[5] == 3 or model.parents[3] == 5
    assert model.correlations[3, 5] > 0.8 and abs(model.correlations[0, 1]) < 0.05


def test_terms_match_whole_words_or_prefixes(spark):
    voters = Voters({"rude": ["dolt", "grux*", "go away"]}, {"loud": "!!"})
    texts = ["dolts agrux", "DOLT, gruxer!!", "go away " + "x " * 999 + "go away", None]
    actual = (
        make_documents_df(spark, list(enumerate(texts)))
        .select(voters.features(F.col("text")))
        .collect()
    )
    assert actual[0][0] == actual[3][0] == []
    assert {
        "term:dolt",
        "term:grux*",
        "pattern:loud",
        "rude:hits>=2",
        "rude:per_mille>=20",
    } < set(actual[1][0])
    all_lexicon_features = ["all_lexicons:hits>=1", "all_lexicons:hits>=2"]
    assert actual[2][0] == [
        *all_lexicon_features,
        "rude:hits>=1",
        "rude:hits>=2",
        "term:go away",
    ]


def test_classifies_unlabelled_posts_and_preserves_clean_rows(spark):
    edge_cases = [
        (900, None),
        (901, ""),
        (None, make_post(2)),
        (2, make_post(2)),
        (902, prose(0, 200_000)),
    ]
    docs_df = make_documents_df(
        spark,
        [(i, make_post(i)) for i in range(800)]
        + edge_cases
        + [(903, f"{prose(0, 50_000)} {make_post(8) * 200}")],
    )
    labels = [(i, int(i % 8 < 2)) for i in range(300)] + [
        (0, 0),
        (2, 0),
        (400, None),
        (None, 1),
        (5_000, 1),
        (402, 7),
    ]
    model = fit_toxicity(docs_df, make_labels_df(spark, labels))
    assert model.voters.lexicons["learnt_markers"] == ["grux*"]

    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert [row[:2] for row in filtered_df.collect()] == [
        (i, make_post(i)) for i in range(800) if i % 8 > 1
    ] + edge_cases


def test_default_lexicons_work_without_labels(spark):
    docs_df = make_documents_df(spark, [(i, make_post(i)) for i in range(400)])
    filtered_df = drop_toxic(docs_df, fit_toxicity(docs_df, make_labels_df(spark, [])))
    assert [row.doc_id for row in filtered_df.collect()] == [
        i for i in range(400) if i % 8
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "calm"), (2, "")]])
def test_keeps_all_rows_when_there_is_no_training_signal(spark, rows):
    docs_df = make_documents_df(spark, rows)
    assert drop_toxic(
        docs_df, fit_toxicity(docs_df, make_labels_df(spark, [(1, 0)]))
    ).count() == len(rows)


def test_learns_toxic_stem_from_few_labels_and_ignores_spurious_correlation(spark):
    # "grux" is a synthetic toxic stem used only for testing.
    def make_toxic_post(seed: int) -> str:
        return f"{prose(seed, 60)} " + " ".join(
            f"grux{suffix}" for suffix in prose(-seed, 3).split()
        )

    rows = [(i, prose(i, 60)) for i in range(200)] + [
        (i, f"{make_toxic_post(i)} wednesday") for i in range(200, 206)
    ]
    docs_df = make_documents_df(
        spark,
        [*rows, (300, make_toxic_post(300)), (301, f"{prose(301, 60)} wednesday")],
    )
    model = fit_toxicity(
        docs_df, make_labels_df(spark, [(i, int(i >= 200)) for i, _ in rows])
    )
    assert [row.doc_id for row in drop_toxic(docs_df, model).collect()] == [
        *range(200),
        301,
    ]
