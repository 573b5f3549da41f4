import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.llm.extraction.boosting import fit_trees
from starmart.llm.extraction.dom import Forest
from starmart.llm.extraction.features import NodeArrays, compute_node_features
from starmart.llm.extraction.layouts import generate_labelled_pages
from starmart.llm.extraction.main_text import (
    decode,
    default_model,
    extract_texts,
    fit_model,
    extract_main_text,
)
from tests.llm.corpus import prose, with_conflicting_columns

# These synthetic pages are handwritten and independent of the layouts the model is trained on.
A = prose(1, 45)
B = prose(2, 70)
C = prose(3, 25)
JUNK = prose(4, 14)
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(6))
PAGES = {
    "semantic": (
        f"<header><h1><a href=/>Site</a></h1><nav><ul>{LINKS}</ul></nav></header><main><article><h1>Title</h1>"
        f"<p>{A}</p><aside>{JUNK}</aside><h2>Part</h2><p>{B}</p></article><section id=comments><h3>Comments</h3>"
        f"<article><p>{prose(5, 300)}</p></article></section></main><footer>{JUNK}</footer>",
        f"Title {A} Part {B}",
    ),
    "class names": (
        f'<body class="has-sidebar"><div class="cookieBanner">{JUNK}<button>OK</button></div><div id="menu"><ul>{LINKS}'
        f'</ul></div><div class="post"><h1>Title</h1><p>{A}</p><div class="ad-slot">{JUNK}</div><p>{B}</p></div>'
        f'<div class="sidebar"><p>{C}</p></div><div class="site-footer">{JUNK}</div>',
        f"Title {A} {B}",
    ),
    "no names": (
        f"<div class=x1><ul>{LINKS}</ul></div><div class=x2><h1>Title</h1><p>{A}</p><p>{B}</p><p>{C}</p></div>"
        f"<div class=x3><h3>More</h3><ul>{LINKS}</ul></div><div class=x4>{JUNK}</div>",
        f"Title {A} {B} {C}",
    ),
    "unnamed comments": (
        f"<nav><ul>{LINKS}</ul></nav><main><article><h1>Title</h1><p>{A}</p><p>{C}</p></article>"
        f"<section><h2>Your say</h2><p>{B}</p><p>{JUNK}</p><p>{B}</p></section></main>",
        f"Title {A} {C}",
    ),
    "two boxes": (
        f"<div><ul>{LINKS}</ul></div><div><div class=k><h1>Title</h1><p>{A}</p></div><div class=ad>{JUNK}</div>"
        f"<div class=k><p>{B}</p><p>{C}</p></div></div><div>{JUNK}</div>",
        f"Title {A} {B} {C}",
    ),
    "a table": (
        f"<table><tr><td><ul>{LINKS}</ul><td><h1>Title</h1>{A}<br><br>{B}</table><div>{JUNK}</div>",
        f"Title {A} {B}",
    ),
    "lists, quotes and a form": (
        f"<article><p>{A}<ul><li>one<li>two</ul><blockquote>{C}</blockquote><form><p>{JUNK}</p><input></form><p>{B}",
        f"{A} one two {C} {B}",
    ),
    "markup": (
        "<title>No</title><style>p{}</style><script>a='</p>'</script><![odd]><article><!-- no --><h1>A &amp; B</h1>"
        f"<p><b>un</b>cut &lt;i&gt;\n\t caf&#233; <a href=#>link</a>.<p><i>{A}<br>end<p hidden>{JUNK}</article>",
        f"A & B uncut <i> café link. {A} end",
    ),
    "a short article": (
        f"<nav><ul>{LINKS}</ul></nav><div class=ad>{A}</div><article><p>Hi.</p></article><footer>{B}</footer>",
        "Hi.",
    ),
    "no article": (f"<nav><ul>{LINKS}</ul></nav><footer>{JUNK}</footer>", ""),
    "only a menu": (f"<nav><ul>{LINKS * 3}</ul></nav>", ""),
    "plain text": (A, A),
    "one paragraph": ("<p>Hello</p>", "Hello"),
    "very long": (
        f"<nav>{LINKS}</nav><article>{f'<p>{A}' * 20_000}</article>",
        " ".join([A] * 20_000),
    ),
    "very deep": (f"<article>{'<div>' * 5_000}<p>{A}</p><p>{B}</p>", f"{A} {B}"),
    "empty": ("", ""),
}


@pytest.mark.parametrize("case", PAGES)
def test_extracts_only_main_text(case):
    html, expected = PAGES[case]
    assert extract_texts([html], default_model()) == [expected]


def test_precision_and_recall_on_held_out_layouts():
    forest = Forest(generate_labelled_pages(300, seed=1))
    nodes = NodeArrays(forest)
    predictions = np.array(
        decode(
            forest.parent,
            default_model().log_odds(compute_node_features(nodes)).tolist(),
        )
    )
    true_positive_chars = nodes.own_chars @ (predictions * nodes.own_label)
    assert true_positive_chars / (nodes.own_chars @ predictions) > 0.98
    assert true_positive_chars / (nodes.own_chars @ nodes.own_label) > 0.98


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 8), st.integers(-5, 5)), min_size=1, max_size=8)
)
def test_decode_finds_highest_scoring_rooted_subtree(nodes):
    parents = [
        parent_seed % node if node else -1
        for node, (parent_seed, _) in enumerate(nodes)
    ]
    log_odds = [value for _, value in nodes]
    masks = itertools.product([False, True], repeat=len(nodes))
    valid_masks = [
        mask
        for mask in masks
        if all(
            mask[parent]
            for parent, is_selected in zip(parents[1:], mask[1:])
            if is_selected
        )
    ]
    decoded_mask = tuple(decode(parents, log_odds))
    assert decoded_mask in valid_masks
    assert np.dot(decoded_mask, log_odds) == max(
        np.dot(mask, log_odds) for mask in valid_masks
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< </ > /> <! <![ <!-- & &# p a li td svg script b hidden = ' x \0".split()
            + [" "]
        )
    )
)
def test_handles_malformed_markup(fragments):
    assert len(extract_texts(["".join(fragments)], default_model())) == 1


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(0).integers(0, 4, (2_000, 3)).astype(np.float32)
    labels = (features[:, 0] > 0) ^ (features[:, 1] > 1)
    assert np.array_equal(
        fit_trees(features[:1_000], labels[:1_000], trees=10).log_odds(features) > 0,
        labels,
    )


def test_custom_model_learns_training_labels(spark):
    def make_page(seed, footer_attr=""):
        return f"<article><p>{prose(seed, 30)}</p></article><footer {footer_attr}>{prose(-seed, 5)}</footer>"

    labelled_df = spark.createDataFrame(
        [(make_page(seed, "data-main=1"),) for seed in range(60)] + [(None,)],
        "html string",
    )
    assert extract_texts([make_page(99)], fit_model(labelled_df, max_pages=40)) == [
        prose(-99, 5)
    ]


def test_handles_nulls_duplicates_and_empty_input(spark):
    html, expected = PAGES["semantic"]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(html,), (None,), (html,)], "html string")
    )
    assert [
        row[0] for row in pages_df.select(extract_main_text(F.col("html"))).collect()
    ] == [expected, "", expected]
    assert pages_df.limit(0).select(extract_main_text(F.col("html"))).collect() == []
