"""Extract the main text of a web page by classifying its DOM nodes with gradient-boosted trees.

The model predicts the log-odds that each node contains main content. Decoding then selects the highest-scoring set of
nodes that includes every selected node's parent, so dropping a container also drops all of its descendants.
"""

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import text_udf
from starmart.llm.extraction.boosting import BoostedTrees, fit_trees
from starmart.llm.extraction.dom import Forest
from starmart.llm.extraction.features import NodeArrays, compute_node_features
from starmart.llm.extraction.layouts import generate_labelled_pages

TRAINING_PAGES = 1_500
_PAGES_PER_BATCH = 100


def extract_main_text(html: Column, model: BoostedTrees | None = None) -> Column:
    """Extract the article text from ``html``, removing menus, adverts, comments and other boilerplate.

    ``model`` defaults to ``default_model()``. Character references are decoded, whitespace is collapsed, and blocks
    are joined with a single space in document order. The HTML may be malformed and of any length or depth. Null or
    empty pages and pages with no article return an empty string. Pages are processed independently, so no shuffle is
    needed and duplicate rows produce the same text.
    """
    model = model or default_model()

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(extract_texts(pages.to_pylist(), model), pa.string())

    return text_udf(extract_batch, "string")(html.cast("string"))


def extract_texts(pages: Iterable[str], model: BoostedTrees) -> list[str]:
    """Return the main text of each page. This is the executor-side implementation of ``extract_main_text``."""
    texts = []
    for forest in _iter_forests(pages):
        nodes = NodeArrays(forest)
        keep_mask = decode(
            forest.parent, model.log_odds(compute_node_features(nodes)).tolist()
        )
        fragments, last_block = [[] for _ in forest.roots], None
        for leaf, page, (text, block, *_) in zip(
            forest.leaves, nodes.page[forest.leaves].tolist(), forest.runs
        ):
            if keep_mask[leaf]:
                fragments[page] += (text,) if block == last_block else (" ", text)
                last_block = block
        texts += [" ".join("".join(page).split()) for page in fragments]
    return texts


def decode(parents: list[int], log_odds: list[float]) -> list[bool]:
    """Return a mask of the nodes to keep, pruning subtrees with no positive gain. Parents must precede children."""
    gains = list(log_odds)
    for node in reversed(range(len(parents))):
        if parents[node] >= 0 and gains[node] > 0:
            gains[parents[node]] += gains[node]
    keep_mask = []
    for parent, gain in zip(parents, gains):
        keep_mask.append(gain > 0 and (parent < 0 or keep_mask[parent]))
    return keep_mask


def fit_model(labelled_df: DataFrame, max_pages: int = TRAINING_PAGES) -> BoostedTrees:
    """Train on up to ``max_pages`` pages sampled from the ``html`` column, labelled with ``dom.LABEL_ATTRIBUTE``."""
    sample = (
        labelled_df.select("html").dropna().orderBy(F.xxhash64("html")).take(max_pages)
    )
    if not sample:
        raise ValueError("there are no labelled pages to learn from")
    return _fit(row.html for row in sample)


@cache
def default_model() -> BoostedTrees:
    """Return the cached model for common layouts. Training runs on first use, takes seconds and is deterministic."""
    return _fit(generate_labelled_pages(TRAINING_PAGES))


def _fit(pages: Iterable[str]) -> BoostedTrees:
    batches = [NodeArrays(forest) for forest in _iter_forests(pages)]
    labels = np.concatenate([nodes.within(nodes.own_label) > 0 for nodes in batches])
    return fit_trees(
        np.concatenate(
            [np.ascontiguousarray(compute_node_features(nodes)) for nodes in batches]
        ),
        labels,
    )


def _iter_forests(pages: Iterable[str]) -> Iterator[Forest]:
    pages = iter(pages)
    while batch := list(islice(pages, _PAGES_PER_BATCH)):
        yield Forest(batch)
