"""Vectorised DOM node features for the main content classifier, computed for a batch of pages at a time."""

import numpy as np

from starmart.llm.extraction.dom import FLAG_BITS, NODE_FLAGS, Forest

# Bitmasks of the flags that usually indicate boilerplate and main content, respectively.
_BOILERPLATE_MASK = sum(
    FLAG_BITS[name]
    for name in NODE_FLAGS
    if name.endswith("_hint") and name != "content_hint"
)
_BOILERPLATE_MASK |= (
    FLAG_BITS["nav"]
    | FLAG_BITS["header"]
    | FLAG_BITS["footer"]
    | FLAG_BITS["aside"]
    | FLAG_BITS["form"]
    | FLAG_BITS["hidden"]
)
_CONTENT_MASK = FLAG_BITS["article"] | FLAG_BITS["main"] | FLAG_BITS["content_hint"]
_HEADER_MASK = FLAG_BITS["header"] | FLAG_BITS["header_hint"]


class NodeArrays:
    """NumPy representation of a ``Forest``, with helpers for subtree sums and per-page argmax."""

    def __init__(self, forest: Forest):
        self.parent, self.end, self.traits = (
            np.array(column) for column in (forest.parent, forest.end, forest.traits)
        )
        self.index = np.arange(len(self.parent))
        self.roots = np.array(forest.roots)
        self.style = np.array(forest.style)
        self.page = np.searchsorted(self.roots, self.index, "right") - 1
        self.root = self.roots[self.page]
        self.up = np.where(self.parent < 0, self.index, self.parent)

        node_stats = np.zeros((len(self.parent), 4))
        run_stats = [
            (len(" ".join(text.split())), *rest) for text, _, *rest in forest.runs
        ]
        node_stats[forest.leaves] = np.reshape(run_stats, (-1, 4))
        self.own_chars = node_stats[:, 0]
        self.own_tags = node_stats[:, 2]
        self.own_label = node_stats[:, 3]
        self.own_linked = np.minimum(node_stats[:, 1], self.own_chars)

    def has(self, mask: int) -> np.ndarray:
        return self.traits & mask != 0

    def before(self, values: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sums of ``values``, with the total as an extra final entry."""
        return np.append(0, np.cumsum(values))

    def within(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = self.before(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def best_of_page(self, values: np.ndarray) -> np.ndarray:
        """For each node, return the index of the highest-valued node on its page. Ties go to the first node."""
        is_max = values == np.maximum.reduceat(values, self.roots)[self.page]
        return np.minimum.reduceat(
            np.where(is_max, self.index, len(self.index)), self.roots
        )[self.page]

    def along_path(self, values: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """Aggregate over each node and its ancestors by pointer doubling. Zero must be the identity of ``combine``."""
        values = np.append(values, 0)
        ancestors = np.append(self.parent, -1)
        while (ancestors >= 0).any():
            values = combine(values, values[ancestors])
            ancestors = ancestors[ancestors]
        return values[:-1]

    def inside(self, other: np.ndarray) -> np.ndarray:
        return (other <= self.index) & (self.index < self.end[other])

    def holds(self, other: np.ndarray) -> np.ndarray:
        return (self.index <= other) & (other < self.end)


def compute_node_features(nodes: NodeArrays) -> np.ndarray:
    """Return one feature row per node: subtree density, tag and hint flags, depth, sibling statistics and position."""
    chars = nodes.within(nodes.own_chars)
    link_chars = nodes.within(nodes.own_linked)
    link_density = link_chars / np.maximum(chars, 1)
    page_chars = np.maximum(chars[nodes.root], 1)
    counts = {
        name: nodes.within(nodes.has(FLAG_BITS[name]))
        for name in ("headline", "heading", "paragraph", "item", "text")
    }
    density_features = [
        chars,
        chars - link_chars,
        link_density,
        chars / (nodes.end - nodes.index + nodes.within(nodes.own_tags)),
        chars / np.maximum(counts["text"], 1),
        chars / page_chars,
        nodes.within(nodes.has(_CONTENT_MASK)),
        *counts.values(),
    ]

    # Ignore boilerplate flags on layout wrappers, which are often named after one child, as in "has-sidebar".
    contains_story = (
        (counts["headline"] > 0)
        & (counts["text"] > 1)
        & ~nodes.has(_HEADER_MASK | FLAG_BITS["nav"] | FLAG_BITS["nav_hint"])
    )
    is_wrapper = (
        contains_story
        | (nodes.within(nodes.has(FLAG_BITS["main"])) > 0)
        | (chars == page_chars) & (counts["text"] > 8)
    )
    flags = np.where(is_wrapper, nodes.traits & ~_BOILERPLATE_MASK, nodes.traits)
    inherited_flags = nodes.along_path(flags, np.bitwise_or)
    in_boilerplate = inherited_flags & _BOILERPLATE_MASK != 0
    flag_features = [
        mask & bit != 0
        for mask in (flags, inherited_flags)
        for bit in FLAG_BITS.values()
    ]
    flag_features += [
        in_boilerplate,
        inherited_flags & _BOILERPLATE_MASK & ~_HEADER_MASK != 0,
        in_boilerplate[nodes.up],
        is_wrapper,
    ]

    depth = nodes.along_path(np.ones(len(chars)), np.add)
    # A text run takes its sibling features from the outermost element that contains only that run.
    is_only_child = (
        (nodes.parent == nodes.index - 1)
        & (nodes.end == nodes.end[nodes.up])
        & (counts["text"] == 1)
    )
    block = np.maximum.accumulate(np.where(is_only_child, 0, nodes.index))
    sibling_features = [
        column[block]
        for column in _compute_sibling_features(nodes, chars, link_density)
    ]
    position_features = _compute_position_features(nodes, block, inherited_flags, depth)
    return np.stack(
        [
            *density_features,
            *flag_features,
            depth,
            *sibling_features,
            *position_features,
        ],
        dtype=np.float32,
    ).T


def _compute_sibling_features(
    nodes: NodeArrays, chars: np.ndarray, link_density: np.ndarray
) -> list[np.ndarray]:
    n_nodes = len(chars)
    next_sibling = np.where(
        (nodes.parent >= 0) & (nodes.end < nodes.end[nodes.up]), nodes.end, n_nodes
    )
    prev_sibling = np.full(n_nodes + 1, n_nodes)
    prev_sibling[next_sibling] = nodes.index
    _, style_group, group_sizes = np.unique(
        nodes.up << 32 | nodes.style, return_inverse=True, return_counts=True
    )
    child_counts = np.bincount(nodes.up, nodes.parent >= 0, n_nodes)
    direct_chars = np.bincount(nodes.up, nodes.own_chars, n_nodes)
    adjacent_siblings = (prev_sibling[:-1], next_sibling)
    return [
        child_counts,
        child_counts[nodes.up],
        group_sizes[style_group],
        group_sizes[style_group][nodes.up],
        chars / np.maximum(chars[nodes.up], 1),
        chars[nodes.up] / np.maximum(child_counts[nodes.up], 1),
        link_density[nodes.up],
        direct_chars[nodes.up],
        *(
            np.append(values, -1)[sibling]
            for values in (chars, link_density)
            for sibling in adjacent_siblings
        ),
    ]


def _compute_position_features(
    nodes: NodeArrays, block: np.ndarray, inherited_flags: np.ndarray, depth: np.ndarray
) -> list[np.ndarray]:
    """Compute each node's position relative to the page's headline and top candidate.

    The top candidate is the element that directly contains the most prose (text outside links and boilerplate),
    weighted by content flags and proximity to a headline.
    """
    prose_chars = np.where(
        inherited_flags & _BOILERPLATE_MASK != 0, 0, nodes.own_chars - nodes.own_linked
    )
    is_headline = nodes.has(FLAG_BITS["headline"]) & (
        nodes.within(nodes.own_chars - nodes.own_linked) > 0
    )
    has_headline_child = np.bincount(nodes.up, is_headline, len(prose_chars)) > 0
    weight = (
        1
        + 2 * (inherited_flags & _CONTENT_MASK != 0)
        + 3 * has_headline_child
        + 2 * (has_headline_child[nodes.up] & (depth > 2))
    )
    top_candidate = nodes.best_of_page(
        np.bincount(nodes.up[block], prose_chars, len(prose_chars)) * weight
    )
    headline = nodes.best_of_page(
        np.where(is_headline & (nodes.index < nodes.end[top_candidate]), nodes.index, 0)
    )
    has_headline = is_headline[headline]
    is_common_ancestor = nodes.holds(top_candidate) & (
        nodes.holds(headline) | ~has_headline
    )
    lowest_common_ancestor = nodes.best_of_page(np.where(is_common_ancestor, depth, 0))

    def compute_signed_distance(target: np.ndarray, values: np.ndarray) -> np.ndarray:
        prefix_sums = nodes.before(values)
        distance_after = np.maximum(
            prefix_sums[:-1] - prefix_sums[nodes.end[target]], 0
        )
        return distance_after - np.maximum(
            prefix_sums[target] - prefix_sums[nodes.end], 0
        )

    subtree_prose = nodes.within(prose_chars)
    chars_before = nodes.before(nodes.own_chars)
    # The lead section is the deepest element that contains both the headline and additional prose.
    lead = nodes.best_of_page(
        np.where(
            nodes.holds(headline) & (subtree_prose > subtree_prose[headline]), depth, 0
        )
    )
    article = nodes.best_of_page(
        np.where(nodes.holds(headline) & nodes.has(FLAG_BITS["article"]), depth, 0)
    )
    # Articles often continue in siblings styled like the lead, while a container with its own heading starts a new section.
    is_same_style_sibling = (nodes.up == nodes.up[lead]) & (
        nodes.style == nodes.style[lead]
    )
    starts_with_heading = np.roll(nodes.has(FLAG_BITS["heading"]), -1) & (
        nodes.end > nodes.index + 1
    )
    return [
        subtree_prose,
        subtree_prose / np.maximum(subtree_prose[nodes.root], 1),
        subtree_prose[top_candidate] / np.maximum(subtree_prose[nodes.root], 1),
        chars_before[:-1] - chars_before[nodes.root],
        chars_before[nodes.end[nodes.root]] - chars_before[nodes.end],
        nodes.within(nodes.has(_CONTENT_MASK))[nodes.root] > 0,
        nodes.within(nodes.has(FLAG_BITS["article"]))[nodes.root] > 0,
        nodes.inside(top_candidate),
        nodes.holds(top_candidate),
        nodes.up[block] == top_candidate,
        nodes.up == nodes.up[top_candidate],
        nodes.inside(lowest_common_ancestor),
        nodes.inside(lead) | nodes.holds(lead),
        nodes.inside(article) | nodes.holds(article),
        subtree_prose[lead],
        nodes.along_path(is_same_style_sibling, np.add),
        nodes.along_path(
            starts_with_heading & ~nodes.holds(lead) & ~nodes.inside(lead), np.add
        ),
        nodes.inside(headline) & has_headline,
        nodes.holds(headline) & has_headline,
        np.sign(nodes.index - top_candidate),
        np.sign(nodes.index - headline) * has_headline,
        depth - depth[top_candidate],
        depth[top_candidate] - depth[lowest_common_ancestor],
        compute_signed_distance(top_candidate, nodes.own_chars),
        compute_signed_distance(top_candidate, nodes.own_linked),
        compute_signed_distance(headline, nodes.own_linked) * has_headline,
    ]
