"""Gradient-boosted trees for binary classification, stored as arrays so one task can both parse and score nodes."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32
_L2_PENALTY = 5.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored one per array row.

    Node i routes values above its threshold to child 2i + 2 and all other values to child 2i + 1.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        flat = np.ascontiguousarray(samples).ravel()
        row_offsets = np.arange(len(samples)) * samples.shape[1]
        scores = np.zeros(len(samples))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node = np.zeros(len(samples), np.intp)
            for _ in range(len(features).bit_length()):
                node += (
                    node + 1 + (flat[row_offsets + features[node]] > thresholds[node])
                )
            scores += leaves[node - len(features)]
        return scores


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int = 100,
    depth: int = 5,
    learning_rate: float = 0.25,
    rows_per_tree: int = 6_000,
) -> BoostedTrees:
    """Fit an ensemble by Newton boosting with logistic loss on quantile-binned features.

    Each tree is trained on rows sampled in proportion to their current prediction error.
    """
    samples, rng = np.ascontiguousarray(samples), np.random.default_rng(0)
    bin_edges = np.quantile(
        samples[:: len(samples) // 10_000 + 1],
        np.linspace(0, 1, _NUM_BINS)[:-1],
        axis=0,
        method="lower",
    ).T
    bins = np.column_stack(
        [
            np.searchsorted(edges, column).astype(np.uint8)
            for edges, column in zip(bin_edges, samples.T)
        ]
    )
    bin_edges = np.pad(bin_edges, ((0, 0), (0, 1)), constant_values=np.inf)

    fitted_trees = []
    log_odds = np.zeros(len(samples))
    for _ in range(trees):
        predicted = 1 / (1 + np.exp(-log_odds))
        gradient = predicted - labels
        hessian = predicted * (1 - predicted)
        error = np.abs(gradient) + 1e-12
        sample_prob = np.minimum(error * rows_per_tree / error.sum(), 1)
        sample_idx = np.flatnonzero(rng.random(len(samples)) < sample_prob)
        weight = 1 / sample_prob[sample_idx]
        features, split_bins, leaf_values = _grow_tree(
            bins[sample_idx],
            gradient[sample_idx] * weight,
            hessian[sample_idx] * weight,
            depth,
        )
        fitted_trees.append(
            (features, bin_edges[features, split_bins], learning_rate * leaf_values)
        )
        log_odds += BoostedTrees(*(array[None] for array in fitted_trees[-1])).log_odds(
            samples
        )
    return BoostedTrees(*map(np.array, zip(*fitted_trees)))


def _grow_tree(
    bins: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Grow a tree level-wise from histograms. Return its split features, split bins and leaf values (Newton steps)."""
    n_samples, n_features = bins.shape
    histogram_idx = bins + np.arange(n_features) * _NUM_BINS
    weights = np.repeat(gradient, n_features), np.repeat(hessian, n_features)
    node = np.zeros(n_samples, np.intp)
    features = []
    split_bins = []
    for level in range(depth):
        node_histogram_idx = (
            histogram_idx + node[:, None] * n_features * _NUM_BINS
        ).ravel()
        left_gradient, left_hessian = (
            np.bincount(node_histogram_idx, values, n_features * _NUM_BINS << level)
            .reshape(-1, n_features, _NUM_BINS)
            .cumsum(axis=2)
            for values in weights
        )
        gain = left_gradient**2 / (left_hessian + _L2_PENALTY)
        gain += (left_gradient[..., -1:] - left_gradient) ** 2 / (
            left_hessian[..., -1:] - left_hessian + _L2_PENALTY
        )
        feature, split_bin = np.divmod(
            gain.reshape(1 << level, -1).argmax(axis=1), _NUM_BINS
        )
        features.append(feature)
        split_bins.append(split_bin)
        node = 2 * node + (bins[np.arange(n_samples), feature[node]] > split_bin[node])
    leaf_values = -np.bincount(node, gradient, 1 << depth) / (
        np.bincount(node, hessian, 1 << depth) + _L2_PENALTY
    )
    return (
        np.concatenate(features),
        np.concatenate(split_bins),
        np.clip(leaf_values, -4, 4),
    )
