"""A generative label model that estimates the probability of the latent class from votes.

Given the class, each voter depends on at most one other voter. The dependencies form the tree that explains most of the
correlation between voters (Chow and Liu, 1968), so redundant voters aren't double-counted. The tree and the rates are
fitted jointly by expectation maximisation (EM), in the spirit of data programming (Ratner et al., 2016).
"""

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class LabelModel:
    """``rates[class, parent vote, voter]`` is the probability that a voter fires. Root voters have parent -1."""

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    # Precision of each voter (the fraction of its votes on toxic texts), and within-class correlation of each pair.
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of votes."""
        rates = self.rates[
            :, _parent_votes(votes, self.parents), np.arange(votes.shape[1])
        ]
        clean_loglik, toxic_loglik = np.log(np.where(votes, rates, 1 - rates)).sum(
            axis=2
        )
        return np.exp(
            -np.logaddexp(
                0, clean_loglik - toxic_loglik + np.log((1 - self.prior) / self.prior)
            )
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, initial_probs: np.ndarray
) -> LabelModel:
    """Fit the model by EM on distinct rows of binary ``votes``, weighted by ``counts``.

    ``labels`` is NaN for unlabelled rows, which are initialised from ``initial_probs``.
    """
    is_labelled = ~np.isnan(labels)
    probs = np.where(is_labelled, labels, initial_probs)
    for _ in range(_MAX_ITERATIONS):
        model = _maximization_step(votes, np.stack([1 - probs, probs]) * counts)
        previous_probs = probs
        probs = np.where(is_labelled, labels, model.posterior(votes))
        if np.abs(probs - previous_probs).max(initial=0) < 1e-6:
            break
    return model


def _maximization_step(votes: np.ndarray, expected_counts: np.ndarray) -> LabelModel:
    """Estimate the model parameters, where ``expected_counts[c]`` holds each row's weight in class c."""
    totals = expected_counts.sum(axis=1)
    vote_counts = expected_counts @ votes
    pair_counts = np.stack([votes.T * weights @ votes for weights in expected_counts])
    parents = _build_dependency_tree(
        _conditional_mutual_information(totals, vote_counts, pair_counts),
        np.log(totals.sum() + 2),
    )

    # Smooth with one pseudo-count at each voter's marginal rate, so a rare voter can't dominate the posterior.
    marginal_rates = (vote_counts.sum(axis=0) + 0.5) / (totals.sum() + 1)
    parent_masks = [_parent_votes(votes, parents) == vote for vote in (0, 1)]
    rates = np.stack(
        [
            (expected_counts @ (votes * mask) + marginal_rates)
            / (expected_counts @ mask + 1)
            for mask in parent_masks
        ],
        axis=1,
    )

    covariance = (
        pair_counts
        - vote_counts[:, :, None]
        * vote_counts[:, None]
        / np.maximum(totals, 1e-9)[:, None, None]
    ).sum(axis=0)
    deviations = np.sqrt(np.maximum(np.diag(covariance), 1e-9))
    prior = (totals[1] + 0.1) / (totals.sum() + 1)
    accuracies = (vote_counts[1] + prior) / (vote_counts.sum(axis=0) + 1)
    return LabelModel(
        prior, parents, rates, accuracies, covariance / np.outer(deviations, deviations)
    )


def _conditional_mutual_information(
    totals: np.ndarray, vote_counts: np.ndarray, pair_counts: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood gain from modelling each pair of voters as dependent, given the class."""

    def sum_xlogx(*counts: np.ndarray) -> np.ndarray:
        return sum(count * np.log(np.maximum(count, 1e-12)) for count in counts)

    total = totals[:, None, None]
    first = vote_counts[:, :, None]
    second = vote_counts[:, None]
    joint = sum_xlogx(
        pair_counts,
        first - pair_counts,
        second - pair_counts,
        total - first - second + pair_counts,
        total,
    )
    return (joint - sum_xlogx(first, total - first, second, total - second)).sum(axis=0)


def _build_dependency_tree(gains: np.ndarray, min_gain: float) -> np.ndarray:
    """Return each voter's parent in the maximum spanning forest over pairs whose gain exceeds ``min_gain``."""
    parents = np.full(len(gains), -1)
    best_gains = np.full(len(gains), min_gain)
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        voter = np.where(unvisited, best_gains, -np.inf).argmax()
        unvisited[voter] = False
        improved = unvisited & (gains[voter] > best_gains)
        parents[improved], best_gains[improved] = voter, gains[voter, improved]
    return parents


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return np.where(parents < 0, 0, votes[:, parents])
