"""A generalised additive model with pairwise interactions, for binary classification.

The log-odds are an intercept plus one table lookup per feature and per selected feature pair.
The tables are learned by cyclic boosting: each is updated in turn by a shallow tree fitted on its
bins. See Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise
Interactions" (2013).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

# L2 regularisation added to each leaf's Hessian sum; shrinks leaves with few rows towards zero.
_RIDGE = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for model size, boosting rounds and learning rate."""

    bins: int = 64
    rounds: int = 120
    pairs: int = 8
    pair_bins: int = 16
    pair_rounds: int = 40
    rate: float = 0.05


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds for one or two ``features``, binned by ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def empty(cls, features: tuple[int, ...], edges: Sequence[np.ndarray]) -> Term:
        """Create a zero-initialised term. ``edges`` has an entry for every model feature."""
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            features,
            term_edges,
            np.zeros([len(bin_edges) + 1 for bin_edges in term_edges]),
        )

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(edges, values[:, f])
            for f, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log-odds are an intercept plus a sum of terms."""

    intercept: float
    terms: Sequence[Term]

    @classmethod
    def fit(
        cls, values: np.ndarray, labels: np.ndarray, config: BoostingConfig
    ) -> AdditiveModel:
        """Fit the main effects, then the pairwise interactions that best explain the residuals."""
        intercept = math.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        if not len(labels):
            return cls(intercept, [])
        log_odds = np.full(len(labels), intercept)
        features = range(values.shape[1])
        main_edges = [_bin_edges(values[:, f], config.bins) for f in features]
        main_effects = [Term.empty((f,), main_edges) for f in features]
        _boost(main_effects, values, labels, log_odds, config.rounds, config.rate)

        pair_edges = [_bin_edges(values[:, f], config.pair_bins) for f in features]
        grad_hess = _gradients_and_hessians(labels, log_odds)

        def score_interaction(pair: Term) -> float:
            return _two_level_tree(_histogram(pair, pair.cells(values), grad_hess))[0]

        candidates = [
            Term.empty(pair, pair_edges) for pair in combinations(features, 2)
        ]
        interactions = sorted(candidates, key=score_interaction, reverse=True)[
            : config.pairs
        ]
        _boost(interactions, values, labels, log_odds, config.pair_rounds, config.rate)
        return cls(intercept, [*main_effects, *interactions])

    def probability(self, values: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of feature values."""
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(values)]
        return _logistic(log_odds)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges near the quantiles, each midway between adjacent distinct values."""
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower")
    lower_indices = np.unique(np.searchsorted(distinct, quantiles))
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _boost(
    terms: Sequence[Term],
    values: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    num_rounds: int,
    learning_rate: float,
) -> None:
    """Run cyclic boosting over ``terms``, updating their tables and ``log_odds`` in place."""
    cells_by_term = [term.cells(values) for term in terms]
    for _ in range(num_rounds):
        for term, cells in zip(terms, cells_by_term):
            sums = _histogram(term, cells, _gradients_and_hessians(labels, log_odds))
            tree = (
                _three_leaf_tree(sums)
                if len(term.features) == 1
                else _two_level_tree(sums)[1]
            )
            term.table[...] += learning_rate * tree
            log_odds += learning_rate * tree.ravel()[cells]


def _gradients_and_hessians(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative gradient and the Hessian of each row's log loss."""
    probability = _logistic(log_odds)
    return labels - probability, probability * (1 - probability)


def _histogram(
    term: Term, cells: np.ndarray, grad_hess: Sequence[np.ndarray]
) -> np.ndarray:
    """Sum gradients and Hessians per cell into an array of shape ``(2, *term.table.shape)``."""
    sums = [np.bincount(cells, weights, term.table.size) for weights in grad_hess]
    return np.reshape(sums, (2, *term.table.shape))


def _best_stumps(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the score, left bin count and per-bin values of the best split on the last axis."""
    left_sums = np.cumsum(sums, axis=-1)
    gradients, hessians = np.stack([left_sums, left_sums[..., -1:] - left_sums], axis=1)
    leaf_values = gradients / (hessians + _RIDGE)
    scores = (gradients * leaf_values).sum(axis=0)
    last_left_bin = scores.argmax(axis=-1, keepdims=True)
    left_value, right_value = np.take_along_axis(
        leaf_values, last_left_bin[None], axis=-1
    )
    values = np.where(
        np.arange(sums.shape[-1]) <= last_left_bin, left_value, right_value
    )
    return scores.max(axis=-1), last_left_bin[..., 0] + 1, values


def _three_leaf_tree(sums: np.ndarray) -> np.ndarray:
    """Return per-bin values after the best root split and the child split with the higher gain."""
    _, split_index, tree = _best_stumps(sums)
    candidates = []
    for child in (slice(0, split_index), slice(split_index, None)):
        if len(tree[child]):
            score, _, values = _best_stumps(sums[:, child])
            candidates.append((score - sums[0, child] @ tree[child], child, values))
    _, child, values = max(candidates, key=lambda candidate: candidate[0])
    tree[child] = values
    return tree


def _two_level_tree(sums: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the best tree's score and values, splitting on one feature and then on the other."""
    candidates = []
    for axes in ((0, 1, 2), (0, 2, 1)):
        left_sums = np.cumsum(sums.transpose(axes), axis=1)
        (left_scores, _, left), (right_scores, _, right) = map(
            _best_stumps, (left_sums, left_sums[:, -1:] - left_sums)
        )
        split = np.argmax(left_scores + right_scores)
        tree = np.where(
            (np.arange(len(left)) <= split)[:, None], left[split], right[split]
        )
        candidates.append(
            (left_scores[split] + right_scores[split], tree if axes[1] == 1 else tree.T)
        )
    return max(candidates, key=lambda candidate: candidate[0])
