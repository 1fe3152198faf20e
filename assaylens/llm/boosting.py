"""Gradient-boosted trees for binary classification, with isotonic calibration of their margins."""

from typing import NamedTuple

import numpy as np

from assaylens.llm.training import sigmoid

_N_BINS = 32
_L2 = 1.0


class BoostedTrees(NamedTuple):
    """An ensemble of complete binary trees, one per row. Node k has children 2k + 1 and 2k + 2."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    prior: float

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 60,
        depth: int = 3,
        rate: float = 0.15,
        feature_share: float = 0.5,
    ) -> "BoostedTrees":
        """Minimize log loss by Newton boosting, with seeded feature subsampling for each tree."""
        edges = np.stack([_compute_bin_edges(column) for column in samples.T])
        bins = np.stack(
            [cuts.searchsorted(column) for cuts, column in zip(edges, samples.T)]
        )
        prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        n_splits = 2**depth - 1
        rng = np.random.default_rng(0)
        features = np.zeros((n_trees, n_splits), int)
        thresholds = np.zeros((n_trees, n_splits))
        leaves = np.zeros((n_trees, n_splits + 1))
        margins = np.full(len(samples), prior)

        for tree in range(n_trees):
            probs = sigmoid(margins)
            gradients, hessians = probs - labels, probs * (1 - probs)
            subset = rng.permutation(len(bins))[
                : max(1, round(feature_share * len(bins)))
            ]
            nodes = np.zeros(len(samples), int)
            for level in range(depth):
                best, split = _find_best_splits(
                    bins[subset], nodes, 2**level, gradients, hessians
                )
                feature = subset[best]
                span = slice(2**level - 1, 2 ** (level + 1) - 1)
                features[tree, span], thresholds[tree, span] = (
                    feature,
                    edges[feature, split],
                )
                nodes = 2 * nodes + (
                    bins[feature[nodes], np.arange(len(samples))] > split[nodes]
                )
            grad_sum, hess_sum = (
                np.bincount(nodes, v, n_splits + 1) for v in (gradients, hessians)
            )
            leaves[tree] = -rate * grad_sum / (hess_sum + _L2)
            margins += leaves[tree, nodes]
        return cls(features, thresholds, leaves, prior)

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each sample."""
        trees = np.arange(len(self.leaves))
        n_splits = self.features.shape[1]
        nodes = np.zeros((len(samples), len(trees)), int)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return self.prior + self.leaves[trees, nodes - n_splits].sum(axis=1)


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return `_N_BINS` sorted edges midway between distinct values; the last is inf (no split)."""
    values = np.unique(column)
    midpoints = np.append((values[1:] + values[:-1]) / 2, np.inf)
    return midpoints[np.linspace(0, len(midpoints) - 1, _N_BINS).round().astype(int)]


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's highest-gain split as a feature (row of `bins`) and its last left bin."""
    flat_bins = nodes * _N_BINS + bins

    def cumulative_histogram(values: np.ndarray) -> np.ndarray:
        sums = np.stack(
            [np.bincount(row, values, n_nodes * _N_BINS) for row in flat_bins]
        )
        return sums.reshape(len(bins), n_nodes, _N_BINS).cumsum(axis=2).swapaxes(0, 1)

    left_grad = cumulative_histogram(gradients)
    left_hess = cumulative_histogram(hessians)
    right_grad = left_grad[..., -1:] - left_grad
    right_hess = left_hess[..., -1:] - left_hess
    gains = left_grad**2 / (left_hess + _L2) + right_grad**2 / (right_hess + _L2)
    return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), _N_BINS)


class Isotonic(NamedTuple):
    """An increasing, piecewise linear mapping from margins to observed positive rates."""

    margins: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "Isotonic":
        """Fit with the pool adjacent violators algorithm, with a knot at each pool's mean margin."""
        values, inverse = np.unique(margins, return_inverse=True)
        counts = np.bincount(inverse)
        pools = []
        for pool in np.column_stack(
            [counts, np.bincount(inverse, labels), counts * values]
        ):
            while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
                pool = pool + pools.pop()
            pools.append(pool)
        pool_sizes, positives, margin_sums = np.transpose(pools)
        return cls(margin_sums / pool_sizes, positives / pool_sizes)

    def chances(self, margins: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class for each margin."""
        return np.interp(margins, self.margins, self.shares)
