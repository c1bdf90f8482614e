"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from newsdwell.llm.arrays import sigmoid


@dataclass(frozen=True)
class Forest:
    """Complete binary trees stored contiguously. Within a tree, node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A sample goes right if its feature value exceeds the node's threshold. Unsplit nodes have an infinite threshold.
    """

    depth: int
    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1. Traversal is vectorised over samples and trees, one level at a time."""
        roots = np.arange(0, len(self.values), 2 ** (self.depth + 1) - 1)
        nodes = np.zeros((len(samples), len(roots)), np.int64)
        for _ in range(self.depth):
            feature_values = np.take_along_axis(
                samples, self.features[roots + nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (feature_values > self.thresholds[roots + nodes])
        return sigmoid(self.bias + self.values[roots + nodes].sum(axis=1))


@dataclass(frozen=True)
class Boosting:
    """Newton boosting with logistic loss. Each feature is first discretised into ``bins`` quantile bins."""

    trees: int = 50
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_weight: float = 0.5

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> Forest:
        """Train the ensemble. With no training samples, the model always predicts 0.5."""
        edges = np.array([self._edges(column) for column in samples.T])
        binned = np.array(
            [
                np.searchsorted(column_edges, column)
                for column_edges, column in zip(edges, samples.T)
            ]
        )
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        shape = self.trees, 2 ** (self.depth + 1) - 1
        features = np.zeros(shape, np.int64)
        split_bins = np.full(shape, self.bins - 1)
        values = np.zeros(shape)

        margins = np.full(len(samples), bias)
        sample_indices = np.arange(len(samples))
        for tree in range(self.trees):
            probabilities = sigmoid(margins)
            gradients, hessians = probabilities - labels, probabilities * (
                1 - probabilities
            )
            nodes = np.zeros(len(samples), np.int64)
            for level in range(self.depth):
                first, num_nodes = 2**level - 1, 2**level
                splits = self._best_splits(
                    binned + (nodes - first) * self.bins, num_nodes, gradients, hessians
                )
                (
                    features[tree, first : first + num_nodes],
                    split_bins[tree, first : first + num_nodes],
                ) = splits
                nodes = (
                    2 * nodes
                    + 1
                    + (
                        binned[features[tree, nodes], sample_indices]
                        > split_bins[tree, nodes]
                    )
                )
            grad_sums, hess_sums = (
                np.bincount(nodes, weights, shape[1])
                for weights in (gradients, hessians)
            )
            values[tree] = -self.learning_rate * grad_sums / (hess_sums + self.l2)
            margins += values[tree, nodes]
        return Forest(
            self.depth,
            bias,
            features.ravel(),
            edges[features, split_bins].ravel(),
            values.ravel(),
        )

    def _edges(self, column: np.ndarray) -> np.ndarray:
        """Return each bin's upper edge, the midpoint of two adjacent values. Trailing bins have an infinite edge."""
        values, counts = np.unique(column, return_counts=True)
        quantiles = np.unique(
            np.searchsorted(
                np.cumsum(counts), np.arange(1, self.bins) * len(column) / self.bins
            )
        )
        lower = quantiles[quantiles < len(values) - 1]
        return np.pad(
            (values[lower] + values[lower + 1]) / 2,
            (0, self.bins - len(lower)),
            constant_values=np.inf,
        )

    def _best_splits(
        self,
        bin_ids: np.ndarray,
        num_nodes: int,
        gradients: np.ndarray,
        hessians: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the best feature and last left bin for each node in a level, from one histogram per node and feature."""

        def compute_split_sums(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            histograms = [
                np.bincount(ids, weights, num_nodes * self.bins).reshape(num_nodes, -1)
                for ids in bin_ids
            ]
            left = np.stack(histograms, axis=1).cumsum(axis=2)
            return left, left[..., -1:] - left

        (left_grad, right_grad), (left_hess, right_hess) = compute_split_sums(
            gradients
        ), compute_split_sums(hessians)
        scores = left_grad**2 / (left_hess + self.l2) + right_grad**2 / (
            right_hess + self.l2
        )
        is_valid_split = np.minimum(left_hess, right_hess) >= self.min_leaf_weight
        gains = np.where(is_valid_split, scores - scores[..., -1:], 0).reshape(
            num_nodes, -1
        )
        features, split_bins = np.divmod(gains.argmax(axis=1), self.bins)
        return features, np.where(gains.max(axis=1) > 0, split_bins, self.bins - 1)
