"""Histogram-based gradient boosting for binary classification, with trees stored in flat arrays."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gistmill.llm.kernels.batches import iter_texts
from gistmill.llm.kernels.text_statistics import FEATURES, describe


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees of equal depth, stored one tree per array row.

    Node ``i`` has children ``2i + 1`` and ``2i + 2``. A sample goes right if its ``feature`` value
    exceeds ``threshold``, which is infinite for unsplit nodes.
    """

    bias: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1. Each level is vectorized over samples and trees."""
        n_trees, n_internal = self.feature.shape
        trees = np.arange(n_trees)
        rows = np.arange(len(samples))[:, None]
        nodes = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            values = samples[rows, self.feature[trees, nodes]]
            nodes = 2 * nodes + 1 + (values > self.threshold[trees, nodes])
        return _sigmoid(
            self.bias + self.leaf_value[trees, nodes - n_internal].sum(axis=1)
        )


def make_text_scorer(forest: Forest) -> Callable:
    """Build an Arrow UDF body that scores a batch of texts with ``forest``."""

    def score(column: pa.Array) -> pa.Array:
        samples = np.array([describe(text) for text in iter_texts(column)], np.float32)
        return pa.array(forest.predict(samples.reshape(-1, len(FEATURES))))

    return score


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return edges midway between each quantile and the next larger value, padded with infinity."""
    distinct = np.unique(values).astype(float)
    if len(distinct) > n_bins:
        quantiles = np.quantile(values, np.arange(1, n_bins) / n_bins, method="lower")
        lower_idx = np.unique(
            np.searchsorted(distinct, quantiles).clip(max=len(distinct) - 2)
        )
    else:
        lower_idx = np.arange(len(distinct) - 1)
    edges = np.full(n_bins, np.inf)
    edges[: len(lower_idx)] = (distinct[lower_idx] + distinct[lower_idx + 1]) / 2
    return edges


def _best_splits(
    histograms: np.ndarray, l2: float, min_leaf: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best feature and split bin (the last bin in the left child).

    If no split has positive gain, the final bin is returned so that all samples go left.
    """
    left = histograms.cumsum(axis=-1)
    parent = left[..., -1:]
    right = parent - left
    scores = [
        gradient**2 / (hessian + l2) for gradient, hessian, _ in (left, right, parent)
    ]
    gain = np.where(
        np.minimum(left[2], right[2]) >= min_leaf, scores[0] + scores[1] - scores[2], 0
    )
    gain = gain.reshape(len(gain), -1)
    features, split_bins = np.divmod(gain.argmax(axis=1), histograms.shape[-1])
    return features, np.where(
        gain.max(axis=1) > 0, split_bins, histograms.shape[-1] - 1
    )


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int,
    depth: int,
    learning_rate: float,
    n_bins: int,
    l2: float,
    min_leaf: int,
) -> Forest:
    """Fit a forest by Newton boosting on logistic loss, growing trees level-wise from histograms."""
    n_samples, n_features = samples.shape
    edges = np.array([_bin_edges(values, n_bins) for values in samples.T])
    binned = np.array(
        [np.searchsorted(*pair) for pair in zip(edges, samples.T)], np.int16
    )
    bias = float(np.log((labels.sum() + 1) / (n_samples - labels.sum() + 1)))
    forest = Forest(
        bias,
        feature=np.zeros((n_trees, 2**depth - 1), np.int64),
        threshold=np.zeros((n_trees, 2**depth - 1)),
        leaf_value=np.zeros((n_trees, 2**depth)),
    )
    margins = np.full(n_samples, bias)
    rows = np.arange(n_samples)
    for tree in range(n_trees):
        probabilities = _sigmoid(margins)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(n_samples, np.int64)
        for level in range(depth):
            n_nodes = 2**level
            histograms = np.empty((3, n_nodes, n_features, n_bins))
            for feature, bins in enumerate(binned):
                flat_idx = nodes * n_bins + bins
                for histogram, weights in zip(histograms, (gradients, hessians, None)):
                    sums = np.bincount(flat_idx, weights, n_nodes * n_bins)
                    histogram[:, feature] = sums.reshape(n_nodes, n_bins)
            features, split_bins = _best_splits(histograms, l2, min_leaf)
            forest.feature[tree, n_nodes - 1 : 2 * n_nodes - 1] = features
            forest.threshold[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                features, split_bins
            ]
            nodes = 2 * nodes + (binned[features[nodes], rows] > split_bins[nodes])
        gradient_sums, hessian_sums = (
            np.bincount(nodes, values, 2**depth) for values in (gradients, hessians)
        )
        forest.leaf_value[tree] = -learning_rate * gradient_sums / (hessian_sums + l2)
        margins += forest.leaf_value[tree, nodes]
    return forest
