"""Gradient-boosted binary classifier with monotonic constraints, stored as flat node arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

NODE_DTYPE = np.dtype(
    [
        ("feature", "i4"),
        ("threshold", "f8"),
        ("left", "i4"),
        ("right", "i4"),
        ("value", "f8"),
    ]
)


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters.

    Attributes:
        bins: Maximum number of histogram bins per feature, which limits the candidate splits.
        shrinkage: L2 penalty on leaf values.
        min_gain: Gain a split must exceed, so that noisy labels don't get their own leaves.
    """

    trees: int = 60
    depth: int = 3
    learning_rate: float = 0.2
    bins: int = 64
    shrinkage: float = 1.0
    min_leaf_rows: int = 5
    min_gain: float = 2.0


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored in one `NODE_DTYPE` array. A leaf's child indices point to itself."""

    nodes: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row, vectorized over rows and trees."""
        feature, threshold, left, right, value = (
            self.nodes[name] for name in NODE_DTYPE.names
        )
        node_ids = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, feature[node_ids], axis=1)
            node_ids = np.where(
                feature_values <= threshold[node_ids], left[node_ids], right[node_ids]
            )
        return sigmoid(self.bias + value[node_ids].sum(axis=1))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit an ensemble by Newton boosting on logistic loss. With no training rows, it predicts 0.5.

    Args:
        constraints: Monotonic constraint per feature: 1 if the probability must be non-decreasing
            in the feature, -1 if non-increasing, and 0 if unconstrained.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(features, np.array(constraints), params)
    margins = np.full(len(labels), bias)
    roots = [builder.add_tree(labels, margins) for _ in range(params.trees)]
    return Forest(
        np.array(builder.nodes, NODE_DTYPE),
        np.array(roots, np.int32),
        params.depth,
        bias,
    )


class _TreeBuilder:
    """Builds trees from histograms of the binned features."""

    def __init__(
        self, features: np.ndarray, constraints: np.ndarray, params: BoostingParams
    ) -> None:
        self.nodes: list[tuple] = []
        self._trends, self._settings = constraints, params
        self._cuts = [_cuts(column, params.bins) for column in features.T]
        self._bins = np.column_stack(list(map(np.searchsorted, self._cuts, features.T)))

    def add_tree(self, labels: np.ndarray, margins: np.ndarray) -> int:
        """Build a tree, add its predictions to ``margins`` in place, and return its root index."""
        params, probs = self._settings, sigmoid(margins)
        grad_stats = np.stack(
            [labels - probs, probs * (1 - probs), np.ones(len(labels))]
        )

        def build_node(rows: np.ndarray, depth: int, low: float, high: float) -> int:
            node_id = len(self.nodes)
            value = (
                params.learning_rate
                * self._step(grad_stats[:, rows].sum(axis=1), low, high)[0]
            )
            self.nodes.append((0, 0.0, node_id, node_id, value))
            split = (
                self._best_split(rows, grad_stats[:, rows], low, high)
                if depth
                else None
            )
            if split is None:
                margins[rows] += value
                return node_id

            # Bound both subtrees of a constrained split by the midpoint to preserve monotonicity.
            feature, split_bin, midpoint = split
            constraint = self._trends[feature]
            bounds = (
                [(low, midpoint), (midpoint, high)][::constraint]
                if constraint
                else [(low, high)] * 2
            )
            left_mask = self._bins[rows, feature] <= split_bin
            left = build_node(rows[left_mask], depth - 1, *bounds[0])
            right = build_node(rows[~left_mask], depth - 1, *bounds[1])
            self.nodes[node_id] = (
                feature,
                self._cuts[feature][split_bin],
                left,
                right,
                0.0,
            )
            return node_id

        return build_node(np.arange(len(labels)), params.depth, -np.inf, np.inf)

    def _best_split(
        self, rows: np.ndarray, grad_stats: np.ndarray, low: float, high: float
    ) -> tuple[int, int, float] | None:
        """Return the best split as (feature, last left bin, midpoint of child values), or None."""
        params = self._settings
        n_features = len(self._trends)
        flat_bins = (self._bins[rows] + np.arange(n_features) * params.bins).ravel()
        histograms = [
            np.bincount(flat_bins, np.repeat(s, n_features), n_features * params.bins)
            for s in grad_stats
        ]
        left = np.reshape(histograms, (3, n_features, params.bins)).cumsum(axis=2)
        parent = left[:, :, -1:]
        right = parent - left
        (left_value, left_score), (right_value, right_score), (_, parent_score) = (
            self._step(stat_sums, low, high) for stat_sums in (left, right, parent)
        )

        is_valid = np.minimum(left[2], right[2]) >= params.min_leaf_rows
        is_valid &= self._trends[:, None] * (right_value - left_value) >= 0
        gains = np.where(is_valid, left_score + right_score - parent_score, -np.inf)
        best = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best] <= params.min_gain:
            return None
        return *best, (left_value[best] + right_value[best]) / 2

    def _step(
        self, stat_sums: np.ndarray, low: float, high: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal bounded leaf value and its score, given summed gradient statistics."""
        residual = stat_sums[0]
        hessian = stat_sums[1] + self._settings.shrinkage
        value = np.clip(residual / hessian, low, high)
        return value, 2 * residual * value - hessian * value**2


def _cuts(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return fewer than ``max_bins`` split thresholds, at quantiles and in the widest gaps.

    Each threshold is the midpoint of two adjacent distinct values.
    """
    distinct = np.unique(values)
    if len(distinct) < 2:
        return distinct[:0]
    quantiles = np.quantile(
        values, np.linspace(0, 1, max_bins - max_bins // 4 - 1), method="lower"
    )
    widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[: max_bins // 4]
    lower_indices = np.union1d(np.searchsorted(distinct[:-2], quantiles), widest_gaps)
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2
