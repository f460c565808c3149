"""Gradient-boosted trees for binary classification with monotonic constraints, in NumPy."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_N_BINS = 128


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for ensemble size, learning rate and regularization."""

    n_trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_rows: int = 3


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as flat arrays indexed by node.

    At node i, a row goes to node `left[i]` if its `feature[i]` is at most `threshold[i]`, and to
    `left[i] + 1` otherwise. Leaves point to themselves, so traversal is vectorized over all rows
    and trees for exactly `depth` steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each row. Features must be finite."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (feature_values > self.threshold[nodes])
        return _sigmoid(self.bias + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit an ensemble to 0/1 labels using Newton steps on the logistic loss.

    `constraints` sets how the probability varies with each feature: 1 for non-decreasing, -1 for
    non-increasing and 0 for unconstrained. With no training rows, every prediction is 0.5.
    """
    grower = _TreeGrower(features, np.array(constraints), params)
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(labels), bias)
    roots = []
    for _ in range(params.n_trees):
        probabilities = _sigmoid(margins)
        roots.append(len(grower.nodes))
        margins += grower.grow(
            probabilities - labels, probabilities * (1 - probabilities)
        )
    return Forest(
        *map(np.array, zip(*grower.nodes)), np.array(roots), params.depth, bias
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return bin edges at midpoints between adjacent distinct values, evenly spaced by rank."""
    distinct = np.unique(values)
    indices = np.unique(np.linspace(0, len(distinct) - 2, _N_BINS - 1).astype(np.int64))
    return (
        (distinct[indices] + distinct[indices + 1]) / 2
        if len(distinct) > 1
        else np.empty(0)
    )


class _TreeGrower:
    """Grows trees from histograms of binned features, appending their nodes to a shared list."""

    def __init__(
        self, features: np.ndarray, constraints: np.ndarray, params: BoostingParams
    ):
        self.nodes: list[tuple[int, float, int, float] | None] = []
        self._edges = [_compute_bin_edges(column) for column in features.T]
        self._bins = np.array(
            [np.searchsorted(*pair) for pair in zip(self._edges, features.T)]
        )
        self._directions = constraints
        self._boosting = params

    def grow(self, gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        """Add a tree and return its contribution to each row's margin."""
        margin_deltas = np.zeros(len(gradients))
        stack = [(len(self.nodes), np.arange(len(gradients)), 0, (-np.inf, np.inf))]
        self.nodes.append(None)
        while stack:
            node, rows, depth, bounds = stack.pop()
            grad_hess = gradients[rows], hessians[rows]
            split = (
                self._best_split(rows, *grad_hess, bounds)
                if depth < self._boosting.depth
                else None
            )
            if split is None:
                weight, _ = self._leaf(grad_hess[0].sum(), grad_hess[1].sum(), bounds)
                margin_deltas[rows] = self._boosting.learning_rate * weight
                self.nodes[node] = (
                    0,
                    np.inf,
                    node,
                    self._boosting.learning_rate * weight,
                )
                continue
            feature, split_bin, mid_weight = split
            left = len(self.nodes)
            self.nodes[node] = (feature, self._edges[feature][split_bin], left, 0.0)
            self.nodes += [None, None]
            # Enforce monotonicity by bounding both subtrees' leaf weights at the midpoint.
            lower = (bounds[0], mid_weight)
            upper = (mid_weight, bounds[1])
            bounds_by_constraint = {
                0: (bounds, bounds),
                1: (lower, upper),
                -1: (upper, lower),
            }
            left_bounds, right_bounds = bounds_by_constraint[self._directions[feature]]
            left_mask = self._bins[feature, rows] <= split_bin
            stack.append((left, rows[left_mask], depth + 1, left_bounds))
            stack.append((left + 1, rows[~left_mask], depth + 1, right_bounds))
        return margin_deltas

    def _leaf(self, gradient_sum, hessian_sum, bounds: tuple[float, float]):
        """Return the optimal leaf weight within `bounds` and the resulting loss reduction."""
        curvature = hessian_sum + self._boosting.l2
        weight = np.clip(-gradient_sum / curvature, *bounds)
        return weight, -weight * (gradient_sum + weight * curvature / 2)

    def _best_split(
        self,
        rows: np.ndarray,
        gradients: np.ndarray,
        hessians: np.ndarray,
        bounds: tuple,
    ) -> tuple[int, int, float] | None:
        """Return the best split as (feature, last left bin, mean child weight), or None."""
        histograms = [
            [
                np.bincount(bins, weights, _N_BINS)
                for weights in (gradients, hessians, None)
            ]
            for bins in self._bins[:, rows]
        ]
        left = np.cumsum(histograms, axis=2).transpose(1, 0, 2)
        right = left[:, :, -1:] - left
        left_weight, left_gain = self._leaf(left[0], left[1], bounds)
        right_weight, right_gain = self._leaf(right[0], right[1], bounds)
        gains = left_gain + right_gain - left_gain[:, -1:]
        gains[np.minimum(left[2], right[2]) < max(self._boosting.min_leaf_rows, 1)] = 0
        gains[self._directions[:, None] * (right_weight - left_weight) < 0] = 0
        best = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best] <= 1e-9:
            return None
        return int(best[0]), int(best[1]), (left_weight[best] + right_weight[best]) / 2
