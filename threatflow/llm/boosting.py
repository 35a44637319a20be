"""Gradient-boosted trees with monotonic constraints, stored as flat node arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. ``ridge`` and ``min_leaf_rows`` limit overfitting to label noise."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    ridge: float = 1.0
    min_leaf_rows: int = 3
    min_gain: float = 0.5


@dataclass(frozen=True)
class Forest:
    """A tree ensemble in flat node arrays. Leaves point to themselves, so traversal stops there.

    Attributes:
        roots: index of each tree's root node.
        feature, threshold: split condition; a row goes ``right`` if the feature exceeds the threshold.
        value: leaf contribution added to ``bias``, in log-odds.
    """

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict probabilities, traversing all trees for all rows one level at a time."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                feature_values > self.threshold[nodes],
                self.right[nodes],
                self.left[nodes],
            )
        return sigmoid(self.bias + self.value[nodes].sum(axis=1))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    directions: Sequence[int],
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit a binary classifier to boolean ``labels`` using Newton boosting on the logistic loss.

    ``directions`` sets each feature's monotonic constraint on the predicted probability: 1 for
    non-decreasing, -1 for non-increasing and 0 for unconstrained. If ``labels`` does not contain
    both classes, no trees are trained and the model predicts probability 1 for every row.
    """
    nodes: list[tuple[int, float, int, int, float]] = []
    roots = []
    bias = np.inf
    if labels.any() and not labels.all():
        bias = float(np.log(labels.sum() / (~labels).sum()))
        builder = _TreeBuilder(features, np.asarray(directions), params, nodes)
        log_odds = np.full(len(labels), bias)
        for _ in range(params.trees):
            roots.append(len(nodes))
            predictions = sigmoid(log_odds)
            log_odds += builder.add_tree(
                predictions - labels, predictions * (1 - predictions)
            )
    feature, threshold, left, right, value = np.array(nodes, float).reshape(-1, 5).T
    return Forest(
        bias=bias,
        depth=params.depth,
        roots=np.array(roots, int),
        feature=feature.astype(int),
        threshold=threshold,
        left=left.astype(int),
        right=right.astype(int),
        value=value,
    )


class _TreeBuilder:
    """Histogram-based tree builder that appends each tree's nodes to a shared list."""

    def __init__(
        self,
        features: np.ndarray,
        directions: np.ndarray,
        params: BoostingParams,
        nodes: list,
    ) -> None:
        self.cuts = [_compute_bin_thresholds(column) for column in features.T]
        self.bins = np.column_stack(list(map(np.searchsorted, self.cuts, features.T)))
        self.directions = directions
        self.boosting = params
        self.nodes = nodes

    def add_tree(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        """Build one tree and return its log-odds update for each training row."""
        updates = np.zeros(len(gradient))

        def build_node(
            row_indices: np.ndarray, remaining_depth: int, lower: float, upper: float
        ) -> int:
            node_id = len(self.nodes)
            grad_hess = gradient[row_indices], hessian[row_indices]
            weight = self._weight(grad_hess[0].sum(), grad_hess[1].sum(), lower, upper)
            updates[row_indices] = value = self.boosting.learning_rate * weight
            self.nodes.append((0, np.inf, node_id, node_id, value))
            if remaining_depth and (
                split := self._best_split(
                    self.bins[row_indices], *grad_hess, lower, upper
                )
            ):
                feature, split_bin, midpoint = split
                # Bound all descendant leaf weights at the midpoint so the monotonic constraint
                # holds for the whole subtree, not just this split.
                child_bounds = {
                    1: ((lower, midpoint), (midpoint, upper)),
                    -1: ((midpoint, upper), (lower, midpoint)),
                    0: ((lower, upper), (lower, upper)),
                }[self.directions[feature]]
                left_mask = self.bins[row_indices, feature] <= split_bin
                left = build_node(
                    row_indices[left_mask], remaining_depth - 1, *child_bounds[0]
                )
                right = build_node(
                    row_indices[~left_mask], remaining_depth - 1, *child_bounds[1]
                )
                self.nodes[node_id] = (
                    feature,
                    self.cuts[feature][split_bin],
                    left,
                    right,
                    0.0,
                )
            return node_id

        build_node(np.arange(len(gradient)), self.boosting.depth, -np.inf, np.inf)
        return updates

    def _best_split(
        self,
        bins: np.ndarray,
        gradient: np.ndarray,
        hessian: np.ndarray,
        lower: float,
        upper: float,
    ) -> tuple[int, int, float] | None:
        """Return the feature, bin and mean child weight of the best valid split, or ``None``."""
        left_stats = np.cumsum(
            [
                [np.bincount(column, weights, _NUM_BINS) for column in bins.T]
                for weights in (gradient, hessian, None)
            ],
            axis=2,
        )
        parent_stats = left_stats[:, :, -1:]
        right_stats = parent_stats - left_stats
        weights = [
            self._weight(stats[0], stats[1], lower, upper)
            for stats in (left_stats, right_stats, parent_stats)
        ]
        left_loss, right_loss, parent_loss = (
            stats[0] * weight + (stats[1] + self.boosting.ridge) * weight**2 / 2
            for stats, weight in zip((left_stats, right_stats, parent_stats), weights)
        )
        gain = parent_loss - left_loss - right_loss
        gain[
            np.minimum(left_stats[2], right_stats[2]) < self.boosting.min_leaf_rows
        ] = -np.inf
        gain[self.directions[:, None] * (weights[1] - weights[0]) < 0] = -np.inf
        best_index = np.unravel_index(gain.argmax(), gain.shape)
        if gain[best_index] <= self.boosting.min_gain:
            return None
        return (
            int(best_index[0]),
            int(best_index[1]),
            float(weights[0][best_index] + weights[1][best_index]) / 2,
        )

    def _weight(
        self, gradient: np.ndarray, hessian: np.ndarray, lower: float, upper: float
    ) -> np.ndarray:
        return np.clip(-gradient / (hessian + self.boosting.ridge), lower, upper)


def _compute_bin_thresholds(column: np.ndarray) -> np.ndarray:
    """Compute thresholds midway between distinct values: half at quantiles, half in the widest gaps.

    Quantile binning alone would merge rare outliers into the outermost bin of common values.
    """
    distinct_values = np.unique(column)
    quantiles = np.quantile(
        column, np.linspace(0, 1, _NUM_BINS // 2, endpoint=False), method="lower"
    )
    widest_gap_indices = np.argsort(-np.diff(distinct_values), kind="stable")[
        : _NUM_BINS // 2 - 1
    ]
    lower_indices = np.union1d(
        np.searchsorted(distinct_values, quantiles), widest_gap_indices
    )
    lower_indices = lower_indices[lower_indices < len(distinct_values) - 1]
    return (distinct_values[lower_indices] + distinct_values[lower_indices + 1]) / 2
