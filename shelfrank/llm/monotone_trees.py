"""Gradient-boosted trees for binary classification with monotonic constraints, which MLlib does not support."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_MAX_BINS = 128
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class FlatTrees:
    """A tree ensemble stored as flat arrays indexed by node.

    A row descends to ``left[node]``, or to ``left[node] + 1`` if its ``feature`` value exceeds the ``threshold``.
    A leaf is its own left child and has an infinite threshold, so traversal can be vectorized as ``depth`` steps over
    all rows and trees.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of the positive class for each feature row."""
        nodes = np.tile(self.roots, (len(rows), 1))
        for _ in range(self.depth):
            nodes = self.left[nodes] + (
                np.take_along_axis(rows, self.feature[nodes], axis=1)
                > self.threshold[nodes]
            )
        return _sigmoid(self.bias + self.value[nodes].sum(axis=1))


@dataclass(frozen=True)
class MonotoneBoosting:
    """Newton boosting with logistic loss on binned features."""

    rounds: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    min_leaf_rows: int = 5

    def fit(
        self, rows: np.ndarray, labels: np.ndarray, constraints: Sequence[int]
    ) -> FlatTrees:
        """Fit trees under per-feature monotonic ``constraints``: 1 non-decreasing, -1 non-increasing, 0 unconstrained.

        With no training rows, every predicted probability is 0.5.
        """
        bin_edges = [_bin_edges(column) for column in rows.T]
        bins = np.stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, rows.T, strict=True)
            ],
            axis=1,
        )
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        log_odds = np.full(len(labels), bias)

        # Allocate each tree as a full-depth binary tree, with the children of node n at 2n + 1 and 2n + 2.
        tree_size = 2 ** (self.depth + 1) - 1
        left = np.arange(self.rounds * tree_size)
        feature = np.zeros_like(left)
        threshold = np.full(len(left), np.inf)
        value = np.zeros(len(left))
        roots = left[::tree_size].copy()
        for root in roots:
            probs = _sigmoid(log_odds)
            grad_stats = np.stack(
                [labels - probs, probs * (1 - probs), np.ones(len(labels))]
            )
            pending_nodes = [(0, np.arange(len(labels)), -np.inf, np.inf)]
            while pending_nodes:
                node, row_indices, lower, upper = pending_nodes.pop()
                can_split = node < tree_size // 2
                split = can_split and self._best_split(
                    bins[row_indices],
                    grad_stats[:, row_indices],
                    constraints,
                    lower,
                    upper,
                )
                if not split:
                    value[root + node] = (
                        self.learning_rate
                        * _step(grad_stats[:, row_indices].sum(axis=1), lower, upper)[0]
                    )
                    log_odds[row_indices] += value[root + node]
                    continue
                column, split_bin, midpoint = split
                feature[root + node], threshold[root + node] = (
                    column,
                    bin_edges[column][split_bin],
                )
                left[root + node] = root + 2 * node + 1
                # For a constrained split, the midpoint is the upper bound of one subtree and the lower bound of the other.
                child_bounds = {
                    0: [(lower, upper)] * 2,
                    1: [(lower, midpoint), (midpoint, upper)],
                    -1: [(midpoint, upper), (lower, midpoint)],
                }
                goes_right = bins[row_indices, column] > split_bin
                for side, bounds in enumerate(child_bounds[constraints[column]]):
                    pending_nodes.append(
                        (2 * node + 1 + side, row_indices[goes_right == side], *bounds)
                    )
        return FlatTrees(feature, threshold, left, value, roots, self.depth, bias)

    def _best_split(
        self,
        bins: np.ndarray,
        grad_stats: np.ndarray,
        constraints: Sequence[int],
        lower: float,
        upper: float,
    ) -> tuple[int, int, float] | None:
        """Find the best split that satisfies the constraints.

        Return its feature index, its last left bin and the midpoint of its two Newton steps, or None if no valid split
        reduces the loss.
        """
        histograms = np.array(
            [
                [np.bincount(column, weights, _MAX_BINS) for column in bins.T]
                for weights in grad_stats
            ]
        )
        left_sums = histograms.cumsum(axis=2)
        totals = left_sums[:, :, -1:]
        (left_step, left_gain), (right_step, right_gain) = _step(
            left_sums, lower, upper
        ), _step(totals - left_sums, lower, upper)
        is_valid = (
            np.minimum(left_sums[2], totals[2] - left_sums[2]) >= self.min_leaf_rows
        )
        is_valid &= np.array(constraints)[:, None] * (right_step - left_step) >= 0
        gains = np.where(
            is_valid, left_gain + right_gain - _step(totals, lower, upper)[1], 0
        )
        best = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (*best, (left_step[best] + right_step[best]) / 2)
            if gains[best] > 0
            else None
        )


def _step(
    grad_stats: np.ndarray, lower: float, upper: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the Newton step, clipped to the bounds, and its gain from summed residuals and Hessians."""
    residual = grad_stats[0]
    hessian = grad_stats[1] + _L2_PENALTY
    step = np.clip(residual / hessian, lower, upper)
    return step, step * residual - hessian * step**2 / 2


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Compute quantile bin edges, each placed halfway between two adjacent distinct values."""
    sorted_values = np.sort(column)
    quantiles = np.unique(
        sorted_values[np.arange(1, _MAX_BINS) * len(sorted_values) // _MAX_BINS]
        if len(sorted_values)
        else sorted_values
    )
    next_indices = np.searchsorted(sorted_values, quantiles, "right")
    has_next = next_indices < len(sorted_values)
    return (quantiles[has_next] + sorted_values[next_indices[has_next]]) / 2


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
