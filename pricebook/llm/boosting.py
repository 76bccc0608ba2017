"""Gradient-boosted trees for binary classification, trained on a bounded sample and scored with NumPy or SQL."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from pricebook.functions.sql import comma_separated

_BINS = 64


class ObliviousTree(NamedTuple):
    """A decision tree with one shared split per level. The split outcomes form the bits of the leaf index."""

    features: tuple[int, ...]
    thresholds: tuple[float, ...]
    leaves: tuple[float, ...]


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble that predicts the log-odds of label 1 as ``base`` plus one leaf value from each tree."""

    base: float
    trees: tuple[ObliviousTree, ...]

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of the feature matrix."""
        log_odds = np.full(len(features), self.base)
        for tree in self.trees:
            split_bits = features[:, tree.features] > tree.thresholds
            log_odds += np.take(
                tree.leaves, split_bits @ (1 << np.arange(len(tree.features)))
            )
        return log_odds

    def margin_sql(self, features: Sequence[str]) -> str:
        """Build a SQL expression for the log-odds, given one expression per feature."""
        terms = [_double_literal(self.base)]
        for tree in self.trees:
            split_bits = (
                f"IF({features[feature]} > {_double_literal(threshold)}, {1 << level}, 0)"
                for level, (feature, threshold) in enumerate(
                    zip(tree.features, tree.thresholds)
                )
            )
            terms.append(
                f"get(array({comma_separated(map(_double_literal, tree.leaves))}), {' + '.join(split_bits)})"
            )
        return " + ".join(terms)


@dataclass(frozen=True)
class BoostingTrainer:
    """Newton boosting with logistic loss and histogram-based split finding."""

    trees: int = 40
    depth: int = 3
    learning_rate: float = 0.3
    l2: float = 1.0

    def fit(self, features: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Fit a model to a feature matrix and 0/1 labels. With no training rows, it predicts log-odds of zero."""
        thresholds = np.array([_bin_thresholds(column) for column in features.T])
        bins = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(thresholds, features.T)
            ]
        )
        base_margin = float(
            np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        )
        margins = np.full(len(labels), base_margin)
        trees = []
        for _ in range(self.trees):
            probabilities = 0.5 + 0.5 * np.tanh(margins / 2)
            residuals, hessians = labels - probabilities, probabilities * (
                1 - probabilities
            )
            leaf_ids, splits = np.zeros(len(labels), np.int64), []
            for level in range(self.depth):
                gains = np.array(
                    [
                        self._gains(
                            leaf_ids * _BINS + ids, 1 << level, residuals, hessians
                        )
                        for ids in bins
                    ]
                )
                feature, split_bin = divmod(int(gains.argmax()), _BINS)
                splits.append((feature, float(thresholds[feature, split_bin])))
                leaf_ids += (bins[feature] > split_bin) * (1 << level)
            residual_sum, hessian_sum = (
                np.bincount(leaf_ids, stat, 1 << self.depth)
                for stat in (residuals, hessians)
            )
            leaf_values = self.learning_rate * residual_sum / (hessian_sum + self.l2)
            margins += leaf_values[leaf_ids]
            trees.append(ObliviousTree(*zip(*splits), tuple(leaf_values.tolist())))
        return BoostedTrees(base_margin, tuple(trees))

    def _gains(
        self,
        node_bins: np.ndarray,
        num_nodes: int,
        residuals: np.ndarray,
        hessians: np.ndarray,
    ) -> np.ndarray:
        """Compute the gain from splitting after each bin of one feature, summed over all nodes in the level."""
        left_residual, left_hessian = (
            np.bincount(node_bins, stat, num_nodes * _BINS)
            .reshape(num_nodes, _BINS)
            .cumsum(axis=1)
            for stat in (residuals, hessians)
        )
        right_residual = left_residual[:, -1:] - left_residual
        right_hessian = left_hessian[:, -1:] - left_hessian
        return (
            left_residual**2 / (left_hessian + self.l2)
            + right_residual**2 / (right_hessian + self.l2)
        ).sum(axis=0)


def _bin_thresholds(column: np.ndarray) -> np.ndarray:
    """Select bin edges evenly from the midpoints between distinct values, padding unused bins with infinity."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    edges = midpoints[
        np.linspace(0, len(midpoints) - 1, min(len(midpoints), _BINS - 1))
        .round()
        .astype(int)
    ]
    return np.pad(edges, (0, _BINS - len(edges)), constant_values=np.inf)


def _double_literal(value: float) -> str:
    return f"double('{value!r}')"
