"""Gradient-boosted trees (Friedman, 2001), fitted on a bounded sample and evaluated as a column expression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, least, lit, when

from orderloom.llm.expressions import typed_literal
from orderloom.llm.fitting import sigmoid

# Features are small counts. Larger values are clipped to the last bin.
_NUM_BINS = 64
_L2_PENALTY = 1.0


def _grow_tree(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[dict, np.ndarray]:
    """Return a perfect binary tree with its nodes in level order, and the leaf index of each row."""
    num_rows, num_features = features.shape
    node_ids = np.zeros(num_rows, np.int64)
    tree = {"features": [], "limits": []}
    for level in range(depth):
        bin_ids = (
            (node_ids[:, None] * num_features + np.arange(num_features)) * _NUM_BINS
            + features
        ).ravel()
        histograms = (
            np.bincount(
                bin_ids,
                np.repeat(weights, num_features),
                num_features * _NUM_BINS << level,
            )
            for weights in (residuals, hessians)
        )
        resid_sum, hess_sum = (
            histogram.reshape(-1, num_features, _NUM_BINS).cumsum(2)
            for histogram in histograms
        )
        gains = resid_sum**2 / (hess_sum + _L2_PENALTY) + (
            resid_sum[..., -1:] - resid_sum
        ) ** 2 / (hess_sum[..., -1:] - hess_sum + _L2_PENALTY)
        split_features, thresholds = np.divmod(
            gains.reshape(1 << level, -1).argmax(axis=1), _NUM_BINS
        )
        tree["features"] += split_features.tolist()
        tree["limits"] += thresholds.tolist()
        node_ids = 2 * node_ids + (
            features[np.arange(num_rows), split_features[node_ids]]
            > thresholds[node_ids]
        )
    return tree, node_ids


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of ``trees`` of equal ``depth`` whose leaf values sum to the log-odds of a positive label."""

    depth: int
    trees: tuple[dict, ...]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 40,
        depth: int = 5,
        learning_rate: float = 0.4,
    ) -> "BoostedTrees":
        """Fit ``num_trees`` trees to non-negative integer ``features``, each by a Newton step on the logistic loss."""
        features = np.minimum(features, _NUM_BINS - 1)
        logits = np.zeros(len(labels))
        trees = []
        for _ in range(num_trees):
            probabilities = sigmoid(logits)
            residuals, hessians = labels - probabilities, probabilities * (
                1 - probabilities
            )
            tree, leaf_ids = _grow_tree(features, residuals, hessians, depth)
            resid_sum, hess_sum = (
                np.bincount(leaf_ids, weights, 1 << depth)
                for weights in (residuals, hessians)
            )
            leaf_values = learning_rate * resid_sum / (hess_sum + _L2_PENALTY)
            logits += leaf_values[leaf_ids]
            trees.append({**tree, "leaves": leaf_values.tolist()})
        return cls(depth, tuple(trees))

    def log_odds(self, features: Column) -> Column:
        """Return the predicted log-odds for a feature array, which should be a column reference or bound variable."""

        def predict_tree(tree: Column) -> Column:
            def select_child(node_id: Column, _: Column) -> Column:
                feature_value = least(
                    features[tree["features"][node_id]], lit(_NUM_BINS - 1)
                )
                return 2 * node_id + when(
                    feature_value > tree["limits"][node_id], 2
                ).otherwise(1)

            return tree["leaves"][
                aggregate(lit([0] * self.depth), lit(0), select_child)
                - ((1 << self.depth) - 1)
            ]

        trees = typed_literal(
            self.trees,
            "array<struct<features: array<int>, limits: array<int>, leaves: array<double>>>",
        )
        return aggregate(trees, lit(0.0), lambda acc, tree: acc + predict_tree(tree))
