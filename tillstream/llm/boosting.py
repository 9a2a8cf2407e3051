"""Gradient-boosted trees for binary classification, trained on a small sample and evaluated as a Spark expression."""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_repeat, from_json, least, lit

from tillstream.functions.arrays import bind

# Features are integers; larger values are clipped to this maximum.
_MAX_FEATURE_VALUE = 63

_TREES_SCHEMA = (
    "array<struct<features: array<int>, limits: array<int>, leaves: array<double>>>"
)


@dataclass(frozen=True)
class BoostedTrees:
    """Ensemble of complete binary trees stored in level order.

    A row goes to the right child when its feature value exceeds the node's split threshold (``limits``).
    """

    depth: int
    trees: tuple[dict[str, list], ...]

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        count: int = 60,
        depth: int = 4,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit ``count`` trees by Newton boosting on logistic loss, with unit L2 regularisation of the leaf values."""
        rows = rows.clip(0, _MAX_FEATURE_VALUE)
        margins, trees = np.zeros(len(rows)), []
        for _ in range(count):
            probs = 1 / (1 + np.exp(-margins))
            residuals = labels - probs
            hessians = probs * (1 - probs)
            node = np.zeros(len(rows), np.intp)
            features = []
            thresholds = []
            for level in range(depth):
                feature, threshold = _find_best_splits(
                    rows, node, 1 << level, residuals, hessians
                )
                node = 2 * node + (
                    rows[np.arange(len(rows)), feature[node]] > threshold[node]
                )
                features = features + feature.tolist()
                thresholds = thresholds + threshold.tolist()
            leaves = (
                learning_rate
                * np.bincount(node, residuals, 1 << depth)
                / (np.bincount(node, hessians, 1 << depth) + 1)
            )
            margins += leaves[node]
            trees.append(
                {
                    "features": features,
                    "limits": thresholds,
                    "leaves": leaves.round(5).tolist(),
                }
            )
        return cls(depth, tuple(trees))

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the log odds for each row of a feature matrix."""
        rows, log_odds = rows.clip(0, _MAX_FEATURE_VALUE), np.zeros(len(rows))
        for tree in self.trees:
            node = np.zeros(len(rows), np.intp)
            for _ in range(self.depth):
                values = rows[np.arange(len(rows)), np.take(tree["features"], node)]
                node = 2 * node + 1 + (values > np.take(tree["limits"], node))
            log_odds += np.take(tree["leaves"], node - len(tree["limits"]))
        return log_odds

    def margin(self, features: Column) -> Column:
        """Return the log odds for a feature array column. The trees are a single literal to keep the plan small."""

        def predict_tree(tree: Column, row: Column) -> Column:
            def select_child(node: Column, level: Column) -> Column:
                value = least(row[tree["features"][node]], lit(_MAX_FEATURE_VALUE))
                return 2 * node + 1 + (value > tree["limits"][node]).cast("int")

            node = aggregate(array_repeat(lit(0), self.depth), lit(0), select_child)
            return tree["leaves"][node - (2**self.depth - 1)]

        trees = from_json(lit(json.dumps(self.trees)), _TREES_SCHEMA)
        return bind(
            features,
            lambda row: aggregate(
                trees, lit(0.0), lambda acc, tree: acc + predict_tree(tree, row)
            ),
        )


def _find_best_splits(
    rows: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and split threshold with the highest gain for each node in a tree level."""
    shape = (num_nodes, rows.shape[1], _MAX_FEATURE_VALUE + 1)
    bin_indices = (
        (node[:, None] * shape[1] + np.arange(shape[1])) * shape[2] + rows
    ).ravel()
    cum_resid, cum_hess = (
        np.bincount(bin_indices, np.repeat(values, shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for values in (residuals, hessians)
    )
    gain = cum_resid**2 / (cum_hess + 1) + (cum_resid[..., -1:] - cum_resid) ** 2 / (
        cum_hess[..., -1:] - cum_hess + 1
    )
    return np.unravel_index(gain.reshape(num_nodes, -1).argmax(axis=1), shape[1:])
