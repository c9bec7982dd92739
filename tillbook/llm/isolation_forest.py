"""Isolation forest anomaly detection (Liu, Ting and Zhou, 2008). Anomalies take fewer random splits to isolate."""

from typing import NamedTuple

import numpy as np


def average_path_length(num_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of `num_points` points."""
    return 2 * float(np.sum(1 / np.arange(2, num_points + 1)))


class IsolationForest(NamedTuple):
    """An isolation forest stored as arrays with one row per tree.

    Node n has children 2n and 2n + 1. An unsplit node routes all points to its left child.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    usual_length: float

    @classmethod
    def fit(
        cls, points: np.ndarray, num_trees: int, points_per_tree: int, seed: int
    ) -> "IsolationForest":
        """Fit each tree on an independent subsample of `points`, limiting its height to that of a balanced tree."""
        rng = np.random.default_rng(seed)
        sample_size = min(points_per_tree, len(points))
        num_leaves = 1 << max(sample_size - 1, 0).bit_length()
        shape = (num_trees, num_leaves)
        forest = cls(
            np.zeros(shape, np.int64),
            np.full(shape, np.inf),
            np.zeros(shape),
            average_path_length(sample_size),
        )
        for tree in range(num_trees):
            forest._grow(
                tree,
                1,
                points[rng.choice(len(points), sample_size, replace=False)],
                rng,
            )
        return forest

    @property
    def height(self) -> int:
        return self.cuts.shape[1].bit_length() - 1

    def _grow(
        self, tree: int, node: int, points: np.ndarray, rng: np.random.Generator
    ) -> None:
        depth = node.bit_length() - 1
        nonconstant_features = np.flatnonzero((points != points[:1]).any(axis=0))
        if depth == self.height or not len(nonconstant_features):
            leftmost_leaf = (node << (self.height - depth)) - (1 << self.height)
            self.path_lengths[tree, leftmost_leaf] = depth + average_path_length(
                len(points)
            )
            return
        feature = nonconstant_features[rng.integers(len(nonconstant_features))]
        values = points[:, feature]
        threshold = rng.uniform(values.min(), values.max())
        self.features[tree, node], self.cuts[tree, node] = feature, threshold
        self._grow(tree, 2 * node, points[values <= threshold], rng)
        self._grow(tree, 2 * node + 1, points[values > threshold], rng)

    def anomaly_scores(self, points: np.ndarray) -> np.ndarray:
        """Return the anomaly score of each point.

        Points with short paths score near 1, and inliers score 0.5 or less. An empty forest scores every point 0.5.
        """
        if not self.usual_length:
            return np.full(len(points), 0.5)
        row_indices = np.arange(len(points))
        total_path_lengths = np.zeros(len(points))
        for features, thresholds, path_lengths in zip(
            self.features, self.cuts, self.path_lengths
        ):
            nodes = np.ones(len(points), np.int64)
            for _ in range(self.height):
                nodes = 2 * nodes + (
                    points[row_indices, features[nodes]] > thresholds[nodes]
                )
            total_path_lengths += path_lengths[nodes - len(thresholds)]
        return 2 ** (-total_path_lengths / len(self.cuts) / self.usual_length)
