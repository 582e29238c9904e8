"""Fitted tree ensembles and the vectorized operations that tasks run on a batch of rows.

Trees are complete and stored in level order: node ``i`` has children ``2i + 1`` and ``2i + 2``.
A row goes right when its feature value exceeds the node's threshold. A node without a useful
split routes every row to the right.
"""

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Splits recur across a model's trees, so the results of up to this many are cached per batch.
MAX_CACHED_SPLITS = 1024


class FeatureBatch:
    """A batch of encoded rows: integer-valued numeric features and sparse category level indices.

    Indexing by features returns one array row per feature. Only the requested indicators are densified.
    """

    def __init__(self, codes: pa.StructArray):
        numbers, levels = codes.flatten()
        self.n_rows = len(codes)
        self.numbers = numbers.flatten().to_numpy().reshape(self.n_rows, -1).T.copy()
        features = levels.flatten().to_numpy() + len(self.numbers)
        order = np.argsort(
            features.astype(np.min_scalar_type(features.max(initial=0))), kind="stable"
        )
        self.set_features = features[order]
        self.set_rows = np.repeat(
            np.arange(self.n_rows), levels.value_lengths().to_numpy()
        )[order]

    def __getitem__(self, features: np.ndarray) -> np.ndarray:
        values = np.zeros((len(features), self.n_rows))
        starts, ends = np.searchsorted(self.set_features, [features, features + 1])
        for feature_values, feature, start, end in zip(values, features, starts, ends):
            if feature < len(self.numbers):
                feature_values[:] = self.numbers[feature]
            else:
                feature_values[self.set_rows[start:end]] = 1
        return values


class Ensemble(NamedTuple):
    """Boosted trees, stored as one array row per tree. Only ``value`` includes the leaf nodes.

    A leaf's value is its contribution to the log odds. An internal node's is the weighted mean of its leaves.
    """

    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    value: np.ndarray

    def first(self, n_trees: int) -> "Ensemble":
        """Return the ensemble truncated to its first ``n_trees`` trees."""
        return Ensemble(*(array[:n_trees] for array in self))

    def log_odds(self, batch: FeatureBatch, stages: list[int]) -> np.ndarray:
        """Return the batch's log odds at each tree count in ``stages``."""
        total, log_odds_by_stage = 0.0, {}
        for tree, leaves in enumerate(self.first(max(stages))._leaves(batch)):
            total = total + self.value[tree].take(leaves)
            if tree + 1 in stages:
                log_odds_by_stage[tree + 1] = total
        return np.stack([log_odds_by_stage[stage] for stage in stages])

    def contributions(
        self, batch: FeatureBatch, feature_groups: np.ndarray
    ) -> np.ndarray:
        """Return the log-odds contribution of each feature group's splits, indexed by group and row."""
        totals = np.zeros((feature_groups.max() + 1, batch.n_rows))
        for tree, node in enumerate(self._leaves(batch)):
            while node.any():
                parent = (node - 1) // 2
                delta = self.value[tree, node] - self.value[tree, parent]
                totals[
                    feature_groups[self.feature[tree, parent]], np.arange(len(node))
                ] += delta
                node = parent
        return totals

    def importance(self, n_features: int) -> np.ndarray:
        """Return each feature's fraction of the total split gain, or all zeros if there are no splits."""
        gains = np.bincount(self.feature.ravel(), self.gain.ravel(), n_features)
        return gains / (gains.sum() or 1.0)

    def _leaves(self, batch: FeatureBatch) -> Iterator[np.ndarray]:
        @lru_cache(MAX_CACHED_SPLITS)
        def goes_right(feature: int, threshold: float) -> np.ndarray:
            return batch[np.array([feature])][0] > threshold

        for features, thresholds in zip(self.feature.tolist(), self.threshold.tolist()):
            yield traverse_tree(np.array(list(map(goes_right, features, thresholds))))


def traverse_tree(goes_right: np.ndarray) -> np.ndarray:
    """Return the node each row reaches below a tree's top levels, given all split decisions in those levels."""
    n_nodes, n_rows = goes_right.shape
    node = np.zeros(n_rows, np.min_scalar_type(2 * n_nodes))
    path = []
    for level in range(n_nodes.bit_length()):
        # Each earlier decision selects the half of this level's nodes that the row can still reach.
        decisions = goes_right[2**level - 1 : 2 ** (level + 1) - 1]
        for went_right in path:
            left = decisions[: len(decisions) // 2]
            right = decisions[len(decisions) // 2 :]
            decisions = left ^ (went_right & (left ^ right))
        path.append(decisions[0])
        node += node
        node += decisions[0].view(np.uint8)
    return node + n_nodes


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 1 / (1 + np.exp(-log_odds))
