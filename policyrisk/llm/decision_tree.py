"""A decision tree for a small table, kept as arrays so that tasks can apply it to many rows at once."""

import numpy as np

LEAF = -1


class DecisionTree:
    """Grown by Gini impurity, with at least ``min_leaf`` examples in a leaf. A tied leaf says yes."""

    def __init__(
        self, features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
    ):
        nodes, waiting = [], [(np.arange(len(labels)), 0)]
        for rows, depth in waiting:
            split = (
                _find_best_split(features[rows], labels[rows], min_leaf)
                if depth < max_depth
                else None
            )
            feature, threshold = split or (LEAF, 0.0)
            nodes.append(
                (feature, threshold, len(waiting), 2 * labels[rows].sum() >= len(rows))
            )
            if split:
                is_above = features[rows, feature] > threshold
                waiting += [(rows[~is_above], depth + 1), (rows[is_above], depth + 1)]
        self.feature, self.threshold, self.first_child, self.answer = map(
            np.array, zip(*nodes)
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        """The answer for each row."""
        at = np.zeros(len(features), np.int64)
        while len(rows := np.flatnonzero(self.feature[at] != LEAF)):
            node = at[rows]
            at[rows] = self.first_child[node] + (
                features[rows, self.feature[node]] > self.threshold[node]
            )
        return self.answer[at]


def _find_best_split(
    features: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[int, float] | None:
    n, n_yes = len(labels), labels.sum()
    if n_yes in (0, n):
        return None
    best = None
    least_impurity = n_yes * (n - n_yes) / n - 1e-9
    below = np.arange(1, n)
    for feature, values in enumerate(features.T):
        order = np.argsort(values, kind="stable")
        values = values[order]
        yes_below = np.cumsum(labels[order])[:-1]
        yes_above = n_yes - yes_below
        impurity = yes_below * (below - yes_below) / below + yes_above * (
            n - below - yes_above
        ) / (n - below)
        impurity[
            (values[1:] == values[:-1]) | (np.minimum(below, n - below) < min_leaf)
        ] = np.inf
        if impurity[cut := impurity.argmin()] < least_impurity:
            best = (feature, (values[cut] + values[cut + 1]) / 2)
            least_impurity = impurity[cut]
    return best
