"""Data-parallel gradient boosting that trains multiple classifiers in shared passes over the data.

The objective is the regularised second-order log loss of Chen and Guestrin (2016), and each tree is
fitted to the gradients after all previous trees. In each pass, tasks accumulate their cached rows into
per-node histograms, which Spark then aggregates. Histogram size depends only on the models; rows stay
on the executors and are never subsampled. Only the sibling with the smaller Hessian sum is aggregated,
and the other is derived by histogram subtraction from the parent.

MLlib's ``GBTClassifier`` lacks this objective and scans the data once per level of every tree of
every fit: over 20,000 passes for the two searches in a scoring run. Here all fits share each pass,
so the longest fit determines the pass count. Training is deterministic and needs no seed.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_max, coalesce, lit

from policyrisk.ml.bins import NO_SPLIT, Bins, find_bin_edges
from policyrisk.ml.passes import LABELS, TrainingBlocks
from policyrisk.ml.trees import Ensemble
from policyrisk.operators.encoding import Encoding


@dataclass(frozen=True)
class Settings:
    """Hyperparameters for a gradient-boosted classifier.

    ``min_child_weight`` is the minimum Hessian sum in a leaf. A numeric feature with at most ``max_bins``
    distinct values can be split between any two of them; otherwise it is discretised into at most that
    many bins (see ``find_bin_edges``).
    """

    n_estimators: int = 100
    learning_rate: float = 0.1
    max_depth: int = 3
    l2_penalty: float = 1.0
    min_child_weight: float = 1.0
    max_bins: int = 256

    def __post_init__(self):
        if min(vars(self).values()) <= 0 or self.max_bins < 3:
            raise ValueError(
                f"All settings must be positive, and max_bins at least 3: {self}"
            )


@dataclass(frozen=True, eq=False)
class FitSpec:
    """Specifies one classifier to fit on the ``inputs`` columns. Rows with a null 0/1 ``label`` are skipped."""

    label: Column
    inputs: Sequence[str]
    settings: Settings = Settings()


def fit_boosted_trees(
    df: DataFrame, encoding: Encoding, specs: Sequence[FitSpec], variants: bool = False
) -> list[Ensemble]:
    """Fit one classifier per spec, jointly for specs with equal ``max_bins``. ``df`` must already be encoded.

    If ``variants`` is set, specs with the same ``label`` object also share log odds and histograms
    until their trees diverge. This does not change the fitted models.
    """
    models = {}
    for max_bins in {spec.settings.max_bins for spec in specs}:
        spec_group = [spec for spec in specs if spec.settings.max_bins == max_bins]
        models.update(
            zip(spec_group, _fit_jointly(df, encoding, spec_group, max_bins, variants))
        )
    return [models[spec] for spec in specs]


def _fit_jointly(
    df: DataFrame,
    encoding: Encoding,
    specs: Sequence[FitSpec],
    max_bins: int,
    variants: bool,
) -> list[Ensemble]:
    label_keys = [id(spec.label) if variants else i for i, spec in enumerate(specs)]
    labels_by_key = {key: spec.label for key, spec in zip(label_keys, specs)}
    missing_label = lit(-1)
    labels = array(
        *(coalesce(label, missing_label) for label in labels_by_key.values())
    ).cast("array<tinyint>")
    df = df.withColumn(LABELS, labels).filter(array_max(LABELS) >= 0)
    bin_edges, n_rows = find_bin_edges(df, len(encoding.numbers), max_bins)
    bins = Bins(encoding, bin_edges)
    source_columns = np.array(encoding.sources)[bins.feature]
    growers = [
        _TreeGrower(spec.settings, bins, np.isin(source_columns, list(spec.inputs)))
        for spec in specs
    ]

    max_passes = max(
        spec.settings.n_estimators * spec.settings.max_depth for spec in specs
    )
    blocks = TrainingBlocks(
        df,
        bins,
        n_rows,
        [list(labels_by_key).index(key) for key in label_keys],
        max_passes,
    )
    try:
        while requests := {
            i: grower.wanted()
            for i, grower in enumerate(growers)
            if not grower.is_done()
        }:
            for i, histograms in blocks.histograms(requests).items():
                if tree := growers[i].add_level(histograms):
                    blocks.add_tree(i, tree.splits, tree.leaves)
    finally:
        blocks.release()
    return [grower.ensemble() for grower in growers]


@dataclass
class _Tree:
    """A tree under construction. Splits are stored in level order, and leaves are set on completion."""

    splits: list[int] = field(default_factory=list)
    gains: list[float] = field(default_factory=list)
    leaves: list[float] = field(default_factory=list)
    leaf_weights: list[float] = field(default_factory=list)


class _TreeGrower:
    """Grows one classifier's trees level by level from the histograms of each pass."""

    def __init__(self, settings: Settings, bins: Bins, is_input: np.ndarray):
        self.settings, self.bins = settings, bins
        self.allowed = is_input & bins.is_split
        self.finished: list[_Tree] = []
        self._start_tree()

    def _start_tree(self) -> None:
        self.tree, self.parents, self.summed_nodes = _Tree(), None, np.array([0])

    def is_done(self) -> bool:
        """Return whether all trees have been built."""
        return len(self.finished) == self.settings.n_estimators

    def wanted(self) -> tuple[list[int], list[int]]:
        """Return the current tree's splits and the nodes whose histograms the next pass must compute."""
        return list(self.tree.splits), self.summed_nodes.tolist()

    def add_level(self, computed_histograms: np.ndarray) -> _Tree | None:
        """Choose the best split for each node in the next level. Return the tree if it is now complete."""
        tree, settings = self.tree, self.settings
        histograms = np.empty(
            (len(tree.splits) + 1, computed_histograms.shape[1]), complex
        )
        histograms[self.summed_nodes] = computed_histograms
        if self.parents is not None:
            histograms[self.summed_nodes ^ 1] = self.parents - computed_histograms

        prefix_sums = histograms.cumsum(axis=1)
        right = (
            prefix_sums.take(self.bins.last_right, axis=1) - prefix_sums + histograms
        )
        left = right[:, [NO_SPLIT]] - right
        gain = self._score(left) + self._score(right)
        gain -= gain[:, [NO_SPLIT]]
        gain *= self.allowed & (
            np.minimum(left.imag, right.imag) >= settings.min_child_weight
        )
        best_splits = np.arange(len(gain)), gain.argmax(axis=1)
        tree.splits += best_splits[1].tolist()
        tree.gains += gain[best_splits].tolist()

        n_remaining_splits = 2**settings.max_depth - 1 - len(tree.splits)
        if n_remaining_splits and best_splits[1].any():
            self.parents = histograms
            self.summed_nodes = 2 * best_splits[0] + (
                right[best_splits].imag < left[best_splits].imag
            )
            return None

        # If no node has a positive gain, no descendant will. Pad to full depth, sending all rows right.
        tree.splits += [NO_SPLIT] * n_remaining_splits
        tree.gains += [0.0] * n_remaining_splits
        leaf_sums = np.zeros(2**settings.max_depth, complex)
        leaf_sums.reshape(2 * len(gain), -1)[:, -1] = np.column_stack(
            [left[best_splits], right[best_splits]]
        ).ravel()
        tree.leaves = (
            -settings.learning_rate
            * leaf_sums.real
            / (leaf_sums.imag + settings.l2_penalty)
        ).tolist()
        tree.leaf_weights = leaf_sums.imag.tolist()
        self.finished.append(tree)
        self._start_tree()
        return tree

    def ensemble(self) -> Ensemble:
        """Build an ensemble from the finished trees, converting bin ids to features and thresholds."""
        splits, gains, leaves, weights = map(
            np.array, zip(*(vars(t).values() for t in self.finished))
        )
        weights += np.finfo(float).eps
        shapes = [
            (len(leaves), 2**level, -1) for level in range(self.settings.max_depth)
        ]
        internal_values = [
            np.average(leaves.reshape(shape), 2, weights.reshape(shape))
            for shape in shapes
        ]
        values = np.concatenate([*internal_values, leaves], axis=1)
        return Ensemble(
            self.bins.feature[splits], self.bins.threshold[splits], gains, values
        )

    def _score(self, sums: np.ndarray) -> np.ndarray:
        return sums.real**2 / (sums.imag + self.settings.l2_penalty)
