"""Feature binning and candidate splits. Each training row is assigned one bin per source column."""

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_prepend, broadcast, col, desc, posexplode

from policyrisk.ml.trees import FeatureBatch
from policyrisk.operators.encoding import CODES, Encoding
from policyrisk.operators.ranking import running_totals, top_rows
from policyrisk.sources.scratch import materialize
from policyrisk.sources.tables import create_small_dataframe

# Bin 0 belongs to a constant dummy column, so it holds a node's totals. Splitting on it sends every
# row right, so it also serves as the "no split" sentinel.
NO_SPLIT = 0


class Bins:
    """Bin metadata for all columns, stored as parallel arrays indexed by global bin id.

    Each bin also identifies a split that sends right the rows from that bin through ``last_right`` in
    its ``column``: the higher values of a numeric column, or one level of a categorical column. In a
    fitted tree, these are the rows whose ``feature`` exceeds ``threshold``. ``is_split`` is false for
    each column's first bin, which holds the lowest values or the rows that match no level.
    """

    def __init__(self, encoding: Encoding, bin_edges: Sequence[Sequence[float]]):
        self.cuts = [np.array(edges, float) for edges in bin_edges]
        column_splits = [
            [],
            *(
                [(feature, edge) for edge in edges]
                for feature, edges in enumerate(bin_edges)
            ),
        ]
        splits_by_category = {}
        for feature, (category, _) in enumerate(encoding.levels, start=len(bin_edges)):
            splits_by_category.setdefault(category, []).append((feature, 0.0))
        column_splits += splits_by_category.values()

        bins = [
            (column, *split)
            for column, splits in enumerate(column_splits)
            for split in [(0, -np.inf), *splits]
        ]
        self.column, self.feature, self.threshold = map(np.array, zip(*bins))
        self.is_split = self.threshold > -np.inf
        self.first = np.flatnonzero(~self.is_split).astype(
            np.min_scalar_type(len(bins))
        )
        self.widths = np.bincount(self.column).tolist()
        is_categorical = self.column > len(bin_edges)
        column_last_bin = np.append(self.first[1:], len(bins))[self.column] - 1
        self.last_right = np.where(
            is_categorical, np.arange(len(bins)), column_last_bin
        ).astype(self.first.dtype)
        self._of_indicator = np.zeros(len(encoding.features), np.int64)
        self._of_indicator[self.feature[is_categorical & self.is_split]] = (
            np.flatnonzero(is_categorical & self.is_split)
        )

    def of(self, batch: FeatureBatch) -> np.ndarray:
        """Return the global bin id for each row and column."""
        bins = np.tile(self.first, (batch.n_rows, 1))
        for column, (edges, values) in enumerate(
            zip(self.cuts, batch.numbers), start=1
        ):
            bins[:, column] += np.searchsorted(edges, values).astype(bins.dtype)
        level_bins = self._of_indicator[batch.set_features]
        bins[batch.set_rows, self.column[level_bins]] = level_bins
        return bins


class FeatureBundles:
    """Groups columns into bundles, with one globally indexed cell per combination of their bins.

    Most columns have few bins, so each row can be accumulated into one cell per bundle instead of one
    bin per column. Per-bin sums are then recovered from the cell sums. A multi-column bundle has at
    most ``max_cells`` cells.
    """

    def __init__(self, widths: Sequence[int], max_cells: int):
        self.widths = list(widths)
        self.members: list[list[int]] = []
        for column in sorted(range(len(widths)), key=lambda column: -widths[column]):
            candidates = (
                columns
                for columns in self.members
                if self._size(columns) * widths[column] <= max_cells
            )
            if (bundle := next(candidates, None)) is None:
                self.members.append(bundle := [])
            bundle.append(column)
        *self.starts, self.n_cells = np.cumsum(
            [0, *map(self._size, self.members)]
        ).tolist()

    def cells_of(self, bins_by_column: np.ndarray) -> np.ndarray:
        """Return each row's cell in each bundle, given its zero-based bin index within each column."""
        cells = [
            start
            + np.ravel_multi_index(
                tuple(bins_by_column[bundle]),
                [self.widths[column] for column in bundle],
            )
            for start, bundle in zip(self.starts, self.members)
        ]
        return np.array(cells, np.min_scalar_type(self.n_cells))

    def by_bin(self, cell_sums: np.ndarray) -> np.ndarray:
        """Marginalize sums by (node, cell) into sums by (node, bin)."""
        marginals = {}
        for bundle, joint in zip(
            self.members, np.split(cell_sums, self.starts[1:], axis=1)
        ):
            for column in bundle:
                joint = joint.reshape(len(cell_sums), self.widths[column], -1)
                marginals[column], joint = joint.sum(axis=2), joint.sum(axis=1)
        return np.hstack([marginals[column] for column in range(len(self.widths))])

    def _size(self, columns: Sequence[int]) -> int:
        return math.prod(self.widths[column] for column in columns)


class SlotAllocator:
    """Assigns a task's rows to per-cell slots of at most ``capacity`` rows, to keep slot sums bounded.

    A cell's first slot has the same index as the cell. Overflow slots are numbered after all first
    slots, and ``spare`` maps each of them to its cell.
    """

    def __init__(self, n_cells: int, capacity: int):
        self.capacity = capacity
        self.spare: list[int] = []
        self._current = np.arange(n_cells)
        self._room = np.full(n_cells, capacity)

    def of(self, cells: np.ndarray) -> np.ndarray:
        """Allocate and return slots for the task's next batch of rows, given their cells."""
        n_cells = len(self._current)
        slots = self._current.take(cells)
        self._room -= np.bincount(cells.ravel(), minlength=n_cells)
        for cell in np.flatnonzero(self._room < 0).tolist():
            overflow_indices = np.flatnonzero(cells == cell)[self._room[cell] :]
            for start in range(0, len(overflow_indices), self.capacity):
                self._current[cell] = n_cells + len(self.spare)
                self._room[cell] += self.capacity
                self.spare.append(cell)
                slots.put(
                    overflow_indices[start : start + self.capacity], self._current[cell]
                )
        return slots.astype(np.min_scalar_type(n_cells + len(self.spare)))


def find_bin_edges(
    df: DataFrame, n_numeric_features: int, max_bins: int
) -> tuple[list[list[float]], int]:
    """Return the upper bin edges of each numeric feature, and the row count.

    A feature with at most ``max_bins`` distinct values gets one bin per value. Otherwise, heavy hitters
    (values with at least one bin's share of the rows) get dedicated bins, and the rest get equal-frequency
    bins. Counts are computed exactly in Spark, so the result does not depend on row order.
    """
    # Prepend a constant as feature -1. The count of its only value is the row count.
    exploded = df.select(posexplode(array_prepend(f"{CODES}.numbers", 0.0)))
    counts = exploded.groupBy(
        (col("pos") - 1).alias("feature"), col("col").alias("value")
    ).count()
    counts = materialize(counts)
    top_counts = {feature: {} for feature in range(-1, n_numeric_features)}
    top_values = top_rows(
        counts, ["feature"], [desc("count"), "value"], max_bins + 1, "rank"
    )
    for feature, value, count, _ in sorted(
        top_values.collect(), key=lambda row: row.rank
    ):
        top_counts[feature][value] = count
    n_rows = sum(top_counts.pop(-1).values())

    edges = {feature: sorted(freqs)[:-1] for feature, freqs in top_counts.items()}
    heavy_hitters = {
        f: _find_heavy_hitters(freqs, n_rows, max_bins)
        for f, freqs in top_counts.items()
        if len(freqs) > max_bins
    }
    if heavy_hitters:
        edges |= _compute_quantile_edges(counts, heavy_hitters, n_rows, max_bins)
    return list(edges.values()), n_rows


def _find_heavy_hitters(
    top_counts: Mapping[float, int], n_rows: int, n_bins: int
) -> dict[float, int]:
    """Find values frequent enough for a dedicated bin. Each costs two bins, as it may split another bin."""
    heavy_hitters = {}
    for value, count in top_counts.items():
        if n_bins < 3 or count * n_bins < n_rows:
            break
        heavy_hitters[value] = count
        n_rows, n_bins = n_rows - count, n_bins - 2
    return heavy_hitters


def _compute_quantile_edges(
    counts: DataFrame,
    heavy_hitters: Mapping[int, Mapping[float, int]],
    n_rows: int,
    max_bins: int,
) -> dict[int, list[float]]:
    spark = counts.sparkSession
    budgets = [
        (f, n_rows - sum(freqs.values()), max_bins - 2 * len(freqs), list(freqs))
        for f, freqs in heavy_hitters.items()
    ]
    budgets = create_small_dataframe(
        spark, budgets, "feature int, n_rows long, n_bins long, heavy array<double>"
    )
    remaining_counts = counts.join(broadcast(budgets), "feature").filter(
        "NOT array_contains(heavy, value)"
    )
    cumulative = running_totals(
        remaining_counts.drop("heavy"), ["feature"], ["value"], {"so_far": col("count")}
    )
    is_bin_edge = "so_far < n_rows AND so_far * n_bins DIV n_rows > (so_far - count) * n_bins DIV n_rows"

    edges = {
        f: {edge for value in freqs for edge in (value - 1, value)}
        for f, freqs in heavy_hitters.items()
    }
    for feature, value in (
        cumulative.filter(is_bin_edge).select("feature", "value").collect()
    ):
        edges[feature].add(value)
    return {feature: sorted(feature_edges) for feature, feature_edges in edges.items()}
