"""Distributed gradient boosting: cached blocks of binned rows and the passes that aggregate histograms."""

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import count
from operator import methodcaller

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from policyrisk.ml.bins import Bins, FeatureBundles, SlotAllocator
from policyrisk.ml.trees import FeatureBatch, traverse_tree, logistic
from policyrisk.operators.encoding import CODES
from policyrisk.sources.scratch import remove_checkpoint, get_scratch_root

# Array column of labels: 0, 1, or -1 to exclude the row from the fits that use that label.
LABELS = "_labels"

# Gradients are quantized to multiples of this step. Their sums are then exact, so the model does not
# depend on how the rows are partitioned.
GRADIENT_STEP = 2.0**-20

# A gradient and its Hessian are packed into one 64-bit integer so a single addition updates both. The
# Hessian occupies the low bits, and neither part can overflow in a sum over ROWS_PER_SLOT rows.
HESSIAN_BITS = 30
ROWS_PER_SLOT = 4095

# Blocks are already serialized. Any other storage level would add a deserialization step to every pass.
CACHE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

# Completed trees are applied to the cached log odds every few passes, with periodic checkpoints.
PASSES_PER_REFRESH = 12
REFRESHES_PER_CHECKPOINT = 8

# A bundle's cells should fit in the CPU cache and be far fewer than the rows aggregated into them.
MAX_CELLS_PER_BUNDLE = 2048
MIN_ROWS_PER_CELL = 32

# A node's rows are copied out of a block only if they span more contiguous runs than this.
MAX_RUNS = 4

# Rows are binned in their source partition, then repartitioned in chunks of at most this many rows.
PIECE_ROWS = 500

BLOCK_ROWS = 30_000
MIN_ROW_FITS_PER_TASK = 40_000
MAX_ROWS_PER_TASK = 2_000_000

# Limits on the histograms that one process receives at once. A fan-in of two is always allowed.
MAX_GATHERED_BYTES = 64 * 2**20
MAX_GATHERED_RESULTS = 64

# Collecting partial histograms on the driver saves a second stage per pass. This budget is split across
# all passes; if a pass would exceed its share, the executors reduce the histograms and send only the total.
MAX_PARTIAL_BYTES = 256 * 2**20


class TrainingBlocks:
    """Training rows cached on the executors, together with their log odds for each fit.

    A block is a tuple of (bins, slots, cells of the overflow slots, labels, log odds). Blocks are stored
    in an RDD because a pass is so short that query planning would double its runtime. Blocks lost to an
    executor failure are recomputed from the last checkpoint.

    ``label_indices`` gives each fit's index in ``LABELS``. Log odds are keyed by state, an ID for a label
    and the trees completed for it. Fits in the same state share their log odds and histograms.
    """

    def __init__(
        self,
        df: DataFrame,
        bins: Bins,
        n_rows: int,
        label_indices: Sequence[int],
        max_passes: int,
    ):
        n_fits = len(label_indices)
        n_labels = max(label_indices) + 1
        n_columns = len(bins.first)
        bin_dtype = np.min_scalar_type(max(bins.widths) - 1)

        def bin_and_serialize(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), BLOCK_ROWS):
                    codes, labels = batch.slice(start, BLOCK_ROWS).columns
                    binned = (bins.of(FeatureBatch(codes)) - bins.first).astype(
                        bin_dtype
                    )
                    labels = labels.flatten().to_numpy().reshape(-1, n_labels)
                    yield pa.record_batch(
                        {
                            "bins": _serialize_chunks(binned),
                            "labels": _serialize_chunks(labels),
                        }
                    )

        def build_block(chunks, slots):
            binned, labels = map(b"".join, zip(*chunks))
            labels = np.frombuffer(labels, np.int8).reshape(-1, n_labels)
            # Sort so that rows excluded from the same fits, such as one fold's rows, are contiguous.
            order = np.lexsort(labels.T < 0)
            column_bins = (
                np.frombuffer(binned, bin_dtype).reshape(-1, n_columns)[order].T.copy()
            )
            labels = labels[order].T.copy()
            log_odds = np.zeros(labels.shape, np.float32)
            row_slots = slots.of(bundles.cells_of(column_bins))
            overflow_cells = np.array(slots.spare, np.intp)
            return (
                column_bins,
                row_slots,
                overflow_cells,
                dict(enumerate(labels)),
                dict(enumerate(log_odds)),
            )

        def build_blocks(partition):
            chunks, slots = [], SlotAllocator(bundles.n_cells, ROWS_PER_SLOT)
            for chunk in partition:
                chunks.append(chunk)
                if (
                    sum(len(buffered.labels) for buffered in chunks)
                    >= BLOCK_ROWS * n_labels
                ):
                    yield build_block(chunks, slots)
                    chunks = []
            if chunks:
                yield build_block(chunks, slots)

        self._spark = df.sparkSession
        cores = self._spark.sparkContext.defaultParallelism
        target_tasks = min(cores, math.ceil(n_rows * n_fits / MIN_ROW_FITS_PER_TASK))
        self._n_tasks = max(target_tasks, math.ceil(n_rows / MAX_ROWS_PER_TASK), 2)
        max_cells = min(
            n_rows // self._n_tasks // MIN_ROWS_PER_CELL, MAX_CELLS_PER_BUNDLE
        )
        bundles = FeatureBundles(bins.widths, max_cells)
        chunks_df = df.select(CODES, LABELS).mapInArrow(
            bin_and_serialize, "bins binary, labels binary"
        )
        get_scratch_root(self._spark)
        blocks = chunks_df.repartition(self._n_tasks).rdd.mapPartitions(build_blocks)
        self._blocks = self._checkpointed = blocks.persist(CACHE_LEVEL)
        self._blocks.checkpoint()
        self._bins, self._bundles = bins, bundles
        self._n_passes = 0
        self._allowance = MAX_PARTIAL_BYTES // max_passes
        self._label_of = list(label_indices)
        self._state_of = list(label_indices)
        self._new_states = count(n_labels)
        self._pending: dict[tuple[int, tuple[int, ...], tuple[float, ...]], int] = {}

    def add_tree(self, fit: int, splits: list[int], leaf_values: list[float]) -> None:
        """Register a completed tree, to be included in the fit's log odds from the next pass on."""
        transition = self._state_of[fit], tuple(splits), tuple(leaf_values)
        self._state_of[fit] = self._pending.setdefault(
            transition, next(self._new_states)
        )

    def histograms(
        self, active_fits: Mapping[int, tuple[list[int], Sequence[int]]]
    ) -> dict[int, np.ndarray]:
        """Compute histograms in one pass. ``active_fits`` maps each fit to (splits so far, nodes below them).

        Each fit's result is indexed by requested node and by bin. The real part is the gradient sum and
        the imaginary part is the Hessian sum.
        Fits missing from ``active_fits`` are treated as complete and evicted from the cache.
        """
        bundles = self._bundles
        pending_trees = [
            (old_state, new_state, self._ranges(splits), np.float32(leaf_values))
            for (old_state, splits, leaf_values), new_state in self._pending.items()
        ]
        request_by_fit = {
            fit: (self._label_of[fit], self._state_of[fit], tuple(splits), tuple(nodes))
            for fit, (splits, nodes) in active_fits.items()
        }
        requests = list(dict.fromkeys(request_by_fit.values()))
        active_trees = [
            (label, state, self._ranges(splits), nodes)
            for label, state, splits, nodes in requests
        ]
        end_offsets = np.cumsum([len(nodes) for *_, nodes in requests]).tolist()
        shape = (end_offsets[-1], len(self._bins.column))

        def apply_pending_trees(block):
            column_bins, slots, overflow_cells, labels, log_odds = block
            log_odds = dict(log_odds)
            for old_state, new_state, ranges, leaf_values in pending_trees:
                log_odds[new_state] = leaf_values.take(
                    _route_to_leaves(ranges, column_bins), mode="clip"
                )
                log_odds[new_state] += log_odds[old_state]
            labels = {label: labels[label] for label, *_ in active_trees}
            return (
                column_bins,
                slots,
                overflow_cells,
                labels,
                {state: log_odds[state] for _, state, *_ in active_trees},
            )

        def aggregate_partition(blocks):
            sums = np.zeros((end_offsets[-1], bundles.n_cells), np.int64)
            overflow_cells = np.zeros(0, np.intp)
            for column_bins, slots, overflow_cells, labels, log_odds in blocks:
                if sums.shape[1] < bundles.n_cells + len(overflow_cells):
                    sums = np.pad(
                        sums,
                        [(0, 0), (0, max(len(overflow_cells), MAX_CELLS_PER_BUNDLE))],
                    )
                slots = slots.astype(np.intp)
                node_sums = iter(sums)
                for label, state, ranges, nodes in active_trees:
                    for node in nodes:
                        row_mask = _find_node_rows(
                            node, ranges, column_bins, labels[label] >= 0
                        )
                        _accumulate_histogram(
                            next(node_sums),
                            row_mask,
                            slots,
                            log_odds[state],
                            labels[label],
                        )
            yield _aggregate_by_bin(sums, overflow_cells, bundles).ravel()

        self._n_passes += 1
        cached_rdd = self._blocks
        updated_rdd = self._blocks.map(apply_pending_trees)
        if self._n_passes % PASSES_PER_REFRESH == 0:
            self._blocks, self._pending = updated_rdd.persist(CACHE_LEVEL), {}
        if (
            should_checkpoint := self._n_passes
            % (PASSES_PER_REFRESH * REFRESHES_PER_CHECKPOINT)
            == 0
        ):
            updated_rdd.checkpoint()
        sums = np.zeros(math.prod(shape), complex)
        sums += _total(
            updated_rdd.mapPartitions(aggregate_partition),
            self._n_tasks,
            sums.nbytes,
            self._allowance,
        )
        if cached_rdd is not self._blocks:
            cached_rdd.unpersist()
        if should_checkpoint:
            remove_checkpoint(self._spark, self._checkpointed)
            self._checkpointed = updated_rdd
        histograms_by_request = dict(
            zip(requests, np.split(sums.reshape(shape) * GRADIENT_STEP, end_offsets))
        )
        return {
            fit: histograms_by_request[request]
            for fit, request in request_by_fit.items()
        }

    def release(self) -> None:
        """Unpersist the cached blocks and delete the checkpoint."""
        self._blocks.unpersist()
        remove_checkpoint(self._spark, self._checkpointed)

    def _ranges(self, splits: list[int]) -> list[list[int]]:
        """Return each split's column and the lowest and highest bins of that column that go right."""
        splits = np.array(splits, int)
        columns = self._bins.column[splits]
        offsets = self._bins.first[columns]
        return np.column_stack(
            [columns, splits - offsets, self._bins.last_right[splits] - offsets]
        ).tolist()


def _serialize_chunks(matrix: np.ndarray) -> list[bytes]:
    return [
        matrix[start : start + PIECE_ROWS].tobytes()
        for start in range(0, len(matrix), PIECE_ROWS)
    ]


def _goes_right(
    column_bins: np.ndarray, column: int, min_bin: int, max_bin: int
) -> np.ndarray:
    # A multi-bin range always extends to the column's last bin, so no upper bound check is needed.
    return (
        column_bins[column] == min_bin
        if min_bin == max_bin
        else column_bins[column] >= min_bin
    )


def _route_to_leaves(
    ranges: Sequence[Sequence[int]], column_bins: np.ndarray
) -> np.ndarray:
    """Return the index of the leaf that each row reaches, numbered from left to right."""
    return traverse_tree(
        np.array([_goes_right(column_bins, *split_range) for split_range in ranges])
    ) - len(ranges)


def _find_node_rows(
    node: int,
    ranges: Sequence[Sequence[int]],
    column_bins: np.ndarray,
    row_mask: np.ndarray,
) -> np.ndarray:
    """Restrict ``row_mask`` to rows that reach ``node``, a left-to-right index in the level below the splits."""
    node += len(ranges)
    while node:
        node, is_right_child = divmod(node - 1, 2)
        goes_right = _goes_right(column_bins, *ranges[node])
        row_mask = row_mask & (goes_right if is_right_child else ~goes_right)
    return row_mask


def _accumulate_histogram(
    sums: np.ndarray,
    row_mask: np.ndarray,
    slots: np.ndarray,
    log_odds: np.ndarray,
    labels: np.ndarray,
) -> None:
    """Add the selected rows to one node's per-slot sums. Up to ``MAX_RUNS`` contiguous runs need no copy."""
    run_bounds = np.flatnonzero(np.diff(row_mask, prepend=False, append=False))
    if len(run_bounds) <= 2 * MAX_RUNS:
        segments = [
            (slots[:, lo:hi], log_odds[lo:hi], labels[lo:hi])
            for lo, hi in run_bounds.reshape(-1, 2)
        ]
    else:
        take_rows = methodcaller("take", np.flatnonzero(row_mask), mode="clip")
        segments = [(map(take_rows, slots), take_rows(log_odds), take_rows(labels))]
    for slots_by_bundle, *gradient_inputs in segments:
        packed_gradients = _compute_packed_gradients(*gradient_inputs)
        for slot_indices in slots_by_bundle:
            np.add.at(sums, slot_indices, packed_gradients)


def _compute_packed_gradients(log_odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return each row's gradient and Hessian, quantized to ``GRADIENT_STEP`` units and packed into an int64."""
    p = logistic(log_odds.astype(float))
    gradients, hessians = p - labels, 1 - p
    hessians *= p
    for component in (gradients, hessians):
        component *= 1 / GRADIENT_STEP
        np.rint(component, out=component)
    gradients *= 2**HESSIAN_BITS
    gradients += hessians
    return gradients.astype(np.int64)


def _aggregate_by_bin(
    slot_sums: np.ndarray, overflow_cells: np.ndarray, bundles: FeatureBundles
) -> np.ndarray:
    """Convert packed sums per (node, slot) to complex sums per (node, bin)."""
    bin_sums = []
    for component in (slot_sums >> HESSIAN_BITS, slot_sums & (2**HESSIAN_BITS - 1)):
        cell_sums, overflow = np.split(
            component[:, : bundles.n_cells + len(overflow_cells)],
            [bundles.n_cells],
            axis=1,
        )
        np.add.at(cell_sums, (slice(None), overflow_cells), overflow.copy())
        bin_sums.append(bundles.by_bin(cell_sums))
    return bin_sums[0] + 1j * bin_sums[1]


def _total(arrays: RDD, n_arrays: int, n_bytes: int, allowance: int) -> np.ndarray:
    """Sum one array per partition, using a tree reduction if their size requires it. Return 0 if empty.

    Multiple arrays are collected to the driver only if they total at most ``allowance`` bytes.
    """
    fan_in = min(max(MAX_GATHERED_BYTES // n_bytes, 2), MAX_GATHERED_RESULTS)
    while n_arrays > min(fan_in, max(allowance // n_bytes, 1)):
        n_arrays = math.ceil(n_arrays / fan_in)
        keyed_rdd = arrays.mapPartitionsWithIndex(
            lambda i, partition: ((i // fan_in, array) for array in partition)
        )
        arrays = keyed_rdd.reduceByKey(np.add, n_arrays, partitionFunc=int).values()
    return sum(arrays.collect())
