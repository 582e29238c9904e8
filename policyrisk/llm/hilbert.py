"""Shifted Hilbert curves over random projections of vectors, for maximum inner product search."""

import numpy as np

DIMENSIONS = 15
BITS = 4

# The grid covers this many standard deviations of the projected vectors.
GRID_WIDTH = 6.0


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index for each row of grid coordinates (Skilling, 2004)."""
    axes = coords.T.astype(np.int64, order="C")
    bit_masks = [1 << bit for bit in reversed(range(bits))]
    for mask in bit_masks[:-1]:
        for axis in axes:
            is_set = axis & mask != 0
            swap_bits = np.where(is_set, 0, (axes[0] ^ axis) & (mask - 1))
            axes[0] ^= np.where(is_set, mask - 1, swap_bits)
            axis ^= swap_bits
    axes = np.bitwise_xor.accumulate(axes)
    last_axis = axes[-1].copy()
    for mask in bit_masks[:-1]:
        axes ^= np.where(last_axis & mask, mask - 1, 0)
    keys = np.zeros(len(coords), np.int64)
    for mask in bit_masks:
        for axis in axes:
            keys = keys << 1 | (axis & mask != 0)
    return keys


class HilbertCurves:
    """A set of orderings that place a query near the rows with which it has a large inner product.

    Rows are scaled by the maximum norm and augmented with a component that puts them on the unit sphere;
    queries are normalized and padded with 0. The nearest neighbour then has the largest inner product
    (Neyshabur and Srebro, 2015). Each curve has its own projection and grid shift, so neighbours
    separated on one curve are close on another (Liao, Lopez and Leutenegger, 2001).
    """

    def __init__(self, sample: np.ndarray, max_norm: float, n_curves: int, seed: int):
        rng = np.random.default_rng(seed)
        self.longest = max_norm
        points = self._on_sphere(sample, are_queries=False)
        self.centre = points.mean(axis=0)
        shape = (n_curves, points.shape[1], min(DIMENSIONS, points.shape[1]))
        self.projections = np.linalg.qr(rng.normal(size=shape)).Q
        self.bits = DIMENSIONS * BITS // shape[2]
        self.width = (
            GRID_WIDTH * ((points - self.centre) @ self.projections).std() or 1.0
        )
        self.shifts = 0.5 + rng.uniform(-1, 1, (n_curves, shape[2])) / 2**BITS

    def __len__(self) -> int:
        return len(self.projections)

    def keys(self, vectors: np.ndarray, are_queries: bool) -> np.ndarray:
        """Return each vector's Hilbert key on each curve."""
        points = (self._on_sphere(vectors, are_queries) - self.centre) / self.width
        grid_size = 2**self.bits
        grids = (
            (points @ axes + shift) * grid_size
            for axes, shift in zip(self.projections, self.shifts)
        )
        return np.column_stack(
            [hilbert_keys(grid.clip(0, grid_size - 1), self.bits) for grid in grids]
        )

    def _on_sphere(self, vectors: np.ndarray, are_queries: bool) -> np.ndarray:
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        scale = norms if are_queries else self.longest
        return np.hstack([vectors / scale, np.sqrt((1 - (norms / scale) ** 2).clip(0))])
