"""Best-fit-decreasing bin packing over a histogram of item sizes.

The best-fit bin for an item remains the best fit for further items of that size until it runs out of
space. Items of equal size can therefore be placed in batches, with the same result as placing them
one at a time, so the cost depends on the number of distinct sizes rather than the number of items.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from random import Random

Histogram = Sequence[tuple[int, int]]


@dataclass(slots=True)
class _Node:
    key: tuple[int, int]
    priority: float
    left: "_Node | None" = None
    right: "_Node | None" = None


class OpenBins:
    """Bins ordered by ``(free_space, bin_id)`` in a treap, a search tree balanced by random priorities."""

    def __init__(self):
        self._root = None
        self._random = Random(0)

    def add(self, free_space: int, bin_id: int) -> None:
        """Insert a bin with the given free space."""
        left, right = _split(self._root, (free_space, bin_id))
        self._root = _merge(
            _merge(left, _Node((free_space, bin_id), self._random.random())), right
        )

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least free space that fits ``size``, or None if none fits."""
        best_key, node = None, self._root
        while node:
            best_key, node = (
                (node.key, node.left) if node.key[0] >= size else (best_key, node.right)
            )
        return best_key and self._remove(best_key)

    def take_roomiest(self) -> tuple[int, int]:
        """Remove and return the bin with the most free space."""
        node = self._root
        while node.right:
            node = node.right
        return self._remove(node.key)

    def _remove(self, key: tuple[int, int]) -> tuple[int, int]:
        left, right = _split(self._root, key)
        self._root = _merge(left, _split(right, (key[0], key[1] + 1))[1])
        return key


def _split(
    node: _Node | None, key: tuple[int, int]
) -> tuple[_Node | None, _Node | None]:
    if node is None:
        return None, None
    if node.key < key:
        node.right, right = _split(node.right, key)
        return node, right
    left, node.left = _split(node.left, key)
    return left, node


def _merge(left: _Node | None, right: _Node | None) -> _Node | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _merge(left.right, right)
        return left
    right.left = _merge(left, right.left)
    return right


def pack_best_fit(
    histogram: Histogram, capacity: int, max_bins: int | None = None
) -> Iterator[tuple[int, int, int]]:
    """Pack ``(size, count)`` pairs, given largest first, and yield ``(size, count, bin_id)`` in that order.

    An item that fits no existing bin opens a new one; items over capacity get a dedicated bin. Once
    ``max_bins`` is reached, such an item overfills the bin with the most free space instead.
    """
    bins, n_bins = OpenBins(), 0
    for size, n_remaining in histogram:
        while n_remaining:
            best_bin = bins.take_tightest(size)
            if best_bin is None and n_bins != max_bins:
                best_bin, n_bins = (capacity, n_bins), n_bins + 1
            free_space, bin_id = best_bin or bins.take_roomiest()
            count = (
                min(n_remaining, max(1, free_space // size)) if size else n_remaining
            )
            bins.add(free_space - count * size, bin_id)
            n_remaining -= count
            yield size, count, bin_id


def compute_balanced_capacity(histogram: Histogram, n_bins: int) -> int:
    """Compute the capacity that fills ``n_bins`` evenly after giving each oversized item its own bin."""
    total_size = sum(size * count for size, count in histogram)
    for size, count in histogram:
        if size * n_bins <= total_size:
            break
        total_size = total_size - size * count
        n_bins = n_bins - count
    return -(-total_size // n_bins)
