"""Best-fit decreasing bin packing of whole-number lengths."""

from __future__ import annotations

from math import ceil

import numpy as np


class FreeSpace:
    """Bins by their free space, in a segment tree over 0 to ``capacity``."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.held = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, space: int, bin_number: int) -> None:
        self.bins[space].append(bin_number)
        node = space + self.leaves
        while node:
            self.held[node] += 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove a bin with the least free space that fits ``length``; its space and number."""
        held, node = self.held, length + self.leaves
        while not held[node]:
            while node & 1:  # a right child: nothing further right below its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if held[2 * node] else 2 * node + 1
        space = node - self.leaves
        while node:
            held[node] -= 1
            node >>= 1
        return space, self.bins[space].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length; longest first, each into the fullest bin with room for it."""
    free, count = FreeSpace(capacity), 0
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        found = free.take(length)
        if found is None:
            found, count = (capacity, count), count + 1
        bins[item], offsets[item] = found[1], capacity - found[0]
        free.add(found[0] - length, found[1])
    return bins, offsets


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """No packing has fewer bins than this.

    A dual-feasible function maps lengths so that whatever fits one bin still
    adds up to one at most; the sum over all lengths then bounds the bins
    from below. Two families are tried: rounding to multiples of 1/k, and
    counting lengths over ``capacity - small`` as whole and dropping those
    under ``small``.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    sizes = sizes.astype(np.int64)
    best = ceil(int((sizes * counts).sum()) / capacity)
    for k in range(1, 21):
        scaled = sizes * (k + 1)
        # in units of 1 / (capacity * k): exact multiples keep their size, others are rounded down
        value = np.where(scaled % capacity == 0, sizes * k, scaled // capacity * capacity)
        best = max(best, ceil(int((value * counts).sum()) / (capacity * k)))
    for small in np.unique(np.minimum(sizes, capacity - sizes)):
        if 0 < small <= capacity // 2:
            value = np.where(sizes > capacity - small, capacity, np.where(sizes < small, 0, sizes))
            best = max(best, ceil(int((value * counts).sum()) / capacity))
    return best
