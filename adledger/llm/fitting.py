"""Best-fit-decreasing bin packing with a segment tree over free capacities."""

from __future__ import annotations


class CapacityTree:
    """Counts the open bins of each free capacity; finds the tightest that fits an item.

    A segment tree with one leaf per capacity: both operations take
    log2(capacity) steps however many bins are open.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)

    def add(self, free: int, change: int) -> None:
        node = free + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def tightest(self, size: int) -> int | None:
        """Smallest free capacity of an open bin that is at least ``size``."""
        node = size + self.leaves
        if self.count[node]:
            return size
        while node > 1:
            if not node & 1 and self.count[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node + (not self.count[2 * node])
                return node - self.leaves
            node >>= 1
        return None


def best_fit_decreasing(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin number and offset in its bin for every item; items keep their positions in the result.

    Takes items from the largest to the smallest, and puts each into the
    fullest bin that still has room.  No item may exceed the capacity.
    """
    tree = CapacityTree(capacity)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets, n_bins = [0] * len(sizes), [0] * len(sizes), 0
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size = sizes[item]
        free = tree.tightest(size)
        if free is None:
            free, chosen = capacity, n_bins
            n_bins += 1
        else:
            chosen = open_bins[free].pop()
            tree.add(free, -1)
        bins[item], offsets[item] = chosen, capacity - free
        if free > size:
            open_bins[free - size].append(chosen)
            tree.add(free - size, 1)
    return bins, offsets
