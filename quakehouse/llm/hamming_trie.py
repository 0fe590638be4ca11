"""A self-join of binary tries that finds fingerprints within a Hamming distance."""

import numpy as np

# Maximum number of node pairs processed per batch, which bounds the traversal's memory use.
_PAIRS_PER_BATCH = 1 << 15


class BinaryTries:
    """One path-compressed trie per bucket of 64-bit values, which must be sorted within buckets.

    Each node covers the values ``first:last``. The masks ``ones`` and ``zeros`` hold the bits that
    are set or clear, respectively, in all of those values. More bits are fixed at each level.
    """

    def __init__(self, values: np.ndarray, bucket_starts: np.ndarray):
        self.size = len(values)
        self.roots = np.arange(len(bucket_starts))
        first = bucket_starts
        last = np.append(bucket_starts[1:], len(values))
        ranges, branches, n_nodes = [], [], 0
        while len(first):
            ranges.append((first, last))
            internal = np.flatnonzero(values[first] != values[last - 1])
            left = n_nodes + len(first) + np.arange(len(internal))
            branches.append((n_nodes + internal, left, left + len(internal)))
            n_nodes += len(first)
            splits = _fork_positions(values, first[internal], last[internal])
            first = np.append(first[internal], splits)
            last = np.append(splits, last[internal])

        self.first, self.last = map(np.concatenate, zip(*ranges))
        self.left = np.full(n_nodes, -1)
        self.right = np.full(n_nodes, -1)
        self.ones, self.zeros = values[self.first], ~values[self.first]
        for parent, left, right in reversed(branches):
            self.left[parent], self.right[parent] = left, right
            self.ones[parent] = self.ones[left] & self.ones[right]
            self.zeros[parent] = self.zeros[left] & self.zeros[right]

    def leaders(self, max_distance: int) -> np.ndarray:
        """Return the smallest index in each value's connected component.

        Values in the same bucket are connected if they differ in at most ``max_distance`` bits.
        Nodes are traversed in pairs. A pair is pruned once its known bit differences exceed that
        limit or all its values are already connected, so dense clusters never enumerate all pairs.
        """
        components = _UnionFind(self.size)
        branch_size = np.where(self.left < 0, 0, self.last - self.first)
        # Any two values diverge at exactly one branch node, so sibling pairs cover all value pairs.
        stack = [(self.left[branch_size > 0], self.right[branch_size > 0])]
        while stack:
            a, b = stack.pop()
            if len(a) > _PAIRS_PER_BATCH:
                stack += zip(np.array_split(a, 2), np.array_split(b, 2))
                continue
            differing_bits = self.ones[a] & self.zeros[b] | self.zeros[a] & self.ones[b]
            within_distance = np.bitwise_count(differing_bits) <= max_distance
            a, b = a[within_distance], b[within_distance]
            unmerged = ~components.cover(
                self.first[a], self.last[a], self.first[b], self.last[b]
            )
            a, b = a[unmerged], b[unmerged]

            larger = np.where(branch_size[a] >= branch_size[b], a, b)
            smaller = a + b - larger
            is_leaf_pair = branch_size[larger] == 0
            if is_leaf_pair.any():
                components.add(self.first[a[is_leaf_pair]], self.first[b[is_leaf_pair]])
            larger = larger[~is_leaf_pair]
            smaller = smaller[~is_leaf_pair]
            if len(larger):
                stack.append(
                    (
                        np.append(self.left[larger], self.right[larger]),
                        np.tile(smaller, 2),
                    )
                )
        return components.leader


class _UnionFind:
    """Disjoint sets of indices, each represented by its smallest index."""

    def __init__(self, size: int):
        self.leader = np.arange(size)
        self._run = np.arange(size)

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        while (unmerged := self.leader[a] != self.leader[b]).any():
            a = self.leader[a[unmerged]]
            b = self.leader[b[unmerged]]
            np.minimum.at(self.leader, np.maximum(a, b), np.minimum(a, b))
            while ((grandparents := self.leader[self.leader]) != self.leader).any():
                self.leader = grandparents
        self._run = np.cumsum(np.diff(self.leader, prepend=0) != 0)

    def cover(self, first, last, other_first, other_last) -> np.ndarray:
        """Return whether both index ranges are fully contained in the same set."""
        return (
            (self.leader[first] == self.leader[other_first])
            & (self._run[first] == self._run[last - 1])
            & (self._run[other_first] == self._run[other_last - 1])
        )


def _fork_positions(
    values: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Binary-search each sorted range for the index where its highest differing bit becomes 1."""
    low, high = first, last - 1
    while (high - low > 1).any():
        middle = (low + high) // 2
        is_zero = values[middle] ^ values[first] < values[middle] ^ values[last - 1]
        low = np.where(is_zero, middle, low)
        high = np.where(is_zero, high, middle)
    return high
