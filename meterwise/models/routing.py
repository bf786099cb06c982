"""Vectorised traversal of a tree ensemble for the rows in a task.

The trees of an ensemble share a small set of split conditions. Each distinct condition is evaluated
once into a bitset with one bit per row. The rows at each node are also stored as a bitset, so each
bitwise operation routes 64 rows at a time.
"""

from collections.abc import Iterator

import numpy as np

# Beyond this depth there are so many nodes that per-row split lookups are faster than bitsets.
_BIT_LEVELS = 8


class TreeRouter:
    """Routes rows through trees stored as node arrays. Both ``children`` of a leaf point to itself."""

    def __init__(
        self,
        level: np.ndarray,
        feature: np.ndarray,
        threshold: np.ndarray,
        children: np.ndarray,
    ):
        self._feature = feature
        self._threshold = threshold
        self._children = children.ravel()
        self._depth = level[children[:, 0] != children[:, 1]].max(initial=-1) + 1
        # Each tree stores level n at indices [2^n, 2^(n+1)): all left children, then all right.
        self._ends = split_nodes = np.flatnonzero(level == 0)[:, None]
        for _ in range(min(self._depth, _BIT_LEVELS)):
            split_nodes = np.hstack([split_nodes, self._ends])
            self._ends = np.hstack([side[self._ends] for side in children.T])
        conditions = feature[split_nodes].astype(complex)
        conditions.imag = threshold[split_nodes]
        _, unique_indices, self._asked = np.unique(
            conditions, return_index=True, return_inverse=True
        )
        self._questions = [
            (feature[node], threshold[node])
            for node in split_nodes.take(unique_indices)
        ]

    def leaves(self, columns: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each row's leaf index, one array per tree. ``columns`` is (n_features, n_rows)."""
        n_rows = columns.shape[1]
        split_bitsets = self._answers(columns)
        row_indices = np.arange(n_rows)
        node_bitsets = np.empty(
            (self._ends.shape[1], split_bitsets.shape[1]), np.uint64
        )
        feature_offsets = self._feature * n_rows
        for condition_ids, end_nodes in zip(self._asked, self._ends):
            node_bitsets[0], paths = ~np.uint64(0), np.zeros(n_rows, np.uint8)
            for level in range(min(self._depth, _BIT_LEVELS)):
                n_nodes = 2**level
                left = node_bitsets[:n_nodes]
                right = node_bitsets[n_nodes : 2 * n_nodes]
                split_bitsets.take(
                    condition_ids[n_nodes : 2 * n_nodes], axis=0, out=right, mode="clip"
                )
                right &= left
                left ^= right
                right_bits = np.bitwise_or.reduce(right).view(np.uint8)
                paths += np.unpackbits(right_bits, count=n_rows) * n_nodes
            node_ids = end_nodes.take(paths)
            for _ in range(_BIT_LEVELS, self._depth):
                goes_right = columns.take(
                    feature_offsets.take(node_ids) + row_indices
                ) > self._threshold.take(node_ids)
                node_ids = self._children.take(2 * node_ids + goes_right)
            yield node_ids

    def _answers(self, columns: np.ndarray) -> np.ndarray:
        """Return a bitset of the rows that go right for each split condition."""
        bitsets = np.zeros(
            (len(self._questions), -(-columns.shape[1] // 64)), np.uint64
        )
        for bitset, (feature, threshold) in zip(
            bitsets.view(np.uint8), self._questions
        ):
            bits = np.packbits(columns[feature] > threshold)
            bitset[: len(bits)] = bits
        return bitsets
