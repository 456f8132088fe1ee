"""Compute leaf values for several consecutive boosted trees in a single pass over the rows.

A leaf's value depends on the residuals of the preceding trees, which would normally require one pass
per tree. However, an earlier leaf reduces a later leaf's residual sum by exactly its value times the
number of rows they share. Given these overlap counts and each leaf's initial residual sum, all values
can be solved exactly without rescanning the rows.
"""

from collections.abc import Iterable, Sequence

import numpy as np

SUMS_DTYPE = np.dtype([("key", "i8"), ("rows", "f8"), ("residual", "f8")])

# Overlap tables with more cells than this are mostly empty, so they are aggregated by sorting, not as dense arrays.
DENSE_CELLS = 1 << 23


def make_sparse_sums(
    key: np.ndarray, rows: np.ndarray, residual: np.ndarray | float
) -> np.ndarray:
    sums = np.empty(len(key), SUMS_DTYPE)
    sums["key"], sums["rows"], sums["residual"] = key, rows, residual
    return sums


def merge_sparse_sums(partials: Iterable[np.ndarray]) -> np.ndarray:
    """Merge sparse partial sums, holding two arrays at a time. The result is sorted by key."""
    total = np.empty(0, SUMS_DTYPE)
    for partial in partials:
        combined = np.concatenate([total, partial])
        keys, inverse = np.unique(combined["key"], return_inverse=True)
        total = make_sparse_sums(
            keys,
            np.bincount(inverse, combined["rows"]),
            np.bincount(inverse, combined["residual"]),
        )
    return total


class LeafOverlaps:
    """Layout of the leaf overlap tables for a sequence of trees. Leaves are numbered from 0 across all trees.

    Each tree has a table with one row per leaf. It holds the leaf's overlap count with every leaf of the earlier
    trees and, in the last column, its own row count and residual sum. A sum's key is its flat index in the tables.
    """

    def __init__(self, leaf_counts: Sequence[int]):
        self._counts = np.array(leaf_counts, np.int64)
        self._earlier = self._counts.cumsum() - self._counts
        self._first_keys = np.append(0, (self._counts * (self._earlier + 1)).cumsum())

    def partial_sums(
        self, leaf_ids: Sequence[np.ndarray], rows: np.ndarray, residual: np.ndarray
    ) -> np.ndarray:
        """Aggregate weighted rows into non-empty ``SUMS_DTYPE`` records, given each row's leaf in each tree."""
        sums = []
        for tree_no, (num_leaves, leaf_offset, key_offset) in enumerate(
            zip(self._counts, self._earlier, self._first_keys)
        ):
            aggregate = (
                _dense_overlap_sums
                if num_leaves * (leaf_offset + 1) <= DENSE_CELLS
                else _sparse_overlap_sums
            )
            tree_sums = aggregate(
                leaf_ids[tree_no] - leaf_offset,
                leaf_ids[:tree_no],
                leaf_offset + 1,
                rows,
                residual,
            )
            tree_sums["key"] += key_offset
            sums.append(tree_sums)
        return np.concatenate(sums)

    def solve(
        self, sums: np.ndarray, learning_rate: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each leaf's row count and value, given the sums over all rows, sorted by key.

        The value is ``learning_rate`` times the leaf's mean remaining residual, or 0 for an empty leaf.
        """
        row_counts, values = np.zeros((2, self._counts.sum()))
        tables = np.split(sums, np.searchsorted(sums["key"], self._first_keys[1:-1]))
        for table, num_leaves, leaf_offset, key_offset in zip(
            tables, self._counts, self._earlier, self._first_keys
        ):
            leaf_idx = (table["key"] - key_offset) // (leaf_offset + 1)
            column_idx = table["key"] - key_offset - leaf_idx * (leaf_offset + 1)
            # The last column indexes this tree's first leaf, whose value is still 0.
            remaining = np.bincount(
                leaf_idx,
                table["residual"] - table["rows"] * values.take(column_idx),
                num_leaves,
            )
            tree_slice = slice(leaf_offset, leaf_offset + num_leaves)
            row_counts[tree_slice] = np.bincount(
                leaf_idx, table["rows"] * (column_idx == leaf_offset), num_leaves
            )
            values[tree_slice] = (
                learning_rate * remaining / np.maximum(row_counts[tree_slice], 1)
            )
        return row_counts, values


def _dense_overlap_sums(
    line: np.ndarray,
    columns: Sequence[np.ndarray],
    width: int,
    rows: np.ndarray,
    residual: np.ndarray,
) -> np.ndarray:
    rows_per_leaf = np.bincount(line, rows)
    row_offsets = line * width
    table = np.zeros((len(rows_per_leaf), width))
    for column in columns:
        np.add.at(table.ravel(), row_offsets + column, rows)
    table[:, -1] = rows_per_leaf

    keys = np.flatnonzero(table > 0)
    nonempty_leaves = np.flatnonzero(rows_per_leaf)
    sums = make_sparse_sums(keys, table.take(keys), 0.0)
    sums["residual"][np.searchsorted(keys, (nonempty_leaves + 1) * width - 1)] = (
        np.bincount(line, residual)[nonempty_leaves]
    )
    return sums


def _sparse_overlap_sums(
    line: np.ndarray,
    columns: Sequence[np.ndarray],
    width: int,
    rows: np.ndarray,
    residual: np.ndarray,
) -> np.ndarray:
    overlaps = [
        make_sparse_sums(line * width + column, rows, 0.0) for column in columns
    ]
    return merge_sparse_sums(
        [make_sparse_sums((line + 1) * width - 1, rows, residual), *overlaps]
    )
