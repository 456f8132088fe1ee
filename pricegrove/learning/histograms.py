"""Histograms of weights and labels by tree node and bin, and the search for each node's best split.

An *amount* packs a weight (real part) and a weighted label (imaginary part) into a complex number, so one
operation sums both. A *code* is a global bin index across all features, and a *key* combines a code with a
node's index within its level.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from pricegrove.models.arrays import take_unchecked


class Sums(NamedTuple):
    """A sparse histogram of sorted keys and their amounts. Amounts are integer-valued, so sums are order-independent."""

    keys: np.ndarray
    amounts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, amounts: np.ndarray) -> "Sums":
        """Sum amounts by key. ``keys`` has shape (features, rows)."""
        unique_keys, cumulative = running_amounts(keys, amounts)
        return cls(unique_keys, np.diff(cumulative, prepend=0))

    @classmethod
    def total(cls, partials: Iterable[tuple[np.ndarray, np.ndarray]]) -> "Sums":
        partials = [cls(keys, amounts) for keys, amounts in partials if len(keys)]
        if len(partials) < 2:
            return (
                partials[0]
                if partials
                else cls(np.empty(0, np.int64), np.empty(0, complex))
            )
        keys, amounts = map(np.concatenate, zip(*partials))
        return cls.of(keys[None, :], amounts)


class BinCodes:
    """Global bin codes for features with the given bin counts. Codes occupy the lowest ``bits`` bits of a key."""

    def __init__(self, counts: np.ndarray):
        self.first = counts.cumsum() - counts
        self.feature_of = np.repeat(np.arange(len(counts)), counts)
        self.bits = int(counts.sum() - 1).bit_length()

    def best_splits(
        self,
        keys: np.ndarray,
        cumulative: np.ndarray,
        node_totals: np.ndarray,
        min_leaf: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nodes with positive gain, their best split codes (first on ties) and left-child amounts."""
        node = keys >> self.bits
        code = keys & (1 << self.bits) - 1
        segment_ids = node * len(self.first) + take_unchecked(self.feature_of, code)
        segment_starts = np.flatnonzero(
            np.append(True, segment_ids[1:] != segment_ids[:-1])
        )
        split_nodes, best_indices, left = find_best_splits(
            cumulative, segment_starts, node_totals, min_leaf
        )
        return split_nodes, code[best_indices], left


def find_best_splits(
    cumulative: np.ndarray,
    segment_starts: np.ndarray,
    node_totals: np.ndarray,
    min_leaf: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the nodes with positive gain, their best indices in ``cumulative`` and their left-child amounts.

    Every node has the same number of bin segments, one per candidate feature, at the offsets in
    ``segment_starts``. Ties go to the first index.
    """
    left = cumulative - np.append(
        0, take_unchecked(cumulative, segment_starts[1:] - 1)
    ).repeat(np.diff(segment_starts, append=len(cumulative)))
    node_starts = segment_starts[:: len(segment_starts) // len(node_totals)]
    bins_per_node = np.diff(node_starts, append=len(cumulative))

    cover = node_totals.real.repeat(bins_per_node)
    right_cover = cover - left.real
    imbalance = left.imag * cover - node_totals.imag.repeat(bins_per_node) * left.real
    gain = (
        imbalance
        * imbalance
        / np.maximum(left.real * right_cover, 1)
        * (np.minimum(left.real, right_cover) >= min_leaf)
    )
    max_gain = np.maximum.reduceat(gain, node_starts)
    split_nodes = np.flatnonzero(max_gain > 0)
    best_indices = np.flatnonzero(
        gain == np.where(max_gain > 0, max_gain, -1).repeat(bins_per_node)
    )
    best_indices = best_indices[np.searchsorted(best_indices, node_starts[split_nodes])]
    return split_nodes, best_indices, left[best_indices]


def dense_histogram(keys: np.ndarray, amounts: np.ndarray, size: int) -> np.ndarray:
    histogram = np.zeros(size, complex)
    for feature_keys in keys:
        np.add.at(histogram, feature_keys, amounts)
    return histogram


def cumulative_histogram(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    nonempty_keys = np.flatnonzero(histogram.real > 0)
    return nonempty_keys, take_unchecked(histogram, nonempty_keys).cumsum()


def running_amounts(
    keys: np.ndarray, amounts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the cumulative amount at each. ``keys`` has shape (features, rows)."""
    if (histogram_size := keys.max() + 1) <= 2 * keys.size:
        return cumulative_histogram(dense_histogram(keys, amounts, histogram_size))
    # At deep levels most of a node's bins are empty, so sorting is cheaper than building a dense histogram.
    row_bits = len(amounts).bit_length()
    packed = np.sort(keys << row_bits | np.arange(len(amounts)), axis=None)
    sorted_keys = packed >> row_bits
    run_ends = np.flatnonzero(np.append(sorted_keys[1:] != sorted_keys[:-1], True))
    return take_unchecked(sorted_keys, run_ends), take_unchecked(
        take_unchecked(amounts, packed & (1 << row_bits) - 1).cumsum(), run_ends
    )
