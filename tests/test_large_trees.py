"""Tests that the optimized code paths for deep trees and large batches match naive computation with less work."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from pricegrove.learning import residuals
from pricegrove.learning.binning import Quantizer
from pricegrove.learning.blocks import Block
from pricegrove.learning.small_sets import TreeGrower
from pricegrove.models import scoring
from pricegrove.models.trees import NUMBER, TreeEnsemble

FEATURES = tuple("abcde")


@pytest.fixture(scope="module")
def bins():
    return np.random.default_rng(3).integers(
        [400, 30, 30, 30, 30], size=(60_000, len(FEATURES))
    )


@pytest.fixture(scope="module")
def columns(bins):
    return [pa.array(feature_bins.astype(float)) for feature_bins in bins.T]


def fit_tree(bins: np.ndarray, depth: int) -> tuple[TreeEnsemble, np.ndarray]:
    """Fit a tree on the binned features and return it with the fitted value of each training row."""
    fitted = np.empty(len(bins))
    edges = tuple(np.arange(float(max_bin)) for max_bin in bins.max(axis=0))
    tree = TreeGrower(bins).grow(
        np.ones(len(bins)), bins @ [1.0, 9, 11, 13, 15], depth, fitted=fitted
    )
    nodes = Quantizer(FEATURES, edges, len(bins), 0, 1, 0, 0).node_table(
        0, tree, tree.value
    )
    return TreeEnsemble(pa.table(nodes), [(name, NUMBER) for name in FEATURES]), fitted


@pytest.mark.parametrize("depth", [0, 1, 5, 12])
@pytest.mark.parametrize("rows", [1, 3000, 60_000])
def test_predictions_are_independent_of_batch_size(bins, columns, depth, rows):
    ensemble, fitted = fit_tree(bins, depth)
    np.testing.assert_array_equal(
        *ensemble.predictions([column[:rows] for column in columns]), fitted[:rows]
    )


def test_full_chunk_traverses_upper_levels_without_per_row_lookups(bins, columns):
    ensemble, fitted = fit_tree(bins, 5)
    with patch.object(ensemble, "goes_right", side_effect=AssertionError):
        (predictions,) = ensemble.predictions(
            [column[: scoring._CHUNK_ROWS] for column in columns]
        )
    np.testing.assert_array_equal(predictions, fitted[: scoring._CHUNK_ROWS])


def test_split_lookups_use_bounded_slices_for_large_batches(bins, columns):
    ensemble, fitted = fit_tree(bins, 8)
    with patch.object(
        ensemble, "goes_right", wraps=ensemble.goes_right
    ) as goes_right_spy:
        np.testing.assert_array_equal(*ensemble.predictions(columns), fitted)
    assert max(len(call.args[0]) for call in goes_right_spy.call_args_list) < 10_000


def test_cells_differing_in_one_feature_are_preaggregated_for_other_features():
    bins = np.indices((6, 5, 40)).reshape(3, -1).T
    rng = np.random.default_rng(8)
    block = Block.of(bins)
    node_slots = (bins[:, 2] // 15).astype(np.uint8)
    cells = residuals._CellBlock(
        tuple(block), rng.integers(1, 9, len(bins)), rng.normal(0, 99, len(bins))
    )
    entries = list(
        residuals._iter_histogram_entries(
            block.lines, node_slots, np.intp(40), 2, cells
        )
    )
    assert [len(keys) for keys, _ in entries] == [30 * 2, 30 * 2, 30 * 25]
    cell_stats = (cells.weight * (1 + 1j * np.rint(2 * cells.residual)))[node_slots > 0]
    for feature_bins, (keys, stats) in zip(bins[node_slots > 0].T, entries):
        actual, expected = np.zeros((2, 80), complex)
        np.add.at(actual, keys, stats)
        np.add.at(
            expected, (node_slots[node_slots > 0] - 1) * 40 + feature_bins, cell_stats
        )
        np.testing.assert_array_equal(actual, expected)
