"""Grow boosted trees on a partitioned training set, using at most one Spark job per tree level.

Rows stay cached on the executors. Tasks aggregate them by node and bin and return only the non-empty sums.
Only the smaller of two siblings is aggregated; the other is derived by subtracting it from the parent's histogram.

Several models can be trained on the same data in lockstep. They share the cached bins and every job, and each keeps
its own residuals.

When training a single model, speculative prefetching reduces the job count instead. Consecutive trees often share their
top splits, so each job also aggregates the levels that followed the same splits last time. Prefetched sums are used
only on an exact match with the level the tree needs, so they never change a split.
"""

import math
from collections.abc import Callable, Generator, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegrove.learning.binning import Quantizer, Tree
from pricegrove.learning.blocks import (
    STORAGE_LEVEL,
    Block,
    broadcast_partial,
    build_block_rdd,
)
from pricegrove.learning.histograms import BinCodes, Sums
from pricegrove.models.arrays import take_unchecked
from pricegrove.session import get_shared_folder

# Every partition returns sums at every level, so smaller partitions are not worth the overhead.
_PARTITION_ROWS = 50_000
# Above this many partitions, sums are merged on the executors before reaching the driver.
_COLLECTED_PARTITIONS = 32
_TREES_PER_CHECKPOINT = 10


class _CellBlock(NamedTuple):
    """A block of cells: distinct bin combinations, each with its row count and mean residual.

    ``runs`` holds the precomputed result of ``_find_runs`` for the bins, if available.
    """

    bins: tuple
    weight: np.ndarray
    residual: np.ndarray
    runs: tuple[int, np.ndarray] | None = None


class Residuals:
    """The current residuals of one or more models on binned rows, cached in at most ``max_partitions`` partitions.

    Rows with identical bins are merged into weighted cells, which is equivalent under squared error loss.
    """

    def __init__(
        self,
        rows: DataFrame,
        quantizer: Quantizer,
        max_partitions: int,
        models: int = 1,
    ):
        get_shared_folder(rows.sparkSession)
        self._codes = BinCodes(quantizer.bin_counts)
        self._partitions = min(
            math.ceil(quantizer.rows / _PARTITION_ROWS), max_partitions
        )
        bin_cols = {
            f"bin_{i}": F.col("bins")[i] for i in range(len(quantizer.features))
        }
        cells_df = (
            rows.withColumns(bin_cols)
            .groupBy(*bin_cols)
            .agg(F.count("*").alias("weight"), F.avg("label").alias("residual"))
            .withColumn("bins", F.array(*bin_cols))
        )
        blocks = build_block_rdd(
            cells_df, quantizer, self._partitions, ["weight", "residual"]
        )
        self._cells = blocks.map(partial(_compact_cells, models)).persist(STORAGE_LEVEL)
        self._cached = [self._cells]
        self._trees = 0
        self._models = models
        # Level signature -> (the level that followed it last time, whether it also followed the time before).
        self._sequels: dict[bytes, tuple[Tree, bool]] = {}

    def grow(self, depth: int | Sequence[int], factor: int) -> list[Tree]:
        """Fit one tree per model to its residuals scaled by ``factor``. ``depth`` is shared or given per model."""
        growers = list(map(self._growing, np.broadcast_to(depth, self._models)))
        requests = dict(enumerate(map(next, growers)))
        trees = {}
        sums_cache = {}
        while requests:
            for model, sums in self._sum(requests, factor, sums_cache).items():
                try:
                    requests[model] = growers[model].send(sums)
                except StopIteration as stop:
                    trees[model] = stop.value
                    del requests[model]
        return [trees[model] for model in range(self._models)]

    def subtract(self, trees: Sequence[Tree], weights: Sequence[float]) -> None:
        """Subtract the weighted predictions of each tree returned by ``grow`` from its model's residuals."""
        self._release(keep=1)
        self._cells = self._mapped(
            _update_residuals, list(map(tuple, trees)), weights
        ).persist(STORAGE_LEVEL)
        self._cached.append(self._cells)
        if self._trees % _TREES_PER_CHECKPOINT == 0:
            self._cells.checkpoint()
        self._trees += 1

    def close(self) -> None:
        self._release(keep=0)

    def _growing(self, depth: int) -> Generator[Tree, Sums, Tree]:
        """Grow one tree, splitting each node at its best bin edge. Yield each level to aggregate and receive its sums."""
        codes = self._codes
        node_no = np.ones(1, np.int64)
        levels = []
        request = _make_leaves(node_no, np.zeros(1, np.intp), np.zeros(1))
        level_sums = yield request
        totals = level_sums.amounts[codes.feature_of[level_sums.keys] == 0].sum(
            keepdims=True
        )
        while True:
            level = _make_leaves(node_no, totals.imag / totals.real, totals.real)
            levels.append(level)
            if len(levels) > depth or not len(node_no):
                return _concat_levels(levels)
            parent, code, left = codes.best_splits(
                level_sums.keys, level_sums.amounts.cumsum(), totals, 1
            )
            level.feature[parent] = codes.feature_of[code]
            level.cut[parent] = code - codes.first[level.feature[parent]]
            node_no = (2 * node_no[parent, None] + [0, 1]).ravel()
            totals = np.column_stack([left, totals[parent] - left]).ravel()
            if len(levels) < depth and len(parent):
                smaller_idx = np.arange(0, len(totals), 2) + (
                    totals.real[1::2] < totals.real[::2]
                )
                node_idx = np.full(len(node_no), -1)
                larger_idx = np.full(len(level.node_no), -1)
                node_idx[smaller_idx], larger_idx[parent] = (
                    np.arange(len(smaller_idx)),
                    smaller_idx ^ 1,
                )
                upper_levels = [
                    nodes._replace(value=np.full(len(nodes.value), -1))
                    for nodes in levels
                ]
                prev_request = request
                request = _concat_levels(
                    [*upper_levels, _make_leaves(node_no, node_idx, totals.real)]
                )
                if self._models == 1:
                    self._remember(prev_request, request)
                keys, amounts = yield request
                smaller_sums = Sums(
                    smaller_idx.take(keys >> codes.bits) << codes.bits
                    | keys & (1 << codes.bits) - 1,
                    amounts,
                )
                level_sums = _derive_sibling_sums(
                    smaller_sums, level_sums, larger_idx, codes.bits
                )

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()

    def _mapped(self, func: Callable, *args) -> RDD:
        return self._cells.mapPartitions(
            broadcast_partial(self._cells.context, func, *args)
        )

    def _remember(self, level: Tree, next_level: Tree) -> None:
        last_seen, _ = self._sequels.get(_placement_signature(level), (level, False))
        self._sequels[_placement_signature(level)] = next_level, _placement_signature(
            last_seen
        ) == _placement_signature(next_level)

    def _sum(
        self,
        requests: dict[int, Tree],
        factor: int,
        sums_cache: dict[tuple[int, bytes], Sums],
    ) -> dict[int, Sums]:
        """For each requested model, aggregate cells by the node index its tree assigns them, skipping index -1.

        ``sums_cache`` holds prefetched sums of the current residuals for likely next levels, by model and signature.
        """
        cache_keys = {
            model: (model, _placement_signature(index_tree))
            for model, index_tree in requests.items()
        }
        levels = {}
        for model, (_, signature) in cache_keys.items():
            if should_prefetch := (model, signature) not in sums_cache:
                levels[model, signature] = model, tuple(requests[model])
            while should_prefetch and signature in self._sequels:
                next_level, should_prefetch = self._sequels[signature]
                signature = _placement_signature(next_level)
                levels[model, signature] = model, tuple(next_level)
        if levels:
            sums_rdd = self._mapped(
                _aggregate_blocks,
                list(levels.values()),
                factor,
                self._codes.first,
                self._codes.bits,
            )
            totals = (
                sums_rdd.treeReduce(_merge_level_sums)
                if self._partitions > _COLLECTED_PARTITIONS
                else _merge_level_sums(*sums_rdd.collect())
            )
            sums_cache.update(zip(levels, map(Sums._make, totals)))
        return {model: sums_cache.pop(key) for model, key in cache_keys.items()}


def _placement_signature(index_tree: Tree) -> bytes:
    """Return a cache key that identifies how a tree assigns cells to node indices."""
    return np.array(
        [index_tree.node_no, index_tree.feature, index_tree.cut, index_tree.value],
        np.int32,
    ).tobytes()


def _compact_cells(models: int, cells: tuple) -> tuple:
    """Return the ``_CellBlock`` fields in their cached form, with a list of one residual array per model."""
    bins, weight, residual = cells
    return (
        bins,
        weight.astype(np.min_scalar_type(weight.max())),
        [residual] * models,
        _find_runs(Block(*bins).lines),
    )


def _find_runs(lines: Sequence[np.ndarray]) -> tuple[int, np.ndarray]:
    """Return the most frequently changing feature and a packed bitmask of where any other changes between cells."""
    changes = np.array(
        [feature_bins[1:] != feature_bins[:-1] for feature_bins in lines]
    )
    fastest_varying = int(changes.sum(axis=1).argmax())
    changes[fastest_varying] = False
    return fastest_varying, np.packbits(changes.any(axis=0))


def _update_residuals(
    trees: Sequence[tuple], shares: Sequence[float], blocks: Iterable[tuple]
) -> Iterator[tuple]:
    scaled_trees = [
        tree._replace(value=tree_weight * tree.value)
        for tree, tree_weight in zip(map(Tree._make, trees), shares)
    ]
    for bins, weight, residuals, runs in blocks:
        yield bins, weight, [
            residual - Block(*bins).predict(tree)
            for residual, tree in zip(residuals, scaled_trees)
        ], runs


def _aggregate_blocks(
    levels: Sequence[tuple[int, tuple]],
    factor: int,
    first: np.ndarray,
    bits: int,
    blocks: Iterable[tuple],
) -> Iterator[list[tuple]]:
    models, trees = zip(*levels)
    partial_sums, trees = [], map(Tree._make, trees)
    trees = [
        tree._replace(
            value=(tree.value + 1).astype(np.min_scalar_type(tree.value.max() + 1))
        )
        for tree in trees
    ]
    for bins, weight, residuals, runs in blocks:
        cell_blocks = (
            _CellBlock(bins, weight, residuals[model], runs) for model in models
        )
        partial_sums.append(
            [
                _aggregate_block(tree, factor, first, bits, cells)
                for tree, cells in zip(trees, cell_blocks)
            ]
        )
        if len(partial_sums) > _COLLECTED_PARTITIONS:
            partial_sums = [_merge_level_sums(*partial_sums)]
    if partial_sums:
        yield _merge_level_sums(*partial_sums)


def _aggregate_block(
    index_tree: Tree, factor: int, first: np.ndarray, bits: int, cells: _CellBlock
) -> Sums:
    """Aggregate one block using a histogram limited to its own bin range. ``index_tree`` uses 1-based node indices."""
    block = Block(*cells.bins)
    if not (node_idx := block.predict(index_tree)).any():
        return Sums.total([])
    bin_counts = block.highest + 1
    starts = bin_counts.cumsum() - bin_counts
    width = bin_counts.sum()
    entries = _iter_histogram_entries(block.lines, node_idx, width, factor, cells)
    if (size := node_idx.max() * width) <= 4 * len(bin_counts) * np.count_nonzero(
        node_idx
    ):
        histogram = np.zeros(size, complex)
        for start, (keys, amounts) in zip(starts, entries):
            np.add.at(histogram[start:], keys, amounts)
        nonempty_keys = np.flatnonzero(histogram.real > 0)
        amounts = histogram.take(nonempty_keys)
    else:
        keys, amounts = zip(
            *(
                (start + keys, amounts)
                for start, (keys, amounts) in zip(starts, entries)
            )
        )
        nonempty_keys, amounts = Sums.of(
            np.concatenate(keys)[None, :], np.concatenate(amounts)
        )
    codes = np.arange(width) + (first + block.lowest - starts).repeat(bin_counts)
    node = nonempty_keys // width
    return Sums(node << bits | codes.take(nonempty_keys - node * width), amounts)


def _iter_histogram_entries(
    lines: Sequence[np.ndarray],
    place: np.ndarray,
    width: np.intp,
    factor: int,
    cells: _CellBlock,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature, yield the histogram keys and amounts of cells assigned to a node, with ``width`` keys per node.

    Sorted cells form runs that differ in only one feature. For all other features, a node's portion of a run is
    pre-aggregated into one entry. Runs get longer as the table grows, so that work scales sublinearly.
    """
    fastest_varying, packed_boundaries = cells.runs or _find_runs(lines)
    changes = np.unpackbits(packed_boundaries, count=len(place) - 1).view(bool) | (
        place[1:] != place[:-1]
    )
    active_idx = np.flatnonzero(place > 0)
    run_starts = np.flatnonzero(take_unchecked(np.append(True, changes), active_idx))

    amounts = np.empty(len(active_idx), complex)
    amounts.real = take_unchecked(cells.weight, active_idx)
    np.multiply(
        amounts.real,
        np.rint(factor * take_unchecked(cells.residual, active_idx)),
        out=amounts.imag,
    )
    node_offsets = (take_unchecked(place, active_idx) - 1) * width
    run_entries = (
        take_unchecked(active_idx, run_starts),
        take_unchecked(node_offsets, run_starts),
        np.add.reduceat(amounts, run_starts),
    )
    for feature, feature_bins in enumerate(lines):
        cell_idx, offsets, entry_amounts = (
            (active_idx, node_offsets, amounts)
            if feature == fastest_varying
            else run_entries
        )
        yield offsets + take_unchecked(feature_bins, cell_idx), entry_amounts


def _merge_level_sums(*parts: Sequence[tuple]) -> list[tuple]:
    """Merge partial sums level by level. Every part must cover the same levels."""
    return [tuple(Sums.total(level)) for level in zip(*parts)]


def _derive_sibling_sums(
    smaller_sums: Sums, parents: Sums, larger_idx: np.ndarray, bits: int
) -> Sums:
    """Complete a level's sums by subtraction. ``larger_idx`` is each parent's larger child index, or -1 for a leaf."""
    node_idx = larger_idx.take(parents.keys >> bits)
    keys = (node_idx << bits | parents.keys & (1 << bits) - 1)[node_idx >= 0]
    remainder = parents.amounts[node_idx >= 0]
    remainder[
        np.searchsorted(keys, smaller_sums.keys ^ 1 << bits)
    ] -= smaller_sums.amounts
    keys = np.append(smaller_sums.keys, keys[remainder.real > 0])
    amounts = np.append(smaller_sums.amounts, remainder[remainder.real > 0])
    order = keys.argsort(kind="stable")
    return Sums(keys.take(order), amounts.take(order))


def _make_leaves(node_no: np.ndarray, value: np.ndarray, cover: np.ndarray) -> Tree:
    return Tree(
        node_no,
        np.full(len(node_no), -1),
        np.zeros(len(node_no), np.intp),
        value,
        cover,
    )


def _concat_levels(levels: Iterable[Tree]) -> Tree:
    return Tree(*map(np.concatenate, zip(*levels)))
