"""Grow a random forest on features with very many bins, using one Spark job per level across all trees.

Tasks aggregate their cached rows by tree, node and bin. The non-empty sums are shuffled by tree, and only each
node's best split is collected to the driver.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegrove.learning.binning import Quantizer, Tree
from pricegrove.learning.blocks import STORAGE_LEVEL, Block, build_block_rdd
from pricegrove.learning.histograms import BinCodes, Sums
from pricegrove.models.arrays import take_unchecked

_DRAW_BITS = 18


class GrowthConfig(NamedTuple):
    """Tree growth settings. ``chance(tree_no, *stream)`` returns an RNG; ``offer(rng, num_nodes)`` samples features."""

    codes: BinCodes
    depth: int
    min_leaf: int
    chance: Callable[..., np.random.Generator]
    offer: Callable[[np.random.Generator, int], np.ndarray]


def build_cached_blocks(
    df: DataFrame, quantizer: Quantizer, num_partitions: int
) -> RDD:
    """Build and persist blocks of binned rows, with each row's key hash and label."""
    return build_block_rdd(
        df.withColumn("hash", F.xxhash64("key")),
        quantizer,
        num_partitions,
        ["hash", "label"],
    ).persist(STORAGE_LEVEL)


def grow_trees(blocks: RDD, rule: GrowthConfig, tree_numbers: range) -> dict[int, Tree]:
    """Grow the given trees, splitting each node at the best bin edge among its candidate features."""
    trees = {
        tree_no: _make_leaves(np.ones(1, np.int64), np.zeros(1, complex))
        for tree_no in tree_numbers
    }
    active_trees = list(tree_numbers)
    for level in range(rule.depth):
        broadcast_trees = blocks.context.broadcast(
            {tree_no: tuple(trees[tree_no]) for tree_no in active_trees}
        )
        splits = (
            blocks.mapPartitions(
                partial(_aggregate_level, rule, level, broadcast_trees)
            )
            .reduceByKey(
                lambda *partial_sums: tuple(Sums.total(partial_sums)),
                min(blocks.getNumPartitions(), len(active_trees)),
            )
            .mapValues(partial(_best_splits, rule))
            .collect()
        )
        broadcast_trees.destroy()
        active_trees = []
        for tree_no, (totals, parent, code, left) in splits:
            tree = (
                trees[tree_no]
                if level
                else _make_leaves(trees[tree_no].node_no, totals)
            )
            split_idx = np.searchsorted(tree.node_no, 1 << level) + parent
            tree.feature[split_idx] = rule.codes.feature_of[code]
            tree.cut[split_idx] = code - rule.codes.first[tree.feature[split_idx]]
            child_sums = np.column_stack([left, totals[parent] - left])
            children = _make_leaves(
                (2 * tree.node_no[split_idx, None] + [0, 1]).ravel(), child_sums.ravel()
            )
            trees[tree_no] = Tree(*map(np.append, tree, children))
            if len(parent):
                active_trees.append(tree_no)
        if not active_trees:
            break
    return trees


def poisson_table() -> np.ndarray:
    """Return a lookup table of evenly spaced quantiles of the Poisson distribution with mean 1."""
    cdf = np.cumsum([1 / math.e / math.factorial(count) for count in range(12)])
    return np.searchsorted(
        cdf, (np.arange(1 << _DRAW_BITS) + 0.5) / (1 << _DRAW_BITS)
    ).astype(np.uint8)


def bootstrap_counts(
    quantiles: np.ndarray, hashes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return each row's count in one bootstrap sample. Counts depend on the row's hash, not on the partitioning."""
    mixed = hashes.view(np.uint64) * (rng.integers(2**64, dtype=np.uint64) | 1)
    return take_unchecked(quantiles, (mixed >> 64 - _DRAW_BITS).view(np.int64))


def _aggregate_level(
    rule: GrowthConfig, level: int, so_far: Broadcast, blocks: Iterable[tuple]
) -> Iterator[tuple[int, tuple]]:
    quantiles = poisson_table()
    for bins, hashes, label in blocks:
        block = Block(*bins)
        codes = np.add(block.lines, (block.lowest + rule.codes.first)[:, None])
        codes = codes.astype(np.min_scalar_type(len(rule.codes.feature_of)))
        for tree_no, columns in so_far.value.items():
            tree = Tree(*columns)
            # Number the nodes of the deepest level from 1; leaves in earlier levels get 0.
            node_rank = np.cumsum(tree.node_no >> level)
            row_nodes = block.predict(
                tree._replace(value=node_rank.astype(np.min_scalar_type(node_rank[-1])))
            )
            weight = bootstrap_counts(quantiles, hashes, rule.chance(tree_no))
            if len(row_idx := np.flatnonzero((row_nodes > 0) & (weight > 0))):
                node_idx = take_unchecked(row_nodes, row_idx) - np.intp(1)
                candidates = rule.offer(rule.chance(tree_no, level + 1), node_rank[-1])
                keys = (
                    take_unchecked(
                        codes,
                        take_unchecked(candidates.T * len(label), node_idx, axis=1)
                        + row_idx,
                    )
                    | node_idx << rule.codes.bits
                )
                amounts = take_unchecked(weight, row_idx).astype(complex)
                amounts.imag = amounts.real * take_unchecked(label, row_idx)
                yield tree_no, tuple(Sums.of(keys, amounts))


def _best_splits(rule: GrowthConfig, sums: tuple) -> tuple[np.ndarray, ...]:
    """Return the node totals of a tree's deepest level, followed by the result of ``BinCodes.best_splits``."""
    (keys, amounts), codes = sums, rule.codes
    node_idx = keys >> codes.bits
    feature = codes.feature_of.take(keys & (1 << codes.bits) - 1)
    starts = np.flatnonzero(np.diff(node_idx, prepend=-1))
    totals = np.add.reduceat(
        amounts * (feature == feature.take(starts).take(node_idx)), starts
    )
    return totals, *codes.best_splits(keys, amounts.cumsum(), totals, rule.min_leaf)


def _make_leaves(node_no: np.ndarray, totals: np.ndarray) -> Tree:
    means = totals.imag / np.maximum(totals.real, 1)
    return Tree(
        node_no,
        np.full(len(node_no), -1),
        np.zeros(len(node_no), np.intp),
        means,
        totals.real,
    )
