"""Refit a boosted model on new data, keeping the splits and recomputing the leaf values."""

from collections.abc import Iterator
from dataclasses import replace
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegrove.learning.leaves import (
    SUMS_DTYPE,
    LeafOverlaps,
    merge_sparse_sums,
    make_sparse_sums,
)
from pricegrove.models.arrays import coalesce_batches, to_numeric_array
from pricegrove.models.model import BOOSTED, PriceModel, tree_ranges
from pricegrove.models.scoring import sum_leaf_values
from pricegrove.models.trees import TreeEnsemble
from pricegrove.operators.features import labelled
from pricegrove.operators.staging import checkpoint

# A pass over n leaves produces at most n^2 / 2 leaf overlaps, regardless of the row count.
LEAVES_PER_PASS = 2048

_CHUNK_ROWS = 100_000
_LEAF_COLUMNS = ["tree_no", "node_no", "row_count", "new_value"]


class RefitResult(NamedTuple):
    """The refitted model and a DataFrame with ``tree_no``, ``node_no``, ``row_count`` and ``new_value`` per leaf."""

    model: PriceModel
    leaves: DataFrame


def refit_leaves(
    train_df: DataFrame, model: PriceModel, leaves_per_pass: int = LEAVES_PER_PASS
) -> RefitResult:
    """Set each leaf value, tree by tree, to the learning rate times the mean residual of its rows (0 if it has none).

    Each group of trees that fits in ``leaves_per_pass`` is solved in one pass over the data. Node covers are unchanged.
    """
    if model.family != BOOSTED:
        raise ValueError("Only a boosted model can be boosted anew.")
    df = model.with_inputs(labelled(train_df, model.target)).withColumn(
        "_residual", F.col(model.target) - model.bias
    )
    leaf_dfs, prev_trees = [], None
    for first, last in tree_ranges(model.tree_sizes, "leaves", leaves_per_pass):
        if prev_trees is not None:
            df = checkpoint(
                df.withColumn(
                    "_residual",
                    F.col("_residual") - sum_leaf_values(model, [prev_trees]),
                )
            )
        trees = model.trees_between(first, last)
        leaf_idx = np.flatnonzero(trees.is_leaf)
        overlaps = LeafOverlaps(
            [np.count_nonzero(trees.is_leaf[span]) for span in trees.spans]
        )
        sums = _aggregate_leaf_sums(
            df.select("_residual", *model.input_columns()), trees, overlaps
        )
        row_count, trees.value[leaf_idx] = overlaps.solve(sums, model.learning_rate)
        columns = (
            trees.tree_no[leaf_idx],
            trees.node_no[leaf_idx],
            row_count.astype(np.int64),
            trees.value[leaf_idx],
        )
        leaf_dfs.append(
            train_df.sparkSession.createDataFrame(pa.table(columns, _LEAF_COLUMNS))
        )
        prev_trees = trees

    leaves_df = reduce(DataFrame.union, leaf_dfs)
    joined_df = model.nodes.join(leaves_df, ["tree_no", "node_no"], "left")
    nodes_df = joined_df.withColumn(
        "leaf_value", F.coalesce("new_value", "leaf_value")
    ).select(*model.nodes.columns)
    return RefitResult(replace(model, nodes=nodes_df), leaves_df)


def _aggregate_leaf_sums(
    df: DataFrame, trees: TreeEnsemble, overlaps: LeafOverlaps
) -> np.ndarray:
    def aggregate_chunk(chunk: pa.RecordBatch) -> np.ndarray:
        node_to_leaf = trees.is_leaf.cumsum() - 1
        leaf_indices = [
            node_to_leaf.take(node_idx) for node_idx in trees.reached(chunk.columns[1:])
        ]
        return overlaps.partial_sums(
            leaf_indices, np.ones(len(chunk)), to_numeric_array(chunk["_residual"])
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = merge_sparse_sums(
            map(aggregate_chunk, coalesce_batches(batches, _CHUNK_ROWS))
        )
        yield pa.record_batch(
            {name: np.ascontiguousarray(sums[name]) for name in SUMS_DTYPE.names}
        )

    partial_sums_df = df.mapInArrow(
        aggregate_partition, "key bigint, rows double, residual double"
    )
    sums = (
        partial_sums_df.groupBy("key").sum("rows", "residual").toArrow().sort_by("key")
    )
    return make_sparse_sums(*(column.to_numpy() for column in sums.columns))
