"""Score a DataFrame with a model. Rows are not shuffled, and only features used in splits are sent to Python."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricegrove.models.arrays import (
    coalesce_column_batches,
    coalesce_batches,
    list_rows,
    to_numeric_array,
)
from pricegrove.models.model import BOOSTED, PriceModel
from pricegrove.models.trees import StoredTreeGroups, TreeEnsemble

# Rows scored per chunk. Stored tree groups are reloaded for every chunk, so they use the larger size.
_CHUNK_ROWS = 60_000
_CHUNK_ROWS_PER_READ = 1_000_000


def predict(
    df: DataFrame, model: PriceModel, output_column: str = "predicted"
) -> DataFrame:
    """Add the model's prediction, which is never null. Categorical features must already be standardized."""
    prediction = model.bias + sum_leaf_values(model, model.tree_groups) / model.divisor
    return model.with_inputs(df).select(*df.columns, prediction.alias(output_column))


def predict_staged(
    df: DataFrame, model: PriceModel, tree_counts: Sequence[int], output_column: str
) -> DataFrame:
    """Add an array of a boosted model's predictions at each of ``tree_counts``, computed in one pass over the trees."""
    tree_groups, bias = model.tree_groups, model.bias

    @F.arrow_udf("array<double>")
    def predict_stages(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in coalesce_column_batches(batches, _get_chunk_size(tree_groups)):
            running_totals = accumulate(
                leaf_values
                for trees in tree_groups
                for leaf_values in trees.predictions(columns)
            )
            stage_totals = {
                num_trees: total
                for num_trees, total in enumerate(running_totals, 1)
                if num_trees in tree_counts
            }
            yield list_rows(
                bias
                + np.column_stack(
                    [stage_totals[num_trees] for num_trees in tree_counts]
                )
            )

    predictions = predict_stages.asNondeterministic()(*model.input_columns())
    return model.with_inputs(df).select(*df.columns, predictions.alias(output_column))


def learning_curve(df: DataFrame, model: PriceModel) -> DataFrame:
    """Return a boosted model's ``rmse`` per ``split`` and ``iteration``, with ``is_best`` marking each split's lowest.

    Tasks evaluate the trees on their rows and emit only partial sums of squared errors per split and tree.
    """
    if model.family != BOOSTED:
        raise ValueError("Only a boosted model has a learning curve.")
    residual = (F.col(model.target) - model.bias).alias("_residual")
    curve = (
        _compute_squared_errors(
            model.with_inputs(df).select("split", residual, *model.input_columns()),
            model.tree_groups,
        )
        .groupBy("split", "iteration")
        .agg(F.sqrt(F.sum("squares") / F.sum("rows")).alias("rmse"))
    )
    rmse_window = Window.partitionBy("split").orderBy("rmse", "iteration")
    return curve.withColumn("is_best", F.row_number().over(rmse_window) == 1)


def sum_leaf_values(model: PriceModel, tree_groups: Iterable[TreeEnsemble]) -> Column:
    """Return a column that sums the leaf values across ``tree_groups`` for each row of ``model.with_inputs``."""

    @F.arrow_udf("double")
    def sum_leaves(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in coalesce_column_batches(batches, _get_chunk_size(tree_groups)):
            total = np.zeros(len(columns[0]))
            for leaf_values in (
                leaf_values
                for trees in tree_groups
                for leaf_values in trees.predictions(columns)
            ):
                total += leaf_values
            yield pa.array(total)

    # The result is deterministic; the flag stops the optimizer from re-evaluating the UDF inside a filter.
    return sum_leaves.asNondeterministic()(*model.input_columns())


def _get_chunk_size(tree_groups: Iterable[TreeEnsemble]) -> int:
    return (
        _CHUNK_ROWS_PER_READ
        if isinstance(tree_groups, StoredTreeGroups)
        else _CHUNK_ROWS
    )


def _compute_squared_errors(
    df: DataFrame, tree_groups: Iterable[TreeEnsemble]
) -> DataFrame:
    def evaluate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches, _get_chunk_size(tree_groups)):
            # Sort by split so that each split's squared errors can be summed over one contiguous slice.
            chunk = chunk.sort_by("split")
            splits = chunk["split"].dictionary_encode()
            split_sizes = np.bincount(to_numeric_array(splits.indices))
            residual = to_numeric_array(chunk["_residual"]).copy()
            split_offsets = split_sizes.cumsum() - split_sizes
            iterations = []
            squared_errors = []
            for trees in tree_groups:
                for span, leaf_values in zip(
                    trees.spans, trees.predictions(chunk.columns[2:])
                ):
                    residual -= leaf_values
                    iterations.append(trees.tree_no[span.start])
                    squared_errors.append(
                        np.add.reduceat(residual * residual, split_offsets)
                    )
            yield pa.record_batch(
                {
                    "split": pa.concat_arrays(
                        [splits.dictionary] * len(squared_errors)
                    ),
                    "iteration": np.repeat(iterations, len(splits.dictionary)),
                    "squares": np.concatenate(squared_errors),
                    "rows": np.tile(split_sizes, len(squared_errors)),
                }
            )

    return df.mapInArrow(
        evaluate_partition, "split string, iteration int, squares double, rows bigint"
    )
