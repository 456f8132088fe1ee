"""Fit a single ``PriceModel`` from training rows with categorical and numeric features."""

from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import replace
from functools import partial
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegrove.learning.binning import (
    Quantizer,
    TrainingSets,
    bin_rows,
    positional_columns,
)
from pricegrove.learning.boosting import BoostedTrees, BoostingParams
from pricegrove.learning.forest import ForestParams
from pricegrove.learning.small_sets import (
    LocalSample,
    all_within_row_limit,
    run_parallel_jobs,
)
from pricegrove.models.model import NODE_SCHEMA, PriceModel
from pricegrove.models.scoring import learning_curve
from pricegrove.operators.encoding import TargetEncoding, fit_target_encoding
from pricegrove.operators.features import get_categorical_features, labelled
from pricegrove.operators.splitting import TRAIN, VALIDATION, filter_splits
from pricegrove.operators.staging import checkpoint
from pricegrove.session import SINGLE_FIT_ROWS, get_task_slots

Params = BoostingParams | ForestParams

EARLY_STOPPING_PARAMS = BoostingParams(trees=500, depth=6, learning_rate=0.1)
EARLY_STOPPING_PATIENCE = 20


class EarlyStoppingResult(NamedTuple):
    """The model at its best iteration, and the RMSE of every iteration until training stopped."""

    model: PriceModel
    history: DataFrame


class Prepared(NamedTuple):
    """A binned training set and the target encoding of its categorical features, if any."""

    sets: TrainingSets
    target: str
    encoding: TargetEncoding | None

    @classmethod
    def of(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        target: str,
        params: Params,
        key: str | None = None,
    ) -> "Prepared":
        df = labelled(train_df, target)
        categorical_features = get_categorical_features(train_df, features)
        encoding = (
            fit_target_encoding(df, categorical_features, target)
            if categorical_features
            else None
        )
        numeric_df = (encoding.apply(df) if encoding else df).select(
            positional_columns(map(F.col, features), target, key)
        )
        single_part_df = numeric_df.withColumns(
            {"part": F.lit(0), "held_out": F.lit(False)}
        )
        return cls(
            bin_rows(single_part_df, params.limits(features, categorical_features)),
            target,
            encoding,
        )

    def fit(self, params: Params, in_tasks: bool = False, fits: int = 1) -> PriceModel:
        """Fit across the cluster, as one of so many ``fits`` at once, or inside tasks if the set is small."""
        (quantizer,) = self.sets.scales

        def grow_trees(
            _part: int, tree_numbers: range, train: LocalSample, _held_out: LocalSample
        ) -> Iterator[pa.RecordBatch]:
            return map(
                partial(params.node_table, quantizer),
                tree_numbers,
                params.grow(train, tree_numbers),
            )

        if in_tasks:
            nodes_df = run_parallel_jobs(
                self.sets,
                params.batches(get_task_slots(self.sets.rows.sparkSession)),
                grow_trees,
                NODE_SCHEMA,
            )
        else:
            nodes_df = params.fit(self.sets.rows, quantizer, fits).node_table(
                partial(params.node_table, quantizer), params.trees
            )
        return build_price_model(
            params, quantizer, self.target, nodes_df, self.encoding
        )

    def lengthening(self, params: BoostingParams, step: int) -> Iterator[PriceModel]:
        """Yield increasingly long prefixes of a boosted model. A distributed fit adds ``step`` trees each time."""
        if all_within_row_limit(self.sets, SINGLE_FIT_ROWS):
            # A task cannot resume another task's training, so each prefix is refitted from scratch.
            while step < params.trees:
                yield self.fit(replace(params, trees=step), in_tasks=True)
                step *= 4
            yield self.fit(params, in_tasks=True)
            return
        (quantizer,), df, trees = self.sets.scales, self.sets.rows, ()
        with closing(params.boost(df, quantizer)) as tree_iter:
            for new_trees in batched(tree_iter, step):
                trees += new_trees
                nodes_df = BoostedTrees(df.sparkSession, trees).node_table(
                    partial(params.node_table, quantizer), len(trees)
                )
                yield build_price_model(
                    params, quantizer, self.target, nodes_df, self.encoding
                )


def build_price_model(
    params: Params,
    quantizer: Quantizer,
    target: str,
    nodes_df: DataFrame,
    encoding: TargetEncoding | None = None,
) -> PriceModel:
    bias = params.bias(quantizer)
    learning_rate = params.learning_rate
    return PriceModel(
        params.family,
        target,
        quantizer.features,
        bias,
        learning_rate,
        checkpoint(nodes_df),
        encoding,
    )


def fit_boosted(
    train_df: DataFrame,
    features: Sequence[str],
    target: str,
    params: BoostingParams = BoostingParams(),
    fits: int = 1,
) -> PriceModel:
    """Fit boosted trees across the cluster. Text features are categories, and numbers may be missing.

    ``train`` is read five times, so it should be stored rather than derived. With several ``fits`` at
    once, each keeps to its share of the cores, so that their short jobs do not queue behind each other.
    """
    prepared = Prepared.of(train_df, features, target, params)
    return prepared.fit(
        params, in_tasks=all_within_row_limit(prepared.sets, SINGLE_FIT_ROWS), fits=fits
    )


def fit_with_early_stopping(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    params: BoostingParams = EARLY_STOPPING_PARAMS,
    patience: int = EARLY_STOPPING_PATIENCE,
) -> EarlyStoppingResult:
    """Boost on the train split until validation RMSE has not improved for ``patience`` consecutive trees.

    Validation runs every few dozen trees. Trees past the stopping point are discarded, so the result is
    the same as validating after every tree.
    """
    prepared = Prepared.of(filter_splits(df, TRAIN), features, target, params)
    with closing(prepared.lengthening(params, 3 * patience + 5)) as models:
        for model in models:
            validation_curve_df = checkpoint(
                learning_curve(labelled(filter_splits(df, VALIDATION), target), model)
            )
            errors = [
                rmse
                for _, rmse in sorted(
                    validation_curve_df.select("iteration", "rmse").collect()
                )
            ]
            if not errors:
                raise ValueError("Early stopping needs labelled validation rows.")
            best_iteration = _find_best_iteration(errors, patience)
            if best_iteration + patience < len(errors):
                break
    curves_df = validation_curve_df.union(
        checkpoint(learning_curve(labelled(filter_splits(df, TRAIN), target), model))
    )
    history_df = (
        curves_df.where(F.col("iteration") <= best_iteration + patience)
        .groupBy("iteration")
        .pivot("split", [TRAIN, VALIDATION])
        .agg(F.max("rmse"))
        .toDF("iteration", "train_rmse", "validation_rmse")
        .withColumn("is_best", F.col("iteration") == best_iteration)
    )
    return EarlyStoppingResult(model.first_trees(best_iteration + 1), history_df)


def fit_forest(
    train_df: DataFrame,
    key: str,
    features: Sequence[str],
    target: str,
    params: ForestParams = ForestParams(),
) -> PriceModel:
    """Fit a random forest. String features are categorical, and numeric values may be missing.

    ``key`` names an integer row ID column. ``train_df`` is scanned several times, so it should be materialized.
    """
    return Prepared.of(train_df, features, target, params, key).fit(params)


def _find_best_iteration(errors: Sequence[float], patience: int) -> int:
    best_iteration = 0
    for iteration, error in enumerate(errors):
        if iteration > best_iteration + patience:
            break
        if error < errors[best_iteration]:
            best_iteration = iteration
    return best_iteration
