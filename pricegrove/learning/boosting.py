"""Gradient-boosted trees with squared error loss.

Each node picks the best split across all bin edges of all features, using the residuals of all earlier trees.
As in MLlib, the first tree has weight 1 and the learning rate applies from the second tree onward.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pricegrove.learning.binning import BinningConfig, Quantizer, Tree
from pricegrove.learning.residuals import Residuals
from pricegrove.learning.small_sets import TreeGrower, LocalSample
from pricegrove.models.model import BOOSTED, NODE_SCHEMA
from pricegrove.operators.splitting import SEED
from pricegrove.session import PARTITION_BYTES, get_task_slots

MAX_DEPTH = 16

# Two residuals are cached per row: before and after the latest tree.
_RESIDUAL_BYTES = 2 * 8


@dataclass(frozen=True)
class BoostedTrees:
    """The trees of a fitted model. Their size is bounded by the hyperparameters, regardless of row count."""

    spark: SparkSession
    trees: Sequence[Tree]

    def node_table(
        self, convert: Callable[[int, Tree], pa.RecordBatch], num_trees: int
    ) -> DataFrame:
        """Build a node table by applying ``convert(tree_no, tree)`` to the first ``num_trees`` trees."""
        return self.spark.createDataFrame(
            pa.Table.from_batches(map(convert, range(num_trees), self.trees)),
            NODE_SCHEMA,
        )


@dataclass(frozen=True)
class BoostingParams(BinningConfig):
    """Hyperparameters and training methods for a boosted model."""

    trees: int = 300
    depth: int = 8
    learning_rate: float = 0.03
    seed: int = SEED

    family: ClassVar[str] = BOOSTED

    def __post_init__(self):
        if (
            self.trees < 1
            or not 1 <= self.depth <= MAX_DEPTH
            or not 0 < self.learning_rate <= 1
        ):
            raise ValueError(
                f"{self} needs a tree, a depth from 1 to {MAX_DEPTH} and a learning rate in (0, 1]."
            )

    def covering(self, other: "BoostingParams") -> "BoostingParams | None":
        """Return params whose model has both models as prefixes, or None if they differ in more than tree count."""
        num_trees = max(self.trees, other.trees)
        return (
            merged
            if (merged := replace(self, trees=num_trees))
            == replace(other, trees=num_trees)
            else None
        )

    def fit(self, df: DataFrame, quantizer: Quantizer, fits: int = 1) -> BoostedTrees:
        """Fit across the cluster, whose cores are shared by so many ``fits`` at once."""
        return BoostedTrees(df.sparkSession, list(self.boost(df, quantizer, fits)))

    def boost(
        self, df: DataFrame, quantizer: Quantizer, fits: int = 1
    ) -> Iterator[Tree]:
        """Lazily grow and yield the same trees as ``fit``."""
        with closing(_boost_in_lockstep([self], df, quantizer, fits)) as iterations:
            yield from (tree for (tree,) in iterations)

    def grow(self, train: LocalSample, tree_numbers: range) -> Iterator[Tree]:
        """Grow the first trees locally on a small training set, with the same values as ``fit``."""
        grower = TreeGrower(train.bins)
        weight = np.ones(len(train.label))
        residual = train.label
        fitted = np.empty(len(residual))
        for tree_no in tree_numbers:
            tree = grower.grow(
                weight,
                np.rint(2 * residual if tree_no else residual),
                self.depth,
                fitted=fitted,
            )
            residual = residual - self._weight(tree_no) * fitted
            yield tree

    def batches(self, num_tasks: int) -> Sequence[range]:
        """Return batches of trees that can be grown independently. Boosting is sequential, so there is only one."""
        return [range(self.trees)]

    def share(self, tree_no: int) -> tuple[tuple[int, int], float]:
        """Return a tree's ``(depth, min_split)`` pruning limits and its weight in a prediction."""
        return (self.depth, 0), self._weight(tree_no)

    def node_table(
        self, quantizer: Quantizer, tree_no: int, tree: Tree
    ) -> pa.RecordBatch:
        return quantizer.node_table(
            tree_no, tree, self._weight(tree_no) * quantizer.unit * tree.value
        )

    def bias(self, quantizer: Quantizer) -> float:
        return quantizer.center

    def _weight(self, tree_no: int) -> float:
        return self.learning_rate / 2 if tree_no else 1.0


def fit_in_lockstep(
    param_sets: Sequence[BoostingParams],
    df: DataFrame,
    quantizer: Quantizer,
    fits: int = 1,
) -> list[BoostedTrees]:
    """Fit models with equal tree counts together, matching ``fit`` but using one job per level of the deepest."""
    iterations = [
        list(map(_downcast_tree, trees))
        for trees in _boost_in_lockstep(param_sets, df, quantizer, fits)
    ]
    return [BoostedTrees(df.sparkSession, trees) for trees in zip(*iterations)]


def max_lockstep_models(
    spark: SparkSession, quantizer: Quantizer, fits: int = 1
) -> int:
    """Return how many models can train in lockstep before a task's residuals exceed the partition size limit."""
    return max(
        PARTITION_BYTES.of(spark)
        * _tasks_per_fit(spark, fits)
        // (quantizer.rows * _RESIDUAL_BYTES),
        1,
    )


def _boost_in_lockstep(
    param_sets: Sequence[BoostingParams], df: DataFrame, quantizer: Quantizer, fits: int
) -> Iterator[list[Tree]]:
    (num_trees,) = {params.trees for params in param_sets}
    with closing(
        Residuals(df, quantizer, _tasks_per_fit(df.sparkSession, fits), len(param_sets))
    ) as residuals:
        for tree_no in range(num_trees):
            # The first tree is fitted to the labels, and later ones to the negative gradient (twice the residual).
            trees = residuals.grow(
                [params.depth for params in param_sets], 2 if tree_no else 1
            )
            yield trees
            residuals.subtract(
                trees, [params._weight(tree_no) for params in param_sets]
            )


def _tasks_per_fit(spark: SparkSession, fits: int) -> int:
    return max(get_task_slots(spark) // fits, 1)


def _downcast_tree(tree: Tree) -> Tree:
    """Downcast a fitted tree's integer arrays to halve its memory use until it is added to a node table."""
    int_columns = {"node_no": tree.node_no, "cut": tree.cut, "cover": tree.cover}
    downcast = {
        name: column.astype(np.min_scalar_type(int(column.max())))
        for name, column in int_columns.items()
    }
    return tree._replace(feature=tree.feature.astype(np.int32), **downcast)
