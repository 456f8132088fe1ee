"""Random forest regression using MLlib, or sparse histograms when a feature has very many bins.

Each tree is trained on a Poisson bootstrap sample, and a row counts toward ``min_split`` and ``min_leaf`` once
per draw. MLlib has no minimum split size, so nodes smaller than ``min_split`` are pruned afterwards, which
produces the same tree.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame

from pricegrove.learning import sparse_forest
from pricegrove.learning.binning import BinningConfig, Quantizer, Tree
from pricegrove.learning.histograms import BinCodes
from pricegrove.learning.mllib import Ensemble, fit_ensemble, choose_num_partitions
from pricegrove.learning.small_sets import LocalSample, FeatureSubsetGrower
from pricegrove.models.model import BYTES_PER_NODE, FOREST
from pricegrove.operators.splitting import SEED
from pricegrove.operators.staging import checkpoint
from pricegrove.session import MODEL_BYTES

# Number of candidate features per split, given n features in total.
FEATURE_SUBSET_STRATEGIES = {
    "sqrt": math.isqrt,
    "log2": lambda n: max(n.bit_length() - 1, 1),
    "all": lambda n: n,
}

MAX_DEPTH = 30

# MLlib shuffles a dense histogram per node from every partition. Above this many bins, nearly all entries are zero.
_DENSE_BINS = 2048


@dataclass(frozen=True)
class ForestParams(BinningConfig):
    """Hyperparameters and training methods for a random forest."""

    trees: int = 100
    depth: int = 10
    min_split: int = 5
    min_leaf: int = 2
    max_features: str = "sqrt"
    seed: int = SEED

    family: ClassVar[str] = FOREST
    learning_rate: ClassVar[float] = 1.0

    def __post_init__(self):
        if (
            min(self.trees, self.min_leaf, self.min_split - 1) < 1
            or not 1 <= self.depth <= MAX_DEPTH
        ):
            raise ValueError(
                f"{self} needs a tree, a depth from 1 to {MAX_DEPTH}, 2 rows to split and 1 per leaf."
            )
        if self.max_features not in FEATURE_SUBSET_STRATEGIES:
            raise ValueError(
                f"max_features must be one of {list(FEATURE_SUBSET_STRATEGIES)}."
            )

    def covering(self, other: "ForestParams") -> "ForestParams | None":
        """Return params whose forest can be pruned to either forest, or None if there are no such params."""
        size_params = {
            "trees": max(self.trees, other.trees),
            "depth": max(self.depth, other.depth),
            "min_split": min(self.min_split, other.min_split),
        }
        return (
            merged
            if (merged := replace(self, **size_params)) == replace(other, **size_params)
            else None
        )

    def fit(self, rows: DataFrame, quantizer: Quantizer, fits: int = 1) -> Ensemble:
        """Fit across the cluster. The rows are shuffled once, by key, which fixes the bootstrap samples.

        MLlib holds the trees that it is growing on one machine, so it gets only as many at a time as fit the limit
        on models. The samples follow the partitions, so those are the same however many ``fits`` run at once.
        """
        max_nodes = min(2 << self.depth, 2 * quantizer.rows)
        batch_size = max(
            MODEL_BYTES.of(rows.sparkSession) // (max_nodes * BYTES_PER_NODE), 1
        )
        if quantizer.bin_counts.max() > _DENSE_BINS:
            return self._fit_sparse(rows, quantizer, batch_size)
        num_partitions = choose_num_partitions(
            rows, quantizer, min(batch_size, self.trees)
        )
        partitioned_df = checkpoint(
            rows.repartition(num_partitions, "key").sortWithinPartitions("key")
        )
        batches = []
        for start in range(0, self.trees, batch_size):
            estimator = RandomForestRegressor(
                numTrees=min(batch_size, self.trees - start),
                maxDepth=self.depth,
                minInstancesPerNode=self.min_leaf,
                featureSubsetStrategy=str(
                    FEATURE_SUBSET_STRATEGIES[self.max_features](
                        len(quantizer.features)
                    )
                ),
                cacheNodeIds=True,
                seed=int(self._chance(start).integers(2**62)),
            )
            batches.append(
                fit_ensemble(estimator, partitioned_df, quantizer, start).nodes
            )
        return Ensemble(reduce(DataFrame.union, batches))

    def grow(self, train: LocalSample, tree_numbers: range) -> Iterator[Tree]:
        """Grow the given trees locally on a small training set."""
        grower = FeatureSubsetGrower(train.bins)
        for rng in map(self._chance, tree_numbers):
            weights = rng.poisson(size=len(train.label))
            sample_features = partial(self._offer, rng, train.bins.shape[1])
            yield grower.grow(
                weights, train.label, self.depth, self.min_leaf, sample_features
            )

    def batches(self, num_tasks: int) -> Sequence[range]:
        """Return batches of trees that can be grown independently."""
        return [
            range(start, self.trees, num_tasks)
            for start in range(min(num_tasks, self.trees))
        ]

    def share(self, tree_no: int) -> tuple[tuple[int, int], float]:
        """Return a tree's ``(depth, min_split)`` pruning limits and its weight in a prediction."""
        return (self.depth, self.min_split), 1 / self.trees

    def node_table(
        self, quantizer: Quantizer, tree_no: int, tree: Tree
    ) -> pa.RecordBatch:
        tree = tree.cut_back(self.depth, self.min_split)
        means = np.clip(
            quantizer.center + quantizer.unit * tree.value,
            quantizer.lowest,
            quantizer.highest,
        )
        return quantizer.node_table(tree_no, tree, means)

    def bias(self, quantizer: Quantizer) -> float:
        return 0.0

    def _fit_sparse(
        self, rows: DataFrame, quantizer: Quantizer, batch_size: int
    ) -> Ensemble:
        def sample_features(rng: np.random.Generator, nodes: int) -> np.ndarray:
            return self._offer(rng, features, nodes)

        features, batches = len(quantizer.features), []
        config = sparse_forest.GrowthConfig(
            BinCodes(quantizer.bin_counts),
            self.depth,
            self.min_leaf,
            self._chance,
            sample_features,
        )
        blocks = sparse_forest.build_cached_blocks(
            rows, quantizer, choose_num_partitions(rows, quantizer, trees=0)
        )
        try:
            for start in range(0, self.trees, batch_size):
                trees = sparse_forest.grow_trees(
                    blocks, config, range(start, min(start + batch_size, self.trees))
                )
                batches.append(checkpoint(Ensemble.of(rows.sparkSession, trees).nodes))
        finally:
            blocks.unpersist()
        return Ensemble(reduce(DataFrame.union, batches))

    def _chance(self, tree_no: int, *stream_ids: int) -> np.random.Generator:
        return np.random.default_rng([self.seed % 2**64, tree_no, *stream_ids])

    def _offer(self, rng: np.random.Generator, features: int, nodes: int) -> np.ndarray:
        return rng.random((nodes, features)).argsort(axis=1)[
            :, : FEATURE_SUBSET_STRATEGIES[self.max_features](features)
        ]
