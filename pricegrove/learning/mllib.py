"""Fit MLlib tree ensembles on binned rows and convert their trees to this library's node tables."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegrove.learning.binning import Quantizer, Tree
from pricegrove.models.model import NODE_SCHEMA
from pricegrove.operators.staging import estimate_partition_count
from pricegrove.session import new_work_folder, get_task_slots

# MLlib picks split thresholds from a sample of maxBins^2 rows. This value covers every bin for up to two billion rows.
_MAX_BINS = 46_000
# Every partition shuffles histograms at every level, so smaller partitions are not worth the overhead.
_PARTITION_ROWS = 7_000
# Bytes MLlib caches per row, excluding one int per feature and three per tree (sample count, previous and next node).
_ROW_BYTES = 150


@dataclass(frozen=True)
class Ensemble:
    """The nodes of a fitted ensemble in MLlib's saved format, including internal nodes' mean label and weight."""

    nodes: DataFrame

    @classmethod
    def of(cls, spark: SparkSession, trees: dict[int, Tree]) -> "Ensemble":
        """Build an ensemble from trees grown outside MLlib, keyed by tree number."""
        return cls(
            spark.createDataFrame(
                pa.Table.from_batches(map(_to_mllib_nodes, trees, trees.values()))
            )
        )

    def node_table(
        self, convert: Callable[[int, Tree], pa.RecordBatch], trees: int
    ) -> DataFrame:
        """Build a node table by applying ``convert(tree_no, tree)`` to each tree numbered below ``trees``."""

        def convert_tree(key: tuple[pa.Scalar], nodes: pa.Table) -> pa.Table:
            return pa.table(convert(key[0].as_py(), _from_mllib_nodes(nodes)))

        return (
            self.nodes.where(F.col("tree_no") < trees)
            .groupBy("tree_no")
            .applyInArrow(convert_tree, NODE_SCHEMA)
        )


def choose_num_partitions(df: DataFrame, quantizer: Quantizer, trees: int) -> int:
    """Choose a partition count that justifies the histogram overhead, raising it if partitions would be too large."""
    task_slots = get_task_slots(df.sparkSession)
    preferred_count = min(
        math.ceil(quantizer.rows / _PARTITION_ROWS),
        max(df.rdd.getNumPartitions(), task_slots),
    )
    size_bytes = quantizer.rows * (
        _ROW_BYTES + 4 * (len(quantizer.features) + 3 * trees)
    )
    return max(preferred_count, estimate_partition_count(df.sparkSession, size_bytes))


def fit_ensemble(
    estimator: Estimator, df: DataFrame, quantizer: Quantizer, first_tree_no: int = 0
) -> Ensemble:
    """Fit on ``bins`` and ``label`` with every bin edge as a split candidate. Shuffles histograms, not rows."""
    model_path = new_work_folder(df.sparkSession, "ensemble")
    estimator.setMaxBins(max(_MAX_BINS, *(len(edges) + 1 for edges in quantizer.edges)))
    estimator.fit(df.withColumn("features", array_to_vector(F.col("bins")))).save(
        model_path
    )
    nodes_df = df.sparkSession.read.parquet(f"{model_path}/data").selectExpr(
        f"treeID + {first_tree_no} AS tree_no",
        "nodeData.id",
        "nodeData.leftChild",
        "nodeData.rightChild",
        "nodeData.split.featureIndex AS feature",
        "int(coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0)) AS cut",
        "nodeData.prediction AS value",
        "nodeData.impurityStats[0] AS cover",
    )
    return Ensemble(nodes_df)


def _to_mllib_nodes(tree_no: int, tree: Tree) -> pa.RecordBatch:
    left_child = np.searchsorted(tree.node_no, 2 * tree.node_no)
    is_split = tree.feature >= 0
    id_columns = {
        "tree_no": np.full(len(left_child), tree_no, np.int32),
        "id": np.arange(len(left_child)),
        "leftChild": np.where(is_split, left_child, -1),
        "rightChild": np.where(is_split, left_child + 1, -1),
    }
    return pa.record_batch(id_columns | dict(zip(Tree._fields[1:], tree[1:])))


def _from_mllib_nodes(nodes: pa.Table) -> Tree:
    nodes = nodes.sort_by("id")
    children = np.column_stack([nodes["leftChild"], nodes["rightChild"]])
    node_no = np.ones(len(nodes), np.int64)
    level = np.zeros(1, np.intp)
    while len(parents := level[children[level, 0] >= 0]):
        node_no[children[parents]] = 2 * node_no[parents, None] + [0, 1]
        level = children[parents].ravel()
    order = np.argsort(node_no)
    return Tree(
        node_no[order], *(nodes[name].to_numpy()[order] for name in Tree._fields[1:])
    )
