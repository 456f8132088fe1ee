"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricegrove.operators.joins import skew_aware_join
from pricegrove.operators.staging import Staged, checkpoint, checkpoint_with_stats
from pricegrove.session import SLICE_ROWS


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the materialized edges ``(a, b)`` with its ``component``, the smallest reachable node.

    Each iteration contracts every node into a neighbour, leaving a constant fraction of the nodes. It uses an
    aggregation, so the edges of a high-degree node are never collected in one task. Once the remaining edges fit
    within ``SLICE_ROWS``, they are merged by union-find in a single task.
    """
    return _contract_graph(edges, F.col("b"))


def relabel(df: DataFrame, column: str, components: DataFrame | Staged) -> DataFrame:
    """Replace the node ids in ``column`` with their component ids. Nodes without a component are unchanged."""
    mapping = components.select(
        F.col("node").alias(column), F.col("component").alias("_moved")
    )
    return (
        skew_aware_join(df, mapping, [column])
        .withColumn(column, F.coalesce("_moved", column))
        .select(*df.columns)
    )


def _contract_graph(edges: DataFrame, priority: Column) -> DataFrame:
    endpoints = F.array("a", "b")
    neighbours = edges.select(
        F.explode(endpoints).alias("node"), endpoints.alias("ends")
    ).withColumn("b", F.explode("ends"))
    mapping = checkpoint_with_stats(
        neighbours.groupBy("node").agg(F.min_by("b", priority).alias("component"))
    )
    remaining_edges = checkpoint_with_stats(
        relabel(relabel(edges, "a", mapping), "b", mapping).where("a != b").distinct()
    )
    if not remaining_edges.rows:
        return mapping.frame
    if remaining_edges.rows <= SLICE_ROWS.of(edges.sparkSession):
        components = remaining_edges.frame.repartition(1).mapInArrow(
            _union_find, "node long, component long"
        )
    else:
        # With random priorities, a chain of ascending ids contracts as fast as any other graph.
        contracted = checkpoint(
            _contract_graph(
                remaining_edges.frame, F.xxhash64("b", F.lit(remaining_edges.rows))
            )
        )
        min_node_ids = (
            contracted.groupBy("component").agg(F.min("node")).toDF("node", "component")
        )
        components = relabel(contracted, "component", min_node_ids)
    return relabel(mapping.frame, "component", components)


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        np.stack([edges["a"].to_numpy(), edges["b"].to_numpy()]), return_inverse=True
    )
    root = np.arange(len(nodes))
    while np.any(root[endpoints[0]] != root[endpoints[1]]):
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while np.any(root[root] != root):
            root = root[root]
    yield pa.record_batch({"node": nodes, "component": nodes[root]})
