"""Assertion helpers and slow but simple reference implementations of the model computations."""

import itertools
import math
import uuid
from collections import defaultdict
from contextlib import contextmanager

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession

from pricegrove.models.model import PriceModel
from pricegrove.session import SizeThreshold


@contextmanager
def limits(spark: SparkSession, values: dict[SizeThreshold, int]):
    """Temporarily override size thresholds so that small inputs exercise the code paths for large ones."""
    for threshold, value in values.items():
        spark.conf.set(threshold.key, value)
    try:
        yield
    finally:
        for threshold in values:
            spark.conf.unset(threshold.key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two DataFrames or lists of rows are equal, ignoring row order and with a tolerance on doubles."""

    def sort_rows(rows) -> list[tuple]:
        def sort_key(row: tuple) -> tuple:
            non_floats = [repr(value) for value in row if not isinstance(value, float)]
            return non_floats, [value for value in row if isinstance(value, float)]

        return sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=sort_key,
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                (
                    pytest.approx(v, rel=tolerance, abs=tolerance)
                    if isinstance(v, float)
                    else v
                )
                for v in expected_row
            ]
            assert list(actual_row) == approx_row


def collect_as_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    return dict(df.select(key_col, value_col).collect())


class ReferenceModel:
    """Naive reference implementation that evaluates a model one row and one node at a time."""

    def __init__(self, model: PriceModel):
        self.model, self.trees = model, defaultdict(dict)
        for node in model.nodes.orderBy("tree_no").collect():
            self.trees[node.tree_no][node.node_no] = node.asDict()
        encoding_rows = model.encoding.table.frame.collect() if model.encoding else []
        self._means = {
            (feature, category): mean for feature, category, mean in encoding_rows
        }

    def inputs(self, row) -> dict:
        values = row.asDict()
        for name in self.model.encoding.features if self.model.encoding else ():
            values[name] = self._means.get(
                (name, values[name]), self.model.encoding.prior
            )
        return values

    def leaf(self, tree: dict, values: dict) -> int:
        node_no = 1
        while tree[node_no]["node_kind"] != "leaf":
            node_no = 2 * node_no + _goes_right(tree[node_no], values)
        return node_no

    def predict(self, row) -> float:
        return self.worth(self.inputs(row), self.model.features)

    def worth(self, values: dict, coalition) -> float:
        def compute_expected_value(tree: dict, node_no: int) -> float:
            node = tree[node_no]
            if node["node_kind"] == "leaf":
                return node["leaf_value"]
            if node["feature"] in coalition:
                return compute_expected_value(
                    tree, 2 * node_no + _goes_right(node, values)
                )
            children = (2 * node_no, 2 * node_no + 1)
            return (
                sum(
                    tree[child]["cover"] * compute_expected_value(tree, child)
                    for child in children
                )
                / node["cover"]
            )

        total = sum(compute_expected_value(tree, 1) for tree in self.trees.values())
        return self.model.bias + total / (
            len(self.trees) if self.model.family == "forest" else 1
        )

    def shapley_values(self, row) -> list[float]:
        features = self.model.features
        values = self.inputs(row)
        sizes = range(len(features) + 1)
        coalitions = [
            frozenset(subset)
            for size in sizes
            for subset in itertools.combinations(features, size)
        ]
        payoffs = {coalition: self.worth(values, coalition) for coalition in coalitions}
        return [
            sum(
                (payoffs[coalition | {feature}] - payoffs[coalition])
                / (len(features) * math.comb(len(features) - 1, len(coalition)))
                for coalition in coalitions
                if feature not in coalition
            )
            for feature in features
        ]


def _goes_right(node: dict, values: dict) -> bool:
    value = values.get(node["feature"])
    if node["node_kind"] == "category":
        return value not in node["left_values"]
    return value is not None and value > node["threshold"]


def compute_split_gain(
    labels: np.ndarray, weights: np.ndarray, left_mask: np.ndarray, min_leaf: int = 1
) -> float:
    """Return a split's reduction in weighted squared error, or 0 if either child's weight is below ``min_leaf``."""

    def compute_squared_error(node_weights: np.ndarray) -> float:
        return node_weights @ (labels - np.average(labels, weights=node_weights)) ** 2

    if min(weights[left_mask].sum(), weights[~left_mask].sum()) < min_leaf:
        return 0.0
    return (
        compute_squared_error(weights)
        - compute_squared_error(weights * left_mask)
        - compute_squared_error(weights * ~left_mask)
    )


def compute_best_gain(
    values: np.ndarray, labels: np.ndarray, weights: np.ndarray, min_leaf: int = 1
) -> float:
    """Return the maximum split gain by brute-force search over every column and threshold."""
    left_masks = (
        column <= threshold
        for column in values.T
        for threshold in np.unique(column[weights > 0])
    )
    return max(
        compute_split_gain(labels, weights, left_mask, min_leaf)
        for left_mask in left_masks
    )


@contextmanager
def shuffled_rows(spark: SparkSession):
    """Yield a list that is populated on exit with the shuffle write record count of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    record_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield record_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    record_counts += [
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
