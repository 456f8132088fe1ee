import math
from contextlib import closing
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from pricegrove.learning import blocks, boosting, leaves, residuals
from pricegrove.learning.boosting import BoostingParams
from pricegrove.learning.fitting import Prepared, fit_boosted, fit_with_early_stopping
from pricegrove.models import scoring
from pricegrove.models.scoring import learning_curve, predict
from pricegrove.operators.evaluation import compute_regression_metrics
from pricegrove.operators.splitting import TEST, TRAIN, filter_splits, with_folds
from pricegrove.operators.staging import checkpoint
from pricegrove.operators.training_data import build_listing_training_set
from pricegrove.schema import VEHICLE_COLUMNS
from pricegrove.session import BROADCAST_BYTES, SINGLE_FIT_ROWS, SLICE_ROWS
from tests.support import (
    ReferenceModel,
    collect_as_dict,
    assert_same_rows,
    compute_best_gain,
    limits,
    shuffled_rows,
    compute_split_gain,
)

PARAMS = BoostingParams(trees=65, depth=4, learning_rate=0.1)


@pytest.fixture(scope="module")
def rows(odd):
    return checkpoint(build_listing_training_set(odd.listings()))


@pytest.fixture(scope="module")
def train(rows):
    return filter_splits(rows, TRAIN)


@pytest.fixture(scope="module")
def model(train):
    return fit_boosted(train, VEHICLE_COLUMNS, "price_m", PARAMS)


@pytest.mark.parametrize(
    "task_rows", [0, 1000], ids=["across the cluster", "in a task"]
)
def test_each_split_maximizes_gain_on_residuals(spark, train, task_rows):
    params = BoostingParams(trees=12, depth=4, learning_rate=0.3)
    with limits(spark, {SINGLE_FIT_ROWS: task_rows}):
        reference = ReferenceModel(
            fit_boosted(train, VEHICLE_COLUMNS, "price_m", params)
        )
        listings = train.collect()
    values = np.array(
        [[reference.inputs(row)[name] for name in VEHICLE_COLUMNS] for row in listings],
        float,
    )
    values[np.isnan(values)] = -np.inf
    residual = np.array([row.price_m for row in listings]) - reference.model.bias
    assert (
        list(reference.trees) == list(range(params.trees))
        and abs(residual.mean()) < 1e-5
    )

    def check_subtree(tree, node_no, node_mask, learning_rate):
        node = tree[node_no]
        assert node["cover"] == node_mask.sum() > 0
        if node["node_kind"] == "leaf":
            assert (
                node_no >> params.depth == 1
                or compute_best_gain(values, residual, node_mask) < 1e-6
            )
            assert node["leaf_value"] == pytest.approx(
                learning_rate * residual[node_mask].mean(), abs=1e-5
            )
            residual[node_mask] -= node["leaf_value"]
            return
        left_mask = (
            values[:, VEHICLE_COLUMNS.index(node["feature"])] <= node["threshold"]
        )
        best_gain = compute_best_gain(values, residual, node_mask)
        assert compute_split_gain(residual, node_mask, left_mask) == pytest.approx(
            best_gain, rel=1e-5, abs=1e-5
        )
        check_subtree(tree, 2 * node_no, node_mask & left_mask, learning_rate)
        check_subtree(tree, 2 * node_no + 1, node_mask & ~left_mask, learning_rate)

    for tree_no, tree in reference.trees.items():
        check_subtree(
            tree,
            1,
            np.ones(len(listings), bool),
            params.learning_rate if tree_no else 1,
        )


def test_bins_every_category_and_allows_arbitrary_feature_names(spark):
    columns = (
        "id",
        "string(id % 600) AS part",
        "id % 7 AS bins",
        "id * 0.5 AS `values`",
        "id % 600 AS label",
    )
    df = checkpoint(spark.range(1800).selectExpr(*columns))
    features = ["part", "bins", "values"]
    params = BoostingParams(trees=2, depth=12, number_bins=20)
    (scale,) = Prepared.of(df, features, "label", params).sets.scales
    assert list(map(len, scale.edges)) == [600, 7, 20]
    scored_df = predict(df, fit_boosted(df, features, "label", params))
    assert scored_df.where("abs(predicted - label) > 1e-3").count() == 0


def test_accuracy_is_comparable_to_mllib_baseline(small):
    df = checkpoint(small.kept_listings())
    boosted_model = fit_boosted(
        filter_splits(df, TRAIN), VEHICLE_COLUMNS, "price_m", BoostingParams(15, 4, 0.2)
    )
    assembler = VectorAssembler(inputCols=list(VEHICLE_COLUMNS), outputCol="features")
    assembled_df = checkpoint(
        assembler.transform(boosted_model.encoding.apply(df).fillna(-9)).coalesce(2)
    )
    baseline = GBTRegressor(
        labelCol="price_m",
        predictionCol="predicted",
        maxIter=15,
        maxDepth=4,
        maxBins=255,
    )
    baseline_mae = (
        compute_regression_metrics(
            baseline.fit(filter_splits(assembled_df, TRAIN)).transform(
                filter_splits(assembled_df, TEST)
            ),
            "price_m",
        )
        .first()
        .mae
    )
    assert (
        compute_regression_metrics(
            predict(filter_splits(df, TEST), boosted_model), "price_m"
        )
        .first()
        .mae
        < 1.1 * baseline_mae
    )


def test_dense_and_sort_based_leaf_overlaps_match(monkeypatch):
    rng = np.random.default_rng(4)
    overlaps = leaves.LeafOverlaps([3, 40, 7])
    leaf_indices = [
        rng.integers(low, high, size=60) for low, high in ((0, 3), (3, 43), (43, 49))
    ]
    row_stats = rng.integers(1, 9, size=(2, 60)).astype(float)
    dense_sums = overlaps.partial_sums(leaf_indices, *row_stats)
    monkeypatch.setattr(leaves, "DENSE_CELLS", 0)
    assert (
        overlaps.partial_sums(leaf_indices, *row_stats).tolist() == dense_sums.tolist()
    )


def test_model_is_independent_of_partitioning_and_execution_strategy(
    spark, train, model
):
    with limits(spark, {BROADCAST_BYTES: 0, SLICE_ROWS: 50}):
        retrained_model = fit_boosted(
            checkpoint(train.repartition(5)), VEHICLE_COLUMNS, "price_m", PARAMS
        )
    assert_same_rows(retrained_model.nodes, model.nodes, tolerance=0)


def test_unseen_and_missing_values_get_finite_predictions(spark, rows, model):
    unseen_row = ("Unheard", "Of", None, math.nan, "Steam", 1e300, None)
    edge_case_df = spark.createDataFrame(
        [unseen_row, (None,) * 7], rows.select(*VEHICLE_COLUMNS).schema.simpleString()
    )
    assert all(
        math.isfinite(row.predicted) for row in predict(edge_case_df, model).collect()
    )
    assert math.isfinite(predict(edge_case_df.select("brand"), model).first().predicted)


def test_learning_curve_decreases_on_train_and_ends_at_model_rmse(rows, model):
    curve_df = learning_curve(rows, model)
    train_rmse = [
        row.rmse
        for row in filter_splits(curve_df, TRAIN).orderBy("iteration").collect()
    ]
    assert len(train_rmse) == PARAMS.trees and train_rmse == sorted(
        train_rmse, reverse=True
    )
    for num_trees in (1, PARAMS.trees):
        expected_df = compute_regression_metrics(
            predict(rows, model.first_trees(num_trees)), "price_m"
        ).select("split", "rmse")
        assert_same_rows(
            curve_df.where(F.col("iteration") == num_trees - 1).select("split", "rmse"),
            expected_df,
        )


def test_fits_constant_labels_and_rejects_all_missing_labels(train):
    params = BoostingParams(trees=2, depth=2)
    constant_model = fit_boosted(
        train.withColumn("price_m", F.lit(7.5)), VEHICLE_COLUMNS, "price_m", params
    )
    assert {row.predicted for row in predict(train, constant_model).collect()} == {7.5}
    with pytest.raises(ValueError, match="too few"):
        fit_boosted(
            train.withColumn("price_m", F.lit(math.nan)),
            VEHICLE_COLUMNS,
            "price_m",
            params,
        )


@pytest.mark.parametrize("trees, patience", [(200, 3), (12, 20)])
def test_early_stopping_keeps_best_iteration(rows, trees, patience):
    params = replace(PARAMS, trees=trees, learning_rate=0.15)
    corrupted_df = rows.withColumn(
        "price_m", F.when(F.col("split") == "test", 1e9).otherwise(F.col("price_m"))
    )
    result = fit_with_early_stopping(
        corrupted_df, VEHICLE_COLUMNS, "price_m", params, patience
    )
    history = sorted(result.history.collect())
    best = min(history, key=lambda row: row.validation_rmse)

    assert [row.iteration for row in history] == list(
        range(min(best.iteration + patience + 1, trees))
    )
    assert [row for row in history if row.is_best] == [best] and len(history) < 200
    rmse_by_split = collect_as_dict(
        compute_regression_metrics(predict(rows, result.model), "price_m"),
        "split",
        "rmse",
    )
    assert (rmse_by_split["train"], rmse_by_split["validation"]) == pytest.approx(
        (best.train_rmse, best.validation_rmse)
    )
    assert rmse_by_split["test"] < 10


def test_rejects_invalid_hyperparameters():
    for kwargs in ({"trees": 0}, {"depth": 17}, {"learning_rate": 0}):
        with pytest.raises(ValueError):
            BoostingParams(**kwargs)


def test_shuffle_count_is_independent_of_tree_count(spark, train):
    shuffle_counts = []
    for num_trees in (1, 4):
        with shuffled_rows(spark) as record_counts:
            fit_boosted(train, VEHICLE_COLUMNS, "price_m", BoostingParams(num_trees, 3))
        shuffle_counts.append(np.count_nonzero(record_counts))
    assert shuffle_counts[0] == shuffle_counts[1]


@pytest.mark.parametrize("collected", [1, 32], ids=["added on executors", "collected"])
def test_multi_partition_aggregation_matches_single_partition_fit(
    train, monkeypatch, collected
):
    params = BoostingParams(trees=3, depth=7, learning_rate=0.3)
    prepared = Prepared.of(train, VEHICLE_COLUMNS, "price_m", params)
    single_partition_model = prepared.fit(params)
    monkeypatch.setattr(residuals, "_PARTITION_ROWS", 10)
    monkeypatch.setattr(residuals, "_COLLECTED_PARTITIONS", collected)
    assert_same_rows(
        prepared.fit(params).nodes, single_partition_model.nodes, tolerance=0
    )


def test_early_stopping_fits_each_tree_once(spark):
    df = spark.range(200).selectExpr(
        "id % 100 AS x", "id % 100 AS y", "if(id < 100, 'train', 'validation') AS split"
    )
    with patch.object(
        residuals.Residuals, "grow", autospec=True, side_effect=residuals.Residuals.grow
    ) as grow_spy:
        result = fit_with_early_stopping(
            df, ["x"], "y", BoostingParams(30, 1, 0.01), patience=3
        )
    assert result.history.count() == grow_spy.call_count == 30


def get_last_job_id(spark) -> int:
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return max(spark.sparkContext.statusTracker().getJobIdsForGroup())


def test_tree_repeating_previous_splits_runs_one_job_without_serializing_code(spark):
    df = spark.range(64).selectExpr("id AS x", "id AS y")
    params = BoostingParams(trees=6, depth=3)
    training_sets = Prepared.of(df, ["x"], "y", params).sets
    with closing(
        residuals.Residuals(training_sets.rows, *training_sets.scales, 1)
    ) as cached_residuals:
        first_tree = cached_residuals.grow(3, 1)
        _ = cached_residuals.grow(3, 1)
        previous_job_id = get_last_job_id(spark)
        with patch.object(cloudpickle, "dumps", wraps=cloudpickle.dumps) as dumps_spy:
            repeated_tree = cached_residuals.grow(3, 1)
        assert get_last_job_id(spark) == previous_job_id + 1
    assert (
        sum(len(cloudpickle.dumps(call.args[0])) for call in dumps_spy.call_args_list)
        < 10_000
    )
    np.testing.assert_array_equal(repeated_tree, first_tree)


def test_blocks_with_narrow_bin_ranges_match_single_task_fit(spark, monkeypatch):
    columns = (
        "id % 701 AS x",
        "id % 13 AS y",
        "nullif(id % 5, 0) AS z",
        "id % 701 * (id % 13) + id % 5 * 99 AS label",
    )
    params = BoostingParams(trees=4, depth=11, learning_rate=0.3, number_bins=1000)
    prepared = Prepared.of(
        spark.range(20_000).selectExpr(*columns), ["x", "y", "z"], "label", params
    )
    monkeypatch.setattr(residuals, "_PARTITION_ROWS", 5000)
    monkeypatch.setattr(blocks, "_BLOCK_ROWS", 1000)
    assert_same_rows(
        prepared.fit(params).nodes,
        prepared.fit(params, in_tasks=True).nodes,
        tolerance=0,
    )


def test_learning_curve_pre_aggregates_interleaved_splits_per_task(spark):
    columns = (
        "id % 97 AS x",
        "id % 97 + id % 3 * 20.0D AS y",
        "element_at(array('c', 'a', 'b'), int(id % 3) + 1) split",
    )
    df = spark.range(50_000, numPartitions=1).selectExpr(*columns)
    model = fit_boosted(df, ["x"], "y", BoostingParams(trees=2, depth=6))
    last_iteration_df = learning_curve(df, model).where("iteration = 1")
    assert_same_rows(
        last_iteration_df.select("split", "rmse"),
        compute_regression_metrics(predict(df, model), "y").select("split", "rmse"),
    )
    input_df = model.with_inputs(df).select(
        "split", F.col("y").alias("_residual"), *model.input_columns()
    )
    assert scoring._compute_squared_errors(input_df, model.tree_groups).count() == 3 * 2


@pytest.mark.parametrize("collected", [1, 32], ids=["added on executors", "collected"])
def test_lockstep_fit_matches_individual_fits(train, monkeypatch, collected):
    param_grid = [
        BoostingParams(3, 1, 0.5),
        BoostingParams(3, 9, 0.1),
        BoostingParams(3, 3, 0.3),
    ]
    training_sets = Prepared.of(train, VEHICLE_COLUMNS, "price_m", param_grid[0]).sets
    individual_fits = [
        params.fit(training_sets.rows, *training_sets.scales) for params in param_grid
    ]
    monkeypatch.setattr(residuals, "_PARTITION_ROWS", 10)
    monkeypatch.setattr(residuals, "_COLLECTED_PARTITIONS", collected)
    for actual, expected in zip(
        boosting.fit_in_lockstep(
            param_grid, training_sets.rows, *training_sets.scales, 2
        ),
        individual_fits,
        strict=True,
    ):
        np.testing.assert_array_equal(
            np.hstack(actual.trees), np.hstack(expected.trees)
        )
