from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from pricegrove.learning import forest, small_sets, sparse_forest
from pricegrove.learning.fitting import Prepared, fit_forest
from pricegrove.learning.forest import ForestParams
from pricegrove.learning.small_sets import TreeGrower
from pricegrove.models.scoring import predict
from pricegrove.operators.evaluation import compute_regression_metrics
from pricegrove.operators.features import get_feature_names
from pricegrove.operators.splitting import TEST, TRAIN, filter_splits, with_folds
from pricegrove.operators.staging import checkpoint
from pricegrove.operators.training_data import build_ad_training_set
from pricegrove.session import MODEL_BYTES, PARTITION_BYTES
from pricegrove.sources.tables import Tables
from tests.support import (
    ReferenceModel,
    assert_same_rows,
    compute_best_gain,
    limits,
    shuffled_rows,
    compute_split_gain,
)

FEATURES = ["model_year", "mileage_km", "brand_tier", "always_one", "never_filled"]


@pytest.fixture(scope="module")
def ads(odd):
    """Return the ad training set with mileage rounded so that every distinct feature value gets its own bin."""
    return checkpoint(
        build_ad_training_set(odd.ads()).withColumn(
            "mileage_km", F.round("mileage_km", -4)
        )
    )


def test_tree_grower_picks_best_valid_split_on_bootstrap_sample():
    rng = np.random.default_rng(5)
    bins = rng.integers([2, 9, 150, 1], size=(120, 4))
    label = rng.integers(1000, size=120).astype(float)
    sample_weights = rng.poisson(size=120)
    tree = (
        TreeGrower(bins)
        .grow(sample_weights, label, depth=9, min_leaf=3)
        .cut_back(depth=6, min_split=9)
    )
    nodes = {node_no: fields for node_no, *fields in zip(*tree)}

    def check_subtree(node_no, weight):
        (feature, threshold, value, cover), best_gain = nodes.pop(
            node_no
        ), compute_best_gain(bins, label, weight, min_leaf=3)
        assert (cover, value) == pytest.approx(
            (weight.sum(), np.average(label, weights=weight))
        )
        assert (feature >= 0) == (node_no < 2**6 and cover >= 9 and best_gain > 0)
        if feature >= 0:
            left_mask = bins[:, feature] <= threshold
            assert compute_split_gain(
                label, weight, left_mask, min_leaf=3
            ) == pytest.approx(best_gain)
            check_subtree(2 * node_no, weight * left_mask)
            check_subtree(2 * node_no + 1, weight * ~left_mask)

    check_subtree(1, sample_weights)
    assert not nodes


@pytest.mark.parametrize("in_tasks", [False, True])
def test_trees_respect_size_limits_and_are_distinct_and_partition_independent(
    spark, ads, in_tasks
):
    params = ForestParams(trees=5, depth=4, min_split=20, min_leaf=4)
    datasets = [
        Prepared.of(df, FEATURES, "price_lkr", params, "ad_id")
        for df in (ads, checkpoint(ads.repartition(5)))
    ]
    with limits(spark, {MODEL_BYTES: 8000}):
        model, repartitioned_model = (
            prepared.fit(params, in_tasks) for prepared in datasets
        )
    assert_same_rows(repartitioned_model.nodes, model.nodes, tolerance=0)
    trees = list(ReferenceModel(model).trees.values())
    assert (
        len({sum(node["leaf_value"] for node in tree.values()) for tree in trees})
        == params.trees
    )
    assert np.mean([tree[1]["cover"] for tree in trees]) == pytest.approx(
        ads.count(), rel=0.15
    )
    for tree, node_no, node in (
        (tree, *entry) for tree in trees for entry in tree.items()
    ):
        assert node["cover"] >= params.min_leaf and node_no < 2 << params.depth
        if node["node_kind"] != "leaf":
            assert (
                node["cover"]
                == tree[2 * node_no]["cover"] + tree[2 * node_no + 1]["cover"]
                >= params.min_split
            )


def test_rows_are_shuffled_once_regardless_of_tree_count(spark):
    df = checkpoint(
        spark.range(120_000).selectExpr(
            "id", "id % 50 AS x", "id % 7 AS y", "id % 50 + id % 7 AS z"
        )
    )
    with shuffled_rows(spark) as shuffle_counts:
        fit_forest(df, "id", ["x", "y"], "z", ForestParams(trees=40, depth=4))
    assert 120_000 <= sum(shuffle_counts) < 1.1 * 120_000


def test_forest_fit_on_single_row_predicts_its_label(ads):
    single_row_df = checkpoint(ads.where("price_lkr > 0").limit(1))
    model = fit_forest(
        single_row_df, "ad_id", FEATURES, "price_lkr", ForestParams(trees=8)
    )
    assert {row.predicted for row in predict(ads, model).collect()} == {
        single_row_df.first().price_lkr
    }


def test_forest_accuracy_is_comparable_to_mllib(spark, medium_dir):
    df = checkpoint(build_ad_training_set(Tables(spark, medium_dir).ads()))
    features = get_feature_names(df, "ad_id", "price_lkr")
    model = fit_forest(
        filter_splits(df, TRAIN),
        "ad_id",
        features,
        "price_lkr",
        ForestParams(trees=60, depth=7),
    )

    assembled_df = VectorAssembler(inputCols=features, outputCol="features").transform(
        df.fillna(-1)
    )
    mllib_model = RandomForestRegressor(
        labelCol="price_lkr",
        predictionCol="predicted",
        numTrees=60,
        maxDepth=7,
        featureSubsetStrategy="5",
        seed=42,
    ).fit(filter_splits(assembled_df, TRAIN))
    mllib_mae = (
        compute_regression_metrics(
            mllib_model.transform(filter_splits(assembled_df, TEST)), "price_lkr"
        )
        .first()
        .mae
    )
    assert (
        compute_regression_metrics(predict(filter_splits(df, TEST), model), "price_lkr")
        .first()
        .mae
        < 1.1 * mllib_mae
    )


def test_cached_state_for_all_trees_fits_partition_size_limit(spark):
    df = checkpoint(spark.range(4000).selectExpr("id", "id % 50 AS x", "id % 9 AS y"))
    num_trees = 50
    max_bytes = 200_000
    with limits(spark, {PARTITION_BYTES: max_bytes}), patch.object(
        forest, "fit_ensemble"
    ) as mock_fit:
        params = ForestParams(num_trees, depth=2)
        datasets = Prepared.of(df, ["x"], "y", params, "id").sets
        params.fit(datasets.rows, *datasets.scales)
    partition_sizes = mock_fit.call_args.args[1].rdd.glom().map(len).collect()
    assert (
        sum(partition_sizes) == 4000
        and max(partition_sizes) * num_trees * 12 <= max_bytes
    )


def test_high_cardinality_forest_picks_best_splits_without_dense_histograms(
    spark, monkeypatch
):
    df = checkpoint(
        spark.range(2200).selectExpr(
            "id", "id AS x", "id % 7 AS y", "id % 900 + id % 7 * 90 AS z"
        )
    )
    params = ForestParams(
        trees=2, depth=3, min_leaf=150, max_features="all", number_bins=3000
    )
    monkeypatch.setattr(
        forest, "fit_ensemble", lambda *_: pytest.fail("Dense histograms were used.")
    )
    trees = ReferenceModel(fit_forest(df, "id", ["x", "y"], "z", params)).trees
    data = np.array(df.selectExpr("x", "y", "z", "xxhash64(id)").collect())
    feature_values = data[:, :2]
    label = data[:, 2]
    hashes = data[:, 3]

    def check_subtree(tree, node_no, weight):
        node = tree[node_no]
        best_gain = (
            compute_best_gain(feature_values, label, weight, params.min_leaf)
            if node_no < 2**params.depth
            else 0
        )
        assert node["cover"] == weight.sum() and (node["node_kind"] == "leaf") == (
            best_gain == 0
        )
        if not best_gain:
            assert node["leaf_value"] == pytest.approx(
                np.average(label, weights=weight)
            )
            return
        left_mask = feature_values[:, "xy".index(node["feature"])] <= node["threshold"]
        assert compute_split_gain(
            label, weight, left_mask, params.min_leaf
        ) == pytest.approx(best_gain)
        check_subtree(tree, 2 * node_no, weight * left_mask)
        check_subtree(tree, 2 * node_no + 1, weight * ~left_mask)

    samples = [
        sparse_forest.bootstrap_counts(
            sparse_forest.poisson_table(), hashes, params._chance(i)
        )
        for i in (0, 1)
    ]
    assert np.cov(samples) == pytest.approx(np.eye(2), abs=0.12) and np.mean(
        samples
    ) == pytest.approx(1, abs=0.05)
    for tree_no, sample in enumerate(samples):
        check_subtree(trees[tree_no], 1, sample.astype(float))


def test_high_cardinality_forest_is_independent_of_partitioning_and_batching(spark):
    df = checkpoint(
        spark.range(6600).selectExpr(
            "id", "string(id % 2200) AS x", "id % 7 AS y", "id % 2200 AS z"
        )
    )
    params = ForestParams(trees=3, depth=4)
    prepared = Prepared.of(df, ["x", "y"], "z", params, "id")
    with limits(spark, {PARTITION_BYTES: 300_000, MODEL_BYTES: 6000}):
        batched_model = prepared.fit(params)
    assert_same_rows(prepared.fit(params).nodes, batched_model.nodes, tolerance=0)
    assert [name for name, _ in batched_model.inputs] == ["x", "y"] and len(
        batched_model.tree_sizes
    ) == 3


def test_chunked_level_aggregation_and_value_based_pruning_preserve_predictions(
    monkeypatch,
):
    rng = np.random.default_rng(6)
    params = ForestParams(trees=1, depth=14)
    bins = rng.integers([2, 9, 150, 40], size=(3000, 4))
    label = rng.integers(1000, size=3000).astype(float)
    sample = small_sets.LocalSample(np.arange(3000), label, label, bins)
    (unchunked_tree,) = params.grow(sample, range(1))
    monkeypatch.setattr(small_sets, "_STRETCH_ROWS", 50)
    (tree,) = params.grow(sample, range(1))
    np.testing.assert_array_equal(tree, unchunked_tree)
    for prune_args in ((14, 2), (9, 5), (5, 200), (1, 5), (14, 9999)):
        value_pruned_tree = tree._replace(value=tree.values_cut_back(*prune_args))
        np.testing.assert_array_equal(
            value_pruned_tree.predict(bins.T),
            tree.cut_back(*prune_args).predict(bins.T),
        )


@pytest.mark.parametrize("widest", [150, 255, 256, 3000])
def test_nodes_pick_best_split_from_feature_subset_without_sorting_rows(
    monkeypatch, widest
):
    rng = np.random.default_rng(7)
    feature_subsets = []
    bins = rng.integers([2, 9, widest, 1], size=(300, 4))
    sample_weights = rng.poisson(size=300)
    bins[0, 2] = widest - 1
    label = np.rint(bins @ [100, 100, 1000 / widest, 0]) + rng.integers(50, size=300)

    def sample_features(num_nodes):
        feature_subsets.extend(rng.permutation(4)[:2] for _ in range(num_nodes))
        return np.array(feature_subsets[-num_nodes:])

    monkeypatch.setattr(small_sets, "_STRETCH_ROWS", 70)
    monkeypatch.setattr(
        small_sets, "running_amounts", lambda *_: pytest.fail("Rows were sorted.")
    )
    tree = small_sets.FeatureSubsetGrower(bins).grow(
        sample_weights, label, 11, 2, sample_features
    )
    node_weights = {1: sample_weights}
    for i, (node_no, feature, threshold, value, cover) in enumerate(zip(*tree)):
        weight = node_weights.pop(node_no)
        candidates = feature_subsets[i] if i < len(feature_subsets) else np.arange(4)
        best_gain = compute_best_gain(bins[:, candidates], label, weight, min_leaf=2)
        assert (cover, value) == pytest.approx(
            (weight.sum(), np.average(label, weights=weight))
        )
        assert (feature >= 0) == (node_no < 2**11 and best_gain > 0)
        if feature >= 0:
            left_mask = bins[:, feature] <= threshold
            assert feature in candidates and compute_split_gain(
                label, weight, left_mask, min_leaf=2
            ) == pytest.approx(best_gain)
            node_weights[2 * node_no], node_weights[2 * node_no + 1] = (
                weight * left_mask,
                weight * ~left_mask,
            )
    assert not node_weights and tree.node_no.max() >= 2**6
