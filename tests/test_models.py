"""Tests for model scoring, explanation, refitting and persistence, checked against a row-by-row reference."""

import pickle
import shutil
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from pricegrove.learning.fitting import fit_forest
from pricegrove.learning.forest import ForestParams
from pricegrove.learning.refit import refit_leaves
from pricegrove.models.model import BOOSTED, NODE_SCHEMA, PriceModel
from pricegrove.models.scoring import predict
from pricegrove.operators.cleaning import standardize
from pricegrove.operators.splitting import TRAIN, filter_splits
from pricegrove.operators.staging import checkpoint
from pricegrove.operators.training_data import build_listing_training_set
from pricegrove.plans import explaining, training
from pricegrove.schema import VEHICLE_COLUMNS
from pricegrove.sources.model_store import (
    CATEGORIES,
    MODELS,
    NODES,
    ModelLoadError,
    load_model,
    save_model,
)
from tests.support import ReferenceModel, collect_as_dict, assert_same_rows, limits


@pytest.fixture(scope="module")
def listings(odd):
    return checkpoint(standardize(odd.listings()))


@pytest.fixture(scope="module")
def fitted(listings):
    """Return a forest with a categorical encoding, trained so that some listing categories are unseen."""
    train_df = listings.where("brand <> 'Borun'")
    return fit_forest(
        train_df,
        "listing_id",
        VEHICLE_COLUMNS,
        "price_m",
        ForestParams(trees=3, depth=9, min_split=12),
    )


@pytest.fixture
def two_by_two(spark):
    """Return four rows, one per leaf, and a single-tree model that splits on x and then y."""
    nodes = spark.createDataFrame(
        [
            (0, 1, "number", "x", 0.0, [], 0.0, 10),
            (0, 2, "number", "y", 0.0, [], 0.0, 6),
            (0, 3, "number", "y", 0.0, [], 0.0, 4),
            (0, 4, "leaf", "", 0.0, [], 10.0, 4),
            (0, 5, "leaf", "", 0.0, [], 20.0, 2),
            (0, 6, "leaf", "", 0.0, [], 30.0, 1),
            (0, 7, "leaf", "", 0.0, [], 50.0, 3),
        ],
        NODE_SCHEMA,
    )
    df = spark.createDataFrame([(0, 0), (0, 1), (1, 0), (1, 1)], "x int, y int")
    return df, PriceModel(BOOSTED, "price", ("x", "unused", "y"), 0.0, 1.0, nodes)


def test_leaf_refit_matches_sequential_boosting(spark, odd):
    model = odd.model()
    train_df = checkpoint(
        filter_splits(build_listing_training_set(odd.listings()), TRAIN)
    )
    reference = ReferenceModel(model)
    rows = train_df.collect()
    predictions = np.full(len(rows), model.bias)
    expected = []
    for tree_no, tree in reference.trees.items():
        indices_by_leaf = defaultdict(list)
        for i, row in enumerate(rows):
            indices_by_leaf[reference.leaf(tree, reference.inputs(row))].append(i)
        for node_no in (
            node_no for node_no, node in tree.items() if node["node_kind"] == "leaf"
        ):
            residuals = [
                rows[i].price_m - predictions[i] for i in indices_by_leaf[node_no]
            ]
            leaf_value = model.learning_rate * float(np.mean(residuals or [0.0]))
            predictions[indices_by_leaf[node_no]] += leaf_value
            expected.append((tree_no, node_no, len(residuals), leaf_value))

    assert any(row_count == 0 for _, _, row_count, _ in expected)
    assert_same_rows(training.refit_leaf_values(spark, odd.folder), expected)
    multi_pass_refit = refit_leaves(train_df, model, leaves_per_pass=25)
    assert_same_rows(multi_pass_refit.leaves, expected)
    refit_predictions = collect_as_dict(
        predict(train_df, multi_pass_refit.model), "listing_id", "predicted"
    )
    assert refit_predictions == pytest.approx(
        {row.listing_id: price for row, price in zip(rows, predictions)}
    )
    assert predict(train_df, model).first().predicted == reference.predict(rows[0])


def test_save_load_round_trip_preserves_predictions(spark, listings, fitted, tmp_path):
    save_model(fitted, str(tmp_path))
    assert_same_rows(
        predict(listings, load_model(spark, str(tmp_path))),
        predict(listings, fitted),
        tolerance=0,
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        save_model(fitted, str(tmp_path))


@pytest.mark.parametrize("lost", [MODELS, NODES, CATEGORIES])
def test_load_model_fails_on_missing_file(spark, fitted, tmp_path, lost):
    save_model(fitted, str(tmp_path / "whole"))
    largest_part = max(
        (tmp_path / "whole" / lost).glob("part-*"), key=lambda path: path.stat().st_size
    )
    for name in (lost, largest_part.name):
        incomplete_dir = shutil.copytree(
            tmp_path / "whole",
            tmp_path / f"without-{name}",
            ignore=shutil.ignore_patterns(name),
        )
        with pytest.raises(ModelLoadError, match=lost):
            load_model(spark, str(incomplete_dir))


@pytest.mark.parametrize(
    "features, complaint",
    [((), "feature list is missing"), (("x",), "feature list lacks")],
)
def test_load_model_fails_on_invalid_feature_list(
    spark, two_by_two, tmp_path, features, complaint
):
    save_model(replace(two_by_two[1], features=features), str(tmp_path))
    with pytest.raises(ModelLoadError, match=complaint):
        load_model(spark, str(tmp_path))


def test_load_model_fails_on_unknown_name(odd):
    with pytest.raises(ModelLoadError, match="'next'"):
        odd.model("next")
