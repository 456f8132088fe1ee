"""Tests for the model training reports, run with full default settings and evaluated on held-out data."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from pricegrove.cli import available_reports
from pricegrove.operators.training_data import (
    build_ad_training_set,
    build_listing_training_set,
)
from pricegrove.plans import training
from pricegrove.session import SINGLE_FIT_ROWS
from pricegrove.sources.tables import Tables
from tests import odd_tables
from tests.support import collect_as_dict, limits


def compute_baseline_mae(pdf, target: str, split: str = "test") -> float:
    prices_by_split = pdf.groupby("split")[target]
    return (
        (prices_by_split.get_group(split) - prices_by_split.mean()["train"])
        .abs()
        .mean()
    )


def error(pdf, target: str) -> float:
    assert np.isfinite(pdf["predicted"]).all()
    return (pdf[target] - pdf["predicted"]).abs().mean()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("learnable")
    odd_tables.write_training_tables(folder)
    return Tables(spark, str(folder))


@pytest.fixture(scope="module")
def listings(tables):
    return build_listing_training_set(tables.listings()).toPandas()


@pytest.fixture(scope="module")
def ads(tables):
    return build_ad_training_set(tables.ads()).toPandas()


@pytest.fixture(scope="module")
def boosting_in_tasks(spark):
    """Fit each boosted model in a single task, since a distributed fit with default settings takes 2,400 jobs.

    The test on the sample tables covers one distributed fit.
    """
    with limits(spark, {SINGLE_FIT_ROWS: 250_000}):
        yield


@pytest.fixture(scope="module")
def result(spark, tables, boosting_in_tasks):
    """Yield a function that returns a report's rows as a pandas DataFrame.

    Reports run concurrently because small fits are dominated by Spark scheduling overhead.
    """
    reports = [
        report
        for report in available_reports().values()
        if report.__module__ == training.__name__
    ]
    with ThreadPoolExecutor(4) as pool:
        futures = {
            report: pool.submit(
                lambda report_fn: report_fn(spark, tables.folder).toPandas(), report
            )
            for report in reports
        }
        yield lambda report: futures[report].result()
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "report", [training.fit_boosted_trees, training.fit_random_forest]
)
def test_learners_beat_baseline_on_sample_tables(spark, small_dir, report):
    predictions = report(spark, small_dir).toPandas()
    target = predictions.columns[2]
    assert (
        error(predictions.query("split == 'test'"), target)
        < compute_baseline_mae(predictions, target) / 2
    )


def test_boosted_trees(result, listings):
    predictions = result(training.fit_boosted_trees).merge(
        listings, on=["listing_id", "split", "price_m"]
    )
    assert len(predictions) == len(listings)
    assert (
        error(predictions.query("split == 'test'"), "price_m")
        < compute_baseline_mae(listings, "price_m") / 2
    )
    predictions_by_features = predictions.groupby(
        list(listings.columns[1:8]), dropna=False
    )["predicted"]
    assert (
        predictions_by_features.size().max() > 1
        and predictions_by_features.nunique().max() == 1
    )


@pytest.mark.usefixtures("boosting_in_tasks")
def test_held_out_prices_do_not_leak_into_training(spark, odd, tmp_path):
    cases = [
        (
            training.fit_boosted_trees,
            "car_listings",
            odd_tables.generate_listing_rows(),
            odd_tables.LISTING_ARROW_SCHEMA,
        ),
        (
            training.fit_random_forest,
            "numeric_ads",
            odd_tables.generate_ad_rows(),
            odd_tables.ADS_SCHEMA,
        ),
    ]
    for report, table, rows, schema in cases:
        key = schema.names[0]
        original_df = report(spark, odd.folder)
        splits = collect_as_dict(original_df, key, "split")
        perturbed_rows = [
            row if splits.get(row[0], "train") == "train" else (*row[:-1], 1e12)
            for row in reversed(rows)
        ]
        odd_tables.write_rows(perturbed_rows, schema, tmp_path / f"{table}.parquet")
        assert collect_as_dict(
            report(spark, str(tmp_path)), key, "predicted"
        ) == collect_as_dict(original_df, key, "predicted")


def test_random_forest(result, ads):
    predictions = result(training.fit_random_forest)
    train_prices = ads.query("split == 'train'")["price_lkr"]
    assert (
        len(predictions) == len(ads)
        and predictions["predicted"]
        .between(train_prices.min(), train_prices.max())
        .all()
    )
    assert (
        error(predictions.query("split == 'test'"), "price_lkr")
        < compute_baseline_mae(ads, "price_lkr") / 2
    )


def test_cross_validation(result, listings):
    predictions = result(training.cross_validate_boosted)
    assert sorted(predictions["listing_id"]) == sorted(
        listings.query("split == 'train'")["listing_id"]
    )
    assert np.ptp(np.bincount(predictions["fold"], minlength=4)) <= 1
    assert (
        error(predictions, "price_m")
        < compute_baseline_mae(listings, "price_m", "train") / 2
    )


def test_boosted_feature_importance(result):
    ranked = (
        result(training.boosted_feature_importance)
        .sort_values("importance_rank")
        .set_index("feature")
    )
    assert (
        list(ranked["importance_rank"]) == list(range(1, 8))
        and ranked["importance"].is_monotonic_decreasing
    )
    assert ranked["importance"].sum() == pytest.approx(100)
    assert (
        ranked["importance"]["model_year"]
        > ranked["importance"][["fuel_type", "transmission"]].max()
    )


def test_forest_feature_importance(result):
    ranked = result(training.forest_top_features).sort_values("importance_rank")
    assert list(ranked["feature"][2:]) == ["mileage_km", "always_one", "never_filled"]
    assert (
        ranked["importance"].sum() == pytest.approx(1)
        and (ranked["importance"][3:] == 0).all()
    )


def test_only_top_twenty_features_are_reported(spark, small_dir):
    ranked = (
        training.forest_top_features(spark, small_dir)
        .toPandas()
        .sort_values("importance_rank")
    )
    assert (
        list(ranked["importance_rank"]) == list(range(1, 21))
        and 0.9 < ranked["importance"].sum() <= 1
    )
    assert {"brand_tier", "engine_cc", "model_year"} <= set(ranked["feature"][:10])


def test_learning_curve(result, listings):
    curves = result(training.boosted_learning_curve).pivot(
        index="iteration", columns="split", values="rmse"
    )
    assert (
        list(curves.index) == list(range(300))
        and curves["train"][299] < 0.6 * curves["train"][0]
    )
    # Iteration 0 already includes the first tree at full weight, so use the training mean as the baseline.
    baseline_squared_errors = (
        listings["price_m"] - listings.query("split == 'train'")["price_m"].mean()
    ) ** 2
    assert (
        curves.loc[299]
        < 0.58 * baseline_squared_errors.groupby(listings["split"]).mean() ** 0.5
    ).sum() == 3


def test_early_stopping(result, listings):
    history = (
        result(training.boosted_early_stopping).set_index("iteration").sort_index()
    )
    best_iteration = history["validation_rmse"].idxmin()
    assert list(history.index) == list(range(min(best_iteration + 21, 500))) and list(
        history.query("is_best").index
    ) == [best_iteration]
    assert (
        history["validation_rmse"][best_iteration]
        < listings.query("split == 'validation'")["price_m"].std()
    )


def test_base_value_and_feature_contributions_sum_to_prediction(result, listings):
    by_listing = result(training.fit_and_explain).groupby(
        ["listing_id", "base_value", "predicted"]
    )["contribution"]
    totals = by_listing.agg(["sum", "size"]).reset_index().merge(listings)
    assert (
        len(totals) == (listings["split"] == "train").sum()
        and (totals["size"] == 7).all()
    )
    np.testing.assert_allclose(
        totals["base_value"] + totals["sum"], totals["predicted"], atol=1e-9
    )
    assert (
        error(totals, "price_m")
        < compute_baseline_mae(listings, "price_m", "train") / 2
    )


def test_learner_comparison(result, listings):
    mae_by_learner = (
        result(training.compare_learners)
        .pivot(index="split", columns="learner", values="mae")
        .loc["test"]
    )
    assert mae_by_learner["mean"] == pytest.approx(
        compute_baseline_mae(listings, "price_m")
    )
    assert (
        max(mae_by_learner["boosted"], mae_by_learner["forest"])
        < mae_by_learner["mean"] / 2
    )


def test_clipping_ablation(result, listings):
    mae_by_variant = (
        result(training.clipping_ablation)
        .pivot(index="split", columns="variant_name", values="mae")
        .loc["test"]
    )
    assert (
        mae_by_variant["raw"] != mae_by_variant["clipped"]
        and mae_by_variant.max() < compute_baseline_mae(listings, "price_m") / 2
    )


def test_exported_model_reproduces_predictions(result):
    quotes = result(training.train_export_quote)
    assert (
        len(quotes) == quotes["request_id"].nunique() == 120
        and np.isfinite(quotes["predicted"]).all()
    )
    assert (
        quotes["predicted"].equals(quotes["predicted_before_export"])
        and quotes["error_ratio"].max() < 0.75
    )


def test_release_job_replaces_outdated_model(result, listings):
    split_metrics = result(training.model_release_job).set_index("split")
    assert split_metrics["promoted"].all() and list(
        split_metrics["served_rmse"]
    ) == pytest.approx(list(split_metrics["candidate_rmse"]))
    assert (
        split_metrics["row_count"]["train"] > 2 * (listings["split"] == "train").sum()
    )


def test_forest_grid_search_and_training_job_select_same_params(result, ads):
    cv_scores = result(training.grid_search_forest)
    split_metrics = result(training.forest_training_job).set_index("split")
    assert_best_model_reported(cv_scores, split_metrics)
    assert split_metrics["mae"]["test"] < compute_baseline_mae(ads, "price_lkr") / 2


def test_boosted_grid_search_and_training_job_select_same_params(result, listings):
    cv_scores = result(training.grid_search_boosted)
    split_metrics = result(training.boosted_training_job).set_index("split")
    assert_best_model_reported(cv_scores, split_metrics)
    mae = (
        split_metrics["nmae"]["test"]
        * listings.query("split == 'test'")["price_m"].mean()
    )
    assert mae < compute_baseline_mae(listings, "price_m") / 2


def assert_best_model_reported(cv_scores, split_metrics):
    cv_scores = cv_scores.sort_values("score_rank")
    assert (
        list(cv_scores["score_rank"]) == list(range(1, 49))
        and cv_scores["mean_r2"].is_monotonic_decreasing
    )
    assert 0.4 < cv_scores["mean_r2"].max() <= 1 and (cv_scores["std_r2"] > 0).all()
    best_candidate = cv_scores.iloc[0]
    param_columns = list(cv_scores.columns[:-3])
    assert len(split_metrics) == 3 and (
        split_metrics[param_columns] == best_candidate[param_columns]
    ).all(axis=None)
    assert list(split_metrics["cv_r2"]) == pytest.approx(
        [best_candidate["mean_r2"]] * 3
    )
