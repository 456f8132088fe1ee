import math

import pytest

from pricegrove.operators import evaluation
from tests.support import collect_as_dict, assert_same_rows


def compute_prediction_errors(spark, price_pairs):
    rows = [
        (row_id, "test", float(actual), float(predicted))
        for row_id, (actual, predicted) in enumerate(price_pairs, 1)
    ]
    scored_df = spark.createDataFrame(
        rows, "id int, split string, actual double, predicted double"
    )
    return evaluation.with_errors(scored_df, "actual")


@pytest.fixture
def errors(spark):
    """Return predictions with relative errors of 10, 20, 30, 0 and 30 percent."""
    return compute_prediction_errors(
        spark, [(10, 11), (20, 24), (30, 21), (40, 40), (50, 65)]
    )


def test_computes_regression_metrics(errors):
    expected = ("test", 5, 0.677, 64.6, math.sqrt(64.6), 5.8, 0.323, 5.8 / 30)
    assert_same_rows(
        evaluation.compute_regression_metrics(errors, "actual"), [expected]
    )


def test_metrics_are_null_on_division_by_zero(spark):
    constant_df = compute_prediction_errors(spark, [(0, 1), (0, 1)])
    assert_same_rows(
        evaluation.compute_regression_metrics(constant_df, "actual"),
        [("test", 2, None, 1.0, 1.0, 1.0, None, None)],
    )


def test_relative_errors_for_zero_and_negative_prices(spark):
    errors_df = compute_prediction_errors(spark, [(0, 1), (0, 0), (-10, 5)])
    assert collect_as_dict(errors_df, "id", "rel_error_pct") == {
        1: math.inf,
        2: None,
        3: -150.0,
    }
    assert_same_rows(evaluation.extreme_rates(errors_df), [("test", 3, 1, 33.33)])
    assert_same_rows(
        evaluation.count_error_bands(errors_df, "actual"),
        [("test", "outside", 3, 100.0)],
    )


def test_error_tolerances_are_inclusive(errors):
    assert_same_rows(evaluation.extreme_rates(errors), [("test", 5, 2, 40.0)])
    band_counts = collect_as_dict(
        evaluation.count_error_bands(errors, "actual"), "band", "row_count"
    )
    assert band_counts == {"within_10": 2, "within_20": 1, "outside": 2}


def test_top_errors_break_ties_by_key_and_apply_limit_before_shuffle(errors):
    top_errors_df = evaluation.get_top_errors(errors, "id")
    assert collect_as_dict(top_errors_df, "error_rank", "id") == {1: 3, 2: 5}
    assert (
        "row_number(), 10, Partial"
        in top_errors_df._jdf.queryExecution().executedPlan().toString()
    )


def test_price_on_range_boundary_is_not_mispriced(spark):
    scored_df = compute_prediction_errors(
        spark, [(9, 10), (11, 10), (8.99, 10), (11.01, 10), (0, 10), (5, -1)]
    )
    assert collect_as_dict(
        evaluation.find_mispriced_listings(scored_df, "actual"), "id", "verdict"
    ) == {3: "below", 4: "above"}
