"""Tests that compare every report expressible in SQL with its DuckDB reference query."""

import duckdb
import pytest

from pricegrove.plans import (
    explaining,
    explaining_sql,
    loading,
    loading_sql,
    preparation,
    preparation_sql,
    profiles,
    profiles_sql,
    quoting,
    quoting_sql,
    scoring,
    scoring_sql,
)
from pricegrove.session import BROADCAST_BYTES, MODEL_BYTES, SLICE_ROWS
from tests.support import assert_same_rows, limits

TABLES = (
    "car_listings",
    "listing_lines",
    "quote_requests",
    "numeric_ads",
    "saved_models",
    "model_nodes",
)

SQL_BY_REPORT = {
    loading.listing_csv_ingest: loading_sql.TYPED_LISTINGS,
    loading.stream_csv_ingest: loading_sql.LOAD_REPORT,
    loading.csv_rejected_lines: loading_sql.REJECTED_LINES,
    loading.csv_schema_inference: loading_sql.INFERRED_TYPES,
    loading.csv_reference_table: loading_sql.STANDARD_VEHICLES,
    loading.csv_unparsed_numbers: loading_sql.UNPARSED_NUMBERS,
    loading.merge_pair_counts: loading_sql.MERGED_PAIR_COUNTS,
    profiles.preview_listings: profiles_sql.FIRST_LISTINGS,
    profiles.table_shape: profiles_sql.TABLE_SHAPE,
    profiles.missing_counts: profiles_sql.MISSING_COUNTS,
    profiles.distinct_counts: profiles_sql.DISTINCT_COUNTS,
    profiles.distinct_values: profiles_sql.CATEGORIES_BY_APPEARANCE,
    profiles.spelling_variants: profiles_sql.SPELLING_VARIANTS,
    profiles.describe_numeric: profiles_sql.NUMERIC_SUMMARY,
    profiles.quantile_bounds: profiles_sql.USUAL_RANGES,
    profiles.profile_numeric_ads: profiles_sql.AD_PROFILE,
    profiles.pair_counts: profiles_sql.PAIR_COUNTS,
    profiles.rare_pairs: profiles_sql.RARE_PAIRS,
    profiles.rare_count_distribution: profiles_sql.RARE_COUNT_DISTRIBUTION,
    profiles.rare_threshold_sweep: profiles_sql.CUTOFF_SWEEP,
    preparation.standardize_listings: preparation_sql.STANDARD_LISTINGS,
    preparation.winsorize_listings: preparation_sql.CLIPPED_LISTINGS,
    preparation.clipping_effect: preparation_sql.CLIPPING_EFFECT,
    preparation.drop_rare_pairs: preparation_sql.LISTINGS_OF_COMMON_PAIRS,
    preparation.training_set_build: preparation_sql.TRAINING_SET,
    preparation.split_sizes: preparation_sql.SPLIT_SIZES,
    preparation.feature_manifest: preparation_sql.FEATURE_MANIFEST,
    preparation.encode_categories: preparation_sql.CATEGORY_CODES,
    preparation.encode_ordered_target: preparation_sql.ORDERED_TARGET_STATISTICS,
    scoring.score_listings: scoring_sql.LISTING_SCORES,
    scoring.score_numeric_ads: scoring_sql.AD_SCORES,
    scoring.model_round_trip: scoring_sql.RELOADED_SCORES,
    scoring.residuals: scoring_sql.RESIDUALS,
    scoring.extreme_errors: scoring_sql.EXTREME_ERRORS,
    scoring.worst_predictions: scoring_sql.WORST_PREDICTIONS,
    scoring.error_analysis_job: scoring_sql.EXTREME_RATES,
    scoring.error_bands: scoring_sql.ERROR_BANDS,
    scoring.regression_metrics: scoring_sql.REGRESSION_METRICS,
    scoring.forest_evaluation_table: scoring_sql.FOREST_EVALUATION,
    scoring.parity_extent: scoring_sql.PARITY_EXTENT,
    scoring.parity_density: scoring_sql.PARITY_DENSITY,
    scoring.errors_by_pair: scoring_sql.ERRORS_BY_PAIR,
    scoring.errors_by_warning: scoring_sql.ERRORS_BY_WARNING,
    scoring.compare_saved_models: scoring_sql.MODEL_COMPARISON,
    scoring.mispriced_listings: scoring_sql.MISPRICED_LISTINGS,
    scoring.price_range_calibration: scoring_sql.CALIBRATED_RANGES,
    scoring.default_price_list: scoring_sql.DEFAULT_PRICE_LIST,
    scoring.saved_model_learning_curve: scoring_sql.SAVED_LEARNING_CURVE,
    explaining.saved_model_top_features: explaining_sql.TOP_FEATURES,
    explaining.shapley_values: explaining_sql.SHAPLEY_VALUES,
    explaining.shapley_summary: explaining_sql.SHAPLEY_SUMMARY,
    explaining.shapley_by_category: explaining_sql.CONTRIBUTIONS_BY_CATEGORY,
    explaining.shapley_by_band: explaining_sql.CONTRIBUTIONS_BY_BAND,
    explaining.explained_predictions: explaining_sql.EXPLAINED_PREDICTIONS,
    explaining.top_drivers: explaining_sql.PRICE_DRIVERS,
    quoting.price_quote_job: quoting_sql.QUOTE_ANSWERS,
    quoting.quote_without_reference: quoting_sql.FREE_TEXT_QUOTES,
    quoting.standardize_requests: quoting_sql.STANDARD_REQUESTS,
    quoting.category_domains: quoting_sql.CHOICE_LISTS,
    quoting.models_by_brand: quoting_sql.MODEL_LISTS,
    quoting.validate_requests: quoting_sql.REQUEST_CHECKS,
    quoting.rejected_requests: quoting_sql.REJECTION_REASONS,
    quoting.out_of_range_flags: quoting_sql.REQUEST_WARNINGS,
    quoting.align_features: quoting_sql.ALIGNED_REQUESTS,
    quoting.untrained_pair_demand: quoting_sql.UNTRAINED_DEMAND,
    quoting.request_drift: quoting_sql.REQUEST_DRIFT,
    quoting.format_prices: quoting_sql.PRICE_TEXTS,
    quoting.requote_upsert: quoting_sql.UPSERTED_QUOTES,
    quoting.stream_price_quotes: quoting_sql.ACCEPTED_QUOTES,
    quoting.stream_explained_quotes: quoting_sql.EXPLAINED_QUOTES,
    quoting.stream_daily_request_checks: quoting_sql.DAILY_REQUEST_CHECKS,
    quoting.stream_error_monitor: quoting_sql.ERRORS_BY_BRAND,
}

# Together, these reports cover every operator whose execution strategy depends on input size.
SIZE_DEPENDENT_REPORTS = [
    loading.csv_rejected_lines,
    profiles.describe_numeric,
    profiles.rare_pairs,
    preparation.encode_categories,
    preparation.encode_ordered_target,
    scoring.score_numeric_ads,
    scoring.errors_by_pair,
    scoring.saved_model_learning_curve,
    explaining.explained_predictions,
    quoting.models_by_brand,
    quoting.validate_requests,
]


def assert_report_matches_sql(spark, report, data_dir):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(SQL_BY_REPORT[report]).to_arrow_table()
    df = report(spark, data_dir)
    actual = df.toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert actual.num_rows > 0
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )

    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [
        operator
        for operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        )
        if operator in plan
    ]


@pytest.mark.parametrize("report", SQL_BY_REPORT)
def test_report_matches_sql_on_sample_data(spark, small_dir, report):
    assert_report_matches_sql(spark, report, small_dir)


@pytest.mark.parametrize("report", SQL_BY_REPORT)
def test_report_matches_sql_on_edge_cases(spark, odd_dir, report):
    assert_report_matches_sql(spark, report, odd_dir)


@pytest.mark.parametrize("report", SIZE_DEPENDENT_REPORTS)
def test_report_matches_sql_with_large_input_strategies(spark, odd_dir, report):
    with limits(spark, {BROADCAST_BYTES: 0, SLICE_ROWS: 4, MODEL_BYTES: 5000}):
        assert_report_matches_sql(spark, report, odd_dir)
