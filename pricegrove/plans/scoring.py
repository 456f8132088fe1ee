"""Reports that score data with the saved models and analyze their errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegrove.functions.money import price_range_columns
from pricegrove.jobs.error_analysis import analyze_errors
from pricegrove.models.scoring import learning_curve, predict
from pricegrove.operators import evaluation, pairs, requests
from pricegrove.operators.calibration import calibrate_prediction_intervals
from pricegrove.operators.cleaning import standardize
from pricegrove.operators.features import labelled
from pricegrove.operators.splitting import TEST, VALIDATION, filter_splits
from pricegrove.operators.staging import checkpoint, repartition_for_parallelism
from pricegrove.operators.training_data import (
    build_ad_training_set,
    build_listing_training_set,
)
from pricegrove.schema import (
    AD_ID,
    AD_PRICE,
    LISTING_ID,
    LISTING_PRICE,
    PAIR_COLUMNS,
    VEHICLE_COLUMNS,
)
from pricegrove.session import new_work_folder
from pricegrove.sources.model_store import load_model, save_model
from pricegrove.sources.tables import Tables

# Padding above the highest price on the listings' parity plot axis, in millions of LKR.
_PARITY_HEADROOM = 10.0


def score_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the price of every listing with the saved boosted model."""
    tables = Tables(spark, sf_dir)
    return predict(standardize(tables.listings()), tables.model()).select(
        LISTING_ID, "predicted"
    )


def score_numeric_ads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the price of every numeric ad with the saved random forest."""
    tables = Tables(spark, sf_dir)
    return predict(tables.ads(), tables.model("forest")).select(AD_ID, "predicted")


def model_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save and reload the boosted model, then score every listing with both the original and the reloaded copy."""
    tables = Tables(spark, sf_dir)
    model_dir = new_work_folder(spark, "model")
    model = tables.model()
    save_model(model, model_dir)
    scored_df = predict(
        predict(standardize(tables.listings()), model),
        load_model(spark, model_dir),
        "reloaded",
    )
    return scored_df.select(LISTING_ID, "predicted", "reloaded")


def residuals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the features, price, prediction and errors of each listing in the modeling dataset."""
    tables = Tables(spark, sf_dir)
    scored_df = predict(tables.kept_listings(), tables.model())
    report_df = scored_df.select(
        LISTING_ID, "split", *VEHICLE_COLUMNS, LISTING_PRICE, "predicted"
    )
    return evaluation.with_errors(report_df, LISTING_PRICE)


def extreme_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the listings in the modeling dataset whose relative error exceeds 20 percent."""
    extreme_df = residuals(spark, sf_dir).where(evaluation.is_extreme_error())
    return extreme_df.select(
        LISTING_ID, "split", *PAIR_COLUMNS, LISTING_PRICE, "predicted", "rel_error_pct"
    )


def worst_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten largest relative errors in each split."""
    top_errors_df = evaluation.get_top_errors(residuals(spark, sf_dir), LISTING_ID)
    return top_errors_df.select(
        "split",
        "error_rank",
        LISTING_ID,
        *PAIR_COLUMNS,
        LISTING_PRICE,
        "predicted",
        "rel_error_pct"
    )


def error_analysis_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the error analysis job on the saved model and return the extreme error rate per split."""
    tables = Tables(spark, sf_dir)
    output_dir = new_work_folder(spark, "error-analysis")
    return analyze_errors(tables.kept_listings(), tables.model(), output_dir)[
        "extreme_rates"
    ]


def error_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count predictions per split and relative error band: up to 10 percent, 10 to 20 percent, and the rest."""
    return evaluation.count_error_bands(residuals(spark, sf_dir), LISTING_PRICE)


def regression_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute R-squared and the raw and normalized error metrics of the saved boosted model per split."""
    return evaluation.compute_regression_metrics(
        residuals(spark, sf_dir), LISTING_PRICE
    )


def forest_evaluation_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the saved random forest on the train, validation and test splits of the numeric ads."""
    tables = Tables(spark, sf_dir)
    return evaluation.build_evaluation_table(
        predict(build_ad_training_set(tables.ads()), tables.model("forest")), AD_PRICE
    )


def parity_extent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the axis range of each model's parity plot (predicted vs. actual price)."""
    tables = Tables(spark, sf_dir)
    listing_range_df = evaluation.compute_axis_range(
        build_listing_training_set(tables.listings()), [LISTING_PRICE], _PARITY_HEADROOM
    )
    scored_test_df = predict(
        filter_splits(build_ad_training_set(tables.ads()), TEST), tables.model("forest")
    )
    ad_range_df = evaluation.compute_axis_range(scored_test_df, [AD_PRICE, "predicted"])
    return listing_range_df.select(F.lit("boosted").alias("comparison"), "*").union(
        ad_range_df.select(F.lit("forest"), "*")
    )


def parity_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a 2D histogram of actual vs. predicted prices for the modeling dataset, in bins of one million LKR."""
    return evaluation.build_parity_grid(residuals(spark, sf_dir), LISTING_PRICE)


def errors_by_pair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize holdout errors and the training row count for each brand/model pair."""
    return evaluation.summarize_holdout_errors(residuals(spark, sf_dir), PAIR_COLUMNS)


def errors_by_warning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the errors of priced listings, grouped by the outlier warnings they would trigger as requests."""
    tables = Tables(spark, sf_dir)
    errors_df = evaluation.with_errors(
        predict(_load_priced_listings(tables), tables.model()), LISTING_PRICE
    )
    flagged_df = requests.with_outlier_warnings(
        errors_df, requests.compute_typical_ranges(tables.listings())
    )
    return evaluation.summarize_errors(
        flagged_df, list(requests.WARNING_FLAGS.values())
    ).drop("rmse")


def compare_saved_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the current and previous models by brand."""
    tables = Tables(spark, sf_dir)
    scored_df = predict(
        predict(_load_priced_listings(tables), tables.model(), "current"),
        tables.model("previous"),
        "previous",
    )
    return evaluation.compare_predictions(
        scored_df, LISTING_PRICE, "current", "previous", "brand"
    )


def mispriced_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the listings whose asking price lies outside the suggested range."""
    tables = Tables(spark, sf_dir)
    scored_df = predict(_load_priced_listings(tables), tables.model()).select(
        LISTING_ID, *PAIR_COLUMNS, LISTING_PRICE, "predicted"
    )
    return evaluation.find_mispriced_listings(scored_df, LISTING_PRICE)


def price_range_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Calibrate 90% prediction intervals per brand and compare their coverage with the fixed +/-10% range."""
    tables = Tables(spark, sf_dir)
    holdout_df = predict(
        filter_splits(tables.kept_listings(), VALIDATION, TEST), tables.model()
    )
    return calibrate_prediction_intervals(holdout_df, LISTING_PRICE, "brand")


def default_price_list(
    spark: SparkSession, sf_dir: str, current_year: int = 2026
) -> DataFrame:
    """Predict a price for every common brand/model pair and allowed year, using request defaults for other features."""
    tables = Tables(spark, sf_dir)
    common_pairs_df = repartition_for_parallelism(
        checkpoint(pairs.filter_common_pairs(pairs.count_pairs(tables.listings()))),
        *PAIR_COLUMNS
    )
    scored_df = predict(
        requests.build_default_requests(common_pairs_df, current_year), tables.model()
    )
    return scored_df.select(*PAIR_COLUMNS, "model_year", "predicted").withColumns(
        price_range_columns(F.col("predicted"))
    )


def saved_model_learning_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the saved boosted model's RMSE per split and iteration, flagging each split's best iteration."""
    tables = Tables(spark, sf_dir)
    return learning_curve(tables.kept_listings(), tables.model())


def _load_priced_listings(tables: Tables) -> DataFrame:
    return standardize(labelled(tables.listings(), LISTING_PRICE))
