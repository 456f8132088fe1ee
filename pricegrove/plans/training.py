"""Reports that fit or tune a model, all with the library's default settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegrove.jobs.export import predict_from_saved_model, train_and_export
from pricegrove.jobs.release import run_release
from pricegrove.jobs.training import (
    run_boosted_training,
    run_forest_training,
    write_learning_curve,
)
from pricegrove.learning import experiments, tuning
from pricegrove.learning.boosting import BoostingParams
from pricegrove.learning.fitting import fit_boosted, fit_forest, fit_with_early_stopping
from pricegrove.learning.refit import refit_leaves
from pricegrove.learning.validation import out_of_fold
from pricegrove.models.importance import TOP_FEATURES, feature_importance
from pricegrove.models.model import FOREST, PriceModel
from pricegrove.models.scoring import predict
from pricegrove.models.shapley import explain
from pricegrove.operators import records
from pricegrove.operators.explanations import by_feature
from pricegrove.operators.features import get_feature_names
from pricegrove.operators.splitting import TRAIN, VALIDATION, filter_splits, with_folds
from pricegrove.operators.staging import checkpoint, repartition_by_size
from pricegrove.operators.training_data import build_ad_training_set
from pricegrove.schema import (
    AD_ID,
    AD_PRICE,
    LISTING_ID,
    LISTING_PRICE,
    OUTLIER_COLUMNS,
    REQUEST_ID,
    VEHICLE_COLUMNS,
)
from pricegrove.session import new_work_folder
from pricegrove.sources.model_store import save_model, promote_model
from pricegrove.sources.tables import Tables, parse_listing_lines


def boosted_training_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the boosted model training job and return per-split metrics with the best hyperparameters."""
    metrics_df = run_boosted_training(
        Tables(spark, sf_dir).listings(), new_work_folder(spark, "boosted-training")
    )
    return metrics_df.select(
        "split",
        "row_count",
        "trees",
        "depth",
        "learning_rate",
        "cv_r2",
        "r2",
        "nmse",
        "nmae",
    )


def forest_training_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the random forest training job and return per-split metrics with the best hyperparameters."""
    metrics_df = run_forest_training(
        Tables(spark, sf_dir).ads(), new_work_folder(spark, "forest-training")
    )
    return metrics_df.select(
        "split", "row_count", *tuning.FOREST_AXES, "cv_r2", "r2", "mae", "rmse"
    )


def train_export_quote(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on the CSV ads, export the model, and score all requests before and after the export."""
    tables = Tables(spark, sf_dir)
    model_dir = new_work_folder(spark, "model")
    export = train_and_export(parse_listing_lines(tables.lines()), model_dir)
    scored_df = predict(
        predict_from_saved_model(tables.requests(), model_dir),
        export.model,
        "predicted_before_export",
    )
    return scored_df.select(
        REQUEST_ID,
        "predicted",
        "predicted_before_export",
        F.lit(export.kept_count).cast("bigint").alias("kept_count"),
        F.lit(export.error_ratio).cast("double").alias("error_ratio"),
    )


def model_release_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deploy the previous model, then retrain with the CSV ads and promote the new model if it performs better."""
    tables = Tables(spark, sf_dir)
    output_dir = new_work_folder(spark, "release")
    promote_model(tables.model("previous"), f"{output_dir}/service")
    new_ads_df = checkpoint(
        records.to_typed_listings(records.parse_records(tables.lines()))
    )
    return run_release(
        tables.listings(), new_ads_df, f"{output_dir}/service", output_dir
    )


def fit_boosted_trees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit boosted trees on the train split and score the listings in all splits."""
    listings_df = _load_listing_training_set(spark, sf_dir)
    return predict(listings_df, _train_boosted_model(listings_df)).select(
        LISTING_ID, "split", LISTING_PRICE, "predicted"
    )


def fit_random_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a random forest on the train split and score every priced ad."""
    ads_df = _load_ad_training_set(spark, sf_dir)
    return predict(ads_df, _train_forest_model(ads_df)).select(
        AD_ID, "split", AD_PRICE, "predicted"
    )


def grid_search_boosted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grid search boosting hyperparameters with 4-fold cross-validation, then refit and save the best model."""
    search = tuning.search_boosted(
        _load_listing_training_set(spark, sf_dir, TRAIN),
        LISTING_ID,
        VEHICLE_COLUMNS,
        LISTING_PRICE,
    )
    save_model(search.model, new_work_folder(spark, "model"))
    return search.scores


def grid_search_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grid search random forest hyperparameters with 5-fold cross-validation, then refit and save the best model."""
    train_df = _load_ad_training_set(spark, sf_dir, TRAIN)
    search = tuning.search_forest(
        train_df, AD_ID, get_feature_names(train_df, AD_ID, AD_PRICE), AD_PRICE
    )
    save_model(search.model, new_work_folder(spark, "model"))
    return search.scores


def cross_validate_boosted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the boosted model's out-of-fold prediction for every listing in the train split."""
    num_folds = tuning.BOOSTED_FOLDS
    train_df = with_folds(
        _load_listing_training_set(spark, sf_dir, TRAIN),
        LISTING_ID,
        {"fold": num_folds},
    )
    scored_df = out_of_fold(
        train_df,
        LISTING_ID,
        VEHICLE_COLUMNS,
        LISTING_PRICE,
        [BoostingParams()],
        num_folds,
    )
    return scored_df.drop("candidate").withColumnsRenamed(
        {"key": LISTING_ID, "actual": LISTING_PRICE}
    )


def boosted_feature_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the boosted model and rank the vehicle features by importance."""
    return feature_importance(
        _train_boosted_model(_load_listing_training_set(spark, sf_dir, TRAIN))
    )


def forest_top_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the random forest and return its twenty most important features."""
    importance_df = feature_importance(
        _train_forest_model(_load_ad_training_set(spark, sf_dir, TRAIN)),
        TOP_FEATURES[FOREST],
    )
    return importance_df.select("importance_rank", "feature", "importance")


def boosted_learning_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the boosted model and log its error per split and iteration."""
    listings_df = _load_listing_training_set(spark, sf_dir)
    return write_learning_curve(
        listings_df,
        _train_boosted_model(listings_df),
        new_work_folder(spark, "learning-curve"),
    ).drop("is_best")


def boosted_early_stopping(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit with early stopping on the validation error, save the best model, and return the error history."""
    fit_result = fit_with_early_stopping(
        _load_listing_training_set(spark, sf_dir, TRAIN, VALIDATION),
        VEHICLE_COLUMNS,
        LISTING_PRICE,
    )
    save_model(fit_result.model, new_work_folder(spark, "model"))
    return fit_result.history


def fit_and_explain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the boosted model and compute the Shapley values of all seven features for each training listing."""
    train_df = _load_listing_training_set(spark, sf_dir, TRAIN)
    model = _train_boosted_model(train_df)
    contributions_df = by_feature(
        explain(predict(train_df, model), model), model.features
    )
    return contributions_df.select(
        LISTING_ID, "feature", "contribution", "base_value", "predicted"
    )


def compare_learners(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare boosted trees, a random forest and a constant baseline on the same listings."""
    metrics_df = experiments.learner_metrics(
        _load_listing_training_set(spark, sf_dir),
        LISTING_ID,
        VEHICLE_COLUMNS,
        LISTING_PRICE,
    )
    return metrics_df.select("learner", "split", "row_count", "r2", "mae", "rmse")


def clipping_ablation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the boosted model's metrics with and without clipping outliers before training."""
    metrics_df = experiments.clipping_metrics(
        _load_listing_training_set(spark, sf_dir),
        VEHICLE_COLUMNS,
        LISTING_PRICE,
        OUTLIER_COLUMNS,
    )
    return metrics_df.select("variant_name", "split", "row_count", "r2", "mae", "rmse")


def refit_leaf_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refit the saved model's leaf values on the current train split, save it as a new model, and return the leaves."""
    tables = Tables(spark, sf_dir)
    refit_result = refit_leaves(
        filter_splits(tables.kept_listings(), TRAIN), tables.model()
    )
    save_model(refit_result.model, new_work_folder(spark, "model"))
    return refit_result.leaves


def _load_listing_training_set(
    spark: SparkSession, sf_dir: str, *splits: str
) -> DataFrame:
    """Load and checkpoint the listing training set, optionally filtered to the given splits."""
    listings_df = Tables(spark, sf_dir).kept_listings()
    return checkpoint(filter_splits(listings_df, *splits) if splits else listings_df)


def _load_ad_training_set(spark: SparkSession, sf_dir: str, *splits: str) -> DataFrame:
    """Load and checkpoint the numeric ad training set, optionally filtered to the given splits."""
    ads_df = build_ad_training_set(
        repartition_by_size(Tables(spark, sf_dir).ads(), AD_ID)
    )
    return checkpoint(filter_splits(ads_df, *splits) if splits else ads_df)


def _train_boosted_model(listings: DataFrame) -> PriceModel:
    return fit_boosted(filter_splits(listings, TRAIN), VEHICLE_COLUMNS, LISTING_PRICE)


def _train_forest_model(ads: DataFrame) -> PriceModel:
    return fit_forest(
        filter_splits(ads, TRAIN),
        AD_ID,
        get_feature_names(ads, AD_ID, AD_PRICE),
        AD_PRICE,
    )
