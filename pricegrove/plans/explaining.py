"""Explainability reports for the saved models."""

from pyspark.sql import DataFrame, SparkSession

from pricegrove.models.importance import top_features
from pricegrove.models.scoring import predict
from pricegrove.models.shapley import explain
from pricegrove.operators import explanations
from pricegrove.operators.cleaning import standardize
from pricegrove.operators.requests import prepare_requests
from pricegrove.operators.splitting import TRAIN, filter_splits
from pricegrove.schema import LISTING_ID, REQUEST_ID
from pricegrove.sources.model_store import read_models, read_nodes
from pricegrove.sources.tables import Tables


def saved_model_top_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most important features of each saved model."""
    return top_features(read_models(spark, sf_dir), read_nodes(spark, sf_dir))


def shapley_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each feature's Shapley value for the predicted price of each listing in the train split."""
    contributions_df = explanations.by_feature(*_explain_train_split(spark, sf_dir))
    return contributions_df.select(LISTING_ID, "feature", "contribution", "base_value")


def shapley_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank features by their mean absolute Shapley value over the train split."""
    return explanations.summarize(*_explain_train_split(spark, sf_dir))


def shapley_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the contribution of each brand, model, fuel type and transmission to the predicted price."""
    return explanations.by_category(*_explain_train_split(spark, sf_dir))


def shapley_by_band(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the contributions of year, mileage and engine size, binned by feature value."""
    return explanations.by_band(*_explain_train_split(spark, sf_dir))


def approx_shapley_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each feature's mean absolute Shapley value from a random sample of all listings."""
    tables = Tables(spark, sf_dir)
    return explanations.estimate_importance(
        standardize(tables.listings()), LISTING_ID, tables.model()
    )


def explained_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decompose each request's predicted price into the base value and positive and negative contributions."""
    tables = Tables(spark, sf_dir)
    model = tables.model()
    predictions_df = predict(prepare_requests(tables.requests()), model)
    totals_df = explanations.with_totals(explain(predictions_df, model), model.features)
    return totals_df.select(
        REQUEST_ID, "base_value", "raised_by", "lowered_by", "explained", "predicted"
    )


def top_drivers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five positive and top five negative feature contributions for each request."""
    tables = Tables(spark, sf_dir)
    model = tables.model()
    contributions_df = explain(prepare_requests(tables.requests()), model).select(
        REQUEST_ID, "contributions"
    )
    return explanations.price_drivers(contributions_df, model.features)


def _explain_train_split(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, tuple[str, ...]]:
    tables = Tables(spark, sf_dir)
    model = tables.model()
    return explain(filter_splits(tables.kept_listings(), TRAIN), model), model.features
