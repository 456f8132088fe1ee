"""Quoting job: validate every request, then price and explain the accepted ones."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegrove.functions.money import price_range_columns, formatted_price_columns
from pricegrove.models.importance import TOP_FEATURES, feature_importance
from pricegrove.models.model import BOOSTED, PriceModel
from pricegrove.models.scoring import predict
from pricegrove.models.shapley import explain
from pricegrove.operators.explanations import price_drivers
from pricegrove.operators.features import require_features
from pricegrove.operators.requests import (
    CHECK_FLAGS,
    MarketProfile,
    build_market_profile,
    prepare_requests,
    get_rejected_requests,
    with_validation_flags,
    with_outlier_warnings,
)
from pricegrove.operators.staging import checkpoint
from pricegrove.schema import AD_PRICE, REQUEST_ID
from pricegrove.sources.files import write_tables
from pricegrove.sources.model_store import load_model
from pricegrove.sources.tables import read_optional_listings, read_requests


class QuotingResult(NamedTuple):
    """Output tables of the quoting job."""

    quotes: DataFrame
    rejected: DataFrame
    drivers: DataFrame
    top_features: DataFrame

    def answers(self) -> DataFrame:
        """Return one row per request with an ``accepted`` flag. Rejected rows have reasons instead of prices."""
        accepted_df = self.quotes.withColumn("accepted", F.lit(True))
        rejected_df = self.rejected
        return accepted_df.unionByName(
            rejected_df.withColumn("accepted", F.lit(False)), allowMissingColumns=True
        )


def screen(requests: DataFrame, market: MarketProfile) -> DataFrame:
    """Add validation flags and outlier warnings to prepared requests."""
    return with_outlier_warnings(with_validation_flags(requests, market), market.usual)


def add_quote_columns(validated_df: DataFrame, model: PriceModel) -> DataFrame:
    """Add ``predicted``, ``low_price`` and ``high_price``, which are null unless the request is accepted."""
    predictions = predict(validated_df, model).withColumn(
        "predicted", F.when(F.col("accepted"), F.col("predicted"))
    )
    return predictions.withColumns(price_range_columns(F.col("predicted")))


def quote_accepted_requests(validated_df: DataFrame, model: PriceModel) -> DataFrame:
    """Return the accepted requests with their warnings, prices and formatted price strings."""
    quotes = add_quote_columns(validated_df.where("accepted"), model).drop(
        "accepted", *CHECK_FLAGS
    )
    price_m = (
        F.col("predicted") / 1_000_000
        if model.target == AD_PRICE
        else F.col("predicted")
    )
    return quotes.withColumns(formatted_price_columns(price_m))


def run_quoting(
    spark: SparkSession,
    model_folder: str,
    requests_path: str,
    output: str,
    listings_path: str | None = None,
    listings_format: str = "parquet",
    model_name: str = "current",
    strict: bool = False,
) -> QuotingResult:
    """Write ``quotes``, ``rejected``, ``drivers`` and ``top_features`` under ``output``.

    The job fails before writing anything if the model cannot be loaded. Listings are optional: without
    them, brand and model are free text, the default allowed values apply and no warnings are generated.
    Features absent from the requests are treated as missing values, or fail the job if ``strict`` is set.
    """
    model = load_model(spark, model_folder, model_name)
    requests = read_requests(spark, requests_path)
    if strict:
        require_features(requests, model.features)
    market = build_market_profile(
        read_optional_listings(spark, listings_path, listings_format)
    )
    validated_df = checkpoint(screen(prepare_requests(requests), market))
    explanations = explain(validated_df.where("accepted"), model).select(
        REQUEST_ID, "base_value", "contributions"
    )
    outputs = {
        "drivers": price_drivers(explanations, model.features),
        "quotes": quote_accepted_requests(validated_df, model),
        "rejected": get_rejected_requests(validated_df),
        "top_features": feature_importance(model, TOP_FEATURES[BOOSTED]),
    }
    return QuotingResult(**write_tables(outputs, output))
