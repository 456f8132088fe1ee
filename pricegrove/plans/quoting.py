"""Batch and streaming reports that validate and price quote requests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegrove.functions.money import formatted_price_columns
from pricegrove.functions.numbers import to_int
from pricegrove.jobs.quoting import run_quoting, screen, add_quote_columns
from pricegrove.jobs.requoting import QuoteStore, price_requests_in_period
from pricegrove.operators import pairs, requests
from pricegrove.operators.cleaning import standardize
from pricegrove.operators.drift import compute_feature_drift
from pricegrove.operators.explanations import ranked_contributions
from pricegrove.operators.features import unpivot_aligned_features
from pricegrove.schema import (
    LISTING_ID,
    LISTING_PRICE,
    NUMERIC_COLUMNS,
    REQUEST_ID,
    TEXT_COLUMNS,
    VEHICLE_COLUMNS,
)
from pricegrove.session import new_work_folder
from pricegrove.sources.model_store import load_features
from pricegrove.sources.tables import Tables
from pricegrove.streaming.monitors import create_error_monitor, create_request_monitor
from pricegrove.streaming.quotes import QuoteStream


def price_quote_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the quoting job end to end and return the response to each request."""
    tables = Tables(spark, sf_dir)
    output_dir = new_work_folder(spark, "quoting")
    responses_df = run_quoting(
        spark,
        sf_dir,
        tables.path("quote_requests"),
        output_dir,
        tables.path("car_listings"),
    ).answers()
    price_text_cols = "price_text", "lkr_text", "low_text", "high_text"
    return responses_df.select(
        REQUEST_ID, "accepted", "warning_count", "predicted", *price_text_cols
    )


def quote_without_reference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quote requests without reference listings, so any brand and model passes validation."""
    quotes_df = add_quote_columns(
        screen(
            _load_prepared_requests(spark, sf_dir), requests.build_market_profile(None)
        ),
        Tables(spark, sf_dir).model(),
    )
    return quotes_df.select(
        REQUEST_ID, "accepted", "predicted", "low_price", "high_price"
    )


def standardize_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the deduplicated requests, cast and standardized to match the training data."""
    typed_df = _load_prepared_requests(spark, sf_dir).withColumn(
        "model_year", to_int(F.col("model_year"))
    )
    return typed_df.select(REQUEST_ID, *VEHICLE_COLUMNS)


def category_domains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sorted brands, fuel types and transmissions allowed in a request."""
    return requests.build_choice_lists(Tables(spark, sf_dir).listings())


def models_by_brand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sorted vehicle models allowed in a request for each brand."""
    return requests.build_model_lists(Tables(spark, sf_dir).listings())


def validate_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each request's result for every range and allowed-value check."""
    market_profile = requests.build_market_profile(
        Tables(spark, sf_dir).listings(), with_ranges=False
    )
    return requests.with_validation_flags(
        _load_prepared_requests(spark, sf_dir), market_profile
    ).select(REQUEST_ID, *requests.CHECK_FLAGS, "accepted")


def rejected_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rejected requests, one row per rejection reason, for reporting back to users."""
    rejected_df = requests.get_rejected_requests(validate_requests(spark, sf_dir))
    return rejected_df.select(REQUEST_ID, F.explode("reasons").alias("reason"))


def out_of_range_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each request's year, mileage and engine size are outliers relative to the listings."""
    flagged_df = requests.with_outlier_warnings(
        _load_prepared_requests(spark, sf_dir),
        requests.compute_typical_ranges(Tables(spark, sf_dir).listings()),
    )
    return flagged_df.select(REQUEST_ID, *requests.WARNING_FLAGS.values())


def align_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align each request to the previous model's feature list, with one row per feature."""
    return unpivot_aligned_features(
        _load_prepared_requests(spark, sf_dir),
        REQUEST_ID,
        load_features(spark, sf_dir, "previous"),
    )


def untrained_pair_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the requests for each brand/model pair that has too few listings to train on."""
    return pairs.find_untrained_requested_pairs(
        _load_prepared_requests(spark, sf_dir),
        pairs.count_pairs(Tables(spark, sf_dir).listings()),
    )


def request_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the monthly drift of each request feature relative to the listings."""
    requests_df = _load_prepared_requests(spark, sf_dir).withColumn(
        "request_month", F.trunc(F.col("requested_at").cast("date"), "month")
    )
    listings = standardize(Tables(spark, sf_dir).listings())
    drift_df = compute_feature_drift(
        requests_df, listings, "request_month", NUMERIC_COLUMNS, TEXT_COLUMNS
    )
    return drift_df.withColumnRenamed("row_count", "request_count")


def format_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each listing's price and its +/-10% range for display."""
    price_text_cols = formatted_price_columns(F.col(LISTING_PRICE))
    return (
        Tables(spark, sf_dir)
        .listings()
        .withColumns(price_text_cols)
        .select(LISTING_ID, *price_text_cols)
    )


def requote_upsert(
    spark: SparkSession,
    sf_dir: str,
    changed_on: date = date(2026, 2, 1),
    requote_since: date = date(2026, 1, 1),
) -> DataFrame:
    """Store the previous model's quotes up to the model change, then upsert recent ones from the current model."""
    tables = Tables(spark, sf_dir)
    store = QuoteStore(spark, new_work_folder(spark, "quotes"))
    store.upsert(
        price_requests_in_period(
            tables.requests(), tables.model("previous"), "previous", before=changed_on
        )
    )
    store.upsert(
        price_requests_in_period(
            tables.requests(), tables.model("current"), "current", since=requote_since
        )
    )
    return store.quotes().drop("request_day")


def stream_price_quotes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the streaming quote job and return the stored quotes."""
    quotes_df = _run_quote_stream(spark, sf_dir, explained=False)
    return quotes_df.select(
        REQUEST_ID, "request_day", "predicted", "low_price", "high_price"
    )


def stream_explained_quotes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the streaming quote job with explanations and return each stored quote's feature contributions."""
    outlier_flags = (
        F.when(F.col("feature") == name, F.col(flag))
        for name, flag in requests.WARNING_FLAGS.items()
    )
    explanation_cols = (
        "predicted",
        "base_value",
        "contribution",
        "positive_rank",
        "negative_rank",
    )
    ranked_df = ranked_contributions(_run_quote_stream(spark, sf_dir, explained=True))
    return ranked_df.select(
        REQUEST_ID,
        "feature",
        *explanation_cols,
        F.coalesce(*outlier_flags, F.lit(False)).alias("unusual")
    )


def stream_daily_request_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monitor the request stream and return the stored daily counts of invalid and outlier inputs."""
    tables = Tables(spark, sf_dir)
    output_dir = new_work_folder(spark, "request-monitor")
    monitor = create_request_monitor(
        spark,
        tables.path("quote_requests"),
        requests.compute_typical_ranges(tables.listings()),
        output_dir,
    )
    monitor.start().awaitTermination()
    return monitor.figures()


def stream_error_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the listings as a stream and return the stored error metrics per brand."""
    tables = Tables(spark, sf_dir)
    output_dir = new_work_folder(spark, "error-monitor")
    monitor = create_error_monitor(
        spark, tables.path("car_listings"), tables.model(), output_dir
    )
    monitor.start().awaitTermination()
    return monitor.figures()


def _run_quote_stream(spark: SparkSession, sf_dir: str, explained: bool) -> DataFrame:
    tables = Tables(spark, sf_dir)
    stream = QuoteStream(spark, new_work_folder(spark, "quote-stream"), explained)
    market_profile = requests.build_market_profile(tables.listings())
    stream.start(
        tables.path("quote_requests"), tables.model(), market_profile
    ).awaitTermination()
    return stream.quotes()


def _load_prepared_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return requests.prepare_requests(Tables(spark, sf_dir).requests())
