"""Reports that clean, split and encode the training data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegrove.jobs.training_set import build_training_set, filter_listings
from pricegrove.operators import distributions, encoding, splitting
from pricegrove.operators.cleaning import standardize, winsorize
from pricegrove.operators.features import describe_features
from pricegrove.operators.staging import checkpoint
from pricegrove.operators.training_data import (
    build_ad_training_set,
    build_listing_training_set,
)
from pricegrove.schema import (
    AD_ID,
    AD_PRICE,
    LISTING_ID,
    LISTING_PRICE,
    OUTLIER_COLUMNS,
    TEXT_COLUMNS,
)
from pricegrove.session import new_work_folder
from pricegrove.sources.tables import Tables


def standardize_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Standardize the brand, model, fuel type and transmission of every listing."""
    return standardize(Tables(spark, sf_dir).listings())


def winsorize_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clip price, mileage and engine size to their exact 1st and 99th percentiles."""
    numeric_df = Tables(spark, sf_dir).listings().select(LISTING_ID, *OUTLIER_COLUMNS)
    return winsorize(
        numeric_df, distributions.exact_bounds(numeric_df, OUTLIER_COLUMNS)
    )


def approx_winsorize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clip price, mileage and engine size to their approximate 1st and 99th percentiles."""
    numeric_df = Tables(spark, sf_dir).listings().select(LISTING_ID, *OUTLIER_COLUMNS)
    return winsorize(
        numeric_df, distributions.approximate_bounds(numeric_df, OUTLIER_COLUMNS)
    )


def clipping_effect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return summary statistics after clipping, along with the number of clipped values."""
    return distributions.describe_clipped(
        Tables(spark, sf_dir).listings(), OUTLIER_COLUMNS
    )


def drop_rare_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the standardized listings whose brand/model pair occurs more than three times."""
    return filter_listings(
        Tables(spark, sf_dir).listings(), new_work_folder(spark, "filtering")
    )


def training_set_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the training set partitioned by split and return it."""
    return build_training_set(
        Tables(spark, sf_dir).listings(), new_work_folder(spark, "training-set")
    )


def split_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row count and percentage of each split in both training tables."""
    tables = Tables(spark, sf_dir)
    return _union_labeled_tables(
        splitting.compute_split_shares(build_listing_training_set(tables.listings())),
        splitting.compute_split_shares(build_ad_training_set(tables.ads())),
    )


def split_exact_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Randomly assign the filtered listings to splits of exactly 70, 15 and 15 percent."""
    ids_df = checkpoint(
        build_listing_training_set(Tables(spark, sf_dir).listings()).select(LISTING_ID)
    )
    return splitting.with_exact_split(ids_df, LISTING_ID)


def kfold_assign(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Randomly assign the train split to equal-sized folds for 4-fold and 5-fold cross-validation."""
    train_df = splitting.filter_splits(
        build_listing_training_set(Tables(spark, sf_dir).listings()), splitting.TRAIN
    )
    return splitting.with_folds(
        checkpoint(train_df.select(LISTING_ID)),
        LISTING_ID,
        {"fold_of_4": 4, "fold_of_5": 5},
    )


def feature_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the features of both training tables with missing-value counts and categorical and constant flags."""
    tables = Tables(spark, sf_dir)
    return _union_labeled_tables(
        describe_features(tables.listings(), LISTING_ID, LISTING_PRICE),
        describe_features(tables.ads(), AD_ID, AD_PRICE),
    )


def encode_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ordinal-encode the filtered listings' categorical features, with alphabetical codes fitted on the train split."""
    features_df = checkpoint(
        _load_training_text_columns(spark, sf_dir).drop(LISTING_PRICE)
    )
    return encoding.with_category_codes(features_df, TEXT_COLUMNS).drop(*TEXT_COLUMNS)


def encode_ordered_target(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Target-encode the filtered listings' categorical features, excluding each row's own price to avoid leakage."""
    encoded_df = encoding.with_ordered_target_encoding(
        _load_training_text_columns(spark, sf_dir),
        LISTING_ID,
        TEXT_COLUMNS,
        LISTING_PRICE,
    )
    return encoded_df.drop(*TEXT_COLUMNS, LISTING_PRICE)


def _load_training_text_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    return (
        Tables(spark, sf_dir)
        .kept_listings()
        .select(LISTING_ID, "split", *TEXT_COLUMNS, LISTING_PRICE)
    )


def _union_labeled_tables(listings_df: DataFrame, ads_df: DataFrame) -> DataFrame:
    labeled_df = listings_df.select(F.lit("car_listings").alias("table_name"), "*")
    return labeled_df.union(ads_df.select(F.lit("numeric_ads"), "*"))
