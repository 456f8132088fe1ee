"""Data profiling reports for the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from pricegrove.operators import distributions, pairs, profiling
from pricegrove.operators.cleaning import standardize
from pricegrove.schema import (
    AD_ID,
    LISTING_ID,
    LISTING_PRICE,
    NUMERIC_COLUMNS,
    OUTLIER_COLUMNS,
    TEXT_COLUMNS,
    VEHICLE_COLUMNS,
)
from pricegrove.sources.tables import Tables


def preview_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first five listings and the table's total row count."""
    return profiling.preview(Tables(spark, sf_dir).listings(), LISTING_ID)


def missing_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the missing values in each listing column before any cleaning."""
    return profiling.count_missing(
        Tables(spark, sf_dir).listings(), [*VEHICLE_COLUMNS, LISTING_PRICE]
    )


def distinct_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the distinct values in each text column before and after standardization."""
    return profiling.count_categories(
        _load_spelling_counts(spark, sf_dir), TEXT_COLUMNS
    )


def distinct_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the categories of each text column in order of first appearance."""
    return profiling.categories_by_appearance(
        _load_spelling_counts(spark, sf_dir), LISTING_ID
    )


def spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the raw spelling variants that map to each category and report the most frequent one."""
    return profiling.folded_spellings(_load_spelling_counts(spark, sf_dir))


def approx_distinct_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct model and vehicle counts per brand, for sizing encodings and choice lists."""
    listings = standardize(Tables(spark, sf_dir).listings())
    columns_by_alias = {
        "model_estimate": ["model"],
        "vehicle_estimate": VEHICLE_COLUMNS,
    }
    return profiling.estimate_distinct(listings, "brand", columns_by_alias)


def describe_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return summary statistics for raw price, mileage and engine size."""
    return distributions.describe_columns(
        Tables(spark, sf_dir).listings(), OUTLIER_COLUMNS
    )


def quantile_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each numeric column's percentile bounds, as used for outlier warnings and clipping."""
    return distributions.compute_percentile_bounds(
        Tables(spark, sf_dir).listings(), [*NUMERIC_COLUMNS, LISTING_PRICE]
    )


def approx_quantile_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return approximate profiling percentiles for each numeric column, within a relative rank error of 0.001."""
    return distributions.approximate_percentiles(
        Tables(spark, sf_dir).listings(), [*NUMERIC_COLUMNS, LISTING_PRICE]
    )


def profile_numeric_ads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return missing counts, distinct counts and summary statistics for each column of the numeric ads."""
    ads = Tables(spark, sf_dir).ads().drop(AD_ID)
    return distributions.profile_numeric_columns(ads, ads.columns)


def pair_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the listings per standardized brand/model pair."""
    return pairs.count_pairs(Tables(spark, sf_dir).listings())


def rare_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the pairs with fewer than ten listings, ranked by ascending listing count."""
    return pairs.list_rare_pairs(pair_counts(spark, sf_dir))


def rare_count_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the pairs at each listing frequency from one to nine."""
    return pairs.compute_rare_pair_distribution(pair_counts(spark, sf_dir))


def rare_threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows and pairs retained at each rare-pair threshold."""
    return pairs.sweep_cutoffs(pair_counts(spark, sf_dir))


def table_shape(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the listing table's row, column and pair counts before and after dropping rare pairs."""
    listings = Tables(spark, sf_dir).listings()
    return pairs.summarize_pair_filtering(
        pairs.count_pairs(listings), len(listings.columns)
    )


def _load_spelling_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profiling.count_spellings(
        Tables(spark, sf_dir).listings(), LISTING_ID, TEXT_COLUMNS
    )
