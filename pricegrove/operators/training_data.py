"""Build the datasets used to train and evaluate models."""

from pyspark.sql import DataFrame

from pricegrove.operators.cleaning import replace_nan_with_null
from pricegrove.operators.features import labelled
from pricegrove.operators.pairs import count_pairs, drop_rare_pairs
from pricegrove.operators.splitting import with_split
from pricegrove.schema import AD_ID, AD_PRICE, LISTING_ID, LISTING_PRICE


def build_listing_training_set(
    listings_df: DataFrame, counts_df: DataFrame | None = None
) -> DataFrame:
    """Return standardised, priced listings of common pairs, with a ``split`` column.

    Unless ``counts_df`` is given, pairs are counted over all listings, including unpriced ones.
    Numeric values are neither clipped nor imputed.
    """
    filtered_df = drop_rare_pairs(
        listings_df, count_pairs(listings_df) if counts_df is None else counts_df
    )
    return with_split(labelled(filtered_df, LISTING_PRICE), LISTING_ID)


def build_ad_training_set(ads_df: DataFrame) -> DataFrame:
    """Return priced numeric ads with a ``split`` column. Ads with missing features are retained."""
    return with_split(replace_nan_with_null(labelled(ads_df, AD_PRICE)), AD_ID)
