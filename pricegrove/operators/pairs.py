"""Count listings per brand/model pair and filter out pairs that are too rare to train on."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricegrove.operators.cleaning import standardize
from pricegrove.operators.joins import skew_aware_join
from pricegrove.operators.ranking import with_row_numbers
from pricegrove.schema import PAIR_COLUMNS

# Pairs with fewer than RARE_PAIR_THRESHOLD listings are reported as rare;
# those with at most MAX_COUNT_TO_DROP are excluded from training.
RARE_PAIR_THRESHOLD = 10
MAX_COUNT_TO_DROP = 3


def count_pairs(listings_df: DataFrame) -> DataFrame:
    """Return the ``listing_count`` of each standardised pair.

    Raw values are aggregated first, so each is standardised once rather than once per listing.
    """
    raw_counts_df = listings_df.groupBy(*PAIR_COLUMNS).count()
    return (
        standardize(raw_counts_df)
        .groupBy(*PAIR_COLUMNS)
        .agg(F.sum("count").alias("listing_count"))
    )


def filter_common_pairs(
    counts_df: DataFrame, max_count_to_drop: int = MAX_COUNT_TO_DROP
) -> DataFrame:
    """Return the pairs with enough listings for training."""
    return counts_df.where(F.col("listing_count") > max_count_to_drop).select(
        *PAIR_COLUMNS
    )


def drop_rare_pairs(
    listings_df: DataFrame,
    counts_df: DataFrame,
    max_count_to_drop: int = MAX_COUNT_TO_DROP,
) -> DataFrame:
    """Standardise listings and drop those whose pair count is at most ``max_count_to_drop``."""
    # A semi join would be pushed below the projection and standardise brand and model twice.
    common_pairs_df = counts_df.where(
        F.col("listing_count") > max_count_to_drop
    ).withColumnRenamed("listing_count", "_listed")
    return skew_aware_join(
        standardize(listings_df),
        common_pairs_df,
        PAIR_COLUMNS,
        "inner",
        fact_count="_listed",
    ).select(*listings_df.columns)


def summarize_pair_filtering(
    counts_df: DataFrame, column_count: int, max_count_to_drop: int = MAX_COUNT_TO_DROP
) -> DataFrame:
    """Return the row, column and pair counts before and after dropping rare pairs, one row per ``stage``."""
    stage_stats = [
        F.struct(
            F.lit(stage).alias("stage"),
            _count_rows_above(cutoff).alias("row_count"),
            F.lit(column_count).alias("column_count"),
            _count_pairs_above(cutoff).alias("pair_count"),
        )
        for stage, cutoff in (("before", 0), ("after", max_count_to_drop))
    ]
    return counts_df.agg(F.array(*stage_stats).alias("stages")).select(
        F.inline("stages")
    )


def list_rare_pairs(
    counts_df: DataFrame,
    rare_threshold: int = RARE_PAIR_THRESHOLD,
    max_count_to_drop: int = MAX_COUNT_TO_DROP,
) -> DataFrame:
    """Rank the rare pairs by ascending listing count and flag those dropped from training."""
    rare_pairs_df = counts_df.where(F.col("listing_count") < rare_threshold)
    ranked_df = with_row_numbers(
        rare_pairs_df, [], ["listing_count", *PAIR_COLUMNS], "sort_no"
    )
    return ranked_df.withColumn("dropped", F.col("listing_count") <= max_count_to_drop)


def compute_rare_pair_distribution(
    counts_df: DataFrame, rare_threshold: int = RARE_PAIR_THRESHOLD
) -> DataFrame:
    """Return the number of pairs at each listing count below ``rare_threshold``."""
    rare_pairs_df = counts_df.where(F.col("listing_count") < rare_threshold)
    return (
        rare_pairs_df.groupBy("listing_count")
        .agg(F.count("*").alias("pair_count"))
        .orderBy("listing_count")
    )


def sweep_cutoffs(
    counts_df: DataFrame, rare_threshold: int = RARE_PAIR_THRESHOLD
) -> DataFrame:
    """Count the pairs and listings that would remain at each cutoff below ``rare_threshold``."""
    baseline_counts = _count_pairs_above(0).alias("pairs_before"), _count_rows_above(
        0
    ).alias("rows_before")
    cutoff_stats = [
        F.struct(
            F.lit(cutoff).alias("cutoff"),
            *baseline_counts,
            _count_pairs_above(cutoff).alias("pairs_after"),
            _count_rows_above(cutoff).alias("rows_after"),
        )
        for cutoff in range(rare_threshold)
    ]
    return counts_df.agg(F.array(*cutoff_stats).alias("outcomes")).select(
        F.inline("outcomes")
    )


def merge_pair_counts(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    max_count_to_drop: int = MAX_COUNT_TO_DROP,
) -> DataFrame:
    """Add incoming pair counts to the existing ones and flag the pairs that become eligible for training."""
    old_count = F.coalesce("old_count", F.lit(0))
    added_count = F.coalesce("added_count", F.lit(0))
    return (
        existing_df.select(*PAIR_COLUMNS, F.col("listing_count").alias("old_count"))
        .join(
            incoming_df.select(
                *PAIR_COLUMNS, F.col("listing_count").alias("added_count")
            ),
            list(PAIR_COLUMNS),
            "full",
        )
        .select(
            *PAIR_COLUMNS,
            old_count.alias("old_count"),
            added_count.alias("added_count"),
            (old_count + added_count).alias("listing_count"),
            (
                (old_count <= max_count_to_drop)
                & (old_count + added_count > max_count_to_drop)
            ).alias("newly_trainable"),
        )
    )


def find_untrained_requested_pairs(
    requests_df: DataFrame,
    counts_df: DataFrame,
    max_count_to_drop: int = MAX_COUNT_TO_DROP,
) -> DataFrame:
    """Return the pairs that appear in prepared requests but not in the training data."""
    request_counts_df = requests_df.groupBy(*PAIR_COLUMNS).agg(
        F.count("*").alias("request_count"),
        F.max("requested_at").cast("date").alias("last_day"),
    )
    listing_count = F.coalesce("listing_count", F.lit(0))
    return (
        request_counts_df.join(counts_df, list(PAIR_COLUMNS), "left")
        .where(listing_count <= max_count_to_drop)
        .select(
            *PAIR_COLUMNS,
            F.when(listing_count == 0, "unknown")
            .otherwise("rare")
            .alias("pair_status"),
            listing_count.alias("listing_count"),
            "request_count",
            "last_day",
        )
    )


def _count_pairs_above(cutoff: int) -> Column:
    return F.count_if(F.col("listing_count") > cutoff)


def _count_rows_above(cutoff: int) -> Column:
    return F.coalesce(
        F.sum(F.when(F.col("listing_count") > cutoff, F.col("listing_count"))), F.lit(0)
    )
