"""Error analysis of scored DataFrames, which have a ``predicted`` column alongside the actual price."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricegrove.functions.money import price_range_columns
from pricegrove.functions.numbers import round_half_even
from pricegrove.operators.distributions import percentile, rank_values, count_rows_where
from pricegrove.operators.splitting import TRAIN

# Relative error thresholds in percent: a prediction is close at or below the first, and extreme above the second.
CLOSE_ERROR_PCT, EXTREME_ERROR_PCT = 10, 20


def with_errors(scored_df: DataFrame, actual_col: str) -> DataFrame:
    """Add ``abs_error`` and ``rel_error_pct``.

    The relative error has the same sign as the price. For a zero price it is infinite, or null if the
    prediction is also zero.
    """
    price = F.col(actual_col)
    abs_error = F.abs(price - F.col("predicted"))
    rel_error_pct = F.when(price != 0, abs_error / price * 100).when(
        abs_error > 0, math.inf
    )
    return scored_df.withColumns(
        {"abs_error": abs_error, "rel_error_pct": rel_error_pct}
    )


def is_extreme_error(threshold_pct: float = EXTREME_ERROR_PCT) -> Column:
    """Return whether a row's unrounded relative error is strictly above the threshold."""
    return F.col("rel_error_pct") > threshold_pct


def compute_regression_metrics(
    scored_df: DataFrame, actual_col: str, group_cols: Sequence[str] = ("split",)
) -> DataFrame:
    """Compute R-squared, MSE, RMSE, MAE and normalized MSE and MAE per group. Division by zero yields null."""
    error = F.col(actual_col) - F.col("predicted")
    mse = F.avg(error * error)
    mae = F.avg(F.abs(error))
    nmse = F.try_divide(mse, F.var_pop(actual_col))
    return scored_df.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        (1 - nmse).alias("r2"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        mae.alias("mae"),
        nmse.alias("nmse"),
        F.try_divide(mae, F.avg(actual_col)).alias("nmae"),
    )


def build_evaluation_table(scored_df: DataFrame, actual_col: str) -> DataFrame:
    """Format the metrics for display, with one row per split and its capitalized name in ``dataset``."""
    return compute_regression_metrics(scored_df, actual_col).select(
        F.initcap("split").alias("dataset"),
        "r2",
        "mae",
        "rmse",
        F.col("row_count").alias("sample_count"),
    )


def summarize_errors(errors_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the row count, MAE, RMSE and extreme error count per group. Also supports streaming DataFrames."""
    return errors_df.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        F.avg("abs_error").alias("mae"),
        F.sqrt(F.avg(F.col("abs_error") ** 2)).alias("rmse"),
        F.count_if(is_extreme_error()).alias("extreme_count"),
    )


def extreme_rates(errors_df: DataFrame) -> DataFrame:
    """Return the count of extreme errors per split, and their percentage rounded to two decimals."""
    counts_df = summarize_errors(errors_df, ["split"]).select(
        "split", "row_count", "extreme_count"
    )
    return counts_df.withColumn(
        "extreme_pct",
        round_half_even(100 * F.col("extreme_count") / F.col("row_count"), 2),
    )


def get_top_errors(errors_df: DataFrame, key_col: str, limit: int = 10) -> DataFrame:
    """Return the largest extreme errors in each split, with their ``error_rank``.

    Spark applies the limit within each input partition, so only ``limit`` rows per split are shuffled from each.
    """
    window = Window.partitionBy("split").orderBy(F.desc("rel_error_pct"), key_col)
    ranked_df = errors_df.where(is_extreme_error()).withColumn(
        "error_rank", F.row_number().over(window)
    )
    return ranked_df.where(F.col("error_rank") <= limit)


def count_error_bands(errors_df: DataFrame, actual_col: str) -> DataFrame:
    """Count predictions per split and error band: within 10%, within 20% or outside. Non-positive prices are outside."""
    rel_error_pct = F.when(F.col(actual_col) > 0, F.col("rel_error_pct"))
    band = (
        F.when(rel_error_pct <= CLOSE_ERROR_PCT, f"within_{CLOSE_ERROR_PCT}")
        .when(rel_error_pct <= EXTREME_ERROR_PCT, f"within_{EXTREME_ERROR_PCT}")
        .otherwise("outside")
    )
    counts_df = errors_df.groupBy("split", band.alias("band")).agg(
        F.count("*").alias("row_count")
    )
    split_size = F.sum("row_count").over(Window.partitionBy("split"))
    return counts_df.withColumn("share_pct", 100 * F.col("row_count") / split_size)


def build_parity_grid(
    scored_df: DataFrame, actual_col: str, bin_width: float = 1.0
) -> DataFrame:
    """Build a 2D histogram of actual versus predicted values for each split, using square bins."""
    return scored_df.groupBy(
        "split",
        F.floor(F.col(actual_col) / bin_width).alias("actual_bin"),
        F.floor(F.col("predicted") / bin_width).alias("predicted_bin"),
    ).agg(F.count("*").alias("row_count"))


def compute_axis_range(
    df: DataFrame, columns: Sequence[str], headroom: float = 0.0
) -> DataFrame:
    """Return a single row with the axis range that covers all values in the given columns."""
    return df.agg(
        F.array_min(F.array(*map(F.min, columns))).alias("low_value"),
        (F.array_max(F.array(*map(F.max, columns))) + headroom).alias("high_value"),
    )


def summarize_holdout_errors(
    errors_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return each group's training row count and the mean and exact median absolute error of its holdout rows."""
    is_holdout = F.col("split") != TRAIN
    counts_df = errors_df.groupBy(
        *group_cols, F.when(is_holdout, F.col("abs_error")).alias("value")
    ).agg(
        F.count("*").alias("weight"),
        F.count_if(is_holdout & is_extreme_error()).alias("extreme"),
    )
    return (
        rank_values(counts_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            count_rows_where(F.col("value").isNull()).alias("train_count"),
            F.max("values_total").alias("heldout_count"),
            F.max(F.try_divide("mass_total", "values_total")).alias("mae"),
            percentile(50).alias("median_abs_error"),
            F.sum("extreme").alias("extreme_count"),
        )
    )


def compare_predictions(
    scored_df: DataFrame,
    actual_col: str,
    first_col: str,
    second_col: str,
    group_col: str,
) -> DataFrame:
    """Compare two prediction columns per group: their MAEs, the first one's win count and their mean absolute difference."""
    first_error, second_error = (
        F.abs(F.col(actual_col) - F.col(name)) for name in (first_col, second_col)
    )
    return scored_df.groupBy(group_col).agg(
        F.count("*").alias("row_count"),
        F.avg(first_error).alias(f"{first_col}_mae"),
        F.avg(second_error).alias(f"{second_col}_mae"),
        F.count_if(first_error < second_error).alias(f"{first_col}_wins"),
        F.avg(F.abs(F.col(first_col) - F.col(second_col))).alias("mean_abs_change"),
    )


def find_mispriced_listings(scored_df: DataFrame, actual_col: str) -> DataFrame:
    """Return listings priced ``below`` or ``above`` the predicted range. Price and prediction must both be positive."""
    price = F.col(actual_col)
    verdict = F.when(price < F.col("low_price"), "below").when(
        price > F.col("high_price"), "above"
    )
    return (
        scored_df.where((price > 0) & (F.col("predicted") > 0))
        .withColumns(price_range_columns(F.col("predicted")))
        .withColumn("verdict", verdict)
        .where(F.col("verdict").isNotNull())
    )
