"""Calibration of price intervals to a target coverage using split conformal prediction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegrove.operators.joins import skew_aware_join
from pricegrove.operators.ranking import with_running_totals
from pricegrove.operators.splitting import TEST, VALIDATION, filter_splits
from pricegrove.operators.staging import checkpoint


def calibrate_prediction_intervals(
    scored_df: DataFrame,
    target_col: str,
    group_col: str,
    coverage_pct: int = 90,
    fixed_width: float = 0.1,
) -> DataFrame:
    """Calibrate each group's ``half_width`` on the validation split and count the test prices it covers.

    The nonconformity score (``miss``) is the absolute error divided by the prediction, which must be positive. Given
    n validation scores, a group's half-width is the score at rank ``ceil(coverage_pct * (n + 1) / 100)``. A group too
    small to have that rank is flagged ``pooled`` and falls back to the half-width computed over all groups.
    ``fixed_covered`` counts the test prices within ``fixed_width``.
    """
    score = F.col("miss")
    is_test = F.col("split") == TEST
    holdout_df = filter_splits(scored_df, VALIDATION, TEST).where("predicted > 0")
    relative_error = F.abs(F.col(target_col) - F.col("predicted")) / F.col("predicted")
    errors_df = checkpoint(
        holdout_df.select(group_col, "split", relative_error.alias("miss"))
    )

    def compute_half_widths(*group_cols: str) -> DataFrame:
        counts_df = (
            filter_splits(errors_df, VALIDATION).groupBy(*group_cols, "miss").count()
        )
        rank = F.expr(f"({coverage_pct} * (n_total + 1) + 99) div 100")
        ranked_df = with_running_totals(
            counts_df, group_cols, ["miss"], {"n": F.col("count")}
        )
        quantile_df = ranked_df.where(
            (rank - F.col("n_before")).between(1, F.col("count"))
        )
        return quantile_df.select(*group_cols, score.alias("own"))

    half_width = F.coalesce(
        "own", F.lit(compute_half_widths().agg(F.max("own")).first()[0])
    )
    return (
        skew_aware_join(errors_df, compute_half_widths(group_col), [group_col])
        .groupBy(group_col)
        .agg(
            F.count_if(~is_test).alias("validation_count"),
            F.count_if(is_test).alias("test_count"),
            F.max("own").isNull().alias("pooled"),
            F.max(half_width).alias("half_width"),
            F.count_if(is_test & (score <= fixed_width)).alias("fixed_covered"),
            F.count_if(is_test & (score <= half_width)).alias("calibrated_covered"),
        )
    )
