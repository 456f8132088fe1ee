"""Feature drift between the vehicles in user requests and the model's training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegrove.operators.ranking import with_running_totals
from pricegrove.operators.staging import checkpoint


def compute_feature_drift(
    recent_df: DataFrame,
    baseline_df: DataFrame,
    period_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Return ``row_count``, ``missing_count`` and an exact ``distance`` per period and ``feature`` of the recent data.

    The distance compares the period's non-null values with the baseline's: the Kolmogorov-Smirnov statistic for numeric
    features and the total variation distance for categorical ones. It ranges from 0 to 1, and is null if either side
    has no values. Each input is reduced to value counts in one scan, and the baseline is not replicated per period.
    """
    recent_counts = _count_feature_values(
        recent_df, numeric_cols, categorical_cols, period_col
    )
    baseline_counts = _count_feature_values(
        baseline_df, numeric_cols, categorical_cols
    ).where("number IS NOT NULL OR text IS NOT NULL")
    non_null_total = F.sum(
        F.when(F.expr("number IS NOT NULL OR text IS NOT NULL"), F.col("n")).otherwise(
            0
        )
    )
    totals_df = checkpoint(
        recent_counts.groupBy(period_col, "feature")
        .agg(F.sum("n").alias("row_count"), non_null_total.alias("present"))
        .join(
            baseline_counts.groupBy("feature").agg(F.sum("n").alias("known")),
            "feature",
            "left",
        )
    )

    # Total variation distance is 1 minus the overlap of the distributions, so only shared categories are needed.
    shared_counts = recent_counts.join(
        baseline_counts.select("feature", "text", F.col("n").alias("m")),
        ["feature", "text"],
    )
    overlaps = shared_counts.join(totals_df, [period_col, "feature"]).groupBy(
        period_col, "feature"
    )
    categorical_drift_df = overlaps.agg(
        F.expr("greatest(1 - sum(least(n / present, m / known)), 0D) AS distance")
    )

    # The largest difference between the two empirical CDFs occurs at, or just below, one of the recent values.
    numeric_counts = recent_counts.where("number IS NOT NULL")
    cdf_points_df = baseline_counts.where("number IS NOT NULL").unionByName(
        numeric_counts.drop(period_col).withColumn("n", F.lit(0))
    )
    cdf_points_df = cdf_points_df.groupBy("feature", "number").agg(
        F.sum("n").alias("m")
    )
    cdf_df = with_running_totals(
        numeric_counts, [period_col, "feature"], ["number"], {"n": F.col("n")}
    ).join(
        with_running_totals(cdf_points_df, ["feature"], ["number"], {"m": F.col("m")}),
        ["feature", "number"],
    )
    diff_below = F.expr("abs(n_before / n_total - try_divide(m_before, m_total))")
    diff_at = F.expr(
        "abs((n_before + n) / n_total - try_divide(m_before + m, m_total))"
    )
    numeric_drift_df = cdf_df.groupBy(period_col, "feature").agg(
        F.max(F.greatest(diff_below, diff_at)).alias("distance")
    )

    return totals_df.join(
        categorical_drift_df.union(numeric_drift_df), [period_col, "feature"], "left"
    ).select(
        period_col,
        "feature",
        "row_count",
        F.expr("row_count - present AS missing_count"),
        F.expr(
            "if(present > 0 AND known > 0, coalesce(distance, 1D), NULL) AS distance"
        ),
    )


def _count_feature_values(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    *group_cols: str
) -> DataFrame:
    feature_structs = (
        F.struct(
            F.lit(name).alias("feature"),
            (F.col(name) if name in numeric_cols else F.lit(None))
            .cast("double")
            .alias("number"),
            (F.col(name) if name in categorical_cols else F.lit(None))
            .cast("string")
            .alias("text"),
        )
        for name in (*numeric_cols, *categorical_cols)
    )
    unpivoted_df = df.select(*group_cols, F.inline(F.array(*feature_structs)))
    return checkpoint(
        unpivoted_df.groupBy(unpivoted_df.columns).agg(F.count("*").alias("n"))
    )
