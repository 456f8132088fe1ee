"""Exact and approximate percentiles, and the summary statistics built on them.

Spark's exact ``percentile`` collects every distinct value of a group in one buffer. Here a quantile sketch
brackets each percentile, and only the values inside the brackets are counted and ranked using running totals.
"""

from collections.abc import Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricegrove.functions.numbers import clip, nan_to_null
from pricegrove.operators.ranking import with_running_totals
from pricegrove.operators.staging import checkpoint

BOUND_PERCENTILES = (1, 99)
SUMMARY_PERCENTILES = (1, 5, 50, 95, 99)

# The sketch's relative rank error is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 5000


class Bounds(NamedTuple):
    """Lower and upper bounds of a column; both are None if it has no non-null values."""

    low: float | None
    high: float | None


def value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count (``weight``) per ``column_name`` and ``value``. Missing values are counted under null."""
    counts_df = (
        rows.select(*(F.col(name).cast("double") for name in columns))
        .unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", nan_to_null(F.col("value")).alias("value"))
        .agg(F.count("*").alias("weight"))
    )
    # A zero-weight placeholder row keeps each column in the reports even when the input is empty.
    placeholders_df = rows.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))), F.lit(None).cast("double"), F.lit(0)
    )
    return counts_df.union(placeholders_df)


def compress_value_counts(
    rows: DataFrame, columns: Sequence[str], percents: Sequence[float]
) -> DataFrame:
    """Return value counts that preserve the requested percentiles, keeping about 0.1% of the values for each.

    Values outside all brackets are clamped to an adjacent bracket boundary, which preserves the ranks inside the
    brackets. The input is scanned twice.
    """
    values = {name: nan_to_null(F.col(name).cast("double")) for name in columns}
    # With few values, a single row exceeds the sketch's error, so wider brackets are computed as a fallback.
    margins = [2.5 / _SKETCH_ACCURACY, 0.01, 1.0]
    quantiles = [
        min(max(p / 100 + sign * margin, 0.0), 1.0)
        for margin in margins
        for p in percents
        for sign in (-1, 1)
    ]
    sketches = (
        F.struct(F.count(x), F.percentile_approx(x, quantiles, _SKETCH_ACCURACY))
        for x in values.values()
    )
    for name, (count, estimates) in zip(columns, rows.agg(*sketches).first()):
        if count:
            margin_idx = sum(
                margin < 1 / _SKETCH_ACCURACY + 3 / count for margin in margins[:-1]
            )
            brackets = sorted(
                list(batched(estimates, 2))[margin_idx * len(percents) :][
                    : len(percents)
                ]
            )
            clamped = (
                F.when(values[name] >= low, F.least(values[name], F.lit(high)))
                for low, high in brackets
            )
            values[name] = F.when(
                values[name].isNotNull(), F.greatest(F.lit(brackets[0][0]), *clamped)
            )
    return value_counts(rows.withColumns(values), columns)


def rank_values(
    counts_df: DataFrame, group_cols: Sequence[str] = ("column_name",)
) -> DataFrame:
    """Add the running totals that ``percentile`` and ``summary_statistics`` need to value counts."""
    non_null_weight = F.when(F.col("value").isNotNull(), F.col("weight")).otherwise(0)
    weighted_value = F.coalesce(F.col("value") * F.col("weight"), F.lit(0.0))
    return with_running_totals(
        counts_df,
        group_cols,
        ["value"],
        {"values": non_null_weight, "mass": weighted_value},
    )


def percentile(percent: float) -> Column:
    """Return an aggregate over ranked values for the exact, linearly interpolated percentile.

    Dividing last avoids rounding errors at integer positions, so a bound can equal a stored value exactly.
    """
    position = f"({float(percent)}D * (values_total - 1) / 100)"
    lower = f"max(if(values_before <= floor({position}), value, null))"
    upper = f"max(if(values_before <= ceil({position}), value, null))"
    return F.expr(f"{lower} + ({upper} - {lower}) * max({position} % 1)")


def percentile_columns(percents: Sequence[int]) -> list[Column]:
    """Return percentile aggregates aliased as ``p01``, ``p50`` and so on."""
    return [percentile(percent).alias(f"p{percent:02d}") for percent in percents]


def summary_statistics(percents: Sequence[int] = SUMMARY_PERCENTILES) -> list[Column]:
    """Return aggregates over ranked values for the mean, sample standard deviation, min, percentiles and max."""
    mean = F.try_divide("mass_total", "values_total")
    sum_of_squares = F.sum(F.col("weight") * (F.col("value") - mean) ** 2)
    return [
        F.max(mean).alias("mean_value"),
        F.sqrt(F.try_divide(sum_of_squares, F.max("values_total") - 1)).alias(
            "std_value"
        ),
        F.min("value").alias("min_value"),
        *percentile_columns(percents),
        F.max("value").alias("max_value"),
    ]


def non_null_count() -> Column:
    """Return an aggregate over ranked values that counts the non-null rows."""
    return F.max("values_total").alias("value_count")


def count_rows_where(condition: Column) -> Column:
    """Return an aggregate over value counts that counts the rows matching ``condition``."""
    return F.sum(F.when(condition, F.col("weight")).otherwise(0))


def describe_columns(
    rows: DataFrame,
    columns: Sequence[str],
    percents: Sequence[int] = SUMMARY_PERCENTILES,
) -> DataFrame:
    """Return one row per column with its non-null count and summary statistics."""
    by_column = rank_values(
        compress_value_counts(rows, columns, [*percents, 50])
    ).groupBy("column_name")
    percentiles_df = by_column.agg(non_null_count(), *percentile_columns(percents))
    medians = dict(by_column.agg(percentile(50)).collect())

    def build_stats(name: str) -> Column:
        value = nan_to_null(F.col(name).cast("double"))
        # Center on the median to avoid losing precision when values are large relative to their spread.
        stddev = F.stddev_samp(value - (medians[name] or 0.0)).alias("std_value")
        min_max = F.min(value).alias("min_value"), F.max(value).alias("max_value")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.avg(value).alias("mean_value"),
            stddev,
            *min_max,
        )

    stats_df = rows.agg(F.array(*map(build_stats, columns)).alias("figures")).select(
        F.inline("figures")
    )
    output_cols = (
        "column_name",
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        *percentiles_df.columns[2:],
        "max_value",
    )
    return percentiles_df.join(stats_df, "column_name").select(*output_cols)


def profile_numeric_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its row count, missing count, exact distinct count and summary statistics."""
    ranked_df = rank_values(value_counts(rows, columns))
    return ranked_df.groupBy("column_name").agg(
        F.sum("weight").alias("row_count"),
        count_rows_where(F.col("value").isNull()).alias("missing_count"),
        F.count("value").alias("distinct_count"),
        *summary_statistics(),
    )


def compute_percentile_bounds(
    rows: DataFrame,
    columns: Sequence[str],
    percents: Sequence[float] = BOUND_PERCENTILES,
) -> DataFrame:
    """Return one row per column with its exact lower and upper percentile bounds."""
    return _compute_bounds_from_counts(
        compress_value_counts(rows, columns, percents), percents
    )


def exact_bounds(
    rows: DataFrame,
    columns: Sequence[str],
    percents: Sequence[float] = BOUND_PERCENTILES,
) -> dict[str, Bounds]:
    """Collect each column's exact percentile bounds for use as literals in later expressions."""
    return (
        _collect_bounds(compute_percentile_bounds(rows, columns, percents))
        if columns
        else {}
    )


def approximate_percentiles(
    rows: DataFrame,
    columns: Sequence[str],
    percents: Sequence[float] = SUMMARY_PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Return an ``estimate`` per column and ``pct``, computed in a single scan using mergeable sketches.

    An estimate's rank is off by at most ``rank_error`` times ``value_count``.
    """
    quantiles = F.lit([percent / 100 for percent in percents])
    accuracy = round(2 / rank_error)

    def build_sketch(name: str) -> Column:
        value = nan_to_null(F.col(name).cast("double"))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("value_count"),
            F.percentile_approx(value, quantiles, accuracy).alias("estimates"),
        )

    return (
        rows.agg(F.array(*map(build_sketch, columns)).alias("sketches"))
        .select(F.inline("sketches"))
        .select("*", F.posexplode(F.lit(list(percents))).alias("place", "pct"))
        .select(
            "column_name",
            "pct",
            "value_count",
            F.get("estimates", "place").alias("estimate"),
        )
    )


def approximate_bounds(
    rows: DataFrame,
    columns: Sequence[str],
    percents: Sequence[float] = BOUND_PERCENTILES,
    rank_error: float = 0.001,
) -> dict[str, Bounds]:
    """Approximate ``exact_bounds`` to within ``rank_error``, without shuffling any values."""
    by_column = approximate_percentiles(rows, columns, percents, rank_error).groupBy(
        "column_name"
    )
    return _collect_bounds(
        by_column.agg(
            F.min("estimate").alias("low_bound"), F.max("estimate").alias("high_bound")
        )
    )


def describe_clipped(
    rows: DataFrame, columns: Sequence[str], percents: Sequence[int] = BOUND_PERCENTILES
) -> DataFrame:
    """Describe columns as they would be after clipping, and count the values that would change.

    Both the bounds and the result are derived from the value counts, so the input is scanned once.
    """
    counts_df = checkpoint(value_counts(rows, columns))
    value = F.col("value")
    clipped = F.coalesce(
        *(
            F.when(F.col("column_name") == name, clip(value, *bounds))
            for name, bounds in _collect_bounds(
                _compute_bounds_from_counts(counts_df, percents)
            ).items()
        )
    )
    clipped_counts_df = (
        counts_df.select(
            "column_name", "weight", value.alias("raw"), clipped.alias("value")
        )
        .groupBy("column_name", "value")
        .agg(
            F.sum("weight").alias("weight"),
            count_rows_where(F.col("raw") < value).alias("raised"),
            count_rows_where(F.col("raw") > value).alias("lowered"),
        )
    )
    low, high = percents
    return (
        rank_values(clipped_counts_df)
        .groupBy("column_name")
        .agg(
            non_null_count(),
            F.sum("raised").alias("raised_count"),
            F.sum("lowered").alias("lowered_count"),
            *summary_statistics((low, 50, high)),
        )
    )


def _compute_bounds_from_counts(
    counts_df: DataFrame, percents: Sequence[float]
) -> DataFrame:
    low, high = percents
    by_column = rank_values(counts_df).groupBy("column_name")
    return by_column.agg(
        non_null_count(),
        percentile(low).alias("low_bound"),
        percentile(high).alias("high_bound"),
    )


def _collect_bounds(bounds_df: DataFrame) -> dict[str, Bounds]:
    return {
        row.column_name: Bounds(row.low_bound, row.high_bound)
        for row in bounds_df.collect()
    }
