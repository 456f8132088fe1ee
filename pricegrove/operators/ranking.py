"""Running totals and row numbers within groups that may be too large for one task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricegrove.operators.staging import checkpoint, checkpoint_with_stats
from pricegrove.session import SLICE_ROWS

# Nominal row size. Wider rows, such as those with free text, count as several rows toward SLICE_ROWS.
_ROW_BYTES = 256


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    measures: dict[str, Column],
) -> DataFrame:
    """Add ``<name>_before`` and ``<name>_total``: each measure's sum over a group's preceding rows and all its rows.

    ``order_cols`` must be unique within a group, and neither the group columns nor the measures may be null.
    Input larger than ``SLICE_ROWS`` is range-partitioned. Each partition is summed independently and then
    offset by the totals of the preceding partitions, so no single task sorts an entire large group.
    """
    staged = checkpoint_with_stats(df)
    num_partitions = math.ceil(
        max(staged.rows, staged.size / _ROW_BYTES) / SLICE_ROWS.of(df.sparkSession)
    )
    if num_partitions <= 1:
        return staged.frame.withColumns(
            _build_window_sums(group_cols, order_cols, measures)
        )

    partitioned_df = staged.frame.repartitionByRange(
        num_partitions, *group_cols, *order_cols
    )
    sliced_df = checkpoint(partitioned_df.withColumn("_slice", F.spark_partition_id()))
    slice_keys = [*group_cols, "_slice"]
    offsets_df = (
        sliced_df.groupBy(slice_keys)
        .agg(*(F.sum(measure).alias(f"_{name}") for name, measure in measures.items()))
        .withColumns(
            _build_window_sums(
                group_cols,
                ["_slice"],
                {f"_{name}": F.col(f"_{name}") for name in measures},
            )
        )
    )
    sum_exprs = _build_window_sums(slice_keys, order_cols, measures)
    for name in measures:
        sum_exprs[f"{name}_before"] += F.col(f"_{name}_before")
        sum_exprs[f"{name}_total"] = F.col(f"_{name}_total")
    return (
        sliced_df.join(offsets_df, slice_keys)
        .withColumns(sum_exprs)
        .select(*df.columns, *sum_exprs)
    )


def with_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    row_number_col: str,
    group_size_col: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group as ``row_number_col``, and optionally the group's size."""
    running_counts_df = with_running_totals(
        df, group_cols, order_cols, {"_row": F.lit(1)}
    )
    new_columns = {row_number_col: F.col("_row_before") + 1}
    if group_size_col:
        new_columns[group_size_col] = F.col("_row_total")
    return running_counts_df.withColumns(new_columns).drop("_row_before", "_row_total")


def _build_window_sums(
    group_cols: Sequence[str], order_cols: Sequence[str], measures: dict[str, Column]
) -> dict[str, Column]:
    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sum_exprs = {}
    for name, measure in measures.items():
        sum_exprs[f"{name}_before"] = F.coalesce(
            F.sum(measure).over(preceding_window), F.lit(0)
        )
        sum_exprs[f"{name}_total"] = F.sum(measure).over(full_window)
    return sum_exprs
