"""Quantize training rows into a bin index per feature and an integer-valued label.

One DataFrame can hold several training sets, such as cross-validation folds. They are identified by ``part``,
and each gets its own quantizer. Features are referenced by position, so their names are unrestricted.
"""

import math
import sys
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pricegrove.functions.numbers import nan_to_null
from pricegrove.models.arrays import bin_indices, list_rows, to_matrix, to_numeric_array
from pricegrove.models.trees import LEAF, NUMBER, RoutingTable, node_depth
from pricegrove.operators.ranking import with_running_totals
from pricegrove.operators.staging import checkpoint

# The first bin edge of every feature. Only missing values fall at or below it.
_MISSING_EDGE = -sys.float_info.max

# Bits of precision that quantized labels keep, relative to their standard deviation.
_LABEL_BITS = 24


@dataclass(frozen=True, kw_only=True)
class BinningConfig:
    """Maximum bin counts for numeric and categorical features.

    Up to these limits, each distinct value gets its own bin. Missing numeric values always get one extra bin.
    """

    number_bins: int = 254
    category_bins: int = 32_768

    def limits(
        self, features: Sequence[str], categorical_features: Sequence[str]
    ) -> dict[str, int]:
        return {
            name: (
                self.category_bins if name in categorical_features else self.number_bins
            )
            for name in features
        }


class Tree(NamedTuple):
    """A decision tree over bins, sorted by ``node_no``. Bins up to ``cut`` go left, and leaves have feature -1."""

    node_no: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    def cut_back(self, depth: int, min_split: int) -> "Tree":
        """Prune to the tree that a smaller ``depth`` or a larger ``min_split`` would have produced."""
        is_split = self._splits(depth, min_split)
        keep_mask = (self.node_no == 1) | is_split[
            np.searchsorted(self.node_no, self.node_no // 2)
        ]
        return Tree(
            *(
                column[keep_mask]
                for column in self._replace(
                    feature=np.where(is_split, self.feature, -1)
                )
            )
        )

    def values_cut_back(self, depth: int, min_split: int) -> np.ndarray:
        """Return the ``cut_back`` tree's prediction for each leaf of this tree, at that leaf's original index."""
        values = self.value.copy()
        is_split = self._splits(depth, min_split)
        parent = np.append(0, np.flatnonzero(self.feature >= 0).repeat(2))
        pruned = np.flatnonzero(~is_split.take(parent))
        for level in np.split(
            pruned, np.flatnonzero(np.diff(node_depth(self.node_no.take(pruned)))) + 1
        ):
            values[level] = values.take(parent.take(level))
        return values

    def predict(
        self,
        bin_columns: Sequence[np.ndarray],
        max_bin_indices: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each row's leaf value, given one bin array per feature and, optionally, each array's maximum."""
        routes = RoutingTable(
            np.zeros_like(self.node_no), self.node_no, self.feature, self.cut
        )
        return routes.leaf_values(
            routes.spans[0], self.value, bin_columns, max_bin_indices
        )

    def _splits(self, depth: int, min_split: int) -> np.ndarray:
        return (
            (self.feature >= 0)
            & (self.node_no >> depth == 0)
            & (self.cover >= min_split)
        )


@dataclass(frozen=True)
class Quantizer:
    """Bin edges, label scaling and row count of one training set, also used to convert fitted trees back.

    Labels are quantized to integer ``unit`` steps from ``center``, so their sums do not depend on row order.
    """

    features: tuple[str, ...]
    edges: tuple[np.ndarray, ...]
    rows: int
    center: float
    unit: float
    lowest: float
    highest: float

    @property
    def bin_counts(self) -> np.ndarray:
        return np.array([len(edges) + 1 for edges in self.edges])

    def node_table(
        self, tree_no: int, tree: Tree, leaf_values: np.ndarray
    ) -> pa.RecordBatch:
        """Convert a tree to rows of a model's node table."""
        is_leaf = tree.feature < 0
        edge_offsets = np.cumsum([0, *map(len, self.edges)])
        threshold = np.concatenate(self.edges)[
            np.where(is_leaf, 0, edge_offsets[tree.feature] + tree.cut)
        ]
        return pa.record_batch(
            {
                "tree_no": np.full(len(is_leaf), tree_no, np.int32),
                "node_no": tree.node_no.astype(np.int32),
                "node_kind": pa.array([NUMBER, LEAF]).take(is_leaf.astype(np.int8)),
                "feature": pa.array(["", *self.features]).take(tree.feature + 1),
                "threshold": np.where(is_leaf, 0.0, threshold),
                "left_values": pa.repeat(
                    pa.scalar([], pa.list_(pa.string())), len(is_leaf)
                ),
                "leaf_value": np.where(is_leaf, leaf_values, 0.0),
                "cover": np.maximum(tree.cover, 1).astype(np.int64),
            }
        )


class TrainingSets(NamedTuple):
    """Checkpointed ``rows`` with ``part``, ``key``, ``held_out``, ``bins``, ``label`` and the unscaled ``actual``."""

    rows: DataFrame
    scales: list[Quantizer]

    def train(self, part: int) -> DataFrame:
        return self.rows.where((F.col("part") == part) & ~F.col("held_out"))


def positional_columns(
    feature_cols: Iterable[Column], target: str, key: str | None = None
) -> list[Column]:
    """Build the ``values``, ``actual`` and ``key`` columns that ``bin_rows`` expects."""
    return [
        F.array(*(column.cast("double") for column in feature_cols)).alias("values"),
        F.col(target).cast("double").alias("actual"),
        (F.col(key) if key else F.lit(0)).cast("bigint").alias("key"),
    ]


def bin_rows(
    df: DataFrame, max_bins: dict[str, int], num_parts: int = 1
) -> TrainingSets:
    """Bin rows that have ``part``, ``held_out`` and the ``positional_columns``.

    Held-out rows are binned too, but are not used to fit the quantizers.
    """
    quantizers = _fit_quantizers(df.where("NOT held_out"), max_bins, num_parts)

    @F.arrow_udf("array<int>")
    def to_bins(part: pa.Array, values: pa.Array) -> pa.Array:
        matrix = to_matrix(values)
        bins = np.empty(matrix.shape, np.int32)
        for part_idx, quantizer in enumerate(quantizers):
            row_indices = np.flatnonzero(to_numeric_array(part) == part_idx)
            for feature, edges in enumerate(quantizer.edges):
                bins[row_indices, feature] = bin_indices(
                    matrix[row_indices, feature], edges
                )
        return list_rows(bins)

    center = F.get(F.lit([quantizer.center for quantizer in quantizers]), "part")
    unit = F.get(F.lit([quantizer.unit for quantizer in quantizers]), "part")
    binned_df = df.withColumns(
        {
            "bins": to_bins("part", "values"),
            "label": F.rint((F.col("actual") - center) / unit),
        }
    )
    return TrainingSets(checkpoint(binned_df.drop("values")), quantizers)


def _fit_quantizers(
    df: DataFrame, max_bins: dict[str, int], num_parts: int
) -> list[Quantizer]:
    # Casting to float drops the low-order digits that depend on the order in which partitions are summed.
    label_stats_df = df.groupBy("part").agg(
        F.count("*").alias("rows"),
        F.avg("actual").cast("float").alias("mean"),
        F.stddev_pop("actual").cast("float").alias("deviation"),
        F.min("actual").alias("lowest"),
        F.max("actual").alias("highest"),
    )
    label_stats = sorted(label_stats_df.collect())
    if len(label_stats) < num_parts:
        raise ValueError("There are too few labelled train rows to fit a model.")
    ranges = {
        (row.part, row.feature): row.ranges
        for row in _compute_bin_ranges(df, max_bins).collect()
    }
    return [
        Quantizer(
            features=tuple(max_bins),
            edges=tuple(
                _compute_bin_edges(ranges.get((row.part, feature), []))
                for feature in range(len(max_bins))
            ),
            rows=row.rows,
            center=row.mean,
            unit=math.ldexp(
                1.0, math.frexp(row.deviation or row.mean)[1] - _LABEL_BITS
            ),
            lowest=row.lowest,
            highest=row.highest,
        )
        for row in label_stats
    ]


def _compute_bin_ranges(df: DataFrame, max_bins: dict[str, int]) -> DataFrame:
    """Return the sorted min/max value range of each bin, per part and feature index.

    When distinct values exceed the bin limit, bins are assigned by the average of the row quantile and the
    distinct-value quantile. This preserves resolution in the sparse tails, where prices differ most.
    """
    counts_df = (
        df.select("part", F.posexplode("values").alias("feature", "value"))
        .where(nan_to_null(F.col("value")).isNotNull())
        .groupBy("part", "feature", "value")
        .count()
    )
    ranked_df = with_running_totals(
        counts_df,
        ["part", "feature"],
        ["value"],
        {"rows": F.col("count"), "kinds": F.lit(1)},
    )
    bin_limit = F.get(F.lit(list(max_bins.values())), "feature")
    quantile_bin = F.floor(
        F.expr("(rows_before / rows_total + kinds_before / kinds_total) / 2")
        * bin_limit
    )
    bin_no = F.when(F.col("kinds_total") <= bin_limit, F.col("kinds_before")).otherwise(
        quantile_bin
    )
    return (
        ranked_df.groupBy("part", "feature", bin_no)
        .agg(
            F.struct(F.min("value").alias("low"), F.max("value").alias("high")).alias(
                "range"
            )
        )
        .groupBy("part", "feature")
        .agg(F.sort_array(F.collect_list("range")).alias("ranges"))
    )


def _compute_bin_edges(ranges: list[Row]) -> np.ndarray:
    return np.array(
        [
            _MISSING_EDGE,
            *(
                lower.high / 2 + upper.low / 2
                for lower, upper in zip(ranges, ranges[1:])
            ),
        ]
    )
