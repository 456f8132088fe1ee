"""Categorical feature encodings, fitted on training rows only.

Fitted encodings are stored in a lookup table and applied with a join, so feature cardinality is not limited.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricegrove.functions.text import MISSING_TEXT
from pricegrove.operators.joins import skew_aware_join
from pricegrove.operators.ranking import with_row_numbers
from pricegrove.operators.splitting import TRAIN, filter_splits
from pricegrove.operators.staging import Staged, checkpoint, checkpoint_with_stats
from pricegrove.session import SLICE_ROWS, get_task_slots

# Bucket boundaries come from a quantile sketch and are embedded in the query plan, which limits their number.
_MAX_KEY_BUCKETS = 20_000


@dataclass(frozen=True)
class TargetEncoding:
    """The smoothed target mean of each category; unseen categories fall back to ``prior``.

    ``table`` has the columns ``feature``, ``category`` and ``mean``.
    """

    features: tuple[str, ...]
    prior: float
    table: Staged

    def apply(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Write each feature's encoding to ``<prefix><feature>``. An empty prefix overwrites the original column."""
        for name in self.features:
            df = _join_category_values(df, self.table, name, "mean")
            df = df.withColumn(
                prefix + name, F.coalesce("_found", F.lit(self.prior))
            ).drop("_found")
        return df


def fit_target_encoding(
    train_df: DataFrame, features: Sequence[str], target_col: str
) -> TargetEncoding:
    """Fit the target encoding that the tree learners use to order categories."""
    lookup, (prior,) = _compute_category_means(train_df, features, [F.col(target_col)])
    means = lookup.select("feature", "category", F.col("means")[0].alias("mean"))
    return TargetEncoding(tuple(features), prior, means)


def encode_per_fold(
    train_df: DataFrame, features: Sequence[str], target_col: str, num_folds: int
) -> DataFrame:
    """Replace each categorical feature with an array of out-of-fold encodings; entry k is fitted without ``fold`` k."""
    if not features:
        return train_df
    lookup, _ = _compute_category_means(
        train_df,
        features,
        [F.when(F.col("fold") != fold, F.col(target_col)) for fold in range(num_folds)],
    )
    for name in features:
        train_df = (
            _join_category_values(train_df, lookup, name, "means")
            .withColumn(name, F.col("_found"))
            .drop("_found")
        )
    return train_df


def with_category_codes(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``<feature>_code``, the value's index among the alphabetically sorted training categories.

    Categories unseen in training share the next unused code, and ``unseen_count`` counts them per row.
    """
    categories_df = _unpivot_categories(filter_splits(df, TRAIN), features).distinct()
    lookup = checkpoint_with_stats(
        with_row_numbers(categories_df, ["feature"], ["category"], "number")
    )
    unseen_codes = dict(lookup.frame.groupBy("feature").count().collect())
    encoded_df = df.withColumn("unseen_count", F.lit(0))
    for name in features:
        new_cols = {
            f"{name}_code": F.coalesce(
                F.col("_found") - 1, F.lit(unseen_codes.get(name, 0))
            ),
            "unseen_count": F.col("unseen_count") + F.isnull("_found").cast("int"),
        }
        encoded_df = (
            _join_category_values(encoded_df, lookup, name, "number")
            .withColumns(new_cols)
            .drop("_found")
        )
    return encoded_df.select(
        *df.columns, *(f"{name}_code" for name in features), "unseen_count"
    )


def with_ordered_target_encoding(
    df: DataFrame, key_col: str, features: Sequence[str], target_col: str
) -> DataFrame:
    """Add ``<feature>_stat``, the smoothed target mean of the preceding training rows in the same category.

    Training rows are ordered by ``key_col`` and holdout rows come after all of them, which prevents
    target leakage (Prokhorenkova et al., 2018). The features must not be null.

    A window partitioned by category would be skewed, sending most rows to one task. Instead, the keys are
    split into range buckets, each seeded with one offset row per category holding the preceding buckets' totals.
    The rows are shuffled once regardless of the number of features, and each key range gets its own task.
    """
    spark = df.sparkSession
    staged = checkpoint_with_stats(df)
    is_train = F.col("split") == TRAIN
    # A task sorts its rows once per feature and holds all of those sort buffers at the same time.
    rows_to_sort = staged.rows * len(features)
    num_buckets = min(
        max(math.ceil(rows_to_sort / SLICE_ROWS.of(spark)), 4 * get_task_slots(spark)),
        _MAX_KEY_BUCKETS,
    )
    bucketed_df = _with_key_buckets(staged.frame, key_col, num_buckets).withColumns(
        {
            "_slice": F.col("_slice") + F.when(is_train, 0).otherwise(num_buckets),
            "_count": is_train.cast("bigint"),
            "_sum": F.when(is_train, F.col(target_col)).otherwise(0.0),
        }
    )
    prior = filter_splits(bucketed_df, TRAIN).agg(F.avg(target_col)).first()[0]

    preceding_buckets = _earlier(["feature", "category"], "_slice")
    offsets_df = (
        _unpivot_categories(bucketed_df, features, "_slice", "_count", "_sum")
        .groupBy("feature", "category", "_slice")
        .agg(F.sum("_count").alias("_count"), F.sum("_sum").alias("_sum"))
        .select(
            "_slice",
            F.coalesce(F.sum("_count").over(preceding_buckets), F.lit(0)).alias(
                "_count"
            ),
            F.sum("_sum").over(preceding_buckets).alias("_sum"),
            *(
                F.when(F.col("feature") == name, F.col("category")).alias(name)
                for name in features
            ),
        )
    )
    # An offset row has a null key, so it sorts before the data rows of its bucket and category.
    stat_cols = {}
    for name in features:
        preceding_rows = _earlier(["_slice", name], key_col)
        stat_cols[f"{name}_stat"] = _smoothed_mean(
            F.sum("_sum").over(preceding_rows),
            F.sum("_count").over(preceding_rows),
            prior,
        )
    return (
        bucketed_df.unionByName(offsets_df, allowMissingColumns=True)
        .repartitionById(num_buckets, F.col("_slice"))
        .withColumns(stat_cols)
        .where(F.col(key_col).isNotNull())
        .select(*df.columns, *stat_cols)
    )


def _compute_category_means(
    train_df: DataFrame, features: Sequence[str], targets: list[Column]
) -> tuple[Staged, list[float]]:
    """Compute each category's smoothed ``means`` of several nullable targets, and the targets' priors, in one scan."""
    target_cols = {f"_target_{i}": target for i, target in enumerate(targets)}
    sums_df = checkpoint(
        _unpivot_categories(train_df.withColumns(target_cols), features, *target_cols)
        .groupBy("feature", "category")
        .agg(
            *(
                F.struct(F.sum(name).alias("total"), F.count(name).alias("rows")).alias(
                    name
                )
                for name in target_cols
            )
        )
    )
    priors_df = sums_df.agg(
        *(
            _round_for_determinism(
                F.try_divide(F.sum(f"{name}.total"), F.sum(f"{name}.rows"))
            )
            for name in target_cols
        )
    )
    priors = [prior or 0.0 for prior in priors_df.first()]
    means = [
        _smoothed_mean(F.col(f"{name}.total"), F.col(f"{name}.rows"), prior)
        for name, prior in zip(target_cols, priors)
    ]
    return (
        checkpoint_with_stats(
            sums_df.select(
                "feature",
                "category",
                F.array(*map(_round_for_determinism, means)).alias("means"),
            )
        ),
        priors,
    )


def _with_key_buckets(df: DataFrame, key_col: str, num_buckets: int) -> DataFrame:
    """Add ``_slice``, a bucket index that increases with the key and splits the rows into roughly equal ranges."""
    boundaries = df.approxQuantile(
        key_col, [i / num_buckets for i in range(1, num_buckets)], 0.25 / num_buckets
    )
    splits = [-math.inf, *sorted(set(boundaries) or {0.0}), math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol=key_col, outputCol="_slice"
    ).transform(df)
    return bucketed_df.withColumn("_slice", F.col("_slice").cast("int"))


def _earlier(partition_cols: Sequence[str], order_col: str) -> Window:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _unpivot_categories(
    df: DataFrame, features: Sequence[str], *id_cols: str
) -> DataFrame:
    return df.unpivot(list(id_cols), list(features), "feature", "category").fillna(
        MISSING_TEXT, "category"
    )


def _join_category_values(
    df: DataFrame, lookup: Staged, feature: str, value_col: str
) -> DataFrame:
    """Join a lookup table keyed by feature and category, adding its ``value_col`` as ``_found``."""
    feature_lookup = lookup.where(F.col("feature") == feature).select(
        F.col("category").alias("_category"), F.col(value_col).alias("_found")
    )
    category = F.col(feature) if feature in df.columns else F.lit(None)
    keyed_df = df.withColumn("_category", F.coalesce(category, F.lit(MISSING_TEXT)))
    return skew_aware_join(keyed_df, feature_lookup, ["_category"]).drop("_category")


def _smoothed_mean(total: Column, count: Column, prior: float | None) -> Column:
    return (F.coalesce(total, F.lit(0.0)) + prior) / (count + 1)


def _round_for_determinism(mean: Column) -> Column:
    """Round a mean to single precision, since its last digits depend on the order in which partitions are summed."""
    return mean.cast("float").cast("double")
