import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricegrove.operators import distributions
from pricegrove.operators.cleaning import standardize, winsorize
from pricegrove.plans import preparation, profiles
from pricegrove.schema import OUTLIER_COLUMNS, VEHICLE_COLUMNS
from pricegrove.sources.tables import Tables
from tests.support import assert_same_rows

PERCENTILES = ("p01", "p05", "p50", "p95", "p99")


def get_non_null_values(listings_pdf, column: str) -> np.ndarray:
    values = listings_pdf[column].to_numpy(float)
    return values[~np.isnan(values)]


def assert_rank_within_tolerance(values: np.ndarray, estimate: float, quantile: float):
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_describe_matches_numpy_for_values_with_large_offset(spark):
    values = 1e9 + np.random.default_rng(0).normal(size=500).round(1)
    df = spark.createDataFrame(
        [(value,) for value in [*values.tolist(), None, math.nan]], "x double"
    )
    expected = [
        500,
        values.mean(),
        values.std(ddof=1),
        *np.percentile(values, [0, 1, 5, 50, 95, 99, 100]),
    ]
    assert list(distributions.describe_columns(df, ["x"]).first()[1:]) == pytest.approx(
        expected, rel=1e-9
    )


@pytest.mark.parametrize("rows", [7, 400, 11_000, 200_000])
def test_value_counts_are_compressed_and_percentiles_stay_exact(spark, rows):
    df = spark.range(rows, numPartitions=9).selectExpr(
        "exp(randn(1)) AS spread", "if(id % 3 = 0, 0, id) AS tied"
    )
    pdf = df.toPandas()
    percentiles = distributions.SUMMARY_PERCENTILES
    expected = [
        (name, *np.percentile(pdf[name], percentiles).tolist()) for name in df.columns
    ]
    assert_same_rows(
        distributions.describe_columns(df, df.columns).select(
            "column_name", *PERCENTILES
        ),
        expected,
        1e-12,
    )
    assert (
        distributions.compress_value_counts(df, ["spread"], percentiles).count()
        <= 60 + rows / 100
    )


def test_percentile_at_integer_rank_returns_exact_value(spark):
    df = spark.range(301).select((F.col("id") * 0.1).alias("x"))
    assert distributions.exact_bounds(df, ["x"]) == {"x": (3 * 0.1, 297 * 0.1)}


def test_handles_single_value_and_empty_columns(spark):
    df = spark.createDataFrame(
        [(4.0, None), (None, math.nan)], "one double, none double"
    )
    empty_summary = ("none", 0, *[None] * 9)
    assert_same_rows(
        distributions.describe_columns(df, df.columns),
        [("one", 1, 4.0, None, *[4.0] * 7), empty_summary],
    )
    assert_same_rows(
        distributions.describe_columns(df.limit(0), ["none"]), [empty_summary]
    )
    assert_same_rows(
        distributions.describe_clipped(df, ["none"]), [("none", 0, 0, 0, *[None] * 7)]
    )
    for compute_bounds in (
        distributions.exact_bounds,
        distributions.approximate_bounds,
    ):
        assert_same_rows(
            winsorize(df, compute_bounds(df, df.columns)), [(4.0, None), (None, None)]
        )


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_approx_percentiles_are_within_rank_error_bound(spark, request, folder):
    tables = Tables(spark, request.getfixturevalue(folder))
    listings_pdf = tables.listings().toPandas()
    estimates = profiles.approx_quantile_bounds(spark, tables.folder).collect()
    assert len(estimates) == 20
    for column, pct, non_null_count, estimate in estimates:
        assert non_null_count == len(get_non_null_values(listings_pdf, column))
        assert_rank_within_tolerance(
            get_non_null_values(listings_pdf, column), estimate, pct / 100
        )


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_approx_winsorize_applies_same_bounds_to_all_rows(spark, request, folder):
    tables = Tables(spark, request.getfixturevalue(folder))
    listings_pdf = tables.listings().orderBy("listing_id").toPandas()
    clipped_pdf = (
        preparation.approx_winsorize(spark, tables.folder)
        .orderBy("listing_id")
        .toPandas()
    )
    for column in OUTLIER_COLUMNS:
        low = clipped_pdf[column].min()
        high = clipped_pdf[column].max()
        assert_rank_within_tolerance(
            get_non_null_values(listings_pdf, column), low, 0.01
        )
        assert_rank_within_tolerance(
            get_non_null_values(listings_pdf, column), high, 0.99
        )
        np.testing.assert_array_equal(
            clipped_pdf[column], listings_pdf[column].clip(low, high)
        )


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_approx_distinct_counts_are_within_five_percent(spark, request, folder):
    tables = Tables(spark, request.getfixturevalue(folder))
    by_brand = standardize(tables.listings()).groupBy("brand")
    exact_df = by_brand.agg(
        F.count("*"),
        F.count_distinct("model"),
        F.count_distinct(F.struct(*VEHICLE_COLUMNS)),
    )
    approx_df = profiles.approx_distinct_counts(spark, tables.folder)
    for approx_row, exact_row in zip(
        sorted(approx_df.collect()), sorted(exact_df.collect()), strict=True
    ):
        assert approx_row[:2] == exact_row[:2] and min(approx_row[2:]) >= 1
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)
