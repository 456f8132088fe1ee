"""Tests for the physical plan properties that determine query cost on large tables."""

import re

import pytest

from pricegrove.plans import (
    explaining,
    loading,
    preparation,
    profiles,
    quoting,
    scoring,
)


def get_formatted_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_plan_operators(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


def get_scanned_columns(plan: str) -> list[str]:
    return re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1])


@pytest.mark.parametrize(
    "report",
    [
        preparation.standardize_listings,
        preparation.winsorize_listings,
        preparation.drop_rare_pairs,
        preparation.split_exact_sizes,
        scoring.score_listings,
        quoting.format_prices,
    ],
)
def test_row_level_reports_do_not_shuffle(spark, odd_dir, report):
    assert (
        count_plan_operators(get_formatted_plan(report(spark, odd_dir)), "Exchange")
        == 0
    )


def test_unused_columns_are_pruned(spark, odd_dir):
    assert get_scanned_columns(
        get_formatted_plan(profiles.pair_counts(spark, odd_dir))
    ) == ["brand", "model"]
    expected_columns = ["request_id", "model_year", "mileage_km", "engine_cc"]
    assert (
        get_scanned_columns(
            get_formatted_plan(quoting.out_of_range_flags(spark, odd_dir))
        )
        == expected_columns
    )


def test_filters_are_pushed_down_to_scan(spark, odd_dir):
    assert "GreaterThan(line_no,0)" in get_formatted_plan(
        loading.csv_rejected_lines(spark, odd_dir)
    )
    assert "PushedFilters: [IsNotNull(price_m)]" in get_formatted_plan(
        scoring.mispriced_listings(spark, odd_dir)
    )


@pytest.mark.parametrize(
    "report",
    [scoring.extreme_errors, scoring.mispriced_listings, explaining.top_drivers],
)
def test_standardization_and_python_udf_are_evaluated_once(spark, odd_dir, report):
    plan = get_formatted_plan(report(spark, odd_dir))
    assert count_plan_operators(plan, "ArrowEvalPython") == 1
    assert plan.count("initcap(regexp_replace(") == 4
