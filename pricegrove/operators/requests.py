"""Prepare and validate price requests, and build the lists of allowed values."""

from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricegrove.functions.numbers import is_outside, truncate
from pricegrove.operators.cleaning import standardize
from pricegrove.operators.distributions import Bounds, exact_bounds
from pricegrove.operators.joins import skew_aware_join
from pricegrove.operators.ranking import with_row_numbers
from pricegrove.operators.staging import Staged, checkpoint_with_stats
from pricegrove.schema import NUMERIC_COLUMNS, REQUEST_ID, TEXT_COLUMNS

# Inclusive input limits. The maximum model year is the request year plus one.
MIN_YEAR = 1950
MIN_MILEAGE_KM = 0
MIN_ENGINE_CC = 50

# Allowed values to fall back on when there are no listings or they lack the column.
DEFAULT_CHOICES = {
    "fuel_type": ("Petrol", "Diesel", "Hybrid", "Electric"),
    "transmission": ("Automatic", "Manual", "Tiptronic"),
}

# Initial values of the request form.
FORM_DEFAULTS = {
    "mileage_km": 50000.0,
    "fuel_type": "Petrol",
    "engine_cc": 1500.0,
    "transmission": "Automatic",
}

# Flag column names, keyed by the vehicle column they check.
LIMIT_FLAGS = {
    "model_year": "year_ok",
    "mileage_km": "mileage_ok",
    "engine_cc": "engine_ok",
}
CHOICE_FLAGS = {
    "brand": "brand_ok",
    "model": "model_ok",
    "fuel_type": "fuel_ok",
    "transmission": "transmission_ok",
}
WARNING_FLAGS = {
    "model_year": "year_unusual",
    "mileage_km": "mileage_unusual",
    "engine_cc": "engine_unusual",
}
CHECK_FLAGS = (*LIMIT_FLAGS.values(), *CHOICE_FLAGS.values())


@dataclass(frozen=True)
class MarketProfile:
    """Reference data for validating requests: the allowed values and typical numeric ranges from listings.

    Built once and reused across batches. With an empty ``MarketProfile()``, brand and model are
    free text, the default choices apply and no value is flagged as an outlier.
    """

    choices: Staged | None = None
    listed_columns: frozenset[str] = frozenset()
    usual: dict[str, Bounds] = field(default_factory=dict)


def build_market_profile(
    listings_df: DataFrame | None, with_ranges: bool = True
) -> MarketProfile:
    """Build a profile from the vehicle columns present in the listings, or an empty one if given ``None``."""
    if listings_df is None:
        return MarketProfile()
    typical_ranges = compute_typical_ranges(listings_df) if with_ranges else {}
    choice_cols = _get_choice_columns(listings_df)
    return MarketProfile(
        (
            checkpoint_with_stats(_count_listed_choices(listings_df, choice_cols))
            if choice_cols
            else None
        ),
        frozenset(choice_cols),
        typical_ranges,
    )


def compute_typical_ranges(listings_df: DataFrame) -> dict[str, Bounds]:
    """Return the 1st and 99th percentiles of each numeric column present in the listings."""
    return exact_bounds(
        listings_df, [name for name in NUMERIC_COLUMNS if name in listings_df.columns]
    )


def build_choice_lists(listings_df: DataFrame) -> DataFrame:
    """Return the sorted brand, fuel type and transmission choices, using defaults for missing columns."""
    choice_cols = [name for name in _get_choice_columns(listings_df) if name != "model"]
    choice_dfs = (
        [_count_listed_choices(listings_df, choice_cols).drop("brand")]
        if choice_cols
        else []
    )
    for name, values in DEFAULT_CHOICES.items():
        if name not in choice_cols:
            default_rows = [(name, value, 0) for value in values]
            choice_dfs.append(
                listings_df.sparkSession.createDataFrame(
                    default_rows, ["column_name", "category", "listing_count"]
                )
            )
    return with_row_numbers(
        reduce(DataFrame.union, choice_dfs), ["column_name"], ["category"], "sort_no"
    ).drop("listing_count")


def build_model_lists(listings_df: DataFrame) -> DataFrame:
    """Return each brand's sorted models, one per row because the number of models per brand is unbounded."""
    ranked_df = with_row_numbers(
        _count_listed_choices(listings_df, ["model"]),
        ["brand"],
        ["category"],
        "sort_no",
        "model_count",
    )
    return ranked_df.select(
        "brand", F.col("category").alias("model"), "sort_no", "model_count"
    )


def prepare_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate retried requests, standardise them like the training data and truncate the year.

    Supports streaming input. The year stays a double, so an extremely large value is treated as out of
    range rather than missing.
    """
    deduped_df = standardize(requests_df.dropDuplicates([REQUEST_ID]))
    return deduped_df.withColumn("model_year", truncate(F.col("model_year")))


def build_default_requests(pairs_df: DataFrame, current_year: int) -> DataFrame:
    """Generate one request per brand/model pair and allowed year, with form defaults for the other columns."""
    years = F.explode(F.sequence(F.lit(MIN_YEAR), F.lit(current_year + 1)))
    defaults = {name: F.lit(value) for name, value in FORM_DEFAULTS.items()}
    return pairs_df.withColumn("model_year", years).withColumns(defaults)


def with_limit_checks(requests_df: DataFrame) -> DataFrame:
    """Add a flag per numeric column that is true if the value is non-null and within the input limits."""
    rules = {
        "model_year": F.col("model_year").between(MIN_YEAR, F.year("requested_at") + 1),
        "mileage_km": F.col("mileage_km") >= MIN_MILEAGE_KM,
        "engine_cc": F.col("engine_cc") >= MIN_ENGINE_CC,
    }
    return requests_df.withColumns(
        {
            LIMIT_FLAGS[name]: F.coalesce(rule, F.lit(False))
            for name, rule in rules.items()
        }
    )


def with_validation_flags(requests_df: DataFrame, profile: MarketProfile) -> DataFrame:
    """Add one flag per validation rule to prepared requests, plus ``accepted``, which is true if all rules pass."""
    validated_df = with_limit_checks(requests_df)
    for name, flag in CHOICE_FLAGS.items():
        if name in profile.listed_columns:
            parent_keys = ["brand"] if name == "model" else []
            allowed_values = profile.choices.where(F.col("column_name") == name).select(
                *parent_keys, F.col("category").alias(name), F.lit(True).alias(flag)
            )
            validated_df = skew_aware_join(
                validated_df, allowed_values, [*parent_keys, name]
            )
            is_valid = F.col(flag).isNotNull()
        elif name in DEFAULT_CHOICES:
            is_valid = F.col(name).isin(*DEFAULT_CHOICES[name])
        else:
            is_valid = F.lit(True)
        validated_df = validated_df.withColumn(flag, is_valid)
    return validated_df.select(
        *requests_df.columns,
        *CHECK_FLAGS,
        _all_flags_true(CHECK_FLAGS).alias("accepted"),
    )


def with_outlier_warnings(
    vehicles_df: DataFrame, typical_ranges: dict[str, Bounds]
) -> DataFrame:
    """Flag numeric values outside their typical range and add a per-row ``warning_count``."""
    unbounded = Bounds(None, None)
    flags = {
        flag: is_outside(F.col(name), *typical_ranges.get(name, unbounded))
        for name, flag in WARNING_FLAGS.items()
    }
    return vehicles_df.withColumns(flags).withColumn(
        "warning_count", sum(F.col(flag).cast("int") for flag in flags)
    )


def get_rejected_requests(validated_df: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with a ``reasons`` array in place of the flags."""
    error_messages = {
        flag: f"{name} is missing or out of limits"
        for name, flag in LIMIT_FLAGS.items()
    }
    error_messages |= {
        flag: f"{name} is not a known choice" for name, flag in CHOICE_FLAGS.items()
    }
    reasons = F.array_compact(
        F.array(
            *(F.when(~F.col(flag), message) for flag, message in error_messages.items())
        )
    )
    return (
        validated_df.where(~F.col("accepted"))
        .withColumn("reasons", reasons)
        .drop("accepted", *CHECK_FLAGS)
    )


def summarize_daily_checks(
    requests_df: DataFrame, typical_ranges: dict[str, Bounds]
) -> DataFrame:
    """Count the prepared requests per day that violate a limit or contain outliers. Supports streaming input."""
    return (
        with_outlier_warnings(with_limit_checks(requests_df), typical_ranges)
        .groupBy(F.col("requested_at").cast("date").alias("request_day"))
        .agg(
            F.count("*").alias("request_count"),
            F.count_if(~_all_flags_true(tuple(LIMIT_FLAGS.values()))).alias(
                "out_of_limits_count"
            ),
            F.count_if("year_unusual").alias("unusual_year_count"),
            F.count_if("mileage_unusual").alias("unusual_mileage_count"),
            F.count_if("engine_unusual").alias("unusual_engine_count"),
        )
    )


def _all_flags_true(flags: tuple[str, ...]) -> Column:
    return reduce(and_, map(F.col, flags))


def _get_choice_columns(listings_df: DataFrame) -> list[str]:
    """Return the categorical columns present in the listings. ``model`` requires ``brand``, as models are per brand."""
    available_cols = [name for name in TEXT_COLUMNS if name in listings_df.columns]
    return [
        name for name in available_cols if name != "model" or "brand" in available_cols
    ]


def _count_listed_choices(listings_df: DataFrame, choice_cols: list[str]) -> DataFrame:
    """Return ``listing_count`` per ``column_name`` and standardised ``category``, and for models also per ``brand``.

    Raw values are aggregated first, in one scan, so each is standardised once. Spark would collapse
    two plain ``distinct`` steps into one and standardise every row.
    """
    raw_counts_df = (
        listings_df.withColumn(
            "_brand", F.col("brand") if "model" in choice_cols else F.lit("")
        )
        .unpivot(["_brand"], choice_cols, "column_name", "category")
        .groupBy(
            "column_name",
            F.expr("if(column_name = 'model', _brand, '')").alias("brand"),
            "category",
        )
        .count()
    )
    grouped_choices = standardize(raw_counts_df, ["brand", "category"]).groupBy(
        "column_name", "brand", "category"
    )
    return grouped_choices.agg(F.sum("count").alias("listing_count"))
