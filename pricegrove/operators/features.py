"""Selection of a model's feature columns, and alignment of other DataFrames with them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricegrove.operators.cleaning import replace_nan_with_null

# Internal metadata columns added by the library, which must never be used as features.
_NON_FEATURE_COLUMNS = ("split", "fold")


def get_feature_names(df: DataFrame, key_col: str, target_col: str) -> list[str]:
    """Return all column names except the key, target and metadata columns, in schema order."""
    return [
        name
        for name in df.columns
        if name not in (key_col, target_col, *_NON_FEATURE_COLUMNS)
    ]


def get_categorical_features(df: DataFrame, features: Sequence[str]) -> list[str]:
    """Return the names of the string-typed features."""
    dtypes = dict(df.dtypes)
    return [name for name in features if dtypes.get(name) == "string"]


def labelled(df: DataFrame, target_col: str) -> DataFrame:
    """Return the rows whose target is neither null nor NaN."""
    return df.where(F.col(target_col).isNotNull() & ~F.isnan(target_col))


def describe_features(df: DataFrame, key_col: str, target_col: str) -> DataFrame:
    """Return each feature's index and type, plus its missing count and whether it is constant over labelled rows."""
    dtypes = dict(df.dtypes)
    features = get_feature_names(df, key_col, target_col)
    feature_stats = [
        F.struct(
            F.lit(name).alias("feature"),
            F.lit(feature_idx).alias("feature_no"),
            F.lit(dtypes[name]).alias("data_type"),
            F.lit(dtypes[name] == "string").alias("is_categorical"),
            F.count_if(F.isnull(name)).alias("missing_count"),
            F.equal_null(F.min(name), F.max(name)).alias("is_constant"),
        )
        for feature_idx, name in enumerate(features)
    ]
    return (
        replace_nan_with_null(labelled(df, target_col))
        .agg(F.array(*feature_stats).alias("figures"))
        .select(F.inline("figures"))
    )


def align_feature_columns(df: DataFrame, features: Sequence[str]) -> dict[str, Column]:
    """Return the feature columns in model order, matched by exact name. Missing columns are filled with null."""
    present_cols = set(df.columns)
    return {
        name: F.col(name) if name in present_cols else F.lit(None) for name in features
    }


def require_features(df: DataFrame, features: Sequence[str]) -> None:
    """Raise ``ValueError`` if any feature column is missing from the DataFrame."""
    if missing_cols := [name for name in features if name not in df.columns]:
        raise ValueError(f"The table lacks the model's features {missing_cols}.")


def unpivot_aligned_features(
    df: DataFrame, key_col: str, features: Sequence[str]
) -> DataFrame:
    """Return the model's input in long format: one row per key and feature, with a string or numeric value."""
    categorical_cols = get_categorical_features(df, features)
    feature_structs = [
        F.struct(
            F.lit(feature_idx).alias("feature_no"),
            F.lit(name).alias("feature"),
            (value if name in categorical_cols else F.lit(None))
            .cast("string")
            .alias("text_value"),
            (F.lit(None) if name in categorical_cols else value)
            .cast("double")
            .alias("number_value"),
            F.lit(name not in df.columns).alias("is_absent"),
        )
        for feature_idx, (name, value) in enumerate(
            align_feature_columns(df, features).items()
        )
    ]
    return df.select(key_col, F.inline(F.array(*feature_structs)))
