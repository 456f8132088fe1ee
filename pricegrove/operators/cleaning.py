"""Row-level cleaning of vehicle tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegrove.functions.numbers import clip, nan_to_null
from pricegrove.functions.text import standardize_text
from pricegrove.operators.distributions import Bounds
from pricegrove.schema import TEXT_COLUMNS


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]
    return df.withColumns({name: nan_to_null(F.col(name)) for name in float_cols})


def standardize(df: DataFrame, text_columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Normalize the text columns present in the DataFrame and replace NaN with null."""
    present_cols = [name for name in text_columns if name in df.columns]
    return replace_nan_with_null(df).withColumns(
        {name: standardize_text(F.col(name).cast("string")) for name in present_cols}
    )


def winsorize(df: DataFrame, bounds: Mapping[str, Bounds]) -> DataFrame:
    """Clip each column in ``bounds`` to its range. No rows are dropped, and missing values stay missing."""
    return df.withColumns(
        {
            name: clip(nan_to_null(F.col(name)), *limits)
            for name, limits in bounds.items()
        }
    )
