"""Parse the lines of many CSV files, each with its own header, into typed rows.

A *record* is a non-empty line after the header. It is *valid* if its file has a usable header, its
quoting is well-formed and it has no more cells than the header. Lines are never grouped by file, so
input order and file size do not matter.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, StructType

from pricegrove.functions.cells import cell_value, split_cells
from pricegrove.functions.numbers import parse_number, to_int
from pricegrove.functions.text import standardize_text
from pricegrove.operators.joins import skew_aware_join
from pricegrove.operators.ranking import with_running_totals
from pricegrove.operators.staging import checkpoint
from pricegrove.schema import (
    CSV_HEADERS,
    LISTING_PRICE,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    VEHICLE_COLUMNS,
)

LINE_KEY = ("file_id", "line_no")
NO_HEADER = "no_header"
BAD_QUOTES = "bad_quotes"
TOO_MANY_FIELDS = "too_many_fields"
CONFLICTING_HEADER = "conflicting_header"

_CSV_NUMERIC_COLUMNS = (*NUMERIC_COLUMNS, LISTING_PRICE)
_MAX_COLUMNS = 10_000


def parse_header_names() -> Column:
    """Return the column names if the line is a usable header, otherwise null."""
    text = F.regexp_replace("line_text", "\\A\N{BYTE ORDER MARK}", "")
    return F.when((F.col("line_no") == 0) & (text != ""), split_cells(text))


def extract_headers(lines_df: DataFrame) -> DataFrame:
    """Return the ``file_id`` and header ``names`` of each file that has a usable header."""
    return (
        lines_df.where(F.col("line_no") == 0)
        .select("file_id", parse_header_names().alias("names"))
        .dropna()
        .distinct()
    )


def is_record() -> Column:
    """Return a predicate that matches non-empty lines after the header."""
    return (F.col("line_no") > 0) & (F.col("line_text") != "")


def filter_record_lines(lines_df: DataFrame) -> DataFrame:
    """Drop header lines and empty lines."""
    return lines_df.where(is_record()).select(*LINE_KEY, "line_text")


def parse_records(
    lines_df: DataFrame,
    column_mapping: Mapping[str, str] = CSV_HEADERS,
    repeats: bool = True,
) -> DataFrame:
    """Parse and validate each distinct record against its file's header; see ``parse_records_with_headers``.

    Pass ``repeats=False`` to skip the deduplication shuffle when lines are known to be unique, such as
    those read from files.
    """
    return parse_records_with_headers(
        (
            filter_record_lines(lines_df).distinct()
            if repeats
            else filter_record_lines(lines_df)
        ),
        extract_headers(lines_df),
        column_mapping,
    )


def parse_records_with_headers(
    records_df: DataFrame,
    headers_df: DataFrame,
    column_mapping: Mapping[str, str] = CSV_HEADERS,
) -> DataFrame:
    """Add each record's ``cells`` and its rejection ``reason``, which is null for valid records.

    Also adds ``width``, the number of header columns, and ``places``, the cell index of each column in
    ``column_mapping`` (-1 if the file lacks that column).
    """
    positions = [
        F.array_position("names", header).cast("int") - 1
        for header in column_mapping.values()
    ]
    layouts_df = headers_df.select(
        "file_id", F.size("names").alias("width"), F.array(*positions).alias("places")
    )
    reject_reason = (
        F.when(F.isnull("width"), NO_HEADER)
        .when(F.isnull("cells"), BAD_QUOTES)
        .when(F.size("cells") > F.col("width"), TOO_MANY_FIELDS)
    )
    tokenized_df = records_df.withColumn("cells", split_cells(F.col("line_text")))
    return skew_aware_join(tokenized_df, layouts_df, ["file_id"]).withColumn(
        "reason", reject_reason
    )


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid records with their raw text and rejection reason."""
    return parsed_df.where(F.col("reason").isNotNull()).select(
        *LINE_KEY, "reason", "line_text"
    )


def to_typed_listings(parsed_df: DataFrame) -> DataFrame:
    """Cast valid records to the listing schema. Text is unchanged; unparseable numbers become null."""
    typed_df = _select_string_columns(parsed_df, CSV_HEADERS).withColumns(
        {name: parse_number(F.col(name)) for name in _CSV_NUMERIC_COLUMNS}
    )
    return typed_df.withColumn("model_year", to_int(F.col("model_year"))).drop("places")


def parse_numeric_table(lines_df: DataFrame) -> DataFrame:
    """Parse valid records, reading every column of every file as numeric. ``True`` and ``False`` map to 1 and 0."""
    strings_df = _parse_string_table(lines_df)
    boolean_map = F.create_map(F.lit("true"), F.lit(1.0), F.lit("false"), F.lit(0.0))
    data_cols = strings_df.drop(*LINE_KEY).columns
    return strings_df.withColumns(
        {
            name: F.coalesce(parse_number(F.col(name)), boolean_map[F.lower(name)])
            for name in data_cols
        }
    )


def parse_with_inferred_schema(lines_df: DataFrame) -> DataFrame:
    """Parse valid records, casting every column of every file to the narrowest type that fits all its values."""
    strings_df = checkpoint(_parse_string_table(lines_df))
    inferred_types = strings_df.select(
        *(
            _infer_column_type(F.col(name)).alias(name)
            for name in strings_df.drop(*LINE_KEY).columns
        )
    ).first()
    spark_types = {"integer": "bigint", "float": "double", "text": "string"}
    return strings_df.withColumns(
        {
            name: F.col(name).cast(spark_types[type_name])
            for name, type_name in inferred_types.asDict().items()
        }
    )


def parse_with_schema(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse valid records into ``schema``, matching columns by header name. Values that cannot be cast become null."""
    column_mapping = {f"cell_{index}": field.name for index, field in enumerate(schema)}

    def cast_cell(cell: Column, field: StructField) -> Column:
        if isinstance(field.dataType, NumericType):
            number = parse_number(cell)
            # Try casting the raw string first, because a double cannot represent every long exactly.
            return F.when(
                number.isNotNull(),
                F.coalesce(
                    *(value.try_cast(field.dataType) for value in (cell, number))
                ),
            )
        return cell.try_cast(field.dataType)

    strings_df = _select_string_columns(
        parse_records(lines_df, column_mapping, repeats=False), column_mapping
    )
    return strings_df.select(
        *(
            cast_cell(F.col(name), field).alias(field.name)
            for name, field in zip(column_mapping, schema)
        )
    )


def to_standardized_vehicles(parsed_df: DataFrame) -> DataFrame:
    """Return the standardised vehicle columns of valid records. Columns missing from a file stay null."""
    column_exprs = {name: parse_number(F.col(name)) for name in NUMERIC_COLUMNS}
    for name in TEXT_COLUMNS:
        column_exprs[name] = F.when(
            _column_position(CSV_HEADERS, name) >= 0, standardize_text(F.col(name))
        )
    return (
        _select_string_columns(parsed_df, CSV_HEADERS)
        .withColumns(column_exprs)
        .select(*LINE_KEY, *VEHICLE_COLUMNS)
    )


def get_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the distinct invalid records. Deduplication runs last, so it never shuffles valid records."""
    return rejected(
        parse_records_with_headers(
            filter_record_lines(lines_df), extract_headers(lines_df)
        )
    ).distinct()


def find_unparsed_numbers(lines_df: DataFrame) -> DataFrame:
    """Return the values in numeric columns that fail to parse, with their distinct cell and file counts."""
    return (
        _select_string_columns(
            parse_records_with_headers(
                filter_record_lines(lines_df), extract_headers(lines_df)
            ),
            CSV_HEADERS,
        )
        .unpivot(list(LINE_KEY), list(_CSV_NUMERIC_COLUMNS), "column_name", "cell_text")
        .where(
            F.col("cell_text").isNotNull() & parse_number(F.col("cell_text")).isNull()
        )
        .groupBy("column_name", "cell_text")
        .agg(
            F.count_distinct(*LINE_KEY).alias("cell_count"),
            F.count_distinct("file_id").alias("file_count"),
        )
    )


def infer_types(lines_df: DataFrame) -> DataFrame:
    """Report the type that schema inference would give each column of each file: ``integer``, ``float`` or ``text``."""
    headers_df = checkpoint(extract_headers(lines_df))
    text = F.col("text")
    column_stats_df = (
        parse_records_with_headers(filter_record_lines(lines_df).distinct(), headers_df)
        .where(F.isnull("reason"))
        .select(
            "file_id",
            "cells",
            F.explode(F.sequence(F.lit(0), F.col("width") - 1)).alias("column_no"),
        )
        .select(
            "file_id",
            "column_no",
            cell_value(F.get("cells", "column_no")).alias("text"),
        )
        .groupBy("file_id", "column_no")
        .agg(
            _infer_column_type(text).alias("inferred_type"),
            F.count("*").alias("record_count"),
            F.count_if(text.isNull()).alias("missing_count"),
        )
    )
    column_names_df = headers_df.select(
        "file_id", F.posexplode("names").alias("column_no", "column_name")
    )
    return column_names_df.join(column_stats_df, ["file_id", "column_no"])


def with_row_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Replace ``file_id`` and ``line_no`` with a unique id that increases in file and line order."""
    checkpointed_df = checkpoint(df)
    file_lengths_df = checkpointed_df.groupBy("file_id").agg(
        F.max("line_no").alias("length")
    )
    offsets_df = with_running_totals(
        file_lengths_df, [], ["file_id"], {"_lines": F.col("length")}
    ).select("file_id", "_lines_before")
    return skew_aware_join(checkpointed_df, offsets_df, ["file_id"]).select(
        (F.col("_lines_before") + F.col("line_no")).alias(id_col),
        *df.drop(*LINE_KEY).columns,
    )


def _column_position(column_mapping: Mapping[str, str], name: str) -> Column:
    return F.col("places")[list(column_mapping).index(name)]


def _select_string_columns(
    parsed_df: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Return valid records with one string column per entry in ``column_mapping``, null where the cell is missing."""
    cell_exprs = (
        cell_value(F.get("cells", _column_position(column_mapping, name))).alias(name)
        for name in column_mapping
    )
    return parsed_df.where(F.isnull("reason")).select(*LINE_KEY, "places", *cell_exprs)


def _parse_string_table(lines_df: DataFrame) -> DataFrame:
    """Parse valid records into one string column per name in any header, ordered by earliest header position.

    Dots and backticks, which Spark treats as syntax, are replaced with underscores. Names that collide
    case-insensitively get trailing underscores.
    """
    header_names_df = (
        extract_headers(lines_df)
        .select(F.posexplode("names").alias("place", "name"))
        .where(F.col("name") != "")
    )
    header_positions = (
        header_names_df.groupBy("name")
        .agg(F.min("place").alias("place"))
        .orderBy("place", "name")
        .head(_MAX_COLUMNS + 1)
    )
    if not 0 < len(header_positions) <= _MAX_COLUMNS:
        raise ValueError(
            f"The files name no columns, or over {_MAX_COLUMNS}. Do they all start with a header?"
        )
    column_mapping = {}
    used_names = {*LINE_KEY, "places"}
    for header, _ in header_positions:
        name = re.sub("[.`]", "_", header)
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        column_mapping[name] = header
    return _select_string_columns(
        parse_records(lines_df, column_mapping, repeats=False), column_mapping
    ).drop("places")


def _infer_column_type(text: Column) -> Column:
    """Return an aggregate that infers a column's type. Nulls promote integers to floats, as in pandas."""
    has_non_numeric = F.bool_or(text.isNotNull() & parse_number(text).isNull())
    return (
        F.when(has_non_numeric, "text")
        .when(F.bool_or(text.isNull() | text.rlike("[.eE]")), "float")
        .otherwise("integer")
    )
