import csv
import math
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricegrove.functions.cells import MISSING_MARKERS, cell_value, split_cells
from pricegrove.functions.money import format_lkr, format_millions
from pricegrove.functions.numbers import (
    clip,
    is_outside,
    parse_number,
    round_half_even,
    to_int,
)
from pricegrove.functions.text import WHITE_SPACE, standardize_text

large_example_settings = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def apply(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def assert_maps(spark, function, cases: dict, data_type="string"):
    assert dict(zip(cases, apply(spark, function, cases, data_type))) == cases


def test_standardize_text(spark):
    cases = {
        "cr-v": "Cr-V",
        "320d": "320D",
        "e250cgi": "E250Cgi",
        "o'neil": "O'Neil",
        "ŠKODA": "Škoda",
        "\t\N{NO-BREAK SPACE}two  words\N{IDEOGRAPHIC SPACE}\n": "Two  Words",
        "Word\n": "Word",
        "\N{ZERO WIDTH SPACE}kept": "\N{ZERO WIDTH SPACE}Kept",
        "e\N{COMBINING ACUTE ACCENT}te": "E\N{COMBINING ACUTE ACCENT}Te",
        "ΟΔΟΣ-1": "Οδος-1",
        " \t": "",
        None: "Nan",
    }
    assert_maps(spark, standardize_text, cases)
    assert_maps(
        spark,
        standardize_text,
        {standardized: standardized for standardized in cases.values()},
    )
    assert apply(spark, lambda text: standardize_text(text, missing=None), [None]) == [
        None
    ]


def test_standardize_text_is_not_idempotent_when_case_mapping_adds_combining_mark(
    spark,
):
    dot = "\N{COMBINING DOT ABOVE}"
    caron = "\N{COMBINING CARON}"
    first_pass = {"CİVİC": f"Ci{dot}vi{dot}c", "ǰab": f"J{caron}ab"}
    second_pass = {f"Ci{dot}vi{dot}c": f"Ci{dot}Vi{dot}C", f"J{caron}ab": f"J{caron}Ab"}
    assert_maps(spark, standardize_text, first_pass | second_pass)


def test_title_case_matches_python_for_latin_greek_and_cyrillic(spark):
    letters = [
        chr(code)
        for code in range(0x41, 0x530)
        if unicodedata.category(chr(code)).startswith("L")
    ]
    texts = [
        pattern.format(letter)
        for letter in letters
        for pattern in ("{0}{0}b", "1{0}b x{0}")
    ]
    for text, standardized in zip(texts, apply(spark, standardize_text, texts)):
        # Spark may use a newer Unicode version and return uppercase letters that are unassigned in Python's.
        assert standardized == text.title() or "Cn" in map(
            unicodedata.category, standardized
        )


@large_example_settings
@given(
    texts=st.lists(
        st.text("abXY éŽßǆж特4-'.$\\" + WHITE_SPACE, max_size=8),
        min_size=100,
        max_size=100,
    )
)
def test_standardize_text_matches_python(spark, texts):
    assert apply(spark, standardize_text, texts) == [
        text.strip().title() for text in texts
    ]


def test_parse_number(spark):
    valid_cases = {
        " 1500 ": 1500.0,
        "+7": 7.0,
        "1e3": 1000.0,
        "2018.0": 2018.0,
        "-.5": -0.5,
        "5.": 5.0,
        "1E-2": 0.01,
    }
    invalid_inputs = [
        "1,500",
        "1500cc",
        "15d",
        "15f",
        "NaN",
        "Infinity",
        "1e999",
        "0x10",
        "",
        " ",
        ".",
        "1e",
        "1 2",
        "１",
        None,
    ]
    assert_maps(spark, parse_number, valid_cases | dict.fromkeys(invalid_inputs))


def test_to_int_truncates_toward_zero_within_range(spark):
    cases = {
        2018.75: 2018,
        -2018.5: -2018,
        2.0**31 - 0.5: 2**31 - 1,
        -(2.0**31) - 0.5: -(2**31),
    }
    assert_maps(
        spark, to_int, cases | dict.fromkeys([2.0**31, 1e300, math.nan, None]), "double"
    )


def test_bounds_are_inclusive_and_ignore_nulls(spark):
    values = [0.0, 1.0, 2.0, 3.0, None]
    assert apply(spark, lambda value: clip(value, 1.0, 2.0), values, "double") == [
        1.0,
        1.0,
        2.0,
        2.0,
        None,
    ]
    assert (
        apply(spark, lambda value: clip(value, None, None), values, "double") == values
    )
    outside_flags = apply(
        spark, lambda value: is_outside(value, 1.0, 2.0), values, "double"
    )
    assert outside_flags == [True, False, False, True, False]
    assert not any(
        apply(spark, lambda value: is_outside(value, None, None), values, "double")
    )


def test_price_rounding_uses_exact_binary_value(spark):
    cases = {
        1234.5: "1,234.50 M",
        2.675: "2.67 M",
        0.125: "0.12 M",
        1.005: "1.00 M",
        0.005: "0.01 M",
        -1.0: "-1.00 M",
    }
    assert_maps(spark, format_millions, cases | {math.nan: None, None: None}, "double")
    assert_maps(
        spark,
        format_lkr,
        {12.3456: "LKR 12,345,600", -1.0: "LKR -1,000,000", math.nan: None},
        "double",
    )
    assert_maps(
        spark,
        lambda value: round_half_even(value, 2),
        {2.675: 2.67, 0.375: 0.38, 1234.125: 1234.12},
        "double",
    )


def test_price_formatting_matches_python_near_rounding_ties(spark):
    prices = [
        step / 200 * factor for step in range(-50, 3000) for factor in (1, 0.9, 1.1)
    ] + [1e13 / 3, 2e17 / 3, 1e23]
    assert apply(spark, format_millions, prices, "double") == [
        f"{price:,.2f} M" for price in prices
    ]
    assert apply(spark, format_lkr, prices, "double") == [
        f"LKR {price * 1e6:,.0f}" for price in prices
    ]


@large_example_settings
@given(
    lines=st.lists(
        st.text('a,"\\ ', min_size=1, max_size=9), min_size=150, max_size=150
    )
)
def test_split_cells_matches_strict_csv_reader(spark, lines):
    def parse_line(line):
        try:
            return next(csv.reader([line], strict=True))
        except csv.Error:
            return None

    assert apply(spark, split_cells, lines) == [parse_line(line) for line in lines]


@pytest.mark.parametrize("cells", [['x,"' * 100_000], ["a,b"] * 50_000])
def test_split_cells_handles_very_long_lines(spark, cells):
    line = ",".join('"' + cell.replace('"', '""') + '"' for cell in cells)
    assert apply(spark, split_cells, [line]) == [cells]


def test_only_exact_missing_markers_become_null(spark):
    assert_maps(
        spark,
        cell_value,
        dict.fromkeys(MISSING_MARKERS)
        | {text: text for text in ("n/a ", "NAN", "-", " ")},
    )
