from datetime import datetime

import pytest

from pricegrove.jobs.quoting import screen
from pricegrove.operators import requests
from pricegrove.operators.features import align_feature_columns, require_features
from pricegrove.schema import LISTING_SCHEMA, REQUEST_SCHEMA
from tests.support import assert_same_rows


@pytest.fixture
def listings(spark):
    rows = [
        (1, "alba", "one", 2010, 1000.0, "cng", 1000.0, "cvt", 5.0),
        (2, "borun", "two", 2020, 9000.0, "cng", 1000.0, "cvt", None),
    ]
    return spark.createDataFrame(rows, LISTING_SCHEMA)


@pytest.fixture
def asked(spark):
    """Return a request with a known brand, another brand's model, default choices and only engine size in range."""
    row = (
        1,
        datetime(2026, 1, 1),
        "ALBA",
        "two",
        2027.9,
        0.0,
        "petrol",
        1000.0,
        "manual",
    )
    return requests.prepare_requests(spark.createDataFrame([row, row], REQUEST_SCHEMA))


@pytest.mark.parametrize(
    "absent, failed, warned",
    [
        (
            [],
            ["model_ok", "fuel_ok", "transmission_ok"],
            ["year_unusual", "mileage_unusual"],
        ),
        (
            ["model", "fuel_type", "model_year"],
            ["transmission_ok"],
            ["mileage_unusual"],
        ),
        (
            [
                "brand",
                "fuel_type",
                "transmission",
                "model_year",
                "mileage_km",
                "engine_cc",
            ],
            [],
            [],
        ),
        (None, [], []),
    ],
)
def test_checks_and_warnings_use_available_listing_columns(
    listings, asked, absent, failed, warned
):
    market_profile = requests.build_market_profile(
        None if absent is None else listings.drop(*absent)
    )
    (row,) = screen(asked, market_profile).collect()
    assert [flag for flag in requests.CHECK_FLAGS if not row[flag]] == failed
    assert [flag for flag in requests.WARNING_FLAGS.values() if row[flag]] == warned
    assert (row.accepted, row.warning_count) == (not failed, len(warned))


def test_choice_lists_fall_back_to_defaults_for_missing_columns(listings):
    choices = {
        "brand": ["Alba", "Borun"],
        "fuel_type": ["Diesel", "Electric", "Hybrid", "Petrol"],
        "transmission": ["Automatic", "Manual", "Tiptronic"],
    }
    expected = [
        (name, value, position)
        for name, values in choices.items()
        for position, value in enumerate(values, 1)
    ]
    assert_same_rows(
        requests.build_choice_lists(listings.drop("fuel_type", "transmission")),
        expected,
    )


def test_strict_alignment_rejects_missing_features(asked):
    assert list(align_feature_columns(asked, ["engine_cc", "seats", "brand"])) == [
        "engine_cc",
        "seats",
        "brand",
    ]
    with pytest.raises(ValueError, match="Brand"):
        require_features(asked, ["engine_cc", "Brand"])
