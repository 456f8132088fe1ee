"""Tests for reports on small tables with hand-computed expected rows. All ads are synthetic."""

from datetime import date, datetime

import pytest

from pricegrove.models.model import NODE_SCHEMA
from pricegrove.plans import loading, preparation, profiles, quoting, scoring
from pricegrove.sources.tables import read_listings
from tests.odd_tables import (
    ADS_SCHEMA,
    CSV_HEADER,
    LINES_SCHEMA,
    LISTING_ARROW_SCHEMA,
    REQUEST_ARROW_SCHEMA,
    write_rows,
)
from tests.support import collect_as_dict, assert_same_rows

# Listing IDs are 1 to 9 and numeric ad IDs are 1 to 20. IDs 2 and 9 hash to the test split, all others to train.
CSV_RECORDS = [
    "toyota,axio,2018,50000,petrol,1500,automatic,10.0",
    '" TOYOTA ",AXIO,2016,80000,Hybrid,1500,Automatic,9.0',
    'Toyota,"Axio ",2014,120000,hybrid,1500,AUTOMATIC,8.0',
    "Toyota,Axio,2012,,N/A,1500,manual,6.5",
    "honda,cr-v,2019,40000,Petrol,1500,Tiptronic,18.0",
    "HONDA,CR-V,2018,60000,Petrol,2000,tiptronic,16.0",
    "Honda,Cr-V,2011,900000,Diesel,2400,Automatic,9.5",
    "BMW,320d,2020,20000,diesel,2000,Automatic,120.0",
    "nissan,leaf,2015,70000,electric,,automatic,4.0",
]

FIRST_OCCURRENCES = {
    "brand": {"Toyota": 1, "Honda": 5, "Bmw": 8, "Nissan": 9},
    "model": {"Axio": 1, "Cr-V": 5, "320D": 8, "Leaf": 9},
    "fuel_type": {"Petrol": 1, "Hybrid": 2, "Nan": 4, "Diesel": 7, "Electric": 9},
    "transmission": {"Automatic": 1, "Manual": 4, "Tiptronic": 5},
}
EXPECTED_MISSING_COUNTS = [0, 0, 0, 1, 1, 1, 0, 0]
EXPECTED_COLUMN_TYPES = [
    "text",
    "text",
    "integer",
    "float",
    "text",
    "float",
    "text",
    "float",
]

EXPECTED_ROWS_BY_REPORT = {
    profiles.missing_counts: [
        (name, index, 9, EXPECTED_MISSING_COUNTS[index])
        for index, name in enumerate(LISTING_ARROW_SCHEMA.names[1:])
    ],
    profiles.distinct_counts: [
        ("brand", 8, 4),
        ("model", 9, 4),
        ("fuel_type", 7, 5),
        ("transmission", 6, 3),
    ],
    profiles.distinct_values: [
        (column, *occurrence, rank)
        for column, first_id_by_value in FIRST_OCCURRENCES.items()
        for rank, occurrence in enumerate(first_id_by_value.items(), 1)
    ],
    profiles.spelling_variants: [
        ("brand", "Toyota", 3, 4, "Toyota", 2),
        ("brand", "Honda", 3, 3, "HONDA", 1),
        ("model", "Axio", 4, 4, "AXIO", 1),
        ("model", "Cr-V", 3, 3, "CR-V", 1),
        ("fuel_type", "Petrol", 2, 3, "Petrol", 2),
        ("fuel_type", "Hybrid", 2, 2, "Hybrid", 1),
        ("fuel_type", "Diesel", 2, 2, "Diesel", 1),
        ("transmission", "Automatic", 3, 6, "Automatic", 3),
        ("transmission", "Tiptronic", 2, 2, "Tiptronic", 1),
    ],
    profiles.rare_pairs: [
        ("Bmw", "320D", 1, 1, True),
        ("Nissan", "Leaf", 1, 2, True),
        ("Honda", "Cr-V", 3, 3, True),
        ("Toyota", "Axio", 4, 4, False),
    ],
    profiles.rare_count_distribution: [(1, 2), (3, 1), (4, 1)],
    profiles.rare_threshold_sweep: [
        (cutoff, 4, 9, *remaining_counts)
        for cutoff, remaining_counts in enumerate(
            [(4, 9), (2, 7), (2, 7), (1, 4), *[(0, 0)] * 6]
        )
    ],
    profiles.quantile_bounds: [
        ("model_year", 9, 2011.08, 2019.92),
        ("mileage_km", 8, 21_400.0, 845_400.0),
        ("engine_cc", 8, 1500.0, 2372.0),
        ("price_m", 9, 4.2, 111.84),
    ],
    preparation.drop_rare_pairs: [
        (1, "Toyota", "Axio", 2018, 50_000.0, "Petrol", 1500.0, "Automatic", 10.0),
        (2, "Toyota", "Axio", 2016, 80_000.0, "Hybrid", 1500.0, "Automatic", 9.0),
        (3, "Toyota", "Axio", 2014, 120_000.0, "Hybrid", 1500.0, "Automatic", 8.0),
        (4, "Toyota", "Axio", 2012, None, "Nan", 1500.0, "Manual", 6.5),
    ],
    loading.csv_schema_inference: [
        (
            7,
            index,
            name,
            EXPECTED_COLUMN_TYPES[index],
            9,
            EXPECTED_MISSING_COUNTS[index],
        )
        for index, name in enumerate(CSV_HEADER.split(","))
    ],
    quoting.untrained_pair_demand: [
        ("Honda", "Cr-V", "rare", 3, 2, date(2026, 1, 3)),
        ("Kia", "Rio", "unknown", 0, 1, date(2026, 1, 4)),
    ],
    quoting.out_of_range_flags: [
        (request_id, False, False, request_id == 2) for request_id in (1, 2, 3, 4)
    ],
    scoring.errors_by_pair: [("Toyota", "Axio", 3, 1, 3.0, 3.0, 1)],
    scoring.parity_extent: [("boosted", 6.5, 20.0), ("forest", 12.0, 900.0)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Return a directory with the ads, four quote requests (one retried) and two models that always predict 12."""
    path = tmp_path_factory.mktemp("worked")
    (path / "ads.csv").write_text("\n".join([CSV_HEADER, *CSV_RECORDS]))
    write_rows(
        read_listings(spark, str(path / "ads.csv"), "csv").collect(),
        LISTING_ARROW_SCHEMA,
        path / "car_listings.parquet",
    )
    write_rows(
        [(7, *line) for line in enumerate([CSV_HEADER, *CSV_RECORDS])],
        LINES_SCHEMA,
        path / "listing_lines.parquet",
    )
    write_rows(
        [(ad_id, 2018, 0.0, 0, 1, None, 100.0 * ad_id) for ad_id in range(1, 21)],
        ADS_SCHEMA,
        path / "numeric_ads.parquet",
    )
    requested_pairs = [
        (1, "toyota", "axio"),
        (2, "honda", "CR-V"),
        (3, "Honda", "cr-v"),
        (3, "Honda", "cr-v"),
        (4, "kia", "rio"),
    ]
    requests = [
        (
            request_id,
            datetime(2026, 1, request_id),
            *pair,
            2015.0,
            50_000.0,
            "Petrol",
            1500.0 - (request_id == 2),
            "Manual",
        )
        for request_id, *pair in requested_pairs
    ]
    write_rows(requests, REQUEST_ARROW_SCHEMA, path / "quote_requests.parquet")
    models = [("current", "boosted", "price_m"), ("forest", "forest", "price_lkr")]
    columns = [
        "model_name",
        "model_family",
        "target_column",
        "bias",
        "learning_rate",
        "features",
    ]
    model_metadata_df = spark.createDataFrame(
        [(*model, 10.0, 1.0, ["model_year"]) for model in models], columns
    )
    model_metadata_df.coalesce(1).write.parquet(str(path / "saved_models.parquet"))
    leaves = [(name, 0, 1, "leaf", "", 0.0, [], 2.0, 1) for name, *_ in models]
    nodes_df = spark.createDataFrame(leaves, f"model_name string, {NODE_SCHEMA}")
    nodes_df.coalesce(1).write.parquet(str(path / "model_nodes.parquet"))
    return str(path)


@pytest.mark.parametrize("report", EXPECTED_ROWS_BY_REPORT)
def test_report_returns_expected_rows_for_dirty_data(spark, folder, report):
    assert_same_rows(report(spark, folder), EXPECTED_ROWS_BY_REPORT[report])


def test_prices_before_and_after_clipping(spark, folder):
    price_stats_df = profiles.describe_numeric(spark, folder).where(
        "column_name = 'price_m'"
    )
    assert_same_rows(
        price_stats_df,
        [("price_m", 9, 22.333333, 36.885804, 4.0, 4.2, 5.0, 9.5, 79.2, 111.84, 120.0)],
        1e-6,
    )
    clipped_df = preparation.winsorize_listings(spark, folder)
    prices = collect_as_dict(clipped_df, "listing_id", "price_m")
    assert (prices[8], prices[9], prices[1]) == pytest.approx((111.84, 4.2, 10.0))
    assert collect_as_dict(clipped_df, "listing_id", "mileage_km")[4] is None


def test_rare_pair_report_and_drop_threshold_boundaries(spark, tmp_path):
    models = ["Three"] * 3 + ["Four"] * 4 + ["Nine"] * 9 + ["Ten"] * 10
    write_rows(
        [(listing_id, "Alba", model) for listing_id, model in enumerate(models)],
        LISTING_ARROW_SCHEMA,
        tmp_path / "car_listings.parquet",
    )
    expected_rare_pairs = [
        ("Alba", "Three", 3, 1, True),
        ("Alba", "Four", 4, 2, False),
        ("Alba", "Nine", 9, 3, False),
    ]
    assert_same_rows(profiles.rare_pairs(spark, str(tmp_path)), expected_rare_pairs)
    assert_same_rows(
        preparation.drop_rare_pairs(spark, str(tmp_path)).select("model"),
        zip(models[3:]),
    )
