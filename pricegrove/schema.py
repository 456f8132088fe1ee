"""Column names and schemas shared across the library."""

VEHICLE_COLUMNS = (
    "brand",
    "model",
    "model_year",
    "mileage_km",
    "fuel_type",
    "engine_cc",
    "transmission",
)
TEXT_COLUMNS = ("brand", "model", "fuel_type", "transmission")
NUMERIC_COLUMNS = ("model_year", "mileage_km", "engine_cc")
PAIR_COLUMNS = ("brand", "model")

# Listings are priced in millions of LKR, numeric ads in whole LKR.
LISTING_ID = "listing_id"
LISTING_PRICE = "price_m"
AD_ID, AD_PRICE = "ad_id", "price_lkr"
REQUEST_ID = "request_id"

# Columns that are checked for outliers and optionally clipped.
OUTLIER_COLUMNS = (LISTING_PRICE, "mileage_km", "engine_cc")

LISTING_SCHEMA = """
    listing_id bigint, brand string, model string, model_year int, mileage_km double,
    fuel_type string, engine_cc double, transmission string, price_m double
"""
REQUEST_SCHEMA = """
    request_id bigint, requested_at timestamp_ntz, brand string, model string, model_year double,
    mileage_km double, fuel_type string, engine_cc double, transmission string
"""
LINE_SCHEMA = "file_id bigint, line_no int, line_text string"

# Maps each column name to its header in the listing CSV files.
CSV_HEADERS = {
    "brand": "Brand",
    "model": "Model",
    "model_year": "Year",
    "mileage_km": "Mileage (km)",
    "fuel_type": "Fuel type",
    "engine_cc": "Engine capacity (CC)",
    "transmission": "Transmission",
    "price_m": "Price (M)",
}
