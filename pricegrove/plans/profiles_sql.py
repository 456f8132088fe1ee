"""DuckDB reference queries for the data profiling reports."""

from pricegrove.plans.shared_sql import (
    ADS_CTE,
    LISTINGS_CTE,
    SUMMARY_STATISTICS_SQL,
    TEXT_COLUMNS_SQL,
    nan_to_null_sql,
    standardize_text_sql,
)

_SPELLINGS_CTE = f"""
    spellings AS (
        SELECT listing_id, column_name, spelling, {standardize_text_sql("spelling")} AS category
        FROM car_listings UNPIVOT INCLUDE NULLS (spelling FOR column_name IN ({TEXT_COLUMNS_SQL}))
    )"""

FIRST_LISTINGS = f"""
SELECT * REPLACE (
    {nan_to_null_sql("mileage_km")} AS mileage_km, {nan_to_null_sql("engine_cc")} AS engine_cc, {nan_to_null_sql("price_m")} AS price_m
), count(*) OVER () AS table_rows
FROM car_listings ORDER BY listing_id LIMIT 5
"""

MISSING_COUNTS = f"""
SELECT unnest(['brand', 'model', 'model_year', 'mileage_km', 'fuel_type', 'engine_cc', 'transmission', 'price_m'])
        AS column_name,
    unnest(range(8))::INT AS column_no, count(*) AS row_count,
    count(*) - unnest([
        count(brand), count(model), count(model_year), count({nan_to_null_sql("mileage_km")}), count(fuel_type),
        count({nan_to_null_sql("engine_cc")}), count(transmission), count({nan_to_null_sql("price_m")})
    ]) AS missing_count
FROM car_listings
"""

DISTINCT_COUNTS = f"""
WITH {_SPELLINGS_CTE}
SELECT column_name, count(DISTINCT spelling) AS raw_count, count(DISTINCT category) AS distinct_count
FROM spellings GROUP BY column_name
"""

CATEGORIES_BY_APPEARANCE = f"""
WITH {_SPELLINGS_CTE}
SELECT column_name, category, min(listing_id) AS first_listing_id,
    row_number() OVER (PARTITION BY column_name ORDER BY min(listing_id)) AS appearance_no
FROM spellings GROUP BY column_name, category
"""

SPELLING_VARIANTS = f"""
WITH {_SPELLINGS_CTE},
uses AS (SELECT column_name, category, spelling, count(*) AS n FROM spellings WHERE spelling IS NOT NULL GROUP BY ALL)
SELECT column_name, category, count(*) AS spelling_count, sum(n)::BIGINT AS row_count,
    first(spelling ORDER BY n DESC, spelling) AS top_spelling, max(n) AS top_count
FROM uses GROUP BY column_name, category HAVING count(*) > 1
"""

NUMERIC_SUMMARY = f"""
WITH {LISTINGS_CTE}
SELECT column_name, count(value) AS value_count, {SUMMARY_STATISTICS_SQL}
FROM listing_numbers WHERE column_name <> 'model_year' GROUP BY column_name
"""

USUAL_RANGES = f"WITH {LISTINGS_CTE} SELECT * FROM bounds"

AD_PROFILE = f"""
WITH {ADS_CTE}
SELECT column_name, count(*) AS row_count, count(*) - count(value) AS missing_count,
    count(DISTINCT value) AS distinct_count, {SUMMARY_STATISTICS_SQL}
FROM ads UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (ad_id, present))))
GROUP BY column_name
"""

PAIR_COUNTS = f"WITH {LISTINGS_CTE} SELECT * FROM pairs"

RARE_PAIRS = f"""
WITH {LISTINGS_CTE}
SELECT *, row_number() OVER (ORDER BY listing_count, brand, model) AS sort_no, listing_count <= 3 AS dropped
FROM pairs WHERE listing_count < 10
"""

RARE_COUNT_DISTRIBUTION = f"""
WITH {LISTINGS_CTE} SELECT listing_count, count(*) AS pair_count FROM pairs WHERE listing_count < 10 GROUP BY ALL
"""

CUTOFF_SWEEP = f"""
WITH {LISTINGS_CTE}
SELECT cutoff, count(*) AS pairs_before, sum(listing_count)::BIGINT AS rows_before,
    count(*) FILTER (listing_count > cutoff) AS pairs_after,
    coalesce(sum(listing_count) FILTER (listing_count > cutoff), 0)::BIGINT AS rows_after
FROM (SELECT *, unnest(range(10))::INT AS cutoff FROM pairs) GROUP BY cutoff
"""

TABLE_SHAPE = f"""
WITH {LISTINGS_CTE}
SELECT unnest(['before', 'after']) AS stage,
    unnest([sum(listing_count), sum(listing_count) FILTER (listing_count > 3)])::BIGINT AS row_count,
    9 AS column_count, unnest([count(*), count(*) FILTER (listing_count > 3)]) AS pair_count
FROM pairs
"""
