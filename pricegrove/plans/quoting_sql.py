"""DuckDB reference queries for the request validation and pricing reports."""

from pricegrove.plans.explaining_sql import RANKED_CONTRIBUTIONS
from pricegrove.plans.shared_sql import (
    LISTINGS_CTE,
    REQUESTS_CTE,
    SCORED_LISTINGS_CTE,
    SCORED_REQUESTS_CTE,
    VEHICLE_COLUMNS_SQL,
    WARNING_FLAGS_SQL,
    build_feature_values_cte,
    nan_to_null_sql,
    predictions,
    format_prices_sql,
)

_LIMIT_CHECKS_SQL = """
    coalesce(model_year BETWEEN 1950 AND year(requested_at) + 1, false) AS year_ok,
    coalesce(mileage_km >= 0, false) AS mileage_ok, coalesce(engine_cc >= 50, false) AS engine_ok
"""

_CHECKED_REQUESTS_CTE = f"""
    flagged AS (
        SELECT request_id, requested_at::DATE AS request_day, {_LIMIT_CHECKS_SQL},
            brand IN (SELECT brand FROM listings) AS brand_ok,
            (brand, model) IN (SELECT (brand, model) FROM listings) AS model_ok,
            fuel_type IN (SELECT fuel_type FROM listings) AS fuel_ok,
            transmission IN (SELECT transmission FROM listings) AS transmission_ok, {WARNING_FLAGS_SQL}
        FROM requests
    ),
    checked AS (
        SELECT *, year_ok AND mileage_ok AND engine_ok AND model_ok AND fuel_ok AND transmission_ok AS accepted
        FROM flagged
    )"""

_PRICE_RANGE_SQL = "predicted * 0.9 AS low_price, predicted * 1.1 AS high_price"

QUOTE_ANSWERS = f"""
WITH RECURSIVE {LISTINGS_CTE}, {SCORED_REQUESTS_CTE}, {_CHECKED_REQUESTS_CTE}
SELECT request_id, accepted, year_unusual::INT + mileage_unusual::INT + engine_unusual::INT AS warning_count,
    predicted, {format_prices_sql("predicted")}
FROM checked LEFT JOIN scores ON id = if(accepted, request_id, NULL)
"""

FREE_TEXT_QUOTES = f"""
WITH RECURSIVE {SCORED_REQUESTS_CTE},
checked AS (
    SELECT request_id, {_LIMIT_CHECKS_SQL}, year_ok AND mileage_ok AND engine_ok
        AND fuel_type IN ('Petrol', 'Diesel', 'Hybrid', 'Electric')
        AND transmission IN ('Automatic', 'Manual', 'Tiptronic') AS accepted
    FROM requests
)
SELECT request_id, accepted, predicted, {_PRICE_RANGE_SQL} FROM checked LEFT JOIN scores ON id = if(accepted, request_id, NULL)
"""

STANDARD_REQUESTS = f"""
WITH {REQUESTS_CTE} SELECT * EXCLUDE (requested_at) REPLACE (try_cast(model_year AS INT) AS model_year) FROM requests
"""

CHOICE_LISTS = f"""
WITH {LISTINGS_CTE}
SELECT column_name, category, row_number() OVER (PARTITION BY column_name ORDER BY category) AS sort_no
FROM listings UNPIVOT (category FOR column_name IN (brand, fuel_type, transmission)) GROUP BY column_name, category
"""

MODEL_LISTS = f"""
WITH {LISTINGS_CTE}
SELECT brand, model, row_number() OVER (PARTITION BY brand ORDER BY model) AS sort_no,
    count(*) OVER (PARTITION BY brand) AS model_count
FROM pairs
"""

REQUEST_CHECKS = f"""
WITH {LISTINGS_CTE}, {REQUESTS_CTE}, {_CHECKED_REQUESTS_CTE} SELECT request_id, COLUMNS('_ok$'), accepted FROM checked
"""

REJECTION_REASONS = f"""
SELECT request_id, column_name || if(column_name IN ('model_year', 'mileage_km', 'engine_cc'),
    ' is missing or out of limits', ' is not a known choice') AS reason
FROM ({REQUEST_CHECKS}) UNPIVOT (passed FOR column_name IN (
    year_ok AS model_year, mileage_ok AS mileage_km, engine_ok AS engine_cc, brand_ok AS brand, model_ok AS model,
    fuel_ok AS fuel_type, transmission_ok AS transmission
))
WHERE NOT passed
"""

REQUEST_WARNINGS = f"WITH {LISTINGS_CTE}, {REQUESTS_CTE} SELECT request_id, {WARNING_FLAGS_SQL} FROM requests"

ALIGNED_REQUESTS = f"""
WITH {REQUESTS_CTE}, {build_feature_values_cte("request_values", "requests", "request_id")},
wanted AS (
    SELECT request_id AS id, (SELECT features FROM saved_models WHERE model_name = 'previous') AS features FROM requests
)
SELECT id AS request_id, feature_no, feature, text AS text_value, number AS number_value,
    feature NOT IN string_split('{VEHICLE_COLUMNS_SQL}', ', ') AS is_absent
FROM (SELECT id, (generate_subscripts(features, 1) - 1)::INT AS feature_no, unnest(features) AS feature FROM wanted)
LEFT JOIN request_values USING (id, feature)
"""

UNTRAINED_DEMAND = f"""
WITH {LISTINGS_CTE}, {REQUESTS_CTE}
SELECT brand, model, if(pairs.listing_count IS NULL, 'unknown', 'rare') AS pair_status,
    coalesce(pairs.listing_count, 0) AS listing_count, count(*) AS request_count, max(requested_at)::DATE AS last_day
FROM requests LEFT JOIN pairs USING (brand, model) WHERE coalesce(pairs.listing_count, 0) <= 3 GROUP BY ALL
"""

PRICE_TEXTS = f"""SELECT listing_id, {format_prices_sql(nan_to_null_sql("price_m"))} FROM car_listings"""

UPSERTED_QUOTES = f"""
WITH RECURSIVE {SCORED_REQUESTS_CTE}, {predictions("old", "request_values", "previous")},
runs AS (
    SELECT request_id AS id, CASE WHEN requested_at < '2026-01-01' THEN 'kept'
        WHEN requested_at < '2026-02-01' THEN 'updated' ELSE 'inserted' END AS outcome
    FROM requests
)
SELECT id AS request_id, if(outcome = 'kept', 'previous', 'current') AS model_name,
    if(outcome = 'kept', old.predicted, scores.predicted) AS predicted,
    if(outcome = 'updated', old.predicted, NULL) AS old_predicted, outcome
FROM runs JOIN scores USING (id) JOIN old USING (id)
"""

ACCEPTED_QUOTES = f"""
WITH RECURSIVE {LISTINGS_CTE}, {SCORED_REQUESTS_CTE}, {_CHECKED_REQUESTS_CTE}
SELECT request_id, request_day, predicted, {_PRICE_RANGE_SQL} FROM checked JOIN scores ON id = request_id WHERE accepted
"""

EXPLAINED_QUOTES = f"""
SELECT ranked.*, CASE feature WHEN 'model_year' THEN year_unusual WHEN 'mileage_km' THEN mileage_unusual
    WHEN 'engine_cc' THEN engine_unusual ELSE false END AS unusual
FROM ({RANKED_CONTRIBUTIONS}) ranked
JOIN (WITH {LISTINGS_CTE}, {REQUESTS_CTE}, {_CHECKED_REQUESTS_CTE} SELECT * FROM checked WHERE accepted) USING (request_id)
"""

REQUEST_DRIFT = f"""
WITH {LISTINGS_CTE}, {REQUESTS_CTE}, {build_feature_values_cte("request_values", "requests", "request_id")},
{build_feature_values_cte("listing_values", "listings", "listing_id")},
dated AS (SELECT request_id AS id, date_trunc('month', requested_at)::DATE AS request_month FROM requests),
months AS (
    SELECT request_month, unnest(string_split('{VEHICLE_COLUMNS_SQL}', ', ')) AS feature, count(*) AS request_count
    FROM dated GROUP BY request_month
),
counts AS (
    SELECT request_month, feature, number, text, sum(asked) AS asked, sum(1 - asked) AS listed FROM (
        SELECT request_month, feature, number, text, 1 AS asked FROM request_values JOIN dated USING (id)
        UNION ALL SELECT request_month, feature, number, text, 0 FROM listing_values JOIN months USING (feature)
    ) GROUP BY request_month, feature, number, text
),
shares AS (
    SELECT *, asked / nullif(sum(asked) OVER whole, 0) - listed / nullif(sum(listed) OVER whole, 0) AS gap
    FROM counts WINDOW whole AS (PARTITION BY request_month, feature)
),
gaps AS (SELECT *, sum(gap) OVER (PARTITION BY request_month, feature ORDER BY number) AS running FROM shares)
SELECT request_month, feature, request_count, (request_count - coalesce(sum(asked), 0))::BIGINT AS missing_count,
    if(count(text) > 0, sum(abs(gap)) / 2, max(abs(running))) AS distance
FROM months LEFT JOIN gaps USING (request_month, feature) GROUP BY request_month, feature, request_count
"""

DAILY_REQUEST_CHECKS = f"""
WITH {LISTINGS_CTE}, {REQUESTS_CTE}, {_CHECKED_REQUESTS_CTE}
SELECT request_day, count(*) AS request_count,
    count(*) FILTER (NOT (year_ok AND mileage_ok AND engine_ok)) AS out_of_limits_count,
    count(*) FILTER (year_unusual) AS unusual_year_count, count(*) FILTER (mileage_unusual) AS unusual_mileage_count,
    count(*) FILTER (engine_unusual) AS unusual_engine_count
FROM checked GROUP BY request_day
"""

ERRORS_BY_BRAND = f"""
WITH RECURSIVE {SCORED_LISTINGS_CTE}
SELECT brand, count(*) AS row_count, avg(abs_error) AS mae, sqrt(avg(abs_error ** 2)) AS rmse,
    count(*) FILTER (rel_error_pct > 20) AS extreme_count
FROM errors GROUP BY brand
"""
