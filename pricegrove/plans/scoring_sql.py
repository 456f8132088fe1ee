"""DuckDB reference queries that define the expected results of the scoring reports."""

from pricegrove.plans.shared_sql import (
    ADS_CTE,
    LISTINGS_CTE,
    SCORED_LISTINGS_CTE,
    WARNING_FLAGS_SQL,
    build_feature_values_cte,
    predictions,
)

_SCORED_ADS_CTE = f"""{ADS_CTE},
    {build_feature_values_cte("ad_values", "ads", "ad_id", texts=None)},
    {predictions("ad_scores", "ad_values", "forest")},
    scored_ads AS (SELECT * FROM priced_ads JOIN ad_scores ON id = ad_id)"""

LISTING_SCORES = f"WITH RECURSIVE {SCORED_LISTINGS_CTE} SELECT id AS listing_id, predicted FROM scores"

RELOADED_SCORES = f"SELECT *, predicted AS reloaded FROM ({LISTING_SCORES})"

AD_SCORES = (
    f"WITH RECURSIVE {_SCORED_ADS_CTE} SELECT id AS ad_id, predicted FROM ad_scores"
)

RESIDUALS = f"WITH RECURSIVE {SCORED_LISTINGS_CTE} SELECT * FROM residuals"

EXTREME_ERRORS = f"""
WITH RECURSIVE {SCORED_LISTINGS_CTE}
SELECT listing_id, split, brand, model, price_m, predicted, rel_error_pct FROM residuals WHERE rel_error_pct > 20
"""

WORST_PREDICTIONS = f"""
SELECT split, (row_number() OVER (PARTITION BY split ORDER BY rel_error_pct DESC, listing_id))::INT AS error_rank,
    * EXCLUDE (split)
FROM ({EXTREME_ERRORS}) QUALIFY error_rank <= 10
"""

EXTREME_RATES = f"""
WITH RECURSIVE {SCORED_LISTINGS_CTE}
SELECT split, count(*) AS row_count, count(*) FILTER (rel_error_pct > 20) AS extreme_count,
    printf('%.2f', 100 * extreme_count / row_count)::DOUBLE AS extreme_pct
FROM residuals GROUP BY split
"""

ERROR_BANDS = f"""
WITH RECURSIVE {SCORED_LISTINGS_CTE}
SELECT split,
    CASE WHEN price_m <= 0 OR rel_error_pct > 20 THEN 'outside'
        WHEN rel_error_pct > 10 THEN 'within_20' ELSE 'within_10' END AS band,
    count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER (PARTITION BY split) AS share_pct
FROM residuals GROUP BY split, band
"""

REGRESSION_METRICS = f"""
WITH RECURSIVE {SCORED_LISTINGS_CTE}
SELECT split, row_count, 1 - nmse AS r2, mse, sqrt(mse) AS rmse, mae, nmse, nmae
FROM (
    SELECT split, count(*) AS row_count, avg(abs_error ** 2) AS mse, avg(abs_error) AS mae,
        mse / nullif(var_pop(price_m), 0) AS nmse, mae / nullif(avg(price_m), 0) AS nmae
    FROM residuals GROUP BY split
)
"""

FOREST_EVALUATION = f"""
WITH RECURSIVE {_SCORED_ADS_CTE}
SELECT upper(split[1]) || split[2:] AS dataset,
    1 - avg((price_lkr - predicted) ** 2) / nullif(var_pop(price_lkr), 0) AS r2,
    avg(abs(price_lkr - predicted)) AS mae, sqrt(avg((price_lkr - predicted) ** 2)) AS rmse, count(*) AS sample_count
FROM scored_ads GROUP BY split
"""

PARITY_EXTENT = f"""
WITH RECURSIVE {LISTINGS_CTE}, {_SCORED_ADS_CTE}
SELECT 'boosted' AS comparison, min(price_m) AS low_value, max(price_m) + 10 AS high_value FROM kept
UNION ALL
SELECT 'forest', min(least(price_lkr, predicted)), max(greatest(price_lkr, predicted))
FROM scored_ads WHERE split = 'test'
"""

PARITY_DENSITY = f"""
WITH RECURSIVE {SCORED_LISTINGS_CTE}
SELECT split, floor(price_m)::BIGINT AS actual_bin, floor(predicted)::BIGINT AS predicted_bin, count(*) AS row_count
FROM residuals GROUP BY ALL
"""

ERRORS_BY_PAIR = f"""
WITH RECURSIVE {SCORED_LISTINGS_CTE}
SELECT brand, model, count(*) FILTER (split = 'train') AS train_count,
    count(*) FILTER (split <> 'train') AS heldout_count, avg(abs_error) FILTER (split <> 'train') AS mae,
    median(abs_error) FILTER (split <> 'train') AS median_abs_error,
    count(*) FILTER (split <> 'train' AND rel_error_pct > 20) AS extreme_count
FROM residuals GROUP BY brand, model
"""

ERRORS_BY_WARNING = f"""
WITH RECURSIVE {SCORED_LISTINGS_CTE}
SELECT year_unusual, mileage_unusual, engine_unusual, count(*) AS row_count, avg(abs_error) AS mae,
    count(*) FILTER (rel_error_pct > 20) AS extreme_count
FROM (SELECT *, {WARNING_FLAGS_SQL} FROM errors) GROUP BY ALL
"""

MODEL_COMPARISON = f"""
WITH RECURSIVE {SCORED_LISTINGS_CTE}, {predictions("old", "listing_values", "previous")}
SELECT brand, count(*) AS row_count, avg(abs_error) AS current_mae, avg(abs(price_m - old.predicted)) AS previous_mae,
    count(*) FILTER (abs_error < abs(price_m - old.predicted)) AS current_wins,
    avg(abs(errors.predicted - old.predicted)) AS mean_abs_change
FROM errors JOIN old ON id = listing_id GROUP BY brand
"""

MISPRICED_LISTINGS = f"""
WITH RECURSIVE {SCORED_LISTINGS_CTE}
SELECT listing_id, brand, model, price_m, predicted, predicted * 0.9 AS low_price, predicted * 1.1 AS high_price,
    if(price_m < low_price, 'below', 'above') AS verdict
FROM errors WHERE price_m > 0 AND predicted > 0 AND price_m NOT BETWEEN low_price AND high_price
"""

DEFAULT_PRICE_LIST = f"""
WITH RECURSIVE {LISTINGS_CTE},
cars AS (
    SELECT row_number() OVER (ORDER BY brand, model, model_year) AS car_no, *, 50000 AS mileage_km,
        'Petrol' AS fuel_type, 1500 AS engine_cc, 'Automatic' AS transmission
    FROM (SELECT brand, model, unnest(range(1950, 2028))::INT AS model_year FROM pairs WHERE listing_count > 3)
),
{build_feature_values_cte("car_values", "cars", "car_no")},
{predictions("scores", "car_values", "current")}
SELECT brand, model, model_year, predicted, predicted * 0.9 AS low_price, predicted * 1.1 AS high_price
FROM cars JOIN scores ON id = car_no
"""

SAVED_LEARNING_CURVE = f"""
WITH RECURSIVE {SCORED_LISTINGS_CTE},
staged AS (
    SELECT id, tree_no AS iteration, bias + sum(leaf_value) OVER (PARTITION BY id ORDER BY tree_no) AS predicted
    FROM scores_walk JOIN scores_nodes USING (tree_no, node_no) JOIN saved_models USING (model_name)
    WHERE node_kind = 'leaf'
)
SELECT split, iteration, sqrt(avg((price_m - predicted) ** 2)) AS rmse,
    row_number() OVER (PARTITION BY split ORDER BY rmse, iteration) = 1 AS is_best
FROM kept JOIN staged ON id = listing_id GROUP BY split, iteration
"""

CALIBRATED_RANGES = f"""
WITH RECURSIVE {SCORED_LISTINGS_CTE},
misses AS (SELECT brand, split, abs_error / predicted AS miss FROM residuals WHERE split <> 'train' AND predicted > 0),
own AS (SELECT brand, list(miss ORDER BY miss) FILTER (split = 'validation') AS sorted FROM misses GROUP BY brand),
pools AS (
    SELECT brand, coalesce(len(sorted), 0) < 9 AS pooled,
        if(pooled, (SELECT list(miss ORDER BY miss) FROM misses WHERE split = 'validation'), sorted) AS pool
    FROM own
),
widths AS (SELECT brand, pooled, pool[ceil(9 * (len(pool) + 1) / 10)::INT] AS half_width FROM pools)
SELECT brand, count(*) FILTER (split = 'validation') AS validation_count,
    count(*) FILTER (split = 'test') AS test_count, pooled, half_width,
    count(*) FILTER (split = 'test' AND miss <= 0.1) AS fixed_covered,
    count(*) FILTER (split = 'test' AND miss <= half_width) AS calibrated_covered
FROM misses JOIN widths USING (brand) GROUP BY brand, pooled, half_width
"""
