"""DuckDB reference queries for the cleaning, splitting and encoding reports."""

from pricegrove.plans.shared_sql import (
    ADS_CTE,
    LISTINGS_CTE,
    SUMMARY_STATISTICS_SQL,
    TEXT_COLUMNS_SQL,
)

_CLIPPED_CTE = """
    clipped AS (
        SELECT listing_id, column_name, value < low_bound AS raised, value > high_bound AS lowered,
            CASE WHEN raised THEN low_bound WHEN lowered THEN high_bound ELSE value END AS value
        FROM listing_numbers JOIN bounds USING (column_name) WHERE column_name <> 'model_year'
    )"""

_TRAINING_TEXTS_CTE = (
    f"texts AS (UNPIVOT kept ON {TEXT_COLUMNS_SQL} INTO NAME feature VALUE category)"
)


def _pivot_text_columns_sql(value_col: str) -> str:
    return ", ".join(
        f"max({value_col}) FILTER (feature = '{name}') AS {name}_{value_col}"
        for name in TEXT_COLUMNS_SQL.split(", ")
    )


def _build_manifest_sql(table: str, id_col: str, target_col: str) -> str:
    features_sql = f"COLUMNS(* EXCLUDE ({id_col}, {target_col}))"
    return f"""
    SELECT '{table}' AS table_name, feature, feature_no,
        CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE 'double' END AS data_type,
        type = 'VARCHAR' AS is_categorical, count(*) FILTER (value IS NULL OR (type, value) = ('DOUBLE', 'nan'))
            AS missing_count,
        count(DISTINCT value) FILTER ((type, value) <> ('DOUBLE', 'nan')) < 2 AS is_constant
    FROM (
        SELECT unnest(entries) AS value, (generate_subscripts(entries, 1) - 1)::INT AS feature_no
        FROM (SELECT [*COLUMNS(*)] AS entries FROM (SELECT {features_sql}::VARCHAR FROM {table} WHERE NOT isnan({target_col})))
    )
    JOIN (
        SELECT column_name AS feature, column_type AS type, row_number() OVER () - 1 AS feature_no
        FROM (DESCRIBE SELECT {features_sql} FROM {table})
    ) USING (feature_no)
    GROUP BY feature, feature_no, type"""


STANDARD_LISTINGS = f"WITH {LISTINGS_CTE} SELECT * FROM listings"

CLIPPED_LISTINGS = f"""
WITH {LISTINGS_CTE}, {_CLIPPED_CTE}
SELECT listing_id, max(value) FILTER (column_name = 'price_m') AS price_m,
    max(value) FILTER (column_name = 'mileage_km') AS mileage_km,
    max(value) FILTER (column_name = 'engine_cc') AS engine_cc
FROM clipped GROUP BY listing_id
"""

CLIPPING_EFFECT = f"""
WITH {LISTINGS_CTE}, {_CLIPPED_CTE}
SELECT * EXCLUDE (p05, p95) FROM (
    SELECT column_name, count(value) AS value_count, count(*) FILTER (raised) AS raised_count,
        count(*) FILTER (lowered) AS lowered_count, {SUMMARY_STATISTICS_SQL}
    FROM clipped GROUP BY column_name
)
"""

LISTINGS_OF_COMMON_PAIRS = f"""
WITH {LISTINGS_CTE} SELECT * FROM listings QUALIFY count(*) OVER (PARTITION BY brand, model) > 3
"""

TRAINING_SET = f"WITH {LISTINGS_CTE} SELECT * FROM kept"

SPLIT_SIZES = f"""
WITH {LISTINGS_CTE}, {ADS_CTE}
SELECT table_name, split, count(*) AS row_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share_pct
FROM (SELECT 'car_listings' AS table_name, split FROM kept UNION ALL SELECT 'numeric_ads', split FROM priced_ads)
GROUP BY table_name, split
"""

FEATURE_MANIFEST = f"""
{_build_manifest_sql("car_listings", "listing_id", "price_m")} UNION ALL {_build_manifest_sql("numeric_ads", "ad_id", "price_lkr")}
"""

CATEGORY_CODES = f"""
WITH {LISTINGS_CTE}, {_TRAINING_TEXTS_CTE},
known AS (
    SELECT feature, category, row_number() OVER (PARTITION BY feature ORDER BY category) - 1 AS number
    FROM texts WHERE split = 'train' GROUP BY feature, category
),
coded AS (
    SELECT *, coalesce(number, (SELECT count(*) FROM known k WHERE k.feature = texts.feature)) AS code
    FROM texts LEFT JOIN known USING (feature, category)
)
SELECT listing_id, split, {_pivot_text_columns_sql("code")}, (4 - count(number))::INT AS unseen_count
FROM coded GROUP BY listing_id, split
"""

ORDERED_TARGET_STATISTICS = f"""
WITH {LISTINGS_CTE}, {_TRAINING_TEXTS_CTE},
encoded AS (
    SELECT *, (coalesce(sum(price_m) FILTER (split = 'train') OVER earlier, 0) + (SELECT avg(price_m) FROM train))
        / (count(*) FILTER (split = 'train') OVER earlier + 1) AS stat
    FROM texts
    WINDOW earlier AS (
        PARTITION BY feature, category ORDER BY split <> 'train', listing_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT listing_id, split, {_pivot_text_columns_sql("stat")} FROM encoded GROUP BY listing_id, split
"""
