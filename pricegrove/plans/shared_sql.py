"""Shared SQL fragments for the DuckDB reference queries that validate the reports.

They implement the definitions directly, are not optimized for scale, and share no code with the library.
"""

TEXT_COLUMNS_SQL = "brand, model, fuel_type, transmission"
VEHICLE_COLUMNS_SQL = (
    "brand, model, model_year, mileage_km, fuel_type, engine_cc, transmission"
)

_WHITESPACE_PATTERN = r"[\s\x0B\x{85}\p{Z}]+"
_CASED_LETTER_CLASS = r"\p{Lu}\p{Ll}\p{Lt}"


def standardize_text_sql(text: str) -> str:
    """Build a SQL expression that trims and title-cases text, mapping null to 'Nan'."""
    tokens = f"regexp_extract_all(regexp_replace({text}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g'), '[{_CASED_LETTER_CLASS}]+|[^{_CASED_LETTER_CLASS}]+')"
    title_cased = f"array_to_string(list_transform({tokens}, lambda run: upper(run[1]) || lower(run[2:])), '')"
    return f"CASE WHEN {text} IS NULL THEN 'Nan' ELSE coalesce({title_cased}, '') END"


def nan_to_null_sql(value: str) -> str:
    return f"if(isnan({value}), NULL, {value})"


def assign_split_sql(key: str) -> str:
    hash_bucket = f"('0x' || md5('42:' || {key})[:8])::BIGINT % 100"
    return f"CASE WHEN {hash_bucket} < 70 THEN 'train' WHEN {hash_bucket} < 85 THEN 'validation' ELSE 'test' END"


def format_millions_sql(price: str) -> str:
    return f"format('{{:,.2f}} M', {price})"


def format_prices_sql(price: str) -> str:
    return f"""
        {format_millions_sql(price)} AS price_text, format('LKR {{:,.0f}}', {price} * 1e6) AS lkr_text,
        {format_millions_sql(f"{price} * 0.9")} AS low_text, {format_millions_sql(f"{price} * 1.1")} AS high_text
    """


def build_feature_values_cte(
    cte_name: str, source: str, key: str, texts: str | None = TEXT_COLUMNS_SQL
) -> str:
    """Build a CTE that unpivots ``source`` into rows of ``id``, ``feature``, ``number`` and ``text``."""
    numeric_columns = (
        "model_year, mileage_km, engine_cc" if texts else f"COLUMNS(* EXCLUDE ({key}))"
    )
    numeric_select = f"SELECT {key} AS id, feature, number, NULL::VARCHAR AS text"
    queries = [
        f"{numeric_select} FROM (UNPIVOT {source} ON {numeric_columns} INTO NAME feature VALUE number)"
    ]
    if texts:
        text_select = f"SELECT {key}, feature, NULL, text"
        queries.append(
            f"{text_select} FROM (UNPIVOT {source} ON {texts} INTO NAME feature VALUE text)"
        )
    return f"{cte_name} AS ({' UNION ALL '.join(queries)})"


def predictions(cte_name: str, values_cte: str, model_name: str) -> str:
    """Build CTEs that traverse every tree, yielding ``id`` and ``predicted`` in ``cte_name``. Requires WITH RECURSIVE."""
    return f"""
    {cte_name}_nodes AS (SELECT * FROM model_nodes WHERE model_name = '{model_name}'),
    {cte_name}_listed AS (SELECT DISTINCT tree_no, node_no, unnest(left_values) AS text FROM {cte_name}_nodes),
    {cte_name}_walk AS (
        SELECT id, unnest((SELECT list(DISTINCT tree_no) FROM {cte_name}_nodes)) AS tree_no, 1 AS node_no
        FROM (SELECT DISTINCT id FROM {values_cte})
        UNION ALL
        SELECT w.id, w.tree_no, 2 * w.node_no + CASE n.node_kind
            WHEN 'number' THEN coalesce(v.number > n.threshold, false) ELSE l.text IS NULL END::INT
        FROM {cte_name}_walk w
        JOIN {cte_name}_nodes n ON (n.tree_no, n.node_no) = (w.tree_no, w.node_no) AND n.node_kind <> 'leaf'
        LEFT JOIN {values_cte} v ON v.id = w.id AND v.feature = n.feature
        LEFT JOIN {cte_name}_listed l ON l.tree_no = w.tree_no AND l.node_no = w.node_no AND l.text = v.text
    ),
    {cte_name} AS (
        SELECT id, bias + CASE model_family WHEN 'forest' THEN avg(leaf_value) ELSE sum(leaf_value) END AS predicted
        FROM {cte_name}_walk JOIN {cte_name}_nodes USING (tree_no, node_no) JOIN saved_models USING (model_name)
        WHERE node_kind = 'leaf'
        GROUP BY id, bias, model_family
    )"""


_STANDARDIZED_TEXT_SQL = ", ".join(
    f"{standardize_text_sql(name)} AS {name}" for name in TEXT_COLUMNS_SQL.split(", ")
)

LISTINGS_CTE = f"""
    listings AS (
        SELECT * REPLACE (
            {_STANDARDIZED_TEXT_SQL}, {nan_to_null_sql("mileage_km")} AS mileage_km, {nan_to_null_sql("engine_cc")} AS engine_cc,
            {nan_to_null_sql("price_m")} AS price_m
        )
        FROM car_listings
    ),
    pairs AS (SELECT brand, model, count(*) AS listing_count FROM listings GROUP BY ALL),
    kept AS (
        SELECT listings.*, {assign_split_sql("listing_id")} AS split
        FROM listings JOIN pairs USING (brand, model)
        WHERE listing_count > 3 AND price_m IS NOT NULL
    ),
    train AS (SELECT * FROM kept WHERE split = 'train'),
    listing_numbers AS (
        SELECT listing_id, column_name, value::DOUBLE AS value
        FROM listings UNPIVOT INCLUDE NULLS (value FOR column_name IN (model_year, mileage_km, engine_cc, price_m))
    ),
    bounds AS (
        SELECT column_name, count(value) AS value_count,
            round(quantile_cont(value, 0.01), 9) AS low_bound, round(quantile_cont(value, 0.99), 9) AS high_bound
        FROM listing_numbers GROUP BY column_name
    )"""

ADS_CTE = f"""
    ads AS (SELECT ad_id, {nan_to_null_sql("COLUMNS(* EXCLUDE (ad_id))::DOUBLE")}, 0.0::DOUBLE AS present FROM numeric_ads),
    priced_ads AS (SELECT ad_id, price_lkr, {assign_split_sql("ad_id")} AS split FROM ads WHERE price_lkr IS NOT NULL)"""

REQUESTS_CTE = f"""
    requests AS (
        SELECT DISTINCT * REPLACE (
            {_STANDARDIZED_TEXT_SQL}, trunc({nan_to_null_sql("model_year")}) AS model_year,
            {nan_to_null_sql("mileage_km")} AS mileage_km, {nan_to_null_sql("engine_cc")} AS engine_cc
        )
        FROM quote_requests
    )"""

# Outlier flags for the three numeric features. Requires LISTINGS_CTE.
WARNING_FLAGS_SQL = ", ".join(
    f"""coalesce({column} NOT BETWEEN (SELECT low_bound FROM bounds WHERE column_name = '{column}')
        AND (SELECT high_bound FROM bounds WHERE column_name = '{column}'), false) AS {flag}_unusual"""
    for column, flag in (
        ("model_year", "year"),
        ("mileage_km", "mileage"),
        ("engine_cc", "engine"),
    )
)

SUMMARY_STATISTICS_SQL = """
    avg(value) AS mean_value, stddev_samp(value) AS std_value, min(value) AS min_value,
    quantile_cont(value, 0.01) AS p01, quantile_cont(value, 0.05) AS p05, quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.95) AS p95, quantile_cont(value, 0.99) AS p99, max(value) AS max_value
"""

# ``errors`` covers all priced listings, ``residuals`` only the modeling dataset (``kept``). Requires WITH RECURSIVE.
SCORED_LISTINGS_CTE = f"""{LISTINGS_CTE},
    {build_feature_values_cte("listing_values", "listings", "listing_id")},
    {predictions("scores", "listing_values", "current")},
    errors AS (
        SELECT listings.*, predicted, abs(price_m - predicted) AS abs_error,
            CASE WHEN price_m <> 0 THEN abs_error / price_m * 100 WHEN abs_error > 0 THEN 'inf'::DOUBLE END
                AS rel_error_pct
        FROM listings JOIN scores ON id = listing_id
        WHERE price_m IS NOT NULL
    ),
    residuals AS (SELECT listing_id, split, errors.* EXCLUDE (listing_id) FROM errors JOIN kept USING (listing_id))"""

SCORED_REQUESTS_CTE = f"""{REQUESTS_CTE},
    {build_feature_values_cte("request_values", "requests", "request_id")},
    {predictions("scores", "request_values", "current")}"""
