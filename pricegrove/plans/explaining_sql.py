"""DuckDB reference queries for the explainability reports. Shapley values are summed over all feature subsets."""

from pricegrove.plans.shared_sql import (
    LISTINGS_CTE,
    SCORED_REQUESTS_CTE,
    build_feature_values_cte,
)

# One row per leaf and node on its decision path, excluding the root.
_PATHS_CTE = """
    paths AS (
        SELECT model_name, tree_no, node_no AS leaf_no, leaf_value, cover AS leaf_cover,
            node_no >> unnest(range(length(bin(node_no)) - 1))::INT AS child_no
        FROM model_nodes WHERE node_kind = 'leaf'
    )"""


def _build_contributions_cte(values_table: str) -> str:
    """Build the ``contributions`` CTE, keyed by ``id`` and ``feature``. Feature subsets are encoded as bitmasks."""
    return f"""{_PATHS_CTE},
    features AS (
        SELECT unnest(features) AS feature, 1 << (generate_subscripts(features, 1) - 1)::INT AS bit, len(features) AS n
        FROM saved_models WHERE model_name = 'current'
    ),
    steps AS (
        SELECT paths.tree_no::BIGINT << 32 | leaf_no AS leaf, paths.leaf_value, bit, parent.* EXCLUDE (leaf_value),
            child_no % 2 = 1 AS turns_right, child.cover / parent.cover AS share
        FROM paths
        JOIN model_nodes parent USING (model_name, tree_no) JOIN model_nodes child USING (model_name, tree_no)
        JOIN features ON features.feature = parent.feature
        WHERE model_name = 'current' AND parent.node_no = child_no // 2 AND child.node_no = child_no
    ),
    inputs AS (
        SELECT id, feature, number, text, dense_rank() OVER (ORDER BY feature, number, text) AS input_no
        FROM (SELECT id, unnest((SELECT list(feature) FROM features)) AS feature FROM {values_table} GROUP BY id)
        LEFT JOIN {values_table} USING (id, feature)
    ),
    strays AS (
        SELECT DISTINCT input_no, leaf, bit
        FROM (SELECT DISTINCT * EXCLUDE (id) FROM inputs) JOIN steps USING (feature)
        WHERE turns_right <> if(node_kind = 'number', coalesce(number > threshold, false), text NOT IN left_values)
    ),
    failures AS (
        SELECT id, leaf, bit_or(bit) AS failed FROM (
            SELECT id, leaf, bit FROM inputs JOIN strays USING (input_no)
            UNION ALL SELECT id, unnest((SELECT list(DISTINCT leaf) FROM steps)), 0 FROM inputs GROUP BY id
        ) GROUP BY id, leaf
    ),
    worths AS (
        SELECT leaf, known, leaf_value * product(if(known & bit = 0, share, 1)) AS worth
        FROM (SELECT *, unnest(range((SELECT 2 * max(bit) FROM features))) AS known FROM steps)
        GROUP BY leaf, known, leaf_value
    ),
    margins AS (
        SELECT leaf, failed, feature, sum(
            if(known & bit = 0, -worth, worth) * gamma(bit_count(known & ~bit) + 1)
                * gamma(n - bit_count(known & ~bit)) / gamma(n + 1)
        ) AS margin
        FROM (SELECT DISTINCT leaf, failed FROM failures)
        JOIN worths USING (leaf) JOIN (SELECT DISTINCT leaf, feature FROM steps) USING (leaf)
        JOIN features USING (feature)
        WHERE known & failed = 0 GROUP BY leaf, failed, feature
    ),
    contributions AS (
        SELECT id, feature, number, text, coalesce(total, 0) AS contribution, (
            SELECT any_value(bias) + sum(leaf.leaf_value * leaf.cover / root.cover)
            FROM saved_models JOIN model_nodes leaf USING (model_name) JOIN model_nodes root USING (model_name, tree_no)
            WHERE model_name = 'current' AND leaf.node_kind = 'leaf' AND root.node_no = 1
        ) AS base_value
        FROM inputs LEFT JOIN (
            SELECT id, feature, sum(margin) AS total FROM failures JOIN margins USING (leaf, failed) GROUP BY ALL
        ) USING (id, feature)
    )"""


_EXPLAINED_TRAIN = f"""
WITH {LISTINGS_CTE}, {build_feature_values_cte("train_values", "train", "listing_id")}, {_build_contributions_cte("train_values")}"""

_EXPLAINED_REQUESTS = f"WITH RECURSIVE {SCORED_REQUESTS_CTE}, {_build_contributions_cte('request_values')}"

TOP_FEATURES = f"""
WITH {_PATHS_CTE},
children AS (
    SELECT model_name, tree_no, child_no // 2 AS node_no, sum(leaf_cover) AS weight,
        sum(leaf_cover * leaf_value) / weight AS value
    FROM paths GROUP BY model_name, tree_no, child_no
),
spreads AS (
    SELECT *, weight * (value - sum(weight * value) OVER node / sum(weight) OVER node) ** 2 AS gain
    FROM children WINDOW node AS (PARTITION BY model_name, tree_no, node_no)
),
shares AS (
    SELECT model_name, feature, 100 * gain / sum(gain) OVER (PARTITION BY model_name) AS percentage,
        gain / sum(gain) OVER (PARTITION BY model_name, tree_no)
            / count(DISTINCT tree_no) OVER (PARTITION BY model_name) AS fraction
    FROM spreads JOIN model_nodes USING (model_name, tree_no, node_no) WHERE gain > 0
)
SELECT model_name, feature, coalesce(sum(if(model_family = 'forest', fraction, percentage)), 0) AS importance,
    (row_number() OVER (PARTITION BY model_name ORDER BY importance DESC, feature))::INT AS importance_rank
FROM (SELECT model_name, model_family, unnest(features) AS feature FROM saved_models)
LEFT JOIN shares USING (model_name, feature)
GROUP BY model_name, model_family, feature QUALIFY importance_rank <= if(model_family = 'forest', 20, 10)
"""

SHAPLEY_VALUES = f"{_EXPLAINED_TRAIN} SELECT id AS listing_id, feature, contribution, base_value FROM contributions"

SHAPLEY_SUMMARY = f"""{_EXPLAINED_TRAIN}
SELECT feature, (row_number() OVER (ORDER BY avg(abs(contribution)) DESC, feature))::INT AS importance_rank,
    avg(abs(contribution)) AS mean_abs, quantile_cont(contribution, 0.05) AS p05,
    quantile_cont(contribution, 0.5) AS p50, quantile_cont(contribution, 0.95) AS p95,
    nullif(corr(contribution, number), 'NaN') AS value_corr
FROM contributions GROUP BY feature
"""

CONTRIBUTIONS_BY_CATEGORY = f"""{_EXPLAINED_TRAIN}
SELECT feature, text AS category, count(*) AS row_count, avg(contribution) AS mean_contribution,
    min(contribution) AS min_contribution, max(contribution) AS max_contribution
FROM contributions WHERE text IS NOT NULL GROUP BY ALL
"""

CONTRIBUTIONS_BY_BAND = f"""{_EXPLAINED_TRAIN}
SELECT feature, floor(number / width) * width AS band_start, count(*) AS row_count,
    avg(contribution) AS mean_contribution, min(contribution) AS min_contribution, max(contribution) AS max_contribution
FROM contributions JOIN (VALUES ('model_year', 1), ('mileage_km', 1000), ('engine_cc', 50)) bands(feature, width)
    USING (feature)
GROUP BY ALL
"""

RANKED_CONTRIBUTIONS = f"""{_EXPLAINED_REQUESTS}
SELECT id AS request_id, feature, predicted, base_value, contribution,
    nullif(least(row_number() OVER (PARTITION BY id ORDER BY -contribution, feature), 6), 6)::INT AS positive_rank,
    nullif(least(row_number() OVER (PARTITION BY id ORDER BY contribution, feature), 6), 6)::INT AS negative_rank
FROM contributions JOIN scores USING (id)
"""

EXPLAINED_PREDICTIONS = f"""{_EXPLAINED_REQUESTS}
SELECT id AS request_id, base_value, sum(greatest(contribution, 0)) AS raised_by,
    sum(least(contribution, 0)) AS lowered_by, base_value + sum(contribution) AS explained, predicted
FROM contributions JOIN scores USING (id) GROUP BY id, base_value, predicted
"""

PRICE_DRIVERS = f"""{_EXPLAINED_REQUESTS}
SELECT id AS request_id, direction, (row_number() OVER (
        PARTITION BY id, direction ORDER BY if(direction = 'positive', -contribution, contribution), feature
    ))::INT AS driver_rank, feature, contribution
FROM (SELECT *, unnest(['positive', 'negative']) AS direction FROM contributions) QUALIFY driver_rank <= 5
"""
