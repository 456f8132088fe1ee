"""DuckDB reference queries for the CSV ingestion reports."""

from pricegrove.plans.shared_sql import LISTINGS_CTE, standardize_text_sql

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",][^,]*|)'
_NULL_MARKERS = """
    '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A',
    'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
"""

_CELLS_CTE = rf"""
    lines AS (
        SELECT DISTINCT *, if(line_no = 0, regexp_replace(line_text, '^\x{{FEFF}}', ''), line_text) AS content
        FROM listing_lines
    ),
    cut AS (
        SELECT *, CASE WHEN regexp_full_match(content, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN list_transform(
            regexp_extract_all(content || ',', '{_CSV_FIELD_PATTERN},', 1),
            lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        ) END AS fields
        FROM lines WHERE content <> ''
    ),
    headers AS (SELECT file_id, fields AS names FROM cut WHERE line_no = 0 AND fields IS NOT NULL),
    records AS (
        SELECT *, CASE WHEN names IS NULL THEN 'no_header' WHEN fields IS NULL THEN 'bad_quotes'
            WHEN len(fields) > len(names) THEN 'too_many_fields' END AS reason
        FROM cut LEFT JOIN headers USING (file_id) WHERE line_no > 0
    ),
    cells AS (
        SELECT file_id, line_no, place, names[place] AS header, list_position(names, header) = place AS is_first,
            CASE WHEN fields[place] NOT IN ({_NULL_MARKERS}) THEN fields[place] END AS text,
            CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS number
        FROM (SELECT *, generate_subscripts(names, 1) AS place FROM records WHERE reason IS NULL)
    ),
    typed AS (
        SELECT file_id, line_no, list(header) AS present,
            max(text) FILTER (header = 'Brand') AS brand,
            max(text) FILTER (header = 'Model') AS model,
            max(number) FILTER (header = 'Year') AS model_year,
            max(number) FILTER (header = 'Mileage (km)') AS mileage_km,
            max(text) FILTER (header = 'Fuel type') AS fuel_type,
            max(number) FILTER (header = 'Engine capacity (CC)') AS engine_cc,
            max(text) FILTER (header = 'Transmission') AS transmission,
            max(number) FILTER (header = 'Price (M)') AS price_m
        FROM cells WHERE is_first GROUP BY file_id, line_no
    )"""

TYPED_LISTINGS = f"""
WITH {_CELLS_CTE}
SELECT * EXCLUDE (present) REPLACE (try_cast(trunc(model_year) AS INT) AS model_year) FROM typed
"""

LOAD_REPORT = f"""
WITH {_CELLS_CTE}
SELECT file_id, file_id IN (SELECT file_id FROM headers) AS has_header, count(present) AS sound_count,
    count(reason) AS rejected_count, count(price_m) AS priced_count
FROM lines LEFT JOIN records USING (file_id, line_no) LEFT JOIN typed USING (file_id, line_no)
GROUP BY file_id
"""

REJECTED_LINES = f"WITH {_CELLS_CTE} SELECT file_id, line_no, reason, line_text FROM records WHERE reason IS NOT NULL"

INFERRED_TYPES = f"""
WITH {_CELLS_CTE}
SELECT file_id, (place - 1)::INT AS column_no, header AS column_name,
    CASE WHEN count(text) > count(number) THEN 'text'
        WHEN count(text) = count(*) AND NOT bool_or(regexp_matches(text, '[.eE]')) THEN 'integer'
        ELSE 'float' END AS inferred_type,
    count(*) AS record_count, count(*) - count(text) AS missing_count
FROM cells GROUP BY file_id, place, header
"""

STANDARD_VEHICLES = f"""
WITH {_CELLS_CTE}
SELECT * EXCLUDE (present, price_m) REPLACE (
    CASE WHEN 'Brand' IN present THEN {standardize_text_sql("brand")} END AS brand,
    CASE WHEN 'Model' IN present THEN {standardize_text_sql("model")} END AS model,
    CASE WHEN 'Fuel type' IN present THEN {standardize_text_sql("fuel_type")} END AS fuel_type,
    CASE WHEN 'Transmission' IN present THEN {standardize_text_sql("transmission")} END AS transmission
)
FROM typed
"""

UNPARSED_NUMBERS = f"""
WITH {_CELLS_CTE}
SELECT CASE header WHEN 'Year' THEN 'model_year' WHEN 'Mileage (km)' THEN 'mileage_km'
        WHEN 'Engine capacity (CC)' THEN 'engine_cc' WHEN 'Price (M)' THEN 'price_m' END AS column_name,
    text AS cell_text, count(*) AS cell_count, count(DISTINCT file_id) AS file_count
FROM cells WHERE is_first AND text IS NOT NULL AND number IS NULL AND column_name IS NOT NULL
GROUP BY ALL
"""

MERGED_PAIR_COUNTS = f"""
WITH {LISTINGS_CTE}, {_CELLS_CTE},
ads AS (
    SELECT brand, model, false AS is_new FROM listings
    UNION ALL SELECT {standardize_text_sql("brand")}, {standardize_text_sql("model")}, true FROM typed
)
SELECT brand, model, count(*) FILTER (NOT is_new) AS old_count, count(*) FILTER (is_new) AS added_count,
    count(*) AS listing_count, old_count <= 3 AND listing_count > 3 AS newly_trainable
FROM ads GROUP BY brand, model
"""
