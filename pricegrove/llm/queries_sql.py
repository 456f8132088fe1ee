"""What some of the corpus queries return, by brute force in DuckDB's SQL. The tests compare the two."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_SPLIT_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (
    SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, words, unnest(generate_series(1, greatest(len(words) - 12, 1))) AS place
    FROM (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark)
    WHERE len(words) > 0
), windows AS (
    SELECT DISTINCT item_id, words[place : place + 12] AS phrase FROM items
), ahead AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
), runs AS (
    SELECT doc_id, place, words[1 : size] AS phrase FROM ahead, (SELECT DISTINCT len(phrase) AS size FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + len(phrase))) AS hit FROM runs JOIN windows USING (phrase)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, {_WHITESPACE_SPLIT_WORDS} AS words FROM documents)
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER in_order, lead(word, 2) OVER in_order) AS shingle
    FROM words
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT ours, theirs
    FROM (
        SELECT a.doc_id AS ours, b.doc_id AS theirs, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = ours JOIN sizes b ON b.doc_id = theirs
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, theirs FROM reachable JOIN links ON ours = other
)
SELECT doc_id, coalesce(max(size), 0) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reachable LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""

PAGE_RECORDS = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), marked AS (
    SELECT *, if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS first
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(first IS NULL, 'response', 'revisit') AS record_type,
       first AS refers_to
FROM marked
"""
