"""Brute-force DuckDB SQL reference implementations of four corpus queries, used in tests."""

REPEATED_WORDS = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
), windows AS (
    SELECT row_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
    QUALIFY count(*) OVER ahead = 35
), removed AS (
    SELECT DISTINCT row_id, unnest(range(place, place + 35)) AS place
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1)
), kept AS (
    SELECT row_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM words ANTI JOIN removed USING (row_id, place)
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (row_id)
"""

REPEATED_LINES = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), lines AS MATERIALIZED (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT row_id, doc_id, generate_subscripts(lines, 1) AS place, unnest(lines) AS line
          FROM texts)
), repeated AS (
    SELECT key, max(doc_id) AS keeper FROM lines WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT row_id) >= 3
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (keeper <> doc_id) AS n_dropped,
       sha256(coalesce(
           string_agg(line, chr(10) ORDER BY place) FILTER (keeper IS NULL OR keeper = doc_id), ''
       )) AS kept_sha256
FROM lines LEFT JOIN repeated USING (key)
GROUP BY row_id, doc_id
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), runs AS (
    SELECT row_id, is_item, id, place, list(word) OVER (
        PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT row_id, is_item, id, generate_subscripts(words, 1) AS place, unnest(words) AS word
          FROM texts)
), windows AS (
    SELECT id AS item_id, len(ahead) AS width, ahead AS passage
    FROM runs WHERE is_item AND (len(ahead) = 10 OR place = 1)
), passages AS (
    SELECT row_id, place, ahead[1:width] AS passage
    FROM runs JOIN (SELECT DISTINCT width FROM windows) ON width <= len(ahead)
    WHERE NOT is_item
), hits AS (
    SELECT row_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM (SELECT row_id, item_id, unnest(range(place, place + width)) AS hit
          FROM passages JOIN windows USING (passage))
    GROUP BY row_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_id)
WHERE NOT is_item
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT row_id, unnest(words[:-2]) || ' ' || unnest(words[2:]) AS shingle
    FROM texts WHERE len(words) > 1
    UNION ALL SELECT row_id, words[1] FROM texts WHERE len(words) = 1
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY row_id) AS n_shingles FROM shingles
), links AS MATERIALIZED (
    SELECT one.row_id, other.row_id AS peer
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.row_id, other.row_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 80 * (one.n_shingles + other.n_shingles - count(*))
), reached AS (
    SELECT row_id, doc_id FROM texts
    UNION SELECT peer, doc_id FROM reached JOIN links USING (row_id)
)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, component_id,
       doc_id IS NOT DISTINCT FROM component_id AS kept
FROM texts
LEFT JOIN (SELECT DISTINCT row_id, n_shingles FROM sized) USING (row_id)
JOIN (SELECT row_id, min(doc_id) AS component_id FROM reached GROUP BY row_id) USING (row_id)
"""
