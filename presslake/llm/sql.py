"""DuckDB reference queries for the results expressible in SQL. Tests compare against these."""

QUALITY_MEASURES = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text FROM documents
), parts AS MATERIALIZED (
    SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(text, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM texts
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), windows AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM placed WINDOW w AS (PARTITION BY row_no ORDER BY place)
), repeated AS (
    SELECT row_no, place FROM windows WHERE three IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_no, three) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place + step) AS n FROM repeated, range(3) steps(step) GROUP BY 1
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (row_no)
"""

DEDUPLICATED_LINES = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents
), lines AS (
    SELECT row_no, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM texts
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), judged AS (
    SELECT *, length(line_key) >= 10
              AND doc_id IS DISTINCT FROM min(doc_id) OVER (PARTITION BY line_key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""
