"""DuckDB SQL equivalents of the lake's batch jobs."""

from presslake.functions.sql import PUBLISHED_TIME, WHITE_SPACE, normalize_text
from presslake.scoring.sql import word_list_scoring_sql

_BRONZE = "SELECT * FROM bronze_articles"
_VALID_URL_AND_TITLE_ROWS = (
    "SELECT * FROM bronze_articles WHERE url <> '' AND length(title) > 10"
)


def latest_records_sql(source_sql: str) -> str:
    """Build a query for the latest raw record per article ID.

    DuckDB sorts nulls last in both ascending and descending order.
    """
    return f"""
    SELECT * FROM ({source_sql})
    QUALIFY row_number() OVER (
        PARTITION BY article_id
        ORDER BY ingested_at DESC, title, description, url, source, nullif(category, ''), author,
                 published_at) = 1"""


def cleaned(source_sql: str) -> str:
    """Build a query that cleans raw records into silver rows."""
    return f"""
    SELECT article_id, trim(title, ' ') AS title, description, url, {normalize_text("source")} AS source,
           nullif({normalize_text("category")}, '') AS category, author, {PUBLISHED_TIME} AS published_at,
           coalesce(len(string_split(description, ' ')), -1)::INTEGER AS word_count,
           DATE '2025-04-03' AS processing_date
    FROM ({latest_records_sql(source_sql)}) AS copy
    WHERE length(copy.title) > 10 AND url IS NOT NULL"""


SILVER_ARTICLES = cleaned(_BRONZE)

GOLD_ARTICLES = word_list_scoring_sql(SILVER_ARTICLES)

_LOADED_EARLIER = f"{_BRONZE} WHERE load_timestamp < TIMESTAMP '2025-03-13 06:00:00'"

SILVER_MERGE = f"""
    WITH earlier AS ({cleaned(_LOADED_EARLIER)}),
    later AS ({SILVER_ARTICLES})
    SELECT CASE WHEN earlier.url IS NULL THEN 'insert' WHEN later.url IS NULL THEN 'delete'
                WHEN earlier IS DISTINCT FROM later THEN 'update' ELSE 'keep' END AS merge_action,
           coalesce(later.article_id, earlier.article_id) AS article_id,
           later.* EXCLUDE (article_id)
    FROM earlier FULL JOIN later ON earlier.article_id IS NOT DISTINCT FROM later.article_id"""

ARCHIVE_BY_URL = """
    WITH held AS (
        SELECT * FROM scored_articles WHERE url IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY processing_date DESC, article_id) = 1),
    delivered AS (
        SELECT url, trim(raw.title, ' ') AS title, description FROM bronze_articles AS raw
        WHERE url IS NOT NULL AND length(raw.title) > 10
        QUALIFY row_number() OVER (
            PARTITION BY url ORDER BY ingested_at DESC, raw.title, description) = 1)
    SELECT coalesce(h.url, d.url) AS url,
           CASE WHEN h.url IS NULL THEN 'insert' WHEN d.url IS NULL THEN 'keep'
                WHEN (d.title, d.description) IS DISTINCT FROM (h.title, h.description)
                THEN 'update' ELSE 'keep' END AS merge_action,
           if(d.url IS NULL, h.title, d.title) AS title,
           if(d.url IS NULL, h.description, d.description) AS description,
           h.url IS NULL OR (d.url IS NOT NULL AND d.description IS DISTINCT FROM h.description)
               AS needs_scoring,
           if(needs_scoring, NULL, h.sentiment_label) AS sentiment_label,
           if(needs_scoring, NULL, h.sentiment_score) AS sentiment_score
    FROM held AS h FULL JOIN delivered AS d ON h.url = d.url"""

_PENDING = f"SELECT url, description FROM ({ARCHIVE_BY_URL}) WHERE needs_scoring"

ARCHIVE_PREDICTIONS = f"""
    SELECT url, sentiment_label, sentiment_score FROM ({ARCHIVE_BY_URL}) WHERE NOT needs_scoring
    UNION ALL SELECT url, sentiment_label, sentiment_score FROM ({word_list_scoring_sql(_PENDING)})"""

_HEALTH = "SELECT article_id, category, description FROM scored_articles WHERE category = 'health'"

RESCORED_GOLD = f"""
    SELECT * EXCLUDE (description) FROM ({word_list_scoring_sql(_HEALTH)})
    UNION ALL
    SELECT article_id, nullif(category, ''), sentiment_label, sentiment_score FROM scored_articles
    WHERE category IS DISTINCT FROM 'health'"""

BEST_RECORD_PER_URL = f"""
    SELECT url, trim(raw.title, ' ') AS title, description, {normalize_text("raw.source")} AS source,
           {normalize_text("raw.category")} AS category, count(*) OVER copies AS deliveries,
           min(load_timestamp) OVER copies AS first_loaded,
           max(load_timestamp) OVER copies AS last_loaded
    FROM ({_VALID_URL_AND_TITLE_ROWS}) AS raw
    WINDOW copies AS (PARTITION BY url)
    QUALIFY row_number() OVER (
        copies ORDER BY ingested_at DESC, raw.title, description, raw.source, raw.category) = 1"""

REVISION_HISTORY = f"""
    WITH loads AS (
        SELECT * FROM ({_VALID_URL_AND_TITLE_ROWS})
        QUALIFY row_number() OVER (
            PARTITION BY url, load_timestamp ORDER BY ingested_at DESC, title, description) = 1),
    changes AS (
        SELECT * FROM loads
        QUALIFY (title, description) IS DISTINCT FROM
                lag((title, description)) OVER (PARTITION BY url ORDER BY load_timestamp))
    SELECT url, (row_number() OVER versions)::INTEGER AS version_no, title, description,
           load_timestamp AS valid_from, lead(load_timestamp) OVER versions AS valid_to
    FROM changes WINDOW versions AS (PARTITION BY url ORDER BY load_timestamp)"""

SENTIMENT_CHANGES = f"""
    SELECT url, version_no, valid_from,
           lag(sentiment_label) OVER (PARTITION BY url ORDER BY version_no) AS old_label,
           sentiment_label AS new_label
    FROM ({word_list_scoring_sql(REVISION_HISTORY)}) QUALIFY old_label <> new_label"""

_WITH_FIRST_LOAD = """
    SELECT *, min(load_timestamp) OVER (PARTITION BY article_id) AS first_loaded
    FROM bronze_articles"""

RECOVERED_TIMES = rf"""
    WITH undated AS (
        SELECT *, regexp_replace(trim(published_at, {WHITE_SPACE}), '\.\d+', '') AS text,
               replace(replace(text, 'T', ' '), 'Z', '')
                   || CASE length(text) WHEN 10 THEN ' 00:00:00+00:00' WHEN 25 THEN ''
                      ELSE '+00:00' END AS in_full,
               try_strptime(if(text >= '1000', in_full, NULL), '%Y-%m-%d %H:%M:%S%z')
                   AT TIME ZONE 'UTC' AS stated
        FROM ({latest_records_sql(_WITH_FIRST_LOAD)})
        WHERE length(title) > 10 AND url IS NOT NULL AND {PUBLISHED_TIME} IS NULL)
    SELECT article_id, {normalize_text("source")} AS source, published_at AS published_text,
           CASE WHEN stated IS NULL THEN 'first_load' WHEN length(text) = 10 THEN 'date_only'
                ELSE 'other_format' END AS method,
           coalesce(stated, first_loaded) AS recovered_at
    FROM undated"""

COMPACTED_PARTITIONS = """
    SELECT nullif(category, '') AS category, load_timestamp::DATE AS load_date,
           count(*) AS row_count, count(DISTINCT article_id) AS id_count,
           coalesce(sum(length(description)), 0)::BIGINT AS description_chars,
           max(load_timestamp) AS last_loaded
    FROM bronze_articles GROUP BY ALL"""

RETAINED_BRONZE = """
    SELECT * REPLACE (nullif(category, '') AS category) FROM bronze_articles
    QUALIFY load_timestamp >= TIMESTAMP '2025-03-17' OR row_number() OVER (
        PARTITION BY article_id
        ORDER BY ingested_at DESC, title, description, url, source, nullif(category, ''), author,
                 published_at, load_timestamp DESC) = 1"""
