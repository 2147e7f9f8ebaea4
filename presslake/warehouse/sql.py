"""DuckDB SQL equivalents of the warehouse jobs and models."""

from presslake.functions.sql import LABEL_COUNTS


def select_valid_articles(gold_sql: str) -> str:
    """Return SQL for the gold rows with a non-null title and publication time."""
    return f"""
    SELECT *, published_at::DATE AS publish_date FROM ({gold_sql})
    WHERE title IS NOT NULL AND published_at IS NOT NULL"""


def staged(gold_sql: str) -> str:
    """Return SQL for the staging model."""
    return f"""
    SELECT md5(coalesce(url, title || published_at::VARCHAR)) AS article_id, title, description,
           url, source, author, category, word_count, published_at, publish_date, processing_date,
           sentiment_label, TRY_CAST(sentiment_score::DOUBLE AS DECIMAL(6, 4)) AS sentiment_score
    FROM ({select_valid_articles(gold_sql)})"""


def sources(gold_sql: str) -> str:
    """Return SQL for the source dimension."""
    return f"""
    SELECT md5(source) AS source_key, source AS source_name, category,
           (sum(count(*)) OVER (PARTITION BY source))::BIGINT AS total_articles
    FROM ({select_valid_articles(gold_sql)}) GROUP BY source, category"""


def facts(gold_sql: str) -> str:
    """Return SQL for the fact table."""
    return f"""
    SELECT article_id, title, description, url, author, staged.category, word_count, publish_date,
           published_at, processing_date, sentiment_label, sentiment_score, source_key, source_name
    FROM ({staged(gold_sql)}) AS staged LEFT JOIN ({sources(gold_sql)}) ON source = source_name"""


def exact_mean(scale: int) -> str:
    """Return SQL for the mean score, rounded half up in integer arithmetic to avoid float error."""
    doubled_sum = f"(abs(sum(sentiment_score)) * 20000 * {10**scale})::HUGEINT"
    divisor = "(count(sentiment_score) * 10000)"
    rounded = f"(({doubled_sum} + {divisor}) // (2 * {divisor}))"
    return f"sign(sum(sentiment_score)) * {rounded} / {10**scale}"


def trends(gold_sql: str) -> str:
    """Return SQL for the daily trends."""
    return f"""
    SELECT publish_date, category, count(*) AS article_count,
           {exact_mean(4)} AS avg_sentiment_score, {LABEL_COUNTS}
    FROM ({facts(gold_sql)}) GROUP BY publish_date, category"""


_GOLD = "SELECT * FROM scored_articles"

VALID_ARTICLES = select_valid_articles(_GOLD)
STAGED_ARTICLES = staged(_GOLD)
SOURCE_DIMENSION = sources(_GOLD)
ARTICLE_FACTS = facts(_GOLD)
DAILY_TRENDS = trends(_GOLD)

FACTS_BY_SOURCE = f"""
    SELECT article_id, title, description, url, author, category, word_count, publish_date,
           published_at, processing_date, sentiment_label, sentiment_score,
           md5(source) AS source_key, source AS source_name,
           nullif(count(source) OVER (PARTITION BY source), 0) AS source_articles
    FROM ({STAGED_ARTICLES})"""

DAILY_SENTIMENT = """
    SELECT published_at::DATE AS publish_date, category, count(*) AS article_count,
           avg(sentiment_score) AS avg_sentiment_score
    FROM scored_articles GROUP BY ALL"""

MERGED_DAILY_SENTIMENT = """
    SELECT publish_date, category,
           CASE added_count WHEN 0 THEN 'keep' WHEN article_count THEN 'insert' ELSE 'update' END
               AS merge_action,
           added_count, article_count, avg_sentiment_score
    FROM (SELECT published_at::DATE AS publish_date, category,
                 count(*) FILTER (processing_date >= DATE '2025-02-17') AS added_count,
                 count(*) AS article_count, avg(sentiment_score) AS avg_sentiment_score
          FROM scored_articles GROUP BY ALL)"""

_MART_SIZES = f"""
    SELECT 'dim_sources' AS name, count(*) AS size FROM ({SOURCE_DIMENSION})
    UNION ALL SELECT 'fact_articles', count(*) FROM ({ARTICLE_FACTS})
    UNION ALL SELECT 'agg_daily_trends', count(*) FROM ({DAILY_TRENDS})"""

MODEL_SIZES = f"""
    SELECT name AS model, 'table' AS materialised, size AS row_count FROM ({_MART_SIZES})
    UNION ALL SELECT 'stg_articles', 'view', count(*) FROM ({STAGED_ARTICLES})"""

SYNCED_TABLE_SIZES = f"""
    SELECT 'analytics' AS schema_name, name AS table_name, size AS source_rows, size AS replica_rows
    FROM ({_MART_SIZES})
    UNION ALL SELECT 'public', 'raw_gold_articles', count(*), count(*) FROM scored_articles"""

FANOUT_AUDIT = f"""
    SELECT publish_date, category, count(*) FILTER (NOT is_fact) AS staged_count,
           count(*) FILTER (is_fact) AS fact_count, fact_count / staged_count AS inflation,
           avg(sentiment_score::DOUBLE) FILTER (NOT is_fact) AS staged_avg_score,
           avg(sentiment_score::DOUBLE) FILTER (is_fact) AS fact_avg_score
    FROM (SELECT publish_date, category, sentiment_score, false AS is_fact FROM ({STAGED_ARTICLES})
          UNION ALL SELECT publish_date, category, sentiment_score, true FROM ({ARTICLE_FACTS}))
    GROUP BY publish_date, category"""

STAGING_FAILURES = f"""
    SELECT 'unique' AS test_name, article_id AS bad_value, count(*) AS row_count,
           min(processing_date) AS first_run, max(processing_date) AS last_run
    FROM ({STAGED_ARTICLES}) GROUP BY article_id HAVING count(*) > 1
    UNION ALL
    SELECT 'accepted_values', sentiment_label, count(*), min(processing_date), max(processing_date)
    FROM ({STAGED_ARTICLES}) WHERE sentiment_label NOT IN ('POSITIVE', 'NEGATIVE', 'NEUTRAL')
    GROUP BY sentiment_label"""

STAGING_TEST_RESULTS = f"""
    WITH staged AS ({STAGED_ARTICLES}), bad AS ({STAGING_FAILURES})
    SELECT *, failures = 0 AS passed FROM (
        SELECT 'not_null', 'article_id', count(*) - count(article_id) FROM staged
        UNION ALL SELECT 'not_null', 'title', count(*) - count(title) FROM staged
        UNION ALL SELECT 'not_null', 'published_at', count(*) - count(published_at) FROM staged
        UNION ALL SELECT 'unique', 'article_id', count(*) FROM bad WHERE test_name = 'unique'
        UNION ALL SELECT 'accepted_values', 'sentiment_label', count(*) FROM bad
                  WHERE test_name = 'accepted_values'
    ) AS results (test_name, column_name, failures)"""

_FIRST_LOAD = f"{_GOLD} WHERE processing_date < DATE '2025-02-17'"

STAGING_BACKLOG = f"""
    SELECT publish_date, category, count(*) AS staged_rows,
           count(*) FILTER (article_id NOT IN (SELECT article_id FROM ({facts(_FIRST_LOAD)})))
               AS pending_rows,
           max(processing_date) AS last_run
    FROM ({STAGED_ARTICLES}) GROUP BY publish_date, category"""
