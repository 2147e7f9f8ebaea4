"""DuckDB reference SQL for the dashboard panels."""

from presslake.functions.sql import words
from presslake.warehouse.sql import (
    ARTICLE_FACTS,
    DAILY_TRENDS,
    SOURCE_DIMENSION,
    VALID_ARTICLES,
    exact_mean,
)


def _choice_predicate(choices: str, value: str) -> str:
    has_null = f"list_count({choices}) < len({choices})"
    is_selected = f"if({value} IS NULL, {has_null}, list_contains({choices}, {value}))"
    return f"({choices} IS NULL OR {is_selected})"


_MATCHES = f"""
    {_choice_predicate("categories", "category")} AND {_choice_predicate("sentiment_labels", "sentiment_label")}
    AND (search_text IS NULL OR contains(lower(title), lower(search_text)))"""

SUMMARY_KPIS = f"""
    SELECT count(*) AS total_articles, count(DISTINCT category) AS category_count,
           count(DISTINCT source_name) AS source_count, {exact_mean(3)} AS avg_sentiment
    FROM ({ARTICLE_FACTS})"""

SENTIMENT_DISTRIBUTION = f"""
    SELECT (row_number() OVER (ORDER BY count(*) DESC, sentiment_label))::INTEGER AS rank_no,
           sentiment_label AS sentiment, count(*) AS article_count,
           count(*) / sum(count(*)) OVER () AS label_share
    FROM ({ARTICLE_FACTS}) WHERE sentiment_label IS NOT NULL GROUP BY sentiment_label"""

CATEGORY_DISTRIBUTION = f"""
    SELECT (row_number() OVER (ORDER BY count(*) DESC, category))::INTEGER AS rank_no, category,
           count(*) AS article_count
    FROM ({ARTICLE_FACTS}) WHERE category IS NOT NULL GROUP BY category"""

TREND_SERIES = f"""
    SELECT category,
           (row_number() OVER (PARTITION BY category ORDER BY publish_date))::INTEGER AS point_no,
           publish_date, avg_sentiment_score
    FROM ({DAILY_TRENDS})"""

TOP_SOURCES = f"""
    SELECT (row_number() OVER (ORDER BY total_articles DESC, source_name, category))::INTEGER
               AS rank_no,
           source_name, category, total_articles
    FROM ({SOURCE_DIMENSION}) QUALIFY rank_no <= 15"""

EXPLORER_OPTIONS = f"""
    SELECT 'category' AS filter_name, category AS option_value FROM ({VALID_ARTICLES})
    UNION SELECT 'sentiment_label', sentiment_label FROM ({VALID_ARTICLES})"""

EXPLORER_TABLE = f"""
    SELECT title, category, sentiment_label, sentiment_score::DOUBLE AS sentiment_score,
           publish_date, source_name
    FROM ({ARTICLE_FACTS})
    WHERE category IN ('technology', 'health') AND sentiment_label IN ('POSITIVE', 'NEUTRAL')"""

MATCH_COUNTS_PER_FILTER = f"""
    WITH facts AS ({ARTICLE_FACTS})
    SELECT filter_id, count(title) AS shown, (SELECT count(*) FROM facts) AS total
    FROM explorer_filters LEFT JOIN facts ON {_MATCHES} GROUP BY filter_id"""

FIRST_PAGES = f"""
    SELECT filter_id, (row_number() OVER newest)::INTEGER AS rank_no,
           article_id, title, published_at
    FROM explorer_filters JOIN ({VALID_ARTICLES}) ON {_MATCHES}
    WINDOW newest AS (PARTITION BY filter_id ORDER BY published_at DESC, article_id)
    QUALIFY rank_no <= 20"""

MOST_RELEVANT_ARTICLES = f"""
    WITH texts AS (
        SELECT article_id, {words("concat(title, ' ', description)")} AS tokens, len(tokens) AS size
        FROM scored_articles),
    frequencies AS (
        SELECT article_id, size, word, count(*) AS f, count(*) OVER (PARTITION BY word) AS d
        FROM (SELECT article_id, size, unnest(tokens) AS word FROM texts)
        GROUP BY article_id, size, word),
    wanted AS (
        SELECT DISTINCT filter_id, unnest({words("search_text")}) AS word FROM explorer_filters),
    matches AS (
        SELECT filter_id, article_id,
               sum(ln(1 + ((SELECT count(*) FROM texts) - d + 0.5) / (d + 0.5)) * 2.2 * f
                   / (f + 1.2 * (0.25 + 0.75 * size / (SELECT avg(size) FROM texts)))) AS relevance
        FROM frequencies JOIN wanted USING (word) GROUP BY filter_id, article_id)
    SELECT filter_id, (row_number() OVER best)::INTEGER AS rank_no, article_id, relevance
    FROM matches
    WINDOW best AS (PARTITION BY filter_id ORDER BY round(relevance, 6) DESC, article_id)
    QUALIFY rank_no <= 10"""

_SAMPLE_FILTER = """
    (category IN ('business', 'science') OR category IS NULL)
    AND sentiment_label IN ('NEGATIVE', 'NEUTRAL')"""

PAGE_METRICS = f"""
    WITH kpis AS ({SUMMARY_KPIS}), facts AS ({ARTICLE_FACTS})
    SELECT panel, item, category, publish_date, figure::DOUBLE AS figure FROM (
        SELECT 'trend', NULL::VARCHAR, category, publish_date, avg_sentiment_score
        FROM ({DAILY_TRENDS})
        UNION ALL SELECT 'kpi', 'total_articles', NULL, NULL, total_articles FROM kpis
        UNION ALL SELECT 'kpi', 'category_count', NULL, NULL, category_count FROM kpis
        UNION ALL SELECT 'kpi', 'source_count', NULL, NULL, source_count FROM kpis
        UNION ALL SELECT 'kpi', 'avg_sentiment', NULL, NULL, avg_sentiment FROM kpis
        UNION ALL SELECT 'sentiment', sentiment, NULL, NULL, article_count
                  FROM ({SENTIMENT_DISTRIBUTION})
        UNION ALL SELECT 'category', NULL, category, NULL, article_count
                  FROM ({CATEGORY_DISTRIBUTION})
        UNION ALL SELECT 'source', source_name, category, NULL, total_articles FROM ({TOP_SOURCES})
        UNION ALL SELECT 'explorer', 'total', NULL, NULL, count(*) FROM facts
        UNION ALL SELECT 'explorer', 'shown', NULL, NULL, count(*) FROM facts
                  WHERE {_SAMPLE_FILTER}
    ) AS page (panel, item, category, publish_date, figure)"""
