"""DuckDB SQL equivalents of the scoring queries."""

from presslake.functions.sql import WHITE_SPACE, week_start, words

_SCORABLE = f"coalesce(length(trim(description, {WHITE_SPACE})) >= 5, false)"


def _with_weights(source_sql: str) -> str:
    """Build a query that adds the ``weights`` of sentiment terms in each truncated description."""
    return f"""
    WITH texts AS MATERIALIZED ({source_sql}),
    hits AS (
        SELECT description, list(weight) AS weights
        FROM (SELECT description, unnest({words("left(description, 512)")}) AS term
              FROM (SELECT DISTINCT description FROM texts WHERE {_SCORABLE}))
        JOIN sentiment_terms USING (term) GROUP BY description)
    SELECT texts.*, coalesce(weights, []) AS weights
    FROM texts LEFT JOIN hits USING (description)"""


def word_list_scoring_sql(source_sql: str) -> str:
    """Build a query that adds ``sentiment_label`` and ``sentiment_score`` using the word list."""
    return f"""
    SELECT * EXCLUDE (weights, p, n),
           CASE WHEN p > n THEN 'POSITIVE' WHEN p < n THEN 'NEGATIVE' ELSE 'NEUTRAL' END
               AS sentiment_label,
           CAST(if(p = n, 0.5, 0.5 + 0.5 * abs(p - n) / (p + n)) AS FLOAT) AS sentiment_score
    FROM (SELECT *, len(list_filter(weights, lambda w: w > 0)) AS p,
                    len(list_filter(weights, lambda w: w < 0)) AS n
          FROM ({_with_weights(source_sql)}))"""


_BRONZE_TEXTS = f"SELECT DISTINCT description FROM bronze_articles WHERE {_SCORABLE}"

PREDICTIONS_PER_TEXT = f"""
    WITH archived AS (
        SELECT left(description, 512) AS text, sentiment_label, sentiment_score FROM scored_articles
        WHERE {_SCORABLE} AND sentiment_label IN ('POSITIVE', 'NEGATIVE', 'NEUTRAL')
          AND sentiment_score BETWEEN 0 AND 1
        QUALIFY row_number() OVER (PARTITION BY text ORDER BY processing_date DESC, article_id) = 1)
    SELECT DISTINCT md5(left(description, 512)) AS text_md5, archived.text IS NOT NULL AS reused,
           coalesce(archived.sentiment_label, fresh.sentiment_label) AS sentiment_label,
           coalesce(archived.sentiment_score, fresh.sentiment_score) AS sentiment_score
    FROM ({word_list_scoring_sql(_BRONZE_TEXTS)}) AS fresh
    LEFT JOIN archived ON archived.text = left(description, 512)"""

TERM_WEIGHT_PREDICTIONS = f"""
    SELECT article_id,
           CASE WHEN NOT {_SCORABLE} THEN 'guarded' WHEN z IS NULL THEN 'failed' ELSE 'scored' END
               AS outcome,
           CASE WHEN z >= 0 THEN 'POSITIVE' WHEN z < 0 THEN 'NEGATIVE' ELSE 'NEUTRAL' END
               AS sentiment_label,
           CAST(coalesce(1 / (1 + exp(-abs(z))), 0.5) AS FLOAT) AS sentiment_score
    FROM (SELECT *, list_sum(weights) AS z FROM ({_with_weights("FROM scored_articles")}))"""

LABEL_DISTRIBUTION = """
    SELECT sentiment_label, count(*) AS article_count FROM scored_articles GROUP BY ALL"""

_STORED_LABELS = (
    "SELECT description, sentiment_label AS stored_label FROM scored_articles"
)

SCORER_AGREEMENT = f"""
    SELECT stored_label, sentiment_label AS new_label, count(*) AS article_count,
           count(*) / sum(count(*)) OVER (PARTITION BY stored_label) AS stored_share
    FROM ({word_list_scoring_sql(_STORED_LABELS)}) GROUP BY stored_label, sentiment_label"""

WEEKLY_SCORE_DRIFT = f"""
    WITH scores AS (
        SELECT {week_start("processing_date")} AS week_start, sentiment_score::DOUBLE AS score
        FROM scored_articles WHERE sentiment_score BETWEEN 0 AND 1),
    shares AS (
        SELECT week_start, bin, count(*) AS article_count, avg(score) AS avg_score,
               count(*) FILTER (least(floor(score * 16), 15) = bin) / count(*) AS share
        FROM (SELECT *, unnest(range(16)) AS bin FROM scores) GROUP BY ALL)
    SELECT this.week_start, min(this.article_count) AS article_count,
           min(this.avg_score) AS avg_score, sum(abs(this.share - prior.share)) / 2 AS drift
    FROM shares AS this
    LEFT JOIN shares AS prior ON prior.week_start = this.week_start - 7 AND prior.bin = this.bin
    GROUP BY this.week_start"""
