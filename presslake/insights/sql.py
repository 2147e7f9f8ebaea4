"""DuckDB reference SQL for the editorial analyses. The two fitted models have no SQL equivalent."""

from presslake.functions.sql import (
    LABEL_COUNTS,
    POLARITY_COUNTS,
    normalize_text,
    week_start,
    words,
)
from presslake.warehouse.sql import VALID_ARTICLES

_DAILY_COUNTS = f"""
    SELECT category, publish_date, count(*) AS article_count, {POLARITY_COUNTS}
    FROM ({VALID_ARTICLES}) GROUP BY ALL"""

OUTLET_SCORECARD = f"""
    SELECT source AS source_name, count(*) AS article_count,
           count(DISTINCT category) AS category_count, count(DISTINCT publish_date) AS active_days,
           {POLARITY_COUNTS}, (positive_count - negative_count) / count(*) AS net_sentiment,
           avg(sentiment_score) FILTER (
               sentiment_label IN ('POSITIVE', 'NEGATIVE') AND sentiment_score BETWEEN 0 AND 1
           ) AS avg_confidence
    FROM ({VALID_ARTICLES}) GROUP BY source"""

WEEKLY_LEADERBOARD = f"""
    WITH ranked AS (
        SELECT week_start, category,
               (row_number() OVER (league ORDER BY count(*) DESC, source))::INTEGER AS rank_no,
               source AS source_name, count(*) AS article_count,
               count(*) / sum(count(*)) OVER league AS source_share
        FROM (SELECT *, {week_start("publish_date")} AS week_start FROM ({VALID_ARTICLES}))
        WHERE source IS NOT NULL GROUP BY week_start, category, source
        WINDOW league AS (PARTITION BY week_start, category))
    SELECT this.*, prior.rank_no AS previous_rank
    FROM ranked AS this LEFT JOIN ranked AS prior
      ON prior.week_start = this.week_start - 7 AND prior.source_name = this.source_name
     AND prior.category IS NOT DISTINCT FROM this.category
    WHERE this.rank_no <= 15"""

TOP_AUTHORS = f"""
    WITH bylines AS (
        SELECT DISTINCT article_id, category, source,
               {normalize_text("unnest(string_split(author, ','))")} AS author_name
        FROM ({VALID_ARTICLES}))
    SELECT category, (row_number() OVER busiest)::INTEGER AS rank_no, author_name,
           count(*) AS article_count, count(DISTINCT source) AS source_count
    FROM bylines WHERE author_name NOT IN ('', 'unknown') GROUP BY category, author_name
    WINDOW busiest AS (PARTITION BY category ORDER BY count(*) DESC, author_name)
    QUALIFY rank_no <= 15"""

ROLLING_SENTIMENT = f"""
    SELECT category, publish_date, article_count,
           (positive_count - negative_count) / article_count AS net_sentiment,
           (sum(article_count) OVER days)::BIGINT AS week_count,
           sum(positive_count - negative_count) OVER days / week_count AS week_net_sentiment
    FROM ({_DAILY_COUNTS})
    WINDOW days AS (PARTITION BY category ORDER BY publish_date RANGE INTERVAL 6 DAYS PRECEDING)"""

WEEKLY_TOTALS = f"""
    SELECT ['week_category', 'week', 'category', 'total'][grouping(week_start, category) + 1]
               AS grain,
           week_start, category, count(*) AS article_count, count(DISTINCT source) AS source_count,
           {LABEL_COUNTS}
    FROM (SELECT *, {week_start("publish_date")} AS week_start FROM ({VALID_ARTICLES}))
    GROUP BY CUBE (week_start, category) HAVING count(*) > 0"""

VOLUME_SPIKES = f"""
    WITH daily AS ({_DAILY_COUNTS}),
    baselines AS (
        SELECT this.category, this.publish_date, this.article_count,
               coalesce(prior.article_count, 0) AS earlier
        FROM (SELECT *, unnest(range(1, 15))::INTEGER AS back FROM daily) AS this
        LEFT JOIN daily AS prior ON prior.publish_date = this.publish_date - back
                                AND prior.category IS NOT DISTINCT FROM this.category)
    SELECT category, publish_date, article_count, avg(earlier) AS baseline_mean,
           (article_count - avg(earlier)) / greatest(stddev_pop(earlier), 1) AS z_score
    FROM baselines GROUP BY category, publish_date, article_count HAVING round(z_score, 6) > 3"""

TRENDING_WORDS = f"""
    WITH daily AS (
        SELECT publish_date, word, count(DISTINCT article_id) AS article_count
        FROM (SELECT article_id, publish_date, unnest({words("title")}) AS word
              FROM ({VALID_ARTICLES}))
        GROUP BY ALL),
    rated AS (
        SELECT this.publish_date, this.word, this.article_count,
               coalesce(sum(prior.article_count), 0)::BIGINT AS prior_count,
               7 * (this.article_count + 1) / (prior_count + 7) AS lift
        FROM daily AS this LEFT JOIN daily AS prior
          ON prior.word = this.word AND this.publish_date - prior.publish_date BETWEEN 1 AND 7
        GROUP BY this.publish_date, this.word, this.article_count)
    SELECT publish_date, (row_number() OVER rising)::INTEGER AS rank_no, * EXCLUDE (publish_date)
    FROM rated WINDOW rising AS (PARTITION BY publish_date ORDER BY lift DESC, word)
    QUALIFY rank_no <= 10"""

REPRINTED_HEADLINES = f"""
    SELECT {normalize_text("title")} AS headline, count(DISTINCT source) AS source_count,
           count(*) AS article_count, first(source ORDER BY published_at, source) AS first_source,
           min(published_at) AS first_published, max(published_at) AS last_published, {POLARITY_COUNTS}
    FROM ({VALID_ARTICLES}) WHERE source IS NOT NULL AND length(headline) > 10
    GROUP BY headline HAVING source_count > 1"""

STORY_GROUPS = f"""
    WITH RECURSIVE titled AS (
        SELECT DISTINCT url, {normalize_text("title")} AS headline FROM bronze_articles WHERE url <> ''),
    links AS (
        SELECT DISTINCT a.url AS here, b.url AS there
        FROM titled AS a JOIN titled AS b USING (headline) WHERE length(headline) > 10),
    reachable (url, other) AS (
        SELECT url, url FROM titled
        UNION SELECT url, there FROM reachable JOIN links ON here = other)
    SELECT url, min(other) AS story_url, count(DISTINCT other) AS story_size
    FROM reachable GROUP BY url"""
