"""DuckDB SQL for the expected output of each streaming job once the topic is drained."""

from presslake.functions.sql import LABEL_COUNTS, PUBLISHED_TIME, normalize_text
from presslake.ingest.sql import DECODED_MESSAGES, READABLE_MESSAGES, decoded
from presslake.refine.sql import cleaned
from presslake.scoring.sql import word_list_scoring_sql
from presslake.warehouse.sql import VALID_ARTICLES

_VALID_MESSAGES = (
    f"SELECT * FROM ({READABLE_MESSAGES}) WHERE url IS NOT NULL AND length(title) > 10"
)
_DAILY_KEY_COLUMNS = f"({PUBLISHED_TIME})::DATE AS publish_date, nullif({normalize_text('category')}, '') AS category"
_ARTICLES = (
    f"SELECT DISTINCT url, description, {_DAILY_KEY_COLUMNS} FROM ({_VALID_MESSAGES})"
)

# Bronze rows, excluding ``load_timestamp`` because it depends on when the job runs.
LANDED_RECORDS = f"""
    SELECT article_id, title, description, url, source, nullif(category, '') AS category, author,
           published_at, ingested_at
    FROM ({DECODED_MESSAGES})"""

CONSUMED_OFFSETS = """
    SELECT if(appended_at < DATE '2025-03-28', 1, 2) AS run_no, msg_partition,
           count(*) AS message_count, min(msg_offset) AS first_offset,
           max(msg_offset) AS last_offset
    FROM topic_messages WHERE appended_at >= DATE '2025-03-26' GROUP BY ALL"""

_QUARANTINE_REASON = """
    CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
         WHEN doc IS NULL THEN 'malformed' WHEN url IS NULL THEN 'no_url'
         WHEN article_id IS NULL THEN 'no_id'
         WHEN coalesce(length(title), 0) <= 10 THEN 'bad_title' END"""

QUARANTINED_MESSAGES = f"""
    SELECT msg_partition, msg_offset, {_QUARANTINE_REASON} AS reason,
           octet_length(msg_value)::INTEGER AS value_bytes
    FROM ({DECODED_MESSAGES}) WHERE reason IS NOT NULL"""

_CORRECTIONS = decoded(
    "(SELECT *, corrected_value AS msg_value FROM message_corrections)"
)
_RECORD_COLUMNS = """article_id, title, description, url, source, nullif(category, '') AS category, author,
             published_at, ingested_at"""

MESSAGE_OUTCOMES = f"""
    WITH mended AS (
        SELECT * FROM ({_CORRECTIONS}) WHERE ({_QUARANTINE_REASON}) IS NULL
        QUALIFY row_number() OVER (
            PARTITION BY msg_partition, msg_offset ORDER BY submitted_at, correction_id) = 1)
    SELECT msg_partition, msg_offset,
           if(correction_id IS NULL, 'quarantined', 'replayed') AS outcome, reason, correction_id,
           {_RECORD_COLUMNS}
    FROM ({QUARANTINED_MESSAGES}) LEFT JOIN mended USING (msg_partition, msg_offset)
    UNION ALL
    SELECT msg_partition, msg_offset, 'accepted', NULL, NULL, {_RECORD_COLUMNS}
    FROM ({DECODED_MESSAGES}) WHERE ({_QUARANTINE_REASON}) IS NULL"""

STREAMED_SILVER = cleaned(READABLE_MESSAGES)

SCORED_MESSAGES = f"""
    SELECT msg_partition, msg_offset, article_id, sentiment_label, sentiment_score
    FROM ({word_list_scoring_sql(_VALID_MESSAGES)})"""

TAGGED_MESSAGES = f"""
    SELECT msg_partition, msg_offset, source_name, md5(source_name) AS source_key,
           coalesce(known, 0) AS known_articles,
           source_name IS NOT NULL AND known IS NULL AS new_source
    FROM (SELECT *, {normalize_text("source")} AS source_name FROM ({READABLE_MESSAGES}))
    LEFT JOIN (SELECT source AS source_name, count(*) AS known
               FROM ({VALID_ARTICLES}) GROUP BY ALL) USING (source_name)"""

LIVE_TRENDS = f"""
    SELECT publish_date, category, count(*) AS article_count,
           avg(sentiment_score) AS avg_sentiment_score, {LABEL_COUNTS}
    FROM ({word_list_scoring_sql(_ARTICLES)}) WHERE publish_date IS NOT NULL GROUP BY ALL"""

INGEST_RATES = f"""
    SELECT time_bucket(INTERVAL 5 MINUTES, appended_at) - to_minutes(5 * back) AS window_start,
           window_start + INTERVAL 30 MINUTES AS window_end, count(*) AS message_count,
           count(*) FILTER (doc IS NULL) AS unreadable_count,
           coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS total_bytes
    FROM (SELECT *, unnest(range(6)) AS back FROM ({DECODED_MESSAGES})) GROUP BY window_start"""

HEADLINE_SESSIONS = f"""
    WITH marked AS (
        SELECT url, appended_at,
               appended_at - lag(appended_at) OVER (PARTITION BY url ORDER BY appended_at)
                   > INTERVAL 30 MINUTES AS after_gap
        FROM ({READABLE_MESSAGES}) WHERE url <> '')
    SELECT url, min(appended_at) AS first_seen, max(appended_at) AS last_seen,
           count(*) AS message_count
    FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY url ORDER BY appended_at) AS stay
          FROM marked)
    GROUP BY url, stay"""

REPRINT_ALERTS = f"""
    WITH sightings AS (
        SELECT * FROM (SELECT msg_partition, msg_offset, {normalize_text("title")} AS headline,
                              {normalize_text("source")} AS source, url, appended_at
                       FROM ({READABLE_MESSAGES}))
        WHERE length(headline) > 10 AND source <> '' AND url <> '')
    SELECT * EXCLUDE (appended_at) FROM sightings AS this
    WHERE EXISTS (
        SELECT * FROM sightings AS prior
        WHERE prior.headline = this.headline AND prior.source <> this.source
          AND prior.appended_at < this.appended_at
          AND prior.appended_at >= this.appended_at - INTERVAL 6 HOURS)"""

SERVED_COUNTS = f"""
    SELECT publish_date, category, count(DISTINCT url) FILTER (in_history) AS batch_urls,
           count(DISTINCT url) - batch_urls AS stream_urls, count(DISTINCT url) AS total_urls
    FROM (SELECT url, {_DAILY_KEY_COLUMNS}, true AS in_history FROM bronze_articles
          UNION ALL SELECT url, {_DAILY_KEY_COLUMNS}, false FROM ({READABLE_MESSAGES}))
    WHERE url <> '' AND publish_date IS NOT NULL GROUP BY publish_date, category"""
