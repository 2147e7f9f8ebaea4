"""DuckDB reference queries for the exact (non-sketch) monitoring reports."""

from presslake.functions.sql import (
    PUBLISHED_PATTERN,
    PUBLISHED_TIME,
    WHITE_SPACE,
    normalize_text,
)
from presslake.ingest.sql import (
    LISTED_ARTICLES,
    READABLE_MESSAGES,
    RESPONSES,
    SENT_ARTICLES,
)
from presslake.refine.sql import SILVER_ARTICLES, latest_records_sql
from presslake.schemas import RECORD
from presslake.warehouse.sql import sources, select_valid_articles

PRODUCTION_COUNTS = f"""
    SELECT run_id, cycle_no, category, count(*) FILTER (doc IS NULL) AS failed_responses,
           sum(coalesce(on_list, 0))::BIGINT AS listed,
           sum(coalesce(on_list, 0) - coalesce(on_topic, 0))::BIGINT AS skipped,
           sum(coalesce(on_topic, 0))::BIGINT AS sent
    FROM ({RESPONSES})
    LEFT JOIN (SELECT response_id, count(*) AS on_list FROM ({LISTED_ARTICLES}) GROUP BY ALL)
        USING (response_id)
    LEFT JOIN (SELECT response_id, count(*) AS on_topic FROM ({SENT_ARTICLES}) GROUP BY ALL)
        USING (response_id)
    GROUP BY run_id, cycle_no, category"""

FEED_OUTAGES = f"""
    WITH polls AS (
        SELECT *, count(doc) OVER series AS good_so_far, row_number() OVER series AS poll_no,
               lead(fetched_at) OVER series AS next_at
        FROM ({RESPONSES})
        WINDOW series AS (PARTITION BY run_id, category ORDER BY fetched_at, response_id))
    SELECT first(response_id ORDER BY poll_no) AS first_response_id, run_id, category,
           min(fetched_at) AS started_at, last(next_at ORDER BY poll_no) AS recovered_at,
           count(*) AS failed_polls, count(*) FILTER (http_status = 429) AS rate_limited
    FROM polls WHERE doc IS NULL GROUP BY run_id, category, good_so_far"""

FEED_TURNOVER = f"""
    WITH polls AS (
        SELECT response_id, category, coalesce(urls, []) AS now,
               coalesce(lag(urls) OVER series, []) AS earlier
        FROM ({RESPONSES})
        LEFT JOIN (SELECT response_id, list(DISTINCT url) AS urls
                   FROM ({SENT_ARTICLES}) GROUP BY ALL) USING (response_id)
        WHERE doc IS NOT NULL
        WINDOW series AS (PARTITION BY run_id, category ORDER BY fetched_at, response_id))
    SELECT response_id, category, len(now) AS url_count,
           len(now) - len(list_intersect(now, earlier)) AS new_urls,
           len(earlier) - len(list_intersect(now, earlier)) AS dropped_urls
    FROM polls"""

HEADLINE_PROMINENCE = f"""
    SELECT category, url, count(*) AS polls_listed, min(place)::INTEGER AS best_place,
           avg(place) AS mean_place, min(fetched_at) AS first_listed, max(fetched_at) AS last_listed
    FROM (SELECT response_id, category, fetched_at, url, min(place) AS place
          FROM ({SENT_ARTICLES}) GROUP BY ALL)
    GROUP BY category, url"""

OFFSET_GAPS = """
    SELECT msg_partition,
           lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) + 1
               AS first_missing,
           msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing_count,
           appended_at AS resumed_at
    FROM topic_messages QUALIFY missing_count > 0"""

SCHEMA_DRIFT = f"""
    WITH messages AS (
        SELECT msg_partition, msg_offset, appended_at::DATE AS message_date,
               json_keys(doc) AS names, json_type(doc, '$.*') AS types,
               count(*) OVER (PARTITION BY message_date) AS day_count
        FROM ({READABLE_MESSAGES})),
    fields AS (
        SELECT * FROM (SELECT *, unnest(names) AS field_name, unnest(types) AS type,
                              generate_subscripts(names, 1) AS place FROM messages)
        QUALIFY place = max(place) OVER (PARTITION BY msg_partition, msg_offset, field_name))
    SELECT message_date, field_name,
           CASE WHEN type = 'VARCHAR' THEN 'string'
                WHEN type IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(type)
                ELSE 'number' END AS json_type,
           field_name IN {tuple(RECORD.names)} AS declared, count(*) AS message_count,
           count(*) / min(day_count) AS day_share
    FROM fields GROUP BY ALL"""

_LATEST_RECORDS = latest_records_sql("SELECT * FROM bronze_articles")

ROW_FUNNEL = f"""
    SELECT *, row_count - lag(row_count) OVER (ORDER BY stage_no) AS row_change FROM (
        SELECT 1, 'bronze', count(*) FROM bronze_articles
        UNION ALL SELECT 2, 'deduplicated', count(*) FROM ({_LATEST_RECORDS})
        UNION ALL SELECT 3, 'titled', count(*) FROM ({_LATEST_RECORDS}) WHERE length(title) > 10
        UNION ALL SELECT 4, 'silver', count(*) FROM ({SILVER_ARTICLES})
        UNION ALL SELECT 5, 'staged', count(*) FROM ({select_valid_articles(SILVER_ARTICLES)})
        UNION ALL SELECT 6, 'facts', count(*) FROM ({select_valid_articles(SILVER_ARTICLES)})
                  LEFT JOIN ({sources(SILVER_ARTICLES)}) ON source = source_name
    ) AS stages (stage_no, stage, row_count)"""

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(*) FILTER (trim({name}, {WHITE_SPACE}) = '') AS blank_count,
           count(DISTINCT {name}) AS distinct_count, max(length({name}))::INTEGER AS max_chars
    FROM bronze_articles""" for name in RECORD.names)

UNSTABLE_IDS = """
    SELECT url, count(DISTINCT article_id) AS id_count, count(*) AS deliveries,
           first(article_id ORDER BY load_timestamp, article_id) AS first_id,
           first(article_id ORDER BY load_timestamp DESC, article_id) AS last_id
    FROM bronze_articles WHERE url IS NOT NULL AND article_id IS NOT NULL
    GROUP BY url HAVING id_count > 1"""

LOST_TO_DEDUP = """
    SELECT article_id,
           CASE WHEN title IS NULL THEN 'null_title' WHEN length(title) <= 10 THEN 'short_title'
                WHEN url IS NULL THEN 'null_url' END AS reason,
           count(*) OVER copies AS deliveries,
           count(*) FILTER (url IS NOT NULL AND length(title) > 10) OVER copies AS valid_deliveries
    FROM bronze_articles WINDOW copies AS (PARTITION BY article_id)
    QUALIFY row_number() OVER (copies ORDER BY ingested_at DESC, title, description, url) = 1
        AND reason IS NOT NULL AND valid_deliveries > 0"""

PUBLISHED_FORMATS = f"""
    SELECT source, count(*) AS deliveries, count(parsed) AS parsed_count,
           count(*) FILTER (text = '') AS missing_count,
           count(*) FILTER (shaped AND parsed IS NULL) AS impossible_count,
           count(*) FILTER (NOT shaped AND text <> '') AS other_format_count,
           count(parsed) / count(*) AS parsed_share
    FROM (SELECT {normalize_text("source")} AS source, {PUBLISHED_TIME} AS parsed,
                 coalesce(published_at, '') AS text,
                 regexp_full_match(text, {PUBLISHED_PATTERN}) AS shaped
          FROM bronze_articles)
    GROUP BY source"""

INGEST_DELAYS = f"""
    WITH firsts AS (
        SELECT load_timestamp::DATE AS load_date,
               date_diff('second', published, date_trunc('second', load_timestamp)) AS delay
        FROM (SELECT *, {PUBLISHED_TIME} AS published FROM bronze_articles)
        WHERE url <> '' AND published IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY load_timestamp, published) = 1)
    SELECT load_date, count(*) AS article_count, count(*) FILTER (delay < 0) AS future_dated,
           list(delay ORDER BY delay)[ceil(count(*) * 50 / 100)::BIGINT] AS p50_seconds,
           list(delay ORDER BY delay)[ceil(count(*) * 95 / 100)::BIGINT] AS p95_seconds,
           list(delay ORDER BY delay)[ceil(count(*) * 99 / 100)::BIGINT] AS p99_seconds
    FROM firsts GROUP BY load_date"""

REDELIVERY_RATES = """
    SELECT load_date, count(*) AS deliveries,
           count(*) FILTER (coalesce(url, '') = '') AS without_url,
           count(DISTINCT url) FILTER (url <> '' AND load_date = first_date) AS new_urls,
           deliveries - without_url - new_urls AS redeliveries,
           deliveries - count(DISTINCT whole_row) AS exact_repeats
    FROM (SELECT url, bronze_articles AS whole_row, load_timestamp::DATE AS load_date,
                 min(load_date) OVER (PARTITION BY url) AS first_date
          FROM bronze_articles)
    GROUP BY load_date"""

CATEGORY_OVERLAP = f"""
    WITH listed AS (
        SELECT *, count(*) OVER (PARTITION BY list) AS urls
        FROM (SELECT DISTINCT url, {normalize_text("category")} AS list FROM bronze_articles)
        WHERE url <> '' AND list <> '')
    SELECT a.list AS category_a, b.list AS category_b, a.urls AS urls_a, b.urls AS urls_b,
           count(*) AS shared_urls, count(*) / (a.urls + b.urls - count(*)) AS jaccard
    FROM listed AS a JOIN listed AS b ON a.url = b.url AND a.list < b.list
    GROUP BY a.list, b.list, a.urls, b.urls"""

CONSUMER_OUTAGES = """
    SELECT lag(load_timestamp) OVER (ORDER BY load_timestamp) AS stopped_at,
           load_timestamp AS resumed_at,
           count(*) OVER (PARTITION BY date_trunc('minute', load_timestamp)) AS catch_up_rows
    FROM bronze_articles QUALIFY resumed_at > stopped_at + INTERVAL 1 HOUR"""

OUTLET_FRESHNESS = """
    SELECT source AS source_name, min(processing_date) AS first_run,
           max(processing_date) AS last_run, count(DISTINCT processing_date) AS active_days,
           (latest - last_run)::INTEGER AS quiet_days,
           if(active_days = 1, 1, pow(1 - quiet_days / (latest - first_run), active_days - 1))
               AS chance,
           chance < 0.01 AS is_silent
    FROM (SELECT *, max(processing_date) OVER () AS latest FROM scored_articles)
    WHERE source IS NOT NULL GROUP BY source, latest"""
