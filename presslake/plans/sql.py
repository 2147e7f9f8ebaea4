"""DuckDB reference queries for the pipeline results."""

from presslake.functions.sql import normalize_text
from presslake.ingest.sql import PUBLISHED_MESSAGES
from presslake.refine.sql import SILVER_ARTICLES, cleaned
from presslake.scoring.sql import word_list_scoring_sql
from presslake.warehouse.sql import SYNCED_TABLE_SIZES, facts, sources, trends

DAILY_JOURNAL = f"""
    SELECT 1 AS step_no, 'clean_bronze_to_silver' AS step,
           (SELECT count(*) FROM bronze_articles) AS rows_read, count(*) AS rows_written
    FROM ({SILVER_ARTICLES})
    UNION ALL
    SELECT 2, 'enrich_silver_to_gold', count(*), count(*) FROM ({SILVER_ARTICLES})
    UNION ALL
    SELECT 3, 'sync_warehouse_to_replica', sum(source_rows)::BIGINT, sum(replica_rows)::BIGINT
    FROM ({SYNCED_TABLE_SIZES})"""

TRENDS_FROM_FEED = trends(word_list_scoring_sql(cleaned(PUBLISHED_MESSAGES)))


def _remaining_rows_sql(layer: str) -> str:
    return f"""
    SELECT * FROM {layer} WHERE NOT coalesce(
        if({normalize_text("source")} <> '', {normalize_text("source")} IN (FROM outlet), url IN (FROM urls)), false)"""


def _erasure_report_sql(
    layer: str, before_sql: str, after_sql: str, change_filter: str = "false"
) -> str:
    return f"""
    SELECT '{layer}' AS layer, category, count(*) FILTER (side = 'before') AS rows_before,
           rows_before - count(*) FILTER (side = 'after') AS rows_removed,
           count(*) FILTER (side = 'changed') AS rows_changed,
           count(*) FILTER (side = 'after') AS rows_after
    FROM (SELECT category, 'before' AS side FROM ({before_sql})
          UNION ALL SELECT category, 'after' FROM ({after_sql})
          UNION ALL SELECT category, 'changed' FROM (({after_sql}) EXCEPT ({before_sql})) WHERE {change_filter})
    GROUP BY category"""


ERASED_ROWS = f"""
    WITH bronze AS (SELECT * REPLACE (nullif(category, '') AS category) FROM bronze_articles),
    silver AS ({SILVER_ARTICLES}),
    gold AS (SELECT * REPLACE (nullif(category, '') AS category) FROM scored_articles),
    outlet AS (SELECT {normalize_text("source")} AS name FROM bronze WHERE name <> ''
               GROUP BY name ORDER BY count(*) DESC, name LIMIT 1),
    urls AS (SELECT url FROM (SELECT source, url FROM bronze UNION SELECT source, url FROM gold)
             WHERE url <> '' AND {normalize_text("source")} IN (FROM outlet)),
    kept AS ({_remaining_rows_sql("gold")})
    {_erasure_report_sql("bronze", "FROM bronze", _remaining_rows_sql("bronze"))}
    UNION ALL {_erasure_report_sql("silver", "FROM silver", _remaining_rows_sql("silver"))}
    UNION ALL {_erasure_report_sql("gold", "FROM gold", "FROM kept")}
    UNION ALL {_erasure_report_sql("raw_gold_articles", "FROM gold", "FROM kept")}
    UNION ALL {_erasure_report_sql("fact_articles", facts("FROM gold"), facts("FROM kept"))}
    UNION ALL {_erasure_report_sql("dim_sources", sources("FROM gold"), sources("FROM kept"), "true")}
    UNION ALL {_erasure_report_sql("agg_daily_trends", trends("FROM gold"), trends("FROM kept"), "true")}"""
