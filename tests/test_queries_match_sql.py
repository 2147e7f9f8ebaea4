"""Check that every deterministic query matches its reference SQL run in DuckDB."""

import pytest

from presslake.dashboard import queries as dashboard
from presslake.dashboard import sql as dashboard_sql
from presslake.ingest import queries as ingest
from presslake.ingest import sql as ingest_sql
from presslake.insights import queries as insights
from presslake.insights import sql as insights_sql
from presslake.monitoring import queries as monitoring
from presslake.monitoring import sql as monitoring_sql
from presslake.plans import queries as plans
from presslake.plans import sql as plans_sql
from presslake.refine import queries as refine
from presslake.refine import sql as refine_sql
from presslake.scoring import queries as scoring
from presslake.scoring import sql as scoring_sql
from presslake.streaming import queries as streaming
from presslake.streaming import sql as streaming_sql
from presslake.warehouse import queries as warehouse
from presslake.warehouse import sql as warehouse_sql
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    ingest.publish_feed_messages: ingest_sql.PUBLISHED_MESSAGES,
    refine.clean_bronze_to_silver: refine_sql.SILVER_ARTICLES,
    refine.enrich_silver_to_gold: refine_sql.GOLD_ARTICLES,
    refine.merge_new_bronze_into_silver: refine_sql.SILVER_MERGE,
    refine.upsert_articles_by_url: refine_sql.ARCHIVE_BY_URL,
    refine.score_pending_articles: refine_sql.ARCHIVE_PREDICTIONS,
    refine.rescore_one_category: refine_sql.RESCORED_GOLD,
    refine.dedup_articles_by_url: refine_sql.BEST_RECORD_PER_URL,
    refine.article_revision_history: refine_sql.REVISION_HISTORY,
    refine.revision_tone_changes: refine_sql.SENTIMENT_CHANGES,
    refine.recover_published_times: refine_sql.RECOVERED_TIMES,
    refine.compact_bronze: refine_sql.COMPACTED_PARTITIONS,
    refine.expire_bronze: refine_sql.RETAINED_BRONZE,
    scoring.score_new_descriptions_only: scoring_sql.PREDICTIONS_PER_TEXT,
    scoring.score_with_supplied_model: scoring_sql.TERM_WEIGHT_PREDICTIONS,
    scoring.gold_label_distribution: scoring_sql.LABEL_DISTRIBUTION,
    scoring.scorer_agreement: scoring_sql.SCORER_AGREEMENT,
    scoring.score_drift_weekly: scoring_sql.WEEKLY_SCORE_DRIFT,
    warehouse.load_gold_to_warehouse: warehouse_sql.DAILY_SENTIMENT,
    warehouse.merge_late_daily_sentiment: warehouse_sql.MERGED_DAILY_SENTIMENT,
    warehouse.merge_daily_trends: warehouse_sql.DAILY_TRENDS,
    warehouse.build_marts: warehouse_sql.MODEL_SIZES,
    warehouse.staging_view_backlog: warehouse_sql.STAGING_BACKLOG,
    warehouse.sync_warehouse_to_replica: warehouse_sql.SYNCED_TABLE_SIZES,
    warehouse.stg_articles: warehouse_sql.STAGED_ARTICLES,
    warehouse.dim_sources: warehouse_sql.SOURCE_DIMENSION,
    warehouse.fact_articles: warehouse_sql.ARTICLE_FACTS,
    warehouse.fact_articles_by_source: warehouse_sql.FACTS_BY_SOURCE,
    warehouse.agg_daily_trends: warehouse_sql.DAILY_TRENDS,
    warehouse.trend_fanout_audit: warehouse_sql.FANOUT_AUDIT,
    warehouse.validate_staging_articles: warehouse_sql.STAGING_TEST_RESULTS,
    warehouse.staging_test_failures: warehouse_sql.STAGING_FAILURES,
    dashboard.dashboard_visit: dashboard_sql.PAGE_METRICS,
    dashboard.dashboard_kpis: dashboard_sql.SUMMARY_KPIS,
    dashboard.sentiment_distribution: dashboard_sql.SENTIMENT_DISTRIBUTION,
    dashboard.category_distribution: dashboard_sql.CATEGORY_DISTRIBUTION,
    dashboard.sentiment_trend_series: dashboard_sql.TREND_SERIES,
    dashboard.top_sources: dashboard_sql.TOP_SOURCES,
    dashboard.explorer_options: dashboard_sql.EXPLORER_OPTIONS,
    dashboard.article_explorer: dashboard_sql.EXPLORER_TABLE,
    dashboard.explorer_shown_of_total: dashboard_sql.MATCH_COUNTS_PER_FILTER,
    dashboard.explorer_search: dashboard_sql.FIRST_PAGES,
    dashboard.ranked_article_search: dashboard_sql.MOST_RELEVANT_ARTICLES,
    monitoring.produced_per_category: monitoring_sql.PRODUCTION_COUNTS,
    monitoring.feed_outages: monitoring_sql.FEED_OUTAGES,
    monitoring.feed_turnover: monitoring_sql.FEED_TURNOVER,
    monitoring.headline_prominence: monitoring_sql.HEADLINE_PROMINENCE,
    monitoring.topic_offset_gaps: monitoring_sql.OFFSET_GAPS,
    monitoring.message_schema_drift: monitoring_sql.SCHEMA_DRIFT,
    monitoring.consumer_outages: monitoring_sql.CONSUMER_OUTAGES,
    monitoring.source_freshness: monitoring_sql.OUTLET_FRESHNESS,
    monitoring.layer_row_funnel: monitoring_sql.ROW_FUNNEL,
    monitoring.bronze_column_profile: monitoring_sql.COLUMN_PROFILE,
    monitoring.unstable_article_ids: monitoring_sql.UNSTABLE_IDS,
    monitoring.articles_lost_to_dedup: monitoring_sql.LOST_TO_DEDUP,
    monitoring.published_at_format_audit: monitoring_sql.PUBLISHED_FORMATS,
    monitoring.ingest_delay_percentiles: monitoring_sql.INGEST_DELAYS,
    monitoring.redelivery_rates: monitoring_sql.REDELIVERY_RATES,
    monitoring.category_overlap: monitoring_sql.CATEGORY_OVERLAP,
    insights.source_sentiment_scorecard: insights_sql.OUTLET_SCORECARD,
    insights.weekly_top_sources: insights_sql.WEEKLY_LEADERBOARD,
    insights.top_authors: insights_sql.TOP_AUTHORS,
    insights.rolling_net_sentiment: insights_sql.ROLLING_SENTIMENT,
    insights.weekly_trend_totals: insights_sql.WEEKLY_TOTALS,
    insights.category_volume_spikes: insights_sql.VOLUME_SPIKES,
    insights.trending_title_words: insights_sql.TRENDING_WORDS,
    insights.reprinted_headlines: insights_sql.REPRINTED_HEADLINES,
    insights.story_groups: insights_sql.STORY_GROUPS,
    plans.daily_refresh: plans_sql.DAILY_JOURNAL,
    plans.feed_to_daily_trends: plans_sql.TRENDS_FROM_FEED,
    plans.erase_source: plans_sql.ERASED_ROWS,
    streaming.stream_from_latest_offsets: streaming_sql.CONSUMED_OFFSETS,
    streaming.stream_quarantine_messages: streaming_sql.QUARANTINED_MESSAGES,
    streaming.replay_quarantine: streaming_sql.MESSAGE_OUTCOMES,
    streaming.stream_upsert_silver: streaming_sql.STREAMED_SILVER,
    streaming.stream_score_articles: streaming_sql.SCORED_MESSAGES,
    streaming.stream_source_lookup: streaming_sql.TAGGED_MESSAGES,
    streaming.stream_daily_trends: streaming_sql.LIVE_TRENDS,
    streaming.stream_ingest_rates: streaming_sql.INGEST_RATES,
    streaming.stream_headline_sessions: streaming_sql.HEADLINE_SESSIONS,
    streaming.stream_reprint_alerts: streaming_sql.REPRINT_ALERTS,
    streaming.batch_plus_stream_daily_counts: streaming_sql.SERVED_COUNTS,
}

QUERIES_WITH_LOOKUPS = [
    refine.compact_bronze,
    warehouse.fact_articles,
    warehouse.fact_articles_by_source,
    dashboard.article_explorer,
    dashboard.explorer_shown_of_total,
    dashboard.explorer_search,
    dashboard.ranked_article_search,
    monitoring.message_schema_drift,
    insights.weekly_top_sources,
    insights.story_groups,
    streaming.stream_source_lookup,
    streaming.stream_reprint_alerts,
]


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("query", QUERIES_WITH_LOOKUPS)
def test_query_matches_reference_sql_without_broadcast_joins(spark, awkward, query):
    assert_matches_sql(query(spark, awkward), awkward, SQL_BY_QUERY[query])
