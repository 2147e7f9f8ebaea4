"""Registry of the queries, reports and live tables that the CLI exposes by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from presslake.ingest.feed import read_responses
from presslake.insights import outlets, stories, tone, trends
from presslake.learning.topics import daily_topics
from presslake.monitoring import bronze, feed, freshness, sketches, topic
from presslake.refine.compaction import read_bronze
from presslake.refine.recovery import recover_published
from presslake.refine.silver import best_copy_per_url
from presslake.scoring import audit
from presslake.sources.layers import GOLD_LAYER
from presslake.sources.topics import open_topic
from presslake.streaming.counts import IngestRates, LiveTrends, ServedCounts
from presslake.streaming.reprints import ReprintAlerts
from presslake.streaming.stays import HeadlineSessions
from presslake.warehouse.models import filter_valid_articles

QUERY_PACKAGES = (
    "ingest",
    "refine",
    "scoring",
    "warehouse",
    "dashboard",
    "monitoring",
    "insights",
    "learning",
    "plans",
    "streaming",
)

LIVE_TABLES = {
    "trends": LiveTrends,
    "rates": IngestRates,
    "stays": HeadlineSessions,
    "reprints": ReprintAlerts,
    "counts": ServedCounts,
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions that take an ``sf_dir`` parameter, keyed by name."""
    return {
        name: function
        for package in QUERY_PACKAGES
        for name, function in vars(
            importlib.import_module(f"presslake.{package}.queries")
        ).items()
        if inspect.isfunction(function)
        and "sf_dir" in inspect.signature(function).parameters
    }


def read_messages(spark: SparkSession, location: str) -> DataFrame:
    """Read all messages currently in the topic at ``location``."""
    return open_topic(location).read(spark)


def read_usable_gold(spark: SparkSession, path: str) -> DataFrame:
    """Read the gold articles that have a title and a publication time."""
    return filter_valid_articles(GOLD_LAYER.read(spark, path))


# Maps each report name to its (input reader, transform) pair.
REPORTS = {
    "produced_per_category": (read_responses, feed.production_counts),
    "feed_outages": (read_responses, feed.outages),
    "feed_turnover": (read_responses, feed.turnover),
    "headline_prominence": (read_responses, feed.prominence),
    "topic_offset_gaps": (read_messages, topic.offset_gaps),
    "message_schema_drift": (read_messages, topic.schema_drift),
    "consumer_outages": (read_bronze, freshness.consumer_outages),
    "layer_row_funnel": (read_bronze, bronze.row_funnel),
    "bronze_column_profile": (read_bronze, bronze.column_profile),
    "unstable_article_ids": (read_bronze, bronze.unstable_ids),
    "articles_lost_to_dedup": (read_bronze, bronze.lost_to_dedup),
    "published_at_format_audit": (read_bronze, bronze.published_format_audit),
    "ingest_delay_percentiles": (read_bronze, bronze.ingest_delays),
    "redelivery_rates": (read_bronze, bronze.redelivery_rates),
    "category_overlap": (read_bronze, bronze.category_overlap),
    "approx_distinct_counts": (read_bronze, sketches.distinct_counts),
    "approx_frequent_title_words": (read_bronze, sketches.frequent_title_words),
    "dedup_articles_by_url": (read_bronze, best_copy_per_url),
    "recover_published_times": (read_bronze, recover_published),
    "story_groups": (read_bronze, stories.story_groups),
    "source_freshness": (GOLD_LAYER.read, freshness.outlet_freshness),
    "gold_label_distribution": (GOLD_LAYER.read, audit.label_distribution),
    "approx_score_quantiles": (GOLD_LAYER.read, audit.score_quantiles),
    "score_drift_weekly": (GOLD_LAYER.read, audit.weekly_drift),
    "discover_topics": (GOLD_LAYER.read, daily_topics),
    "source_sentiment_scorecard": (read_usable_gold, outlets.scorecard),
    "weekly_top_sources": (read_usable_gold, outlets.weekly_league),
    "top_authors": (read_usable_gold, outlets.top_authors),
    "source_tone_effects": (read_usable_gold, tone.tone_effects),
    "source_influence_rank": (read_usable_gold, stories.influence),
    "reprinted_headlines": (read_usable_gold, stories.reprints),
    "rolling_net_sentiment": (read_usable_gold, trends.rolling_mood),
    "weekly_trend_totals": (read_usable_gold, trends.weekly_totals),
    "category_volume_spikes": (read_usable_gold, trends.volume_spikes),
    "trending_title_words": (read_usable_gold, trends.trending_words),
}
