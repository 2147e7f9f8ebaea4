"""Subcommands for the streaming jobs. Each runs until stopped, or until caught up with --drain."""

from datetime import date, timedelta

from pyspark.sql import SparkSession

from presslake.refine.compaction import read_bronze
from presslake.refine.merged_silver import MergedSilver
from presslake.scoring.verdicts import Scorer
from presslake.sources.layers import GOLD_LAYER
from presslake.streaming import landing, refining
from presslake.streaming.consumer import Consumer
from presslake.streaming.counts import IngestRates, LiveTrends, ServedCounts
from presslake.streaming.quarantine import ingest_with_quarantine
from presslake.streaming.reprints import ReprintAlerts
from presslake.streaming.stays import HeadlineSessions
from presslake.warehouse.models import filter_valid_articles


def consume(
    spark: SparkSession, consumer: Consumer, bronze: str, quarantine: str | None = None
) -> None:
    """Append the topic's messages to bronze, optionally routing invalid ones to a quarantine."""
    if quarantine:
        ingest_with_quarantine(consumer, bronze, quarantine).awaitTermination()
    else:
        landing.ingest_to_bronze(consumer, bronze).awaitTermination()


def stream_dedup(
    spark: SparkSession,
    consumer: Consumer,
    output: str,
    memory_days: float = landing.DEFAULT_DEDUP_WINDOW.days,
) -> None:
    """Deduplicate the stream by article id."""
    landing.write_deduplicated_stream(
        consumer, output, timedelta(days=memory_days)
    ).awaitTermination()


def stream_silver(
    spark: SparkSession, consumer: Consumer, silver: str, run_date: date | None = None
) -> None:
    """Upsert articles from the topic directly into silver."""
    refining.upsert_silver(
        consumer, MergedSilver(spark, silver), run_date
    ).awaitTermination()


def stream_scores(
    spark: SparkSession, consumer: Consumer, output: str, scorer: Scorer
) -> None:
    """Score articles as they arrive."""
    refining.score_stream(consumer, output, scorer).awaitTermination()


def stream_outlets(
    spark: SparkSession, consumer: Consumer, gold: str, output: str
) -> None:
    """Enrich incoming articles with their outlet's history from gold."""
    gold_articles = filter_valid_articles(GOLD_LAYER.read(spark, gold))
    refining.tag_with_source(consumer, output, gold_articles).awaitTermination()


def stream_trends(
    spark: SparkSession, consumer: Consumer, output: str, scorer: Scorer
) -> None:
    """Maintain article and label counts per publication day and category."""
    LiveTrends(spark, output).start(consumer, scorer).awaitTermination()


def stream_rates(spark: SparkSession, consumer: Consumer, output: str) -> None:
    """Maintain message counts in sliding half-hour windows."""
    IngestRates(spark, output).start(consumer).awaitTermination()


def stream_stays(spark: SparkSession, consumer: Consumer, output: str) -> None:
    """Sessionize each article's appearances on the headline lists."""
    HeadlineSessions(spark, output).start(consumer).awaitTermination()


def stream_reprints(spark: SparkSession, consumer: Consumer, output: str) -> None:
    """Flag messages that duplicate another outlet's recent headline."""
    ReprintAlerts(spark, output).start(consumer).awaitTermination()


def stream_counts(
    spark: SparkSession, consumer: Consumer, bronze: str, output: str
) -> None:
    """Maintain daily URL counts across bronze and the topic."""
    ServedCounts(spark, output).start(
        consumer, read_bronze(spark, bronze)
    ).awaitTermination()


COMMANDS = (
    consume,
    stream_dedup,
    stream_silver,
    stream_scores,
    stream_outlets,
    stream_trends,
    stream_rates,
    stream_stays,
    stream_reprints,
    stream_counts,
)
