"""Queries that run the streaming jobs over the archived topic in the input directory ``sf_dir``.

Each query drains the topic with a new checkpoint and returns the job's output.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length, to_date

from presslake.refine.merged_silver import MergedSilver
from presslake.refine.queries import RUN_DATE
from presslake.schemas import MESSAGE_POSITION, SENTIMENT
from presslake.scoring.word_list import WordListScorer
from presslake.sources.layers import BRONZE_LAYER
from presslake.sources.scratch import new_folder
from presslake.sources.tables import read_table, table_path
from presslake.sources.topics import EARLIEST, FolderTopic
from presslake.streaming import landing, quarantine, refining
from presslake.streaming.consumer import Consumer
from presslake.streaming.counts import IngestRates, LiveTrends, ServedCounts
from presslake.streaming.receipts import get_consumed_offsets, record_receipts
from presslake.streaming.reprints import ReprintAlerts
from presslake.streaming.stays import HeadlineSessions
from presslake.warehouse.queries import read_valid_articles


def stream_messages_to_bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest every message into the bronze layer and return its rows."""
    path = new_folder(spark, "bronze")
    landing.ingest_to_bronze(
        _create_replay_consumer(spark, sf_dir), path
    ).awaitTermination()
    return BRONZE_LAYER.read(spark, path)


def stream_from_latest_offsets(
    spark: SparkSession,
    sf_dir: str,
    *,
    first_start: date = date(2025, 3, 26),
    stop: date = date(2025, 3, 28),
) -> DataFrame:
    """Return offsets read by a consumer that starts on ``first_start``, stops on ``stop`` and resumes."""
    messages = read_table(spark, sf_dir, "topic_messages")
    append_date = to_date("appended_at")
    topic = FolderTopic(new_folder(spark, "topic"))
    receipts_path = new_folder(spark, "receipts")
    consumer = Consumer(spark, topic, new_folder(spark, "checkpoint"), drain=True)
    for run_no, date_filter in (
        (1, append_date < first_start),
        (1, (append_date >= first_start) & (append_date < stop)),
        (2, append_date >= stop),
    ):
        messages.filter(date_filter).write.parquet(topic.path, "append")
        record_receipts(consumer, receipts_path, run_no).awaitTermination()
    return get_consumed_offsets(spark, receipts_path)


def stream_quarantine_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route messages to bronze or quarantine and return the quarantined ones."""
    _, quarantine_path = _run_quarantine_ingest(spark, sf_dir)
    value_bytes = octet_length("msg_value").alias("value_bytes")
    quarantined_df = quarantine.read_quarantine(spark, quarantine_path)
    return quarantined_df.select(*MESSAGE_POSITION.names, "reason", value_bytes)


def replay_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the topic, replay corrected messages into bronze and return each message's outcome."""
    bronze_path, quarantine_path = _run_quarantine_ingest(spark, sf_dir)
    quarantine.replay(
        read_table(spark, sf_dir, "message_corrections"), bronze_path, quarantine_path
    )
    return quarantine.read_message_outcomes(spark, bronze_path, quarantine_path)


def stream_dedup_articles(
    spark: SparkSession,
    sf_dir: str,
    *,
    dedup_window: timedelta = landing.DEFAULT_DEDUP_WINDOW,
) -> DataFrame:
    """Deduplicate the stream by article ID and return the retained messages."""
    path = new_folder(spark, "first-deliveries")
    landing.write_deduplicated_stream(
        _create_replay_consumer(spark, sf_dir), path, dedup_window
    ).awaitTermination()
    deduplicated_df = spark.read.schema(landing.FIRST_DELIVERY).parquet(path)
    return deduplicated_df.select("article_id", *MESSAGE_POSITION.names, "title", "url")


def stream_upsert_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the stream directly into the silver table and return its rows."""
    silver = MergedSilver(spark, new_folder(spark, "silver"))
    refining.upsert_silver(
        _create_replay_consumer(spark, sf_dir), silver, RUN_DATE
    ).awaitTermination()
    return silver.read()


def stream_score_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score incoming articles and return each message's sentiment."""
    path = new_folder(spark, "scored")
    scorer = WordListScorer(read_table(spark, sf_dir, "sentiment_terms"))
    refining.score_stream(
        _create_replay_consumer(spark, sf_dir), path, scorer
    ).awaitTermination()
    scored_df = spark.read.schema(refining.SCORED_MESSAGE_SCHEMA).parquet(path)
    return scored_df.select(*MESSAGE_POSITION.names, "article_id", *SENTIMENT.names)


def stream_source_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tag incoming articles with their source's historical article count and flag new sources."""
    path = new_folder(spark, "tagged")
    known_articles = read_valid_articles(spark, sf_dir)
    refining.tag_with_source(
        _create_replay_consumer(spark, sf_dir), path, known_articles
    ).awaitTermination()
    return refining.read_tagged_messages(spark, path)


def stream_daily_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return streaming article and sentiment label counts per publication date and category."""
    trends = LiveTrends(spark, new_folder(spark, "trends"))
    scorer = WordListScorer(read_table(spark, sf_dir, "sentiment_terms"))
    trends.start(_create_replay_consumer(spark, sf_dir), scorer).awaitTermination()
    return trends.read()


def stream_ingest_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return message volume and unreadable message counts over 30-minute sliding windows."""
    rates = IngestRates(spark, new_folder(spark, "rates"))
    rates.start(_create_replay_consumer(spark, sf_dir)).awaitTermination()
    return rates.read()


def stream_headline_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one session per continuous period that an article appears on the headline lists."""
    sessions = HeadlineSessions(spark, new_folder(spark, "stays"))
    sessions.start(_create_replay_consumer(spark, sf_dir)).awaitTermination()
    return sessions.read()


def stream_reprint_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return messages that repeat a headline sent by another source in the previous six hours."""
    alerts = ReprintAlerts(spark, new_folder(spark, "reprints"))
    alerts.start(_create_replay_consumer(spark, sf_dir)).awaitTermination()
    return alerts.read()


def batch_plus_stream_daily_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily article counts, deduplicated across bronze and the stream."""
    counts = ServedCounts(spark, new_folder(spark, "served-counts"))
    history = read_table(spark, sf_dir, "bronze_articles")
    counts.start(_create_replay_consumer(spark, sf_dir), history).awaitTermination()
    return counts.read()


def _run_quarantine_ingest(spark: SparkSession, sf_dir: str) -> tuple[str, str]:
    bronze_path = new_folder(spark, "bronze")
    quarantine_path = new_folder(spark, "quarantine")
    quarantine.ingest_with_quarantine(
        _create_replay_consumer(spark, sf_dir), bronze_path, quarantine_path
    ).awaitTermination()
    return bronze_path, quarantine_path


def _create_replay_consumer(spark: SparkSession, sf_dir: str) -> Consumer:
    topic = FolderTopic(table_path(sf_dir, "topic_messages"))
    return Consumer(
        spark, topic, new_folder(spark, "checkpoint"), start=EARLIEST, drain=True
    )
