"""Subcommands for the batch jobs. The run date defaults to the current date in UTC."""

from datetime import date, datetime, timedelta

from pyspark.sql import SparkSession

from presslake.ingest import producer
from presslake.ingest.feed import read_responses
from presslake.learning.sentiment import train_sentiment_model
from presslake.plans.daily import Site, refresh
from presslake.plans.end_to_end import run_pipeline
from presslake.plans.erasure import erase_outlet
from presslake.plans.steps import RETRY_DELAY
from presslake.refine import compaction, retention
from presslake.refine.archive import UrlArchive
from presslake.refine.compaction import read_bronze
from presslake.refine.gold import rescore_category, run_enricher
from presslake.refine.history import store_revision_history
from presslake.refine.merged_silver import MergedSilver, read_silver
from presslake.refine.silver import run_cleaner, utc_today
from presslake.schemas import CORRECTION
from presslake.scoring.reuse import PredictionCache
from presslake.scoring.verdicts import Scorer
from presslake.sources.files import require_disjoint_paths
from presslake.sources.layers import GOLD_LAYER
from presslake.sources.stores import Store, TableName
from presslake.sources.topics import Topic
from presslake.streaming import quarantine as quarantined
from presslake.warehouse import build as marts
from presslake.warehouse import replica as replication
from presslake.warehouse.loader import load_gold
from presslake.warehouse.models import stg_articles
from presslake.warehouse.names import (
    DAILY_SENTIMENT,
    DAILY_TRENDS,
    RAW_GOLD,
    TEST_FAILURES,
)
from presslake.warehouse.quality import find_staging_failures
from presslake.warehouse.running import DailySummary, IncrementalTrends

SERVED_TABLES = ",".join(map(str, replication.SERVED_TABLES))
RAW_GOLD_NAME = str(RAW_GOLD)


def publish(spark: SparkSession, responses: str, topic: Topic) -> None:
    """Read polled feed responses from Parquet and publish them as messages to the topic."""
    producer.publish(read_responses(spark, responses), topic)


def clean(
    spark: SparkSession, bronze: str, silver: str, run_date: date | None = None
) -> None:
    """Rebuild silver from all of bronze."""
    require_disjoint_paths(spark, bronze, silver)
    run_cleaner(read_bronze(spark, bronze), silver, run_date or utc_today())


def merge_silver(
    spark: SparkSession, bronze: str, silver: str, run_date: date | None = None
) -> None:
    """Merge newly loaded bronze rows into silver."""
    MergedSilver(spark, silver).merge_from_layer(bronze, run_date or utc_today())


def enrich(spark: SparkSession, silver: str, gold: str, scorer: Scorer) -> None:
    """Rebuild gold by scoring every silver article."""
    require_disjoint_paths(spark, silver, gold)
    run_enricher(read_silver(spark, silver), gold, scorer)


def rescore(spark: SparkSession, gold: str, category: str, scorer: Scorer) -> None:
    """Rescore a single category in gold."""
    rescore_category(spark, gold, category, scorer)


def score_new_texts(
    spark: SparkSession, bronze: str, gold: str, verdicts: str, scorer: Scorer
) -> None:
    """Cache a prediction for each bronze description, scoring only previously unscored texts."""
    cache = PredictionCache(
        spark, verdicts, scorer, archive=GOLD_LAYER.read(spark, gold)
    )
    cache.resolve(read_bronze(spark, bronze))


def update_archive(
    spark: SparkSession, bronze: str, gold: str, archive: str, scorer: Scorer
) -> None:
    """Upsert bronze into the URL archive (initially seeded from gold) and score changed rows."""
    url_archive = UrlArchive(spark, archive)
    if url_archive.table.position() is None:
        url_archive.load(GOLD_LAYER.read(spark, gold))
    url_archive.merge(read_bronze(spark, bronze))
    url_archive.score_pending(scorer)


def revisions(spark: SparkSession, bronze: str, warehouse: Store) -> None:
    """Store every revision of each article with its validity period."""
    store_revision_history(read_bronze(spark, bronze), warehouse)


def compact(
    spark: SparkSession,
    bronze: str,
    target: str,
    file_bytes: int = compaction.DEFAULT_FILE_BYTES,
) -> None:
    """Write a compacted copy of bronze with a few large files per category and day."""
    compaction.compact(spark, bronze, target, file_bytes)


def train(spark: SparkSession, gold: str, model: str) -> int:
    """Train a sentiment model on the labels in gold. Exits with 1 if there are too few."""
    return 0 if train_sentiment_model(GOLD_LAYER.read(spark, gold), model) else 1


def load(
    spark: SparkSession, gold: str, warehouse: Store, mode: str = "overwrite"
) -> None:
    """Load gold and its daily summary into the warehouse."""
    load_gold(GOLD_LAYER.read(spark, gold), warehouse, mode)


def merge_summary(spark: SparkSession, gold: str, sums: str, warehouse: Store) -> None:
    """Refresh the daily summary from new gold files, or in full if gold was rebuilt."""
    summary = DailySummary(spark, sums)
    summary.merge(gold)
    warehouse.write(summary.read().drop("merge_action", "added_count"), DAILY_SENTIMENT)


def merge_trends(spark: SparkSession, gold: str, sums: str, warehouse: Store) -> None:
    """Refresh the daily trends from new gold files, or in full if gold was rebuilt."""
    trends = IncrementalTrends(spark, sums)
    trends.merge(gold)
    warehouse.write(trends.read(), DAILY_TRENDS)


def build(spark: SparkSession, warehouse: Store) -> None:
    """Build the staging view and the marts, and report the staging test results."""
    marts.build_and_check(warehouse)


def validate(spark: SparkSession, warehouse: Store) -> int:
    """Run the staging tests and store the failing values. Exits with 1 if a test fails."""
    staged = stg_articles(warehouse.read(RAW_GOLD))
    failed = marts.check_staging(staged)
    warehouse.write(
        find_staging_failures(staged if failed else staged.limit(0)), TEST_FAILURES
    )
    return 1 if failed else 0


def sync(
    spark: SparkSession, warehouse: Store, replica: Store, tables: str = SERVED_TABLES
) -> None:
    """Overwrite replica tables from the warehouse. List them as comma-separated SCHEMA.NAME."""
    table_names = [TableName.parse(name) for name in tables.split(",")]
    replication.sync_tables(warehouse, replica, table_names)


def sync_changes(
    spark: SparkSession,
    warehouse: Store,
    replica: Store,
    table: str = RAW_GOLD_NAME,
    keys: str = "article_id",
) -> None:
    """Sync only the changed rows of one warehouse table to a replica initialized by `sync`."""
    replication.sync_changes(
        warehouse, replica, TableName.parse(table), keys.split(",")
    )


def replay(spark: SparkSession, corrections: str, bronze: str, quarantine: str) -> None:
    """Move corrected messages from the quarantine to bronze. Stop the consumer first."""
    quarantined.replay(
        spark.read.schema(CORRECTION).parquet(corrections), bronze, quarantine
    )


def expire(spark: SparkSession, bronze: str, cut_off: datetime) -> None:
    """Delete superseded bronze rows loaded before the cutoff. Stop the consumer first."""
    retention.expire(spark, bronze, cut_off)


def erase(
    spark: SparkSession, lake: str, warehouse: Store, replica: Store, outlet: str
) -> None:
    """Erase an outlet from every layer, the warehouse and the replica. Stop the consumer first."""
    report = erase_outlet(spark, Site.under(lake, warehouse, replica), outlet)
    replication.sync_tables(warehouse, replica)
    report.groupBy("layer").sum().toDF(*report.drop("category").columns).show()


def daily(
    spark: SparkSession,
    lake: str,
    warehouse: Store,
    replica: Store,
    scorer: Scorer,
    run_date: date | None = None,
    retry_seconds: int = RETRY_DELAY.seconds,
) -> None:
    """Clean, enrich and sync. Rerun with the same date to resume an interrupted run."""
    site = Site.under(lake, warehouse, replica)
    retry_delay = timedelta(seconds=retry_seconds)
    run_log = refresh(spark, site, scorer, run_date or utc_today(), retry_delay)
    run_log.show(truncate=False)


def end_to_end(
    spark: SparkSession,
    responses: str,
    topic: Topic,
    lake: str,
    warehouse: Store,
    replica: Store,
    scorer: Scorer,
    run_date: date | None = None,
) -> None:
    """Run the full pipeline from polled responses to the replica."""
    site = Site.under(lake, warehouse, replica)
    run_pipeline(
        read_responses(spark, responses), topic, site, scorer, run_date or utc_today()
    )


COMMANDS = (
    publish,
    clean,
    enrich,
    load,
    build,
    validate,
    sync,
    daily,
    end_to_end,
    merge_silver,
    merge_summary,
    merge_trends,
    rescore,
    score_new_texts,
    update_archive,
    sync_changes,
    replay,
    expire,
    erase,
    revisions,
    compact,
    train,
)
