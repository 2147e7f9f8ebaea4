"""End-to-end pipeline, from polled responses to the replica that serves the dashboard."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from presslake.ingest.producer import publish
from presslake.plans.daily import Site
from presslake.refine.gold import run_enricher
from presslake.refine.silver import run_cleaner
from presslake.scoring.verdicts import Scorer
from presslake.sources.files import join_path
from presslake.sources.layers import BRONZE_LAYER, GOLD_LAYER, SILVER_LAYER
from presslake.sources.topics import EARLIEST, Topic
from presslake.streaming.consumer import Consumer
from presslake.streaming.landing import ingest_to_bronze
from presslake.warehouse.build import build_and_check
from presslake.warehouse.loader import load_gold
from presslake.warehouse.replica import sync_tables

log = logging.getLogger(__name__)


def run_pipeline(
    responses: DataFrame, topic: Topic, site: Site, scorer: Scorer, run_date: date
) -> dict[str, int]:
    """Run every job once and return the row count of every layer.

    Rerunning with the same responses appends duplicates to bronze but leaves downstream layers
    unchanged. Failed staging tests are logged and do not block the sync.
    """
    spark = responses.sparkSession
    publish_report = publish(responses, topic)
    consumer = Consumer(
        spark, topic, join_path(site.control, "consumer"), start=EARLIEST, drain=True
    )
    ingest_to_bronze(consumer, site.bronze).awaitTermination()
    clean_report = run_cleaner(
        BRONZE_LAYER.read(spark, site.bronze), site.silver, run_date
    )
    enrich_report = run_enricher(
        SILVER_LAYER.read(spark, site.silver), site.gold, scorer
    )
    load_gold(GOLD_LAYER.read(spark, site.gold), site.warehouse)
    build_and_check(site.warehouse)
    sync_report = sync_tables(site.warehouse, site.replica)
    counts = {
        "responses": publish_report.responses,
        "messages": publish_report.sent,
        "bronze": clean_report.rows_read,
        "silver": clean_report.rows_written,
        "gold": enrich_report.rows_written,
        **{row.table_name: row.replica_rows for row in sync_report.collect()},
    }
    log.info("rows per layer: %s", counts)
    return counts
