"""Loader job: load the gold layer and a daily sentiment summary into the warehouse."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, to_date

from presslake.sources.stores import Store, TableName
from presslake.warehouse.names import DAILY_SENTIMENT, RAW_GOLD

log = logging.getLogger(__name__)


def aggregate_daily_sentiment(gold: DataFrame) -> DataFrame:
    """Compute article count and mean score per publish date and category, including null keys."""
    return gold.groupBy(to_date("published_at").alias("publish_date"), "category").agg(
        count("*").alias("article_count"),
        avg("sentiment_score").alias("avg_sentiment_score"),
    )


def load_gold(
    gold: DataFrame, warehouse: Store, mode: str = "overwrite"
) -> dict[TableName, int]:
    """Write gold and its summary to the warehouse, and return the row count written per table.

    In append mode, the summary is recomputed from the full table so that it keeps one row
    per day and category.
    """
    log.info("loading gold with schema %s", gold.schema.simpleString())
    rows_written = {RAW_GOLD: warehouse.write(gold, RAW_GOLD, mode)}
    if mode == "append":
        gold, mode = warehouse.read(RAW_GOLD), "overwrite"
    rows_written[DAILY_SENTIMENT] = warehouse.write(
        aggregate_daily_sentiment(gold), DAILY_SENTIMENT, mode
    )
    for table, row_count in rows_written.items():
        log.info("wrote %d rows to %s", row_count, table)
    return rows_written
