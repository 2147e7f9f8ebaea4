"""Enricher job: build gold by adding a sentiment label and score to every silver article."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from presslake.functions.sentiment import LABELS
from presslake.operators.counting import RowCounter
from presslake.scoring.verdicts import Scorer, add_sentiment
from presslake.sources.layers import GOLD_LAYER

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EnrichReport:
    """Row counts for an enricher run: read, written and per sentiment label."""

    rows_read: int
    rows_written: int
    rows_per_label: dict[str, int]


def run_enricher(silver: DataFrame, gold_path: str, scorer: Scorer) -> EnrichReport:
    """Rebuild the gold layer. Labels are counted during the write, so the model runs only once."""
    label_counter = RowCounter()
    scored = label_counter.watch(
        add_sentiment(silver, scorer),
        parts={label: col("sentiment_label") == label for label in LABELS},
    )
    rows_written = GOLD_LAYER.overwrite(scored, gold_path)
    log.info("scored %d articles: %s", label_counter.total, label_counter.breakdown)
    return EnrichReport(label_counter.total, rows_written, label_counter.breakdown)


def rescore_category(
    spark: SparkSession, gold_path: str, category: str, scorer: Scorer
) -> int:
    """Rescore one gold category and return its row count. No other partition is read."""
    category_df = GOLD_LAYER.read(spark, gold_path).filter(col("category") == category)
    rows_written = GOLD_LAYER.overwrite_categories(
        add_sentiment(category_df, scorer), gold_path
    )
    log.info("rescored %d articles of category %r", rows_written, category)
    return rows_written
