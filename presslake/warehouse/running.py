"""Incremental aggregates of the gold layer that process each file exactly once.

Results do not depend on how runs are ordered or batched. If gold was rebuilt or rewritten since the
last merge, the aggregate is recomputed from scratch, so it always matches a full build.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, to_date, try_divide, when

from presslake.operators.counting import sums
from presslake.operators.merging import merge_action
from presslake.schemas import DATE, DOUBLE, LONG, TEXT, schema_of
from presslake.sources.intake import IncrementalInput
from presslake.sources.keyed_table import JUST_CHANGED, REMOVED, KeyedTable
from presslake.sources.layers import GOLD_LAYER
from presslake.sources.scratch import checkpoint
from presslake.warehouse.models import stg_articles
from presslake.warehouse.tallies import (
    aggregate_daily_trends,
    apply_fanout,
    aggregate_measures,
)

_DAILY_KEY_SCHEMA = schema_of(publish_date=DATE, category=TEXT)


class DailySummary:
    """The loader's daily sentiment summary, maintained incrementally as running totals."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        measures = dict(
            added_count=LONG, article_count=LONG, score_count=LONG, score_sum=DOUBLE
        )
        self.table = KeyedTable(
            spark,
            path,
            schema_of(_DAILY_KEY_SCHEMA, **measures),
            _DAILY_KEY_SCHEMA.names,
        )

    def merge(self, gold_path: str) -> None:
        """Merge new gold files, including late-arriving articles for any publish date."""

        def aggregate_batch(gold: DataFrame) -> DataFrame:
            return gold.groupBy(
                to_date("published_at").alias("publish_date"), "category"
            ).agg(
                count("*").alias("article_count"),
                count("sentiment_score").alias("score_count"),
                F.sum("sentiment_score").alias("score_sum"),
            )

        _merge_new_files(self.table, gold_path, aggregate_batch)

    def read(self) -> DataFrame:
        """Return the summary, with the action that the last merge applied to each row."""
        added_count = when(col(JUST_CHANGED), col("added_count")).otherwise(0)
        action = merge_action(
            added_count < col("article_count"), lit(True), added_count == 0
        )
        return self.table.read_marked().select(
            *_DAILY_KEY_SCHEMA.names,
            action.alias("merge_action"),
            added_count.alias("added_count"),
            "article_count",
            try_divide("score_sum", "score_count").alias("avg_sentiment_score"),
        )


class IncrementalTrends:
    """The fact table's daily trends, maintained incrementally without rebuilding any mart.

    When a source appears in a new category, each of its existing articles gains a fact row. Measures
    are therefore stored per source, and multiplied by the fan-out factor only at read time.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        key_schema = schema_of(
            _DAILY_KEY_SCHEMA, source_name=TEXT, sentiment_label=TEXT
        )
        measures = dict(
            added_count=LONG, article_count=LONG, score_count=LONG, score_units=LONG
        )
        self.table = KeyedTable(
            spark, path, schema_of(key_schema, **measures), key_schema.names
        )

    def merge(self, gold_path: str) -> None:
        """Merge new gold files into the stored aggregates."""

        def aggregate_batch(gold: DataFrame) -> DataFrame:
            staged = stg_articles(gold).withColumnRenamed("source", "source_name")
            return aggregate_measures(staged, *self.table.keys)

        _merge_new_files(self.table, gold_path, aggregate_batch)

    def read(self) -> DataFrame:
        """Return the same rows as a full build of ``agg_daily_trends``."""
        return aggregate_daily_trends(apply_fanout(self.table.read()))


def _merge_new_files(
    table: KeyedTable, gold_path: str, aggregate_batch: Callable[[DataFrame], DataFrame]
) -> None:
    """Aggregate new files by key and upsert the totals. ``added_count`` covers this batch only."""
    batch = IncrementalInput.begin(table, GOLD_LAYER, gold_path)
    batch_totals = checkpoint(
        aggregate_batch(batch.rows).withColumn("added_count", col("article_count"))
    )
    existing = (
        table.read().select(*table.keys)
        if batch.rebuilt
        else table.lookup(batch_totals)
    )
    measures = [name for name in table.schema.names if name not in table.keys]
    totals = (
        batch_totals.unionByName(existing.drop("added_count"), allowMissingColumns=True)
        .groupBy(*table.keys)
        .agg(*sums(*measures))
    )
    table.commit(totals.withColumn(REMOVED, isnull("article_count")), batch.position)
