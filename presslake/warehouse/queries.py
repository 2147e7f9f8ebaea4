"""Entry points that run the warehouse jobs and models on the input tables in ``sf_dir``.

The scored articles serve as gold. Output goes to a new folder under the session's shared folder.
"""

import uuid
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc

from presslake.sources.scratch import new_folder
from presslake.sources.stores import CatalogStore, FolderStore, Store, TableName
from presslake.sources.tables import read_table
from presslake.warehouse import build, models, names, quality, tallies
from presslake.warehouse.loader import load_gold
from presslake.warehouse.replica import sync_tables
from presslake.warehouse.running import DailySummary, IncrementalTrends

# Incremental jobs use runs before this date as the initial load, then merge the rest.
INCREMENTAL_START_DATE = date(2025, 2, 17)


def read_valid_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the scored articles that have a non-null title and publication time."""
    return models.filter_valid_articles(read_table(spark, sf_dir, "scored_articles"))


def read_staged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the scored articles and apply the staging model."""
    return models.stg_articles(read_table(spark, sf_dir, "scored_articles"))


def create_warehouse(gold: DataFrame) -> Store:
    """Create a warehouse containing only ``gold``, as an external table read in place."""
    spark = gold.sparkSession
    return FolderStore(
        spark, new_folder(spark, "warehouse"), external={names.RAW_GOLD: gold}
    )


def load_gold_to_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load gold into a warehouse and return the resulting daily sentiment summary."""
    warehouse = FolderStore(spark, new_folder(spark, "warehouse"))
    load_gold(read_table(spark, sf_dir, "scored_articles"), warehouse)
    return warehouse.read(names.DAILY_SENTIMENT)


def merge_late_daily_sentiment(
    spark: SparkSession, sf_dir: str, *, first_new_run: date = INCREMENTAL_START_DATE
) -> DataFrame:
    """Summarise runs before ``first_new_run``, merge the rest, and report each merge action."""
    summary = DailySummary(spark, new_folder(spark, "daily-summary"))
    _merge_in_two_batches(
        read_table(spark, sf_dir, "scored_articles"), first_new_run, summary
    )
    return summary.read()


def merge_daily_trends(
    spark: SparkSession, sf_dir: str, *, first_new_run: date = INCREMENTAL_START_DATE
) -> DataFrame:
    """Build daily trends from runs before ``first_new_run``, then merge the rest incrementally."""
    trends = IncrementalTrends(spark, new_folder(spark, "running-trends"))
    _merge_in_two_batches(
        read_table(spark, sf_dir, "scored_articles"), first_new_run, trends
    )
    return trends.read()


def build_marts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and test all models, and return their row counts."""
    warehouse = create_warehouse(read_table(spark, sf_dir, "scored_articles"))
    build.build_and_check(warehouse)
    return build.get_model_sizes(warehouse)


def staging_view_backlog(
    spark: SparkSession, sf_dir: str, *, first_new_run: date = INCREMENTAL_START_DATE
) -> DataFrame:
    """Build the marts, load newer gold data, and query the backlog from a new session."""
    gold = read_table(spark, sf_dir, "scored_articles")
    warehouse = CatalogStore(
        spark, f"site_{uuid.uuid4().hex}_", new_folder(spark, "warehouse")
    )
    warehouse.write(gold.filter(col("processing_date") < first_new_run), names.RAW_GOLD)
    build.build_models(warehouse)
    warehouse.write(gold, names.RAW_GOLD)
    return build.backlog(replace(warehouse, spark=spark.newSession()))


def sync_warehouse_to_replica(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a warehouse, sync its serving tables to a replica, and return row counts for both."""
    warehouse = create_warehouse(read_table(spark, sf_dir, "scored_articles"))
    build.build_models(warehouse)
    return sync_tables(warehouse, FolderStore(spark, new_folder(spark, "replica")))


def stg_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register the staging model as the temporary view ``stg_articles`` and return it."""
    read_staged(spark, sf_dir).createOrReplaceTempView(names.STAGING_VIEW.name)
    return spark.table(names.STAGING_VIEW.name)


def dim_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the source dimension and return it."""
    return _write_and_read_back(
        models.dim_sources(read_staged(spark, sf_dir)), names.DIM_SOURCES
    )


def fact_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the fact table, with one row per article and category of its source."""
    staged = read_staged(spark, sf_dir)
    return _write_and_read_back(
        models.fact_articles(staged, models.dim_sources(staged)), names.FACT_ARTICLES
    )


def fact_articles_by_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fact table with exactly one row per staged article."""
    return models.build_fact_articles_by_source(read_staged(spark, sf_dir))


def agg_daily_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the fact table's daily trends and return them in descending date order."""
    per_label = tallies.aggregate_fact_measures(
        read_staged(spark, sf_dir), "publish_date", "sentiment_label"
    )
    trends = _write_and_read_back(
        tallies.aggregate_daily_trends(per_label), names.DAILY_TRENDS
    )
    return trends.orderBy(desc("publish_date"), asc_nulls_last("category"))


def trend_fanout_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how much join fan-out in the fact table distorts the daily trends."""
    return tallies.audit_fanout(read_staged(spark, sf_dir))


def validate_staging_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the staging model's five data quality tests and return the results."""
    return quality.run_tests(read_staged(spark, sf_dir), quality.STAGING_TESTS)


def staging_test_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the duplicate keys and invalid labels that fail the staging tests."""
    return _write_and_read_back(
        quality.find_staging_failures(read_staged(spark, sf_dir)), names.TEST_FAILURES
    )


def _merge_in_two_batches(
    gold: DataFrame, first_new_run: date, summary: DailySummary | IncrementalTrends
) -> None:
    """Append and merge two batches, unpartitioned so that empty categories do not become null."""
    path = new_folder(gold.sparkSession, "gold")
    is_initial_load = col("processing_date") < first_new_run
    for batch_filter in (is_initial_load, ~is_initial_load):
        gold.filter(batch_filter).write.parquet(path, "append")
        summary.merge(path)


def _write_and_read_back(df: DataFrame, table: TableName) -> DataFrame:
    warehouse = FolderStore(df.sparkSession, new_folder(df.sparkSession, "warehouse"))
    warehouse.write(df, table)
    return warehouse.read(table)
