"""Health report queries over the input tables in the ``sf_dir`` directory."""

from pyspark.sql import DataFrame, SparkSession

from presslake.monitoring import bronze, feed, freshness, sketches, topic
from presslake.sources.scratch import new_folder
from presslake.sources.stores import FolderStore
from presslake.sources.tables import read_table


def produced_per_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count articles listed, skipped and sent per producer, polling cycle and category."""
    return feed.production_counts(read_table(spark, sf_dir, "feed_responses"))


def feed_outages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find periods in which a producer received no usable response for a category."""
    return feed.outages(read_table(spark, sf_dir, "feed_responses"))


def feed_turnover(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure URL turnover per poll, which shows whether the polling rate is too high or too low."""
    return feed.turnover(read_table(spark, sf_dir, "feed_responses"))


def headline_prominence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each article's position in a category's listing and how long it was listed."""
    return feed.prominence(read_table(spark, sf_dir, "feed_responses"))


def topic_offset_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find offset ranges missing from the topic, a sign of lost messages."""
    return topic.offset_gaps(read_table(spark, sf_dir, "topic_messages"))


def message_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the fields and JSON types of each day's messages with the declared schema."""
    return topic.schema_drift(read_table(spark, sf_dir, "topic_messages"))


def layer_row_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows dropped or added at each stage from bronze to the fact table."""
    return bronze.row_funnel(read_table(spark, sf_dir, "bronze_articles"))


def bronze_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the nulls, blanks, distinct values and maximum length of each bronze field."""
    return bronze.column_profile(read_table(spark, sf_dir, "bronze_articles"))


def unstable_article_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find URLs that arrived with multiple article IDs and therefore evade deduplication."""
    return bronze.unstable_ids(read_table(spark, sf_dir, "bronze_articles"))


def articles_lost_to_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find articles dropped because deduplication kept an invalid record over a valid one."""
    return bronze.lost_to_dedup(read_table(spark, sf_dir, "bronze_articles"))


def published_at_format_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report why each source's publication timestamps fail to parse, which excludes rows from the marts."""
    return bronze.published_format_audit(read_table(spark, sf_dir, "bronze_articles"))


def ingest_delay_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily percentiles of the delay from publication to bronze."""
    return bronze.ingest_delays(read_table(spark, sf_dir, "bronze_articles"))


def redelivery_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count new articles and redeliveries in each day's bronze load."""
    return bronze.redelivery_rates(read_table(spark, sf_dir, "bronze_articles"))


def category_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how often articles are listed in two categories, which deduplication later hides."""
    return bronze.category_overlap(read_table(spark, sf_dir, "bronze_articles"))


def consumer_outages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find periods in which nothing was loaded into bronze."""
    return freshness.consumer_outages(read_table(spark, sf_dir, "bronze_articles"))


def source_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report when each source last delivered an article and flag stale sources."""
    return freshness.outlet_freshness(read_table(spark, sf_dir, "scored_articles"))


def approx_distinct_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct URLs, sources and authors, per category and overall."""
    return sketches.distinct_counts(read_table(spark, sf_dir, "bronze_articles"))


def approx_rolling_distinct_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store a URL sketch per source and day, and estimate daily and weekly counts from them."""
    store = FolderStore(spark, new_folder(spark, "sketches"))
    daily_sketches = sketches.daily_url_sketches(
        read_table(spark, sf_dir, "bronze_articles")
    )
    store.write(daily_sketches, sketches.URL_SKETCHES)
    return sketches.rolling_distinct_urls(store.read(sketches.URL_SKETCHES))


def approx_frequent_title_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the most frequent words in delivered headlines."""
    return sketches.frequent_title_words(read_table(spark, sf_dir, "bronze_articles"))
