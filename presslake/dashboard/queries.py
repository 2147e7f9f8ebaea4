"""Dashboard panel queries over the scored articles in the ``sf_dir`` directory.

Counts refer to fact rows: an article is counted once for each category that its source covers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from presslake.dashboard import explorer, panels, serving
from presslake.dashboard.explorer import Choices
from presslake.dashboard.search import ranked_search
from presslake.functions.sentiment import NEGATIVE, NEUTRAL, POSITIVE
from presslake.sources.tables import read_table
from presslake.warehouse import models
from presslake.warehouse.build import build_models
from presslake.warehouse.queries import (
    create_warehouse,
    read_staged,
    read_valid_articles,
)
from presslake.warehouse.tallies import aggregate_daily_trends, aggregate_fact_measures


def dashboard_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fact row, category and source counts and the mean score."""
    return panels.kpis(aggregate_fact_measures(read_staged(spark, sf_dir)))


def sentiment_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count and share of each sentiment label."""
    aggregates = aggregate_fact_measures(read_staged(spark, sf_dir), "sentiment_label")
    return panels.sentiment_distribution(aggregates)


def category_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fact row count for each category."""
    return panels.category_distribution(
        aggregate_fact_measures(read_staged(spark, sf_dir))
    )


def sentiment_trend_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the daily mean score for each category."""
    aggregates = aggregate_fact_measures(
        read_staged(spark, sf_dir), "publish_date", "sentiment_label"
    )
    return panels.trend_series(aggregate_daily_trends(aggregates))


def top_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 15 source dimension rows by article count."""
    return panels.top_sources(models.dim_sources(read_staged(spark, sf_dir)))


def explorer_options(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the available values for the explorer's category and label filters."""
    return explorer.options(read_valid_articles(spark, sf_dir))


def article_explorer(
    spark: SparkSession,
    sf_dir: str,
    *,
    categories: Choices = ("technology", "health"),
    labels: Choices = (POSITIVE, NEUTRAL),
) -> DataFrame:
    """Return the fact rows for the selected categories and labels, newest first."""
    staged = read_staged(spark, sf_dir)
    # Filter first, because Spark does not push predicates down through a salted join.
    filtered = staged.filter(explorer.matches_filter(categories, labels))
    return explorer.explore(models.fact_articles(filtered, models.dim_sources(staged)))


def dashboard_visit(
    spark: SparkSession,
    sf_dir: str,
    *,
    categories: Choices = ("business", "science", None),
    labels: Choices = (NEGATIVE, NEUTRAL),
) -> DataFrame:
    """Build the marts and compute all metrics for one dashboard page view from them alone."""
    store = create_warehouse(read_table(spark, sf_dir, "scored_articles"))
    build_models(store)
    return serving.extract_page_metrics(
        serving.build_dashboard_panels(store, categories, labels)
    )


def explorer_shown_of_total(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the matching and total fact row counts for each saved filter."""
    return explorer.count_matches_per_filter(
        models.with_fanout_factor(read_valid_articles(spark, sf_dir)),
        read_table(spark, sf_dir, "explorer_filters"),
        weight=col("copies"),
    )


def explorer_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first page of articles for each saved filter."""
    filters = read_table(spark, sf_dir, "explorer_filters")
    return explorer.get_first_pages(read_valid_articles(spark, sf_dir), filters)


def ranked_article_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most relevant articles for each saved search."""
    searches = read_table(spark, sf_dir, "explorer_filters")
    return ranked_search(read_table(spark, sf_dir, "scored_articles"), searches)
