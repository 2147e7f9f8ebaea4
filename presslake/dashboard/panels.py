"""Dashboard metrics and chart data. Most take aggregates; see ``presslake.warehouse.tallies``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    desc,
    isnotnull,
    row_number,
    zeroifnull,
)

from presslake.functions.sentiment import rounded_mean_score
from presslake.operators.counting import sums

KPI_PLACES = 3
TOP_SOURCES = 15


def kpis(aggregates: DataFrame) -> DataFrame:
    """Return one row with the article, category and source counts and the mean sentiment."""
    mean = rounded_mean_score(F.sum("score_units"), F.sum("score_count"), KPI_PLACES)
    return aggregates.agg(
        zeroifnull(F.sum("article_count")).alias("total_articles"),
        count_distinct("category").alias("category_count"),
        count_distinct("source_name").alias("source_count"),
        mean.alias("avg_sentiment"),
    )


def sentiment_distribution(aggregates: DataFrame) -> DataFrame:
    """Return each label's count and share for the pie chart, ranked by count descending."""
    share = col("article_count") / F.sum("article_count").over(Window.partitionBy())
    counts = _value_counts(aggregates, "sentiment_label")
    return counts.withColumnRenamed("sentiment_label", "sentiment").withColumn(
        "label_share", share
    )


def category_distribution(aggregates: DataFrame) -> DataFrame:
    """Return each category's count for the bar chart, ranked by count descending."""
    return _value_counts(aggregates, "category")


def trend_series(trends: DataFrame) -> DataFrame:
    """Return each category's daily mean score for the line chart, numbered in date order."""
    point_no = row_number().over(Window.partitionBy("category").orderBy("publish_date"))
    series = trends.withColumn("point_no", point_no)
    return series.select("category", "point_no", "publish_date", "avg_sentiment_score")


def top_sources(sources: DataFrame, limit: int = TOP_SOURCES) -> DataFrame:
    """Return the top source dimension rows by article count. A source ranks once per category."""
    order = (
        desc("total_articles"),
        asc_nulls_last("source_name"),
        asc_nulls_last("category"),
    )
    rank_no = row_number().over(Window.orderBy(*order)).alias("rank_no")
    top_rows = sources.orderBy(*order).limit(limit)
    return top_rows.select(rank_no, "source_name", "category", "total_articles")


def _value_counts(aggregates: DataFrame, column: str) -> DataFrame:
    # The unpartitioned window only processes one aggregated row per distinct value.
    counts = (
        aggregates.filter(isnotnull(column)).groupBy(column).agg(*sums("article_count"))
    )
    rank_no = row_number().over(Window.orderBy(desc("article_count"), column))
    return counts.select(rank_no.alias("rank_no"), column, "article_count")
